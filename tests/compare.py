"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def normal(value):
    """A comparable form of one cell: money to cents, ratios to 6 places."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.01"))
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return frozenset((k, normal(v)) for k, v in value.items())
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:limit]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:limit]}"
    )


def with_params(sql: str, **params) -> str:
    for name, value in params.items():
        sql = sql.replace(f":{name}", f"'{value}'")
    return sql
