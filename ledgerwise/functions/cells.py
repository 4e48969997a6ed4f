"""Column expressions that read spreadsheet cells typed by hand.

Raw sheet exports keep every cell as text. These expressions turn the text
into typed values entirely on the JVM side (regular expressions and integer
arithmetic), so a scan stays inside whole-stage code generation and never
raises on junk: an unreadable cell becomes NULL, and comparing it with the
trimmed text tells a rejected cell apart from an empty one.

Expressions named ``*_text`` expect a cell that ``trimmed`` has already
cleaned. Jobs compute the trimmed cells once, as columns, and parse those,
which keeps the generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell counts as empty when it is NULL or holds only these characters.
_WHITE_SPACE = " \t\n\r\f\u000b"

# Optional time of day after a date, dropped on read.
_TIME_SUFFIX = r" \d{1,2}:\d{2}:\d{2}$"

# Accepted date spellings, tried in this order, each with its rewrite to
# year-month-day text: year-month-day with dashes or slashes (4-digit year,
# 1-2 digit month and day), yyyymmdd, yy/m/d meaning 20yy, and m/d/yyyy.
# Year 0000 is no calendar year.
DATE_SPELLINGS = (
    (r"^(?!0000)(\d{4})-(\d{1,2})-(\d{1,2})$", None),
    (r"^(?!0000)(\d{4})/(\d{1,2})/(\d{1,2})$", "$1-$2-$3"),
    (r"^(?!0000)(\d{4})(\d{2})(\d{2})$", "$1-$2-$3"),
    (r"^(\d{2})/(\d{1,2})/(\d{1,2})$", "20$1-$2-$3"),
    (r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})$", "$3-$1-$2"),
)

# A plain decimal: optional minus, digits, optionally a point and one or two
# digits. Sixteen integer digits, leading zeros aside, is the most that
# decimal(18,2) holds.
AMOUNT_PATTERN = r"^-?0*\d{1,16}(\.\d{1,2})?$"

# A number written in a flag cell: nonzero reads as true.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the cell is NULL or only white space."""
    c = _col(c)
    return c.isNull() | (F.btrim(c, F.lit(_WHITE_SPACE)) == "")


def all_blank(*cols: Column | str) -> Column:
    """True when every given cell is blank: the row is an empty sheet line."""
    test = F.lit(True)
    for c in cols:
        test = test & is_blank(c)
    return test


def trimmed(c: Column | str) -> Column:
    """The cell without surrounding white space; an empty cell becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(_WHITE_SPACE)), F.lit(""))


def date_part_text(text: Column | str) -> Column:
    """A trimmed date cell without its time of day."""
    t = _col(text)
    # Few cells have one, and looking for a colon costs far less than the expression.
    return F.when(F.contains(t, F.lit(":")), F.regexp_replace(t, _TIME_SUFFIX, "")).otherwise(t)


def date_from_text(text: Column | str) -> Column:
    """The date of a trimmed, time-less cell in an accepted spelling, or NULL.

    Only real calendar dates parse: ``2021-02-30`` and ``0000-00-00`` do not.
    """
    t = _col(text)
    # Each spelling is rewritten to year-month-day text, which Spark's own
    # date cast reads without a formatter; the cast gives NULL for an
    # impossible date such as 2021-02-30.
    ymd = None
    for shape, rewrite in DATE_SPELLINGS:
        branch = t if rewrite is None else F.regexp_replace(t, shape, rewrite)
        ymd = F.when(t.rlike(shape), branch) if ymd is None else ymd.when(t.rlike(shape), branch)
    return ymd.try_cast("date")


def parse_date(c: Column | str) -> Column:
    """Lenient date parse of a raw cell; NULL when empty or unreadable."""
    return date_from_text(date_part_text(trimmed(c)))


def amount_from_text(text: Column | str) -> Column:
    """A trimmed plain-decimal cell as decimal(18,2); NULL when unreadable."""
    t = _col(text)
    return F.when(t.rlike(AMOUNT_PATTERN), t.cast("decimal(18,2)"))


def parse_amount(c: Column | str) -> Column:
    return amount_from_text(trimmed(c))


def flag_from_text(text: Column | str) -> Column:
    """true/false in any letter case, or a number with nonzero meaning true."""
    t = _col(text)
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.cast("double") != 0)
        .when(t.rlike("^(?i)true$"), F.lit(True))
        .when(t.rlike("^(?i)false$"), F.lit(False))
    )


def parse_flag(c: Column | str) -> Column:
    return flag_from_text(trimmed(c))


def flag_int(c: Column | str) -> Column:
    """Storage form of a flag: 1 for true, 0 for false, NULL stays NULL."""
    return _col(c).cast("int")
