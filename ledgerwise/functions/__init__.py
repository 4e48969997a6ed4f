"""Column expressions shared by the operators: cell parsing, money and months."""

from ledgerwise.functions.calendar import (
    as_date,
    in_month,
    month_bounds,
    month_end,
    month_label,
    month_number,
    month_start,
    utc_date,
)
from ledgerwise.functions.cells import (
    all_blank,
    amount_from_text,
    date_from_text,
    date_part_text,
    flag_from_text,
    flag_int,
    is_blank,
    parse_amount,
    parse_date,
    parse_flag,
    trimmed,
)
from ledgerwise.functions.money import (
    expense_part,
    format_fixed,
    format_money,
    format_pct,
    mask_factor,
    signed_amount,
    sum0,
)
from ledgerwise.functions.returns import annual_rate, earnings, is_active, months_held, roi

__all__ = [
    "all_blank",
    "amount_from_text",
    "annual_rate",
    "as_date",
    "date_from_text",
    "date_part_text",
    "earnings",
    "expense_part",
    "flag_int",
    "flag_from_text",
    "format_fixed",
    "format_money",
    "format_pct",
    "in_month",
    "is_active",
    "is_blank",
    "mask_factor",
    "month_bounds",
    "month_end",
    "month_label",
    "month_number",
    "month_start",
    "months_held",
    "parse_amount",
    "parse_date",
    "parse_flag",
    "roi",
    "signed_amount",
    "sum0",
    "trimmed",
    "utc_date",
]
