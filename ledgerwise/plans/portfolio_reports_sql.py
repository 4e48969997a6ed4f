"""Reference SQL for the portfolio queries, written independently for DuckDB.

Over the stored tables registered as views under their own names. Dates are
parsed with regular expressions and calendar arithmetic. ``:as_of`` stands
for the report day as a quoted ISO date.
"""

_WS = r"[\t\n\v\f\r ]"


def _trim(cell: str) -> str:
    return f"nullif(regexp_replace({cell}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _blank(cell: str) -> str:
    return f"coalesce(regexp_full_match({cell}, '{_WS}*'), true)"


def _date_of(text: str) -> str:
    """SQL for the date of a trimmed cell in an accepted spelling, else NULL."""
    d = f"regexp_replace({text}, ' \\d{{1,2}}:\\d{{2}}:\\d{{2}}$', '')"
    spellings = [
        (r"\d{4}-\d{1,2}-\d{1,2}", f"split_part({d}, '-', 1)", f"split_part({d}, '-', 2)", f"split_part({d}, '-', 3)"),
        (r"\d{4}/\d{1,2}/\d{1,2}", f"split_part({d}, '/', 1)", f"split_part({d}, '/', 2)", f"split_part({d}, '/', 3)"),
        (r"\d{8}", f"substr({d}, 1, 4)", f"substr({d}, 5, 2)", f"substr({d}, 7, 2)"),
        (r"\d{2}/\d{1,2}/\d{1,2}", f"'20' || split_part({d}, '/', 1)", f"split_part({d}, '/', 2)", f"split_part({d}, '/', 3)"),
        (r"\d{1,2}/\d{1,2}/\d{4}", f"split_part({d}, '/', 3)", f"split_part({d}, '/', 1)", f"split_part({d}, '/', 2)"),
    ]

    def part(i: int) -> str:
        whens = " ".join(
            f"WHEN regexp_full_match({d}, '{p}') THEN CAST({parts[i]} AS INTEGER)"
            for p, *parts in spellings
        )
        return f"(CASE {whens} END)"

    y, m, dd = part(0), part(1), part(2)
    return (
        f"(CASE WHEN {y} >= 1 AND {m} BETWEEN 1 AND 12 AND {dd} >= 1 "
        f"AND {dd} <= day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {dd}) END)"
    )


def _amount_of(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '-?\\d{{1,16}}(\\.\\d{{1,2}})?') THEN CAST({text} AS DECIMAL(18,2)) END)"


_CELLS = ("investment", "platform", "asset_type", "opening_date", "amount_opening",
          "closing_date", "amount_closing", "comments")

# Shared blocks: parsed raw position rows, clean positions and open positions.
HOLDING_BLOCKS = f"""
position_books AS (SELECT DISTINCT ledger_id FROM books WHERE kind = 'positions'),
holding_cells AS (
  SELECT r.*, b.ledger_id IS NOT NULL AS known_book,
    {_trim('r.opening_date')} AS t_open, {_trim('r.closing_date')} AS t_close,
    {_trim('r.amount_opening')} AS t_amount_open, {_trim('r.amount_closing')} AS t_amount_close
  FROM holding_rows r LEFT JOIN position_books b ON r.ledger_id = b.ledger_id
  WHERE NOT ({' AND '.join(_blank('r.' + c) for c in _CELLS)})
),
holding_typed AS (
  SELECT *, {_date_of('t_open')} AS open_d, {_date_of('t_close')} AS close_d,
    {_amount_of('t_amount_open')} AS open_a, {_amount_of('t_amount_close')} AS close_a
  FROM holding_cells
),
holding_parsed AS (
  SELECT *,
    CASE WHEN NOT known_book THEN 'unknown_book'
         WHEN (t_open IS NOT NULL AND open_d IS NULL) OR (t_close IS NOT NULL AND close_d IS NULL) THEN 'bad_date'
         WHEN (t_amount_open IS NOT NULL AND open_a IS NULL) OR (t_amount_close IS NOT NULL AND close_a IS NULL) THEN 'bad_amount'
    END AS reason
  FROM holding_typed
),
positions AS (
  SELECT ledger_id, position_id, investment, platform, asset_type, open_d AS opening_date,
    open_a AS amount_opening, close_d AS closing_date, close_a AS amount_closing, comments
  FROM holding_parsed WHERE reason IS NULL
),
active AS (
  SELECT ledger_id, position_id, investment, platform, asset_type, amount_opening, opening_date
  FROM positions WHERE closing_date IS NULL
),
totals AS (
  SELECT b.ledger_id, CAST(coalesce(sum(a.amount_opening), 0) AS DECIMAL(28,2)) AS active_total,
    CAST(count(a.position_id) AS BIGINT) AS n_open
  FROM position_books b LEFT JOIN active a ON a.ledger_id = b.ledger_id GROUP BY b.ledger_id
)"""

INGEST_HOLDING_SHEETS = f"WITH {HOLDING_BLOCKS} SELECT * FROM positions"

HOLDING_SHEET_REJECTS = f"""WITH {HOLDING_BLOCKS}
SELECT position_id, ledger_id, reason FROM holding_parsed WHERE reason IS NOT NULL"""

HOLDING_MONTH_FLOWS = f"""WITH {HOLDING_BLOCKS}
SELECT b.ledger_id,
  CAST(coalesce(sum(CASE WHEN year(p.opening_date) = year(DATE :as_of) AND month(p.opening_date) = month(DATE :as_of)
                    THEN p.amount_opening END), 0) AS DECIMAL(28,2)) AS invested,
  CAST(coalesce(sum(CASE WHEN year(p.closing_date) = year(DATE :as_of) AND month(p.closing_date) = month(DATE :as_of)
                    THEN p.amount_closing END), 0) AS DECIMAL(28,2)) AS received
FROM position_books b LEFT JOIN positions p ON p.ledger_id = b.ledger_id
GROUP BY b.ledger_id"""

MONTHLY_INVESTMENT_FLOWS = f"""WITH {HOLDING_BLOCKS},
moves AS (
  SELECT ledger_id, CAST(date_trunc('month', opening_date) AS DATE) AS month, amount_opening AS inv, NULL AS rec
  FROM positions WHERE opening_date IS NOT NULL
  UNION ALL
  SELECT ledger_id, CAST(date_trunc('month', closing_date) AS DATE), NULL, amount_closing
  FROM positions WHERE closing_date IS NOT NULL
)
SELECT ledger_id, month, CAST(coalesce(sum(inv), 0) AS DECIMAL(28,2)) AS invested,
  CAST(coalesce(sum(rec), 0) AS DECIMAL(28,2)) AS received
FROM moves GROUP BY 1, 2"""

POSITION_METRICS = f"""WITH {HOLDING_BLOCKS},
m AS (
  SELECT ledger_id, position_id, closing_date IS NULL AS is_active,
    CAST(amount_closing - amount_opening AS DECIMAL(19,2)) AS earnings,
    CAST(amount_closing AS DOUBLE) AS c, CAST(amount_opening AS DOUBLE) AS o,
    CAST(closing_date - opening_date AS DOUBLE) / 30.0 AS months_held
  FROM positions
),
r AS (
  SELECT *,
    CASE WHEN o <> 0 THEN (c - o) / o END AS roi,
    CASE WHEN o <> 0 AND c / o >= 0 AND months_held <> 0 THEN pow(c / o, 12.0 / months_held) - 1 END AS rate
  FROM m
)
SELECT ledger_id, position_id, is_active, earnings,
  CASE WHEN isfinite(roi) THEN roi END AS roi, months_held,
  CASE WHEN isfinite(rate) THEN rate END AS annual_rate
FROM r"""

ACTIVE_POSITIONS = f"WITH {HOLDING_BLOCKS} SELECT * FROM active"

ACTIVE_TOTAL = f"WITH {HOLDING_BLOCKS} SELECT * FROM totals"

ACTIVE_TYPE_ORDER = f"""WITH {HOLDING_BLOCKS},
t AS (SELECT ledger_id, asset_type, min(position_id) AS first_position_id FROM active GROUP BY 1, 2)
SELECT ledger_id, asset_type,
  CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY first_position_id) - 1 AS INTEGER) AS type_index,
  first_position_id
FROM t"""

POSITIONS_WITH_TYPE_INDEX = f"""WITH {HOLDING_BLOCKS},
t AS (SELECT ledger_id, asset_type, min(position_id) AS first_position_id FROM active GROUP BY 1, 2),
o AS (
  SELECT ledger_id, asset_type,
    CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY first_position_id) - 1 AS INTEGER) AS type_index
  FROM t
)
SELECT a.ledger_id, a.position_id, a.investment, a.asset_type, a.amount_opening, o.type_index
FROM active a JOIN o ON o.ledger_id = a.ledger_id AND o.asset_type IS NOT DISTINCT FROM a.asset_type"""

PORTFOLIO_SHARES = f"""WITH {HOLDING_BLOCKS}
SELECT a.ledger_id, a.position_id, a.investment,
  CASE WHEN t.active_total <> 0
       THEN 100.0 * CAST(coalesce(a.amount_opening, 0) AS DOUBLE) / CAST(t.active_total AS DOUBLE) END AS share_pct
FROM active a JOIN totals t ON t.ledger_id = a.ledger_id"""

PORTFOLIO_SHARES_TEXT = f"""WITH {HOLDING_BLOCKS},
s AS (
  SELECT a.ledger_id, a.position_id,
    CASE WHEN t.active_total <> 0
         THEN 100.0 * CAST(coalesce(a.amount_opening, 0) AS DOUBLE) / CAST(t.active_total AS DOUBLE) END AS share_pct
  FROM active a JOIN totals t ON t.ledger_id = a.ledger_id
)
SELECT ledger_id, position_id,
  CASE WHEN share_pct IS NOT NULL THEN CAST(CAST(round_even(CAST(share_pct AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || '%' END AS share_text
FROM s"""

INVESTMENT_DASHBOARD = f"""WITH {HOLDING_BLOCKS},
f AS (
  SELECT b.ledger_id,
    CAST(coalesce(sum(CASE WHEN year(p.opening_date) = year(DATE :as_of) AND month(p.opening_date) = month(DATE :as_of)
                      THEN p.amount_opening END), 0) AS DECIMAL(28,2)) AS invested,
    CAST(coalesce(sum(CASE WHEN year(p.closing_date) = year(DATE :as_of) AND month(p.closing_date) = month(DATE :as_of)
                      THEN p.amount_closing END), 0) AS DECIMAL(28,2)) AS received
  FROM position_books b LEFT JOIN positions p ON p.ledger_id = b.ledger_id GROUP BY b.ledger_id
)
SELECT f.ledger_id, CAST(date_trunc('month', DATE :as_of) AS DATE) AS month, f.invested, f.received, t.active_total,
  k.currency || format('{{:,}}', CAST(round_even(f.invested, 0) AS BIGINT)) AS invested_text,
  k.currency || format('{{:,}}', CAST(round_even(f.received, 0) AS BIGINT)) AS received_text,
  k.currency || format('{{:,}}', CAST(round_even(t.active_total, 0) AS BIGINT)) AS active_total_text
FROM f JOIN totals t ON t.ledger_id = f.ledger_id JOIN books k ON k.ledger_id = f.ledger_id"""
