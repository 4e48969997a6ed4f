"""Reference SQL for the cash queries, written independently for DuckDB.

Each constant states in plain SQL what the matching query of
``cash_reports`` returns, over the stored tables registered as views under
their own names. Tests run both and compare the rows. Dates are parsed here
with regular expressions and calendar arithmetic rather than date formats,
so the two implementations do not share a parser. ``:as_of`` stands for the
report day as a quoted ISO date.
"""

_WS = r"[\t\n\v\f\r ]"

# Shared blocks: the parsed raw cash rows, the clean ledger and the kept rows
# (recurrent in {true, false}, include in {true}).
CASH_BLOCKS = rf"""
cash_books AS (
  SELECT DISTINCT ledger_id FROM books WHERE kind = 'cash'
),
cash_cells AS (
  SELECT r.txn_id, r.ledger_id, r.category, r.description,
    r.date AS raw_date, r.amount AS raw_amount,
    nullif(regexp_replace(r.date, '^{_WS}+|{_WS}+$', '', 'g'), '') AS t_date,
    nullif(regexp_replace(r.amount, '^{_WS}+|{_WS}+$', '', 'g'), '') AS t_amount,
    nullif(regexp_replace(r.recurrent, '^{_WS}+|{_WS}+$', '', 'g'), '') AS t_recurrent,
    nullif(regexp_replace(r."include", '^{_WS}+|{_WS}+$', '', 'g'), '') AS t_include,
    b.ledger_id IS NOT NULL AS known_book
  FROM cash_rows r LEFT JOIN cash_books b ON r.ledger_id = b.ledger_id
  WHERE NOT (
    coalesce(regexp_full_match(r.date, '{_WS}*'), true)
    AND coalesce(regexp_full_match(r.amount, '{_WS}*'), true)
    AND coalesce(regexp_full_match(r.category, '{_WS}*'), true)
    AND coalesce(regexp_full_match(r.description, '{_WS}*'), true)
    AND coalesce(regexp_full_match(r.recurrent, '{_WS}*'), true)
    AND coalesce(regexp_full_match(r."include", '{_WS}*'), true)
  )
),
cash_day AS (
  SELECT *, regexp_replace(t_date, ' \d{{1,2}}:\d{{2}}:\d{{2}}$', '') AS d FROM cash_cells
),
cash_ymd AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(d, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN CAST(split_part(d, '-', 1) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{4}}/\d{{1,2}}/\d{{1,2}}') THEN CAST(split_part(d, '/', 1) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{8}}') THEN CAST(substr(d, 1, 4) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{2}}/\d{{1,2}}/\d{{1,2}}') THEN 2000 + CAST(split_part(d, '/', 1) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN CAST(split_part(d, '/', 3) AS INTEGER)
    END AS y,
    CASE
      WHEN regexp_full_match(d, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN CAST(split_part(d, '-', 2) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{4}}/\d{{1,2}}/\d{{1,2}}') THEN CAST(split_part(d, '/', 2) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{8}}') THEN CAST(substr(d, 5, 2) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{2}}/\d{{1,2}}/\d{{1,2}}') THEN CAST(split_part(d, '/', 2) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN CAST(split_part(d, '/', 1) AS INTEGER)
    END AS m,
    CASE
      WHEN regexp_full_match(d, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN CAST(split_part(d, '-', 3) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{4}}/\d{{1,2}}/\d{{1,2}}') THEN CAST(split_part(d, '/', 3) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{8}}') THEN CAST(substr(d, 7, 2) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{2}}/\d{{1,2}}/\d{{1,2}}') THEN CAST(split_part(d, '/', 3) AS INTEGER)
      WHEN regexp_full_match(d, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN CAST(split_part(d, '/', 2) AS INTEGER)
    END AS dd
  FROM cash_day
),
cash_typed AS (
  SELECT *,
    CASE WHEN y >= 1 AND m BETWEEN 1 AND 12 AND dd >= 1
              AND dd <= day(last_day(make_date(y, m, 1)))
         THEN make_date(y, m, dd) END AS txn_date,
    CASE WHEN regexp_full_match(t_amount, '-?\d{{1,16}}(\.\d{{1,2}})?')
         THEN CAST(t_amount AS DECIMAL(18,2)) END AS amount,
    CASE WHEN lower(t_recurrent) = 'true' THEN true WHEN lower(t_recurrent) = 'false' THEN false
         WHEN regexp_full_match(t_recurrent, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(t_recurrent AS DOUBLE) <> 0 END AS is_recurrent,
    CASE WHEN lower(t_include) = 'true' THEN true WHEN lower(t_include) = 'false' THEN false
         WHEN regexp_full_match(t_include, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(t_include AS DOUBLE) <> 0 END AS is_included
  FROM cash_ymd
),
cash_parsed AS (
  SELECT *,
    CASE WHEN NOT known_book THEN 'unknown_book'
         WHEN t_date IS NOT NULL AND txn_date IS NULL THEN 'bad_date'
         WHEN t_amount IS NOT NULL AND amount IS NULL THEN 'bad_amount'
         WHEN (t_recurrent IS NOT NULL AND is_recurrent IS NULL)
           OR (t_include IS NOT NULL AND is_included IS NULL) THEN 'bad_flag'
    END AS reason
  FROM cash_typed
),
clean AS (
  SELECT ledger_id, txn_id, txn_date, amount, category, description, is_recurrent, is_included
  FROM cash_parsed WHERE reason IS NULL
),
kept AS (
  SELECT * FROM clean WHERE is_recurrent IN (true, false) AND is_included IN (true)
)"""

INGEST_CASH_SHEETS = f"WITH {CASH_BLOCKS} SELECT * FROM clean"

CASH_SHEET_REJECTS = f"""WITH {CASH_BLOCKS}
SELECT txn_id, ledger_id, reason, raw_date, raw_amount FROM cash_parsed WHERE reason IS NOT NULL"""

FLAG_FILTER = f"WITH {CASH_BLOCKS} SELECT * FROM kept"

CURRENT_MONTH_ROWS = f"""WITH {CASH_BLOCKS}
SELECT * FROM clean
WHERE year(txn_date) = year(DATE :as_of) AND month(txn_date) = month(DATE :as_of)"""

EXPENSE_ROWS = f"WITH {CASH_BLOCKS} SELECT * FROM clean WHERE amount < 0"

_HEADLINE = """
SELECT b.ledger_id,
  CAST(-coalesce(sum(CASE WHEN k.amount < 0 THEN k.amount END), 0) AS DECIMAL(28,2)) AS spent,
  CAST(coalesce(sum(k.amount), 0) AS DECIMAL(28,2)) AS balance
FROM cash_books b
LEFT JOIN kept k ON k.ledger_id = b.ledger_id
  AND year(k.txn_date) * 12 + month(k.txn_date) = {month_index}
GROUP BY b.ledger_id"""

CASH_MONTH_HEADLINE = f"WITH {CASH_BLOCKS} " + _HEADLINE.format(
    month_index="year(DATE :as_of) * 12 + month(DATE :as_of)"
)

PREVIOUS_MONTH_HEADLINE = f"WITH {CASH_BLOCKS} " + _HEADLINE.format(
    month_index="year(DATE :as_of) * 12 + month(DATE :as_of) - 1"
)

CASH_DASHBOARD = f"""WITH {CASH_BLOCKS}, headline AS ({_HEADLINE.format(
    month_index="year(DATE :as_of) * 12 + month(DATE :as_of)")})
SELECT h.ledger_id, CAST(date_trunc('month', DATE :as_of) AS DATE) AS month, h.spent, h.balance,
  b.currency || format('{{:,}}', CAST(round_even(h.spent, 0) AS BIGINT)) AS spent_text,
  b.currency || format('{{:,}}', CAST(round_even(h.balance, 0) AS BIGINT)) AS balance_text
FROM headline h JOIN books b ON b.ledger_id = h.ledger_id"""

MONTHLY_BALANCE = f"""WITH {CASH_BLOCKS}
SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
FROM kept WHERE txn_date IS NOT NULL GROUP BY 1, 2"""

MONTHLY_NET_SERIES = f"""WITH {CASH_BLOCKS},
observed AS (
  SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, sum(amount) AS net
  FROM kept WHERE txn_date IS NOT NULL GROUP BY 1, 2
),
spans AS (SELECT ledger_id, min(month) AS first_month, max(month) AS last_month FROM observed GROUP BY 1),
grid AS (
  SELECT s.ledger_id, CAST(g.generate_series AS DATE) AS month
  FROM spans s, generate_series(CAST(s.first_month AS TIMESTAMP), CAST(s.last_month AS TIMESTAMP), INTERVAL 1 MONTH) g
)
SELECT g.ledger_id, g.month, strftime(g.month, '%Y-%m') AS month_label,
  CAST(coalesce(o.net, 0) AS DECIMAL(28,2)) AS net
FROM grid g LEFT JOIN observed o ON o.ledger_id = g.ledger_id AND o.month = g.month"""

MONTHLY_NET_BY_INCLUDE = f"""WITH {CASH_BLOCKS}
SELECT ledger_id, last_day(txn_date) AS month_end, is_included,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
FROM clean
WHERE is_recurrent IS NOT NULL AND is_included IS NOT NULL AND txn_date IS NOT NULL
GROUP BY 1, 2, 3"""

MONTHLY_SUMMARY = f"""WITH {CASH_BLOCKS},
sums AS (
  SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS balance,
    CAST(sum(CASE WHEN amount < 0 THEN amount END) AS DECIMAL(28,2)) AS expenses
  FROM kept WHERE txn_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
)
SELECT ledger_id, month,
  CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY month DESC) AS INTEGER) AS recency,
  balance, expenses
FROM sums"""

RUNNING_BALANCE = f"""WITH {CASH_BLOCKS},
m AS (
  SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
  FROM kept WHERE txn_date IS NOT NULL GROUP BY 1, 2
)
SELECT ledger_id, month, net,
  CAST(sum(net) OVER (PARTITION BY ledger_id ORDER BY month) AS DECIMAL(38,2)) AS cumulative
FROM m"""

MONTHLY_AVERAGE_SPENDING = f"""WITH {CASH_BLOCKS},
s AS (
  SELECT ledger_id,
    (year(max(txn_date)) * 12 + month(max(txn_date))) - (year(min(txn_date)) * 12 + month(min(txn_date))) + 1 AS months,
    coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS neg,
    coalesce(sum(amount), 0) AS net
  FROM kept WHERE txn_date IS NOT NULL GROUP BY 1
)
SELECT ledger_id, CAST(months AS INTEGER) AS months,
  -CAST(neg AS DOUBLE) / months AS avg_spent, CAST(net AS DOUBLE) / months AS avg_net
FROM s"""

CATEGORY_MONTH_TOTALS = f"""WITH {CASH_BLOCKS}
SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, category,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
FROM kept WHERE txn_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3"""

EXPENSE_CATEGORY_MONTH_TOTALS = f"""WITH {CASH_BLOCKS}
SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, category,
  CAST(sum(amount) AS DECIMAL(28,2)) AS expenses
FROM kept WHERE txn_date IS NOT NULL AND category IS NOT NULL AND amount < 0 GROUP BY 1, 2, 3"""

CATEGORY_WITH_BALANCE = f"""WITH {CASH_BLOCKS},
cells AS (
  SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, category,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
  FROM kept WHERE txn_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3
),
bal AS (
  SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS month_balance
  FROM kept WHERE txn_date IS NOT NULL GROUP BY 1, 2
)
SELECT c.ledger_id, c.month, c.category, c.net, b.month_balance
FROM cells c LEFT JOIN bal b ON b.ledger_id = c.ledger_id AND b.month = c.month"""

CATEGORY_HEATMAP_CELLS = f"""WITH {CASH_BLOCKS},
cells AS (
  SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, category,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
  FROM kept WHERE txn_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3
),
scale AS (SELECT ledger_id, min(net) AS lo, max(net) AS hi FROM cells GROUP BY 1)
SELECT c.ledger_id, c.month, c.category, c.net,
  CASE WHEN s.hi <> s.lo THEN CAST(c.net - s.lo AS DOUBLE) / CAST(s.hi - s.lo AS DOUBLE) END AS scaled
FROM cells c JOIN scale s ON s.ledger_id = c.ledger_id"""

RECURRING_SPEND_SHARE = f"""WITH {CASH_BLOCKS},
s AS (
  SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
    CAST(-coalesce(sum(amount) FILTER (WHERE is_recurrent), 0) AS DECIMAL(28,2)) AS recurring,
    CAST(-coalesce(sum(amount) FILTER (WHERE NOT is_recurrent), 0) AS DECIMAL(28,2)) AS one_off
  FROM kept WHERE txn_date IS NOT NULL AND amount < 0 GROUP BY 1, 2
)
SELECT *, CASE WHEN recurring + one_off <> 0
               THEN CAST(recurring AS DOUBLE) / CAST(recurring + one_off AS DOUBLE) END AS recurring_share
FROM s"""
