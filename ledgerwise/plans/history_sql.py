"""Reference SQL for the history queries, written independently for DuckDB over the stored tables."""

from ledgerwise.plans.cash_reports_sql import CASH_BLOCKS
from ledgerwise.plans.portfolio_reports_sql import HOLDING_BLOCKS
from ledgerwise.plans.updates_sql import SUBMISSION_BLOCKS

_KNOWN = """
appended_{n} AS (
  SELECT g.* FROM signed g JOIN entry_checks c ON c.entry_id = g.txn_id JOIN subs s ON s.entry_id = g.txn_id
  WHERE c.reason IS NULL AND s.entered_at < TIMESTAMPTZ {at} AND g.txn_id NOT IN (SELECT txn_id FROM clean)
),
log_{n} AS (SELECT DISTINCT * FROM cash_edits WHERE edited_at < TIMESTAMPTZ {at}),
winner_{n} AS (SELECT * FROM log_{n} l WHERE l.seq = (SELECT max(seq) FROM log_{n} m WHERE m.txn_id = l.txn_id)),
known_{n} AS (
  SELECT * FROM (SELECT * FROM clean UNION ALL SELECT * FROM appended_{n}) WHERE txn_id NOT IN (SELECT txn_id FROM winner_{n})
  UNION ALL
  SELECT ledger_id, txn_id, txn_date, amount, category, description, coalesce(is_recurrent, true), coalesce(is_included, true)
  FROM winner_{n} WHERE op <> 'delete'
),
net_{n} AS (
  SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, coalesce(sum(amount), 0) AS net
  FROM known_{n} WHERE is_recurrent IS NOT NULL AND is_included AND txn_date IS NOT NULL GROUP BY 1, 2
)"""

# ``:first`` and ``:second`` stand for the instants as quoted text with their offset.
RESTATED_MONTHS = f"""WITH {CASH_BLOCKS}, {SUBMISSION_BLOCKS},
{_KNOWN.format(n=1, at=":first")}, {_KNOWN.format(n=2, at=":second")}
SELECT ledger_id, month, CAST(coalesce(a.net, 0) AS DECIMAL(28,2)) AS net_first, CAST(coalesce(b.net, 0) AS DECIMAL(28,2)) AS net_second,
  CAST(coalesce(b.net, 0) - coalesce(a.net, 0) AS DECIMAL(29,2)) AS change
FROM net_1 a FULL JOIN net_2 b USING (ledger_id, month)
WHERE coalesce(a.net, 0) <> coalesce(b.net, 0) AND ledger_id IN (SELECT ledger_id FROM cash_books)
  AND month + INTERVAL 1 MONTH <= CAST(TIMESTAMPTZ :first AS TIMESTAMP)"""

PORTFOLIO_VALUE_SERIES = f"""WITH {HOLDING_BLOCKS},
dated AS (
  SELECT ledger_id, date_trunc('month', opening_date) AS o, date_trunc('month', closing_date) AS c, amount_opening AS amount,
    greatest(opening_date, coalesce(closing_date, opening_date)) AS last_day
  FROM positions WHERE opening_date IS NOT NULL
),
spans AS (SELECT ledger_id, min(o) AS lo, date_trunc('month', max(last_day)) AS hi FROM dated GROUP BY 1),
months AS (SELECT ledger_id, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS month FROM spans)
SELECT m.ledger_id, CAST(m.month AS DATE) AS month, count(d.o) AS n_open, CAST(coalesce(sum(d.amount), 0) AS DECIMAL(28,2)) AS capital
FROM months m LEFT JOIN dated d ON d.ledger_id = m.ledger_id AND d.o <= m.month AND (d.c IS NULL OR d.c > m.month)
GROUP BY 1, 2"""

BUDGET_OVERRUN_MONTHS = f"""WITH {CASH_BLOCKS},
months AS (
  SELECT ledger_id, category, CAST(date_trunc('month', txn_date) AS DATE) AS month, CAST(-sum(amount) AS DECIMAL(28,2)) AS spent
  FROM kept WHERE amount < 0 AND txn_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3
),
pairs AS (
  SELECT a.*, b.spent AS earlier, row_number() OVER (PARTITION BY a.ledger_id, a.category, a.month ORDER BY b.spent) AS place,
    count(*) OVER (PARTITION BY a.ledger_id, a.category, a.month) AS n
  FROM months a JOIN months b ON b.ledger_id = a.ledger_id AND b.category = a.category
    AND b.month < a.month AND b.month >= a.month - INTERVAL 12 MONTH
),
medians AS (
  SELECT ledger_id, category, month, spent, CAST(sum(earlier) AS DECIMAL(34,3)) * CAST(CASE WHEN n % 2 = 0 THEN 0.5 ELSE 1 END AS DECIMAL(2,1)) AS median
  FROM pairs WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY ledger_id, category, month, spent, n
)
SELECT ledger_id, category, month, spent, CAST(median AS DECIMAL(30,3)) AS trailing_median FROM medians WHERE spent > median"""

TOP_PAYEES = rf"""WITH {CASH_BLOCKS},
payees AS (
  SELECT ledger_id, lower(regexp_replace(nfc_normalize(description), '^[\t\n\v\f\r ]+|[\t\n\v\f\r ]+$', '', 'g')) AS payee,
    CAST(-sum(amount) AS DECIMAL(28,2)) AS spent, count(*) AS n_rows
  FROM kept WHERE amount < 0 AND NOT regexp_full_match(description, '[\t\n\v\f\r ]*') GROUP BY 1, 2
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY ledger_id ORDER BY spent DESC) AS INTEGER) AS payee_rank FROM payees)
SELECT ledger_id, payee, payee_rank, spent, n_rows FROM ranked WHERE payee_rank <= 10"""

# Half-even rounding in whole cents: the remainder decides, and a half goes to the even neighbour.
_CENTS = "CAST({a} * 100 AS HUGEINT)"
_ROUNDED = ("(({c} - ((({c} % {u}) + {u}) % {u})) // {u} + CASE WHEN 2 * ((({c} % {u}) + {u}) % {u}) > {u}"
            " OR (2 * ((({c} % {u}) + {u}) % {u}) = {u} AND (({c} - ((({c} % {u}) + {u}) % {u})) // {u}) % 2 <> 0) THEN 1 ELSE 0 END)")


def _rounded(amount: str, cents: int) -> str:
    return _ROUNDED.format(c=_CENTS.format(a=amount), u=cents)


EDIT_GRID_TEXT = f"""WITH {CASH_BLOCKS}, {HOLDING_BLOCKS}
SELECT ledger_id, txn_id AS row_id, currency || ' ' || CAST(CAST({_rounded("amount", 10)} * 0.1 AS DECIMAL(30,1)) AS VARCHAR) AS amount_text,
  NULL AS opening_text, NULL AS closing_text, NULL AS months_text
FROM clean JOIN (SELECT ledger_id, currency FROM books) USING (ledger_id)
UNION ALL
SELECT ledger_id, position_id, NULL, currency || ' ' || CAST({_rounded("amount_opening", 100)} AS VARCHAR),
  currency || ' ' || CAST({_rounded("amount_closing", 100)} AS VARCHAR),
  CAST(CAST(round((closing_date - opening_date) / 3.0) * 0.1 AS DECIMAL(18,1)) AS VARCHAR)
FROM positions JOIN (SELECT ledger_id, currency FROM books) USING (ledger_id)"""

# ``:first_label`` and ``:second_label`` are the chosen labels as quoted text.
CHOSEN_BOOKS_REPORT = f"""WITH {CASH_BLOCKS}, {HOLDING_BLOCKS},
chosen AS (SELECT * FROM books WHERE label IN (:first_label, :second_label)),
spans AS (
  SELECT ledger_id, date_trunc('month', min(txn_date)) AS lo, date_trunc('month', max(txn_date)) AS hi
  FROM kept WHERE txn_date IS NOT NULL GROUP BY 1
),
months AS (SELECT ledger_id, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS month FROM spans),
cash AS (
  SELECT m.ledger_id, m.month, -coalesce(sum(CASE WHEN k.amount < 0 THEN k.amount END), 0) AS spent, coalesce(sum(k.amount), 0) AS balance
  FROM months m LEFT JOIN kept k ON k.ledger_id = m.ledger_id AND date_trunc('month', k.txn_date) = m.month GROUP BY 1, 2
),
flows AS (
  SELECT ledger_id, month, coalesce(sum(i), 0) AS invested, coalesce(sum(r), 0) AS received FROM (
    SELECT ledger_id, date_trunc('month', opening_date) AS month, amount_opening AS i, NULL AS r FROM positions
    UNION ALL SELECT ledger_id, date_trunc('month', closing_date), NULL, amount_closing FROM positions)
  WHERE month IS NOT NULL GROUP BY 1, 2
)
SELECT c.ledger_id, c.label, c.kind, c.currency, CAST(h.month AS DATE) AS month, CAST(h.spent AS DECIMAL(28,2)), CAST(h.balance AS DECIMAL(28,2)),
  CAST(h.invested AS DECIMAL(28,2)), CAST(h.received AS DECIMAL(28,2))
FROM chosen c JOIN (SELECT ledger_id, month, spent, balance, NULL AS invested, NULL AS received FROM cash
  UNION ALL SELECT ledger_id, month, NULL, NULL, invested, received FROM flows) h ON h.ledger_id = c.ledger_id"""
