"""Reference SQL for what the stored jobs read back, written independently for DuckDB."""

from ledgerwise.plans.cash_reports_sql import CASH_BLOCKS
from ledgerwise.plans.portfolio_reports_sql import HOLDING_BLOCKS
from ledgerwise.plans.updates_sql import HOLDING_SUBMISSION_BLOCKS, SUBMISSION_BLOCKS

_MERGED = """
log AS (SELECT DISTINCT * FROM cash_edits),
winner AS (SELECT * FROM log l WHERE l.seq = (SELECT max(seq) FROM log m WHERE m.txn_id = l.txn_id)),
merged AS (
  SELECT * FROM {base} WHERE txn_id NOT IN (SELECT txn_id FROM winner)
  UNION ALL
  SELECT ledger_id, txn_id, txn_date, amount, category, description,
    coalesce(is_recurrent, true), coalesce(is_included, true)
  FROM winner WHERE op <> 'delete'
)"""

NIGHTLY_CASH_REFRESH = f"""WITH {CASH_BLOCKS}, {SUBMISSION_BLOCKS},
appended AS (
  SELECT g.* FROM signed g JOIN entry_checks c ON c.entry_id = g.txn_id
  WHERE c.reason IS NULL AND g.txn_id NOT IN (SELECT txn_id FROM clean)
),
base AS (SELECT * FROM clean UNION ALL SELECT * FROM appended),
{_MERGED.format(base="base")}
SELECT * FROM merged"""

REWRITE_BOOKS = f"""WITH {CASH_BLOCKS}, {_MERGED.format(base="clean")}
SELECT ledger_id,
  CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY txn_date ASC NULLS LAST, txn_id) AS INTEGER) AS row_order,
  txn_id, strftime(txn_date, '%Y-%m-%d') AS date, amount, category, description,
  CAST(is_recurrent AS INTEGER) AS recurrent, CAST(is_included AS INTEGER) AS include
FROM merged"""

INCREMENTAL_MONTHLY_TOTALS = f"""WITH {CASH_BLOCKS}, {_MERGED.format(base="clean")}
SELECT ledger_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS net
FROM merged
WHERE txn_date IS NOT NULL AND is_recurrent IN (true, false) AND is_included IN (true)
GROUP BY 1, 2"""

_MERGED_POSITIONS = """
hlog AS (SELECT DISTINCT * FROM holding_edits),
hwinner AS (SELECT * FROM hlog l WHERE l.seq = (SELECT max(seq) FROM hlog m WHERE m.position_id = l.position_id)),
hmerged AS (
  SELECT * FROM {base} WHERE position_id NOT IN (SELECT position_id FROM hwinner)
  UNION ALL
  SELECT ledger_id, position_id, investment, platform, asset_type, opening_date, amount_opening,
    closing_date, amount_closing, comments
  FROM hwinner WHERE op <> 'delete'
)"""

NIGHTLY_PORTFOLIO_REFRESH = f"""WITH {HOLDING_BLOCKS}, {HOLDING_SUBMISSION_BLOCKS},
happended AS (
  SELECT r.* FROM hrows r JOIN hchecks c ON c.entry_id = r.position_id
  WHERE c.reason IS NULL AND r.position_id NOT IN (SELECT position_id FROM positions)
),
hbase AS (SELECT * FROM positions UNION ALL SELECT * FROM happended),
{_MERGED_POSITIONS.format(base="hbase")}
SELECT * FROM hmerged"""

REWRITE_PORTFOLIOS = f"""WITH {HOLDING_BLOCKS}, {_MERGED_POSITIONS.format(base="positions")}
SELECT ledger_id,
  CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY opening_date ASC NULLS LAST, position_id) AS INTEGER) AS row_order,
  position_id, investment, platform, asset_type, strftime(opening_date, '%Y-%m-%d') AS opening_date,
  amount_opening, strftime(closing_date, '%Y-%m-%d') AS closing_date, amount_closing, comments
FROM hmerged"""

MASKED_SHARE_EXPORT = f"""WITH {CASH_BLOCKS}
SELECT ledger_id, txn_id, txn_date,
  CAST(amount AS DOUBLE) * (CAST(('0x' || substr(md5(:salt || ':' || CAST(txn_id AS VARCHAR)), 1, 8)) AS BIGINT)
                            / 4294967296.0) AS amount,
  category, is_recurrent, is_included
FROM clean"""

STREAM_MONTH_HEADLINE = f"""WITH {CASH_BLOCKS}, {SUBMISSION_BLOCKS},
appended AS (
  SELECT g.* FROM signed g JOIN entry_checks c ON c.entry_id = g.txn_id
  WHERE c.reason IS NULL AND g.txn_id NOT IN (SELECT txn_id FROM clean)
),
all_kept AS (
  SELECT * FROM kept
  UNION ALL
  SELECT * FROM appended WHERE is_recurrent IN (true, false) AND is_included IN (true)
)
SELECT b.ledger_id,
  CAST(-coalesce(sum(CASE WHEN k.amount < 0 THEN k.amount END), 0) AS DECIMAL(28,2)) AS spent,
  CAST(coalesce(sum(k.amount), 0) AS DECIMAL(28,2)) AS balance
FROM cash_books b
LEFT JOIN all_kept k ON k.ledger_id = b.ledger_id
  AND year(k.txn_date) = year(DATE :as_of) AND month(k.txn_date) = month(DATE :as_of)
GROUP BY b.ledger_id"""
