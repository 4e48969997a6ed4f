"""Reference SQL for the submission, edit-log, ordering and quality queries,
written independently for DuckDB over the stored tables."""

from ledgerwise.plans.cash_reports_sql import CASH_BLOCKS
from ledgerwise.plans.portfolio_reports_sql import HOLDING_BLOCKS

SUBMISSION_BLOCKS = """
subs AS (SELECT DISTINCT ON (entry_id) * FROM cash_entries ORDER BY entry_id),
domain AS (SELECT ledger_id, category, bool_or(default_income) AS default_income FROM book_categories GROUP BY 1, 2),
signed AS (
  SELECT s.ledger_id, s.entry_id AS txn_id, s.txn_date,
    CAST(CASE WHEN CASE WHEN lower(s.direction) = 'income' THEN true
                        WHEN lower(s.direction) = 'expense' THEN false
                        ELSE coalesce(d.default_income, false) END
              THEN s.amount ELSE -s.amount END AS DECIMAL(18,2)) AS amount,
    s.category, s.description,
    coalesce(s.is_recurrent, true) AS is_recurrent, coalesce(s.is_included, true) AS is_included
  FROM subs s LEFT JOIN domain d ON d.ledger_id = s.ledger_id AND d.category = s.category
),
entry_checks AS (
  SELECT s.entry_id, s.ledger_id, s.category,
    CASE WHEN s.ledger_id NOT IN (SELECT ledger_id FROM books WHERE kind = 'cash') THEN 'unknown_book'
         WHEN NOT EXISTS (SELECT 1 FROM domain d WHERE d.ledger_id = s.ledger_id AND d.category = s.category)
         THEN 'bad_category' END AS reason
  FROM subs s
)"""

CASH_ENTRIES_TO_ROWS = f"WITH {SUBMISSION_BLOCKS} SELECT * FROM signed"

CASH_ENTRY_REJECTS = f"""WITH {SUBMISSION_BLOCKS}
SELECT entry_id, ledger_id, category, reason FROM entry_checks WHERE reason IS NOT NULL"""

APPLY_CASH_ENTRIES = f"""WITH {CASH_BLOCKS}, {SUBMISSION_BLOCKS}
SELECT g.* FROM signed g JOIN entry_checks c ON c.entry_id = g.txn_id
WHERE c.reason IS NULL AND g.txn_id NOT IN (SELECT txn_id FROM clean)"""

HOLDING_SUBMISSION_BLOCKS = """
hsubs AS (SELECT DISTINCT ON (entry_id) * FROM holding_entries ORDER BY entry_id),
hrows AS (
  SELECT ledger_id, entry_id AS position_id, investment, platform, asset_type, opening_date, amount_opening,
    CAST(NULL AS DATE) AS closing_date, CAST(NULL AS DECIMAL(18,2)) AS amount_closing, comments
  FROM hsubs
),
hchecks AS (
  SELECT s.entry_id, s.ledger_id, s.asset_type,
    CASE WHEN s.ledger_id NOT IN (SELECT ledger_id FROM books WHERE kind = 'positions') THEN 'unknown_book'
         WHEN NOT EXISTS (SELECT 1 FROM book_categories d WHERE d.ledger_id = s.ledger_id AND d.category = s.asset_type)
         THEN 'bad_type' END AS reason
  FROM hsubs s
)"""

HOLDING_ENTRIES_TO_ROWS = f"WITH {HOLDING_SUBMISSION_BLOCKS} SELECT * FROM hrows"

HOLDING_ENTRY_REJECTS = f"""WITH {HOLDING_SUBMISSION_BLOCKS}
SELECT entry_id, ledger_id, asset_type, reason FROM hchecks WHERE reason IS NOT NULL"""

APPLY_HOLDING_ENTRIES = f"""WITH {HOLDING_BLOCKS}, {HOLDING_SUBMISSION_BLOCKS}
SELECT r.* FROM hrows r JOIN hchecks c ON c.entry_id = r.position_id
WHERE c.reason IS NULL AND r.position_id NOT IN (SELECT position_id FROM positions)"""

_CASH_MERGE = """
log AS (SELECT DISTINCT * FROM cash_edits {where}),
winner AS (
  SELECT * FROM log l WHERE l.seq = (SELECT max(seq) FROM log m WHERE m.txn_id = l.txn_id)
),
merged AS (
  SELECT * FROM clean WHERE txn_id NOT IN (SELECT txn_id FROM winner)
  UNION ALL
  SELECT ledger_id, txn_id, txn_date, amount, category, description,
    coalesce(is_recurrent, true), coalesce(is_included, true)
  FROM winner WHERE op <> 'delete'
)"""

APPLY_CASH_EDITS = f"WITH {CASH_BLOCKS}, {_CASH_MERGE.format(where='')} SELECT * FROM merged"

LEDGER_AS_OF_SEQ = f"WITH {CASH_BLOCKS}, {_CASH_MERGE.format(where='WHERE seq <= :upto_seq')} SELECT * FROM merged"

APPLY_HOLDING_EDITS = f"""WITH {HOLDING_BLOCKS},
log AS (SELECT DISTINCT * FROM holding_edits),
winner AS (SELECT * FROM log l WHERE l.seq = (SELECT max(seq) FROM log m WHERE m.position_id = l.position_id))
SELECT * FROM positions WHERE position_id NOT IN (SELECT position_id FROM winner)
UNION ALL
SELECT ledger_id, position_id, investment, platform, asset_type, opening_date, amount_opening,
  closing_date, amount_closing, comments
FROM winner WHERE op <> 'delete'"""

_OUTCOMES = """
log AS (SELECT DISTINCT seq, {key}, op FROM {edits})
SELECT l.seq, l.{key}, l.op,
  CASE WHEN EXISTS (SELECT 1 FROM log h WHERE h.{key} = l.{key} AND h.seq > l.seq) THEN 'superseded'
       WHEN l.op = 'delete'
        AND l.{key} NOT IN (SELECT {key} FROM {table})
        AND NOT EXISTS (SELECT 1 FROM log u WHERE u.{key} = l.{key} AND u.seq < l.seq AND u.op <> 'delete')
       THEN 'no_target'
       ELSE 'applied' END AS outcome
FROM log l"""

CASH_EDIT_OUTCOMES = f"WITH {CASH_BLOCKS}, " + _OUTCOMES.format(key="txn_id", edits="cash_edits", table="clean")

HOLDING_EDIT_OUTCOMES = f"WITH {HOLDING_BLOCKS}, " + _OUTCOMES.format(
    key="position_id", edits="holding_edits", table="positions"
)

LEDGER_DISPLAY_ORDER = f"""WITH {CASH_BLOCKS}
SELECT ledger_id,
  CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY txn_date DESC NULLS LAST, txn_id) AS INTEGER) AS display_rank,
  txn_id, txn_date, amount, category, description,
  coalesce(is_recurrent, true) AS is_recurrent, coalesce(is_included, true) AS is_included
FROM clean"""

HOLDING_DISPLAY_ORDER = f"""WITH {HOLDING_BLOCKS}
SELECT ledger_id,
  CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY opening_date DESC NULLS LAST, position_id) AS INTEGER) AS display_rank,
  position_id, investment, asset_type, opening_date, amount_opening, closing_date, amount_closing
FROM positions"""

INVALID_CASH_CATEGORIES = f"""WITH {CASH_BLOCKS}
SELECT c.ledger_id, c.txn_id, c.category FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM book_categories d WHERE d.ledger_id = c.ledger_id AND d.category = c.category)"""

INVALID_ASSET_TYPES = f"""WITH {HOLDING_BLOCKS}
SELECT p.ledger_id, p.position_id, p.asset_type FROM positions p
WHERE NOT EXISTS (SELECT 1 FROM book_categories d WHERE d.ledger_id = p.ledger_id AND d.category = p.asset_type)"""

BOOK_CATEGORY_DOMAIN = """
WITH d AS (SELECT DISTINCT ON (ledger_id, category) * FROM book_categories ORDER BY ledger_id, category)
SELECT b.ledger_id, b.kind,
  coalesce((SELECT list(category ORDER BY ordinal, category) FROM d WHERE d.ledger_id = b.ledger_id), []) AS categories,
  coalesce((SELECT list(category ORDER BY ordinal, category) FROM d WHERE d.ledger_id = b.ledger_id AND d.default_income), [])
    AS income_categories
FROM books b"""

RESOLVE_BOOKS = """
SELECT ledger_id, label, kind, n_cols, currency FROM books
WHERE label IN ('Household shared book', 'Family portfolio')"""

SUSPECTED_DOUBLE_ENTRIES = f"""WITH {CASH_BLOCKS}
SELECT ledger_id, txn_date, amount, category, description, count(*) AS n_rows, list(txn_id ORDER BY txn_id) AS txn_ids
FROM clean GROUP BY ledger_id, txn_date, amount, category, description HAVING count(*) >= 2"""

LATE_ENTRIES_REPORT = """
WITH subs AS (SELECT DISTINCT ON (entry_id) * FROM cash_entries ORDER BY entry_id),
m AS (
  SELECT entry_id, ledger_id, txn_date, entered_at,
    CAST((year(timezone('UTC', entered_at)) * 12 + month(timezone('UTC', entered_at)))
       - (year(txn_date) * 12 + month(txn_date)) AS INTEGER) AS months_late
  FROM subs
)
SELECT * FROM m WHERE months_late >= 1"""

BOOK_PROFILE = f"""WITH {CASH_BLOCKS}, {HOLDING_BLOCKS},
cash_raw AS (
  SELECT ledger_id, count(*) AS raw_rows FROM cash_rows GROUP BY 1
),
cash_stat AS (
  SELECT ledger_id, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows,
    count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
    min(txn_date) FILTER (WHERE reason IS NULL) AS first_date, max(txn_date) FILTER (WHERE reason IS NULL) AS last_date
  FROM cash_parsed GROUP BY 1
),
cash_off AS (
  SELECT c.ledger_id, count(*) AS off_domain_rows FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM book_categories d WHERE d.ledger_id = c.ledger_id AND d.category = c.category)
  GROUP BY 1
),
hold_raw AS (SELECT ledger_id, count(*) AS raw_rows FROM holding_rows GROUP BY 1),
hold_stat AS (
  SELECT ledger_id, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows,
    count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
    min(open_d) FILTER (WHERE reason IS NULL) AS first_date, max(open_d) FILTER (WHERE reason IS NULL) AS last_date
  FROM holding_parsed GROUP BY 1
),
hold_off AS (
  SELECT p.ledger_id, count(*) AS off_domain_rows FROM positions p
  WHERE NOT EXISTS (SELECT 1 FROM book_categories d WHERE d.ledger_id = p.ledger_id AND d.category = p.asset_type)
  GROUP BY 1
),
prof AS (
  SELECT b.ledger_id, b.kind,
    coalesce(r.raw_rows, 0) AS raw_rows, coalesce(s.rejected_rows, 0) AS rejected_rows,
    coalesce(s.clean_rows, 0) AS clean_rows, s.first_date, s.last_date, coalesce(o.off_domain_rows, 0) AS off_domain_rows
  FROM books b
  LEFT JOIN cash_raw r ON r.ledger_id = b.ledger_id LEFT JOIN cash_stat s ON s.ledger_id = b.ledger_id
  LEFT JOIN cash_off o ON o.ledger_id = b.ledger_id
  WHERE b.kind = 'cash'
  UNION ALL
  SELECT b.ledger_id, b.kind,
    coalesce(r.raw_rows, 0), coalesce(s.rejected_rows, 0), coalesce(s.clean_rows, 0), s.first_date, s.last_date,
    coalesce(o.off_domain_rows, 0)
  FROM books b
  LEFT JOIN hold_raw r ON r.ledger_id = b.ledger_id LEFT JOIN hold_stat s ON s.ledger_id = b.ledger_id
  LEFT JOIN hold_off o ON o.ledger_id = b.ledger_id
  WHERE b.kind = 'positions'
)
SELECT ledger_id, kind, CAST(raw_rows AS BIGINT) AS raw_rows,
  CAST(raw_rows - rejected_rows - clean_rows AS BIGINT) AS blank_rows,
  CAST(rejected_rows AS BIGINT) AS rejected_rows, CAST(clean_rows AS BIGINT) AS clean_rows,
  first_date, last_date, CAST(off_domain_rows AS BIGINT) AS off_domain_rows
FROM prof"""
