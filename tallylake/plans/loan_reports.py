"""Loan reports run from the input tables, each stated once more in SQL where its
result can be stated exactly.

Every function takes a session and the folder of input tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
(DuckDB dialect) over the input tables as views; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import clean_book as cb
from tallylake.operators import loan_book as lb
from tallylake.operators import lifetime_default as ld
from tallylake.operators import loan_history as lh
from tallylake.operators import tracker as tr
from tallylake.operators.tracker import CURRENT_ROWS_SQL
from tallylake.sources import tables as tb
from tallylake.sources.lake import Lake
from tallylake.sources.workspace import fresh_folder


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.loan_snapshots(spark, tables_dir)


# Readable amount text, as a DuckDB full-match pattern.
PLAIN_DECIMAL_RE = r"'-?[0-9]+(\.[0-9]+)?'"

LANDED_STEPS_SQL = """
dates AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev,
         row_number() OVER (ORDER BY run_date) AS idx
  FROM (SELECT DISTINCT run_date FROM loan_snapshots)
)"""

DAILY_SQL = """
daily AS (SELECT loan_category, run_date, count(*) AS c FROM current_rows GROUP BY ALL)"""


def loan_tracker_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts per category after folding case, blanks and Unicode form."""
    return tr.normalized_daily_counts(_snapshots(spark, tables_dir))


LOAN_TRACKER_NORMALIZED_SQL = tr.NORMALIZED_DAILY_COUNTS_SQL


def loan_category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw category spelling with its normalised form and row count."""
    return tr.category_variants(_snapshots(spark, tables_dir))


LOAN_CATEGORY_VARIANTS_SQL = tr.CATEGORY_VARIANTS_SQL


def loan_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of the day's rows."""
    return lb.category_share(_snapshots(spark, tables_dir))


LOAN_CATEGORY_SHARE_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {DAILY_SQL}
SELECT run_date, loan_category, c AS count, c / sum(c) OVER (PARTITION BY run_date) AS share FROM daily
"""


def loan_interest_accrual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest earned per month and category, accrued daily."""
    return lb.interest_accrual(_snapshots(spark, tables_dir))


LOAN_INTEREST_ACCRUAL_SQL = f"""
WITH {CURRENT_ROWS_SQL},
dates AS (
  SELECT run_date, CAST(run_date AS DATE) AS d, lead(CAST(run_date AS DATE)) OVER (ORDER BY run_date) AS n
  FROM (SELECT DISTINCT run_date FROM loan_snapshots)
),
days AS (SELECT run_date, unnest(generate_series(d, coalesce(n - 1, d), INTERVAL 1 DAY)) AS day FROM dates),
book AS (
  SELECT *, CASE WHEN regexp_full_match(balance, {PLAIN_DECIMAL_RE}) AND regexp_full_match(interest_rate, {PLAIN_DECIMAL_RE})
                 THEN CAST(balance AS DOUBLE) * CAST(interest_rate AS DOUBLE) / 100 / 365 END AS earned
  FROM (SELECT DISTINCT * FROM current_rows)
)
SELECT strftime(day, '%Y-%m') AS month, loan_category, coalesce(sum(earned), 0) AS interest, count(*) AS loan_days,
       count(*) - count(earned) AS unpriced_days
FROM book JOIN days USING (run_date) GROUP BY ALL
"""


def loan_category_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each category's count from the previous landed run date."""
    return lb.category_day_change(_snapshots(spark, tables_dir))


LOAN_CATEGORY_DAY_CHANGE_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {DAILY_SQL}, {LANDED_STEPS_SQL},
keys AS (
  SELECT loan_category, run_date FROM daily
  UNION
  SELECT daily.loan_category, dates.run_date FROM daily JOIN dates ON daily.run_date = dates.prev
)
SELECT k.loan_category, k.run_date, coalesce(t.c, 0) AS count,
       CASE WHEN d.prev IS NOT NULL THEN coalesce(p.c, 0) END AS previous_count,
       coalesce(t.c, 0) - CASE WHEN d.prev IS NOT NULL THEN coalesce(p.c, 0) END AS change
FROM keys k JOIN dates d ON k.run_date = d.run_date
LEFT JOIN daily t ON t.loan_category IS NOT DISTINCT FROM k.loan_category AND t.run_date = k.run_date
LEFT JOIN daily p ON p.loan_category IS NOT DISTINCT FROM k.loan_category AND p.run_date = d.prev
"""


def loan_category_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling average of each category's daily count."""
    return lb.category_rolling_7d(_snapshots(spark, tables_dir))


LOAN_CATEGORY_ROLLING_7D_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {DAILY_SQL},
days AS (SELECT DISTINCT run_date FROM loan_snapshots),
w AS (
  SELECT e.run_date AS d_end, s.run_date AS d_in FROM days e JOIN days s
  ON CAST(s.run_date AS DATE) BETWEEN CAST(e.run_date AS DATE) - 6 AND CAST(e.run_date AS DATE)
),
sizes AS (SELECT d_end, count(*) AS n FROM w GROUP BY d_end)
SELECT daily.loan_category, w.d_end AS run_date, CAST(sizes.n AS INTEGER) AS days_in_window,
       sum(daily.c) / sizes.n AS avg_count_7d
FROM w JOIN daily ON daily.run_date = w.d_in JOIN sizes ON sizes.d_end = w.d_end
GROUP BY daily.loan_category, w.d_end, sizes.n
"""


def loan_category_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and largest daily count per category per calendar week."""
    return lb.category_weekly(_snapshots(spark, tables_dir))


LOAN_CATEGORY_WEEKLY_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {DAILY_SQL},
days AS (
  SELECT strftime(date_trunc('week', CAST(run_date AS DATE)), '%Y-%m-%d') AS week_start, count(*) AS n
  FROM (SELECT DISTINCT run_date FROM loan_snapshots) GROUP BY 1
),
per_week AS (
  SELECT strftime(date_trunc('week', CAST(run_date AS DATE)), '%Y-%m-%d') AS week_start, loan_category,
         sum(c) AS total, max(c) AS mx
  FROM daily GROUP BY 1, 2
)
SELECT w.week_start, w.loan_category, CAST(days.n AS INTEGER) AS landed_days, w.total / days.n AS avg_count,
       w.mx AS max_count
FROM per_week w JOIN days USING (week_start)
"""


def loan_category_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed dates on which an active reference category has no rows."""
    return lb.category_missing_days(_snapshots(spark, tables_dir), tb.loan_category_codes(spark, tables_dir))


LOAN_CATEGORY_MISSING_DAYS_SQL = f"""
WITH {CURRENT_ROWS_SQL}, days AS (SELECT DISTINCT run_date FROM loan_snapshots)
SELECT c.loan_category, days.run_date FROM loan_category_codes c CROSS JOIN days
WHERE (c.retired_on IS NULL OR c.retired_on > CAST(days.run_date AS DATE))
  AND NOT EXISTS (
    SELECT 1 FROM current_rows r WHERE r.run_date = days.run_date AND r.loan_category = c.loan_category)
"""


def loan_unknown_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per run date whose category is missing or not a reference code."""
    return lb.unknown_categories(_snapshots(spark, tables_dir), tb.loan_category_codes(spark, tables_dir))


LOAN_UNKNOWN_CATEGORIES_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT run_date, loan_category, count(*) AS rows FROM current_rows
WHERE loan_category IS NULL OR loan_category NOT IN (SELECT loan_category FROM loan_category_codes)
GROUP BY ALL
"""


def loan_book_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal and outstanding balance per category and date."""
    return lb.book_by_category(_snapshots(spark, tables_dir))


LOAN_BOOK_BY_CATEGORY_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT run_date, loan_category, count(*) AS rows,
  CAST(sum(CASE WHEN regexp_full_match(amount, {PLAIN_DECIMAL_RE})
           THEN TRY_CAST(amount AS DECIMAL(38,16)) END) AS DECIMAL(22,2)) AS amount_total,
  CAST(sum(CASE WHEN regexp_full_match(balance, {PLAIN_DECIMAL_RE})
           THEN TRY_CAST(balance AS DECIMAL(38,16)) END) AS DECIMAL(22,2)) AS balance_total,
  count(*) FILTER (WHERE amount IS NULL OR NOT regexp_full_match(amount, {PLAIN_DECIMAL_RE})) AS unreadable_amounts
FROM current_rows GROUP BY ALL
"""


def loan_branch_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per branch and category, per branch, and in total, per run date."""
    return lb.branch_category_rollup(_snapshots(spark, tables_dir))


LOAN_BRANCH_CATEGORY_ROLLUP_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT run_date,
  CASE grouping(branch_code, loan_category) WHEN 0 THEN 'detail' WHEN 1 THEN 'branch' ELSE 'total' END AS level,
  branch_code, loan_category, count(*) AS rows
FROM current_rows
GROUP BY GROUPING SETS ((run_date, branch_code, loan_category), (run_date, branch_code), (run_date))
"""


def top_customers_by_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 borrowers with the largest balance on the latest landed run date."""
    return lb.top_customers_by_exposure(_snapshots(spark, tables_dir), 100)


TOP_CUSTOMERS_BY_EXPOSURE_SQL = f"""
WITH {CURRENT_ROWS_SQL},
x AS (
  SELECT customer_id,
    CAST(coalesce(sum(CASE WHEN regexp_full_match(balance, {PLAIN_DECIMAL_RE})
                      THEN TRY_CAST(balance AS DECIMAL(38,16)) END), 0) AS DECIMAL(22,2)) AS exposure,
    count(DISTINCT loan_id) AS loans
  FROM current_rows
  WHERE run_date = (SELECT max(run_date) FROM loan_snapshots) AND customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT * FROM (
  SELECT customer_id, exposure, loans,
         CAST(row_number() OVER (ORDER BY exposure DESC, customer_id) AS INTEGER) AS rank FROM x
) WHERE rank <= 100
"""


def loan_distinct_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct borrowers per category and run date."""
    return lb.distinct_borrowers(_snapshots(spark, tables_dir))


LOAN_DISTINCT_BORROWERS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT run_date, loan_category, count(DISTINCT customer_id) AS borrowers, count(*) AS rows
FROM current_rows GROUP BY ALL
"""


def loan_distinct_borrowers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct borrowers per category over the whole span."""
    return lb.distinct_borrowers_approx(_snapshots(spark, tables_dir))


# Exact counts the estimates are held against (within 5%).
LOAN_DISTINCT_BORROWERS_EXACT_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT loan_category, count(DISTINCT customer_id) AS borrowers FROM current_rows GROUP BY ALL
"""


def loan_amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of principal per category and date."""
    return lb.amount_quantiles_approx(_snapshots(spark, tables_dir))


def loan_default_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of loans in default, with late loans, per category and date."""
    return lb.default_rate(_snapshots(spark, tables_dir))


LOAN_DEFAULT_RATE_SQL = f"""
WITH {CURRENT_ROWS_SQL},
l AS (
  SELECT run_date, loan_category, count(DISTINCT loan_id) AS loans,
    count(DISTINCT CASE WHEN loan_status = 'LATE' THEN loan_id END) AS late,
    count(DISTINCT CASE WHEN loan_status = 'DEFAULTED' THEN loan_id END) AS defaulted
  FROM current_rows GROUP BY ALL
)
SELECT run_date, loan_category, loans, late, defaulted,
       CASE WHEN loans > 0 THEN defaulted / loans END AS default_rate FROM l
"""


def loan_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, currency and lateness of every landing, plus dates never landed."""
    return lb.landing_audit(_snapshots(spark, tables_dir))


LOAN_LANDING_AUDIT_SQL = """
WITH l AS (SELECT run_date, landed_at, count(*) AS rows FROM loan_snapshots GROUP BY ALL),
cal AS (
  SELECT strftime(unnest(generate_series(min(CAST(run_date AS DATE)), max(CAST(run_date AS DATE)),
                                         INTERVAL 1 DAY)), '%Y-%m-%d') AS run_date FROM l
)
SELECT run_date, landed_at, rows, landed_at = max(landed_at) OVER (PARTITION BY run_date) AS is_current,
       CAST(date_diff('day', CAST(run_date AS DATE) + 1, CAST(landed_at AS DATE)) AS INTEGER) AS days_late
FROM l
UNION ALL
SELECT run_date, NULL, 0, false, NULL FROM cal WHERE run_date NOT IN (SELECT run_date FROM l)
"""


def loan_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeated within one landing, with their number of copies."""
    return lb.duplicate_rows(_snapshots(spark, tables_dir))


_ALL_LOAN_COLUMNS = ", ".join(lb.EXTRACT_COLUMNS)

LOAN_DUPLICATE_ROWS_SQL = f"""
SELECT loan_id, run_date, landed_at, count(*) AS copies FROM loan_snapshots
GROUP BY {_ALL_LOAN_COLUMNS} HAVING count(*) > 1
"""


def loan_extract_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run date's current extract with exact repeats removed."""
    return lb.extract_dedup(_snapshots(spark, tables_dir))


LOAN_EXTRACT_DEDUP_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT DISTINCT {_ALL_LOAN_COLUMNS} FROM current_rows
"""


def loan_extract_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every landing that fail a check, one row per failed check.

    The failures are written to a side table in a fresh lake and read back;
    the rows that pass stay available as ``loan_book.extract_passing``."""
    side = Lake(fresh_folder(spark, "loan-lake")).stage("loan_extract_quarantine")
    quarantined = lb.extract_quarantine(_snapshots(spark, tables_dir), tb.loan_category_codes(spark, tables_dir))
    quarantined.write.mode("overwrite").parquet(side)
    return spark.read.parquet(side)


LOAN_EXTRACT_QUARANTINE_SQL = f"""
SELECT run_date, landed_at, loan_id, loan_category, amount, 'missing_loan_id' AS reason
FROM loan_snapshots WHERE loan_id IS NULL
UNION ALL
SELECT run_date, landed_at, loan_id, loan_category, amount, 'unknown_category'
FROM loan_snapshots
WHERE loan_category IS NULL OR loan_category NOT IN (SELECT loan_category FROM loan_category_codes)
UNION ALL
SELECT run_date, landed_at, loan_id, loan_category, amount, 'bad_amount'
FROM loan_snapshots WHERE amount IS NULL OR NOT regexp_full_match(amount, {PLAIN_DECIMAL_RE})
"""


def published_counts_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published history against counts recomputed from the latest landings."""
    return lb.published_counts_reconciliation(tb.published_counts(spark, tables_dir), _snapshots(spark, tables_dir))


PUBLISHED_COUNTS_RECONCILIATION_SQL = f"""
WITH {CURRENT_ROWS_SQL},
dates AS (
  SELECT DISTINCT insert_date FROM published_counts WHERE insert_date IN (SELECT run_date FROM loan_snapshots)
),
pub AS (
  SELECT insert_date, loan_category, count(*) AS published_rows,
         CASE WHEN count(*) = 1 THEN max(count) END AS published_count
  FROM published_counts WHERE insert_date IN (SELECT insert_date FROM dates) GROUP BY ALL
),
rec AS (
  SELECT run_date AS insert_date, loan_category, count(*) AS recomputed_count
  FROM current_rows WHERE run_date IN (SELECT insert_date FROM dates) GROUP BY ALL
)
SELECT coalesce(pub.insert_date, rec.insert_date) AS insert_date,
  CASE WHEN pub.insert_date IS NOT NULL THEN pub.loan_category ELSE rec.loan_category END AS loan_category,
  coalesce(published_rows, 0) AS published_rows, published_count,
  coalesce(recomputed_count, 0) AS recomputed_count,
  CASE WHEN coalesce(published_rows, 0) > 1 THEN 'repeated'
       WHEN coalesce(published_rows, 0) = 0 THEN 'missing'
       WHEN coalesce(recomputed_count, 0) = 0 THEN 'extra'
       WHEN published_count = recomputed_count THEN 'ok' ELSE 'stale' END AS status
FROM pub FULL OUTER JOIN rec
  ON pub.insert_date = rec.insert_date AND pub.loan_category IS NOT DISTINCT FROM rec.loan_category
"""


def loan_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known state of every loan."""
    return lh.current_state(_snapshots(spark, tables_dir))


LOAN_CURRENT_STATE_SQL = f"""
WITH {CURRENT_ROWS_SQL}, l AS (SELECT * FROM current_rows WHERE loan_id IS NOT NULL),
last AS (SELECT loan_id, max(run_date) AS run_date FROM l GROUP BY loan_id)
SELECT DISTINCT l.loan_id, customer_id, loan_category, amount, balance, loan_status, l.run_date
FROM l JOIN last ON l.loan_id = last.loan_id AND l.run_date = last.run_date
"""


def loan_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans added, removed or changed between consecutive landed dates."""
    return lh.snapshot_diff(_snapshots(spark, tables_dir))


_STATE_TEXT = " || chr(2) || ".join(f"coalesce({c}, chr(3))" for c in lh.STATE_COLUMNS)

LOAN_SNAPSHOT_DIFF_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {LANDED_STEPS_SQL},
s AS (
  SELECT loan_id, run_date, string_agg(DISTINCT tx, chr(1) ORDER BY tx) AS st
  FROM (SELECT loan_id, run_date, {_STATE_TEXT} AS tx FROM current_rows WHERE loan_id IS NOT NULL)
  GROUP BY ALL
),
cur_s AS (SELECT s.loan_id, s.run_date, d.prev, s.st FROM s JOIN dates d USING (run_date) WHERE d.prev IS NOT NULL),
prev_s AS (SELECT s.loan_id, d.run_date, d.prev, s.st FROM s JOIN dates d ON s.run_date = d.prev)
SELECT coalesce(c.run_date, p.run_date) AS run_date, coalesce(c.prev, p.prev) AS previous_run_date,
       coalesce(c.loan_id, p.loan_id) AS loan_id,
       CASE WHEN p.loan_id IS NULL THEN 'added' WHEN c.loan_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur_s c FULL OUTER JOIN prev_s p ON c.loan_id = p.loan_id AND c.run_date = p.run_date
WHERE c.loan_id IS NULL OR p.loan_id IS NULL OR c.st <> p.st
"""


def loan_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of landed dates with the same category and status per loan."""
    return lh.status_history(_snapshots(spark, tables_dir))


LOAN_STATUS_HISTORY_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {LANDED_STEPS_SQL},
p AS (SELECT DISTINCT loan_id, loan_category, loan_status, run_date FROM current_rows WHERE loan_id IS NOT NULL),
g AS (
  SELECT p.*, idx - row_number() OVER (PARTITION BY loan_id, loan_category, loan_status ORDER BY idx) AS island
  FROM p JOIN dates USING (run_date)
)
SELECT loan_id, loan_category, loan_status, min(run_date) AS valid_from, max(run_date) AS valid_to,
       max(run_date) = (SELECT max(run_date) FROM loan_snapshots) AS is_current
FROM g GROUP BY loan_id, loan_category, loan_status, island
"""


def loan_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll-rate matrix between consecutive landed dates."""
    return lh.status_transitions(_snapshots(spark, tables_dir))


LOAN_STATUS_TRANSITIONS_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {LANDED_STEPS_SQL},
st AS (
  SELECT loan_id, run_date, min(loan_status) AS status
  FROM (SELECT DISTINCT loan_id, run_date, loan_status FROM current_rows WHERE loan_id IS NOT NULL)
  GROUP BY ALL HAVING count(*) = 1
)
SELECT d.run_date, p.status AS from_status, c.status AS to_status, count(*) AS loans
FROM dates d JOIN st c ON c.run_date = d.run_date JOIN st p ON p.run_date = d.prev AND p.loan_id = c.loan_id
GROUP BY ALL
"""


def loan_vintage_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans on the book at each month end by month of opening."""
    return lh.vintage_cohort(_snapshots(spark, tables_dir))


LOAN_VINTAGE_COHORT_SQL = f"""
WITH {CURRENT_ROWS_SQL},
me AS (
  SELECT substr(run_date, 1, 7) AS run_month, max(run_date) AS run_date
  FROM (SELECT DISTINCT run_date FROM loan_snapshots) GROUP BY 1
),
r AS (
  SELECT c.loan_id, me.run_month, strftime(coalesce(
    CASE WHEN regexp_full_match(opened_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(opened_on, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(opened_on, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(opened_on, '%d/%m/%Y') END
  ), '%Y-%m') AS open_month
  FROM current_rows c JOIN me USING (run_date) WHERE loan_id IS NOT NULL
)
SELECT open_month, run_month, count(DISTINCT loan_id) AS loans FROM r WHERE open_month IS NOT NULL GROUP BY ALL
"""


def loan_category_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category counts that deviate more than 25% from their previous-week level."""
    return lb.category_count_anomalies(_snapshots(spark, tables_dir), 0.25)


LOAN_CATEGORY_COUNT_ANOMALIES_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {DAILY_SQL},
days AS (SELECT DISTINCT run_date FROM loan_snapshots),
w AS (
  SELECT e.run_date AS d_end, s.run_date AS d_in FROM days e JOIN days s
  ON CAST(s.run_date AS DATE) BETWEEN CAST(e.run_date AS DATE) - 7 AND CAST(e.run_date AS DATE) - 1
),
sizes AS (SELECT d_end, count(*) AS n FROM w GROUP BY d_end),
sums AS (
  SELECT daily.loan_category, w.d_end, sum(daily.c) AS total
  FROM w JOIN daily ON daily.run_date = w.d_in GROUP BY ALL
),
b AS (
  SELECT t.run_date, t.loan_category, t.c AS count, coalesce(s.total, 0) / z.n AS baseline
  FROM daily t JOIN sizes z ON z.d_end = t.run_date
  LEFT JOIN sums s ON s.d_end = t.run_date AND s.loan_category IS NOT DISTINCT FROM t.loan_category
)
SELECT *, CASE WHEN baseline > 0 THEN (count - baseline) / baseline END AS deviation,
       coalesce(abs(CASE WHEN baseline > 0 THEN (count - baseline) / baseline END) > 0.25, false) AS is_anomaly
FROM b
"""


def loan_portfolio_balance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and outstanding balance of the book per landed date, with day-over-day change."""
    return lb.portfolio_balance_trend(_snapshots(spark, tables_dir))


LOAN_PORTFOLIO_BALANCE_TREND_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {LANDED_STEPS_SQL},
p AS (
  SELECT run_date, count(DISTINCT loan_id) AS loans,
    CAST(sum(CASE WHEN regexp_full_match(balance, {PLAIN_DECIMAL_RE})
             THEN TRY_CAST(balance AS DECIMAL(38,16)) END) AS DECIMAL(22,2)) AS balance_total
  FROM current_rows GROUP BY run_date
)
SELECT p.run_date, p.loans, p.balance_total, q.balance_total AS previous_balance_total,
       CAST(p.balance_total - q.balance_total AS DECIMAL(22,2)) AS balance_change
FROM p JOIN dates d ON d.run_date = p.run_date LEFT JOIN p q ON q.run_date = d.prev
"""


def loan_status_transition_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll rates between consecutive landed dates, as shares of each from-status."""
    return lh.status_transition_rates(_snapshots(spark, tables_dir))


LOAN_STATUS_TRANSITION_RATES_SQL = f"""
WITH m AS ({LOAN_STATUS_TRANSITIONS_SQL})
SELECT run_date, from_status, to_status, loans,
       loans / sum(loans) OVER (PARTITION BY run_date, from_status) AS rate
FROM m
"""


def loan_lifetime_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely and how soon the loans now on the book end in default, and the balance at stake."""
    return ld.lifetime_default(tb.loan_snapshots(spark, tables_dir))


def loan_book_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moved each category's outstanding balance from month to month."""
    return cb.balance_rollforward(_snapshots(spark, tables_dir))


LOAN_BOOK_ROLLFORWARD_SQL = cb.BALANCE_ROLLFORWARD_SQL
