"""The loan book as typed rows, and what moved its balance from month to month.

Extracts are landed as text.  ``clean_rows`` gives every loan row its types
without losing one: a field that can't be read becomes NULL, its row stays.
``balance_rollforward`` explains each month's change in outstanding balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.parse import grouped_decimal, iso_or_day_first_date, normalize_label, plain_decimal
from tallylake.operators.joins import join_small
from tallylake.operators.landings import current_rows
from tallylake.operators.tracker import CATEGORY, CURRENT_ROWS_SQL
from tallylake.sources.workspace import checkpoint_root

CLEAN_BOOK_COLUMNS = (
    "loan_id string, customer_id string, loan_category string, amount decimal(22,2), balance decimal(22,2), "
    "interest_rate decimal(9,4), term_months int, loan_status string, branch_code string, opened_on date, "
    "notes string, run_date string"
)
MOVEMENTS = ["added", "removed", "changed", "reclassified"]


def with_normalized_category(rows: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``rows`` with spelling variants of a category folded together; NULL stays NULL.

    Each spelling is normalised once, in Python, and joined back to the rows.
    ``source`` may name the rows that ``rows`` were made from, to find the spellings there."""
    checkpoint_root(rows.sparkSession)
    spellings = (rows if source is None else source).select(F.col(CATEGORY).alias("spelling")).where("spelling IS NOT NULL").distinct()
    names = spellings.select("spelling", normalize_label("spelling").alias("normalized")).checkpoint()
    joined = join_small(rows, names, rows[CATEGORY] == names["spelling"], "left")
    return joined.select(*[F.col("normalized").alias(c) if c == CATEGORY else rows[c] for c in rows.columns])


def distinct_by_date(landed: DataFrame) -> DataFrame:
    """Rows without exact repeats, clustered by run date.

    One shuffle both brings repeats together and gathers the dates for writing:
    rows are dealt out in ranges of date and row hash, so all tasks get about as
    many, a large date has several tasks and small dates share one."""
    # A short hash adds little to the shuffle and still cuts a date finely enough.
    row_hash = F.pmod(F.xxhash64(*landed.columns), F.lit(4096))
    dealt = landed.withColumn("row_hash", row_hash).repartitionByRange("run_date", "row_hash")
    return dealt.distinct().drop("row_hash")


def clean_rows(landed: DataFrame) -> DataFrame:
    """Typed rows of extracts, one landing per run date; exact repeats within a date give one row.

    The rows come clustered by run date, ready to be written by date.  Amounts may carry thousands separators.  Text that can't be read and
    numbers too large for their column give NULL."""
    term = F.trim("term_months")
    typed = {
        "amount": grouped_decimal("amount", 22, 2),
        "balance": grouped_decimal("balance", 22, 2),
        "interest_rate": grouped_decimal("interest_rate", 9, 4),
        "term_months": F.when(term.rlike(r"^-?[0-9]+\z"), term.try_cast("int")),
        "opened_on": iso_or_day_first_date(F.trim("opened_on")),
    }
    names = [c.split()[0] for c in CLEAN_BOOK_COLUMNS.split(", ")]
    return with_normalized_category(distinct_by_date(landed), landed).withColumns(typed).select(names)


def month_bounds(snapshots: DataFrame) -> list[tuple[str, str, str]]:
    """(month, opening date, closing date), one entry per calendar month with a landing.

    A month opens with the last landed date before it, the first one with its own first date."""
    month = F.substring("run_date", 1, 7)
    found = snapshots.groupBy(month.alias("month")).agg(F.min("run_date"), F.max("run_date")).orderBy("month").collect()
    opening = [first if i == 0 else found[i - 1][2] for i, (_, first, _) in enumerate(found)]
    return [(m, start, last) for (m, _, last), start in zip(found, opening, strict=True)]


def _cents(total: Column) -> Column:
    return F.round(total, 2).cast("decimal(22,2)")


def balance_rollforward(snapshots: DataFrame) -> DataFrame:
    """Each month's opening and closing balance per normalised category, and the movements between them.

    ``added`` is the balance of loans that weren't on the book at the opening,
    ``removed`` that of loans gone by the closing (negative).  Loans on the book
    on both dates are ``changed`` in a category they have on both, else
    ``reclassified``.  The movements always add up: each is the step between two
    running totals rounded to the cent.  Unreadable balances count 0 and rows
    without a loan id don't count.

    Only the months' boundary dates are read.  Rows are summed per loan and
    category before loans are looked at as a whole."""
    spark, bounds = snapshots.sparkSession, month_bounds(snapshots)
    sides = [(m, d, closes) for m, start, end in bounds for d, closes in ((start, False), (end, True))]
    calendar = spark.createDataFrame(sides, "month string, run_date string, closes boolean")
    boundary = snapshots.where(F.col("run_date").isin(sorted({d for _, d, _ in sides})))
    rows = current_rows(boundary).where("loan_id IS NOT NULL").distinct()
    balance = F.coalesce(plain_decimal("balance", 38, 10), F.lit(0))
    loans = with_normalized_category(rows.select("run_date", "loan_id", CATEGORY, balance.alias("balance")))
    here = (
        loans.join(F.broadcast(calendar), "run_date")  # two entries per calendar month
        .groupBy("month", "loan_id", CATEGORY)
        .agg(
            F.sum(F.when(~F.col("closes"), F.col("balance")).otherwise(0)).alias("opening"),
            F.sum(F.when(F.col("closes"), F.col("balance")).otherwise(0)).alias("closing"),
            F.bool_or(~F.col("closes")).alias("opens_here"),
            F.bool_or("closes").alias("closes_here"),
        )
    )
    loan = Window.partitionBy("month", "loan_id")
    movement = (
        F.when(~F.bool_or("opens_here").over(loan), "added")
        .when(~F.bool_or("closes_here").over(loan), "removed")
        .when(F.col("opens_here") & F.col("closes_here"), "changed")
        .otherwise("reclassified")
    )
    moved = F.col("closing") - F.col("opening")
    totals = (
        here.withColumn("movement", movement)
        .groupBy("month", CATEGORY)
        .agg(
            F.sum("opening").alias("opening"),
            *[F.sum(F.when(F.col("movement") == m, moved).otherwise(0)).alias(m) for m in MOVEMENTS],
        )
    )
    running = [F.col("opening")]
    for m in MOVEMENTS:
        running.append(running[-1] + F.col(m))
    steps = [(_cents(b) - _cents(a)).cast("decimal(22,2)").alias(m) for a, b, m in zip(running, running[1:], MOVEMENTS)]
    return totals.select("month", CATEGORY, _cents(running[0]).alias("opening"), *steps, _cents(running[-1]).alias("closing"))


# Both results stated in SQL (DuckDB dialect), over the input tables as views.
_NUMBER_RE = r"'-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?'"


def _number_sql(column: str, kind: str) -> str:
    text = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({text}, {_NUMBER_RE}) THEN TRY_CAST(replace({text}, ',', '') AS {kind}) END AS {column}"


CLEAN_BOOK_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT loan_id, customer_id, upper(trim(nfc_normalize(loan_category))) AS loan_category,
  {_number_sql("amount", "DECIMAL(22,2)")}, {_number_sql("balance", "DECIMAL(22,2)")},
  {_number_sql("interest_rate", "DECIMAL(9,4)")},
  CASE WHEN regexp_full_match(trim(term_months, ' '), '-?[0-9]+') THEN TRY_CAST(trim(term_months, ' ') AS INTEGER) END AS term_months,
  loan_status, branch_code,
  CAST(CASE WHEN regexp_full_match(trim(opened_on, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim(opened_on, ' '), '%Y-%m-%d')
    WHEN regexp_full_match(trim(opened_on, ' '), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(trim(opened_on, ' '), '%d/%m/%Y') END AS DATE) AS opened_on,
  notes, run_date
FROM (SELECT DISTINCT * FROM current_rows)
"""

BALANCE_ROLLFORWARD_SQL = f"""
WITH {CURRENT_ROWS_SQL},
months AS (
  SELECT month, coalesce(lag(last_date) OVER (ORDER BY month), first_date) AS s, last_date AS e
  FROM (SELECT run_date[1:7] AS month, min(run_date) AS first_date, max(run_date) AS last_date FROM loan_snapshots GROUP BY 1)
),
book AS (
  SELECT run_date, loan_id, upper(trim(nfc_normalize(loan_category))) AS c,
    CASE WHEN regexp_full_match(balance, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(balance AS DECIMAL(32,4)) ELSE 0 END AS b
  FROM (SELECT DISTINCT * FROM current_rows WHERE loan_id IS NOT NULL)
),
opened AS (SELECT month, loan_id, c, sum(b) AS b FROM months JOIN book ON run_date = s GROUP BY ALL),
closed AS (SELECT month, loan_id, c, sum(b) AS b FROM months JOIN book ON run_date = e GROUP BY ALL),
moves AS (
  SELECT coalesce(o.month, n.month) AS month, coalesce(o.c, n.c) AS c, coalesce(o.b, 0) AS was, coalesce(n.b, 0) AS becomes,
    CASE WHEN coalesce(o.month, n.month) || coalesce(o.loan_id, n.loan_id) NOT IN (SELECT month || loan_id FROM opened) THEN 'added'
         WHEN coalesce(o.month, n.month) || coalesce(o.loan_id, n.loan_id) NOT IN (SELECT month || loan_id FROM closed) THEN 'removed'
         WHEN o.month IS NOT NULL AND n.month IS NOT NULL THEN 'changed' ELSE 'reclassified' END AS kind
  FROM opened o FULL JOIN closed n ON o.month = n.month AND o.loan_id = n.loan_id AND o.c IS NOT DISTINCT FROM n.c
)
SELECT month, c AS loan_category, CAST(sum(was) AS DECIMAL(22,2)) AS opening,
  {", ".join(f"CAST(coalesce(sum(becomes - was) FILTER (kind = '{m}'), 0) AS DECIMAL(22,2)) AS {m}" for m in MOVEMENTS)},
  CAST(sum(becomes) AS DECIMAL(22,2)) AS closing
FROM moves GROUP BY month, c
"""
