"""tallylake: daily batch metrics on a data lake, written on Spark's DataFrame and SQL APIs.

The library lands dated CSV extracts in a raw zone, counts records per category
for each run date, publishes the counts as date-partitioned Parquet that is safe
to re-run, backfill or catch up, serves the history as typed catalog tables, and
computes the retail purchase and review metrics that sit beside it.

Subpackages:

- ``sources``: reading the input tables, the raw/stage lake zones and the catalog.
- ``functions``: column expressions that parse text fields and declared types.
- ``operators``: DataFrame-in, DataFrame-out transforms (counts, reports, joins).
- ``plans``: end-to-end jobs that read, transform and publish.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
