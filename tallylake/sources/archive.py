"""One large CSV file read by many tasks, line breaks inside values included.

Spark splits a CSV file only if no value holds a line break.  Here the file is read
as lines, which Spark can always split.  A line break ends a record if the number of
quotes before it is even, because quotes inside values are doubled.  A first pass
counts the quotes of each split, which tells how every split begins.  The second
pass joins the lines of each record.  Only records that cross the border of a split
are shuffled to be put together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallylake.sources.lake import CSV_READ_OPTIONS, ExtractError, land_extracts

RECORD_SCHEMA = "record string, opener long, split long"
LINE_OPTIONS = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "inferSchema")}


def _by_split(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Runs of lines from one split, with the number of quotes in each line."""
    for batch in batches:
        splits = batch.column("split").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(splits)) + 1), len(splits)]
        for first, end in zip(edges[:-1], edges[1:], strict=True):
            if end > first:
                lines = batch.column("value").slice(first, end - first)
                yield int(splits[first]), lines, pc.count_substring(lines, '"').to_numpy()


def _quote_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split, whether its quotes are odd in number, and whether a line begins behind an odd number of them."""
    odd: dict[int, int] = {}
    inner: dict[int, bool] = {}
    for split, _, quotes in _by_split(batches):
        before = (odd.get(split, 0) + np.cumsum(quotes) - quotes) % 2
        inner[split] = inner.get(split, False) or bool(before.any())
        odd[split] = int(before[-1] + quotes[-1]) % 2
    counts = [pa.array([*odd], pa.int64()), pa.array([*odd.values()], pa.int64()), pa.array([*inner.values()], pa.bool_())]
    yield pa.RecordBatch.from_arrays(counts, names=["split", "odd", "inner"])


def split_openers(counts: Iterable[tuple[int, int, bool]]) -> dict[int, int]:
    """For each split that begins inside a record, the split in which that record began.

    ``counts`` holds split, oddness and inner lines as ``_quote_counts`` gives them."""
    openers: dict[int, int] = {}
    opener = None
    for split, odd, inner in sorted(counts):
        inside = opener is not None
        if inside:
            openers[split] = opener
        if inside == bool(odd):
            opener = None  # the last line ends a record
        elif inner or not inside:
            opener = split
    return openers


def csv_records(lines: DataFrame, openers: dict[int, int]) -> DataFrame:
    """All records but the first as text; those that cross a border in parts, with the ``opener`` they belong to."""

    def batch(records: list[str] | pa.Array, opener: int | None, split: int) -> pa.RecordBatch:
        columns = [pa.array(records, pa.string()), pa.array([opener] * len(records), pa.int64()), pa.array([split] * len(records), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["record", "opener", "split"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ``held`` are the lines so far of a record that isn't complete, and ``opener`` is the split in which it began.
        current, opener, inside, held = -1, -1, False, []
        for split, values, quotes in _by_split(batches):
            if split != current:
                if held:
                    yield batch(["\n".join(held)], opener, current)
                current, opener, inside, held = split, openers.get(split, split), split in openers, []
                if split == 0:
                    values, quotes = values[1:], quotes[1:]
            open_after = (inside + np.cumsum(quotes)) % 2 == 1
            ends = np.flatnonzero(~open_after)
            if not len(ends):
                held += values.to_pylist()
                inside = bool(open_after[-1]) if len(values) else inside
                continue
            first = "\n".join([*held, *values[: ends[0] + 1].to_pylist()])
            yield batch([first], None if opener == split else opener, split)
            others = values[ends[0] + 1 : ends[-1] + 1]
            if len(others) > len(ends) - 1:
                others = ["\n".join(values[a + 1 : b + 1].to_pylist()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield batch(others, None, split)
            held, opener, inside = values[ends[-1] + 1 :].to_pylist(), split, bool(open_after[-1])
        if held:
            yield batch(["\n".join(held)], opener, current)

    return lines.mapInArrow(joined, RECORD_SCHEMA)


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one header CSV file of any size as text columns, shared among tasks.

    Values are unchanged: line breaks, quotes, blanks, and empty text apart from NULL."""
    columns = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "false").csv(path).columns
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_block_start").alias("split"))
    if len(lines.inputFiles()) > 1:
        raise ExtractError(f"archive {path} has more than one file")
    counts = lines.mapInArrow(_quote_counts, "split long, odd long, inner boolean").collect()  # one row per split
    records = csv_records(lines, split_openers((r["split"], r["odd"], r["inner"]) for r in counts))
    parts = F.array_sort(F.collect_list(F.struct("split", "record")))
    crossing = records.where("opener is not null").groupBy("opener").agg(F.array_join(parts["record"], "\n").alias("record"))
    texts = records.where("opener is null and record <> ''").select("record").union(crossing.select("record"))
    schema = StructType([StructField(c, StringType()) for c in columns])
    return texts.select(F.from_csv("record", schema.simpleString()[7:-1].replace(":", " "), LINE_OPTIONS).alias("r")).select("r.*")


def import_archive(spark: SparkSession, path: str, raw_root: str, date_column: str = "run_date") -> None:
    """Split an archive of many days into the raw zone's dated extracts, replacing the dates it holds."""
    archive = read_large_csv(spark, path)
    if date_column not in archive.columns:
        raise ExtractError(f"archive {path} has no column {date_column}")
    land_extracts(archive, raw_root, date_column)
