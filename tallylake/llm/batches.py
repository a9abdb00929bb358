"""Helpers for batches of texts and for the columns that operators add to them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts that lie one after the other in ``data`` as an Arrow column."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def with_columns(rows: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """``rows`` with more columns at the end."""
    return pa.RecordBatch.from_arrays([*rows.columns, *added.values()], names=[*rows.schema.names, *added])


def line_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines of all texts end, and how many lines lie before each text.

    A line ends after its line feed, the last one at the text's end at the latest."""
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = data == 10
    ends[offsets[1:][offsets[1:] > offsets[:-1]]] = True
    at = np.flatnonzero(ends)
    return at, np.searchsorted(at, offsets, side="right")
