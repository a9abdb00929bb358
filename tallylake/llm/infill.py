"""Fill-in-the-middle training texts: a document's parts moved so that its middle comes last.

Every document is cut at two line ends into prefix, middle and suffix.  A marked
text holds the parts in one of two orders, each part behind its mark:

- ``psm``: prefix, suffix, middle
- ``spm``: suffix, prefix, middle

A model that reads marked texts from left to right learns to fill a gap from both
sides.  ``plain`` documents stay as they are: empty ones, those that hold a mark
themselves, and the share that isn't to be marked.

All texts of a batch are moved at once.  Each part's displacement goes into a
difference array where the part begins; the running sum then holds every byte's
displacement, and one scatter writes the outputs.  Restoring finds the marks,
sums the displacements back and gathers the bytes.

The cuts and the form depend on the seed and the document's id alone, so a rerun
gives the same texts.  A null text counts as empty.  Rows with the same id are cut
by the same draws, and rows without an id by those of an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tallylake.llm.batches import free_name, line_ends, text_column, with_columns
from tallylake.llm.text_arrays import slices

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
# Which part (0 prefix, 1 suffix, 2 middle) stands first, second and third.
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
ADDED = {"infill": StringType(), "form": StringType(), "n_lines": LongType(), "prefix_chars": LongType(), "middle_chars": LongType()}


def check_marks(marks: Sequence[str]) -> list[np.ndarray]:
    """The marks' bytes; raises ``ValueError`` if a mark could be read across the end of another."""
    firsts, rests = {m[:1] for m in marks}, "".join(m[1:] for m in marks)
    if len(set(marks)) != 3 or "" in firsts or any(c in rests for c in firsts) or any(a != b and a.startswith(b) for a in marks for b in marks):
        raise ValueError(f"marks {marks!r} must be three different strings that begin with a character found nowhere else in them")
    return [np.frombuffer(m.encode(), dtype=np.uint8) for m in marks]


def draws(doc_id: str, seed: int) -> Column:
    """Four 32-bit numbers drawn from the seed and a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])


def find_mark(data: np.ndarray, offsets: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``mark`` begins in any text, and those texts' numbers."""
    at = np.flatnonzero(data[: max(0, len(data) - len(mark) + 1)] == mark[0])
    for k in range(1, len(mark)):
        at = at[data[at + k] == mark[k]]
    text = np.searchsorted(offsets, at, side="right") - 1
    inside = at + len(mark) <= offsets[text + 1]
    return at[inside], text[inside]


def displacements(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Every byte's shift, given where parts begin (in ascending order) and each part's shift."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:-1])


def part_places(sizes: np.ndarray, forms: np.ndarray, marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where prefix, suffix and middle of each marked text begin in the output, and the outputs' offsets.

    ``sizes`` has a row for each text and a column for each part.  The places are
    those of the parts' bytes, behind their marks."""
    lengths = np.array([len(m) for m in marks])
    marked = forms != "plain"
    total = sizes.sum(axis=1) + np.where(marked, lengths.sum(), 0)
    ends = np.concatenate([[0], np.cumsum(total)])
    places = np.repeat(ends[:-1, None], 3, axis=1)
    for form, order in ORDERS.items():
        rows, at = forms == form, ends[:-1][forms == form]
        for part in order:
            at = at + lengths[part]
            places[rows, part] = at
            at = at + sizes[rows, part]
    return places, ends, marked


def move_parts(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, forms: np.ndarray, marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All marked texts one after the other, and their offsets.

    ``cuts`` holds where each text's prefix and middle end.  A plain text is all prefix."""
    first, second = np.where((forms == "plain")[:, None], offsets[1:, None], cuts).T
    sizes = np.stack([first - offsets[:-1], offsets[1:] - second, second - first], axis=1)
    places, ends, marked = part_places(sizes, forms, marks)
    # In the text the middle lies before the suffix.
    starts = np.stack([offsets[:-1], first, second], axis=1)
    shift = displacements(starts.ravel(), (places[:, [0, 2, 1]] - starts).ravel(), len(data))
    moved = np.empty(ends[-1], dtype=np.uint8)
    moved[np.arange(len(data)) + shift] = data
    for part, mark in enumerate(marks):
        moved[(places[marked, part] - len(mark))[:, None] + np.arange(len(mark))] = mark
    return moved, ends


def restore_parts(data: np.ndarray, offsets: np.ndarray, forms: np.ndarray, marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts that ``move_parts`` was given, their offsets, and which of them could be restored.

    A marked text must hold every mark once, in its form's order."""
    begins = np.zeros((len(forms), 3), dtype=np.int64)
    sound = np.isin(forms, ["plain", *ORDERS])
    marked = sound & (forms != "plain")
    for part, mark in enumerate(marks):
        at, text = find_mark(data, offsets, mark)
        sound &= ~marked | (np.bincount(text, minlength=len(forms)) == 1)
        begins[text, part] = at
    for form, (a, b, c) in ORDERS.items():
        sound &= (forms != form) | ((begins[:, a] == offsets[:-1]) & (begins[:, a] < begins[:, b]) & (begins[:, b] < begins[:, c]))
    marked &= sound
    source = np.repeat(offsets[:-1, None], 3, axis=1)
    sizes = np.stack([np.diff(offsets), np.zeros(len(forms), np.int64), np.zeros(len(forms), np.int64)], axis=1)
    for form, order in ORDERS.items():
        rows = marked & (forms == form)
        for part, following in zip(order, [*order[1:], None], strict=True):
            source[rows, part] = begins[rows, part] + len(marks[part])
            sizes[rows, part] = (offsets[1:][rows] if following is None else begins[rows, following]) - source[rows, part]
    ends = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
    starts = np.stack([ends[:-1], ends[:-1] + sizes[:, 0], ends[:-1] + sizes[:, 0] + sizes[:, 2]], axis=1)
    shift = displacements(starts.ravel(), (source[:, [0, 2, 1]] - starts).ravel(), ends[-1])
    return data[np.arange(ends[-1]) + shift], ends, sound


def to_infill(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 7,
    marks: Sequence[str] = MARKS,
    infill_percent: int = 100,
    spm_percent: int = 50,
) -> DataFrame:
    """Add every document's text for training as ``infill``, and its ``form``.

    ``infill_percent`` of the documents are marked, ``spm_percent`` of these with
    the suffix first.  ``n_lines`` counts the text's lines; ``prefix_chars`` and
    ``middle_chars`` are null for plain documents.  Input columns with these names
    are replaced, unless they are the id or the text, which raises ``ValueError``.
    """
    encoded = check_marks(marks)
    if {doc_id.lower(), text.lower()} & set(ADDED):
        raise ValueError(f"the id and the text can't be called any of {list(ADDED)}")
    docs = docs.drop(*ADDED)
    drawn = free_name(docs, "draws")

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, text):
                h = rows.column(drawn).flatten().to_numpy().reshape(-1, 4)
                at, before = line_ends(data, offsets)
                lines = np.diff(before)
                chosen = np.sort(h[:, :2] % (lines + 1)[:, None], axis=1)
                ends = np.concatenate([at, [0]])[before[:-1, None] + chosen - 1]
                cuts = np.where(chosen > 0, ends, offsets[:-1, None])
                forms = np.where(h[:, 3] % 100 < spm_percent, "spm", "psm").astype(object)
                forms[(lines == 0) | (h[:, 2] % 100 >= infill_percent)] = "plain"
                for mark in encoded:
                    forms[find_mark(data, offsets, mark)[1]] = "plain"
                moved, moved_ends = move_parts(data, offsets, cuts, forms, encoded)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                plain = forms == "plain"
                added = {
                    "infill": text_column(moved, moved_ends),
                    "form": pa.array(forms, pa.string()),
                    "n_lines": pa.array(lines, pa.int64()),
                    "prefix_chars": pa.array(chars[cuts[:, 0]] - chars[offsets[:-1]], pa.int64(), mask=plain),
                    "middle_chars": pa.array(chars[cuts[:, 1]] - chars[cuts[:, 0]], pa.int64(), mask=plain),
                }
                yield with_columns(rows, added)

    prepared = docs.withColumn(drawn, draws(doc_id, seed))
    schema = StructType(prepared.schema.fields[:])
    for name, kind in ADDED.items():
        schema = schema.add(name, kind)
    return prepared.mapInArrow(marked, schema).drop(drawn)


def restore(marked: DataFrame, infill: str = "infill", form: str = "form", restored: str = "restored", marks: Sequence[str] = MARKS) -> DataFrame:
    """Add the original texts, rebuilt from the marked text and its form alone.

    A text that doesn't hold the marks of its form gives null, as does an unknown
    form.  An input column with the added name is replaced.
    """
    encoded = check_marks(marks)
    marked = marked.drop(restored)

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, infill):
                forms = np.array(rows.column(form).to_pylist(), dtype=object)
                texts, ends, sound = restore_parts(data, offsets, forms.astype(str), encoded)
                column = text_column(texts, ends)
                if not sound.all():
                    column = pc.if_else(pa.array(sound), column, None)
                yield with_columns(rows, {restored: column})

    return marked.mapInArrow(rebuilt, StructType(marked.schema.fields[:]).add(restored, StringType()))
