"""Byte-level BPE over whole columns with NumPy.

Texts are cut by the vocabulary's split pattern.  Distinct pieces that haven't
been met before are padded to the length of their bucket and merged together:
in every round each row joins its leftmost pair of least rank, found through a
hash table of all pairs, and rows without a pair leave the matrix.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tallylake.llm.text_arrays import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
# Longer pieces are merged one by one.
LONGEST_ROW = 128
# Pieces remembered by a Python worker; the memory starts afresh beyond that.
REMEMBERED = 150_000
# Bytes of text that are encoded at a time.
SLICE_TEXT = 500_000
MATRIX_CELLS = 1 << 17


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merge."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([(a << 32) | b for a, b in pairs], dtype=np.int64)
        ids = np.fromiter(pairs.values(), dtype=np.int64, count=len(pairs))
        bits = max(4, int(4 * len(keys) + 1).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.ids = np.full(1 << bits, NO_PAIR, dtype=np.int32)
        self.probes, slots = 0, self._slots(keys)
        while len(keys):
            self.probes += 1
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of several keys for one slot the last gets it
            placed = self.keys[slots] == keys
            self.ids[slots[placed]] = ids[placed]
            keys, ids, slots = keys[~placed], ids[~placed], (slots[~placed] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id (which is also the rank) of each merge, or NO_PAIR; -1 marks padding."""
        keys = (left.astype(np.int64) << 32) | right
        flat = np.ascontiguousarray(keys).reshape(-1)
        slots = self._slots(flat)
        found = np.where(self.keys[slots] == flat, self.ids[slots], NO_PAIR)
        open_ = np.flatnonzero((found == NO_PAIR) & (self.keys[slots] != -1))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slots[open_] + step) & self.mask
            hit = self.keys[at] == flat[open_]
            found[open_[hit]] = self.ids[at[hit]]
            open_ = open_[~hit & (self.keys[at] != -1)]
        found = found.reshape(keys.shape)
        return np.where((left < 0) | (right < 0), NO_PAIR, found)


class Growing:
    """An array that is appended to often; ``values`` is the part in use."""

    def __init__(self, dtype: type):
        self.space, self.used = np.zeros(1024, dtype=dtype), 0

    @property
    def values(self) -> np.ndarray:
        return self.space[: self.used]

    def extend(self, new: np.ndarray) -> None:
        if self.used + len(new) > len(self.space):
            self.space = np.concatenate([self.values, np.zeros(self.used + 2 * len(new), dtype=self.space.dtype)])
        self.space[self.used : self.used + len(new)] = new
        self.used += len(new)


class Vocabulary:
    """Ranks read from a .tiktoken file, without special tokens."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        tokens = sorted(ranks, key=ranks.get)
        if [ranks[t] for t in tokens] != list(range(len(tokens))):
            raise ValueError(f"{path}: ranks aren't 0, 1, 2 ...")
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pairs = PairTable(
            {
                (ranks[t[:k]], ranks[t[k:]]): rank
                for t, rank in ranks.items()
                for k in range(1, len(t))
                if t[:k] in ranks and t[k:] in ranks
            }
        )
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.split = self.pattern.findall
        self.forget()

    def forget(self) -> None:
        self.pieces: dict[str, int] = {}
        self.words: dict[str, int] = {}
        # The ids of everything met, one after the other, and the extent of each entry.
        self.pool, self.starts_in_pool = Growing(np.int32), Growing(np.int64)
        self.tokens, self.chars = Growing(np.int64), Growing(np.int64)

    def merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Encode pieces given as rows of single-byte ids, padded with -1."""
        out = np.full(rows.shape, -1, dtype=np.int32)
        number = np.arange(len(rows))
        merged = np.full(rows.shape, NO_PAIR, dtype=np.int32)
        merged[:, :-1] = self.pairs.merged(rows[:, :-1], rows[:, 1:])
        while len(rows):
            each = np.arange(len(rows))
            place = merged.argmin(axis=1)
            least = merged[each, place]
            done = least == NO_PAIR
            if done.any():
                out[number[done], : rows.shape[1]] = rows[done]
                rows, merged, number, place, least = (x[~done] for x in (rows, merged, number, place, least))
                each = each[: len(rows)]
            if not len(rows):
                break
            # Close the gap behind the joined pair, then look up its two new neighbours.
            keep = np.arange(rows.shape[1] - 1) <= place[:, None]
            rows = np.where(keep, rows[:, :-1], rows[:, 1:])
            merged = np.where(keep, merged[:, :-1], merged[:, 1:])
            rows[each, place] = least
            after = np.where(place + 1 < rows.shape[1], rows[each, np.minimum(place + 1, rows.shape[1] - 1)], -1)
            merged[each, place] = self.pairs.merged(least, after)
            inner = np.flatnonzero(place)
            merged[inner, place[inner] - 1] = self.pairs.merged(rows[inner, place[inner] - 1], least[inner])
        return out

    @cached_property
    def joins(self) -> dict[int, int]:
        """The pair table as a dictionary, for looking up single pairs."""
        used = self.pairs.keys >= 0
        return dict(zip(self.pairs.keys[used].tolist(), self.pairs.ids[used].tolist(), strict=True))

    def merge_long(self, row: np.ndarray) -> np.ndarray:
        """Encode one long piece in time that grows little faster than its length.

        The tokens form a chain, and a heap yields the leftmost pair of least
        rank; a join looks up its two new neighbours only."""
        size, none, find = len(row), int(NO_PAIR), self.joins.get
        ids, ranks = row.tolist(), [*self.pairs.merged(row[:-1], row[1:]).tolist(), none]
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [rank * size + at for at, rank in enumerate(ranks) if rank < none]
        heapify(heap)
        while heap:
            least, at = divmod(heappop(heap), size)
            if ranks[at] != least:  # a neighbour was joined meanwhile
                continue
            gone = after[at]
            ids[at], ids[gone], ranks[gone], ranks[at] = least, -1, none, none
            following, preceding = after[gone], before[at]
            after[at] = following
            if following < size:
                before[following] = at
                ranks[at] = find(least << 32 | ids[following], none)
                if ranks[at] < none:
                    heappush(heap, ranks[at] * size + at)
            if preceding >= 0:
                ranks[preceding] = find(ids[preceding] << 32 | least, none)
                if ranks[preceding] < none:
                    heappush(heap, ranks[preceding] * size + preceding)
        merged = np.array(ids, dtype=np.int32)
        return merged[merged >= 0]

    def learn_pieces(self, pieces: list[str]) -> None:
        """Encode new distinct pieces and remember their ids."""
        raw = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for width in np.unique(widths).tolist():
            members = np.flatnonzero(widths == width)
            step = max(1, MATRIX_CELLS // width) if width <= LONGEST_ROW else 1
            for part in (members[k : k + step] for k in range(0, len(members), step)):
                ids = self.bytes[np.frombuffer(b"".join([raw[i] for i in part]), dtype=np.uint8)]
                if width <= LONGEST_ROW:
                    rows = np.full((len(part), width), -1, dtype=np.int32)
                    rows[np.arange(width) < lengths[part][:, None]] = ids
                    rows = self.merge_rows(rows)
                else:
                    rows = self.merge_long(ids)[None, :]
                filled = rows >= 0
                self._remember(self.pieces, [pieces[i] for i in part], rows[filled], filled.sum(axis=1))

    def _remember(self, where: dict[str, int], keys: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        base = self.tokens.used
        where.update(zip(keys, range(base, base + len(keys)), strict=True))
        self.starts_in_pool.extend(self.pool.used + np.cumsum(counts) - counts)
        self.pool.extend(ids)
        self.tokens.extend(counts)
        self.chars.extend(np.fromiter(map(len, keys), dtype=np.int64, count=len(keys)) + (where is self.words))

    def learn_words(self, words: list[str]) -> None:
        """Encode new words, each with the blank before it.

        The pattern always splits at a single blank between two visible
        characters, so such words can be encoded apart.  Others are marked -1.
        """
        apart = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        self.words.update(dict.fromkeys(set(words).difference(apart), -1))
        if apart:
            split = [self.split(f" {w}") for w in apart]
            self._learn_new(split)
            numbers, ends = self._numbers(split)
            counts = np.concatenate([[0], np.cumsum(self.tokens.values[numbers])])[ends]
            self._remember(self.words, apart, self._ids(numbers), np.diff(counts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and each text's offsets in them."""
        stretches, ends = self._stretches(texts)
        return self._ids(stretches), np.concatenate([[0], np.cumsum(self.tokens.values[stretches])])[ends]

    def measure(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Characters and tokens of consecutive stretches of each text.

        Every stretch begins and ends with a piece of the split pattern.
        """
        stretches, ends = self._stretches(texts)
        chars, tokens = (np.split(pool[stretches], ends[1:-1]) for pool in (self.chars.values, self.tokens.values))
        return list(zip(chars, tokens, strict=True))

    def _stretches(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places in the pool of the words, or else pieces, of all texts, and each text's offsets."""
        if self.tokens.used > REMEMBERED:
            self.forget()
        words = [t.split(" ") for t in texts]
        new = set().union(*(set(w[1:]).difference(self.words) for w in words))
        if new:
            self.learn_words(list(new))
        numbers = [np.fromiter(map(self.words.__getitem__, w[1:]), dtype=np.int64, count=len(w) - 1) for w in words]
        # The first word has no blank before it; a text with other white space around a blank is split as a whole.
        whole = [bool(w[0][-1:].isspace()) or n.min(initial=0) < 0 for w, n in zip(words, numbers, strict=True)]
        heads = [self.split(t if all_ else w[0]) for t, w, all_ in zip(texts, words, whole, strict=True)]
        self._learn_new(heads)
        parts, ends = [np.zeros(0, dtype=np.int64)], [0]
        for head, tail, all_ in zip(heads, numbers, whole, strict=True):
            parts.append(np.fromiter(map(self.pieces.__getitem__, head), dtype=np.int64, count=len(head)))
            parts.append(tail[:0] if all_ else tail)
            ends.append(ends[-1] + len(parts[-1]) + len(parts[-2]))
        return np.concatenate(parts), np.array(ends)

    def piece_counts(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of every piece."""
        if self.tokens.used > REMEMBERED:
            self.forget()
        self._learn_new([pieces])
        return self.tokens.values[self._numbers([pieces])[0]]

    def _learn_new(self, texts: list[list[str]]) -> None:
        new = set(chain.from_iterable(texts)).difference(self.pieces)
        if new:
            self.learn_pieces(list(new))

    def _numbers(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The places of all pieces in the pool, and each text's offsets in them."""
        ends = np.cumsum([0, *map(len, texts)])
        known = map(self.pieces.__getitem__, chain.from_iterable(texts))
        return np.fromiter(known, dtype=np.int64, count=ends[-1]), ends

    def _ids(self, places: np.ndarray) -> np.ndarray:
        return _gather(self.pool.values, self.starts_in_pool.values[places], self.tokens.values[places])

    def pieces_from(self, text: str, start: int) -> Iterator[str]:
        """The pieces of a text from a place where one begins, found one by one."""
        return (m[0] for m in self.pattern.finditer(text, start))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of token ids."""
        return _gather(self.joined, self.starts[ids], self.lengths[ids])


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """values[starts[0] : starts[0] + counts[0]], values[starts[1] : ...] and so on in one array."""
    ends = np.cumsum(counts)
    if not len(ends):
        return values[:0]
    return values[np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1])]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once in each Python worker."""
    return Vocabulary(path)


def ship(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; returns the name to open it by there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode_column(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every text as an array; a null text counts as empty.

    ``ranks_path`` names a .tiktoken file that the driver can read.  An input
    column with the added name is replaced.
    """
    docs = docs.drop(ids)
    name = ship(docs.sparkSession, ranks_path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(SparkFiles.get(name))
        for batch in batches:
            for rows, data, offsets in slices(batch, text, SLICE_TEXT):
                raw = data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                found, ends = words.encode(texts)
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, column], names=[*rows.schema.names, ids])

    return docs.mapInArrow(encoded, StructType(docs.schema.fields[:]).add(ids, ArrayType(IntegerType())))


def decode_column(docs: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for; null ids give no bytes."""
    docs = docs.drop(decoded)
    name = ship(docs.sparkSession, ranks_path)

    def bytes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(SparkFiles.get(name))
        for batch in batches:
            column = batch.column(ids)
            texts = [
                None if not row.is_valid else words.decode(row.values.to_numpy(zero_copy_only=False)).tobytes()
                for row in column
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t or b"" for t in texts], pa.binary())],
                names=[*batch.schema.names, decoded],
            )

    return docs.mapInArrow(bytes_of, StructType(docs.schema.fields[:]).add(decoded, "binary"))
