"""Tokens of two tokenizers matched over the same bytes.

Tokenizer A is a byte-level BPE given as ranks, tokenizer B a SentencePiece model.
Both encode a text with one blank in front.  Two tokens are linked when their byte
ranges overlap, and where tokens of both end at the same byte the text is cut:
between two cuts lies the smallest group of A tokens that covers the same bytes
as a group of B tokens.  Such groups carry a model's outputs or embeddings over
from one vocabulary to another.

The merge runs in lockstep over a whole batch: one state vector holds, for every
document, the current token of A and of B.  Each step emits one link per document,
and a cut where both tokens end together, then moves on the token that ends first.
Finished documents leave the state.  A long document takes part as several lanes
that begin where both tokenizers end a token.

How often two ids are linked in the whole corpus tells how far a link can be
trusted.  ``score_links`` counts that.  Documents that were aligned together share
one list of distinct pairs, so what is shuffled and joined are the pairs of each
such block, not those of each document.

A null or empty text has no tokens, and neither has one that B doesn't give back
byte for byte (B reads U+2581 as a blank).
"""

from __future__ import annotations

import base64
import re
import secrets
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from tallylake.llm.byte_bpe import SPLIT_PATTERN, ship, vocabulary
from tallylake.llm.batches import free_name, text_column, with_columns
from tallylake.llm.text_arrays import slices
from tallylake.sources.workspace import fresh_folder

# Bytes of text aligned at once.
BLOCK_BYTES = 4_000_000
# A tokens after which a document's next lane may begin.
LANE_TOKENS = 1024
# White space of this length overflows the stack of tiktoken's pattern matcher.
LONG_BLANK = re.compile(r"\s{10000}")

LINKS_TYPE = (
    StructType()
    .add("block", LongType())
    .add("pairs", ArrayType(IntegerType()))
    .add("times", ArrayType(IntegerType()))
    .add("block_pairs", ArrayType(LongType()))
    .add("block_times", ArrayType(LongType()))
)
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Bytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        # Each id's digits and what follows it, in eight bytes filled up with zeros.
        self.written = [
            np.frombuffer(b"".join(f"{i}{mark}".encode().ljust(8, b"\0") for i in range(len(tokens))), dtype=np.uint64)
            for mark in (",", "|", ";", "")
        ]

    def of(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of ``ids``, whose running total of lengths is ``ends``."""
        counts = self.lengths[ids]
        return self.joined[np.repeat(self.starts[ids] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What every piece stands for: a byte, or text with U+2581 for blanks."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class TokenizerPair:
    """Both tokenizers, read once in each Python worker."""

    def __init__(self, ranks_path: str, pieces_path: str) -> None:
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks_path = ranks_path
        self.encoding = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        by_rank = {rank: token for token, rank in ranks.items()}
        self.a = Bytes([by_rank.get(i, b"") for i in range(max(by_rank) + 1)])
        self.b = Bytes(piece_bytes(self.model))

    def encode_a(self, text: str) -> np.ndarray:
        if len(text) > 10_000 and LONG_BLANK.search(text):
            return vocabulary(self.ranks_path).encode([text])[0]
        return np.array(self.encoding.encode_ordinary(text), dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of every text by A and by B; none where B doesn't give the text back."""
        a = [self.encode_a(" " + t) if t else np.zeros(0, np.int64) for t in texts]
        b = [np.array(ids, dtype=np.int64) for ids in self.model.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            ends = np.cumsum(self.b.lengths[b[i]])
            if not text or self.b.of(b[i], ends).tobytes() != b" " + text.encode():
                a[i], b[i] = a[i][:0], b[i][:0]
        return a, b


@lru_cache(maxsize=2)
def tokenizer_pair(ranks_path: str, pieces_path: str) -> TokenizerPair:
    return TokenizerPair(ranks_path, pieces_path)


def lanes(ends_a: np.ndarray, ends_b: np.ndarray, offsets_a: np.ndarray, size: int = LANE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The A and B tokens with which lanes begin, and the ends of both lists.

    Every document begins a lane; a long one begins another at the first common end
    after each ``size`` tokens of A."""
    counts = np.diff(offsets_a)
    more = np.maximum(0, (counts - 1) // size)
    k = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    probe = np.repeat(offsets_a[:-1], more) + k * size
    while True:
        apart = ends_b[np.searchsorted(ends_b, ends_a[probe])] != ends_a[probe] if len(probe) else np.zeros(0, bool)
        if not apart.any():
            break
        probe[apart] += 1
    starts_a = np.unique(np.concatenate([offsets_a, probe + 1]))
    reached = np.concatenate([[0], ends_a])[starts_a]
    return starts_a, np.searchsorted(ends_b, reached, side="right")


def merge(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The A and B tokens of every link in the order of the text, and whether a cut follows it.

    Tokens are numbered through the batch, and ``ends_a`` and ``ends_b`` say at
    which of its bytes they end."""
    room = np.diff(starts_a) + np.diff(starts_b)
    linked = np.full((2, room.sum()), -1, dtype=np.int64)
    cut = np.zeros(room.sum(), dtype=bool)
    a, b, stop, at = starts_a[:-1].copy(), starts_b[:-1].copy(), starts_a[1:], np.cumsum(room) - room
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        linked[0, at], linked[1, at] = a, b
        cut[at] = end_a == end_b
        a += end_a <= end_b
        b += end_b <= end_a
        at += 1
        going = a < stop
        if not going.all():
            a, b, stop, at = a[going], b[going], stop[going], at[going]
    used = linked[0] >= 0
    return linked[0, used], linked[1, used], cut[used]


def written_groups(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, cuts: tuple[np.ndarray, np.ndarray], offsets: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """Every document's groups as text, ``a1,a2|b1;a3|b2,b3``: ids of A, then those of B."""
    last_a, last_b = cuts
    mark_a, mark_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    mark_a[last_a], mark_b[last_b] = 1, 2
    mark_b[offsets[1][1:][np.diff(offsets[1]) > 0] - 1] = 3
    words = np.zeros(len(a) + len(b), dtype=np.uint64)
    # Before a token of A stand the B tokens of earlier groups; before one of B, the A tokens up to its own.
    place_a = np.arange(len(a)) + np.repeat(np.concatenate([[0], last_b + 1])[:-1], np.diff(last_a, prepend=-1))
    place_b = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    words[place_a] = np.stack(pair.a.written)[mark_a, a]
    words[place_b] = np.stack(pair.b.written)[mark_b, b]
    chars = words.view(np.uint8)
    solid = chars != 0
    ends = np.concatenate([[0], np.cumsum(solid.reshape(-1, 8).sum(axis=1))])
    return text_column(chars[solid], ends[offsets[0] + offsets[1]])


def align_texts(pair: TokenizerPair, texts: list[str]) -> dict[str, pa.Array]:
    """The columns that ``align_tokens`` adds for a batch of texts."""
    ids_a, ids_b = pair.encode(texts)
    offsets_a, offsets_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
    a, b = np.concatenate([*ids_a, np.zeros(0, np.int64)]), np.concatenate([*ids_b, np.zeros(0, np.int64)])
    ends_a, ends_b = np.cumsum(pair.a.lengths[a]), np.cumsum(pair.b.lengths[b])
    link_a, link_b, cut = merge(ends_a, ends_b, *lanes(ends_a, ends_b, offsets_a))
    cuts = link_a[cut], link_b[cut]
    before = np.searchsorted(link_a, offsets_a)
    distinct = pa.array(a[link_a] << 32 | b[link_b]).dictionary_encode()
    kinds, numbers = distinct.dictionary, distinct.indices.to_numpy().astype(np.int64)
    # Each document's distinct pairs, and how often it holds each.
    keys = np.repeat(np.arange(len(texts)), np.diff(before)) * max(1, len(kinds)) + numbers
    keys.sort()
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(firsts, append=len(keys))
    text, number = np.divmod(keys[firsts], max(1, len(kinds)))
    ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    once = np.array([0, *[len(kinds)] * len(texts)], dtype=np.int32)
    links = pa.StructArray.from_arrays(
        [
            pa.array(np.full(len(texts), secrets.randbits(63)), pa.int64()),
            pa.ListArray.from_arrays(ends, pa.array(number, pa.int32())),
            pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
            pa.ListArray.from_arrays(once, kinds),
            pa.ListArray.from_arrays(once, pa.array(np.bincount(numbers, minlength=len(kinds)))),
        ],
        names=["block", "pairs", "times", "block_pairs", "block_times"],
    )
    sizes = (np.diff(offsets_a), np.diff(offsets_b), np.diff(np.searchsorted(cuts[0], offsets_a)), np.diff(before))
    return {name: pa.array(size, pa.int64()) for name, size in zip(COUNTS, sizes, strict=True)} | {
        "groups": written_groups(pair, a, b, cuts, (offsets_a, offsets_b)),
        "links": links,
    }


def align_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """Add how the tokens of both tokenizers match in every text.

    ``n_a``, ``n_b``: tokens; ``groups``: the ids of all groups as text
    (``a1,a2|b1;a3|b2,b3``) and ``n_groups`` their number; ``n_links``: overlapping
    tokens; ``links``: what ``score_links`` needs.  Input columns with these names
    are replaced.  Both paths name files that the driver can read.
    """
    added = [*COUNTS, "groups", "links"]
    docs = docs.drop(*[c for c in added if c != text])
    names = ship(docs.sparkSession, ranks_path), ship(docs.sparkSession, pieces_path)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*map(SparkFiles.get, names))
        for batch in batches:
            for rows, data, offsets in slices(batch, text, BLOCK_BYTES):
                raw = data.tobytes()
                texts = [raw[i:j].decode() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
                yield with_columns(rows, align_texts(pair, texts))

    schema = StructType(docs.schema.fields[:])
    for name in COUNTS:
        schema = schema.add(name, LongType())
    return docs.mapInArrow(aligned, schema.add("groups", StringType()).add("links", LINKS_TYPE))


def corpus_counts(aligned: DataFrame) -> DataFrame:
    """For every pair of each block: how often the corpus links it, and whether its B id is linked with no other A id more often."""
    pairs = aligned.select(F.col("links.block").alias("block"), F.posexplode(F.arrays_zip("links.block_pairs", "links.block_times")).alias("number", "p"))
    pairs = pairs.select("block", "number", F.col("p.block_pairs").alias("pair"), F.col("p.block_times").alias("times"))
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.col("pair").bitwiseAND(2**32 - 1))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    return pairs.join(judged, "pair").select("block", "number", "total", "best")


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_best`` and ``count_sum``, which rate each document's links by the whole corpus.

    A link's count is how many links of all documents join the same two ids.
    ``count_sum`` adds these counts up; ``n_best`` counts the links whose count is
    the highest that their B id has, ties included.  Other columns are kept and
    shuffled, so drop texts first.  The table is written to the session's shared
    checkpoint folder on the way.
    """
    spark = aligned.sparkSession
    folder = fresh_folder(spark, "alignment")
    aligned = aligned.drop("n_best", "count_sum")
    aligned.write.parquet(folder)
    aligned = spark.read.schema(aligned.schema).parquet(folder)
    kept = [c for c in aligned.columns if c != "links"]
    block = free_name(aligned, "block")
    docs = aligned.select(*kept, F.col("links.block").alias(block), F.col("links.pairs").alias(f"{block}_pairs"), F.col("links.times").alias(f"{block}_times"))
    schema = StructType([aligned.schema[c] for c in kept]).add("n_best", LongType()).add("count_sum", LongType())

    def scored(rows: pa.Table, counts: pa.Table) -> pa.Table:
        total, best = np.zeros(counts.num_rows, dtype=np.int64), np.zeros(counts.num_rows, dtype=np.int64)
        number = counts.column("number").to_numpy()
        total[number], best[number] = counts.column("total").to_numpy(), counts.column("best").to_numpy()
        pairs, times = (rows.column(f"{block}_{c}").combine_chunks() for c in ("pairs", "times"))
        ends = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
        pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        sums = [np.diff(np.concatenate([[0], np.cumsum(times * v[pairs])])[ends]) for v in (best, total)]
        return pa.Table.from_arrays([*[rows.column(c) for c in kept], *map(pa.array, sums)], names=[*kept, "n_best", "count_sum"])

    return docs.groupBy(block).cogroup(corpus_counts(aligned).groupBy("block")).applyInArrow(scored, schema)
