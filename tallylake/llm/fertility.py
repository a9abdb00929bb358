"""Quality rules from how well public tokenizers know a text.

A vocabulary learnt from ordinary text splits ordinary words into few tokens.
Garbled, upper-case or symbol-ridden text falls into many, text in an unknown
script into single bytes, and text that repeats itself uses few different tokens.
Three measures of a document say so:

- ``chars_per_token``: characters of its words for each byte-level BPE token
- ``byte_share``: share of single bytes among its SentencePiece tokens
- ``token_entropy``: entropy of its byte-level BPE tokens in bits

What is ordinary differs between languages, so every language has its own band for
each measure: the quartiles of its documents, widened by a multiple of the distance
between them.  The bands come from all documents and reject those outside.  Short
texts vary more by chance; they are pulled towards their language's median.

Plain rules go first: too few words, or too many words in repeated passages.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from tallylake.llm.batches import free_name, line_ends, with_columns
from tallylake.llm.byte_bpe import SPLIT_PATTERN, ship
from tallylake.llm.text_arrays import mix, slices, words
from tallylake.operators.joins import join_small

# Documents with fewer words, or a larger share of them in repeated passages, are rejected.
LEAST_WORDS = 10
REPEATED_PERCENT = 20
PASSAGE_WORDS = 5
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# The measures, each with the least distance between quartiles that its band assumes.
MEASURES = {"chars_per_token": 0.05, "byte_share": 0.01, "token_entropy": 0.2}
# How far a band reaches beyond the quartiles, in distances between them.
BAND_WIDTH = 3.0
# The weight in tokens of a language's median in the measures of one document.
MEDIAN_TOKENS = 100
# Languages with fewer documents share the bands of all.
LEAST_DOCUMENTS = 100

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


class Fertility:
    """Two vocabularies that count the tokens of single words."""

    def __init__(self, ranks_path: str, pieces_path: str) -> None:
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = max(ranks.values()) + 1
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])

    def tokens(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The byte-level BPE tokens of all words, each behind a blank, and each word's number of them."""
        ids = [self.encoding.encode_ordinary(" " + w) for w in found]
        counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter((i for word in ids for i in word), dtype=np.int64, count=counts.sum()), counts

    def pieces(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Every word's number of SentencePiece tokens, and how many of them are single bytes."""
        ids = self.model.encode(found, num_threads=1)
        counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter((i for word in ids for i in word), dtype=np.int64, count=counts.sum())
        return counts, np.diff(np.concatenate([[0], np.cumsum(self.is_byte[flat])])[np.concatenate([[0], np.cumsum(counts)])])


@lru_cache(maxsize=2)
def fertility(ranks_path: str, pieces_path: str) -> Fertility:
    return Fertility(ranks_path, pieces_path)


def number_strings(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Strings that lie one after the other, as numbers with equal ones for equal strings, and the distinct strings."""
    offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64))
    strings = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    return strings.indices.to_numpy().astype(np.int64), strings.dictionary


def repeated_words(word: np.ndarray, text: np.ndarray, size: int = PASSAGE_WORDS) -> np.ndarray:
    """Which words lie in a run of ``size`` words that their text holds twice or more."""
    covered = np.zeros(len(word) + 1, dtype=np.int64)
    starts = np.flatnonzero(text[size - 1 :] == text[: len(text) - size + 1]) if len(word) >= size else np.zeros(0, np.int64)
    keys = text[starts].astype(np.uint64)
    for k in range(size):
        keys = mix(keys + word[starts + k].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    first, second = starts[order[:-1]], starts[order[1:]]
    equal = (keys[order[:-1]] == keys[order[1:]]) & (text[first] == text[second])
    for k in range(size):
        equal &= word[first + k] == word[second + k]
    twice = np.union1d(first[equal], second[equal])
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + size, -1)
    return np.cumsum(covered[:-1]) > 0


def entropies(tokens: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The entropy of each text's tokens in bits."""
    keys = np.sort(text * size + tokens)
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(firsts, append=len(keys))
    total = np.bincount(text, minlength=texts)
    return np.log2(np.maximum(total, 1)) - np.bincount(keys[firsts] // size, times * np.log2(times), texts) / np.maximum(total, 1)


def measure_batch(vocabularies: Fertility, data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """The columns that ``measure_texts`` adds for texts that lie one after the other."""
    texts = len(offsets) - 1
    first, end, text = words(data, offsets)
    word, distinct = number_strings(data[~_BLANK[data]], np.cumsum(end - first))
    found = [w.decode() for w in distinct.to_pylist()]
    chars = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    ids, n_ids = vocabularies.tokens(found)
    n_pieces, n_bytes = vocabularies.pieces(found)

    ends, before = line_ends(data, offsets)
    solid = np.concatenate([[0], np.cumsum(~_BLANK[data])])[np.concatenate([[0], ends])]
    line, lines = number_strings(data[data != 10], np.concatenate([[0], np.cumsum(data != 10)])[ends])
    key = (np.repeat(np.arange(texts), np.diff(before)) * max(1, len(lines)) + line)[np.diff(solid) > 0]
    kept = np.unique(key)

    counted = lambda values: np.bincount(text, values, texts)
    per_text = lambda keys: np.bincount(keys // max(1, len(lines)), minlength=texts)
    n_tokens, chars_in_words = counted(n_ids[word]), counted(chars[word])
    spread = np.repeat(np.cumsum(n_ids)[word] - n_ids[word] - (np.cumsum(n_ids[word]) - n_ids[word]), n_ids[word])
    tokens = ids[spread + np.arange(len(spread))]
    empty = n_tokens == 0
    share = lambda part, whole: pa.array(part / np.maximum(whole, 1), pa.float64(), mask=empty)
    counts = {
        "n_words": np.bincount(text, minlength=texts),
        "word_chars": chars_in_words,
        "n_symbols": np.diff(np.concatenate([[0], np.cumsum(_SYMBOL[data])])[offsets]),
        "n_dup_lines": per_text(key) - per_text(kept),
        "n_repeat_words": counted(repeated_words(word, text)),
        "n_tokens": n_tokens,
    }
    return {name: pa.array(values.astype(np.int64)) for name, values in counts.items()} | {
        "chars_per_token": share(chars_in_words, n_tokens),
        "byte_share": share(counted(n_bytes[word]), counted(n_pieces[word])),
        "token_entropy": share(entropies(tokens, np.repeat(text, n_ids[word]), texts, vocabularies.size), 1),
    }


def measure_texts(docs: DataFrame, ranks_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """Add word and token statistics of every text.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words in passages
    of five words that the text holds more than once.  A null text counts as empty;
    texts without words have null measures.  Input columns with the added names are
    replaced.  Both paths name files that the driver can read.
    """
    added = [*COUNTS, "n_tokens", *MEASURES]
    docs = docs.drop(*[c for c in added if c != text])
    names = ship(docs.sparkSession, ranks_path), ship(docs.sparkSession, pieces_path)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = fertility(*map(SparkFiles.get, names))
        for batch in batches:
            for rows, data, offsets in slices(batch, text):
                yield with_columns(rows, measure_batch(vocabularies, data, offsets))

    schema = StructType(docs.schema.fields[:])
    for name in added:
        schema = schema.add(name, DoubleType() if name in MEASURES else LongType())
    return docs.mapInArrow(measured, schema)


def fertility_bands(measured: DataFrame, by: str = "lang") -> DataFrame:
    """Median and band of every measure for each value of ``by``: one row per language.

    A null language is a group.  Small groups get the bands of all documents."""
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(m) for m in MEASURES]
    own = measured.groupBy(by).agg(F.count("n_tokens").alias("documents"), *quartiles)
    every = measured.agg(*quartiles).first()
    columns = [F.col(by)]
    for m, least in MEASURES.items():
        q = F.when(F.col("documents") >= LEAST_DOCUMENTS, F.col(m)).otherwise(F.lit(every[m]))
        reach = BAND_WIDTH * F.greatest(q[2] - q[0], F.lit(least))
        columns.append(F.struct((q[0] - reach).alias("low"), q[1].alias("median"), (q[2] + reach).alias("high")).alias(m))
    return own.select(columns)


def judge_texts(measured: DataFrame, by: str = "lang") -> DataFrame:
    """Add ``base_failed``, the plain rules' verdict, and ``kept``, that of all rules.

    ``measured`` comes from ``measure_texts``, has a column ``by`` and is read twice,
    so drop its texts and store it first.  Input columns with the added names are
    replaced.
    """
    measured = measured.drop("base_failed", "kept")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    group, band = free_name(judged, "group"), free_name(judged, "band")
    key = F.struct(F.col(by).alias("value"))  # joins null with null
    bands = fertility_bands(judged.where(~F.col("base_failed")), by).select(key.alias(group), F.struct(*MEASURES).alias(band))
    judged = join_small(judged.withColumn(group, key), bands, group, "left")
    inside = ~F.col("base_failed")
    for m in MEASURES:
        limits = F.col(band)[m]
        pulled = (F.col(m) * F.col("n_tokens") + limits["median"] * MEDIAN_TOKENS) / (F.col("n_tokens") + MEDIAN_TOKENS)
        inside &= F.coalesce(pulled.between(limits["low"], limits["high"]), F.lit(True))
    return judged.withColumn("kept", inside).select(*measured.columns, "base_failed", "kept")
