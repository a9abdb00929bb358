"""Quality rules on words and tokens against a plain version, and their verdict on made-up junk."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallylake.llm.fertility import fertility, judge_texts, measure_texts
from tallylake.llm.reports import fertile_documents
from tests.llm.odd_documents import as_tables, odd_documents, sorted_rows

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def paths():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"))


def base_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            dup += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed


def test_base_rules_equal_plain_version(spark, scratch_dir):
    passages = ["one two three four five six", "a b c d e a b c d e", "x x x x x x x", "p q r s t\np q r s t\np q r s\n", " line\nline\nline\r\nline", "one two three four"]
    more = spark.createDataFrame([(2000 + i, t + " filler words that are not repeated anywhere else" * (i % 2), "en", "", "") for i, t in enumerate(passages)], "doc_id long, text string, lang string, block string, draws string")
    docs = odd_documents(spark).union(more)
    got = fertile_documents(spark, as_tables(docs, scratch_dir))
    assert got.columns[:6] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = got.select(*got.columns[:6], "base_failed").collect()
    assert sorted_rows(rows) == sorted_rows((r.doc_id, *base_counts(r.text)) for r in docs.collect())
    assert got.where("base_failed and kept").count() == 0


def test_measures_equal_plain_version(spark, paths):
    vocabulary = fertility(*paths)
    docs = odd_documents(spark).withColumn("kept", F.lit("mine"))
    measured = measure_texts(docs, *paths)
    assert measured.columns[: len(docs.columns)] == docs.columns
    for r in measured.where("doc_id <> 900").collect():
        words = re.findall(WORD, r.text or "")
        tokens = [t for w in words for t in vocabulary.encoding.encode_ordinary(" " + w)]
        pieces = [p for w in words for p in vocabulary.model.encode(w)]
        if not words:
            assert (r.n_tokens, r.chars_per_token, r.byte_share, r.token_entropy) == (0, None, None, None)
            continue
        assert r.n_tokens == len(tokens)
        assert r.chars_per_token == pytest.approx(sum(map(len, words)) / len(tokens))
        assert r.byte_share == pytest.approx(sum(map(vocabulary.model.is_byte, pieces)) / len(pieces))
        shares = [n / len(tokens) for n in Counter(tokens).values()]
        assert r.token_entropy == pytest.approx(-sum(p * math.log2(p) for p in shares), abs=1e-9)


def test_bands_reject_junk_and_keep_prose(spark, paths):
    """Made-up prose of common words, and the same with random letters, unknown script or one sentence's words only."""
    rng = random.Random(4)
    common = "time year people way day man thing woman life child world school state family student group country problem hand part place case week company system program question work government number night point home water room mother area money story fact month lot right study book eye job word business issue side kind head house service friend father power hour game line end member law car city".split()
    prose = lambda n: " ".join(rng.choice(common) for _ in range(n))
    rows = [(i, "en", prose(rng.randrange(15, 300))) for i in range(300)]
    rows += [(i, None, prose(rng.randrange(15, 300))) for i in range(300, 320)]
    letters = lambda: " ".join("".join(rng.choice("bcdfghjklmnpqrstvwxz") for _ in range(8)) for _ in range(150))
    rows += [(1000 + i, "en", letters()) for i in range(10)]
    rows += [(1100 + i, "en", " ".join("ᚠᚢᚦᚨᚱᚲ" for _ in range(9)) + " " + " ".join(chr(0x16A0 + rng.randrange(60)) * 4 for _ in range(150))) for i in range(10)]
    rows += [(1200 + i, "en", " ".join(rng.choice(["time", "year", "people", "way"]) for _ in range(300))) for i in range(10)]
    measured = measure_texts(spark.createDataFrame(rows, "doc_id long, lang string, text string"), *paths).drop("text")
    kept = {r.doc_id: r.kept for r in judge_texts(measured.checkpoint()).collect()}
    assert sum(kept[i] for i in range(320)) >= 317
    assert not any(kept[i] for i in kept if i >= 1000)


def test_empty_and_one_row_tables(spark, paths):
    docs = odd_documents(spark)
    assert judge_texts(measure_texts(docs.limit(0), *paths)).count() == 0
    assert judge_texts(measure_texts(docs.where("doc_id = 4"), *paths)).count() == 1
