"""Token alignment against a plain version that compares all byte ranges of a text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallylake.llm import alignment
from tallylake.llm.reports import aligned_tokens
from tests.llm.odd_documents import as_tables, odd_documents, sorted_rows


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@pytest.fixture(scope="module")
def plain():
    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(i: int) -> bytes:
        p = b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()

    def aligned(text: str | None):
        """Ids of A and B, links as pairs of ids, and the groups."""
        if not text:
            return [], [], [], ""
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a, bytes_b = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a], [piece(i) for i in ids_b]
        if b"".join(bytes_b) != b" " + text.encode() or b"".join(bytes_a) != b" " + text.encode():
            return [], [], [], ""
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]), np.cumsum([*map(len, bytes_b)])
        starts_b = ends_b - [*map(len, bytes_b)]
        links = []
        for i, end in enumerate(ends_a):
            start = end - len(bytes_a[i])
            links += [(ids_a[i], ids_b[j]) for j in np.flatnonzero((starts_b < end) & (ends_b > start))]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = int(np.searchsorted(ends_a, end)) + 1, int(np.searchsorted(ends_b, end)) + 1
            groups.append(",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m])))
            i, j = k, m
        return ids_a, ids_b, links, ";".join(groups)

    return aligned


@pytest.mark.parametrize("lane, block", [(alignment.LANE_TOKENS, alignment.BLOCK_BYTES), (7, 20_000)])
def test_report_equals_plain_version(spark, scratch_dir, monkeypatch, plain, lane, block):
    monkeypatch.setattr(alignment.lanes, "__defaults__", (lane,))
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    docs = odd_documents(spark, extra=40).where("doc_id is null or doc_id <> 900")
    found = [(r.doc_id, *plain(r.text)) for r in docs.collect()]
    counts = Counter(pair for r in found for pair in r[3])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    expected = [
        (
            doc_id, len(a), len(b), groups.count("|"), len(links),
            hashlib.sha256(groups.encode()).hexdigest() if a else "",
            sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
        )
        for doc_id, a, b, links, groups in found
    ]
    got = aligned_tokens(spark, as_tables(docs, scratch_dir))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted_rows(got.collect()) == sorted_rows(expected)


def test_groups_and_other_columns(spark, plain):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    docs = odd_documents(spark, extra=5).withColumn("n_best", F.lit("replaced"))
    aligned = alignment.align_tokens(docs, *paths)
    assert aligned.columns[:6] == docs.columns
    for r in aligned.where("doc_id <> 900").collect():
        assert r.groups == plain(r.text)[3]
    scored = alignment.score_links(aligned)
    assert scored.columns == [*docs.columns[:5], "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert {r.block for r in scored.collect()} == {"mine"}
    assert alignment.score_links(alignment.align_tokens(docs.limit(0), *paths)).count() == 0


def test_very_long_white_space(plain):
    folder = os.environ["TOKENIZER_DIR"]
    pair = alignment.tokenizer_pair(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    text = "a" + " " * 200_000 + "b" + "\n" * 1000
    a, b, _, _ = (x for x in plain(text[:20]))
    assert a and b
    got = alignment.align_texts(pair, [text, "a b"])
    written = got["groups"].to_pylist()[0]
    ids = [int(i) for g in written.split(";") for i in g.split("|")[0].split(",")]
    assert b"".join(pair.encoding.decode_single_token_bytes(i) for i in ids) == b" " + text.encode()
