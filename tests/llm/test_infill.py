"""Fill-in-the-middle texts against a plain version for single texts."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tallylake.llm.infill import restore, to_infill
from tallylake.llm.reports import infilled_documents
from tests.llm.odd_documents import as_tables, odd_documents, sorted_rows

sha = lambda t: hashlib.sha256(t.encode()).hexdigest()


def plain_infill(doc_id, text, seed=7, infill=100, spm=50, marks=("<P>", "<S>", "<M>")):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"{seed}:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in marks) or h[2] % 100 >= infill:
        return len(lines), "plain", None, None, text
    p, s, m = marks
    if h[3] % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), s + suffix + p + prefix + m + middle
    return len(lines), "psm", len(prefix), len(middle), p + prefix + s + suffix + m + middle


def test_report_equals_plain_version(spark, scratch_dir):
    docs = odd_documents(spark)
    expected = []
    for r in docs.collect():
        n, form, prefix, middle, out = plain_infill(r.doc_id, r.text)
        expected.append((r.doc_id, n, form, prefix, middle, sha(out), sha(r.text or "")))
    got = infilled_documents(spark, as_tables(docs, scratch_dir))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted_rows(got.collect()) == sorted_rows(expected)


def test_shares_seed_marks_and_other_columns(spark):
    marks = ("[pre]", "[suf]", "{mid}")
    docs = odd_documents(spark).withColumn("form", F.lit("replaced"))
    made = to_infill(docs, seed=3, marks=marks, infill_percent=60, spm_percent=20)
    assert made.columns == ["doc_id", "text", "lang", "block", "draws", "infill", "form", "n_lines", "prefix_chars", "middle_chars"]
    rows = restore(made, marks=marks).collect()
    assert {r.draws for r in rows} == {"mine"}
    for r in rows:
        n, form, prefix, middle, out = plain_infill(r.doc_id, r.text, 3, 60, 20, marks)
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.infill) == (n, form, prefix, middle, out)
        assert r.restored == (r.text or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_damaged_texts_restore_to_null(spark):
    rows = [("psm", "<P>a<S>c<M>b"), ("spm", "<S>c<P>a<M>b"), ("psm", "<S>c<P>a<M>b"), ("psm", "<P>a<S>c"), ("spm", "x<S>c<P>a<M>b"), (None, "abc"), ("plain", "<P>")]
    got = restore(spark.createDataFrame(rows, "form string, infill string")).collect()
    assert [r.restored for r in got] == ["abc", "abc", None, None, None, None, "<P>"]


def test_empty_table_and_unfit_marks(spark):
    assert restore(to_infill(odd_documents(spark).limit(0))).count() == 0
    for marks in [("<P>", "<P>", "<M>"), ("", "b", "c"), ("ab", "ba", "c"), ("<P", "<P>", "<M>")]:
        with pytest.raises(ValueError, match="marks"):
            to_infill(odd_documents(spark), marks=marks)
