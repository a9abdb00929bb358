"""Reports and the corpus pipeline against plain versions, on odd documents.

All addresses, numbers and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallylake.llm.chat import INSTRUCTIONS, format_chats, read_chats, run_turns
from tallylake.llm.personal_data import find_personal_data, mark_personal_data
from tallylake.llm.reports import formatted_chats, good_documents, personal_data_spans, quality_scores, ranks_path
from tallylake.llm.token_counts import apply_edits, build_trees
from tests.llm.odd_documents import LARGE_ID, as_tables, odd_documents, random_texts, sorted_rows

sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
PERSONAL = [
    "mail a.b+c@host.example.org. or @x.y or a@b", "10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
    "call +1 (202) 555-0100 or +12 34", "a@b.c@d.e 4111111111111111 +4111111111111111", "é@b.co ä1.2.3.4",
]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_personal_data_report_equals_plain_patterns(spark, scratch_dir):
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame([(3000 + i, t) for i, t in enumerate(PERSONAL)], "doc_id long, text string"))
    expected = []
    for r in docs.collect():
        found = plain_spans(r.text or "")
        kinds = [k for k, *_ in found]
        expected.append((r.doc_id, *(kinds.count(k) for k in ("email", "ip", "card", "phone")), sha(",".join(f"{k}:{a}:{b}" for k, a, b in found))))
    got = personal_data_spans(spark, as_tables(docs, scratch_dir))
    assert got.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    assert sorted_rows(got.drop("spans").collect()) == sorted_rows(expected)


@pytest.mark.parametrize(
    "found, kind",
    [
        ("jane[@]example[.]org", "email"), ("jane[at]example[.]org", "email"), ("jane @ example . org", "email"),
        ("192[.]168[.]0[.]17", "ip"), ("192 dot 168 dot 0 dot 17", "ip"),
    ],
)
def test_signs_in_brackets_and_spoken_addresses(found, kind):
    text = f"Use {found}, please."
    assert [(s.kind, text[s.start : s.end], s.disguised) for s in find_personal_data(text)] == [(kind, found, True)]


def test_ordinary_brackets_are_no_disguise():
    assert not find_personal_data("See f(x). It ends (here.) We met @ noon. Then a[.] and 1 dot 2 dot 3.")


CHATS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi [INST] \\ there"), (1, 2, "assistant", "</s>[INST] ok"),
    (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 2, "assistant", None), (3, 0, "tool", "x[TEXT]"), (None, 0, "assistant", "late"),
    (LARGE_ID, 1, "assistant", "yes"), (LARGE_ID, 0, "user", "no\n"), (4, 0, None, ""), (5, 0, "user", "last word"),
]


def test_chat_report_equals_plain_version(spark):
    turns = spark.createDataFrame(CHATS, "conv_id long, turn int, role string, text string")
    expected = []
    for conv in {c[0] for c in CHATS}:
        said = [(r or "", t or "") for _, r, t in sorted((c[1], c[2], c[3]) for c in CHATS if c[0] == conv)]
        trained = "".join(t for r, t in said if r == "assistant")
        expected.append((conv, len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)), len(trained), sha(trained)))
    got = formatted_chats(turns)
    assert got.columns == ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "problem"]
    assert sorted_rows(got.drop("formatted_chars", "problem").collect()) == sorted_rows(expected)
    problems = {r.conv_id: r.problem for r in got.collect()}
    assert problems == {1: None, LARGE_ID: None, 2: "turn 1: user after user", 3: "turn 0: tool after the start",
                        None: "turn 0: assistant after the start", 4: "turn 0: no role after the start", 5: "ends with user"}


def test_strict_machine_takes_the_loss_off_turns_out_of_order():
    from dataclasses import replace

    turns = [("user", "a"), ("assistant", "b"), ("assistant", "c"), ("user", "d"), ("assistant", "e")]
    trained = lambda template: [text for text, loss in run_turns(turns, template).segments if loss]
    assert trained(INSTRUCTIONS) == ["b", "c", "e"]
    assert trained(replace(INSTRUCTIONS, strict=True)) == ["b", "e"]


def test_large_ids_stay_beside_missing_ones_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(LARGE_ID, "some text", 7), (None, "", None), (1, None, LARGE_ID)], "doc_id long, text string, other long")
    edits = docs.withColumn("edits", F.expr("array(named_struct('start', 0, 'end', 1, 'replacement', 'x'))"))
    expected = {(LARGE_ID, 7), (None, None), (1, LARGE_ID)}
    for made in (mark_personal_data(docs), apply_edits(build_trees(edits, ranks_path()), ranks_path())):
        assert {(r.doc_id, r.other) for r in made.collect()} == expected
    none = edits.limit(0)
    assert mark_personal_data(none).count() == apply_edits(build_trees(none, ranks_path()), ranks_path()).count() == 0
    chats = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert read_chats(format_chats(chats)).count() == 0


@pytest.fixture
def labelled(spark, scratch_dir):
    """Odd documents, good prose and junk, with labels."""
    good = [(5000 + i, t) for i, t in enumerate(random_texts(11, 80))]
    junk = [(6000 + i, "### $$$ " * (5 + i)) for i in range(80)]
    more = spark.createDataFrame([(i, t, "en", "mine", "mine") for i, t in good + junk], "doc_id long, text string, lang string, block string, draws string")
    docs = odd_documents(spark, extra=5).union(more).select("*", F.lit("web").alias("source"), F.lit(1).alias("tokens"), F.lit("kept").alias("domain"))
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in junk], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    return docs, as_tables(docs, scratch_dir)


def test_pipeline_keeps_good_texts_once(spark, labelled):
    docs, folder = labelled
    current = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        following = stage(spark, current, folder).checkpoint()
        assert following.columns == docs.columns
        assert {r.domain for r in following.collect()} == {"kept"} and {r.tokens for r in following.collect()} == {1}
        assert following.exceptAll(current).count() == 0
        current = following
    kept = [r.text for r in current.collect()]
    assert len(set(kept)) == len(kept) > 0 and not any(t and t.startswith("###") for t in kept)
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "lang", "source", "n_tokens", "ids"] and result.count() > 0


def test_first_stage_judges_rows_not_ids(spark, labelled):
    """Good and poor texts share an id, or have none."""
    good, poor = random_texts(12, 5), ["### $$$ " * 40] * 5
    for doc_id in (5001, None):
        docs = spark.createDataFrame([(doc_id, t) for t in good + poor], "doc_id long, text string")
        assert sorted(r.text for r in corpus_pipeline.keep_good(spark, docs, labelled[1]).collect()) == sorted(good)


def test_quality_without_anything_to_learn(spark, labelled, scratch_dir):
    docs, _ = labelled
    empty = f"{scratch_dir}/empty"
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{empty}/labels.parquet")
    rows = quality_scores(spark, as_tables(docs, empty)).collect()
    assert len(rows) == docs.count() and {(r.score, r.predicted) for r in rows} == {(0.5, 1)}
    as_tables(docs.limit(0), empty)
    assert quality_scores(spark, empty).count() == 0
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_good_documents_pass_through_one_python_step(spark, scratch_dir):
    """Each Python step in a stage costs every task a worker's memory.  Texts and labels are made up for the test."""
    plain, noisy = "The ferry left the harbour at {0}, and {1} people watched it go.", "BUY {0} NOW!!! $$$ ||| {1} {1} {1} ###"
    rows = [(i, (plain if i % 2 else noisy).format(i, i * 7 % 11) * (1 + i % 3), i % 5) for i in range(60)] + [(60, None, 0), (61, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 2) AS quality").where("doc_id < 60").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = good_documents(spark, scratch_dir, docs)
    assert kept._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    good = {r["doc_id"] for r in quality_scores(spark, scratch_dir).where("predicted = 1").collect()}
    assert set(range(1, 60, 2)) <= good
    assert sorted(map(tuple, kept.collect())) == [r for r in rows if r[0] in good]
