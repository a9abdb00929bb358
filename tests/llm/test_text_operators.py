"""Text operators against brute-force versions, round trips and held-out rows.

All texts, addresses, numbers and chat turns here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallylake.llm import near_copies, near_vectors
from tallylake.llm import shards as shards_module
from tallylake.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode_column, encode_column
from tallylake.llm.chat import INSTRUCTIONS, escape, format_chats, order_problem, read_chats, unescape
from tallylake.llm.components import components
from tallylake.llm.exact_copies import drop_copies, mark_copies
from tallylake.llm.mixing import estimated_tokens, leaf_budgets, mix_sources
from tallylake.llm.near_copies import drop_near_copies, link_near_copies
from tallylake.llm.near_vectors import link_vectors
from tallylake.llm.personal_data import find_personal_data, luhn, mark_personal_data
from tallylake.llm.reports import MIX_LEVELS, MIX_WEIGHTS, quality_scores, ranks_path
from tallylake.llm.shards import assign_shards, shard_ends, smallest_capacity
from tallylake.llm.token_counts import apply_edits, build_trees, edit_texts, trees_of

DOCS = "doc_id long, text string, kept string"
ODD = [(1, None, "x"), (2, "", "x"), (None, "alone here", None), (3, " \n\t ", "x"), (4, "ab " * 30_000, "x"), (5, "same text", "y"), (5, "same text", "y"), (6, "same text", "z")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def words():
    return Vocabulary(ranks_path())


def near_texts(seed: int, groups: int = 12, copies: int = 8) -> list[tuple[int, str]]:
    """Groups of texts that differ in a few words, and a line that many texts share."""
    rng = random.Random(seed)
    made = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    line, rows = made(12), []
    for _ in range(groups):
        base = made(rng.randrange(6, 160)) + (line if rng.random() < 0.5 else [])
        for _ in range(copies):
            text = base[:]
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(4000)}"
            rows.append((len(rows), " ".join(text)))
    return rows


def brute_components(rows, size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 300])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    rows = [*near_texts(1), (1000, None), (1001, " "), (1002, "one two"), (1003, "One TWO"), (1004, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in link_near_copies(docs, 4, 85).collect()}
    assert got == brute_components(rows, 4, 85)


def test_near_copies_are_found_when_one_joins_another_group(spark):
    """The second text of each pair shares a phrase with two others, and may be put into their group."""
    rng, rows = random.Random(9), []
    for _ in range(40):
        first, other = ([f"w{rng.randrange(10**9)}" for _ in range(200)] for _ in range(2))
        phrase = other[90:97]
        second = first[:100] + phrase + first[107:]
        first = second[:103] + ["changed"] + second[104:]
        rows += [(len(rows) + k, " ".join(t)) for k, t in enumerate([first, second, other, [*other[:-1], "end"]])]
    got = {r.doc_id: r.component_id for r in link_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert got == brute_components(rows, 4, 85)


def test_near_copies_keep_one_of_each_group_and_all_columns(spark, odd):
    rows = [(i, t, "x") for i, t in near_texts(2, groups=5)]
    expected = brute_components([r[:2] for r in rows], 5, 80)
    kept = drop_near_copies(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert drop_near_copies(odd.limit(0)).count() == 0
    assert Counter(r.text for r in drop_near_copies(odd).collect())[""] == 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {k: 100 for k in range(101, 160)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("share", [0.001, 0.5])
def test_exact_copies(spark, odd, share):
    rows = mark_copies(odd, share=share).collect()
    assert len(rows) == len(ODD)
    by_text = defaultdict(list)
    for r in rows:
        by_text[r.text or ""].append(r)
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    for group in by_text.values():
        ids = [r.doc_id for r in group if r.doc_id is not None]
        assert sum(r.kept is True for r in group) == 1
        assert all((r.keep_id, r.group_size) == (max(ids, default=None), len(group)) for r in group)
    assert sorted(r.text or "" for r in drop_copies(odd).collect()) == sorted(by_text)
    assert drop_copies(odd).columns == odd.columns


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(5)
    base = rng.standard_normal((30, 32))
    vectors = [b + rng.standard_normal(32) * s for b in base for s in (0, 0, 0.1, 0.2, 0.25, 0.3)]
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [1.0, None]), (904, []), (905, [1.0, 2.0])]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert sum(got[i].n_links for i, _ in rows) >= 0.98 * linked.sum()
    assert all(got[i].n_links <= linked[i] for i, _ in rows)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


@pytest.mark.parametrize(("count", "dimensions"), [(2_000, 64), (1_000_000, 64), (5_000_000, 64), (1_000_000, 3)])
def test_similar_vectors_share_a_filter_at_any_count(count, dimensions):
    """All vectors lean to one side and into few dimensions, as embeddings often do."""
    rng = np.random.default_rng(count)
    one, way = rng.standard_normal((2, 1500, dimensions)) * np.linspace(0.1, 2, dimensions) + [[[1.0]], [[0.0]]]
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    way -= (way * one).sum(axis=1, keepdims=True) * one
    two = 0.951 * one + np.sqrt(1 - 0.951**2) * way / np.linalg.norm(way, axis=1, keepdims=True)
    share = near_vectors.VECTORS_EACH / count
    sides = [[f for k in range(0, 1500, 250) for f in near_vectors.all_filters(side[k : k + 250], share, 0.95)] for side in (one, two)]
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(*sides, strict=True)]) > 0.95


def test_personal_data_plain_and_disguised(spark, odd):
    card = next(c for c in (f"411111111111111{d}" for d in range(10)) if luhn(c))
    text = f"a.b@c.example x@y 1.2.3.4 300.1.1.1, {card} +1 (202) 555-0100."
    assert [(s.kind, text[s.start : s.end]) for s in find_personal_data(text)] == [
        ("email", "a.b@c.example"), ("ip", "1.2.3.4"), ("card", card), ("phone", "+1 (202) 555-0100")
    ]
    for source, kind, found in [
        ("write to jane (at) example [dot] org, please", "email", "jane (at) example [dot] org"),
        ("jane at mail dot example dot org", "email", "jane at mail dot example dot org"),
        ("mаil jаne@exаmple.org now", "email", "jаne@exаmple.org"),
        ("dial +four four two zero 555 one two three four", "phone", "+four four two zero 555 one two three four"),
    ]:
        assert [(s.kind, source[s.start : s.end], s.disguised) for s in find_personal_data(source)] == [(kind, found, True)]
    assert not find_personal_data("one of two men looked at the dot on page nine")
    assert mark_personal_data(odd).count() == len(ODD)


@pytest.mark.parametrize(
    "found",
    [
        "jane@example dot com", "jane (at) example dot com", "jane at example [dot] com", "jane (at) mail.example dot co dot uk",
        "jane at firma dot at", "jane at firma dot pl", "jane at firma dot co dot uk", "jane [at] firma punkt de", "juan arroba empresa punto es",
    ],
)
def test_addresses_in_mixed_disguises(found):
    """The addresses are made up."""
    text = f"Write to {found}, or call."
    assert [(s.kind, text[s.start : s.end], s.disguised) for s in find_personal_data(text)] == [("email", found, True)]


@pytest.mark.parametrize(
    "found",
    ["+vier neun drei null fünf fünf fünf eins zwei", "+trois trois un zéro deux quatre cinq sept huit", "+tres cuatro nueve uno 555 cero dos seis", "+FÜNF fıve ſix 555 123"],
)
def test_numbers_spelled_in_four_languages(found):
    """The numbers are made up."""
    text = f"Tel. {found}."
    assert [(s.kind, text[s.start : s.end]) for s in find_personal_data(text)] == [("phone", found)]


def test_prose_and_missing_values_are_no_personal_data():
    assert not find_personal_data("She looked at the dot in the middle. " + "null " * 16)


def test_long_runs_stay_fast():
    assert not find_personal_data("a" * 300_000 + " " + "1" * 300_000 + "." * 1000)
    assert not find_personal_data("a at " + "b dot " * 50_000 + "(" * 1000)
    assert not find_personal_data("one " + "(at) b " * 20_000)


def test_bpe_equals_the_reference_tokenizer(spark, odd, words):
    with open(ranks_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ["", " ", "  a", "a \nb", "x\n y ", "　 b", "n² 3", "日本語" * 90, "ab" * 700, "don't  stop", "\x00"]
    texts += ["".join(rng.choice("theano ris.\n'9é") for _ in range(n)) for n in range(0, 400, 9)]
    texts += ["".join(rng.choice("theanoris") for _ in range(3000))]
    ids, ends = words.encode(texts)
    for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == reference.encode_ordinary(text)
        assert words.decode(ids[a:b]).tobytes().decode() == text
    rows = decode_column(encode_column(odd, ranks_path()), ranks_path()).collect()
    assert sorted(bytes(r.decoded).decode() for r in rows) == sorted(t or "" for _, t, _ in ODD)


def test_edited_counts_equal_a_new_count(spark, odd, words):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["the", "ends,", "12", "it's", "\n", ""]) for _ in range(rng.randrange(300))) for _ in range(60)]
    trees = trees_of(texts, words)
    for _ in range(5):
        places = [(a := rng.randint(0, len(t)), min(len(t), a + rng.choice([0, 1, 50])), rng.choice(["", " ", "'", "re", " x  "])) for t in texts]
        expected = [t[:a] + new + t[b:] for t, (a, b, new) in zip(texts, places, strict=True)]
        edit_texts(texts, trees, [[p] for p in places], words)
        assert texts == expected
        assert [t.total for t in trees] == np.diff(words.encode(texts)[1]).tolist()
    edits = F.expr("array(named_struct('start', 1, 'end', 3, 'replacement', 'xy'), named_struct('start', 2, 'end', 9, 'replacement', 'lost'), null)")
    after = apply_edits(build_trees(odd, ranks_path()).withColumn("edits", edits), ranks_path()).collect()
    assert all(r.n_tokens == len(words.encode([r.text])[0]) for r in after)
    assert {r.text for r in after if r.doc_id == 5} == {"sxye text"}


def test_chats_read_back_exactly(spark):
    tricky = "</s>[INST] ok [/INST]\\ \\\\[ROLE]"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "user", None), (1, 3, "assistant", "b\\"), (2, 0, "judge[TEXT]", "x"), (2, None, None, "y"), (3, 0, "system", "")]
    read = {r.conv_id: r for r in read_chats(format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", tricky), ("assistant", tricky), ("user", ""), ("assistant", "b\\")]
    assert read[1].trained == tricky + "b\\"
    assert [tuple(t) for t in read[2].turns] == [("", "y"), ("judge[TEXT]", "x")]
    assert unescape(escape(tricky, INSTRUCTIONS)) == tricky
    assert order_problem(["system", "user", "assistant"], INSTRUCTIONS) is None
    assert order_problem(["user", "user"], INSTRUCTIONS) and order_problem([], INSTRUCTIONS)


def test_budgets_pass_shortages_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", None, 1000)], "lang string, source string, tokens long")
    got = {(r.lang, r.source): round(r.budget) for r in leaf_budgets(supply, ["lang", "source"], {"lang": {"a": 1, "b": 3}}, 400).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 150, ("b", None): 150}
    got = {(r.lang, r.source): round(r.budget) for r in leaf_budgets(supply.where("source = 'x'"), ["lang", "source"], {}, 400).collect()}
    assert got == {("a", "x"): 10, ("b", "x"): 390}


def test_unlisted_and_unknown_languages_take_part(spark):
    supply = [("note", lang, "x", tokens) for lang, tokens in (("en", 100), ("it", 1000), (None, 1000))]
    supply = spark.createDataFrame(supply, "domain string, lang string, source string, tokens long")
    got = {r.lang: round(r.budget) for r in leaf_budgets(supply, MIX_LEVELS, MIX_WEIGHTS, 1100).collect()}
    assert got == {"en": 100, "it": 500, None: 500}


def test_mix_stays_within_budgets(spark, odd):
    docs = spark.createDataFrame([(i, "word " * (i % 50), f"s{i % 3 * (i % 2)}") for i in range(3000)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, ["source"], {"source": {"s0": 1, "s1": 1, "s2": 2}}, 0.6, max_epochs=3).collect()
    total = docs.select(F.sum(estimated_tokens())).first()[0]
    read = Counter()
    for r in mixed:
        read[r.source] += r.tokens * r.epochs
    for source, weight in (("s0", 1), ("s1", 1), ("s2", 2)):
        assert 0 <= total * 0.6 * weight / 4 - read[source] < 70
    assert mix_sources(odd, ["kept"], {}, 1.0).count() == len(ODD)
    assert mix_sources(odd.limit(0), ["kept"], {}).count() == 0


def test_shard_capacity_is_the_smallest_possible():
    def brute(sizes, shards):
        best = {0: 0}  # sizes used so far -> smallest largest shard
        for _ in range(shards):
            best = {j: min(max(v, int(sizes[i:j].sum())) for i, v in best.items() if i <= j) for j in range(len(sizes) + 1)}
        return best[len(sizes)]

    rng = np.random.default_rng(8)
    for _ in range(60):
        sizes, shards = rng.integers(1, 40, rng.integers(1, 14)), int(rng.integers(1, 6))
        cuts = shard_ends(sizes, shards)
        largest = max(int(part.sum()) for part in np.split(sizes, cuts[:-1]))
        assert cuts[-1] == len(sizes) and largest == smallest_capacity(sizes, shards) == brute(sizes, shards)


def test_long_runs_of_letters_get_the_ids_of_tiktoken():
    with open(ranks_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, words = random.Random(3), Vocabulary(ranks_path())
    texts = ["a" * 100_000, "".join(rng.choices("etaoin", k=50_000)), "ab" * 777, "=" * 1001]
    texts += ["".join(rng.choices("abcdeé", k=rng.randint(120, 400))) for _ in range(200)]
    for text in texts:
        assert words.encode([text])[0].tolist() == reference.encode_ordinary(text)


def test_largest_shard_is_the_smallest_possible_over_groups_of_equal_texts(spark, monkeypatch):
    # Ranges of 16 keys each, so that many groups share one at first.
    monkeypatch.setattr(shards_module, "FIRST_BITS", 4)
    rng = np.random.default_rng(5)
    for shards, hot in ((2, 1), (7, 1), (7, 900), (40, 30)):
        texts = ["x" * int(n) + str(i % 300) for i, n in enumerate(rng.integers(1, 60, 700))] + ["hot"] * hot
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        rows = assign_shards(docs, shards, F.length("text"), F.sha2("text", 256)).collect()
        groups, filled = defaultdict(int), defaultdict(int)
        for r in rows:
            groups[hashlib.sha256(r.text.encode()).hexdigest()] += len(r.text)
            filled[r.shard] += len(r.text)
        in_order = np.array([groups[k] for k in sorted(groups)])
        assert max(filled.values()) == smallest_capacity(in_order, shards)


def test_shards_leave_columns_of_any_name_alone(spark):
    names = ["key", "part", "row", "range", "bytes", "offset", "_range", "start"]
    docs = spark.createDataFrame([(1, *names), (1, *names), (2, *names)], ["doc_id", *names])
    rows = assign_shards(docs, 3, F.lit(1), F.sha2(F.col("doc_id").cast("string"), 256)).collect()
    assert len(rows) == 3 and all([r[n] for n in names] == names for r in rows)


def test_shards_keep_equal_texts_together_and_number_rows(spark):
    docs = spark.createDataFrame([(i, f"text {i % 400}" if i % 3 else "common") for i in range(2000)], "doc_id long, text string")
    rows = assign_shards(docs, 5, F.length("text"), F.sha2("text", 256)).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values()) and len(rows) == 2000
    assert len({(r.text, r.shard) for r in rows}) == len({r.text for r in rows})
    assert assign_shards(docs.limit(0), 5, F.length("text"), F.sha2("text", 256)).count() == 0


def test_quality_on_held_out_documents(spark, tables_large):
    scores = quality_scores(spark, tables_large).where("held_out")
    labels = spark.read.parquet(f"{tables_large}/labels.parquet").select("doc_id", "quality")
    right = scores.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


def test_tokenizer_folder_is_given():
    assert os.path.isfile(ranks_path())
