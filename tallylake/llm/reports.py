"""Reports of the text operators over a folder of tables, one function each.

Every function takes the session and the folder, reads whole tables and returns
one row per document, vector or conversation with digests of the real output, so
that runs can be compared without storing texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.alignment import align_tokens, score_links
from tallylake.llm.batches import free_name
from tallylake.llm.byte_bpe import decode_column, encode_column
from tallylake.llm.chat import format_chats, read_chats
from tallylake.llm.exact_copies import mark_copies, text_digest
from tallylake.llm.fertility import judge_texts, measure_texts
from tallylake.llm.infill import restore, to_infill
from tallylake.llm.mixing import mix_sources
from tallylake.llm.near_copies import link_near_copies
from tallylake.llm.near_vectors import link_vectors
from tallylake.llm.personal_data import KINDS, mark_personal_data
from tallylake.llm.quality import Discriminant, fit, held_out, score_documents, score_texts, with_statistics
from tallylake.llm.shards import assign_shards
from tallylake.llm.token_counts import apply_edits, build_trees
from tallylake.sources.tables import read_table
from tallylake.sources.workspace import checkpoint_root

# Scores from here on count as good. Keeping a poor text costs less than losing a good one.
GOOD_SCORE = 0.3
# Token shares of the training mix: long texts more often than short ones,
# English and German ahead of French and Spanish, a little of any other or unknown
# language, all sources alike.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS: dict[str, dict[str | None, float]] = {
    "domain": {"note": 1, "article": 5, "book": 4},
    "lang": {"en": 6, "de": 2, "fr": 1, "es": 1, None: 0.1},
}


def ranks_path() -> str:
    """The rank file of the default tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_domain(text: str = "text") -> Column:
    """A document's kind by its length."""
    length = F.coalesce(F.length(text), F.lit(0))
    return F.when(length < 1000, "note").when(length < 10_000, "article").otherwise("book")


def _span_list(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counts_after_edits(edited: DataFrame, ranks: str) -> DataFrame:
    """Token counts before and after the ``edits`` of every document."""
    trees = build_trees(edited, ranks).withColumn("n_tokens_before", F.col("n_tokens"))
    after = apply_edits(trees, ranks)
    return after.select("doc_id", "n_tokens_before", "n_tokens", "encoded_chars", F.length("text").alias("n_chars"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold personal data; the counts and base_sha256 cover undisguised data."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = mark_personal_data(docs).drop("text")
    plain = F.filter("spans", lambda s: ~s["disguised"])
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.withColumn("plain", plain).select(
        "doc_id",
        *counts,
        F.sha2(_span_list(F.col("plain")), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
    )


def quality_model(spark: SparkSession, tables_dir: str, measured: DataFrame) -> Discriminant:
    """A quality model fitted on the labelled documents among ``measured``, the held-out fifth left out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("label"))
    return fit(measured.join(labels, "doc_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score by a model that never saw the held-out fifth."""
    checkpoint_root(spark)
    measured = with_statistics(read_table(spark, tables_dir, "documents").select("doc_id", "text")).checkpoint()
    model = quality_model(spark, tables_dir, measured)
    return score_documents(measured.withColumn("held_out", held_out()), model).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int")
    )


def good_documents(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose own text scores as good, by a model learnt from the folder's labelled documents."""
    # Texts are measured before the join with their labels, so that none of them is shuffled.  The
    # checkpoint keeps measuring and fitting apart, so that a task needs one Python worker at a time.
    checkpoint_root(spark)
    measured = with_statistics(read_table(spark, tables_dir, "documents").select("doc_id", "text")).checkpoint()
    score = free_name(docs, "score")
    scored = score_texts(docs, quality_model(spark, tables_dir, measured), name=score)
    return scored.where(F.col(score) >= GOOD_SCORE).select(docs.columns)


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by sharing at least 85% of their four-word runs."""
    docs = read_table(spark, tables_dir, "documents")
    return link_near_copies(docs, size=4, percent=85).select("doc_id", "n_shingles", "component_id")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """What can be read back from every formatted conversation."""
    read = read_chats(format_chats(turns))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "problem",
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encoding_digests(encode_column(docs, ranks_path()).drop("text"))


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Digests of a column of token ids and of the bytes decoded from it."""
    return decode_column(encoded, ranks_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors connected by a cosine of at least 0.95."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that fill half of all tokens in the target shares, and how often each is read."""
    docs = read_table(spark, tables_dir, "documents").withColumn("domain", text_domain())
    mixed = mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, budget_share=0.5, max_epochs=2, seed=1)
    return mixed.select("doc_id", *MIX_LEVELS, "tokens", "epochs")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    sharded = assign_shards(docs, 24, F.col("size"), F.col("digest"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model match in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, ranks_path(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, and the text rebuilt from it, as digests."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return restore(to_infill(docs).drop("text")).select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("infill", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def fertile_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the rules on words and tokens keep."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = measure_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    return judge_texts(measured.drop("text").checkpoint()).drop("lang")
