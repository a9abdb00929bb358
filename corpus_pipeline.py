"""From raw documents to token ids in five stages.

Poor texts go, then exact copies, then near copies; what is left is mixed to the
target shares and encoded.  Each stage takes the session, the documents that its
predecessor kept and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.batches import free_name
from tallylake.llm.byte_bpe import encode_column
from tallylake.llm.exact_copies import drop_copies
from tallylake.llm.mixing import mix_sources
from tallylake.llm.near_copies import drop_near_copies
from tallylake.llm.reports import MIX_LEVELS, MIX_WEIGHTS, good_documents, ranks_path, text_domain
from tallylake.sources.tables import read_table
from tallylake.sources.workspace import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(spark, tables_dir, docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word runs."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents for 80% of the tokens in the target shares, each at most once."""
    domain = free_name(docs, "domain")
    levels, weights = [domain, *MIX_LEVELS[1:]], {domain: MIX_WEIGHTS["domain"], "lang": MIX_WEIGHTS["lang"]}
    # The mix adds columns of its own with these names.
    renamed = {c: free_name(docs, f"{c}_before") for c in docs.columns if c.lower() in ("tokens", "epochs")}
    placed = docs.withColumn(domain, text_domain()).withColumnsRenamed(renamed)
    mixed = mix_sources(placed, levels, weights, budget_share=0.8, max_epochs=1, seed=1)
    return mixed.drop("tokens", "epochs").withColumnsRenamed({new: c for c, new in renamed.items()}).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_column(docs, ranks_path()).select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_similar),
    ("mixing sources", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each one's output written and read again."""
    folder = fresh_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
