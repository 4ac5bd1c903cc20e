"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, written as Parquet
and read again, and passes on what it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.llm import packing, queries, secret_scan, simhash, substring_dedup, toxicity
from plantlog.session import new_run_dir
from plantlog.sources.staging import stage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(rows: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier does not call toxic."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, sf_dir))
    return scored.where("predicted = 0").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; a null id comes last."""
    keyed, groups, key = simhash.keyed_groups(docs, words=4, bits=4)
    named = stage(groups.join(keyed.select(key, "doc_id"), key), "near-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))
    kept = stage(
        named.groupBy("component_id").agg(first[key].alias("kept"), F.count(F.lit(1)).alias("size")).where("size > 1"), "kept-documents"
    )
    extra = stage(named.join(kept, "component_id").where(F.col(key) != F.col("kept")).select(key), "near-copies")
    return keyed.join(extra, key, "left_anti").select(*COLUMNS)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return _documents(substring_dedup.drop_shared_passages(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials; live ones and copied examples get different marks."""
    return _documents(secret_scan.mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and place these in training sequences."""
    return packing.pack(docs, with_text=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("shared_passages", cut_shared_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's output stays in a folder of this run."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, step in STAGES:
        step(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
