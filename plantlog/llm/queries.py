"""The operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.llm import (
    byte_bpe, line_dedup, near_vectors, packing, secret_scan, simhash, substring_dedup, token_alignment, top_k, toxicity, url_filter,
    warc, whitening,
)
from plantlog.llm.vectors import is_finite
from plantlog.session import new_run_dir

SITES = [
    url_filter.site_rule(verdict, site)
    for verdict, site in (
        ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
    )
]
# Words in an address that mark pages of no use for training, by what they stand for.
UNWANTED_WORDS = {
    "adult content": "adult camgirl erotic erotica escort escorts hentai milf nude nudes porn porno sex sexcam webcamsex xxx",
    "gambling": "baccarat betting blackjack bookmaker casino casinos jackpot poker sportsbook",
    "drugs and pills": "cialis levitra pills tramadol viagra xanax",
    "stolen goods": "keygen nulled serialz torrent torrents warez",
    "link spam": "backlinks linkfarm spam",
    "pages without prose": "addtocart checkout login logout signin signup unsubscribe wishlist",
}
UNWANTED = [url_filter.word_rule("block", word) for words in UNWANTED_WORDS.values() for word in words.split()]
HELD_OUT_FOLD, FOLDS = 0, 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in training sequences of 8,192 characters, none with two near copies."""
    docs, groups, key = simhash.keyed_groups(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    sized = docs.select(key, "doc_id", "source", F.length("text").alias("length"))  # texts stay out of the join
    return packing.pack(sized.join(groups, key), copies_col="component_id", length_col="length")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by their address."""
    judged = url_filter.filter_urls(_table(spark, folder, "pages"), SITES, UNWANTED)
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that nearly point the same way."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to, to compare tokeniser versions."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), (F.octet_length("offsets") / 8).cast("long").alias("n_pieces"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document, and how many of them look live."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "random")

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select(
        "doc_id",
        *map(number, ("assign", "access", "hex")),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: ~s["example"])).cast("long").alias("n_live"),
    )


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector."""
    return top_k.top_products(_table(spark, folder, "embeddings"))


def without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages they share with earlier ones."""
    return substring_dedup.drop_shared_passages(_table(spark, folder, "documents")).select(
        "doc_id", "text", "removed", F.aggregate("removed", F.lit(0), lambda n, s: n + s["stop"] - s["start"]).alias("removed_chars")
    )


def fold(doc_id: str):
    """The fold of a document, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """Fitted on the labelled documents outside the held-out fold."""
    labels = _table(spark, folder, "labels").where(fold("doc_id") != HELD_OUT_FOLD)
    return toxicity.train(_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id") == HELD_OUT_FOLD, F.lit(False)).alias("held_out")
    return toxicity.score_toxicity(docs, toxicity_model(spark, folder)).select("doc_id", held_out, "score", "predicted")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), words=4, bits=4)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    return warc.archive_pages(_table(spark, folder, "pages"), new_run_dir(spark, "web-archives"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How far two tokenisers agree on each document, and how usual the id pairs are that link them."""
    byte_level, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align(_table(spark, folder, "documents"), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others have them too, and a digest of what is left."""
    left = line_dedup.drop_common_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in steps of 1/64, whitened: a row for each vector and component.

    ``deviation`` is null where 64 bits cannot hold it.
    """
    fine = _table(spark, folder, "embeddings").where(is_finite("embedding"))
    limit = float(1 << 50)
    steps = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c.cast("double") * 64, F.lit(limit)), F.lit(-limit))) + 1_000_000)
    found = whitening.whiten(fine.select("vec_id", steps.alias("steps")), "steps")
    parts = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "part.whitened", "part.explained", "identity_error",
    )
