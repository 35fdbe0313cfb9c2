"""The operators with production parameters, as jobs over a data folder.

Each takes (spark, data_dir), where ``data_dir`` holds the tables
``documents``, ``benchmark``, ``labels``, ``pages``, ``embeddings`` and
``conversations`` as Parquet, and returns one row per item it judges.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.centroids import cluster_vectors
from sentinela.llm.chats import render_conversations
from sentinela.llm.decontaminate import find_benchmark, is_contaminated, words_hit
from sentinela.llm.html_text import extract_text
from sentinela.llm.jaccard_join import link_documents
from sentinela.llm.licences import find_licences
from sentinela.llm.mixing import plan_mix
from sentinela.llm.nearest import nearest
from sentinela.llm.passages import remove_repeats
from sentinela.llm.token_counts import count_tokens
from sentinela.llm.toxicity import fit_toxicity, score_toxicity
from sentinela.llm.url_filters import judge_urls
from sentinela.sources.tables import read_table

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
TOXIC_FROM = 0.3
# Host, path and verdict of the address rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = words_hit("spans")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated(F.col("n_words"), hit).alias("contaminated"), "spans",
    )


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document, and whether it exceeds a context of 4096."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), "rb") as f:
        counted = count_tokens(read_table(spark, data_dir, "documents"), f.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return link_documents(read_table(spark, data_dir, "documents"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts of the conversations that no longer one continues."""
    return render_conversations(read_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have too."""
    return remove_repeats(read_table(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are for evaluation only."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"), ~held_out(F.col("doc_id")))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's group around one of eight centroids."""
    members, clusters = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    named = clusters.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
    return members.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences and rights notices each document holds."""
    starts, base = F.col("phrases.start"), F.array_sort(F.array_distinct("phrases.label"))
    return find_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), F.col("certainty").alias("score"),
    )
