"""From raw documents to a training mix.

Each stage takes (spark, docs, data_dir) and works on what the one before it
kept. Stages are written as Parquet and read again, so an executor lost in one
never repeats another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.bitmaps import join_some
from sentinela.llm.decontaminate import find_benchmark, is_contaminated, words_hit
from sentinela.llm.jaccard_join import link_documents
from sentinela.llm.jobs import TOXIC_FROM
from sentinela.llm.mixing import mix_sources
from sentinela.llm.passages import remove_repeats
from sentinela.llm.toxicity import fit_toxicity, score_toxicity
from sentinela.sources.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that score as toxic."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return score_toxicity(rows, model, keep=("row",)).where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of nearly equal ones, which share at least 80%
    of their runs of five words: that of smallest id. Rows of one id are one
    document; those without an id all stay."""
    copies = link_documents(docs, shingle_words=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return join_some(docs, copies, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, without the passages that an earlier one has too."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("rest"))
    cut = remove_repeats(rows, keep=("rest",))
    length = F.when(F.col("removed_words") > 0, F.length("text").cast("long"))
    values = {c: F.col(f"rest.{c}") for c in rest} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in rest:
        values["n_chars"] = F.coalesce(length, F.col("rest.n_chars"))
    return cut.select(*(values[c].alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents of which a twentieth or more is benchmark text."""
    found = find_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    bad = found.where(is_contaminated(F.col("n_words"), words_hit("spans"))).select("doc_id")
    return join_some(docs, stored(bad, "contaminated"), "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, in shuffled shards."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
