"""From raw documents to training shards, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns; the last one returns the shards. ``run`` writes
each stage's result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.llm.benchmark import remove_items
from clusterframe.llm.language import UNKNOWN, fit_languages, identify_language
from clusterframe.llm.mixing import mix_sources
from clusterframe.llm.shards import shard_documents
from clusterframe.llm.similar import link_similar
from clusterframe.llm.stored import stored
from clusterframe.sources.tables import load_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null or without any letter; fill in missing languages.

    Repeated rows are judged alike.
    """
    found = identify_language(docs.select(F.struct("*").alias("_row"), "text"), fit_languages(docs))
    kept = found.where(F.col("lang_pred") != UNKNOWN)
    return kept.select(*[
        F.coalesce(F.col("_row")[c], F.col("lang_pred")).alias(c) if c == "lang" else F.col("_row")[c].alias(c) for c in docs.columns
    ])


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Near copies share at least 80% of their runs of five words. A null text or
    one without words is nobody's copy. All rows with a kept id stay.
    """
    linked = link_similar(docs, percent=80, n=5)
    dropped = linked.where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages; drop documents that are mostly such passages.

    Texts without a passage stay as they are, null ones included.
    """
    clean = remove_items(docs, load_table(spark, data_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until every source has its share.

    Texts without words are taken once, repeated rows equally often.
    """
    mixed = mix_sources(docs.select(F.struct("*").alias("_row"), "doc_id", "source", "text"))
    taken = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("_row.*")


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents into 24 shards of near-equal size.

    Equal texts share a shard; a null text counts as an empty one.
    """
    return shard_documents(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_similar),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
