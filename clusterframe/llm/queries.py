"""The corpus operators applied to whole tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.llm.benchmark import match_items
from clusterframe.llm.copies import find_copies
from clusterframe.llm.domain import score_domain
from clusterframe.llm.infilling import example_digest, fill_in_middle, frame_texts
from clusterframe.llm.language import fit_languages, identify_language
from clusterframe.llm.licenses import scan_licenses
from clusterframe.llm.mixing import mix_sources
from clusterframe.llm.shards import shard_documents
from clusterframe.llm.similar import link_similar
from clusterframe.llm.tokens import count_tokens, piece_scores
from clusterframe.llm.toxicity import fit_toxicity, score_toxicity
from clusterframe.llm.urls import judge_urls
from clusterframe.llm.whitening import fit_whitening, whiten
from clusterframe.sources.tables import load_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    Documents whose id has a CRC-32 divisible by 5 are held out of training,
    so accuracy can be measured on them.
    """
    docs = load_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 shards of near-equal bytes, equal texts together."""
    rows = shard_documents(load_table(spark, data_dir, "documents"), 24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and whose they are."""
    found = match_items(load_table(spark, data_dir, "documents").select("doc_id", "text"), load_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the training mix takes from every document."""
    mixed = mix_sources(load_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of identical documents stays."""
    return find_copies(load_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90% common three-word runs."""
    return link_similar(load_table(spark, data_dir, "documents"))


def quality_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those labelled good than like all."""
    good = load_table(spark, data_dir, "labels").where("quality = 1")
    return score_domain(load_table(spark, data_dir, "documents"), good)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(load_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword tokens in every document, in a vocabulary from the folder TOKENIZER_DIR."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))).select("doc_id", "n_tokens")


#: Which parts of which domains to keep out of the corpus, and exceptions.
ALLOWED = ["com/", "www.example.com/en/"]
BLOCKED = ["example.com/en/", "net/es/", "net/fr/"]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge_urls(load_table(spark, data_dir, "pages").select("page_id", "url"), ALLOWED, BLOCKED).drop("url")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests that prove the round trip."""
    made = fill_in_middle(frame_texts(load_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        example_digest("output").alias("output_sha256"), example_digest("output", F.col("form")).alias("restored_sha256"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight directions of the greatest variance, one row for each.

    ``deviation`` is null where it exceeds 64 bits, from about three million rows on.
    """
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, components=8, scale=1024, offset=100_000)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones.

    Documents whose id has a CRC-32 that leaves 1 when divided by 3 are held
    out of training, so accuracy can be measured on them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = fit_toxicity(docs.where(~F.col("held_out")), load_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
