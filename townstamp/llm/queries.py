"""The corpus operators applied to whole tables: functions of (spark, folder of input tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townstamp.llm import boilerplate, contamination, extraction, language, licenses, mixing, near_copies, nearest, scoring, urls
from townstamp.llm.common import held_out


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the least doc_id of its group of near-copies."""
    found = near_copies.near_copies(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def corpus_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with sources weighing 5, 2, 1 takes."""
    found = mixing.mix(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that three or more sources repeat."""
    docs = _table(spark, sf_dir, "documents")
    return boilerplate.drop_widespread_lines(docs).select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of training."""
    docs = _table(spark, sf_dir, "documents")
    away = held_out("doc_id", 4, 2)
    model = language.train(docs.where(~away))
    return docs.select("doc_id", away.alias("held_out"), language.identify(docs, model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents hold benchmark items, up to a fifth of the words changed."""
    return contamination.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


#: What is decided about hosts and paths, whatever the model says.
URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block for every page's URL, by rule or by a model learned from URLs that were ruled on."""
    return urls.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES, urls.UrlJudge(urls.labelled_urls(spark))).drop("url")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract(_table(spark, sf_dir, "pages"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_notices(_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by id, among all vectors."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest.nearest(nearest.build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely a language model finds every document; a seventh of the documents is held out of training."""
    docs = _table(spark, sf_dir, "documents")
    away = held_out("doc_id", 7, 2)
    scores = scoring.score_texts(docs, ~away, scoring.read_ranks())
    return scores.withColumn("held_out", away)
