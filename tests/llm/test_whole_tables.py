"""The corpus pipeline and the whole-table queries on the smallest data set."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from townstamp.llm import queries
from townstamp.llm.common import stored


def test_every_stage_keeps_columns_and_clean_documents(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = given
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, sf0001), f"test-{name}")
        assert kept.columns == given.columns
        assert kept.join(docs, "doc_id", "left_anti").count() == 0 and docs.count() / 2 < kept.count() <= docs.count()
        docs = kept
    mixed = corpus_pipeline.run(spark, sf0001)
    assert mixed.count() > 0 and mixed.join(docs, "doc_id", "left_anti").count() == 0


def test_queries_answer_for_every_row(spark, sf0001):
    docs, pages = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "pages"))
    ids = sorted(r.doc_id for r in docs.select("doc_id").collect())
    for query in (queries.predicted_languages, queries.near_copy_groups, queries.corpus_mix, queries.without_boilerplate):
        assert sorted(r.doc_id for r in query(spark, sf0001).select("doc_id").collect()) == ids, query.__name__
    verdicts = queries.url_verdicts(spark, sf0001)
    assert verdicts.count() == pages.count() == queries.page_texts(spark, sf0001).count()
    assert verdicts.where(F.col("rule").isNull() & (F.col("host") == "")).count() == pages.where("url IS NULL OR url NOT LIKE '%://%'").count()
