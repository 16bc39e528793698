"""Triage scores: held-out accuracy on past decisions, and output shape."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_dir
from townstamp.operators import reports, triage
from townstamp.plans import queries as q


def test_held_out_ranking_beats_chance(spark):
    p = q.pipeline(spark, data_dir("sf0.1"))
    feats = triage.name_features(reports.stamp_combos(p.combos, p.keys(p.resolved, "cascade")), p.resolved, p.official)
    labelled = feats.join(triage.decision_labels(p.decisions), ["stateabbr", "citynamenorm"])
    fold = F.pmod(F.xxhash64("stateabbr", "citynamenorm"), F.lit(4))
    train, test = labelled.where(fold != 0), labelled.where(fold == 0)
    assert test.select("label").distinct().count() == 2
    model = triage.fit_triage(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc >= 0.6


def test_triage_scores_every_unresolved_name(spark, sf001):
    out = q.triage_unresolved_names(spark, sf001)
    assert out.columns == ["stateabbr", "citynamenorm", "listings", "counties", "score", "decision"]
    rows = out.collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert len({(r.stateabbr, r.citynamenorm) for r in rows}) == len(rows)
