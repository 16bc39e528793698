"""Triage of unresolved names: how likely would humans approve each as a real place?

Features are aggregates of the observed combinations (volume, spread over
counties and states, whether the name looks like a county, a placeholder or
a known place elsewhere in the state).  A logistic regression from Spark ML
is fitted on the names humans already ruled on -- ``mint`` as approved,
``exclude`` as rejected -- and scores every name still unresolved after the
automated cascade.  All of it runs as DataFrame aggregates and one
distributed model fit; no name list is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townstamp.functions.keys import clean_key, loose_key

# Typed values that stand for "no city" rather than a place name.
PLACEHOLDERS = ("UNKNOWN", "NA", "N A", "TBD", "NONE", "NULL", "")

FEATURES = [
    "log_listings",
    "counties",
    "states",
    "top_county_share",
    "words",
    "length",
    "looks_like_county",
    "placeholder",
    "known_elsewhere",
    "directional_abbrev",
    "near_known",
    "short_fragment",
]


def _squeezed(k: "F.Column") -> "F.Column":
    """A loose key with doubled letters collapsed (``OAKKDALE`` -> ``OAKDALE``)."""
    return F.regexp_replace(k, "([A-Z])\\1+", "$1")


def name_features(stamped_combos: DataFrame, lookup: DataFrame, official: DataFrame) -> DataFrame:
    """One feature row per unresolved (state, clean name) of the observed combinations."""
    unresolved = stamped_combos.where(F.col("citycode").isNull() & F.col("stateabbr").isNotNull())
    per_name = unresolved.groupBy("stateabbr", "citynamenorm").agg(
        F.sum("listings").alias("listings"),
        F.count_distinct("countyfipscode").alias("counties"),
        F.max("listings").alias("_top"),
    )
    states = unresolved.groupBy("citynamenorm").agg(F.count_distinct("stateabbr").alias("states"))
    county_names = lookup.select("stateabbr", clean_key("county").alias("_cn")).unionByName(
        official.select("stateabbr", clean_key("county").alias("_cn"))
    ).distinct()
    county_hits = county_names.select("stateabbr", F.col("_cn").alias("citynamenorm")).withColumn("_county", F.lit(1))
    known_keys = (
        lookup.where(F.col("citycode").isNotNull()).select("stateabbr", loose_key("citynamenorm").alias("_k"))
        .unionByName(official.select("stateabbr", loose_key("citynamenorm").alias("_k")))
        .distinct()
    )
    known = known_keys.withColumn("_known", F.lit(1))
    # typo evidence by equality on a squeezed key: never a pairwise comparison of names
    near = known_keys.select("stateabbr", _squeezed(F.col("_k")).alias("_sq")).distinct().withColumn("_near", F.lit(1))
    n = F.col("citynamenorm")
    f = (
        per_name.join(states, on="citynamenorm", how="left")
        .join(county_hits, on=["stateabbr", "citynamenorm"], how="left")
        .withColumn("_k", loose_key("citynamenorm"))
        .join(known, on=["stateabbr", "_k"], how="left")
        .withColumn("_sq", _squeezed(F.col("_k")))
        .join(near, on=["stateabbr", "_sq"], how="left")
    )
    return f.select(
        "stateabbr",
        "citynamenorm",
        "listings",
        "counties",
        F.log1p("listings").alias("log_listings"),
        F.col("states").cast("double").alias("states"),
        (F.col("_top") / F.col("listings")).alias("top_county_share"),
        F.size(F.split(F.trim(n), " ")).cast("double").alias("words"),
        F.length(n).cast("double").alias("length"),
        (F.coalesce(F.col("_county"), F.lit(0)) + F.when(n.endswith(" COUNTY"), 1).otherwise(0)).cast("double").alias("looks_like_county"),
        F.when(F.trim(n).isin(*PLACEHOLDERS) | (F.length(F.trim(n)) <= 2), 1.0).otherwise(0.0).alias("placeholder"),
        F.coalesce(F.col("_known"), F.lit(0)).cast("double").alias("known_elsewhere"),
        F.when(n.rlike("^(N|S|E|W|LWR|UPR|MT|ST|FT) "), 1.0).otherwise(0.0).alias("directional_abbrev"),
        (F.coalesce(F.col("_near"), F.lit(0)) * (1 - F.coalesce(F.col("_known"), F.lit(0)))).cast("double").alias("near_known"),
        F.when(F.regexp_replace(n, "^(N|S|E|W|MT|ST|MC|FT) ", "").rlike("(^| )[A-Z]{1,2}( |$)"), 1.0)
        .otherwise(0.0).alias("short_fragment"),
    ).withColumn("counties", F.col("counties").cast("long"))


def decision_labels(decisions: DataFrame) -> DataFrame:
    """Past rulings as labels: 1 for an approved mint, 0 for an exclusion."""
    kinds = decisions.where(F.col("kind").isin("mint", "exclude"))
    return kinds.groupBy("stateabbr", F.col("cityname").alias("citynamenorm")).agg(
        F.max(F.struct("decided_at", "kind")).alias("_d")
    ).select("stateabbr", "citynamenorm", F.col("_d.kind").alias("decision"),
             F.when(F.col("_d.kind") == "mint", 1.0).otherwise(0.0).alias("label"))


def fit_triage(train: DataFrame, reg: float = 0.05):
    """Fit the scaler + logistic regression on labelled feature rows."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ]
    return MLPipeline(stages=stages).fit(train)


def score(model, features: DataFrame) -> DataFrame:
    out = model.transform(features)
    return out.withColumn("score", vector_to_array("probability")[1]).drop("_raw", "features", "rawPrediction", "probability", "prediction")


def triage_unresolved_names(stamped_combos: DataFrame, lookup: DataFrame, official: DataFrame,
                            decisions: DataFrame) -> DataFrame:
    """Every unresolved name with its approval score and any past ruling, best first."""
    feats = name_features(stamped_combos, lookup, official)
    labels = decision_labels(decisions)
    labelled = feats.join(labels, on=["stateabbr", "citynamenorm"], how="left")
    train = labelled.where(F.col("label").isNotNull())
    classes = train.select("label").distinct().count()
    if classes < 2:
        scored = labelled.withColumn("score", F.lit(None))  # nothing to learn from
    else:
        scored = score(fit_triage(train), labelled)
    return scored.select(
        "stateabbr", "citynamenorm", "listings", "counties", F.col("score").cast("double").alias("score"), "decision"
    )
