"""Query entry points: each takes (spark, folder of input tables) and returns a DataFrame.

Every query reads the input tables from ``folder`` (``listings.parquet``,
``place_lookup.parquet``, ...) and writes its intermediate stages under a
fresh run folder of the session's shared work folder.  Where a job's default
input is another job's output, the query composes them exactly so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townstamp.functions.keys import clean_key, fold_key, loose_key, variant_key
from townstamp.operators import approx, audits, census, graph, history, lineage, listings, published, reports
from townstamp.plans import next_version
from townstamp.plans.pipeline import STAMP_COLUMNS, Pipeline, read_serving
from townstamp.sources import snapshots, tables
from townstamp.sources.workspace import materialize, sized_broadcast

LOOKUP = tables.LOOKUP_COLUMNS


def pipeline(spark: SparkSession, folder: str, keep_current: bool = False) -> Pipeline:
    """A fresh run over ``folder``; ``keep_current`` when the query stamps listings too."""
    return Pipeline(spark, tables.Inputs.from_dir(folder), keep_current=keep_current)


def _names(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.read_listings(spark, tables.Inputs.from_dir(folder))
    return raw.select("postalcity").where(F.col("postalcity").isNotNull()).distinct().withColumn(
        "k1", clean_key("postalcity")
    )


# -- keys -------------------------------------------------------------------------
def clean_names(spark: SparkSession, folder: str) -> DataFrame:
    """Clean key of every distinct typed city name."""
    return _names(spark, folder)


def fold_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fold key of every distinct typed city name."""
    return _names(spark, folder).withColumn("k2", fold_key("k1"))


def variant_names(spark: SparkSession, folder: str) -> DataFrame:
    """Variant key of every distinct typed city name."""
    return _names(spark, folder).withColumn("k3", variant_key("k1"))


def loose_names(spark: SparkSession, folder: str) -> DataFrame:
    """Loose key of every distinct typed city name."""
    return _names(spark, folder).withColumn("k4", loose_key("k1"))


def census_names(spark: SparkSession, folder: str) -> DataFrame:
    """Census comparison key of lookup names and census base names."""
    p = pipeline(spark, folder)
    return census.census_names(p.seed_lookup, census.parse_municipalities(p.census))


def parse_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Census names split into base name and type, districts left out."""
    return census.parse_municipalities(pipeline(spark, folder).census)


# -- loads -------------------------------------------------------------------------
def load_place_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Seed lookup loaded into the working lookup (written wholesale)."""
    return pipeline(spark, folder).seed_lookup.select(*LOOKUP)


def load_official_places(spark: SparkSession, folder: str) -> DataFrame:
    """Official file loaded verbatim with its fold key (written wholesale)."""
    return pipeline(spark, folder).official


def load_census(spark: SparkSession, folder: str) -> DataFrame:
    """Census table replaced wholesale by the census file."""
    p = pipeline(spark, folder)
    raw = tables.read_census(spark, p.inputs)
    return materialize(raw, p.path("census_table"), resume=False)


# -- listings ----------------------------------------------------------------------
def upsert_current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every listing, merged into a fresh current-listings table."""
    from townstamp.sources.current import CurrentTable

    p = pipeline(spark, folder)
    table = CurrentTable(spark, p.path("current_table"))
    table.merge(p.raw_listings)
    return table.read()


def scope_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings that count for place resolution."""
    return pipeline(spark, folder).scoped


def observed_combos(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope listings per (state, county code, clean name)."""
    return pipeline(spark, folder).combos


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery quality per feed partner."""
    return listings.feed_quality_report(pipeline(spark, folder).raw_listings)


def gap_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Seed-lookup gaps by descending listing volume."""
    p = pipeline(spark, folder)
    return reports.gap_worklist(p.combos, p.seed_lookup)


def resolve_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """The automated cascade over the seed lookup."""
    return pipeline(spark, folder).resolved


def rebuild_place_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade followed by minting approved names."""
    return pipeline(spark, folder).rebuild()


def curate_place_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt lookup with human decisions applied, audited and published."""
    _, published = pipeline(spark, folder).curate()
    return published


def build_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.build_labels(pipeline(spark, folder).rebuilt)


# -- audits -------------------------------------------------------------------------
def audit_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_duplicate_keys(pipeline(spark, folder).rebuilt)


def audit_wrong_merges(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_wrong_merges(pipeline(spark, folder).rebuilt)


def audit_minted_collisions(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return audits.audit_minted_collisions(p.curated, p.decisions, p.renumbering)


def audit_township_splits(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return audits.audit_township_splits(p.curated, p.parsed_census)


def audit_inherited_codes(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return audits.audit_inherited_codes(p.resolved, p.official)


def audit_wrong_splits(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return audits.audit_wrong_splits(p.curated, p.adjacency)


def audit_minted_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_minted_sequence(pipeline(spark, folder).curated)


def audit_minted_twins(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return audits.audit_minted_twins(p.curated, p.parsed_census)


def audit_official_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_official_duplicates(pipeline(spark, folder).official)


# -- stamping and reports -----------------------------------------------------------
def stamp_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp current listings and write the serving table partitioned by state."""
    return pipeline(spark, folder, keep_current=True).write_serving()


def listings_per_place(spark: SparkSession, folder: str) -> DataFrame:
    return reports.listings_per_place(pipeline(spark, folder).stamped_combos)


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.coverage(pipeline(spark, folder).stamped_combos)


def coverage_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.coverage_by_state(pipeline(spark, folder).stamped_combos)


def coverage_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).coverage_by_rule()


def place_county_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.place_county_breakdown(pipeline(spark, folder).stamped_combos)


def place_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.place_status_counts(pipeline(spark, folder, keep_current=True).stamped_in_scope)


def place_monthly_listings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.place_monthly_listings(pipeline(spark, folder, keep_current=True).stamped_in_scope)


def top_gaps_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_gaps_per_state(pipeline(spark, folder).stamped_combos)


def unresolved_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return reports.unresolved_breakdown(p.stamped_combos, p.curated)


def place_directory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.place_directory(pipeline(spark, folder).curated)


def collision_candidates(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return reports.collision_candidates(p.rebuilt, census.parse_municipalities(p.census))


def spillover_candidates(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return reports.spillover_candidates(p.rebuilt, p.adjacency, p.combos)


def dual_type_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return census.dual_type_worklist(census.parse_municipalities(pipeline(spark, folder).census))


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return reports.lookup_misses(p.seed_lookup, p.official)


def export_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lookup-miss report as one CSV file and return it read back."""
    p = pipeline(spark, folder)
    out = p.path("lookup_misses_csv")
    snapshots.export_csv(reports.lookup_misses(p.seed_lookup, p.official), out)
    return snapshots.read_csv_text(spark, out, snapshots.MISSES_SCHEMA)


def publish_lookup_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the curated lookup as a new snapshot and return it restored."""
    _, restored = pipeline(spark, folder).curate()
    return restored


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return snapshots.snapshot_diff(p.seed_lookup, p.curated)


# -- graphs ------------------------------------------------------------------------
def _round_checkpoint(p: Pipeline, job: str):
    return lambda df, rnd: materialize(df, p.path(f"{job}_round_{rnd:+05d}"), resume=False)


def adjacent_name_components(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return graph.adjacent_name_components(p.rebuilt, p.combos, p.adjacency, _round_checkpoint(p, "adjacent"))


def place_merge_clusters(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return graph.place_merge_clusters(p.rebuilt, _round_checkpoint(p, "clusters"))


def approx_price_quantiles_per_place(spark: SparkSession, folder: str) -> DataFrame:
    return approx.price_quantiles_per_place(pipeline(spark, folder, keep_current=True).stamped_in_scope)


def sample_listings_per_gap(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    p = pipeline(spark, folder, keep_current=True)
    rows = p.stamped_in_scope.where(F.col("citycode").isNull()).withColumnRenamed("stateorprovince", "stateabbr")
    out = approx.sample_per_group(rows, ["stateabbr", "countyfipscode", "citynamenorm"], 5, seed)
    return out.select(
        "stateabbr", "countyfipscode", "citynamenorm", "listing_id", "postalcity", "standardstatus", "group_size"
    )


# -- streams -----------------------------------------------------------------------
def stream_current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings kept up to date from the feed read as a stream."""
    from townstamp.streaming import feed

    p = pipeline(spark, folder)
    return feed.stream_current_listings(spark, p.inputs.listings, p.path("stream_current"))


def stream_stamp_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every arriving row stamped against the curated lookup."""
    from townstamp.streaming import feed

    p = pipeline(spark, folder)
    return feed.stream_stamp_listings(spark, p.inputs.listings, p.curated_keys, p.path("stream_stamp"))


def stream_place_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Listing changes per place and day from the stream, late rows in their own day."""
    from townstamp.streaming import feed

    p = pipeline(spark, folder)
    return feed.stream_place_daily_changes(spark, p.inputs.listings, p.curated_keys, p.path("stream_daily"))


def stream_new_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations missing from the curated lookup, detected as the feed streams in."""
    from townstamp.streaming import feed

    p = pipeline(spark, folder)
    keys = p.stage("curated_key_set", lambda: p.curated.select("stateabbr", "countyfipscode", "citynamenorm").distinct())
    return feed.stream_new_gaps(spark, p.inputs.listings, keys, p.path("stream_gaps"), p.scope)


def ingest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing files validated into a bronze table, bad rows quarantined."""
    from townstamp.streaming import feed

    p = pipeline(spark, folder)
    return feed.ingest_listings(spark, p.inputs.listings, p.path("ingest"))


# -- triage ------------------------------------------------------------------------
def triage_unresolved_names(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved names after the cascade, scored by likely approval as real places."""
    from townstamp.operators.triage import triage_unresolved_names as triage

    p = pipeline(spark, folder)
    keys = p.keys(p.resolved, "cascade")
    return triage(reports.stamp_combos(p.combos, keys), p.resolved, p.official, p.decisions)


def decision_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions contradicting each other or the rebuilt lookup, checked before curating."""
    p = pipeline(spark, folder)
    return audits.decision_conflicts(p.rebuilt, p.decisions)


def coverage_by_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of in-scope listings per feed partner."""
    return reports.coverage_by_partner(pipeline(spark, folder, keep_current=True).stamped_in_scope)


# -- published versions -----------------------------------------------------------
def coverage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of in-scope listings per state under each published lookup version."""
    p = pipeline(spark, folder)
    return published.coverage_trend(p.combos, p.published)


def compound_name_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved names that are two official places written as one."""
    p = pipeline(spark, folder)
    return published.compound_name_candidates(p.combos, published.latest_version(p.published), p.official)


def publish_next_version(spark: SparkSession, folder: str) -> DataFrame:
    """The next lookup version, built on the latest published one."""
    p = pipeline(spark, folder)
    return next_version.publish_next_version(p, p.path("published_versions"))[1]


def translate_place_codes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every place code of earlier published versions."""
    p = pipeline(spark, folder)
    return published.translate_place_codes(p.published, p.combos)


def ambiguous_uncoded_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names that stayed uncoded because a rule found several codes for them."""
    p = pipeline(spark, folder)
    return reports.ambiguous_names(p.rebuilt, p.candidate_codes(), p.combos)


def misplaced_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved listings that get a code once their state or county code is put right."""
    p = pipeline(spark, folder, keep_current=True)
    unresolved = p.stamped_in_scope.where(F.col("citycode").isNull()).drop("citynamenorm", "citycode")
    return reports.misplaced_listings(unresolved, p.curated_keys, p.adjacency)


def place_inventory_history(spark: SparkSession, folder: str) -> DataFrame:
    """Active listings per place at the end of every month."""
    p = pipeline(spark, folder)
    return history.place_inventory_history(p.raw_listings, p.curated_keys, p.scope)


def missing_county_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings without a county code, with the county and place that their zip code points to."""
    p = pipeline(spark, folder, keep_current=True)
    return reports.missing_county_listings(p.current, p.curated_keys, p.scope)


def alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Official places that unresolved names look like a typo or an abbreviation of."""
    p = pipeline(spark, folder)
    return published.alias_candidates(p.combos, published.latest_version(p.published), p.official)


def dropdown_suggestions(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """The places with most listings for every beginning of a name that a user may type."""
    p = pipeline(spark, folder)
    return reports.dropdown_suggestions(
        p.curated, reports.place_directory(p.curated), reports.listings_per_place(p.stamped_combos), places
    )


def place_code_history(spark: SparkSession, folder: str) -> DataFrame:
    """The place code of every listing over time, under the lookup version then in force."""
    p = pipeline(spark, folder)
    periods = p.stage("code_periods", lambda: history.code_periods(p.published))
    return history.place_code_history(p.raw_listings, sized_broadcast(periods))


def wrong_merge_links(spark: SparkSession, folder: str) -> DataFrame:
    """Assignments that alone tie differently named places of the latest published lookup together."""
    p = pipeline(spark, folder)
    return graph.wrong_merge_links(published.latest_version(p.published), _round_checkpoint(p, "merge_links"))
