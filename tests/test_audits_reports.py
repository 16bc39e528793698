"""Audits on clean and deliberately broken lookups; report laws on real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import decisions, lookup
from townstamp.operators import audits, census, reports
from townstamp.plans.pipeline import Pipeline
from townstamp.sources.tables import ADJACENCY_SCHEMA, CENSUS_SCHEMA, Inputs


def test_audits_catch_seeded_faults(spark):
    broken = lookup(spark, [
        ("QC", "78001", "FERN", "SORREL TWP", "6601"),
        ("QC", "78001", "FERN", "SORREL TWP", "6602"),          # duplicate key
        ("PA", "42001", "A", "ELMTON", "0700"),
        ("PA", "42001", "A", "OAKTON", "0700"),                   # wrong merge
        ("PA", "42003", "C", "ELMTON", "0701"),                   # wrong split (adjacent)
        ("MD", "24001", "D", "ALPHA", "L0001"),
        ("MD", "24001", "D", "BETA", "L0001"),                    # minted collision
        ("MD", "24001", "D", "GAMMA", "L0004"),                   # sequence gap 2-3
        ("PA", "42005", "E", "ASH TWP", "T0900"),                 # township split, no census
    ])
    assert audits.audit_duplicate_keys(broken).count() == 1
    wm = audits.audit_wrong_merges(broken).collect()
    assert [(r.citycode, r.names) for r in wm if r.stateabbr == "PA"] == [("0700", "ELMTON, OAKTON")]
    d = decisions(spark, [{"kind": "keep_group", "stateabbr": "PA", "citycode": "L9999"}])
    assert [r.citycode for r in audits.audit_minted_collisions(broken, d).collect()] == ["L0001"]
    gaps = [(r.gap_start, r.gap_end, r.missing) for r in audits.audit_minted_sequence(broken).collect()]
    assert gaps == [(2, 3, 2)]
    empty_census = census.parse_municipalities(spark.createDataFrame([], CENSUS_SCHEMA))
    assert audits.audit_township_splits(broken, empty_census).count() == 1
    adj = spark.createDataFrame([("A", "42001", "C", "42003"), ("A", "42001", "A", "42001")], ADJACENCY_SCHEMA)
    ws = audits.audit_wrong_splits(broken, adj).collect()
    assert [(r.name_key, r.county1, r.county2, r.code1, r.code2) for r in ws] == [("ELMTON", "42001", "42003", "0700", "0701")]


def test_audits_pass_on_clean_lookup(spark):
    clean = lookup(spark, [
        ("PA", "42001", "A", "ELMTON", "0700"),
        ("PA", "42003", "C", "ELMTON", "0700"),
        ("PA", "42001", "A", "ST ELM", "0800"),
        ("PA", "42001", "A", "SAINT ELM", "0800"),
        ("MD", "24001", "D", "ALPHA", "L0001"),
        ("MD", "24001", "D", "GAMMA", "L0002"),
    ])
    d = decisions(spark, [])
    adj = spark.createDataFrame([("A", "42001", "C", "42003")], ADJACENCY_SCHEMA)
    for df in (
        audits.audit_duplicate_keys(clean),
        audits.audit_wrong_merges(clean),
        audits.audit_minted_collisions(clean, d),
        audits.audit_minted_sequence(clean),
        audits.audit_wrong_splits(clean, adj),
    ):
        assert df.count() == 0


def test_report_laws(spark, sf001):
    p = Pipeline(spark, Inputs.from_dir(sf001))
    sc = p.stamped_combos
    cov = reports.coverage(sc).first()
    by_state = reports.coverage_by_state(sc).agg(F.sum("total").alias("t"), F.sum("resolved").alias("r")).first()
    assert (cov.total, cov.resolved) == (by_state.t, by_state.r)
    assert cov.total == p.scoped.count()
    # stamping listings one by one gives the same totals as stamping combinations
    direct = p.stamped_in_scope.agg(F.count(F.lit(1)).alias("t"), F.count("citycode").alias("r")).first()
    assert (direct.t, direct.r) == (cov.total, cov.resolved)
    per_place = {(r.stateabbr, r.citycode): r.listings for r in reports.listings_per_place(sc).collect()}
    assert sum(per_place.values()) == cov.resolved
    breakdown = reports.place_county_breakdown(sc).groupBy("stateabbr", "citycode").agg(
        F.sum("listings").alias("n"), F.sum("share").alias("s")
    ).collect()
    for r in breakdown:
        assert per_place[(r.stateabbr, r.citycode)] == r.n
        assert abs(r.s - 1.0) < 1e-9
    status = reports.place_status_counts(p.stamped_in_scope).groupBy("stateabbr", "citycode").agg(F.sum("listings").alias("n"))
    assert {(r.stateabbr, r.citycode): r.n for r in status.collect()} == per_place
    unresolved = reports.unresolved_breakdown(sc, p.curated).agg(F.sum("listings")).first()[0]
    assert unresolved == cov.total - cov.resolved
    assert p.stamped.count() == p.current.count()


def test_place_directory_qualifies_only_ambiguous_names(spark):
    lk = lookup(spark, [
        ("QB", "77011", "FERN", "COPPER MILL", "6700"), ("QB", "77013", "MOSS", "COPPER MILL", "L0031"),
        ("QA", "76001", "REED", "TIN MILL", "3300"), ("QA", "76003", "SEDGE", "TIN MILL", "3300"),
    ])
    got = {r.citycode: (r.label, r.counties) for r in reports.place_directory(lk).collect()}
    assert got == {
        "6700": ("Copper Mill (Fern Co.), QB", 1), "L0031": ("Copper Mill (Moss Co.), QB", 1), "3300": ("Tin Mill, QA", 2),
    }


def test_collision_is_confirmed_by_the_census_of_both_counties(spark):
    lk = lookup(spark, [("QB", c, n, "PLOVER", "6800") for c, n in (("77011", "FERN"), ("77013", "MOSS"), ("77015", "RUSH"))])
    cz = census.parse_municipalities(spark.createDataFrame(
        [("1", "QB", "77013", "Plover city", "2024"), ("2", "QB", "77015", "Plover township", "2024")], CENSUS_SCHEMA))
    got = {(r.county1, r.county2): r.confirmed for r in reports.collision_candidates(lk, cz).collect()}
    assert got == {("77011", "77013"): False, ("77011", "77015"): False, ("77013", "77015"): True}


def test_decision_conflicts(spark):
    lk = lookup(spark, [
        ("PA", "42001", "A", "ELM", "0100"),
        ("PA", "42001", "A", "OAK", "0200"),
    ])
    d = decisions(spark, [
        {"kind": "mint", "stateabbr": "PA", "cityname": "ASH"},
        {"kind": "exclude", "stateabbr": "PA", "cityname": "ASH"},
        {"kind": "reject", "stateabbr": "PA", "countyfipscode": "42001", "cityname": "ELM", "citycode": "0999"},
        {"kind": "reject", "stateabbr": "PA", "countyfipscode": "42001", "cityname": "ELM", "citycode": "0100"},
        {"kind": "reassign", "stateabbr": "PA", "cityname": "ELM", "newcitycode": "0200"},
        {"kind": "reassign", "stateabbr": "PA", "cityname": "ELM", "newcitycode": "7777"},
        {"kind": "alias", "stateabbr": "PA", "cityname": "E", "targetname": "ELM"},
        {"kind": "alias", "stateabbr": "PA", "cityname": "X", "targetname": "NOWHERE"},
        {"kind": "keep_group", "stateabbr": "PA", "citycode": "L9001"},
    ])
    got = sorted((r.kind, r.problem) for r in audits.decision_conflicts(lk, d).collect())
    assert got == sorted([
        ("mint", "minted and excluded"), ("exclude", "minted and excluded"),
        ("reject", "reject names no lookup row"),
        ("reassign", "reassign target code not in state"),
        ("alias", "alias target holds no single code"),
        ("keep_group", "protected code made by no collision split"),
    ])
