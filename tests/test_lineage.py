"""Undoing a rule with its copies, links behind wrong merges, and refreshing a lookup; all places and codes are made up."""

from __future__ import annotations

import datetime as dt
import random

from tests.helpers import decisions, inputs, listings, lookup
from townstamp.operators import graph
from townstamp.plans.pipeline import Pipeline
from townstamp.plans.refresh import refresh_place_lookup
from townstamp.sources.tables import ADJACENCY_SCHEMA, OFFICIAL_SCHEMA, SEED_LOOKUP_SCHEMA
from townstamp.sources.workspace import materialize


def _kept(folder):
    return lambda df, rnd: materialize(df, f"{folder}/round_{rnd}")


def _row(county, name, code, rule, notes=None, state="QA"):
    return (state, county, "REED", name, code, None, notes, rule)


def _slow_links(rows):
    """Every link removed in turn; rows: (county, name, code)."""
    links, found = {((c, n), code) for c, n, code in rows}, set()

    def reach(start, without):
        seen, todo = {start}, [start]
        while todo:
            here = todo.pop()
            for link in links - {without}:
                if here in link and not set(link) <= seen:
                    seen |= set(link)
                    todo += link
        return {x for x in seen if isinstance(x, tuple)}

    for name, code in links:
        ours, theirs = reach(name, (name, code)), reach(code, (name, code))
        if ours and theirs and not ours & theirs and not {n for _, n in ours} & {n for _, n in theirs}:
            found.add((*name, code, len(ours), len(theirs)))
    return found


def test_links_behind_wrong_merges_equal_brute_force(spark, tmp_folder):
    r = random.Random(11)
    states = {f"Q{s}": {(f"7600{r.randint(1, 3)}", r.choice("ABCDEFGHJK"), f"{r.randint(1, 9):02}") for _ in range(r.randint(3, 14))} for s in "ABCDEFGH"}
    rows = [(state, c, "REED", n, code) for state, found in states.items() for c, n, code in found]
    got = graph.wrong_merge_links(lookup(spark, rows * 2 + [("QA", "76001", "REED", "", "01"), ("QA", "76001", "REED", "Z", None)]), _kept(tmp_folder))
    want = {(state, *link) for state, found in states.items() for link in _slow_links(found)}
    assert {tuple(x) for x in got.collect()} == want and len(want) > 5


def test_refreshed_lookup_equals_a_full_run(spark, tmp_folder):
    seed = spark.createDataFrame([
        ("QA", "REED", "76001", "Lode", "3200", None), ("QA", "REED", "76001", "Vein Hts", "Not Found", None), ("QA", "REED", "76001", "Shaft", "Not Found", None),
    ], SEED_LOOKUP_SCHEMA)
    old = [("QA", "76001", "REED", "SHAFT", "3300"), ("QA", "76001", "REED", "MILL", "3400"), ("QA", "76001", "REED", "PIT", "3500")]
    new = [("QA", "76001", "REED", "SHAFT TOWNSHIP", "3301"), ("QA", "76001", "REED", "VEIN HEIGHTS", "3600"), ("QA", "76001", "REED", "PIT", "3500")]
    feed = listings(spark, [{"listing_id": 1, "postalcity": "Mill"}, {"listing_id": 2, "postalcity": "Pit"}, {"listing_id": 3, "postalcity": "Pit"}])
    late = listings(spark, [
        {"listing_id": 1, "postalcity": "Vein Heights", "modified_at": dt.datetime(2026, 2, 1)},  # nobody writes MILL any more
        {"listing_id": 3, "postalcity": "Lode", "modified_at": dt.datetime(2026, 2, 1)}, {"listing_id": 4, "postalcity": "nowhere"},
    ])
    for name in ("before", "after"):
        rows, official = (feed, old) if name == "before" else (feed.unionByName(late), old + new)
        given = inputs(spark, f"{tmp_folder}/{name}", place_lookup=seed, listings=rows, official_places=spark.createDataFrame(official, OFFICIAL_SCHEMA))
        run = Pipeline(spark, given, keep_current=False)
        if name == "before":
            refreshed, diff = refresh_place_lookup(run, late, spark.createDataFrame(new, OFFICIAL_SCHEMA))
            again, nothing = refresh_place_lookup(Pipeline(spark, given, keep_current=False), feed, spark.createDataFrame(old, OFFICIAL_SCHEMA))
            assert nothing.count() == 0 and sorted(map(str, again.collect())) == sorted(map(str, run.resolved.collect()))
    assert sorted(map(str, refreshed.collect())) == sorted(map(str, run.resolved.collect()))
    assert {(r.citynamenorm, r.change, r.old_citycode, r.new_citycode) for r in diff.collect()} == {
        ("MILL", "removed", "3400", None), ("SHAFT", "changed", "3300", None), ("VEIN HTS", "changed", None, "3600"), ("VEIN HEIGHTS", "added", None, "3600"),
    }
