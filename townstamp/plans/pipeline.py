"""The end-to-end flows: rebuild the lookup, curate it, stamp the listings.

A :class:`Pipeline` is one run over one set of input tables.  Every stage it
computes is written once as a Parquet table under the run folder and read
back, which

* cuts the lineage (each cascade stage joins the lookup to itself, so an
  unmaterialized plan would double with every stage),
* lets a lost executor recompute only the current stage, and
* lets a stopped run resume: a new ``Pipeline`` on the same ``run_dir`` reuses
  every stage that finished.

The listing feed is scanned once per run to build the current listings and
their observed combinations; everything after that is lookup-sized except
the final stamping join, which broadcasts a size-checked key table so the
listings are never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townstamp.operators import audits, curation, listings, matching, reports
from townstamp.operators.census import parse_municipalities
from townstamp.sources import tables
from townstamp.sources.serving import write_serving
from townstamp.sources.snapshots import publish_snapshot
from townstamp.sources.workspace import bind_run, materialize, new_run_dir, sized_broadcast

# The automated cascade, in its fixed order (each stage runs once).
CASCADE = (
    "fill_sibling_variants",
    "inherit_unique_code",
    "inherit_variant_code",
    "match_official",
    "add_from_official",
    "match_official_loose",
    "add_from_official_loose",
)

STAMP_COLUMNS = [
    "listing_id",
    "stateorprovince",
    "countyfipscode",
    "postalcity",
    "citynamenorm",
    "citycode",
    "propertytype",
    "standardstatus",
    "listprice",
    "modified_at",
]


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*STAMP_COLUMNS)


class Pipeline:
    """One run of the place-resolution flows over one set of inputs."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: tables.Inputs,
        run_dir: str | None = None,
        scope: listings.Scope = listings.DEFAULT_SCOPE,
        keep_current: bool = True,
    ) -> None:
        self.spark = spark
        self.inputs = inputs
        self.run_dir = (run_dir or new_run_dir(spark, "pipeline")).rstrip("/")
        self.scope = scope
        # Write the current-listings table when it is read more than once
        # (observed combinations and stamping); otherwise stream it through.
        self.keep_current = keep_current
        self._stages: dict[str, DataFrame] = {}
        if run_dir:
            bind_run(spark, self.run_dir, {**asdict(inputs), "scope": repr(scope)})

    # -- storage -----------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Materialize a stage once per run (reused when already complete)."""
        if name not in self._stages:
            self._stages[name] = materialize(build(), self.path(name))
        return self._stages[name]

    # -- inputs ------------------------------------------------------------------
    @cached_property
    def raw_listings(self) -> DataFrame:
        return tables.read_listings(self.spark, self.inputs)

    @cached_property
    def decisions(self) -> DataFrame:
        return tables.read_decisions(self.spark, self.inputs)

    @cached_property
    def adjacency(self) -> DataFrame:
        return tables.read_adjacency(self.spark, self.inputs)

    @cached_property
    def published(self) -> DataFrame:
        return tables.read_published(self.spark, self.inputs)

    @cached_property
    def census(self) -> DataFrame:
        return self.stage("census", lambda: tables.read_census(self.spark, self.inputs))

    @cached_property
    def parsed_census(self) -> DataFrame:
        return parse_municipalities(self.census, keep_name=True)

    @cached_property
    def seed_lookup(self) -> DataFrame:
        return self.stage("load_place_lookup", lambda: matching.load_place_lookup(tables.read_seed_lookup(self.spark, self.inputs)))

    @cached_property
    def official(self) -> DataFrame:
        return self.stage(
            "load_official_places", lambda: matching.load_official_places(tables.read_official(self.spark, self.inputs))
        )

    # -- listings ----------------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        """The current-listings table (latest version of each listing)."""
        if not self.keep_current:
            return listings.current_listings(self.raw_listings)
        return self.stage("current_listings", lambda: listings.current_listings(self.raw_listings))

    @cached_property
    def scoped(self) -> DataFrame:
        return listings.scope_listings(self.current, self.scope)

    @cached_property
    def combos(self) -> DataFrame:
        """In-scope listings per observed combination (the one listing-sized aggregate)."""
        def build() -> DataFrame:
            narrow = self.current if self.keep_current else listings.current_listings(self.raw_listings, listings.COMBO_COLUMNS)
            return listings.observed_combos(listings.scope_listings(narrow, self.scope))

        return self.stage("observed_combos", build)

    # -- rebuild -----------------------------------------------------------------
    def _cascade_step(self, name: str, lookup: DataFrame) -> DataFrame:
        if name == "fill_sibling_variants":
            return matching.fill_sibling_variants(lookup)
        if name == "inherit_unique_code":
            return matching.inherit_unique_code(lookup)
        if name == "inherit_variant_code":
            return matching.inherit_variant_code(lookup)
        if name == "match_official":
            return matching.match_official(lookup, self.official)
        if name == "add_from_official":
            return matching.add_from_official(lookup, self.combos, self.official)
        if name == "match_official_loose":
            return matching.match_official_loose(lookup, self.official)
        if name == "add_from_official_loose":
            return matching.add_from_official_loose(lookup, self.combos, self.official)
        raise ValueError(f"unknown stage {name}")

    def cascade(self, stop_after: int | None = None) -> list[tuple[str, DataFrame]]:
        """(stage, lookup after it) for the seed and the cascade stages, in order.

        Each stage is written once under the run folder; ``stop_after`` ends the
        run after that many stages (a later run on the same folder resumes there).
        """
        return [("load_place_lookup", self.seed_lookup), *self.resolve(self.seed_lookup, "cascade", stop_after)]

    def resolve(self, lookup: DataFrame, job: str, stop_after: int | None = None) -> list[tuple[str, DataFrame]]:
        """(stage, lookup after it) for the cascade stages run on ``lookup``, written under names that begin with ``job``."""
        out = []
        for i, name in enumerate(CASCADE[:stop_after], start=1):
            lookup = self.stage(f"{job}_{i:02d}_{name}", lambda n=name, lk=lookup: self._cascade_step(n, lk))
            out.append((name, lookup))
        return out

    @cached_property
    def cascade_stages(self) -> list[tuple[str, DataFrame]]:
        """(stage, lookup after it) for the seed and every cascade stage, in order."""
        return self.cascade()

    def rebuild(self) -> DataFrame:
        """The rebuild job: cascade and minting, with the key audit after the first insert saved."""
        after_insert = dict(self.cascade_stages)["add_from_official"]
        self.stage("audit_duplicate_keys_after_add_from_official", lambda: audits.audit_duplicate_keys(after_insert))
        return self.rebuilt

    @cached_property
    def resolved(self) -> DataFrame:
        """The cascade's output (no minting, no human fixes)."""
        return self.cascade_stages[-1][1]

    @cached_property
    def rebuilt(self) -> DataFrame:
        """The rebuilt lookup: cascade, then minting of approved names."""
        approved = curation.approved_names(self.decisions)
        return self.stage("rebuild_place_lookup", lambda: curation.mint_codes(self.resolved, approved))

    # -- curate ------------------------------------------------------------------
    @cached_property
    def pre_renumber(self) -> DataFrame:
        """Rebuilt lookup after reject, township, reassign and collision decisions."""
        def build() -> DataFrame:
            lk = curation.drop_duplicate_matches(self.rebuilt, self.decisions)
            lk = curation.split_township(lk, self.decisions)
            lk = curation.reassign_minted(lk, self.decisions)
            return curation.split_collisions(lk, self.decisions)

        return self.stage("curate_01_decisions", build)

    @cached_property
    def curated(self) -> DataFrame:
        """The curated lookup (decisions applied, L codes renumbered, labels upper-cased)."""
        renumbered, _ = curation.renumber_minted(self.pre_renumber, self.decisions)
        return self.stage("curate_place_lookup", lambda: curation.uppercase_labels(renumbered))

    @cached_property
    def renumbering(self) -> DataFrame:
        """Old and new L code of every place that the curated lookup renumbers."""
        return self.stage("curate_renumbering", lambda: curation.renumber_minted(self.pre_renumber, self.decisions)[1])

    def curate(self) -> tuple[int, DataFrame]:
        """The curation job: curated lookup, published as a new snapshot with its four audits and the old codes."""
        audits_of = self.stage("curate_audits", lambda: self.audit_report(self.curated, self.renumbering))
        return publish_snapshot(self.curated, self.path("lookup_snapshots"), {"audits": audits_of, "renumbering": self.renumbering})

    def audit_report(self, lookup: DataFrame, renumbering: DataFrame | None = None) -> DataFrame:
        """The four publishing audits as one table: (audit, offending row as JSON)."""
        found = [
            ("audit_duplicate_keys", audits.audit_duplicate_keys(lookup)),
            ("audit_wrong_merges", audits.audit_wrong_merges(lookup)),
            ("audit_minted_collisions", audits.audit_minted_collisions(lookup, self.decisions, renumbering)),
            ("audit_township_splits", audits.audit_township_splits(lookup, self.parsed_census)),
        ]
        parts = [df.select(F.lit(name).alias("audit"), F.to_json(F.struct(*df.columns)).alias("row")) for name, df in found]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    # -- stamping ----------------------------------------------------------------
    def keys(self, lookup: DataFrame, name: str) -> DataFrame:
        """Size-checked stamping table of a lookup.

        One aggregate over a lookup that is already written, so it is not
        written again; ``name`` tags the table in the plan.
        """
        return sized_broadcast(matching.resolved_keys(lookup).alias(f"keys_{name}"))

    @cached_property
    def curated_keys(self) -> DataFrame:
        return self.keys(self.curated, "curated")

    @cached_property
    def stamped(self) -> DataFrame:
        """Every current listing with its clean name and code (one row each)."""
        return matching.stamp(self.current, self.curated_keys)

    @cached_property
    def stamped_in_scope(self) -> DataFrame:
        return self.stamped.where(listings.in_scope(self.scope))

    @cached_property
    def stamped_combos(self) -> DataFrame:
        """In-scope listing counts per combination, stamped with the curated lookup."""
        return reports.stamp_combos(self.combos, self.curated_keys)

    def write_serving(self, path: str | None = None) -> DataFrame:
        """Write the serving table, laid out by state and place name, and return it read back."""
        target = path or self.path("serving")
        write_serving(self.stamped.select(*STAMP_COLUMNS), target)
        return read_serving(self.spark, target)

    def candidate_codes(self) -> DataFrame:
        """What each fill stage of the cascade found for the uncoded names it received: (KEY, match_rule, citycode)."""
        received = zip(CASCADE, [lookup for _, lookup in self.cascade_stages])
        parts = [
            matching.candidate_codes(lookup, self.official, rule).withColumn("match_rule", F.lit(rule))
            for rule, lookup in received if not rule.startswith("add_")
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def coverage_by_rule(self) -> DataFrame:
        """Cumulative coverage after each stage of the rebuild (seed, cascade, minting)."""
        stages = [*self.cascade_stages, ("mint_codes", self.rebuilt)]
        return reports.coverage_by_step(self.combos, [(rule, lookup) for rule, lookup in stages])
