"""The next lookup version, built on the latest published one.

Users save searches under published codes, so a code that was published stays
unless a decision names its row, and a local number that was given up is never
issued again.  Each version is therefore kept with a ledger of all local codes
issued up to then, also by versions withdrawn since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townstamp.functions.keys import minted_number
from townstamp.operators import curation, matching, published
from townstamp.plans.pipeline import Pipeline
from townstamp.sources.snapshots import list_versions, publish_snapshot, read_beside, read_snapshot
from townstamp.sources.tables import LOOKUP_COLUMNS


def publish_next_version(p: Pipeline, home: str) -> tuple[int, DataFrame]:
    """Resolve, mint and curate on top of the latest version; publish the result under ``home``.

    The latest version is the greatest of those in the published table and under
    ``home``.  Beside the new one stand its audits, its ledger (citycode) and its
    changes (old and new code of every key whose code changed).  Nothing is
    renumbered.  Returns the version's number and rows.
    """
    spark = p.spark
    latest = p.published.agg(F.max("version")).first()[0] or 0
    codes, old = p.published.select("citycode"), published.latest_version(p.published)
    for version in list_versions(spark, home):
        ours = read_snapshot(spark, home, version)
        codes = codes.unionByName(ours.select("citycode"))
        if version > latest:
            latest, old = version, ours
    for version in list_versions(spark, f"{home}/ledger")[-1:]:
        codes = codes.unionByName(read_beside(spark, home, "ledger", version))
    job = f"after_version_{latest}"
    number = minted_number("citycode")
    issued = p.stage(f"{job}_issued", lambda: codes.where(number.isNotNull()).distinct())
    old = p.stage(job, lambda lookup=old: lookup.select(*LOOKUP_COLUMNS).distinct())

    highest = issued.where(number < curation.LAST_MINTED_NUMBER + 1).agg(F.max(number)).first()[0] or 0
    resolved = p.resolve(old, job)[-1][1]
    approved = curation.approved_names(p.decisions)
    minted = p.stage(
        f"{job}_minted",
        lambda: curation.mint_incremental(resolved, approved, p.adjacency, highest + 1, curation.LAST_MINTED_NUMBER),
    )

    def decided() -> DataFrame:
        lookup = curation.drop_duplicate_matches(minted, p.decisions)
        for decide in (curation.split_township, curation.reassign_minted, curation.split_collisions):
            lookup = decide(lookup, p.decisions, published=True)
        return lookup

    curated = p.stage(f"{job}_decided", decided)
    aliased = p.stage(f"{job}_aliases", lambda: matching.apply_aliases(curated, p.decisions, p.combos))
    new = p.stage(f"{job}_new", lambda: curation.uppercase_labels(matching.add_fold_aliases(aliased, p.combos)))

    beside = {
        "ledger": issued.unionByName(new.where(number.isNotNull()).select("citycode")).distinct(),
        "changes": published.changed_codes(old, new),
        "audits": p.audit_report(new),
    }
    return publish_snapshot(new, home, beside, above=latest)
