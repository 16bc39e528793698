"""Connected components over lookup-sized graphs, as iterated DataFrame joins.

Every vertex carries a label, initially its own id.  Each round (1) takes
the least label among itself and its neighbours and (2) jumps: a vertex
adopts the label of the vertex its label names.  Labels only ever decrease
and always name a vertex of the same component, so at the fixed point each
vertex holds the least id of its component; the jumps make the number of
rounds grow roughly with the logarithm of the longest path instead of with
the path itself.  A round is materialized before the next, so the lineage
stays one round deep.  Labels are shuffled, never broadcast: every round would
leave copies of them on the driver.

Links that would pair every member of a group (all keys sharing a code, all
keys sharing a loose name) are expressed as edges to one hub vertex per
group instead, so the edge count grows linearly with the group, never
quadratically.  Ids are built so that the wanted representative of a
component is its least id (hubs sort after every key).
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEP = "\u001f"


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    checkpoint: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Least vertex id of each vertex's component.

    ``vertices``: (id); ``edges``: (src, dst), read in both directions;
    ``checkpoint(df, round)`` materializes a round.  Returns (id, component).
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = checkpoint(both.where(F.col("src") != F.col("dst")).distinct(), -1)
    labels = checkpoint(vertices.select("id").distinct().withColumn("comp", F.col("id")), 0)
    for rnd in count(1):
        sent = both.join(labels.hint("merge"), both["src"] == labels["id"]).select(F.col("dst").alias("id"), "comp")
        best = sent.groupBy("id").agg(F.min("comp").alias("cand"))
        hop = labels.join(best.hint("merge"), on="id", how="left").select(
            "id", F.least(F.col("comp"), F.coalesce(F.col("cand"), F.col("comp"))).alias("comp")
        )
        target = hop.select(F.col("id").alias("_t"), F.col("comp").alias("_tc"))
        jumped = hop.join(target.hint("merge"), hop["comp"] == target["_t"], "left").select(
            "id", F.least(F.col("comp"), F.coalesce(F.col("_tc"), F.col("comp"))).alias("comp")
        )
        nxt = jumped.join(labels.select("id", F.col("comp").alias("_old")).hint("merge"), on="id").select(
            "id", "comp", (F.col("comp") < F.col("_old")).alias("moved")
        )
        nxt = checkpoint(nxt, rnd)
        if nxt.where(F.col("moved")).limit(1).count() == 0:
            return nxt.select("id", F.col("comp").alias("component"))
        labels = nxt.select("id", "comp")


def _node_id(*parts) -> "F.Column":
    return F.concat_ws(SEP, *parts)


def adjacent_name_components(lookup: DataFrame, combos: DataFrame, adjacency: DataFrame,
                             checkpoint: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """County rows of one loose name grouped into areas of chained adjacent counties."""
    from townstamp.functions.keys import loose_key
    from townstamp.operators.curation import neighbour_pairs

    def nodes_of(df: DataFrame) -> DataFrame:
        return df.select("stateabbr", loose_key("citynamenorm").alias("name_key"), "countyfipscode")

    nodes = (
        nodes_of(lookup).unionByName(nodes_of(combos))
        .where((F.col("name_key") != "") & F.col("countyfipscode").isNotNull())
        .distinct()
        .withColumn("id", _node_id(F.coalesce("stateabbr", F.lit("\u0000")), "name_key", "countyfipscode"))
    )
    nodes = checkpoint(nodes, -2)
    pairs = neighbour_pairs(adjacency)
    a = nodes.select("stateabbr", "name_key", F.col("countyfipscode").alias("c"), F.col("id").alias("src"))
    b = nodes.select("stateabbr", "name_key", F.col("countyfipscode").alias("nb"), F.col("id").alias("dst"))
    edges = a.join(pairs, on="c").join(b, on=["stateabbr", "name_key", "nb"]).select("src", "dst")
    comp = connected_components(nodes.select("id"), edges, checkpoint)
    # ids share the state and name prefix within a component, so the least id ends in the least county
    out = nodes.join(comp, on="id").withColumn("component", F.substring_index("component", SEP, -1))
    codes = (
        lookup.where(F.col("citycode").isNotNull())
        .select("stateabbr", loose_key("citynamenorm").alias("name_key"), "countyfipscode", "citycode")
        .join(out.select("stateabbr", "name_key", "countyfipscode", "component"),
              on=["stateabbr", "name_key", "countyfipscode"])
        .groupBy("stateabbr", "name_key", "component")
        .agg(F.count_distinct("citycode").alias("codes"))
    )
    sized = out.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("stateabbr", "name_key", "component")))
    return (
        sized.join(codes, on=["stateabbr", "name_key", "component"], how="left")
        .select(
            "stateabbr", "name_key", "countyfipscode", "component", "size",
            F.coalesce(F.col("codes"), F.lit(0)).cast("long").alias("codes"),
        )
    )


def place_merge_clusters(lookup: DataFrame, checkpoint: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Lookup keys clustered through shared codes or same-county loose names.

    Keys link to one hub per (state, code) and per (state, county, loose
    name); clusters are the components restricted to key vertices.
    """
    from townstamp.functions.keys import loose_key

    rows = lookup.select(
        "stateabbr", "countyfipscode", "citynamenorm", "citycode", loose_key("citynamenorm").alias("_k")
    ).withColumn("_label", F.concat(F.col("countyfipscode"), F.lit("|"), F.col("citynamenorm")))
    # key ids sort before every hub id of their state, and by their cluster label among themselves
    rows = rows.withColumn("id", _node_id("stateabbr", F.concat(F.lit("0"), F.col("_label"))))
    rows = checkpoint(rows, -2)
    keys = rows.select("id").distinct()
    code_edges = rows.where(F.col("citycode").isNotNull()).select(
        F.col("id").alias("src"), _node_id("stateabbr", F.lit("1c"), "citycode").alias("dst")
    )
    loose_edges = rows.where(F.col("_k") != "").select(
        F.col("id").alias("src"), _node_id("stateabbr", F.lit("1l"), "countyfipscode", "_k").alias("dst")
    )
    edges = code_edges.unionByName(loose_edges).distinct()
    hubs = edges.select(F.col("dst").alias("id")).distinct()
    comp = connected_components(keys.unionByName(hubs), edges, checkpoint)
    comp = comp.withColumn("component", F.expr(f"substring(substring_index(component, '{SEP}', -1), 2)"))
    members = rows.select("id", "stateabbr", "countyfipscode", "citynamenorm", "citycode").join(comp, on="id")
    stats = members.groupBy("stateabbr", F.col("component").alias("cluster")).agg(
        F.count_distinct("countyfipscode", "citynamenorm").alias("keys"),
        F.count_distinct("citycode").alias("codes"),
    )
    return (
        members.select("stateabbr", "countyfipscode", "citynamenorm", F.col("component").alias("cluster"))
        .distinct()
        .join(stats, on=["stateabbr", "cluster"])
        .select("stateabbr", "countyfipscode", "citynamenorm", "cluster", "keys", "codes")
    )


def _splitting_links(links: pd.DataFrame) -> pd.DataFrame:
    """Links of one cluster whose removal leaves two parts with names but no name key in common.

    One depth-first walk finds the links that lie on no ring.  On the way back
    each part's name keys are counted, the smaller count added to the larger.
    """
    names, codes = "n" + links["countyfipscode"] + SEP + links["name_key"], "c" + links["citycode"]
    near: dict[str, list[int]] = {}
    for i, (a, b) in enumerate(zip(names, codes)):
        near.setdefault(a, []).append(i)
        near.setdefault(b, []).append(i)
    ends = list(zip(names, codes))
    key_of = dict(zip(names, links["name_key"]))
    total = pd.Series(key_of).value_counts().to_dict()

    start = ends[0][0]
    seen, lowest, whole = {start: 0}, {start: 0}, {}
    held = {start: {key_of[start]: 1}}  # name keys below a vertex, with their counts
    found, stack = [], [(start, -1, iter(near[start]))]
    while stack:
        here, via, rest = stack[-1]
        link = next(rest, None)
        if link is not None:
            there = ends[link][0] if ends[link][1] == here else ends[link][1]
            if link == via:
                continue
            if there in seen:
                lowest[here] = min(lowest[here], seen[there])
            else:
                seen[there] = lowest[there] = len(seen)
                held[there] = {key_of[there]: 1} if there in key_of else {}
                stack.append((there, link, iter(near[there])))
            continue
        stack.pop()
        below = held.pop(here)
        whole[here] = whole.get(here, 0) + (here in key_of)
        if stack:
            above = stack[-1][0]
            lowest[above] = min(lowest[above], lowest[here])
            if lowest[here] > seen[above] and 0 < whole[here] < len(key_of) and all(n == total[k] for k, n in below.items()):
                here_is_name = here in key_of
                sides = (whole[here], len(key_of) - whole[here])
                found.append((via, *(sides if here_is_name else sides[::-1])))
            whole[above] = whole.get(above, 0) + whole[here]
            small, large = sorted((below, held[above]), key=len)
            for k, n in small.items():
                large[k] = large.get(k, 0) + n
            held[above] = large
    at, name_side, code_side = zip(*found) if found else ((), (), ())
    out = links.iloc[list(at)][["stateabbr", "countyfipscode", "name_key", "citycode"]]
    return out.assign(name_side=list(name_side), code_side=list(code_side))


def wrong_merge_links(lookup: DataFrame, checkpoint: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Single assignments of a code to a name that alone tie differently named places together.

    Names are (state, county, loose key).  A cluster of names and codes is
    searched by one task; it never leaves its state, so it is no larger than
    the state's part of the lookup.  Returns the link, and how many names lie on
    its name's and on its code's side.
    """
    from townstamp.functions.keys import loose_key

    links = lookup.where(F.col("citycode").isNotNull()).select(
        "stateabbr", "countyfipscode", loose_key("citynamenorm").alias("name_key"), "citycode"
    ).where("name_key != ''").distinct()
    name, code = _node_id("stateabbr", F.lit("n"), "countyfipscode", "name_key"), _node_id("stateabbr", F.lit("c"), "citycode")
    links = checkpoint(links.withColumns({"src": name, "dst": code}), -2)
    vertices = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    found = links.join(connected_components(vertices, links.select("src", "dst"), checkpoint), F.col("src") == F.col("id"))
    several = found.groupBy("component").agg(F.count_distinct("name_key").alias("n")).where("n > 1").select("component")
    return found.join(several, "component").groupBy("component").applyInPandas(
        _splitting_links, "stateabbr string, countyfipscode string, name_key string, citycode string, name_side long, code_side long"
    )
