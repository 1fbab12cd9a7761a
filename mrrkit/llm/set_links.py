"""Exact links between similar sets, by a grouped prefix join.

Two sets are linked when 100 * |A and B| >= percent * |A or B|; then each lacks at most 100 - percent of a hundred of the other's members.

Members are counted and ordered, rarest first. A set's prefix is one member longer than what a linked set may lack, so linked sets meet
on a member of both prefixes. What comes before it bounds what two sets that first meet there can share. As the words that were
changed in a copy come first, the places of unlike copies give them away before they are compared.

Sets of equal size with equal prefixes are one group, which stands in the lists of its members once. On each list the group in the
earliest place, as a rule the original of its copies, is compared with the others. Groups that this connects need no more comparisons,
so thousands of copies don't lead to millions of pairs. This goes on while it saves work; then all pairs of groups that are still apart,
and pass the bounds, are expanded to their sets and verified in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.components import connected_components
from mrrkit.llm.shared import checkpointed, stored

#: Sets that are still apart on a list are compared pair by pair once that makes at most so many pairs for each of them.
PAIRS_EACH = 4
#: Up to so many rows (three numbers each) are sent to all executors, to find their texts without shuffling all texts.
MOST_SENT = 4_000_000


def texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, text) of the rows of ``texts`` (doc_id, hash, text) that ``wanted`` (id, doc_id, hash) names."""
    wanted = wanted.select("id", "doc_id", "hash")
    if wanted.count() <= MOST_SENT:
        wanted = F.broadcast(wanted)
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["hash"] == wanted["hash"])
    return texts.join(wanted, same).select("id", "text")


def rarest_first(sets: DataFrame) -> DataFrame:
    """(id, shared) for ``sets`` (id, shingles): the shingles that another set has, too, rarest first."""
    shingles = sets.select("id", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    place = F.sort_array(F.collect_set(F.struct("sets", "shingle")))
    return shingles.join(counts, "shingle").groupBy("id").agg(place["shingle"].alias("shared"))


def _fit(a: str, b: str, percent: int) -> Column:
    """Whether the most that two members of a list can share is enough for their sizes."""
    size, other, left, rest = [F.col(f"{side}.{name}") for name in ("n", "left") for side in (a, b)]
    return F.least(left, rest) * (100 + percent) >= percent * (size + other)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough. Both sets are dealt by pair, so no hub is a hot key."""
    pairs = stored(pairs, "pairs")
    x, y = [pairs.join(sets.select(F.col("id").alias(key), F.col("n").alias(f"n_{key}"), F.col("shared").alias(f"in_{key}")), key)
            for key in "ab"]
    both = F.size(F.array_intersect("in_a", "in_b"))
    return (x.join(y, ["a", "b"]).where((100 + percent) * both >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"))


def may_lack(size: Column, percent: int) -> Column:
    """How many members of a set of that size a linked set may lack."""
    return F.floor(size * (100 - percent) / 100)


def connecting_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between ``sets`` (id, n, shared) that connect whatever is connected by links at all.

    ``shared`` comes from :func:`rarest_first`; ``n`` is the size of the whole set.
    """
    alone = F.col("n") - F.size("shared")
    prefix = F.slice("shared", F.lit(1), F.greatest(F.lit(0), may_lack(F.col("n"), percent) + 1 - alone).cast("int"))
    members = sets.select("id", "n", alone.alias("alone"), prefix.alias("prefix")).where(F.size("prefix") > 0)
    groups = members.groupBy("n", "alone", "prefix").agg(F.min("id").alias("group"))
    members = checkpointed(members.join(groups, ["n", "alone", "prefix"]).select("group", "id"))
    lists = stored(groups.select("group", "n", "alone", F.posexplode("prefix").alias("place", "key"))
                   .select("key", "group", "n", (F.col("n") - F.col("alone") - F.col("place")).alias("left")), "prefixes")

    links = sets.sparkSession.createDataFrame([], "a long, b long")
    found = 0
    while True:
        component = connected_components(links)
        members_now = members.join(component, "id", "left").select(
            "group", "id", F.coalesce("component_id", "id").alias("component"))
        span = members_now.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        now = lists.join(span, "group")
        apart = (now.groupBy("key").agg(F.min("low").alias("least"), F.max("high").alias("most"), F.count("*").alias("groups"))
                 .where("least < most").select("key", "groups", "most"))
        now = checkpointed(now.join(apart, "key"))
        pairs, each = now.agg(F.sum("groups"), F.count("*")).first()
        if not each:
            return links
        item = F.struct("group", "n", "left", "low", "high")
        if pairs <= PAIRS_EACH * each:
            break
        # The first hub of a list is the group in the earliest place, later ones are outside the component of the others.
        merit = F.struct((F.col("high") == F.col("most")) if found else F.lit(True), F.col("left") / F.col("n"), "group")
        hubs = now.groupBy("key").agg(F.max_by(item, merit).alias("x"))
        near = (now.select("key", item.alias("y")).join(hubs, "key").where(_fit("x", "y", percent))
                .select(F.col("x.group").alias("a"), F.col("y.group").alias("group")).distinct())
        near = near.join(members, "group").where("a <> id").select("a", F.col("id").alias("b")).distinct()
        links = checkpointed(links.unionByName(_linked(near, sets, percent)).distinct())
        before, found = found, links.count()
        if found == before:
            break

    x, y = [now.select("key", item.alias(side)) for side in "xy"]
    differ = F.least("x.low", "y.low") < F.greatest("x.high", "y.high")
    groups = (x.join(y, "key").where((F.col("x.group") <= F.col("y.group")) & differ & _fit("x", "y", percent))
              .select(F.col("x.group").alias("g"), F.col("y.group").alias("h")).distinct())
    a, b = [members_now.select(F.col("group").alias(group), F.col("id").alias(key), F.col("component").alias(f"at_{key}"))
            for group, key in (("g", "a"), ("h", "b"))]
    rest = groups.join(a, "g").join(b, "h").where("a <> b and at_a <> at_b").select("a", "b").distinct()
    return links.unionByName(_linked(rest, sets, percent))


def components_of_rows(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` (doc_id, n, id and more) with ``component_id``, the smallest doc_id reachable over ``links`` of their sets.

    Rows without shingles have their own doc_id; a row without doc_id has that of what it is linked with, or null.
    """
    component = connected_components(links)
    found = (rows.where("n > 0").join(component, "id", "left")
             .groupBy("id", F.coalesce("component_id", "id").alias("component")).agg(F.min("doc_id").alias("doc_id")))
    least = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = found.join(least, "component").select("id", "component_id")
    return rows.join(found, "id", "left").withColumn(
        "component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
