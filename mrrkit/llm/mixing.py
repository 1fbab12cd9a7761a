"""Mixing sources to target weights: a token budget is divided down a tree and filled from seeded epochs.

The tree's levels are columns of the documents, such as domain, language and source. A node divides its budget among
its children by weight. No child gets more than its documents give in ``epochs`` passes; what it can't take goes to its
siblings first, and only what all of them together can't take stays with their parent's siblings. A leaf takes whole
passes over its documents, then a prefix of the next pass: each pass has its own seeded order, and the document that
crosses the line is the last one taken.

Only Spark's own functions are used. Prefixes are found by summing tokens in ``BINS`` ranges of the seeded order, so
that rows are put in order only inside the one range that the line falls in, however large a leaf is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.shared import checkpointed, free_name

BINS = 4096


def n_words(text: str) -> Column:
    """The number of runs of characters other than white space; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _divide(nodes: DataFrame, parents: list[str], weights: dict[str, float]) -> DataFrame:
    """Give each child, in column ``child``, its part of ``budget``, with no more than ``most`` for any.

    Children are taken by how soon they are full. The level that all others are filled to, in tokens for each unit of
    weight, is the highest that any of them would set if those before it were full.
    """
    given = [F.lit(x) for pair in weights.items() for x in pair]
    own = F.create_map(*given)[F.col("child")] if given else F.lit(None).cast("double")
    weighted = nodes.withColumn("weight", F.greatest(F.coalesce(own, F.col("share")), F.lit(1e-12)))
    order = Window.partitionBy(*parents).orderBy(F.col("most") / F.col("weight"), "child")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max("level").over(Window.partitionBy(*parents)))
            .withColumn("budget", F.least("most", F.greatest(F.lit(0), F.col("level") * F.col("weight"))))
            .drop("level", "weight"))


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: Column,
            epochs: int, tempers: dict[str, float]) -> DataFrame:
    """A leaf table (levels, supply) with the tokens that each leaf is to give, as ``budget``.

    ``weights`` has, for a level, the weights of its values. Values without one weigh as much as their part of their
    siblings' tokens, raised to the level's power in ``tempers`` if it has one. ``budget`` is an aggregate over
    ``leaves``.
    """
    divided = leaves.withColumn("budget", F.lit(float(leaves.agg(budget).first()[0] or 0)))
    for i, level in enumerate(levels):
        parents = levels[:i]
        nodes = divided.groupBy(*levels[: i + 1]).agg(F.sum("supply").alias("tokens"), F.first("budget").alias("budget"))
        whole = F.sum("tokens").over(Window.partitionBy(*parents))
        share = F.pow(F.col("tokens") / F.greatest(whole, F.lit(1)), F.lit(tempers.get(level, 1.0)))
        nodes = (nodes.withColumn("share", share)
                 .withColumn("most", F.col("tokens") * epochs).withColumn("child", F.col(level)))
        given = _divide(nodes, parents, weights.get(level, {})).select(*levels[: i + 1], "budget")
        divided = divided.drop("budget").join(given, levels[: i + 1])
    return divided


def mix_sources(documents: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
                tokens: Column | None = None, budget_share: float = 1.0, epochs: int = 2, seed: int = 0,
                tempers: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``documents``, each as often as the mix takes it, with ``n_tokens`` and ``epoch`` (from 0).

    ``levels`` names the tree's levels from the top and says how to find each of them in a row; null counts as an
    empty name. The budget is ``budget_share`` of all tokens. ``tokens`` counts a row's tokens, by default its words;
    a row without any is taken with the passes that its leaf takes whole, and once where the whole leaf has none.
    Repeated rows are rows of their own. Where ``documents`` has a column n_tokens or epoch already, that one stays as it
    is, and the new one has an underscore after its name (see ``free_name``).
    ``tempers`` has, for a level whose values have no ``weights``, the power of their natural shares that they weigh: 1
    keeps the shares, 0 makes all weigh the same.
    """
    own = [f"_mix_{name}" for name in levels]
    # The documents' columns travel in one struct, so that their names can't meet those used here.
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"), "doc_id",
                            *[F.coalesce(value.cast("string"), F.lit("")).alias(name)
                              for name, value in zip(own, levels.values())],
                            (n_words("text") if tokens is None else tokens).cast("long").alias("n_tokens"))
    keys = [F.col(name) for name in ("doc_id", "n_tokens")]
    places = [F.pmod(F.xxhash64(F.lit(seed), F.lit(epoch), *keys), F.lit(1 << 40)) for epoch in range(epochs)]
    bins = F.explode(F.array(*[F.struct(F.lit(epoch).alias("epoch"), F.floor(place * BINS / (1 << 40)).alias("bin"))
                               for epoch, place in enumerate(places)])).alias("at")
    sums = checkpointed(rows.select(*own, "n_tokens", bins).groupBy(*own, "at.epoch", "at.bin")
                        .agg(F.sum("n_tokens").alias("n_tokens")))
    leaves = sums.where("epoch = 0").groupBy(*own).agg(F.sum("n_tokens").alias("supply"))
    plan = budgets(leaves, own, {f"_mix_{k}": v for k, v in weights.items()}, F.sum("supply") * budget_share, epochs,
                   {f"_mix_{k}": v for k, v in (tempers or {}).items()})
    plan = (plan.withColumn("whole", F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + 1e-9)).otherwise(1))
            .withColumn("rest", F.greatest(F.lit(0), F.floor(F.col("budget") - F.col("whole") * F.col("supply")))))
    order = Window.partitionBy(*own).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (sums.join(plan, own).where("epoch = whole and rest > 0")
            .withColumn("before", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))
            .where("before < rest").groupBy(*own).agg(F.max_by(F.struct("bin", "before"), "bin").alias("cut")))
    plan = plan.join(cuts, own, "left").select(*own, "whole", "rest", "cut")

    passes = F.explode(F.array(*[F.struct(F.lit(epoch).alias("epoch"), place.alias("place"))
                                 for epoch, place in enumerate(places)])).alias("at")
    taken = (rows.join(plan, own).select("*", passes)
             .withColumn("_bin", F.floor(F.col("at.place") * BINS / (1 << 40)))
             .where("at.epoch < whole or at.epoch = whole and _bin <= cut.bin"))
    whole = taken.where("at.epoch < whole or _bin < cut.bin")
    last = Window.partitionBy(*own).orderBy("at.place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    edge = (taken.where("at.epoch = whole and _bin = cut.bin")
            .withColumn("_before", F.col("cut.before") + F.coalesce(F.sum("n_tokens").over(last), F.lit(0)))
            .where("_before < rest").drop("_before"))
    return whole.unionByName(edge).select("document.*", F.col("n_tokens").alias(free_name("n_tokens", documents)),
                                          F.col("at.epoch").alias(free_name("epoch", documents)))
