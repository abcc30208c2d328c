"""Mixing sources to target weights by budgets passed down a tree of categories.

The token budget starts at the root. At each node it is divided among the children by weight, but no
child gets more than its subtree can supply (its tokens times ``max_epochs``). What a short child leaves
goes to its siblings first; only when all siblings are full does the shortage reach the next ancestor,
because a node's own limit is the sum of its children's. Each leaf then takes whole seeded epochs and a
prefix of one more. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.common import SPACE, beside_texts, settle

#: Documents in one slice of a leaf's seeded order; only the slice where the budget ends is sorted.
SLICE_DOCS = 500


def word_count(column: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(column), F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def share_budget(children: DataFrame, parents: list[str], name: str) -> DataFrame:
    """Split ``parent_budget`` among the children of each parent by ``weight``, none above ``capacity``.

    Children are taken in order of capacity per weight. One is full if its fair share of what the fuller
    ones before it left covers its capacity; the rest divide the remainder by weight.
    """
    ordered = Window.partitionBy(*parents or [F.lit(0)]).orderBy(F.col("capacity") / F.col("weight"), name)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = (F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(onward)
    family = Window.partitionBy(*parents or [F.lit(0)])
    return (children.withColumn("rate", rate)
            .withColumn("full", F.col("capacity") <= F.col("rate") * F.col("weight"))
            .withColumn("rest", F.min(F.when(~F.col("full"), F.struct(F.col("capacity") / F.col("weight"), name, "rate"))).over(family))
            .withColumn("budget", F.when(F.col("full"), F.col("capacity").cast("double")).otherwise(F.col("rest.rate") * F.col("weight")))
            .drop("rate", "full", "rest", "parent_budget"))


def with_weights(nodes: DataFrame, path: list[str], weights: dict[tuple[str, ...], float]) -> DataFrame:
    """Attach the weight of each node; siblings that are not named weigh 1."""
    known = [(*k, float(v)) for k, v in weights.items() if len(k) == len(path)]
    if not known:
        return nodes.withColumn("weight", F.lit(1.0))
    table = nodes.sparkSession.createDataFrame(known, ", ".join(f"`{c}` string" for c in path) + ", weight double")
    return nodes.join(table, path, "left").fillna(1.0, ["weight"])


def plan_mix(sizes: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float] | None = None,
             total_tokens: int | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Budget of every leaf and where its seeded order ends.

    ``sizes`` has ``id``, the ``levels`` from the top down, and ``tokens``. The result has one row per
    leaf: the levels, ``supply``, ``budget``, ``epochs`` (whole passes) and ``last_key`` (documents whose
    key in the next epoch is no larger are taken once more; null if none).
    """
    leaves = settle(sizes.groupBy(*levels).agg(F.sum("tokens").alias("supply"), F.count(F.lit(1)).alias("docs")))
    total = total_tokens if total_tokens is not None else leaves.agg(F.sum("supply")).first()[0] or 0
    # what a category of weight 0 holds can't be drawn, so it is no capacity of the categories above it
    drawable = leaves
    for depth in range(1, len(levels) + 1):
        drawable = with_weights(drawable, levels[:depth], weights or {}).where("weight > 0").drop("weight")
    budgets = None
    for depth in range(1, len(levels) + 1):
        path, parents = levels[:depth], levels[:depth - 1]
        nodes = with_weights(drawable.groupBy(*path).agg((F.sum("supply") * max_epochs).alias("capacity")), path, weights or {})
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", F.lit(float(total)))
        else:
            nodes = nodes.join(budgets.withColumnRenamed("budget", "parent_budget"), parents)
        budgets = share_budget(nodes, parents, levels[depth - 1]).select(*path, "budget")

    plan = (leaves.where("supply > 0").join(budgets, levels)
            .withColumn("epochs", F.floor(F.col("budget") / F.col("supply") + 1e-9).cast("int"))
            .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("supply"), F.lit(0.0)))
            .withColumn("slices", F.ceil(F.col("docs") / SLICE_DOCS)))
    plan = settle(plan)

    # sum the slices first, then order documents only inside the slice where the budget runs out
    keyed = (sizes.join(beside_texts(plan).where("rest >= 1").select(*levels, "epochs", "rest", "slices"), levels)
             .withColumn("key", epoch_key("id", "epochs", seed))
             .withColumn("slice", F.floor((F.col("key") / 2.0**64 + 0.5) * F.col("slices"))))
    run = Window.partitionBy(*levels).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (keyed.groupBy(*levels, "slice").agg(F.sum("tokens").alias("slice_tokens"), F.first("rest").alias("rest"))
            .withColumn("start", F.coalesce(F.sum("slice_tokens").over(run), F.lit(0)))
            .where("start < rest and rest <= start + slice_tokens").select(*levels, "slice", "start"))
    inside = Window.partitionBy(*levels).orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    ends = (keyed.join(last, [*levels, "slice"])
            .withColumn("at", F.col("start") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .where("at < rest").groupBy(*levels).agg(F.max("key").alias("last_key")))
    return plan.join(ends, levels, "left").select(*levels, "supply", "budget", "epochs", "last_key")


def epoch_key(id_col: str, epoch_col: str, seed: int) -> Column:
    """Place of a document in the seeded order of one epoch."""
    return F.xxhash64(F.col(id_col), F.col(epoch_col), F.lit(seed))


def mix_sources(docs: DataFrame, levels: dict[str, Column], id_col: str = "doc_id", text_col: str = "text",
                weights: dict[tuple[str, ...], float] | None = None, total_tokens: int | None = None,
                max_epochs: int = 4, seed: int = 0, epoch_col: str | None = None) -> DataFrame:
    """Rows of ``docs`` drawn so that each leaf of the category tree fills its budget.

    ``levels`` names the categories from the top down with their expressions (null is a category of its
    own, written ``(none)``). A token is a run of characters other than ASCII white space. Without
    ``total_tokens`` the mix is as large as the input. A document comes once for each epoch that takes it;
    ``epoch_col`` numbers them from 0. The document in which a budget ends is taken whole. Documents
    without a word weigh nothing: they follow their leaf's order like any other, and a leaf without any
    word is left out. Repeated rows are drawn together.
    """
    names = [f"__{n}" for n in levels]
    named = docs.select("*", *[F.coalesce(e.cast("string"), F.lit("(none)")).alias(n) for n, e in zip(names, levels.values())])
    sizes = settle(named.select(F.col(id_col).alias("id"), *names, word_count(text_col).alias("tokens")))
    plan = beside_texts(settle(plan_mix(sizes, names, weights, total_tokens, max_epochs, seed)
                               .select(*names, F.col("epochs").alias("__epochs"), F.col("last_key").alias("__last_key"))))
    again = F.coalesce((epoch_key(id_col, "__epochs", seed) <= F.col("__last_key")).cast("int"), F.lit(0))
    copies = named.join(plan, names).withColumn("__copies", F.col("__epochs") + again).where("__copies > 0")
    return copies.select(*[F.col(f"`{c}`") for c in docs.columns],
                         F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)).alias(epoch_col or "__epoch")
                         ).select(*[F.col(f"`{c}`") for c in docs.columns], *([epoch_col] if epoch_col else []))
