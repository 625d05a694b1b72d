"""Mixing sources to target weights, with DataFrame operations only.

The corpus is a tree of domains, languages and sources. A token budget is handed
down from the root: each node's budget is split among its children by weight,
but no child gets more than it can supply (its tokens times ``MAX_EPOCHS``). What a
child can't use goes to its siblings, and only what a whole family can't use
goes to the family's siblings. Each source then supplies its quota from seeded
epochs: whole passes over its documents, then the prefix of one more pass in
an order drawn from the seed.

To find that prefix without sorting a source, its documents are dealt into
``BUCKETS`` ranges of the seeded order; sums by range show in which one the quota
ends, and only the documents of that range are ranked.

A document's tokens are estimated as one per four bytes, one at least. The table has no domains, so long
documents (``LONG_BYTES`` or more) and short ones are the two domains.

Defined results: a NULL language or source is a node like any other; an empty or
NULL text counts one token; repeated rows are dealt alike, each on its own; an
empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from munipanel.llm.tables import DOCUMENTS, read_table, stored

MAX_EPOCHS = 2
#: Tokens of the mix for each token of the corpus.
BUDGET_SHARE = 1.0
BUCKETS = 4096
SEED = 17
LONG_BYTES = 8000

LEVELS = ["domain", "language", "origin"]
#: Target weights by level. A node missing from its level's list weighs ``UNLISTED``. A level without a
#: list weighs its nodes by their tokens to the power ``TEMPER``, which lifts small sources.
TARGETS: dict[str, dict[str, float]] = {
    "domain": {"short": 0.6, "long": 0.4},
    "language": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}
UNLISTED = 0.05
TEMPER = 0.7


def estimated_tokens(text: Column) -> Column:
    return F.greatest(F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(1)), F.lit(1)).cast("long")


def _placed(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as document, with its place in the tree and its tokens."""
    long_form = F.coalesce(F.octet_length("text") >= LONG_BYTES, F.lit(False))
    return docs.select(
        F.when(long_form, "long").otherwise("short").alias("domain"),
        F.col("lang").cast("string").alias("language"),
        F.col("source").cast("string").alias("origin"),
        estimated_tokens(F.col("text")).alias("tokens"),
        F.col("doc_id").alias("id"),
        F.struct("*").alias("document"),
    )


def _weight(level: str, targets: dict[str, dict[str, float]]) -> Column:
    listed = targets.get(level)
    if not listed:
        return F.pow(F.col("supply"), F.lit(TEMPER))
    weight = F.lit(UNLISTED)
    for name, value in listed.items():
        weight = F.when(F.col(level) == name, F.lit(value)).otherwise(weight)
    return weight


def _matches(a: str, b: str, keys: list[str]) -> Column:
    out = F.lit(True)
    for k in keys:
        out = out & F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}"))
    return out


def quotas(leaves: DataFrame, budget_share: float, max_epochs: int, targets: dict[str, dict[str, float]]) -> DataFrame:
    """``leaves`` (the levels and supply in tokens) with the quota of each in tokens.

    Within a family the quotas are ``min(capacity, level * weight)``: the children are taken by
    capacity per weight, and the first that isn't exhausted at the level reached there sets it for all.
    """
    parents = leaves.agg(F.coalesce(F.sum("supply"), F.lit(0)).alias("quota")).select(F.col("quota") * budget_share)
    parents = parents.toDF("quota")
    for depth, level in enumerate(LEVELS):
        above, keys = LEVELS[:depth], LEVELS[: depth + 1]
        nodes = leaves.groupBy(*keys).agg(F.sum("supply").alias("supply")).withColumn("capacity", F.col("supply") * max_epochs)
        family = nodes.alias("n").join(parents.alias("p"), _matches("n", "p", above)).select("n.*", F.col("p.quota").alias("budget"))
        family = family.withColumn("weight", _weight(level, targets)).withColumn("full_at", F.col("capacity") / F.col("weight"))
        whole = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        order = whole.orderBy("full_at", level)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        family = family.withColumn("reached", left / open_weight)
        # Levels worked out beyond the first child that stays open take too much off and are lower.
        family = family.withColumn("level", F.max(F.when(F.col("reached") <= F.col("full_at"), F.col("reached"))).over(whole))
        quota = F.coalesce(F.least("capacity", F.col("level") * F.col("weight")), F.col("capacity").cast("double"))
        parents = family.select(*keys, "supply", quota.alias("quota"))
    return parents


def mix_documents(
    docs: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    targets: dict[str, dict[str, float]] = TARGETS,
    seed: int = SEED,
) -> DataFrame:
    """The chosen rows of ``docs`` as column document, one per epoch that takes them, with their place and tokens."""
    placed = _placed(docs)
    leaves = stored(placed.groupBy(*LEVELS).agg(F.sum("tokens").alias("supply")), "mix-leaves")
    plan = quotas(leaves, budget_share, max_epochs, targets)
    plan = stored(
        plan.withColumn("epochs", F.floor(F.col("quota") / F.col("supply") + 1e-9).cast("int"))
        .withColumn("rest", F.col("quota") - F.col("epochs") * F.col("supply")),
        "mix-quotas",
    )
    drawn = F.xxhash64("d.id", "d.tokens", F.lit(seed), "q.epochs")
    dealt = placed.alias("d").join(plan.alias("q"), _matches("d", "q", LEVELS)).select(
        "d.*", "q.epochs", "q.rest", drawn.alias("drawn"), F.pmod(F.shiftright(drawn, 40), F.lit(BUCKETS)).alias("bucket")
    )
    # The range of the seeded order in which each source's quota ends.
    upto = Window.partitionBy(*LEVELS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy(*LEVELS, "bucket", "rest").agg(F.sum("tokens").alias("tokens"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("tokens").over(upto), F.lit(0)))
    last = stored(
        ranges.filter("before < rest").groupBy(*LEVELS).agg(F.max(F.struct("bucket", "before")).alias("last")), "mix-ranges"
    )
    placed_last = dealt.alias("d").join(last.alias("l"), _matches("d", "l", LEVELS), "left").select(
        "d.*", F.coalesce("l.last.bucket", F.lit(-1)).alias("last_bucket"), F.coalesce("l.last.before", F.lit(0)).alias("before")
    )
    out = [*LEVELS, "tokens", "epoch", "document"]
    passes = F.col("epochs") + (F.col("bucket") < F.col("last_bucket")).cast("int")
    whole = placed_last.filter(passes > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1), passes))).select(out)
    ordered = Window.partitionBy(*LEVELS).orderBy("drawn", "id").rowsBetween(Window.unboundedPreceding, -1)
    sofar = F.col("before") + F.coalesce(F.sum("tokens").over(ordered), F.lit(0))
    ends = (
        placed_last.filter("bucket = last_bucket").withColumn("sofar", sofar)
        .filter(F.col("sofar") + F.col("tokens") / 2 <= F.col("rest"))
        .withColumn("epoch", F.col("epochs") + 1).select(out)
    )
    return whole.union(ends)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen for the target mix: doc_id, its place in the tree, epoch and tokens."""
    mix = mix_documents(read_table(spark, folder, DOCUMENTS).select("doc_id", "lang", "source", "text"))
    return mix.select(F.col("document.doc_id").alias("doc_id"), *LEVELS, "epoch", "tokens")
