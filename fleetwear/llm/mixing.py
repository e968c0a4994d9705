"""Sample a corpus to match hierarchical target weights, such as by domain, language and source.

The token budget is allocated top-down in proportion to the weights. Each node is capped at the tokens its documents
supply in `max_epochs`. The surplus is redistributed to its siblings, and to its parent's siblings only once those are
all at capacity. Each leaf is then sampled epoch by epoch, in a new seeded order each time, until its quota is met.

Only built-in Spark functions are used. Leaves are never fully sorted: tokens are aggregated into rank buckets, and
only the bucket containing the quota cutoff is sorted. The texts are then selected with a filter.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    element_at,
    expr,
    first,
    floor,
    least,
    lit,
    posexplode,
    regexp_count,
    when,
    xxhash64,
)

from fleetwear.llm.columns import to_column, pack, unpack_columns
from fleetwear.operators.joins import look_up
from fleetwear.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: its grouping key and each node's weight relative to its siblings.

    `weights` is keyed by a single value or by a tuple with the full path from the root, which takes precedence.
    Unlisted nodes, including null, default to `other`. A node with weight 0 gets no tokens, even if the budget
    cannot otherwise be met.
    """

    key: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self) -> None:
        if min([self.other, *self.weights.values()]) < 0:
            raise ValueError("weights cannot be negative")

    def weight(self, path: Column) -> Column:
        weight = lit(float(self.other))
        for name, value in sorted(
            self.weights.items(), key=lambda item: isinstance(item[0], tuple)
        ):
            is_match = (
                path == lit(list(name))
                if isinstance(name, tuple)
                else element_at(path, -1) == name
            )
            weight = when(is_match, float(value)).otherwise(weight)
        return weight


@dataclass(frozen=True)
class MixtureRecipe:
    """A tree of weights and a token `budget`, which defaults to the total token count of the corpus."""

    levels: Sequence[MixtureLevel]
    budget: int | None = None
    max_epochs: float = 2.0
    seed: int = 0

    def path(self) -> Column:
        return array(*[to_column(level.key).cast("string") for level in self.levels])

    def rank(self, epoch: Column) -> Column:
        """Return a document's pseudorandom sort key for the given epoch."""
        return xxhash64(lit(self.seed), epoch.cast("int"), "identity")


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, to approximate tokens without a tokenizer. Null counts as 0."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def allocate_quotas(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Add a `quota` column to a materialized DataFrame with the `path` and `tokens` of each leaf.

    A node may have any number of children, such as every host on the web, as they are never gathered in one task.
    """
    depths = range(1, len(recipe.levels) + 1)
    weights = [
        level.weight(F.slice("path", 1, depth))
        for depth, level in zip(depths, recipe.levels)
    ]
    eligible_leaves = leaves.filter(array_min(array(*weights)) > 0)
    budget = F.sum("tokens") if recipe.budget is None else first(lit(recipe.budget))
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        budget.cast("double").alias("share")
    )
    for depth, weight in zip(depths, weights):
        capacity = F.sum(floor(col("tokens") * recipe.max_epochs))
        children = (
            eligible_leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(capacity.alias("capacity"))
            .withColumns({"weight": weight, "parent": F.slice("path", 1, depth - 1)})
        )
        with_rates = look_up(
            children,
            materialize(
                _compute_allocation_rates(children, nodes.toDF("parent", "available"))
            ),
            "parent",
        )
        nodes = with_rates.select(
            "path", least("capacity", col("rate") * col("weight")).alias("share")
        )
    quota = coalesce(F.round("share").cast("long"), lit(0))
    return leaves.join(nodes, "path", "left").withColumn("quota", quota).drop("share")


def sample_mixture(
    docs: DataFrame,
    recipe: MixtureRecipe,
    tokens: Column | str,
    identity: Column | str = "doc_id",
) -> DataFrame:
    """Return one row each time a document is sampled, with its columns, zero-based `epoch` and `rank` in that epoch.

    Each leaf takes the shortest prefix of whole documents that meets its quota. If the corpus cannot fill the budget,
    every leaf with a positive weight is sampled for `max_epochs`. Documents without `tokens` are never sampled. The
    order depends only on the seed, `identity` and `tokens`. Rows that tie on these are counted individually, but are
    included or excluded together. Existing `epoch` and `rank` columns are overwritten. `docs` is scanned twice.
    """
    token_count = to_column(tokens).cast("long")
    packed = pack(
        docs,
        path=recipe.path(),
        size=token_count,
        identity=xxhash64(to_column(identity), token_count),
    )
    doc_sizes = materialize(packed.drop("row")).filter("size > 0")
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.sum("size").alias("tokens"), count("*").alias("documents")
        )
    )
    # Use about sqrt(documents) buckets to keep both window partitions in `_find_cutoff_ranks` small.
    plan = materialize(
        allocate_quotas(leaves, recipe).selectExpr(
            "path",
            "int(quota DIV tokens) AS whole_epochs",
            "quota % tokens AS rest",
            "63 - int(log2(documents) / 2) AS bucket_shift",
        )
    )
    cutoff_ranks = _find_cutoff_ranks(
        look_up(doc_sizes, plan, "path").filter("rest > 0"), recipe
    )
    cutoffs = materialize(
        plan.select("path", "whole_epochs").join(cutoff_ranks, "path", "left")
    )

    in_partial_epoch = coalesce(
        recipe.rank(col("whole_epochs")) <= col("last_rank"), lit(False)
    )
    num_epochs = when(
        col("size") > 0, col("whole_epochs") + in_partial_epoch.cast("int")
    )
    sampled = look_up(packed, cutoffs, "path").select(
        "row", "identity", posexplode(array_repeat(lit(0), num_epochs))
    )
    return unpack_columns(sampled, epoch=col("pos"), rank=recipe.rank(col("pos")))


def _compute_allocation_rates(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Compute, per `parent`, the `rate` (tokens per unit of weight) at which its children consume `available`.

    Uses water-filling. With children sorted by saturation point, each gives a candidate rate that assumes all earlier
    ones are saturated, and the maximum is the true rate. Children with the same saturation point are pre-aggregated.
    Capacities are integers, so children of equal weight and total capacity T leave fewer than sqrt(2T) + 1 rows to sort.
    """
    saturation_points = children.groupBy(
        "parent", (col("capacity") / col("weight")).alias("full_at")
    ).agg(F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight"))
    parent_window = Window.partitionBy("parent")
    remaining = (
        col("available")
        - F.sum("capacity").over(parent_window.orderBy("full_at"))
        + col("capacity")
    )
    rate = remaining / F.sum("weight").over(parent_window.orderBy(desc("full_at")))
    return (
        saturation_points.join(parents, "parent")
        .withColumn("rate", rate)
        .groupBy("parent")
        .agg(F.max("rate").alias("rate"))
    )


def _find_cutoff_ranks(doc_sizes: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Find, per leaf, the rank of the document at which the final partial epoch reaches `rest` tokens."""

    def sum_preceding_tokens(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("path").orderBy(order_col)) - col(
            "size"
        )

    total_size = F.sum("size").alias("size")
    ranked = doc_sizes.withColumn("rank", recipe.rank(col("whole_epochs")))
    ranked = ranked.withColumn("bucket", expr("shiftright(rank, bucket_shift)"))
    cutoff_buckets = (
        ranked.groupBy("path", "rest", "bucket")
        .agg(total_size)
        .withColumn("missing", col("rest") - sum_preceding_tokens("bucket"))
        .filter("missing > 0 AND missing <= size")
        .select("path", "bucket", "missing")
    )
    return (
        ranked.join(cutoff_buckets, ["path", "bucket"])
        .groupBy("path", "missing", "rank")
        .agg(total_size)
        .withColumn("needed", sum_preceding_tokens("rank") < col("missing"))
        .filter("needed")
        .groupBy("path")
        .agg(F.max("rank").alias("last_rank"))
    )
