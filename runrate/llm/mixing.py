"""Mix data sources to target weights using only built-in Spark functions.

Each source gets a word budget. Its documents are ordered by hash and repeated over as many epochs
as needed to fill the budget exactly. Only sizes and keys are shuffled, not the document text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from runrate.llm.prefix_sums import with_exclusive_prefix_sum
from runrate.llm.words import word_count
from runrate.operators.skew import lookup_join
from runrate.sources.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """Configuration for a weighted mix of sources.

    ``weights`` maps sources to weights; unlisted sources get weight 0. If it is a sequence, weights
    are assigned round-robin to the sources in code-point order, nulls last. The total budget is
    ``scale`` times the corpus size. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the other sources by weight. ``size`` computes the size of a text.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    size: Callable[[Column], Column] = word_count

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mixture needs weights and a scale of 0 or more, and an epoch"
            )

    @property
    def key(self) -> Column:
        """A deterministic pseudorandom sort key for ordering documents within a source."""
        return xxhash64(lit(self.seed), "doc_id", "text")


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how much each row of ``docs`` (doc_id, source, text) contributes to the mix.

    Returns doc_id, source, key, size, source_size, target (per source) and taken (including
    repeats). One document per source is truncated so that ``taken`` sums to the rounded target.
    Null sources form their own group, null text has size 0, and duplicate rows count as separate
    documents regardless of id. Other columns are ignored, and empty input returns no rows.
    """
    size = mixture.size(col("text")).alias("size")
    doc_sizes_df = materialize(
        docs.select("doc_id", "source", mixture.key.alias("key"), size)
    )
    offsets_df = with_exclusive_prefix_sum(
        doc_sizes_df, ["source"], ["key"], col("size"), "before"
    )
    budgets_df = _compute_budgets(doc_sizes_df, mixture)
    joined_df = lookup_join(
        offsets_df,
        budgets_df,
        ["source"],
        "inner",
        keys_from=doc_sizes_df,
        null_safe=True,
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    full_epochs = call_function("div", budget, epoch_size)
    last_epoch_taken = least(
        greatest(budget % epoch_size - col("before"), lit(0)), "size"
    )
    taken = (full_epochs * col("size") + last_epoch_taken).alias("taken")
    return joined_df.select(
        "doc_id", "source", "key", "size", "source_size", "target", taken
    )


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample the rows of ``docs`` according to :func:`plan_mix`, leaving their values unchanged.

    Documents are never truncated: the one at a source's cutoff is included if at least half of it
    fits. Texts with no words are sampled like their neighbours in hash order; a source containing
    only such texts is dropped.
    """
    keyed_df = docs.select(struct("*").alias("row"), "source", mixture.key.alias("key"))
    cutoffs_df = materialize(_compute_cutoffs(plan_mix(docs, mixture)))
    joined_df = lookup_join(keyed_df, cutoffs_df, ["source"], "inner", null_safe=True)
    is_at_cutoff = col("key") == col("last_key")
    # Duplicate rows share a key, so the cutoff may fall between them.
    ties_df = with_exclusive_prefix_sum(
        materialize(joined_df.where(is_at_cutoff)), ["source"], ["key"], lit(1), "rank"
    )
    flagged_df = (
        joined_df.where(~is_at_cutoff)
        .withColumn("again", col("key") < col("last_key"))
        .unionByName(
            ties_df.withColumn("again", col("rank") < col("last_rows")).drop("rank")
        )
    )
    n_copies = col("most_copies") - when(col("again"), 0).otherwise(1)
    exploded_df = flagged_df.select(
        "row", explode(array_repeat(lit(0), n_copies.cast("int")))
    )
    return exploded_df.select("row.*")


def _compute_cutoffs(plan_df: DataFrame) -> DataFrame:
    """Return each source's maximum copy count and the last key that receives that many copies."""
    n_copies = F.round(col("taken") / col("size")).alias("most_copies")
    return (
        plan_df.where(col("size") > 0)
        .groupBy("source", n_copies, col("key").alias("last_key"))
        .agg(count("*").alias("last_rows"))
        .groupBy("source")
        .agg(F.max(struct("most_copies", "last_key", "last_rows")).alias("cut"))
        .select("source", "cut.*")
    )


def _compute_budgets(doc_sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per source with its source_size and target."""
    source_sizes_df = materialize(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = _assign_weights(source_sizes_df, mixture.weights)
    weight = col("weight")
    max_size = col("source_size") * mixture.max_epochs
    # Water-filling: raise the budget per unit of weight until no more sources reach their cap.
    budget_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = max_size <= weight * budget_per_weight
        totals = sources_df.agg(
            count_if(is_capped).alias("n_full"),
            F.sum(when(is_capped, max_size).otherwise(0)).alias("full_size"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
            F.sum("source_size").alias("size"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            break
        n_capped = totals.n_full
        budget_per_weight = (
            totals.size * mixture.scale - totals.full_size
        ) / totals.open_weight
    return sources_df.select(
        "source",
        "source_size",
        least(max_size, weight * budget_per_weight).alias("target"),
    )


def _assign_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked_df = with_exclusive_prefix_sum(
        sources_df, [], [asc_nulls_last("source")], lit(1), "rank"
    )
    index = (col("rank") % len(weights)).cast("int")
    return materialize(
        ranked_df.withColumn("weight", get(lit([*map(float, weights)]), index))
    )
