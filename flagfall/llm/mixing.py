"""Mix sources to target weights by upsampling and downsampling whole documents.

A source whose target is 2.4 times its size contributes two copies of every document. The remainder is a Pareto order
sample (Rosén, "On sampling with probability proportional to size", 1997): documents are ranked by the odds of a
uniform random draw divided by their inclusion odds, and selected in ascending order. The sample budget is measured in
words, like the targets. If a long document exceeds the remaining budget, sampling continues with those that fit, so
even small sources come close to their target, and no source misses it by more than half a document.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.numbers import is_finite
from flagfall.llm.expressions import uniform_draw, text_or_empty, word_count
from flagfall.llm.rows import pack_rows, unpack_rows
from flagfall.operators.joins import join_null_safe, join_skew_safe
from flagfall.operators.ranking import with_row_index
from flagfall.sources.workspace import materialize, scratch_scope

# Approximate number of rank bands per source. Only the band containing the sample cutoff is processed row by row.
_BANDS = 64
# One entry per sampling pass: the fraction of the last selected document that must fit in the remaining budget.
_SHARES_TO_FIT = (1.0, 1.0, 0.5)


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin to the sources in code point order, nulls last."""
    sources = materialize(
        docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    )
    numbered = with_row_index(sources, ["is_null", "source"], "number")
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("number") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    importance: Column | None = None,
    seed: int = 0,
    max_sorted_rows: int = 100_000,
) -> DataFrame:
    """Add each document's `size` and number of `copies` in the mix, plus its source's `source_size` and `target`.

    The overall budget is `total_share` times the total input size, split according to `weights` (source, weight).
    Each target is capped at `max_copies` times the source's size, and the excess is redistributed to the other sources
    by weight. `size` defaults to the word count. A document's inclusion odds are proportional to its `importance`,
    which defaults to the logarithm of its size to slightly favor complete texts over fragments.

    Null is treated as its own source. Sources without a positive weight and zero-size documents get no copies.
    Documents whose importance is not a finite positive number rank last. The result is deterministic for a given
    `seed`. Rows with equal rank, such as duplicates, are included or excluded together. `max_sorted_rows` limits how
    many rows of a source one task sorts and does not affect the result.
    """
    size = F.greatest(
        word_count(text_or_empty()) if size is None else size.cast("bigint"), F.lit(0)
    )
    packed = pack_rows(
        docs,
        "doc_id",
        "source",
        size.alias("size"),
        F.lit(importance).cast("double").alias("importance"),
    )
    raw_importance = F.log1p("size") if importance is None else F.col("importance")
    packed = packed.withColumns(
        {
            "importance": F.when(
                is_finite(raw_importance) & (raw_importance > 0), raw_importance
            ).otherwise(1e-12),
            "draw": uniform_draw(F.lit(seed), F.col("doc_id").cast("string"), "size"),
        }
    )
    with scratch_scope() as persist_result:
        doc_stats = materialize(packed.select("source", "size", "importance", "draw"))
        plan = _compute_quotas(doc_stats, weights, total_share, max_copies)
        for min_fit_fraction in _SHARES_TO_FIT:
            plan = _extend_samples(
                doc_stats, materialize(plan), min_fit_fraction, max_sorted_rows
            )
        plan = persist_result(plan)
    return unpack_rows(
        join_skew_safe(packed, plan, ["source"], ["doc_id"], "left"),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.when(
            F.col("size") > 0, F.col("whole_copies") + _is_sampled().cast("int")
        )
        .otherwise(0)
        .cast("int"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, with one unchanged input row for each copy assigned by `allocate_copies`."""
    packed = docs.select(F.struct("*").alias("document"), "doc_id", "source", "text")
    allocated = allocate_copies(packed, weights, total_share, max_copies, seed=seed)
    return allocated.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("document.*")


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, split into `whole_copies` and a sampled `fraction` with size budget `room`."""
    totals = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.expr("try_divide(sum(size * importance), sum(size)) AS usual_importance"),
    )
    valid_weights = weights.filter(is_finite("weight") & (F.col("weight") > 0)).groupBy(
        "source"
    )
    sources = materialize(
        join_null_safe(
            totals,
            valid_weights.agg(F.expr("double(max(weight)) AS weight")),
            ["source"],
            "left",
        ).withColumns(
            {
                "weight": F.zeroifnull("weight"),
                "ceiling": F.col("source_size") * float(max_copies),
            }
        )
    )
    target = F.least(
        "ceiling", F.col("weight") * _solve_size_per_weight(sources, total_share)
    )
    rate = F.zeroifnull(F.try_divide(target, "source_size"))
    quotas = sources.withColumns(
        {"target": target, "whole_copies": F.floor(rate), "fraction": rate % 1}
    )
    empty_cutoffs = F.array().cast("array<struct<last_rank: double, max_size: double>>")
    return quotas.withColumns(
        {"room": F.expr("fraction * source_size"), "cuts": empty_cutoffs}
    )


def _solve_size_per_weight(sources: DataFrame, total_share: float) -> float:
    """Find the size per unit weight by water-filling: redistribute the excess until no more sources hit their cap."""
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight >= F.col("ceiling")
        remaining = F.sum("source_size") * float(total_share) - F.sum(
            F.when(is_capped, F.col("ceiling")).otherwise(0)
        )
        (next_estimate,) = sources.select(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _must_include() -> Column:
    """Check whether a document is so large that its source cannot fill the sample budget without it."""
    return F.expr("size > (1 - fraction) * source_size")


def _pareto_rank() -> Column:
    """Return the Pareto sampling rank, with must-include documents ranked first."""
    return F.when(_must_include(), F.try_divide(F.lit(-1), _odds_ratio())).otherwise(
        _odds_ratio()
    )


def _odds_ratio() -> Column:
    """Return the odds of the random draw divided by the inclusion odds, or null if the source needs no sampling."""
    inclusion_odds = F.try_divide(
        _odds("fraction") * F.col("importance"), "usual_importance"
    )
    return F.try_divide(_odds("draw"), inclusion_odds)


def _odds(probability_col: str) -> Column:
    return F.col(probability_col) / (1 - F.col(probability_col))


def _is_sampled() -> Column:
    """Check whether a document is within the rank and size cutoffs of any sampling pass."""
    is_selected = F.exists(
        "cuts",
        lambda cutoff: (_pareto_rank() <= cutoff["last_rank"])
        & (F.col("size") <= cutoff["max_size"]),
    )
    return F.coalesce(is_selected, F.lit(False))


def _extend_samples(
    doc_stats: DataFrame, plan: DataFrame, min_fit_fraction: float, max_sorted_rows: int
) -> DataFrame:
    """Run one sampling pass and return the updated plan.

    For each source, select unsampled documents that could fit the remaining budget (`room`) in rank order, append the
    cutoff to `cuts` and deduct the selected size from the budget.
    """
    max_size = F.col("room") / min_fit_fraction
    position = -1 / (1 + _odds_ratio() * _odds("fraction")) - _must_include().cast(
        "int"
    )
    ranked = (
        join_skew_safe(
            doc_stats.filter("size > 0"), plan.filter("room > 0"), ["source"], ["draw"]
        )
        .filter((F.col("size") <= max_size) & ~_is_sampled())
        .select(
            "source",
            _pareto_rank().alias("rank"),
            "size",
            "room",
            position.alias("position"),
        )
    )
    selected = _select_prefix_within_budget(ranked, min_fit_fraction, max_sorted_rows)
    totals = selected.groupBy("source").agg(
        F.max("rank").alias("last_rank"), F.sum("size").alias("taken")
    )
    cutoffs = F.array_append("cuts", F.struct("last_rank", max_size.alias("max_size")))
    extended = join_null_safe(plan, totals, ["source"], "left")
    return extended.withColumns(
        {"cuts": cutoffs, "room": F.col("room") - F.zeroifnull("taken")}
    ).select(*plan.columns)


def _select_prefix_within_budget(
    ranked: DataFrame, min_fit_fraction: float, max_sorted_rows: int
) -> DataFrame:
    """Return the leading rank ranges that fill each source's budget (`room`), as (source, last rank, size).

    `position` increases with `rank` and is roughly uniformly distributed. The band containing the budget cutoff is
    subdivided until it is small enough to sort, so larger sources need more iterations rather than larger tasks.
    """
    selected_ranges = []
    while True:
        ranked = ranked.withColumn("band", F.floor(F.col("position") * _BANDS))
        bands = materialize(_sum_bands(ranked))
        selected_ranges.append(bands.filter("size <= room"))
        cutoff_bands = materialize(
            bands.filter("room > 0 AND room < size").drop("rank", "size")
        )
        ranked = join_skew_safe(
            ranked.drop("room"), cutoff_bands, ["source", "band"], ["rank"]
        )
        if cutoff_bands.filter(f"count > {max_sorted_rows:d} AND low < high").isEmpty():
            break
        rescaled_position = (
            "zeroifnull(try_divide(position - low, high - low)) AS position"
        )
        ranked = materialize(
            ranked.selectExpr("source", "rank", "size", "room", rescaled_position)
        )
    required_budget = F.sum("size").over(
        Window.partitionBy("source").orderBy("rank")
    ) - F.col("size") * (1 - min_fit_fraction)
    rank_totals = ranked.groupBy("source", "room", "rank").agg(
        F.sum("size").alias("size")
    )
    selected_ranges.append(
        rank_totals.withColumn("needed", required_budget).filter("needed <= room")
    )
    return reduce(
        DataFrame.union, (df.select("source", "rank", "size") for df in selected_ranges)
    )


def _sum_bands(ranked: DataFrame) -> DataFrame:
    """Compute each band's `count`, `size`, max `rank`, position range (`low`, `high`) and remaining budget (`room`)."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("band")
    ) - F.col("size")
    totals = ranked.groupBy("source", "room", "band").agg(
        F.count("*").alias("count"),
        F.sum("size").alias("size"),
        F.max("rank").alias("rank"),
        F.min("position").alias("low"),
        F.max("position").alias("high"),
    )
    return totals.withColumn("room", F.col("room") - preceding_size)
