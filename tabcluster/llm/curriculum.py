"""Curriculum-based source mixing, using only DataFrame operations.

Training runs from position 0 to position 1, and each source's weight may vary over that range. The integral of this
schedule determines how many words the source supplies. Its documents are arranged in a seeded order, repeated each
epoch, and each is positioned where the source's cumulative demand reaches the document's midpoint. Sorting by that
position gives a stream whose mix follows the schedules at every point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.llm import corpus
from tabcluster.llm.offsets import Offsets
from tabcluster.operators.joins import join_lookup
from tabcluster.sources.scratch import checkpoint


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 42,
    keep_unused: bool = False,
) -> DataFrame:
    """Return one row per use of a document, range-partitioned and sorted by training ``position``.

    ``schedules`` has one row per ``source``, with non-negative ``weights`` at evenly spaced positions from the
    start of training to the end. Weights are linearly interpolated; a single weight is constant. A total of
    ``budget`` times the corpus word count is allocated in proportion to the integrals of the weights. Each source
    is capped at ``max_epochs`` times its own word count, and the excess is redistributed to the others.

    Appends the document's ``size`` in words, ``source_size``, the source's ``target``, the total words ``taken``
    from the document, the 0-based ``epoch``, and ``position``, replacing existing columns of the same names.
    The words taken from a source are within half a document of its target. The result depends on the rows and the
    seed, not on partitioning.

    A null source is treated like any other, a null ``doc_id`` is preserved, and duplicate rows count separately.
    Null texts, texts without words and sources without a schedule are never sampled. With ``keep_unused``,
    unsampled documents appear once, with a null epoch and position. Long texts are never truncated, ties in
    position are broken by the seeded order, and empty input gives an empty result.
    """
    samples_df = _build_ordered_samples(
        docs, schedules, budget, max_epochs, seed, keep_unused
    )
    return corpus.restore_input_columns(
        samples_df,
        docs.columns,
        "size",
        "source_size",
        "target",
        "taken",
        "epoch",
        "position",
    )


def select_mixed_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Return the rows of ``mix_sources`` in the same order, with only the unmodified input columns."""
    return corpus.restore_input_columns(
        _build_ordered_samples(
            docs, schedules, budget, max_epochs, seed, keep_unused=False
        ),
        docs.columns,
    )


def _build_ordered_samples(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int,
    keep_unused: bool,
) -> DataFrame:
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and at least one epoch must be allowed"
        )
    working_df = corpus.alias_input_columns(
        docs,
        doc_id=corpus.doc_id(),
        source=F.col("source").cast("string"),
        size=corpus.word_count(corpus.text()),
        draw=F.xxhash64(F.lit(seed), corpus.doc_id(), corpus.text()),
    )
    offsets = Offsets.of(working_df, groups=["source"], ties=["doc_id"])
    sources_df = _allocate_source_budgets(
        offsets.totals().withColumnRenamed("total", "source_size"),
        schedules,
        budget,
        max_epochs,
    )
    joined_df = join_lookup(offsets.assign(), sources_df, ["source"])

    midpoint = F.col("offset") + F.col("size") / 2
    num_epochs = F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    counted_df = joined_df.withColumn(
        "uses", F.when(F.col("size") > 0, num_epochs).otherwise(0).cast("int")
    )
    epochs = F.when(F.col("uses") > 0, F.sequence(F.lit(0), F.col("uses") - 1))
    samples_df = counted_df.withColumn(
        "epoch", F.explode_outer(epochs) if keep_unused else F.explode(epochs)
    )
    target_fraction = F.try_divide(
        F.col("epoch") * F.col("source_size") + midpoint, F.col("target")
    )
    positioned_df = _with_position(samples_df, target_fraction).withColumn(
        "taken", F.col("uses") * F.col("size")
    )
    return positioned_df.orderBy(F.asc_nulls_last("position"), "draw", "source")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add each schedule's cumulative ``demand`` at every knot, using the trapezoidal rule with unit knot spacing."""
    weights = F.col("weights").cast("array<double>")
    is_valid = F.forall(weights, lambda weight: weight.between(0, 1e300)) & (
        F.size(weights) > 0
    )
    validated_weights = F.when(is_valid, weights).otherwise(
        F.raise_error("a schedule needs finite weights of 0 or more")
    )
    knots_df = schedules.select(
        "source",
        F.when(F.size(validated_weights) == 1, F.concat(weights, weights)).otherwise(
            weights
        ),
    )

    def add_trapezoid(demand: Column, knot: Column) -> Column:
        area = (F.get("weights", knot - 1) + F.get("weights", knot)) / 2
        return F.array_append(demand, F.element_at(demand, -1) + area)

    initial_demand = F.array(F.lit(0.0)).cast("array<double>")
    demand = F.aggregate(
        F.sequence(F.lit(1), F.size("weights") - 1), initial_demand, add_trapezoid
    )
    return knots_df.toDF("source", "weights").withColumn("demand", demand)


def _allocate_source_budgets(
    sizes_df: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by water-filling, with one row per source.

    The budget left after the capped sources sets a level of words per unit weight, at which more sources may reach
    their cap. This is Newton's method, and converges in a few aggregations regardless of the number of sources.
    """
    weight = F.coalesce(F.element_at("demand", -1) / (F.size("demand") - 1), F.lit(0.0))
    cap = (F.col("source_size") * max_epochs).cast("double")
    level = 0.0
    sources_df = checkpoint(
        join_lookup(sizes_df, _integrate_schedules(schedules), ["source"], "left")
    )
    while True:
        is_capped = weight * level >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources_df.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _with_position(samples_df: DataFrame, target_fraction: Column) -> DataFrame:
    """Invert cumulative demand to add the ``position`` at which a source reaches ``target_fraction`` of its target.

    Demand is quadratic between knots. The root uses a form of the quadratic formula that also holds for constant weight.
    """
    demand_df = samples_df.withColumn(
        "due", target_fraction * F.element_at("demand", -1)
    )
    with_knot_df = demand_df.withColumn(
        "knot",
        F.size(F.filter("demand", lambda knot_demand: knot_demand < F.col("due"))) - 1,
    )
    knot = F.col("knot")
    start_weight = F.get("weights", knot)
    end_weight = F.get("weights", knot + 1)
    remaining_demand = F.col("due") - F.get("demand", knot)
    interpolated_weight = F.sqrt(
        F.greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_demand,
            F.lit(0.0),
        )
    )
    segment_fraction = F.try_divide(
        2 * remaining_demand, start_weight + interpolated_weight
    )
    return with_knot_df.withColumn(
        "position", (knot + segment_fraction) / (F.size("weights") - 1)
    )
