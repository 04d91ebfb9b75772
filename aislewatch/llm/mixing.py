"""Interleave sources to match target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. Block ``j`` of a source with weight ``w`` is released at slot
``floor(j / w)`` with deadline ``ceil((j + 1) / w)``, and each slot is assigned the released block with the earliest
deadline. After any number of slots, each source is therefore less than one block away from its exact share.

With integer weights the schedule repeats with a period equal to their sum. One period is computed in parallel
(see ``pfair``), and each document is mapped to a slot by its rank within its source.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewatch.llm import pfair
from aislewatch.operators.ordered import with_positions
from aislewatch.workspace import materialize, get_shuffle_partitions

# Fractional weights that need a larger denominator are rejected as unrounded. Integer weights are exact at any size.
MAX_DENOMINATOR = 1_000_000

# Above this count, sources of equal weight share one lane, so no task has to hold a long tail of sources in memory.
_MAX_LANES_PER_WEIGHT = 100

# When computing an even share, a source below this fraction of the documents counts in proportion to its size.
_RARE_SOURCE_THRESHOLD = Fraction(1, 100)

OUTPUT_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

Weights = Mapping[str | None, float] | DataFrame


def mix_sources(
    docs: DataFrame, weights: Weights, block_docs: int = 1, seed: int = 0
) -> DataFrame:
    """Schedule every row. ``weights`` sets the relative share of documents for each ``source``.

    Pass a mapping or, to scale to any number of sources, a DataFrame with one row per ``source`` and an integer
    ``weight``.

    Adds the source's ``target_weight``; the row's ``block`` within its source, with the block's ``release``,
    ``deadline`` and ``slot``; the row's ``position`` in the mix; and ``selected``. The mix ends at the first position
    that an exhausted source cannot fill. Earlier rows are ``selected`` and have contiguous positions; later rows
    keep the position they would have if no source ran out. No row is duplicated or dropped.

    Null is a valid source, with the key ``None``. Rows from a source without a positive weight have null in the
    added columns and are not selected. Texts are not read. Rows with duplicate or null ids are separate documents,
    ranked consecutively within their source. Deadline ties are broken by source name; if more than 100 sources
    have the same weight, they sort together at the position of their first name. Existing output columns are
    overwritten, and empty input returns no rows.
    """
    if block_docs < 1:
        raise ValueError(f"A block needs at least one document, not {block_docs}")
    sources_df, lanes = _assign_lanes(_build_share_table(docs.sparkSession, weights))
    period = pfair.period_length(lanes) or 1
    hashed_df = docs.drop(*OUTPUT_COLUMNS).select(
        F.struct("*").alias("row"),
        _source_key(),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    ranked_df, next_ranks_df = _with_ranks(hashed_df, sources_df)

    def with_blocks(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "block",
                F.when(F.col("number").isNotNull(), F.expr(f"rank div {block_docs}")),
            )
            # Unweighted rows never match the schedule; use their rank in the join key to avoid skew.
            .withColumn("turn", F.coalesce(F.col("block") % F.col("share"), "rank"))
            .withColumn(
                "release", F.expr(f"cast(block as decimal(19)) * {period} div share")
            )
            .withColumn(
                "deadline",
                F.expr(
                    f"(cast(block + 1 as decimal(19)) * {period} + share - 1) div share"
                ),
            )
        )

    required_slots = min(
        with_blocks(next_ranks_df).agg(F.max("deadline")).first()[0] or 0, period
    )
    # Spark estimates the schedule's size from its frame count, so without a hint it would broadcast any schedule.
    join_strategy = "broadcast" if required_slots <= pfair.FRAME_SLOTS else "merge"
    schedule_df = materialize(
        pfair.build_schedule(docs.sparkSession, lanes, required_slots)
    ).hint(join_strategy)

    def with_mix_positions(df: DataFrame) -> DataFrame:
        return (
            with_blocks(df)
            .join(schedule_df, ["number", "turn"], "left")
            .withColumn("slot", F.expr(f"block div share * {period} + slot"))
            .withColumn(
                "position", F.col("slot") * block_docs + F.col("rank") % block_docs
            )
        )

    end_position = (
        with_mix_positions(next_ranks_df).agg(F.min("position")).first()[0] or 0
    )
    return (
        with_mix_positions(ranked_df)
        .withColumn("target_weight", F.col("share") / period)
        .withColumn(
            "selected", F.coalesce(F.col("position") < end_position, F.lit(False))
        )
        .select("row.*", *OUTPUT_COLUMNS)
    )


def select_mixed_documents(
    docs: DataFrame, weights: Weights, block_docs: int = 1, seed: int = 0
) -> DataFrame:
    """Return the rows selected by ``mix_sources``, in mix order and with their original columns."""
    mixed_df = mix_sources(
        docs.select(F.struct("*").alias("document"), "doc_id", "source"),
        weights,
        block_docs,
        seed,
    )
    return mixed_df.filter("selected").orderBy("position").select("document.*")


def build_capped_weight_table(docs: DataFrame, max_multiple: float = 2.0) -> DataFrame:
    """Return each ``source`` with its row count as ``weight``, capped at ``max_multiple`` times an even share.

    Dominant sources are downsampled. No other source, however small, runs out before the mix ends.
    """
    if max_multiple < 1:
        raise ValueError(
            f"Sources cannot all have less than an even share, as {max_multiple} times it would mean"
        )
    sizes_df = materialize(docs.groupBy("source").agg(F.count("*").alias("size")))
    cap = _compute_size_cap(
        dict(sizes_df.groupBy("size").count().collect()), max_multiple
    )
    return sizes_df.select("source", F.least("size", F.lit(cap)).alias("weight"))


def collect_capped_weights(
    docs: DataFrame, max_multiple: float = 2.0
) -> dict[str | None, int]:
    """Collect the result of ``build_capped_weight_table`` into a dict for inspection or adjustment."""
    return dict(build_capped_weight_table(docs, max_multiple).collect())


def to_integer_shares(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Reduce the positive weights to the smallest integers with the same ratios, sorted by source with null last."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    ratios = {
        source: Fraction(weight).limit_denominator(10**9)
        for source, weight in weights.items()
        if weight
    }
    scale = math.lcm(*[ratio.denominator for ratio in ratios.values()])
    divisor = math.gcd(*[int(ratio * scale) for ratio in ratios.values()]) or 1
    shares = {
        source: int(ratios[source] * scale) // divisor
        for source in sorted(ratios, key=lambda s: (s is None, s))
    }
    if (scale > 1 and sum(shares.values()) > MAX_DENOMINATOR) or not all(
        shares.values()
    ):
        raise ValueError(
            f"Round the weights: they must be whole numbers, or parts of at most {MAX_DENOMINATOR}"
        )
    return shares


def schedule_pfair_period(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots for one period, scheduling released blocks earliest deadline first."""
    lanes = [pfair.Lane(source_id, 1, share) for source_id, share in enumerate(shares)]
    slots_by_source: list[list[int]] = [[] for _ in shares]
    for slot, (source_id, _) in enumerate(
        pfair.schedule_frame(lanes, 0, sum(shares), {})
    ):
        slots_by_source[source_id].append(slot)
    return slots_by_source


def _compute_size_cap(
    source_counts_by_size: Mapping[int, int], max_multiple: float
) -> int:
    """Return ``max_multiple`` times an even share of all documents, counting rare sources fractionally by size."""
    total_docs = sum(
        size * n_sources for size, n_sources in source_counts_by_size.items()
    )
    effective_sources = sum(
        min(size / (total_docs * _RARE_SOURCE_THRESHOLD), 1) * n_sources
        for size, n_sources in source_counts_by_size.items()
    )
    return (
        int(Fraction(max_multiple) * total_docs / effective_sources)
        if total_docs
        else 0
    )


def _source_key() -> Column:
    """Build a non-null join ``key`` from ``source`` that sorts by name, with the null source last."""
    name = F.col("source").cast("string")
    return F.struct(
        name.isNull().alias("unnamed"), F.coalesce(name, F.lit("")).alias("name")
    ).alias("key")


def _build_share_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return the ``key`` and integer ``share`` of each source with a positive weight."""
    if not isinstance(weights, DataFrame):
        shares = to_integer_shares(weights)
        schema = pa.schema({"source": pa.string(), "weight": pa.int64()})
        weights = spark.createDataFrame(
            pa.table([list(shares), list(shares.values())], schema=schema)
        )
    share = F.col("weight").try_cast("long")
    validation_error = F.raise_error(
        F.lit("Weights in a table must be whole and not negative")
    )
    validated_share = F.when(
        (share == F.col("weight")) & (share >= 0), share
    ).otherwise(validation_error)
    return weights.select(_source_key(), validated_share.alias("share")).filter(
        "share > 0"
    )


def _assign_lanes(shares_df: DataFrame) -> tuple[DataFrame, list[pfair.Lane]]:
    """Assign each source a ``number`` for breaking deadline ties, and build the schedule's lanes.

    Distinct weights sum to at most the period, so the lane count grows only with the square root of the period.
    """
    shared_lanes_df = shares_df.groupBy("share").agg(
        F.count("*").alias("sources"), F.min("key").alias("lead")
    )
    shared_lanes_df = shared_lanes_df.filter(F.col("sources") > _MAX_LANES_PER_WEIGHT)
    assigned_df = shares_df.join(
        F.broadcast(shared_lanes_df), "share", "left"
    ).withColumn("lead", F.coalesce("lead", "key"))
    sources_df = materialize(
        with_positions(assigned_df, [], ["lead", "key"]).withColumnRenamed(
            "position", "number"
        )
    )
    lane_rows = (
        sources_df.groupBy("lead")
        .agg(F.min("number"), F.count("*"), F.min("share"))
        .drop("lead")
        .collect()
    )
    return sources_df.select("key", "number", "share"), sorted(
        pfair.Lane(*row) for row in lane_rows
    )


def _with_ranks(df: DataFrame, sources_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their source's columns and ``rank`` by ``draw``, plus each source's first unused rank.

    Rows are range-bucketed by the high bits of ``draw``, so no task has to sort all of a large source.
    """
    bucket_bits = (8 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucketed_df = df.withColumn("range", F.shiftright("draw", 64 - bucket_bits))
    bucket_sizes_df = materialize(bucketed_df.groupBy("key", "range").count())
    running_total = F.sum("count").over(Window.partitionBy("key").orderBy("range"))
    offsets_df = bucket_sizes_df.select(
        "key", "range", (running_total - F.col("count")).alias("offset")
    ).join(sources_df, "key", "left")
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("key", "range").orderBy("draw")) - 1
    )
    ranked_df = bucketed_df.withColumn("rank", rank_in_bucket).join(
        offsets_df, ["key", "range"]
    )
    next_ranks_df = sources_df.join(
        bucket_sizes_df.groupBy("key").agg(F.sum("count").alias("rank")), "key", "left"
    ).fillna({"rank": 0})
    return ranked_df.withColumn("rank", F.col("rank") + F.col("offset")), next_ranks_df
