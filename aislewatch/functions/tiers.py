"""Column expressions for tiering customers by purchase-frequency bucket or spend decile.

A tier is represented by its *slot*, the zero-based index of its chart label. Labels are applied as the final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard labels and the minimum purchase count for each bucket. The last label reads "10 or more", but
# exactly ten purchases still fall in the previous bucket.
FREQUENCY_LABELS = ("1회", "2-5회", "6-10회", "10회 이상")
FREQUENCY_LOWER_BOUNDS = (1, 2, 6, 11)

DECILES = 10
DECILE_LABELS = tuple(f"P{10 * decile}-{10 * decile + 10}" for decile in range(DECILES))


def bucket_label(slot: Column, labels: Sequence[str]) -> Column:
    """Return the label at index ``slot``, or null if ``slot`` is null."""
    return F.get(F.lit(list(labels)), slot)


def frequency_bucket_index(purchase_count: Column) -> Column:
    """Return the bucket index for a purchase count, or null if there are no purchases."""
    num_bounds_met = sum(
        (purchase_count >= bound).cast("int") for bound in FREQUENCY_LOWER_BOUNDS
    )
    return F.when(purchase_count >= FREQUENCY_LOWER_BOUNDS[0], num_bounds_met - 1)


def frequency_bucket(purchase_count: Column) -> Column:
    """Return the bucket label for a purchase count."""
    return bucket_label(frequency_bucket_index(purchase_count), FREQUENCY_LABELS)


def running_bucket_counts(purchase_count: Column) -> Column:
    """Return a histogram of the running counts 1, 2, ... ``purchase_count``, as an array indexed by slot."""
    tail_counts = [
        F.greatest(purchase_count - bound + 1, F.lit(0))
        for bound in FREQUENCY_LOWER_BOUNDS
    ]
    next_tail_counts = [*tail_counts[1:], F.lit(0)]
    return F.array(
        *[
            count - next_count
            for count, next_count in zip(tail_counts, next_tail_counts, strict=True)
        ]
    )


def histogram_deltas(old_slot: Column, new_slot: Column) -> Column:
    """Return the ``(slot, delta)`` histogram updates for a slot change. A null slot means not in the histogram."""
    decrement = F.struct(old_slot.alias("slot"), F.lit(-1).alias("delta"))
    increment = F.struct(new_slot.alias("slot"), F.lit(1).alias("delta"))
    updates = F.filter(
        F.array(decrement, increment), lambda update: update["slot"].isNotNull()
    )
    return F.when(~old_slot.eqNullSafe(new_slot), updates)


def running_bucket_deltas(old_count: Column, new_count: Column) -> Column:
    """Return the ``(slot, delta)`` updates to the running bucket counts when a purchase count increases."""
    deltas = F.zip_with(
        running_bucket_counts(old_count),
        running_bucket_counts(new_count),
        lambda old, new: new - old,
    )
    updates = F.transform(
        deltas, lambda delta, slot: F.struct(slot.alias("slot"), delta.alias("delta"))
    )
    return F.filter(updates, lambda update: update["delta"] > 0)


def decile_of(rank: Column, total: Column) -> Column:
    """Return the decile for a zero-based rank. Unlike ``ntile``, this spreads the remainder evenly across deciles."""
    return F.floor(rank * DECILES / total).cast("int")


def decile_size(decile: Column, total: Column) -> Column:
    """Return how many of ``total`` rows fall in a decile, without having to rank them."""
    return F.ceil((decile + 1) * total / DECILES) - F.ceil(decile * total / DECILES)
