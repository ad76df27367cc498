"""Find runs of consecutive days (gaps and islands) in daily rows using bitmasks.

Each task aggregates a series' dates into one bitmask per 60-day block. The shuffle and window
functions then process up to 60 times fewer rows, and duplicate dates add no cost.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    unix_date,
    when,
)

# Small enough that a shifted mask never reaches the sign bit.
_DAYS_PER_BLOCK = 60


def day_block(date_column: str) -> Column:
    """Return the index of the block containing the date, aliased as ``block``."""
    return floor(unix_date(date_column) / _DAYS_PER_BLOCK).alias("block")


def aggregate_day_bitmask(date_column: str, where: Column | None = None) -> Column:
    """Aggregate the dates of one block into a bitmask with a bit set for each day present."""
    offset = pmod(unix_date(date_column), lit(_DAYS_PER_BLOCK))
    bit = call_function("shiftleft", lit(1).cast("bigint"), offset)
    return bit_or(bit if where is None else when(where, bit).otherwise(0))


def find_consecutive_day_runs(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each run's ``first_day`` and ``last_day``, given a ``mask`` per key and ``block``."""
    mask = col("mask")
    block = col("block")
    offset = col("place")
    latest_first = Window.partitionBy(*keys).orderBy(block.desc())

    def get_adjacent_mask(window_fn: Callable[[Column], Column], step: int) -> Column:
        is_adjacent = window_fn(block).over(latest_first) == block + step
        return when(is_adjacent, window_fn(mask).over(latest_first)).otherwise(0)

    def find_next_run_end(start_offset: Column) -> Column:
        ends = call_function("shiftright", col("ends"), start_offset)
        trailing_zeros = bit_count(ends.bitwiseXOR(ends - 1)) - 1
        return when(ends != 0, block * _DAYS_PER_BLOCK + start_offset + trailing_zeros)

    max_offset = _DAYS_PER_BLOCK - 1
    has_day_before = shiftleft(mask, 1).bitwiseOR(
        shiftright(get_adjacent_mask(lead, -1), max_offset)
    )
    has_day_after = shiftright(mask, 1).bitwiseOR(
        shiftleft(get_adjacent_mask(lag, 1), max_offset)
    )
    later_blocks = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        masks.withColumn("starts", mask.bitwiseAND(bitwise_not(has_day_before)))
        .withColumn("ends", mask.bitwiseAND(bitwise_not(has_day_after)))
        .withColumn("later_end", F.min(find_next_run_end(lit(0))).over(later_blocks))
        .withColumn("place", explode(sequence(lit(0), lit(max_offset))))
        .filter(bit_get("starts", offset) == 1)
        .select(
            *keys,
            _epoch_day_to_date(block * _DAYS_PER_BLOCK + offset).alias("first_day"),
            _epoch_day_to_date(coalesce(find_next_run_end(offset), "later_end")).alias(
                "last_day"
            ),
        )
    )


def _epoch_day_to_date(epoch_day: Column) -> Column:
    return date_from_unix_date(epoch_day.cast("int"))
