"""Raw reservoir data audits: cross-field consistency checks and pending revisions."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, when

from tailrace.functions import exact
from tailrace.functions.dates import iso_week_columns, parse_strict_date
from tailrace.ingest.reservoir import WEEKLY_STATS, decode_records, deduplicate_records
from tailrace.models.staging import PERCENT_PLACES
from tailrace.operators.joins import broadcast_if_small
from tailrace.sources.scratch import materialize

# Maximum allowed difference between a reported value and the value derived from the same row.
CHANGE_TOLERANCE = Decimal("0.0001")
ENERGY_TOLERANCE = Decimal("0.001")

_WEEK_KEY = ["omr_type", "omrnr", "iso_aar", "iso_uke"]


def find_rule_violations(stats: DataFrame) -> DataFrame:
    """Return one row per raw reservoir row and violated rule, across all area types."""
    day, fill = col("day"), col("fyllingsgrad")
    year, week = iso_week_columns(day).values()
    iso_week_matches = year.eqNullSafe(col("iso_aar")) & week.eqNullSafe(col("iso_uke"))
    rules = {
        "bad_date": day.isNull(),
        "wrong_iso_week": day.isNotNull() & ~iso_week_matches,
        "repeated_week": col("count").isNotNull(),
        "fill_out_of_range": ~fill.between(0, 1),
        "change_mismatch": _exceeds_tolerance(
            lambda change, current, previous: change - (current - previous),
            ["endring_fyllingsgrad", "fyllingsgrad", "fyllingsgrad_forrige_uke"],
            CHANGE_TOLERANCE,
        ),
        "energy_mismatch": _exceeds_tolerance(
            lambda energy, fraction, capacity: energy - fraction * capacity,
            ["fylling_t_wh", "fyllingsgrad", "kapasitet_t_wh"],
            ENERGY_TOLERANCE,
        ),
    }
    duplicate_weeks = materialize(
        stats.groupBy(*_WEEK_KEY).count().filter(col("count") > 1)
    )
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        stats.join(broadcast_if_small(duplicate_weeks), _WEEK_KEY, "left")
        .withColumn("day", parse_strict_date(col("dato_id")))
        .select("dato_id", "omr_type", "omrnr", explode(violations).alias("rule"))
        .filter(col("rule").isNotNull())
    )


def find_fill_revisions(stats: DataFrame, pages: DataFrame) -> DataFrame:
    """Return stored weeks whose fill would change if the landed pages were loaded, with the delta."""
    join_key = list(WEEKLY_STATS.key)
    landed = deduplicate_records(
        decode_records(pages, WEEKLY_STATS), WEEKLY_STATS
    ).select("record.*")

    def select_fill_pct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *join_key, exact.to_percent("fyllingsgrad", PERCENT_PLACES).alias(alias)
        )

    stored_col = "stored_fill_pct"
    landed_col = "landed_fill_pct"
    return (
        select_fill_pct(stats, stored_col)
        .join(materialize(select_fill_pct(landed, landed_col)), join_key)
        .filter(~col(stored_col).eqNullSafe(col(landed_col)))
        .withColumn(
            "revision", exact.exact_difference(landed_col, stored_col, PERCENT_PLACES)
        )
    )


def _exceeds_tolerance(
    deviation_fn: Callable[..., Column], columns: list[str], tolerance: Decimal
) -> Column:
    """Check whether the absolute deviation exceeds the tolerance.

    Falls back to decimal arithmetic near the threshold, where doubles are too imprecise.
    """
    excess = F.abs(deviation_fn(*map(col, columns))) - float(tolerance)
    decimal_cols = (col(name).try_cast("decimal(24, 18)") for name in columns)
    decimal_check = when(
        F.abs(excess) < 1e-9, F.abs(deviation_fn(*decimal_cols)) > tolerance
    )
    return coalesce(decimal_check, excess > 0)
