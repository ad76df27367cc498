"""Score how likely readings are to be suspect before the source assigns a quality code.

The model is a lookup table of historical suspect rates, bucketed by a reading's magnitude and by
the magnitude of the area's other readings that day. This detects both spikes and blocked gauges
that report zero during rain. Training is a single aggregation, and the table has a fixed size.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    when,
    xxhash64,
)

from tailrace.functions.conditions import clamp
from tailrace.ingest.corrections import STATION_DAY_KEY

# Inclusive ranges of the source's quality codes for valid and suspect readings.
VALID_QUALITY_CODES = (0, 4)
SUSPECT_QUALITY_CODES = (5, 7)

# Levels are log-scale buckets: 0 when dry, then one level per increase of about 40 percent.
_MAX_LEVEL = 18
_LEVELS_PER_BAND = 3
# Extra classes for negative readings and for readings with no peers in their area that day.
_NEGATIVE_CLASS = _MAX_LEVEL + 1
_NO_PEERS_CLASS = _MAX_LEVEL // _LEVELS_PER_BAND + 1

# Each rate is smoothed toward its parent class's rate with this many pseudo-observations.
_PRIOR_EXAMPLES = 10


def score_readings(precipitation: DataFrame, cutoff: date) -> DataFrame:
    """Score each distinct reading from ``cutoff`` onward, training on earlier quality codes."""
    is_training = col("reference_time") < cutoff
    rates = _estimate_suspect_rates(_build_examples(precipitation.filter(is_training)))
    score = lit(rates.ravel())[col("own_class") * rates.shape[1] + col("area_class")]
    return _build_examples(precipitation.filter(~is_training)).select(
        *STATION_DAY_KEY, "precipitation_mm", "label", score.alias("score")
    )


def _build_examples(precipitation: DataFrame) -> DataFrame:
    """Deduplicate readings and add each one's label, class and the class of its area peers."""
    value = col("precipitation_mm")
    quality_code = col("quality_code")
    level = least(ceil(3 * log1p(greatest(value, lit(0.0)))), lit(_MAX_LEVEL))
    label = when(quality_code.between(*SUSPECT_QUALITY_CODES), 1).when(
        quality_code.between(*VALID_QUALITY_CODES), 0
    )
    # The area is only used for grouping, and a numeric type lets both steps use hash aggregation.
    readings_df = precipitation.filter(value.isNotNull()).withColumn(
        "area", xxhash64("el_area")
    )
    examples_df = readings_df.groupBy(*STATION_DAY_KEY, value).agg(
        F.max(label).alias("label"),
        F.min("area").alias("area"),
        count("*").alias("copies"),
    )
    area_days_df = readings_df.groupBy("area", "reference_time").agg(
        F.sum(level).alias("levels"), count("*").alias("readings")
    )
    peer_count = col("readings") - col("copies")
    mean_peer_level = (col("levels") - level * col("copies")) / peer_count
    peer_band = ceil(clamp(mean_peer_level, 0, _MAX_LEVEL) / _LEVELS_PER_BAND)
    # Force a sort-merge join: even with small files, there can be as many area-days as readings.
    return examples_df.join(
        area_days_df.hint("merge"), ["area", "reference_time"]
    ).withColumns(
        {
            "own_class": when(value < 0, _NEGATIVE_CLASS).otherwise(level),
            "area_class": when(peer_count > 0, peer_band).otherwise(_NO_PEERS_CLASS),
        }
    )


def _estimate_suspect_rates(examples_df: DataFrame) -> np.ndarray:
    """Return the smoothed suspect rates, indexed by ``own_class`` and ``area_class``."""
    suspect_counts, labelled_counts = np.zeros(
        (2, _NEGATIVE_CLASS + 1, _NO_PEERS_CLASS + 1)
    )
    counts_df = examples_df.groupBy("own_class", "area_class").agg(
        F.sum("label"), count("label")
    )
    for own_class, area_class, num_suspect, num_labelled in counts_df.collect():
        (
            suspect_counts[own_class, area_class],
            labelled_counts[own_class, area_class],
        ) = (num_suspect or 0, num_labelled)
    rate = 0.5
    for pooled_axes in ((0, 1), (1,), ()):
        smoothed_count = (
            labelled_counts.sum(pooled_axes, keepdims=True) + _PRIOR_EXAMPLES
        )
        rate = (
            suspect_counts.sum(pooled_axes, keepdims=True) + _PRIOR_EXAMPLES * rate
        ) / smoothed_count
    return rate
