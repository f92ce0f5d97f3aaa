"""Bounded-memory summaries: distinct counts and quantiles.

The distinct count uses Spark's built-in DataSketches HLL aggregate and the
quantiles its Greenwald-Khanna aggregate; both merge partial sketches
map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_config_k: int = 16) -> Column:
    """HyperLogLog estimate of the number of distinct non-null values.

    A DataSketches HLL sketch with ``2 ** lg_config_k`` buckets (relative
    standard error about ``1.04 / sqrt(2 ** lg_config_k)``, 0.4% at the
    default); partial sketches of a fixed size merge map-side.  The sketch
    skips empty strings, so every value is prefixed with one character
    first, which keeps distinct values distinct and counts ``''`` too.
    """
    c = F.col(col) if isinstance(col, str) else col
    keyed = F.concat(F.lit("#"), c.cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_config_k)).cast("double")


def approx_quantiles(col: Column | str, probabilities: Sequence[float],
                     accuracy: int = 10_000) -> Column:
    """Quantiles whose rank error is at most ``1 / accuracy`` of the rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, list(probabilities), accuracy)
