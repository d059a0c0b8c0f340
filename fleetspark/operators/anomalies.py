"""Threshold anomaly rules of the two pipeline profiles.

``lenient`` ORs three engineering rules and tests pressure as landed, so a
sign-flipped pressure satisfies ``< 840``.  ``strict`` first requires a valid
(positive) pressure and then ANDs five conditions.  Float measures are
widened to double before comparing with decimal thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.quality import passes


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def lenient_rule() -> Column:
    """(delay>155 AND rotation>800) OR temperature>101 OR (density>4.6 AND pressure<840)."""
    return (((_d("delay") > 155) & (_d("rotation_speed") > 800))
            | (_d("temperature") > 101)
            | ((_d("density") > 4.6) & (_d("air_pressure") < 840)))


def strict_rule() -> Column:
    """delay>155 AND rotation>800 AND temperature>86 AND density<4.1 AND pressure<840."""
    return ((_d("delay") > 155) & (_d("rotation_speed") > 800) & (_d("temperature") > 86)
            & (_d("density") < 4.1) & (_d("air_pressure") < 840))


def valid_pressure() -> Column:
    return _d("air_pressure") > 0


def is_lenient_anomaly() -> Column:
    return passes(lenient_rule())


def is_strict_anomaly() -> Column:
    return passes(valid_pressure()) & passes(strict_rule())


def anomaly_any(readings: DataFrame) -> DataFrame:
    """Readings meeting any lenient rule (a pure filter; pushed into the scan)."""
    return readings.where(lenient_rule())


def anomaly_all(readings: DataFrame) -> DataFrame:
    """Readings with valid pressure meeting all strict conditions."""
    return readings.where(valid_pressure()).where(strict_rule())


def correct_pressure(df: DataFrame, col: str = "air_pressure") -> DataFrame:
    """Sign-flipped pressure made positive; NULL stays NULL."""
    return df.withColumn(col, F.abs(F.col(col).cast("double")))
