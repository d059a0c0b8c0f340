"""User pandas functions over groups of readings (per trip by default).

``groupBy(keys).applyInPandas`` hands each group, sorted by the given order,
to the user's function as one pandas frame; the function returns any number
of rows of the declared schema.  A group must fit one task's memory, so the
default group is a trip (one device on one day), not a whole device.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def grouped_apply(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Runs ``fn`` once per group of ``keys`` on rows sorted by ``order``."""
    order = list(order)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(order, kind="mergesort").reset_index(drop=True))

    return df.groupBy(*keys).applyInPandas(run, schema)


TRIP_SUMMARY_SCHEMA = ("device_id string, trip_id int, readings long, started_at timestamp, "
                       "ended_at timestamp, minutes double, mean_temperature double, "
                       "max_rotation_speed double, pressure_drops long")


def trip_summary(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row per trip: span, size, mean temperature, peak rotation and pressure drops."""
    start, end = pdf["timestamp"].iloc[0], pdf["timestamp"].iloc[-1]
    drops = int((pdf["air_pressure"].diff() < 0).sum())
    return pd.DataFrame([{
        "device_id": pdf["device_id"].iloc[0], "trip_id": int(pdf["trip_id"].iloc[0]),
        "readings": len(pdf), "started_at": start, "ended_at": end,
        "minutes": (end - start).total_seconds() / 60.0,
        "mean_temperature": pdf["temperature"].mean(), "max_rotation_speed": pdf["rotation_speed"].max(),
        "pressure_drops": drops,
    }])
