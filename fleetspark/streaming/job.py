"""One scheduled run of the whole telemetry job.

Drains both landing folders into bronze (stream stages first), streams new
sensor bronze rows through the profile's anomaly rule into ``anomaly_detected``,
then brings silver and gold up to date: the first run computes them whole,
later runs recompute only the device buckets that received rows.  Which
files gold contains is recorded after gold is written, so a run that fails
at any point is made up for by the next.  A run that finds no new file
leaves every table as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import medallion
from fleetspark.sources import landing
from fleetspark.sources.store import Store
from fleetspark.streaming import anomalies, refresh
from fleetspark.streaming.ingest import LandingIngest

REFRESHED = "refreshed_files"


@dataclass
class FleetJob:
    spark: SparkSession
    zone_root: str
    store: Store
    profile: str = "lenient"

    def __post_init__(self):
        self.sensor = LandingIngest(self.spark, f"{self.zone_root}/landing/raw/sensor", self.store,
                                    "sensor", self.zone_root)
        self.inspection = LandingIngest(self.spark, f"{self.zone_root}/landing/raw/inspection",
                                        self.store, "inspection", self.zone_root)

    def readings(self) -> DataFrame:
        return self.sensor.bronze().select(*landing.SENSOR_HINTS)

    def inspections(self) -> DataFrame:
        return self.inspection.bronze().select(*landing.INSPECTION_HINTS)

    def run(self) -> dict:
        """One run; returns what was ingested.  Tables change only if rows arrived."""
        ingested = {"sensor": self.sensor.run_once(), "inspection": self.inspection.run_once()}
        jobs = (self.sensor, self.inspection)
        pending = self._pending().checkpoint(eager=True)
        if self.store.exists(self.sensor.bronze_name):
            schema = self.sensor.bronze().schema
            stream = self.spark.readStream.schema(schema).parquet(self.store.path(self.sensor.bronze_name))
            anomalies.run_anomaly_stream(stream, self.store, profile=self.profile)
        if not self.store.exists(refresh.GOLD):
            refresh.refresh_views(self.store, self.readings(), self.inspections(), self.profile)
        elif pending.isEmpty():
            return ingested
        else:
            fresh = [job.bronze().join(pending.where(F.col("kind") == job.kind), "source_file", "left_semi")
                     .select(*hints) for job, hints in zip(jobs, (landing.SENSOR_HINTS, landing.INSPECTION_HINTS), strict=True)]
            refresh.refresh_changed_devices(self.store, self.readings(), self.inspections(), *fresh, self.profile)
        pending.write.mode("append").parquet(self.store.path(REFRESHED))
        return ingested

    def _pending(self) -> DataFrame:
        """Files whose rows are in bronze but not yet in gold."""
        files = [job.bronze().select("source_file", F.lit(job.kind).alias("kind")).distinct()
                 for job in (self.sensor, self.inspection)]
        files = files[0].union(files[1])
        if self.store.exists(REFRESHED):
            files = files.join(self.store.table(REFRESHED), ["source_file", "kind"], "left_anti")
        return files

    def factory_defect_rate(self) -> DataFrame:
        gold = self.store.table(refresh.GOLD).drop("_bucket")
        rates = medallion.factory_defect_rate(medallion.device_defect_rate(gold))
        return rates.where(F.col("factory_id").isNotNull())
