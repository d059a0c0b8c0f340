"""CSV sinks and scans of the landing zone.

Landed CSV keeps microsecond UTC timestamps and full-precision doubles, so a
batch written and read back with its schema gives exactly the input values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.sources.landing import INSPECTION_HINTS, SENSOR_HINTS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_OPTIONS = {"header": "true", "timestampFormat": TIMESTAMP_FORMAT, "timeZone": "UTC",
               "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
EMPTY = "\x00"  # how an empty string, written as "", is told from NULL on reading


def _schema(hints) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in hints.items())


SENSOR_SCHEMA = _schema(SENSOR_HINTS)
INSPECTION_SCHEMA = _schema(INSPECTION_HINTS)


def csv_append(df: DataFrame, folder: str) -> None:
    """Appends a batch as header CSV files (NULL as an empty field)."""
    df.write.mode("append").options(**CSV_OPTIONS).csv(folder)


def csv_scan(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Reads header CSV; every column a string unless a schema is given."""
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY)
    df = (reader.option("inferSchema", "false") if schema is None else
          reader.schema(schema).option("enforceSchema", "false")).csv(folder)
    return df.select(*[F.when(F.col(f"`{c}`") == EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) if kind == "string"
                       else F.col(f"`{c}`") for c, kind in df.dtypes])


def export_landing_csv(readings: DataFrame, inspections: DataFrame, sensor_dir: str,
                       inspection_dir: str) -> None:
    """Lands readings (sensor columns) and inspections as CSV, appending.

    Float measures are written as their exact double value, so reading the
    files back as doubles returns the input values unchanged.
    """
    sensor = readings.select(*[F.col(c).cast(t).alias(c) for c, t in SENSOR_HINTS.items()])
    insp = inspections.select(*[F.col(c).cast(t).alias(c) for c, t in INSPECTION_HINTS.items()])
    csv_append(sensor, sensor_dir)
    csv_append(insp, inspection_dir)


def read_back(spark: SparkSession, sensor_dir: str, inspection_dir: str) -> DataFrame:
    """Both landing folders read with their schemas, tagged by zone."""
    sensor = csv_scan(spark, sensor_dir, SENSOR_SCHEMA).withColumn("zone", F.lit("sensor"))
    insp = csv_scan(spark, inspection_dir, INSPECTION_SCHEMA).withColumn("zone", F.lit("inspection"))
    both = sensor.unionByName(insp, allowMissingColumns=True)
    return both.select("zone", *SENSOR_HINTS, "defect")
