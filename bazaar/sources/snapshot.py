"""Versioned snapshots: several tables published together or not at all.

Each attempt to publish a version writes its tables to a folder of its own, one
Parquet directory per table.  A small marker that names this folder comes
last, under ``_published/<version>``; the latest marker of a version counts.
Readers thus see all tables of one attempt or none, also while the version is
published again, and a job that dies half way leaves nothing visible.  This
assumes one writer per snapshot root.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKERS = "_published"


MARKER_SCHEMA = "version string, tables array<string>, folder string, published_at string"


def publish(tables: dict[str, DataFrame], root: str, version: str,
            partition_by: dict[str, list[str]] | None = None) -> str:
    """Write every table of ``tables``, then the marker; returns their folder."""
    root = root.rstrip("/")
    folder = f"{version}/{uuid.uuid4().hex[:12]}"
    partition_by = partition_by or {}
    for name, df in tables.items():
        writer = df.write
        if name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{root}/{folder}/{name}")
    spark = next(iter(tables.values())).sparkSession
    marker = spark.createDataFrame(
        [(version, sorted(tables), folder, dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds"))],
        MARKER_SCHEMA)
    marker.coalesce(1).write.mode("append").json(f"{root}/{MARKERS}/{version}")
    return f"{root}/{folder}"


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest marker of each version: version, tables, folder, published_at."""
    markers = spark.read.schema(MARKER_SCHEMA).json(f"{root.rstrip('/')}/{MARKERS}/*")
    latest = markers.groupBy("version").agg(F.max_by(F.struct("tables", "folder", "published_at"), "published_at").alias("m"))
    return latest.select("version", "m.*")


def published_tables(spark: SparkSession, root: str, version: str) -> dict[str, DataFrame]:
    """All tables of a published version by name; none when it isn't published."""
    try:
        found = published_versions(spark, root).filter(F.col("version") == version).first()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        found = None
    if found is None:
        return {}
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{found.folder}/{name}") for name in found.tables}


def read_published(spark: SparkSession, root: str, version: str, name: str) -> DataFrame:
    """One table of a published version; fails when the version has no marker."""
    tables = published_tables(spark, root, version)
    if name not in tables:
        raise FileNotFoundError(f"{name} of snapshot {version} is not published")
    return tables[name]


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
