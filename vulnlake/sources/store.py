"""Snapshot store: tables are written as a new version and published together.

Layout under a root folder::

    snapshots/<version>/<table>/...   Parquet files of every table of a version
    published/                        JSON log, one row per version and table

A table may be stored by bucket (a frame with a ``bucket`` column). A later
version then rewrites only some buckets and lists the files of the others again.

A version may stand for a fetch date: it then holds the catalogue after the fetches up
to that day. The current version is the last one published for the latest date, so
publishing an older day never replaces newer data.

A version becomes visible only when its log row is appended, after all its
tables are complete, so readers never see a half-written snapshot and no
path being read is ever overwritten. One writer per root is assumed.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "vulnlake.warehouse"
# Tables written partitioned, and by which column.
PARTITIONING = {"cve": "published_year"}
LOG_SCHEMA = "version string, table string, paths array<string>, published_at timestamp_ntz, fetch_date date"


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def batch_version(batch_id: int) -> str:
    """Version name of a streaming micro-batch (sorts in batch order)."""
    return f"b{int(batch_id):012d}"


def bucket_in(path: str) -> int | None:
    """The bucket whose files ``path`` holds, or None for a table stored whole."""
    found = re.search(r"/bucket=(-?\d+)$", path)
    return int(found.group(1)) if found else None


def buckets_under(spark: SparkSession, path: str) -> list[int]:
    """The buckets written below ``path``, from the names of their folders."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    found = [bucket_in(f"{path}/{e.getPath().getName()}") for e in entries]
    return sorted(b for b in found if b is not None)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> str:
        return os.path.join(self.root, "published")

    def table_path(self, version: str, name: str) -> str:
        return os.path.join(self.root, "snapshots", version, name)

    def write_table(self, version: str, name: str, df: DataFrame) -> list[str]:
        """Write one table of a version and return the folders that hold it."""
        if "bucket" in df.columns:
            return self._write_buckets(self.table_path(version, name), df)
        if name in PARTITIONING and PARTITIONING[name] == "published_year":
            df.withColumn("published_year", F.year("published_date")).write.mode("overwrite") \
                .partitionBy("published_year").parquet(self.table_path(version, name))
        else:
            df.write.mode("overwrite").parquet(self.table_path(version, name))
        return [self.table_path(version, name)]

    def _write_buckets(self, path: str, df: DataFrame) -> list[str]:
        df.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(path)
        return [f"{path}/bucket={b}" for b in buckets_under(self.spark, path)]

    def publish(self, tables: dict[str, DataFrame], version: str | None = None,
                based_on: str | None = None, kept: dict[str, list[str]] | None = None,
                fetch_date: dt.date | None = None) -> str:
        """Write every table of a new version, then publish it in one step.

        It stands for ``fetch_date``, else for the date of ``based_on``.

        Tables not given are carried over from ``based_on`` by reference; ``kept``
        names folders of earlier versions that still belong to a given table.
        """
        version = version or new_version()
        manifest = self.manifest(based_on) if based_on else {}
        fetch_date = fetch_date or (self.dates().get(based_on) if based_on else None)
        for name, df in tables.items():
            manifest[name] = self.write_table(version, name, df) + (kept or {}).get(name, [])
            if not manifest[name]:
                empty = f"{self.table_path(version, name)}-empty"
                df.drop("bucket").limit(0).write.mode("overwrite").parquet(empty)
                manifest[name] = [empty]
        rows = [(version, n, p, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), fetch_date)
                for n, p in manifest.items()]
        (self.spark.createDataFrame(rows, LOG_SCHEMA)
         .coalesce(1).write.mode("append").json(self._log()))
        return version

    def _published(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).json(self._log())

    def dates(self) -> dict[str, dt.date | None]:
        """Published versions with the fetch date each stands for, the current one last."""
        try:
            rows = (self._published().groupBy("version")
                    .agg(F.max("fetch_date").alias("fetch_date"), F.min("published_at").alias("at"))
                    .orderBy(F.asc_nulls_first("fetch_date"), "at", "version").collect())
        except AnalysisException:
            return {}
        return {r["version"]: r["fetch_date"] for r in rows}

    def versions(self) -> list[str]:
        """Published versions, the current one last; none before the first publish."""
        return list(self.dates())

    def current(self) -> str | None:
        v = self.versions()
        return v[-1] if v else None

    def as_fetched(self, day: dt.date) -> str | None:
        """The catalogue as published after the fetches up to ``day``; None if none is that old."""
        known = [v for v, fetched in self.dates().items() if fetched and fetched <= day]
        return known[-1] if known else None

    def has_version(self, version: str) -> bool:
        return version in self.versions()

    def manifest(self, version: str) -> dict[str, list[str]]:
        """The folders that hold each table of a version."""
        rows = self._published().filter(F.col("version") == version).collect()
        return {r["table"]: list(r["paths"]) for r in rows}

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.read_paths(self.manifest(version)[name])

    def read_paths(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).drop("published_year")


def warehouse_for(spark: SparkSession, root: str | None = None) -> Warehouse | None:
    """The warehouse given, else the one named by the ``vulnlake.warehouse`` setting, else None."""
    root = root or spark.conf.get(WAREHOUSE_CONF, None)
    return Warehouse(spark, root) if root else None
