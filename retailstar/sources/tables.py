"""Committed table versions in a shared folder.

A table is a folder of immutable version folders plus a commit log (JSON
records appended by Spark). Data is written first, into a folder no other
attempt uses; the version becomes visible only when its commit record is
appended. A job stopped halfway leaves an uncommitted folder that readers
ignore, so rerunning it yields the same table. Nothing is ever deleted.

Two read modes: ``read_latest`` (a snapshot table, each commit replaces the
content) and ``read_all`` (an append-only table, the union of every commit).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("mark", T.StringType()),
])


class TableStore:
    """Tables below ``root``; one instance is one writer (it caches the logs it has read)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._logs: dict[str, list[dict]] = {}

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def commits(self, name: str) -> list[dict]:
        """Committed versions of a table, oldest first (a small metadata read)."""
        if name not in self._logs:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(self._log(name)).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._logs[name] = sorted((r.asDict() for r in rows), key=lambda r: r["version"])
        return list(self._logs[name])

    def latest(self, name: str) -> dict | None:
        c = self.commits(name)
        return c[-1] if c else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read_latest(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        last = self.latest(name)
        if last is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(last["folder"])

    def read_all(self, name: str, schema: T.StructType) -> DataFrame:
        return self.read_versions(name, [c["version"] for c in self.commits(name)], schema)

    def read_versions(self, name: str, versions: list[int], schema: T.StructType) -> DataFrame:
        """The union of some commits of a table."""
        folders = [c["folder"] for c in self.commits(name) if c["version"] in versions]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def commit(self, name: str, df: DataFrame, mark: str | None = None) -> dict:
        """Write ``df`` as the next version of ``name`` and record it."""
        last = self.latest(name)
        version = (last["version"] if last else 0) + 1
        folder = f"{self.root}/{name}/v{version:08d}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        record = {"version": version, "folder": folder,
                  "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), "mark": mark}
        self.spark.createDataFrame([record], LOG_SCHEMA).coalesce(1).write.mode("append").json(self._log(name))
        self._logs.setdefault(name, []).append(record)
        return record


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage of an intermediate that several later steps read: they
    scan the written files instead of recomputing the plan, and a lost
    executor costs a file re-read, not a recomputation. Each call writes a new
    folder, so no earlier result is ever overwritten.
    """
    from retailstar.session import run_dir

    spark = df.sparkSession
    path = run_dir(spark, f"_stages/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
