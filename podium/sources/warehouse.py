"""Warehouse storage: tables as Parquet folders under ``<root>/<layer>/<table>``.

Two kinds of table exist:

* **Replaced tables** (staging, dimensions, facts) are rebuilt in full.  Each
  build writes a new version folder, then appends one row naming that version
  to the table's commit log.  Readers take the newest committed version, so a
  build that fails while writing leaves the previous contents readable.  Old
  versions stay on disk for readers that are still scanning them.
  Rows that come with a count (``runs`` of equal, numbered rows) are stored
  once; reading the table gives every one of them.
* **Append-only tables** (raw results, row-count history, run log) only ever
  receive new files; an append is one Spark write job.

Everything is written with ``DataFrameWriter`` and read with
``DataFrameReader``; no table passes through the driver.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators.facts import COPIES
from podium.operators.numbering import repeat_runs

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("row_count", T.LongType(), True),
    ]
)


def new_version_id() -> str:
    """A name for a version's folder that is unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def all_rows(stored: DataFrame) -> DataFrame:
    """Every row of a table as stored; counted rows are numbered by their first column."""
    return repeat_runs(stored, stored.columns[0], COPIES) if COPIES in stored.columns else stored


@dataclass(frozen=True)
class Warehouse:
    """A folder holding the layers and tables of one warehouse."""

    spark: SparkSession
    root: str

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    # ---- replaced tables -------------------------------------------------
    def _commit_path(self, layer: str, name: str) -> str:
        return f"{self.table_path(layer, name)}/_commits"

    def current_version(self, layer: str, name: str) -> str | None:
        """The newest committed version of a replaced table, or None if it was never built."""
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commit_path(layer, name))
        except AnalysisException:
            return None
        newest = commits.agg(F.max(F.struct("committed_at", "version")).alias("v")).first()["v"]
        return None if newest is None else newest["version"]

    def replace(self, layer: str, name: str, df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Stores ``df`` as the new contents of a table and returns the stored table."""
        return all_rows(self.store(layer, name, df, row_count))

    def store(self, layer: str, name: str, df: DataFrame, row_count: int | None = None) -> DataFrame:
        """As ``replace``, but returns counted rows as they are stored.

        The data goes to a fresh version folder first; only after that write
        succeeds is the version committed.  A failure at any point before the
        commit leaves the previous version as the table's contents.  The build that
        is committed last is the one readers see, whichever began first.
        """
        version = new_version_id()
        df.write.mode("errorifexists").parquet(f"{self.table_path(layer, name)}/v={version}")
        commit = self.spark.createDataFrame(
            [(version, _utc_now(), row_count)], COMMIT_SCHEMA
        ).coalesce(1)
        commit.write.mode("append").parquet(self._commit_path(layer, name))
        return self.spark.read.parquet(f"{self.table_path(layer, name)}/v={version}")

    def read(self, layer: str, name: str) -> DataFrame:
        """Reads the current contents of a replaced table."""
        version = self.current_version(layer, name)
        if version is None:
            raise FileNotFoundError(f"table {layer}.{name} has not been built in {self.root}")
        return all_rows(self.spark.read.parquet(f"{self.table_path(layer, name)}/v={version}"))

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    # ---- append-only tables ----------------------------------------------
    def create_if_absent(self, layer: str, name: str, schema: T.StructType) -> None:
        """Creates an empty append-only table with the given schema if it has no data yet."""
        try:
            self.spark.read.schema(schema).parquet(self.table_path(layer, name)).schema
            return
        except AnalysisException:
            pass
        self.spark.createDataFrame([], schema).write.mode("append").parquet(self.table_path(layer, name))

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Appends rows to an append-only table in one write job."""
        df.write.mode("append").parquet(self.table_path(layer, name))

    def read_appended(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        """Reads an append-only table with its declared schema."""
        return self.spark.read.schema(schema).parquet(self.table_path(layer, name))


def _utc_now():
    import datetime as _dt

    return _dt.datetime.now(_dt.timezone.utc)
