"""Writing job outputs.

Parquet tables cannot be updated in place, and a plan must never overwrite a
path it is still reading.  Every write therefore goes to a fresh, versioned
folder under the output root; the table name is then repointed to the new version
only after the write has committed: a temporary view for this session, and an empty
file ``<table>/_current/<number>-<table>@<version>`` for all later ones, of which the
last by name counts.  A retried job writes another version and repoints again, so
retries converge.  As a name can point to a folder that was written under another
one, two tables are swapped without copying them.

Append-only logs (audit log, purge log, rejects) are written with
``mode("append")`` under their own folder.

The output root is ``spark.marquee.warehouse.dir`` when set, else a folder inside
the shared ``spark.checkpoint.dir``.  Reading back what was written also cuts
the lineage of long chains of state changes.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.config import WAREHOUSE_KEY
from marquee.session import ensure_checkpoint_dir
from marquee.sources import storage


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/marquee-warehouse"
    return root.rstrip("/")


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the version that table ``name`` of the warehouse ``root`` points to, from any session."""
    pointers = storage.names(spark, f"{root}/{name}/_current")
    return f"{root}/{pointers[-1].split('-', 1)[1].replace('@', '/')}" if pointers else None


class Warehouse:
    """Versioned table writer rooted at ``root`` (default: ``output_root(spark)``)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")

    def _version(self) -> str:
        return f"v{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and repoint the name to it."""
        version = f"{name}@{self._version()}"
        target = f"{self.root}/{version.replace('@', '/')}"
        if partition_by:
            # Gather each partition value's rows into few tasks so a partition folder gets few
            # files; adaptive execution coalesces small groups and splits a skewed (hot) value.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self._point(name, version)

    def _point(self, name: str, version: str) -> DataFrame:
        """Let a table's name mean ``version`` (``<table>@<folder>``) from now on."""
        pointers = storage.names(self.spark, f"{self.path(name)}/_current")
        number = int(pointers[-1].split("-", 1)[0]) + 1 if pointers else 0
        storage.touch(self.spark, f"{self.path(name)}/_current/{number:012d}-{version}")
        result = self.spark.read.parquet(f"{self.root}/{version.replace('@', '/')}")
        result.createOrReplaceTempView(name)
        return result

    def read(self, name: str) -> DataFrame | None:
        """The latest version of a table that any session wrote here, or None."""
        found = current_version(self.spark, self.root, name)
        return self.spark.read.parquet(found) if found else None

    def swap(self, name: str, other: str) -> DataFrame:
        """Let ``name`` mean what ``other`` means and, if it had a version here, the other way round."""
        versions = [current_version(self.spark, self.root, n) for n in (name, other)]
        if versions[0]:
            self._point(other, "@".join(versions[0].rsplit("/", 2)[1:]))
        return self._point(name, "@".join(versions[1].rsplit("/", 2)[1:]))

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append ``df`` to the log table ``name``; returns the whole log."""
        target = f"{self.path(name)}/log"
        df.write.mode("append").parquet(target)
        result = self.spark.read.parquet(target)
        result.createOrReplaceTempView(name)
        return result

    def append_new(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Append the rows whose ``key`` the log table ``name`` doesn't hold yet, so a rerun adds nothing."""
        held = self.read_log(name)
        return self.append(df if held is None else df.join(held.select(key), key, "left_anti").select(*df.columns), name)

    def read_log(self, name: str) -> DataFrame | None:
        """The whole log table ``name``, or None when nothing was appended yet."""
        target = f"{self.path(name)}/log"
        try:
            return self.spark.read.parquet(target)
        except Exception as exc:  # the folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
