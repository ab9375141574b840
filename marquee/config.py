"""Run parameters shared by the jobs.

Every job takes ``as_of`` (the business date that replaces "today") and
``now`` (the wall-clock timestamp written into ``updated_at`` and friends) as
explicit arguments, so that reruns are reproducible.  When a caller gives
none, the values come from the Spark session configuration keys below, and
failing that from the defaults, which are the snapshot date of the shipped
warehouse tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

AS_OF_KEY = "spark.marquee.as_of"
NOW_KEY = "spark.marquee.now"
WAREHOUSE_KEY = "spark.marquee.warehouse.dir"

# Snapshot date and clock of the shipped tables.
DEFAULT_AS_OF = "2026-02-01"
DEFAULT_NOW = "2026-02-01 12:00:00"

# Serving-table retention and publishing defaults.
RETENTION_DAYS = 7
PUBLISH_BATCH_SIZE = 500

# Column limits of the listing store.
MAX_NAME_LENGTH = 500

# Allowed values of the listing store's enumerated columns.
AGE_RESTRICTIONS = ("all_ages", "18+", "21+", "25+")
STATUSES = ("pending", "published", "rejected", "quarantined")
EDIT_TYPES = ("create", "update", "delete", "override")


def as_of(spark: SparkSession | None = None, value: str | _dt.date | None = None) -> _dt.date:
    """The business date: ``value`` if given, else the session setting, else the default."""
    if value is None and spark is not None:
        value = spark.conf.get(AS_OF_KEY, None)
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def now(spark: SparkSession | None = None, value: str | _dt.datetime | None = None) -> _dt.datetime:
    """The job clock: ``value`` if given, else the session setting, else the default."""
    if value is None and spark is not None:
        value = spark.conf.get(NOW_KEY, None)
    if value is None:
        value = DEFAULT_NOW
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))
