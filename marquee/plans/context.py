"""What every job needs: the input tables, the output writer and the run parameters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marquee import config
from marquee.sources.tables import Tables
from marquee.sources.warehouse import Warehouse


@dataclass
class JobContext:
    spark: SparkSession
    tables: Tables
    out: Warehouse
    as_of: dt.date
    now: dt.datetime

    @property
    def now_col(self) -> Column:
        return F.lit(self.now).cast("timestamp_ntz")


def context(spark: SparkSession, root: str, as_of=None, now=None) -> JobContext:
    return JobContext(spark=spark, tables=Tables(spark, root), out=Warehouse(spark),
                      as_of=config.as_of(spark, as_of), now=config.now(spark, now))
