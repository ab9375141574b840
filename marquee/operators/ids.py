"""Dense, order-preserving id assignment without a single-task global sort.

Auto-increment semantics: new rows get ``base + 1, base + 2, ...`` in a given total order; existing
ids never change.  Rows are range-partitioned and sorted by that order, and each keeps its partition
and its place there.  These are checkpointed, so a recomputed task can't move a row.  The rows before
a partition are then counted from one number per partition.  The method is the same at every size
and for keys of any type, and a hot prefix is split like any other range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition above this many bits of the place.
PLACE_BITS = 33


def _placed(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """``df`` in ranges of ``order_by``, with the range (``_part``) and the place in it (``_place``) of each row."""
    ensure_checkpoint_dir(df.sparkSession)
    placed = (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    return placed.withColumns({"_part": F.shiftright("_at", PLACE_BITS),
                               "_place": F.col("_at").bitwiseAND((1 << PLACE_BITS) - 1)}).drop("_at")


def _parts_before() -> Window:
    """All ranges before each one, over a table with one row per range."""
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def assign_ids(df: DataFrame, order_by: list[Column], base: int, id_col: str = "event_id") -> DataFrame:
    """Add ``id_col`` = base + (rank of the row in ``order_by``), starting at base + 1."""
    placed = _placed(df, order_by)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(_parts_before()), F.lit(0)).alias("_offset")))
    return (placed.join(offsets, "_part")
            .withColumn(id_col, (F.lit(base) + F.col("_offset") + F.col("_place") + 1).cast("bigint"))
            .drop("_part", "_place", "_offset"))


def running_max(df: DataFrame, order_by: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``, the largest ``value`` of the row and all before it in ``order_by``."""
    placed = _placed(df, order_by)
    earlier = (placed.groupBy("_part").agg(F.max(value).alias("_m"))
               .select("_part", F.max("_m").over(_parts_before()).alias("_before")))
    upto = Window.partitionBy("_part").orderBy("_place")
    return (placed.join(earlier, "_part").withColumn(name, F.greatest(F.max(value).over(upto), F.col("_before")))
            .drop("_part", "_place", "_before"))


def max_id(df: DataFrame, col: str) -> int:
    """Current maximum of an id column (0 for an empty table): a one-value summary."""
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0
