"""Shared helpers: bounded text slices, caches of encoded pieces, staged tables, fixed-size filters."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.warehouse import output_root

SLICE_BYTES = 2 << 20
ASCII_SPACE = b" \t\n\r\x0b\x0c"
FILTER_BITS = 27


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared output folder and read it back.

    Later steps then read the stored rows, so a lost executor never makes them change
    between two uses."""
    spark = df.sparkSession
    target = f"{output_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``limit`` bytes, one row at least."""
    for batch in batches:
        rows = batch.num_rows
        step = rows if batch.nbytes <= limit else max(1, int(rows * limit / batch.nbytes))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def strings(batch: pa.RecordBatch, column: int | str) -> list[str]:
    """The text column as a list, null as empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]


class PieceCache:
    """Token ids (little-endian unsigned 32-bit) of text pieces, encoded once while they stay cached.

    ``encode`` takes a list of distinct pieces and returns their ids as bytes. The cache is
    emptied when it outgrows ``limit`` bytes, so memory stays bounded whatever the vocabulary."""

    def __init__(self, encode: Callable[[list], list[bytes]], limit: int = 80 << 20):
        self.encode, self.limit, self.size, self.known = encode, limit, 0, {}

    def load(self, documents: list[list]) -> dict:
        wanted = set().union(*documents)
        missing = [p for p in wanted if p not in self.known]
        if self.size > self.limit:
            self.known, self.size, missing = {}, 0, list(wanted)
        if missing:
            ids = self.encode(missing)
            self.known.update(zip(missing, ids))
            self.size += sum(map(len, missing)) + sum(map(len, ids)) + 190 * len(missing)
        return self.known

    def join(self, documents: list[list]) -> list[bytes]:
        """The ids of each document, given as its pieces in order."""
        found = [list(map(self.known.get, pieces)) for pieces in documents]
        missing = {p for pieces, ids in zip(documents, found) if None in ids for p, i in zip(pieces, ids) if i is None}
        known = self.load([missing])
        return [b"".join([known[p] if i is None else i for p, i in zip(pieces, ids)] if None in ids else ids)
                for pieces, ids in zip(documents, found)]


def cell_filter(hashes: DataFrame, bits: int = FILTER_BITS):
    """Broadcast a bitmap of ``2**bits`` cells with a cell set for every value of the one long column.

    Its size is fixed (16 MB by default) whatever the input. Asking it can only say "maybe" too
    often, never "no" for a value that is in it, so what it lets through must be checked."""
    spark, low = hashes.sparkSession, bits - 10

    def pack(batches):
        found = {}
        for batch in batches:
            cells = batch.column(0).to_numpy(zero_copy_only=False)
            for block in np.unique(cells >> low):
                flags = found.setdefault(int(block), np.zeros(1 << low, np.bool_))
                flags[cells[(cells >> low) == block] & ((1 << low) - 1)] = True
        if found:
            yield pa.RecordBatch.from_pydict({"block": pa.array(list(found), pa.int64()),
                                              "flags": [np.packbits(f).tobytes() for f in found.values()]})

    cells = hashes.toDF("hash").select(F.col("hash").bitwiseAND((1 << bits) - 1).alias("cell")).where("cell is not null").distinct()
    packed = (cells.repartition(F.shiftright("cell", low))
              .mapInArrow(pack, "block long, flags binary"))
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    for row in packed.toLocalIterator():
        bitmap[row["block"] << (low - 3):(row["block"] + 1) << (low - 3)] = np.frombuffer(row["flags"], np.uint8)
    return spark.sparkContext.broadcast(bitmap)


def maybe_in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's cell is set in a bitmap made by ``cell_filter``."""
    cell = hashes.astype(np.int64, copy=False) & (len(bitmap) * 8 - 1)
    return (bitmap[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1


def paired_blocks(rows: DataFrame, key: str, spread: Column, size: int) -> DataFrame:
    """Deal the rows of every ``key`` out so that any two of them meet, with bounded groups.

    A key with at most ``size`` rows stays one group. A larger one is cut into blocks by
    ``spread`` (a long that tells its rows apart) and every pair of blocks becomes a group, at
    most about twice ``size`` rows each. Adds the columns ``block_a`` and ``block_b``."""
    large = (rows.groupBy(key).agg(F.count("*").alias("key_rows")).where(F.col("key_rows") > size)
             .select(F.col(key).alias("large_key"), F.ceil(F.col("key_rows") / size).cast("int").alias("blocks")))
    own = F.pmod(spread, F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))))
    return (rows.join(large, F.col(key) == F.col("large_key"), "left")
            .withColumn("pair", F.explode(pairs))
            .withColumns({"block_a": F.col("pair.a"), "block_b": F.col("pair.b")})
            .drop("pair", "large_key", "blocks"))


def table(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """Only the named columns of a table in the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").select(*columns)
