"""Approximate nearest neighbours by cosine with multiprobe p-stable hashing.

Vectors are scaled to length one and projected on a few random normal directions; the cell that the
projections fall in is the bucket. A neighbour at a given distance has normally distributed
projections around the query's own, which gives the chance that it lies in any other bucket. Each
query visits buckets from the likeliest on until the chances add up to the wanted success, in
every table. All candidates are ranked by their exact cosine on the original vectors. A query that
finds too few that way, like an outlier's, visits all buckets.
"""

from __future__ import annotations

from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.texts import stage

SEED = 20
BLOCK_ROWS = 512
CELLS = np.arange(-6, 6)
SALTS = 16
NORMAL = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2 ** 0.5)))


def directions(size: int, tables: int, projections: int, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Normal (2-stable) directions and shifts for vectors of ``size`` components."""
    rng = np.random.default_rng([SEED, size])
    return rng.standard_normal((tables, projections, size)), rng.uniform(0, width, (tables, projections))


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """id and vector of the rows that take part: finite components, none null, not all zero."""
    values = F.col(vector).cast("array<double>")
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    return rows.where(F.col(key).isNotNull() & good).select(F.col(key).cast("long").alias("id"), values.alias("vector"))


def placed(rows: DataFrame, tables: int, projections: int, width: float, success: float | None, distance: float) -> DataFrame:
    """Each vector with its bucket in every table or, with ``success``, the buckets to visit for it."""
    base = len(CELLS) + 1

    def run(batches):
        for batch in batches:
            vectors, ids = batch.column(1), batch.column(0).to_numpy()
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for start in range(0, len(rows), 256):
                    some = rows[start:start + 256]
                    raw = np.stack([vectors[i].values.to_numpy() for i in some.tolist()])
                    unit = raw / np.abs(raw).max(1, keepdims=True)
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    lines, shifts = directions(int(size), tables, projections, width)
                    which, buckets = [], []
                    for table in range(tables):
                        at = unit @ lines[table].T + shifts[table]
                        if success is None:
                            cell = np.clip(np.floor(at / width).astype(np.int64), CELLS[0], CELLS[-1]) - CELLS[0]
                            code = cell @ base ** np.arange(projections)
                            which.append(np.arange(len(some)))
                        else:
                            edges = NORMAL((np.r_[-np.inf, CELLS[1:] * width, np.inf] - at[..., None]) / distance)
                            chance, code = np.ones((len(some), 1)), np.zeros(1, np.int64)
                            for p in range(projections):
                                chance = (chance[:, :, None] * np.diff(edges[:, p])[:, None, :]).reshape(len(some), -1)
                                code = (code[:, None] + np.arange(len(CELLS)) * base ** p).ravel()
                            order = np.argsort(-chance, axis=1)
                            sums = np.cumsum(np.take_along_axis(chance, order, 1), 1)
                            row, rank = np.nonzero(np.c_[np.zeros(len(some)), sums[:, :-1]] < success)
                            which.append(row)
                            code = code[order[row, rank]]
                        buckets.append((int(size) * tables + table) * base ** projections + code)
                    which = some[np.concatenate(which)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(buckets)), pa.array(ids[which]), vectors.take(pa.array(which))], ["bucket", "id", "vector"])

    return rows.mapInArrow(run, "bucket long, id long, vector array<double>")


def packed(rows: DataFrame, salt: Column, name: str) -> DataFrame:
    """The rows of each bucket in blocks of bounded size: bucket, ``name``_ids and ``name``_vectors."""

    def run(batches):
        for batch in batches:
            buckets = batch.column(0).to_numpy()
            edges = np.r_[0, np.flatnonzero(np.diff(buckets)) + 1, len(buckets)]
            starts = [s for a, b in zip(edges[:-1], edges[1:]) for s in range(a, b, BLOCK_ROWS)]
            blocks = [batch.slice(a, b - a) for a, b in zip(starts, [*starts[1:], len(buckets)])] if len(buckets) else []
            yield pa.RecordBatch.from_arrays([
                pa.array([b.column(0)[0].as_py() for b in blocks], pa.int64()), pa.array([b.column(1).to_numpy().tobytes() for b in blocks], pa.binary()),
                pa.array([b.column(2).flatten().to_numpy().tobytes() for b in blocks], pa.binary())], ["bucket", f"{name}_ids", f"{name}_vectors"])

    return (rows.withColumn("salt", salt).repartition("bucket", "salt").sortWithinPartitions("bucket", "salt").drop("salt")
            .mapInArrow(run, f"bucket long, {name}_ids binary, {name}_vectors binary"))


def nearest(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, wanted: np.ndarray, count: int) -> list[tuple[int, int, float]]:
    """The ``count`` nearest of a block for each query, by exact cosine, ties to the smaller id."""
    norms, own = np.sqrt((vectors * vectors).sum(1)), np.sqrt((wanted * wanted).sum(1))
    rough = (wanted / own[:, None]) @ (vectors / norms[:, None]).T
    rough[queries[:, None] == ids] = -np.inf
    least = np.partition(rough, -min(count, len(ids)), axis=1)[:, -min(count, len(ids))]
    row, column = np.nonzero((rough >= least[:, None] - 1e-9) & (rough > -np.inf))
    exact = (wanted[row] * vectors[column]).sum(1) / (own[row] * norms[column])
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return list(zip(queries[row[rank < count]].tolist(), ids[column[rank < count]].tolist(), exact[rank < count].tolist()))


def search(index: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 5, tables: int = 2,
           projections: int = 3, width: float = 1.3, success: float = 0.8, distance: float = 1.1) -> DataFrame:
    """The ``count`` nearest rows of ``index`` found for each row of ``queries``: query_id, rank, vec_id, score.

    ``success`` is the estimated chance that one table finds a neighbour ``distance`` away (of
    vectors of length one). A row is never its own neighbour. Vectors that are null, zero or hold
    null or non-finite components take no part, and vectors of other lengths aren't compared.
    Rows with equal ids count once for each id; other columns are ignored. Only a query with fewer
    than ``count`` candidates in the whole index gets fewer rows."""
    salt, wanted = F.pmod(F.xxhash64("id"), F.lit(SALTS)), usable(queries, key, vector)
    rows = stage(packed(placed(usable(index, key, vector), tables, projections, width, None, distance), salt, "row"), "index")
    visits = stage(packed(placed(wanted, tables, projections, width, success, distance), F.lit(0), "query"), "visits")

    def rank(batches):
        for batch in batches:
            found = []
            for row_ids, row_vectors, query_ids, query_vectors in zip(*(c.to_pylist() for c in batch.columns)):
                ids, wanted = np.frombuffer(row_ids, np.int64), np.frombuffer(query_ids, np.int64)
                found += nearest(ids, np.frombuffer(row_vectors).reshape(len(ids), -1), wanted, np.frombuffer(query_vectors).reshape(len(wanted), -1), count)
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                             ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def compare(visits: DataFrame) -> DataFrame:
        return (rows.join(visits, "bucket").select("row_ids", "row_vectors", "query_ids", "query_vectors")
                .mapInArrow(rank, "query_id long, vec_id long, score double"))

    def top(found: DataFrame) -> DataFrame:
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))

    found = stage(top(compare(visits)), "nearest")
    lacking = wanted.join(found.where(F.col("rank") == count).select(F.col("query_id").alias("id")), "id", "left_anti")
    # The buckets of the first table hold every vector once.
    cells = (len(CELLS) + 1) ** projections
    buckets = rows.select("bucket").distinct().where(F.expr(f"bucket div {cells} % {tables} = 0")).withColumn("size", F.expr(f"bucket div {cells * tables}"))
    blocks = packed(lacking.select(F.size("vector").cast("long").alias("bucket"), "id", "vector"), salt, "query").withColumnRenamed("bucket", "size")
    everywhere = stage(blocks.join(buckets, "size").select("bucket", "query_ids", "query_vectors"), "visits")
    return top(found.select("query_id", "vec_id", "score").union(compare(everywhere)))
