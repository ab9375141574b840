"""Streaming ingest equals the batch ingest: split into many micro-batches, stopped and
restarted from its checkpoint, and with a micro-batch replayed after a failure."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.config import WAREHOUSE_KEY
from marquee.plans import streams
from marquee.plans import ingest as J
from marquee.plans.context import context
from marquee.streaming import ingest as S
from marquee.streaming.epochs import EpochState, EpochWriter

COLUMNS = ["event_id", "uid", "venue_id", "event_date", "event_name", "start_time", "end_time", "price_min",
           "price_max", "is_free", "status", "source_id"]


def land(spark, root, folder, parts):
    """Write the scraper runs into ``parts`` files of consecutive ids, oldest first."""
    runs = spark.read.parquet(os.path.join(root, "scrape_runs.parquet"))
    ids = sorted(r["id"] for r in runs.select("id").collect())
    step = -(-len(ids) // parts)
    for i in range(parts):
        chunk = ids[i * step:(i + 1) * step]
        if chunk:
            (runs.where(F.col("id").between(chunk[0], chunk[-1])).coalesce(1)
             .write.mode("overwrite").parquet(os.path.join(folder, f"part={i:03d}")))
            os.utime(os.path.join(folder, f"part={i:03d}"))
    return ids


def rows(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.select(*COLUMNS).collect())


@pytest.fixture(scope="module")
def batch(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return root, rows(J.scrape_ingest(context(spark, root)).listings)


def stream_once(spark, root, source, state_root, checkpoint, max_files=1):
    ctx = context(spark, root)
    files = [os.path.join(source, d) for d in sorted(os.listdir(source)) if d.startswith("part=")]
    landing = os.path.join(source, "all")
    os.makedirs(landing, exist_ok=True)
    for f in files:
        for name in os.listdir(f):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(landing, name)):
                os.link(os.path.join(f, name), os.path.join(landing, name))
    return S.stream_scrapes(spark, ctx.tables, landing, state_root, checkpoint, ctx.now, max_files)


def test_many_micro_batches_equal_batch(spark, batch):
    root, want = batch
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    land(spark, root, os.path.join(scratch, "src"), 4)
    state = stream_once(spark, root, os.path.join(scratch, "src"), os.path.join(scratch, "state"),
                        os.path.join(scratch, "ck"))
    assert EpochState(spark, os.path.join(scratch, "state")).latest() == 3
    assert rows(state["listings"]) == want


def test_restart_from_checkpoint_equals_batch(spark, batch):
    root, want = batch
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(scratch, "src")
    land(spark, root, src, 3)
    # First run sees only the first two files, then stops; the restart sees the third.
    ctx = context(spark, root)
    first = os.path.join(scratch, "first")
    os.makedirs(first)
    for part in ("part=000", "part=001"):
        for name in os.listdir(os.path.join(src, part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, part, name), os.path.join(first, name))
    state_root, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    S.stream_scrapes(spark, ctx.tables, first, state_root, ck, ctx.now, 1)
    for name in os.listdir(os.path.join(src, "part=002")):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, "part=002", name), os.path.join(first, name))
    state = S.stream_scrapes(spark, ctx.tables, first, state_root, ck, ctx.now, 1)
    assert rows(state["listings"]) == want


def test_replayed_epoch_gives_the_same_state(spark, batch):
    """Running an epoch's step twice (as after a failure) leaves the same committed state."""
    root, _ = batch
    ctx = context(spark, root)
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    state = EpochState(spark, scratch)
    initial = {"listings": ctx.tables.listings, "listing_genres": ctx.tables.listing_genres,
               "listing_artists": ctx.tables.listing_artists}
    step = S.scrape_step(ctx.tables, ctx.now_col)
    runs = ctx.tables.scrape_runs
    results = []
    for _ in range(2):
        writer = EpochWriter(spark, scratch, 0)
        step(runs, initial, writer)
        state.commit(writer)
        results.append(rows(state.read(0, ["listings"])["listings"]))
    assert results[0] == results[1]


def test_registered_job_goes_on_where_it_stopped(spark, tmp_path):
    """Called again, the job merges only new files; a fresh output folder gives the same store."""
    shipped, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "in")
    for name in ("listings", "listing_genres", "listing_artists", "venues", "genres", "artists"):
        spark.read.parquet(os.path.join(shipped, f"{name}.parquet")).write.parquet(f"{root}/{name}.parquet")
    runs = spark.read.parquet(os.path.join(shipped, "scrape_runs.parquet"))
    middle = sorted(r["id"] for r in runs.select("id").collect())[runs.count() // 2]
    before = spark.conf.get(WAREHOUSE_KEY)
    try:
        spark.conf.set(WAREHOUSE_KEY, str(tmp_path / "out"))
        for part in (runs.where(F.col("id") < middle), runs.where(F.col("id") >= middle)):
            part.coalesce(1).write.mode("append").parquet(f"{root}/scrape_runs.parquet")
            streamed = rows(streams.stream_ingest_scrapes(spark, root))
        folders = S.stream_folders(spark, "ingest-scrapes", root)
        assert EpochState(spark, folders[0]).latest() == 1
        assert streamed == rows(J.scrape_ingest(context(spark, root)).listings)
        assert rows(streams.stream_ingest_scrapes(spark, root)) == streamed and EpochState(spark, folders[0]).latest() == 1
    finally:
        spark.conf.set(WAREHOUSE_KEY, before)
