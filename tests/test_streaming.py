"""Streaming jobs: batches of any order, stop and restart, replay of a batch.

The feeds are split into several files that arrive in reverse time order, so
late rows and corrections land in later batches than the rows they replace.
"""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from builders import arrow_schema, write_tables
from conftest import data_root, rows_match
from tradewise.plans import feeds, logistics, sales
from tradewise.streaming import jobs


def _split_feed(base: str, table: str, out: str, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` files, newest rows first."""
    data = pq.read_table(f"{base}/{table}.parquet").sort_by([("received_at", "descending")])
    os.makedirs(out, exist_ok=True)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{out}/part-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step).cast(arrow_schema(table)), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, f"{folder}/{os.path.basename(p)}")


def _same(a, b):
    ok, why = rows_match([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert ok, why


@pytest.fixture(scope="module")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


def test_order_state_survives_stop_and_replay(spark, sf_dir, tmp_dir):
    parts = _split_feed(sf_dir, "order_headers", f"{tmp_dir}/all", 6)
    live = f"{tmp_dir}/live/order_headers.parquet"
    state, ckpt = f"{tmp_dir}/state", f"{tmp_dir}/ckpt"
    _stage(parts[:3], live)
    jobs.stream_order_state(spark, f"{tmp_dir}/live", state, ckpt, max_files_per_trigger=1)
    # The process stops before batch 2 is committed: drop its commit record.
    for name in ("2", ".2.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    _stage(parts[3:], live)
    got = jobs.stream_order_state(spark, f"{tmp_dir}/live", state, ckpt, max_files_per_trigger=1)
    batches = sorted(os.path.basename(p) for p in glob.glob(f"{state}/order_headers/changes/*"))
    assert batches == [f"batch_id={i}" for i in range(6)]
    _same(got, feeds.merge_order_changes(spark, sf_dir, f"{tmp_dir}/merged"))
    status = jobs.stream_delivery_status(spark, f"{tmp_dir}/live", f"{tmp_dir}/s2",
                                         f"{tmp_dir}/c2", max_files_per_trigger=2)
    _same(status, logistics.logistics_delivery_status(spark, sf_dir))


def test_line_state_matches_batch_merge(spark, sf_dir, tmp_dir):
    parts = _split_feed(sf_dir, "order_details", f"{tmp_dir}/all", 5)
    _stage(parts, f"{tmp_dir}/live/order_details.parquet")
    got = jobs.stream_order_line_state(spark, f"{tmp_dir}/live", f"{tmp_dir}/state",
                                       f"{tmp_dir}/ckpt", max_files_per_trigger=2)
    _same(got, feeds.merge_order_line_changes(spark, sf_dir, f"{tmp_dir}/merged"))


def test_monthly_sales_stream_applies_corrections(spark, sf_dir, tmp_dir):
    lines = _split_feed(sf_dir, "order_details", f"{tmp_dir}/l", 4)
    heads = _split_feed(sf_dir, "order_headers", f"{tmp_dir}/h", 4)
    live = f"{tmp_dir}/live"
    state, ckpt = f"{tmp_dir}/state", f"{tmp_dir}/ckpt"
    _stage(lines[:2], f"{live}/order_details.parquet")
    _stage(heads[:1], f"{live}/order_headers.parquet")
    jobs.stream_sales_by_month(spark, live, state, ckpt, max_files_per_trigger=1)
    _stage(lines[2:], f"{live}/order_details.parquet")
    _stage(heads[1:], f"{live}/order_headers.parquet")
    got = jobs.stream_sales_by_month(spark, live, state, ckpt, max_files_per_trigger=1)
    want = sales.sales_by_month(spark, sf_dir).drop("quarter")
    _same(got, want)


def test_replaying_a_batch_is_idempotent(spark, tmp_dir):
    from builders import TS, line
    base = write_tables(spark, f"{tmp_dir}/in", order_details=[
        line(1, 1, 2.0, 1, received_at=TS(2024, 1, 1)),
        line(1, 1, 2.0, 5, received_at=TS(2024, 1, 2))])
    batch = spark.read.parquet(f"{base}/order_details.parquet")
    from tradewise.streaming.feeds import current_state, write_changes
    for _ in range(2):
        write_changes(batch, f"{tmp_dir}/state", "order_details", 0)
    rows = current_state(spark, f"{tmp_dir}/state", "order_details").collect()
    assert [(r.order_id, r.quantity) for r in rows] == [(1, 5)]


def test_compacted_state_matches_batch_merge(spark, sf_dir, tmp_dir):
    from tradewise.streaming.feeds import compact_state, current_state, run_feed
    parts = _split_feed(sf_dir, "order_headers", f"{tmp_dir}/all", 5)
    _stage(parts, f"{tmp_dir}/live/order_headers.parquet")
    state = f"{tmp_dir}/state"
    run_feed(spark, f"{tmp_dir}/live/order_headers.parquet", "order_headers", state,
             f"{tmp_dir}/ckpt", max_files_per_trigger=1, compact_every=2).awaitTermination()
    bases = sorted(os.path.basename(p) for p in glob.glob(f"{state}/order_headers/base/*"))
    assert bases == ["batch_id=1", "batch_id=3"]
    want = feeds.merge_order_changes(spark, sf_dir, f"{tmp_dir}/merged")
    _same(current_state(spark, state, "order_headers"), want)
    # A replay of batch 3 rewrites its base from base 1 and change sets 2 and 3.
    compact_state(spark, state, "order_headers", 3)
    _same(current_state(spark, state, "order_headers"), want)
    # The state as of batch 2 leaves batches 3 and 4 out.
    early = current_state(spark, state, "order_headers", as_of=2)
    assert early.count() < want.count()


def test_aggregates_read_bucketed_bases(spark, sf_dir, tmp_dir):
    from pyspark.sql import functions as F
    from tradewise.streaming.feeds import current_state
    lines = _split_feed(sf_dir, "order_details", f"{tmp_dir}/l", 5)
    heads = _split_feed(sf_dir, "order_headers", f"{tmp_dir}/h", 5)
    live = f"{tmp_dir}/live"
    _stage(lines, f"{live}/order_details.parquet")
    _stage(heads, f"{live}/order_headers.parquet")
    state = f"{tmp_dir}/state"
    got = jobs.stream_sales_by_month(spark, live, state, f"{tmp_dir}/ckpt",
                                     max_files_per_trigger=1, compact_every=2)
    assert glob.glob(f"{state}/order_details/base/batch_id=1/_bucket=*")
    _same(got, sales.sales_by_month(spark, sf_dir).drop("quarter"))
    status = jobs.stream_delivery_status(spark, live, f"{tmp_dir}/s2", f"{tmp_dir}/c2",
                                         max_files_per_trigger=1, compact_every=2)
    _same(status, logistics.logistics_delivery_status(spark, sf_dir))
    # Reading only some orders gives exactly their rows of the full state.
    full = current_state(spark, state, "order_details")
    some = full.select("order_id").distinct().where(F.col("order_id") % 7 == 3)
    _same(current_state(spark, state, "order_details", order_ids=some),
          full.join(some, "order_id", "left_semi"))


def test_aggregates_replay_an_uncommitted_batch(spark, sf_dir, tmp_dir):
    lines = _split_feed(sf_dir, "order_details", f"{tmp_dir}/l", 4)
    heads = _split_feed(sf_dir, "order_headers", f"{tmp_dir}/h", 4)
    live = f"{tmp_dir}/live"
    _stage(lines[:2], f"{live}/order_details.parquet")
    _stage(heads[:2], f"{live}/order_headers.parquet")
    runs = {"monthly": (jobs.stream_sales_by_month, f"{tmp_dir}/sm", f"{tmp_dir}/cm"),
            "status": (jobs.stream_delivery_status, f"{tmp_dir}/ss", f"{tmp_dir}/cs")}
    for job, state, ckpt in runs.values():
        job(spark, live, state, ckpt, max_files_per_trigger=1, compact_every=2)
        # The process stops after batch 1 wrote its tables but before its commit.
        for name in ("1", ".1.crc"):
            if os.path.exists(f"{ckpt}/commits/{name}"):
                os.remove(f"{ckpt}/commits/{name}")
    _stage(lines[2:], f"{live}/order_details.parquet")
    _stage(heads[2:], f"{live}/order_headers.parquet")
    job, state, ckpt = runs["monthly"]
    got = job(spark, live, state, ckpt, max_files_per_trigger=1, compact_every=2)
    _same(got, sales.sales_by_month(spark, sf_dir).drop("quarter"))
    job, state, ckpt = runs["status"]
    got = job(spark, live, state, ckpt, max_files_per_trigger=1, compact_every=2)
    _same(got, logistics.logistics_delivery_status(spark, sf_dir))


def test_a_batch_merges_its_lines_once(spark, tmp_dir, monkeypatch):
    from builders import line, order
    from pyspark.sql import functions as F
    from tradewise.streaming import feeds as stored, incremental
    base = write_tables(spark, f"{tmp_dir}/in", order_details=[line(1, 1, 2.0, 1)] * 2, order_headers=[order(1)])
    lines, heads = (spark.read.parquet(f"{base}/{t}.parquet").withColumn("_feed", F.lit(t))
                    for t in ("order_details", "order_headers"))
    batch = lines.unionByName(heads, allowMissingColumns=True).persist()
    deltas, kept = incremental.month_deltas(spark, batch, f"{tmp_dir}/state", 0)
    assert [tuple(r) for r in deltas.collect()] == [(2024, 1, 2.0, 1)]
    written = []
    monkeypatch.setattr(stored, "write_table", lambda df, path: written.append(df))
    incremental.store_changes(spark, batch, f"{tmp_dir}/state", 0, ("order_details",), None)
    # The change set is read from the lines that the deltas were computed from.
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().startswith("InMemoryRelation")
    assert written[0].count() == 1
    for df in (*kept, batch):
        df.unpersist()


def test_monthly_sales_with_missing_values_and_copies(spark, tmp_dir):
    from builders import TS, line, order
    live = f"{tmp_dir}/live"
    parts = [
        dict(order_details=[line(1, 1, 2.0, 1), line(1, 1, 2.0, 1), line(None, 1, 9.0, 1), line(2, None, 3.0, 1)],
             order_headers=[order(1), order(1), order(None)]),
        dict(order_details=[line(1, None, 4.0, None), line(3, 1, 5.0, 1)], order_headers=[order(2, order_date=None)]),
        dict(order_details=[line(1, 1, 7.0, 1, received_at=TS(2024, 1, 2)), line(2, 2, None, 1)], order_headers=[order(4)]),
        dict()]
    for i, part in enumerate(parts):
        rows = write_tables(spark, f"{tmp_dir}/{i}", **part)
        for table in ("order_details", "order_headers"):
            os.makedirs(f"{live}/{table}.parquet", exist_ok=True)
            os.link(f"{rows}/{table}.parquet", f"{live}/{table}.parquet/{i}.parquet")
        got = jobs.stream_sales_by_month(spark, live, f"{tmp_dir}/state", f"{tmp_dir}/ckpt", compact_every=2)
        _same(got, sales.sales_by_month(spark, live).drop("quarter"))
    assert [tuple(r) for r in got.collect()] == [(2024, 1, 7.0), (None, None, 3.0)]


def test_a_file_with_an_old_date_is_read_after_a_restart(spark, tmp_dir):
    # Files copied with their dates kept can be months older than those already read.
    from builders import TS, line, order
    base, feeds_dir = f"{tmp_dir}/base", f"{tmp_dir}/feeds"
    day = 24 * 3600

    def arrive(name, age_days, order_id):
        rows = write_tables(spark, f"{tmp_dir}/{name}",
                            order_details=[line(order_id, 1, 10.0, 1, received_at=TS(2024, 1, 1))],
                            order_headers=[order(order_id, freight=1.0)])
        for table in ("order_details", "order_headers"):
            os.makedirs(f"{feeds_dir}/{table}.parquet", exist_ok=True)
            target = f"{feeds_dir}/{table}.parquet/{name}.parquet"
            os.link(f"{rows}/{table}.parquet", target)
            then = os.path.getmtime(target) - age_days * day
            os.utime(target, (then, then))

    queries = {"orders": jobs.stream_order_state, "lines": jobs.stream_order_line_state,
               "status": jobs.stream_delivery_status, "months": jobs.stream_sales_by_month}

    def run():
        return {name: [tuple(r) for r in query(spark, feeds_dir, f"{base}/{name}/state",
                                               f"{base}/{name}/checkpoint").collect()]
                for name, query in queries.items()}

    arrive("first", 0, 1)
    run()
    arrive("old", 60, 2)
    arrive("new", 0, 3)
    got = run()
    assert {r[0] for r in got["orders"]} == {r[0] for r in got["lines"]} == {1, 2, 3}
    assert got["status"][0][0] == 3
    assert sum(r[-1] for r in got["months"]) == 30.0
