"""Overdue alerts: raised by the clock alone, whatever the order of rows and whenever the job stops.

All orders are made up for the tests.
"""

from __future__ import annotations

import os
import random
import shutil

from builders import D, TS, order, write_tables
from tradewise.streaming.alerts import stream_overdue_orders


def arrive(spark, tmp_dir: str, name: str, rows: list[dict]) -> None:
    """Add a file of order rows to the feed."""
    made = write_tables(spark, f"{tmp_dir}/made/{name}", order_headers=rows)
    os.makedirs(f"{tmp_dir}/feed/order_headers.parquet", exist_ok=True)
    shutil.copy(f"{made}/order_headers.parquet", f"{tmp_dir}/feed/order_headers.parquet/{name}.parquet")


def run(spark, tmp_dir: str, state: str = "state") -> dict:
    found = stream_overdue_orders(spark, f"{tmp_dir}/feed", f"{tmp_dir}/{state}", f"{tmp_dir}/{state}-progress",
                                  max_files_per_trigger=1)
    return {r.order_id: (r.overdue_from, r.resolved_at) for r in found.collect()}


def test_alerts_are_raised_as_time_passes(spark, tmp_dir):
    due = D(2024, 1, 10)
    arrive(spark, tmp_dir, "a", [order(1, required_date=due, received_at=TS(2024, 1, 2)),
                                 order(2, required_date=due, received_at=TS(2024, 1, 10, 23, 59))])
    assert run(spark, tmp_dir) == {}
    arrive(spark, tmp_dir, "b", [order(3, received_at=TS(2024, 1, 11))])
    assert run(spark, tmp_dir) == {1: (TS(2024, 1, 11), None), 2: (TS(2024, 1, 11), None)}
    arrive(spark, tmp_dir, "c", [order(1, required_date=due, shipped_date=due, received_at=TS(2024, 1, 12, 8)),
                                 order(4, required_date=due, received_at=TS(2024, 1, 15, 9))])
    # A late row shows that order 2 had been shipped in time.
    arrive(spark, tmp_dir, "d", [order(2, required_date=due, shipped_date=due, received_at=TS(2024, 1, 10, 23, 59, 30))])
    assert run(spark, tmp_dir) == {1: (TS(2024, 1, 11), TS(2024, 1, 12, 8)), 4: (TS(2024, 1, 15, 9), None)}


def test_a_moved_due_date_resolves_an_alert(spark, tmp_dir):
    arrive(spark, tmp_dir, "a", [order(1, required_date=D(2024, 1, 1), received_at=TS(2024, 1, 1)),
                                 order(1, required_date=D(2024, 1, 9), received_at=TS(2024, 1, 3)),
                                 order(1, required_date=None, received_at=TS(2024, 1, 20))])
    assert run(spark, tmp_dir) == {1: (TS(2024, 1, 2), TS(2024, 1, 3))}


def test_any_batches_and_a_replay_give_the_same_alerts(spark, tmp_dir):
    rnd = random.Random(3)
    rows = [order(o, required_date=D(2024, 1, rnd.randrange(1, 28)), received_at=TS(2024, 1, day),
                  shipped_date=D(2024, 1, day) if rnd.random() < 0.3 else None)
            for o in range(60) for day in rnd.sample(range(1, 29), 3)]
    arrive(spark, tmp_dir, "all", rows)
    whole = run(spark, tmp_dir, "whole")
    os.rename(f"{tmp_dir}/feed", f"{tmp_dir}/whole-feed")
    rnd.shuffle(rows)
    arrive(spark, tmp_dir, "a", rows[:70])
    arrive(spark, tmp_dir, "b", rows[60:120])
    run(spark, tmp_dir)
    # The process stops before its last batch is committed.
    for name in ("1", ".1.crc"):
        if os.path.exists(f"{tmp_dir}/state-progress/commits/{name}"):
            os.remove(f"{tmp_dir}/state-progress/commits/{name}")
    arrive(spark, tmp_dir, "c", rows[100:])
    assert run(spark, tmp_dir) == whole and whole
