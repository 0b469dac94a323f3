"""Stores that grow by whole loads, and late deliveries that correct loaded readings."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from gaugeflow.sources.loads import finish_load, finished_loads, read_loads, write_load
from gaugeflow.sources.warehouse import with_lineage
from gaugeflow.streaming import continuous_load
from gaugeflow.streaming.continuous_load import merge_batches, start_continuous_load, streamed_facts
from tests.builders import facts, raw_rows, stations


def files_below(folder: str) -> dict[str, float]:
    found = [os.path.join(path, name) for path, _, names in os.walk(folder) for name in names]
    return {path: os.stat(path).st_mtime_ns for path in found}


def land(spark, landing: str, *rows: tuple[int, str, str | None]) -> None:
    """One landed file with made-up readings of (hour, run, value)."""
    raw = raw_rows(spark, [("a", f"2024-01-01T{hour:02}:00:00Z", value, "WATHTE", "meting", "NAP", "00", "ok", run, hour)
                           for hour, run, value in rows])
    raw.coalesce(1).write.mode("append").parquet(landing)


def values(facts_: list, *more: str) -> list[tuple]:
    return sorted((int(f"{r.measured_at:%H}"), None if r.value_cm is None else int(r.value_cm), *(r[c] for c in more)) for r in facts_)


def test_rows_of_unfinished_loads_do_not_count(spark, scratch):
    store, rows = os.path.join(scratch, "store"), spark.range(3)
    assert read_loads(spark, store, "numbers", "id bigint").count() == 0 and finished_loads(spark, store) == []
    write_load(rows, store, "numbers", "first")
    assert read_loads(spark, store, "numbers", "id bigint").count() == 0
    finish_load(spark, store, "first")
    write_load(rows, store, "numbers", "second")
    assert read_loads(spark, store, "numbers", "id bigint").count() == 3
    finish_load(spark, store, "second")
    write_load(rows.limit(1), store, "numbers", "both")
    finish_load(spark, store, "both", replaces=("first", "second"))
    assert [r["load"] for r in read_loads(spark, store, "numbers", "id bigint").collect()] == ["both"]


@pytest.mark.parametrize("stop_at", ["accepted", "rejects", "finish"])
def test_a_stop_while_a_correction_is_stored_loses_nothing(spark, scratch, monkeypatch, stop_at):
    landing, store, checkpoint = (os.path.join(scratch, name) for name in ("landing", "store", "checkpoint"))
    dim = stations(spark, [(1, "a", "A", "Maas", 10)])
    run = lambda: start_continuous_load(spark, landing, dim, store, checkpoint).awaitTermination()
    land(spark, landing, (1, "run2", "5"), (2, "run2", "6"))
    run()
    before = files_below(os.path.join(store, "accepted"))
    land(spark, landing, (1, "run1", "7"), (3, "run1", "8"))  # landed late: an earlier row for the first hour

    def stopped(*args, **kwargs):
        raise OSError("stopped on purpose")

    def stopped_at_table(df, folder, table, load):
        if table == stop_at:
            df.limit(1).write.mode("overwrite").parquet(os.path.join(folder, table, f"load={load}"))
            stopped()
        write_load(df, folder, table, load)

    with monkeypatch.context() as patch:
        if stop_at == "finish":
            patch.setattr(continuous_load, "finish_load", stopped)
        else:
            patch.setattr(continuous_load, "write_load", stopped_at_table)
        with pytest.raises(StreamingQueryException):
            run()
    assert values(streamed_facts(spark, store).collect()) == [(1, 5), (2, 6)]
    run()
    assert values(streamed_facts(spark, store).collect()) == [(1, 7), (2, 6), (3, 8)]
    assert before.items() <= files_below(os.path.join(store, "accepted")).items()  # nothing was rewritten
    merge_batches(spark, store)
    assert len(finished_loads(spark, store)) == 1
    assert values(streamed_facts(spark, store, facts(spark, [(1, "2024-01-01 02:00", 0)])).collect()) == [(1, 7), (3, 8)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merging_batches_moves_and_orders_their_rows_once(spark, scratch):
    store = os.path.join(scratch, "store")
    for load in ("batch-1", "batch-2"):
        write_load(with_lineage(facts(spark, [(1, "2024-01-01 01:00", 5)])), store, "accepted", load)
        finish_load(spark, store, load)
    plan = plan_of(streamed_facts(spark, store))
    assert plan.count("Exchange") == plan.count("Sort [") == 1
