"""Scheduled runs over a small made-up feed: restarts, reruns and full refreshes."""

import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import make_feeds, ts
from tidemark.context import schedule
from tidemark.plans.gold import fct_daily_sales
from tidemark.plans.pipeline import RetailRun
from tidemark.plans.schedule import (
    BRONZE_ONLY, CUSTOMERS_ONLY, FACT_ONLY, FULL_WITHOUT_CHECKS, ScheduledPipeline, replay_stops, visible_full_build,
)
from tidemark.sources.feeds import Feeds
from tidemark.sources.tables import TableStore

# Made-up feed: late rows, a replay, a correction and one far-future order.
CUSTOMERS = [("7", "ann", "lee", "a@b.co", "US", "2023-01-01", "2023-01-01 00:00:00", "c", ts("2023-01-01 00:00:00"))]
PRODUCTS = [("1", "Lamp", "Light", "10.00", "2023-01-01 00:00:00", "p", ts("2023-01-01 00:00:00"))]


def order(oid, when, landed, qty=1, channel="web"):
    payload = f'{{"channel": "{channel}", "items": [{{"product_id": 1, "qty": {qty}}}]}}'
    return (oid, "7", when, payload, None, "o", ts(landed))


ORDERS = [
    order("1", "2023-01-10 00:00:00", "2023-01-10 01:00:00"),
    order("2", "2023-01-20 00:00:00", "2023-01-20 01:00:00"),
    order("2", "2023-01-20 00:00:00", "2023-02-02 01:00:00"),
    order("3", "2023-01-05 00:00:00", "2023-02-10 00:00:00"),
    order("4", "2030-01-01 00:00:00", "2023-02-11 00:00:00"),
    order("5", "2023-02-20 00:00:00", "2023-02-20 01:00:00", qty=2),
    order("5", "2023-02-20 01:00:00", "2023-02-21 01:00:00", qty=3, channel="app"),
    order("6", "2023-03-15 00:00:00", "2023-03-15 01:00:00"),
    order("7", "bad", "2023-03-16 00:00:00"),
]
RUNS = [
    (1, "b1", ts("2023-02-01 00:00:00"), "incremental", 1, "succeeded"),
    (2, "b2", ts("2023-03-01 00:00:00"), "incremental", 1, "aborted"),
    (3, "b2", ts("2023-03-01 03:00:00"), "incremental", 2, "succeeded"),
    (4, "b4", ts("2023-04-01 00:00:00"), "full_refresh", 1, "succeeded"),
    (5, "b5", ts("2023-05-01 00:00:00"), "incremental", 1, "succeeded"),
]


@pytest.fixture(scope="module")
def feeds(spark):
    return make_feeds(spark, CUSTOMERS, PRODUCTS, ORDERS, RUNS)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_bronze_lookback_and_first_stamps(spark, feeds, tmp_path):
    runs = schedule(feeds.runs)[:2]
    bronze = ScheduledPipeline(spark, feeds, str(tmp_path), BRONZE_ONLY).replay(runs).table("bronze_orders")
    got = {(r["order_id"], str(r["order_ts"])): r["_batch_id"] for r in bronze.collect()}
    assert got[(1, "2023-01-10 00:00:00")] == "b1" and got[(2, "2023-01-20 00:00:00")] == "b1"
    assert (3, "2023-01-05 00:00:00") not in got
    assert got[(5, "2023-02-20 01:00:00")] == "b2" and (7, "None") not in got


@pytest.mark.parametrize("stage", ["bronze", "snapshot", "fact"])
def test_stopped_run_then_rerun_equals_uninterrupted(spark, feeds, tmp_path, stage):
    clean = ScheduledPipeline(spark, feeds, str(tmp_path / "clean"), FACT_ONLY).replay(schedule(feeds.runs))
    every = schedule(feeds.runs, include_aborted=True)
    stopped = ScheduledPipeline(spark, feeds, str(tmp_path / "stopped"), FACT_ONLY)
    stopped.replay(every, replay_stops(every, stage))
    for name in ["bronze_orders", "fct_order_items", "products_snapshot"]:
        assert rows(stopped.table(name).drop("payload")) == rows(clean.table(name).drop("payload"))


def test_rerunning_committed_runs_changes_nothing(spark, feeds, tmp_path):
    runs = schedule(feeds.runs)
    p = ScheduledPipeline(spark, feeds, str(tmp_path), FACT_ONLY).replay(runs)
    before = rows(p.table("fct_order_items"))
    assert p.run(runs[-1]) is False
    restarted = ScheduledPipeline(spark, feeds, str(tmp_path), FACT_ONLY)
    restarted.replay(runs)
    assert rows(restarted.table("fct_order_items")) == before


def test_full_refresh_picks_up_late_rows(spark, feeds, tmp_path):
    p = ScheduledPipeline(spark, feeds, str(tmp_path), FACT_ONLY).replay(schedule(feeds.runs))
    fact = {r["order_id"]: r for r in p.table("fct_order_items").collect()}
    assert sorted(fact) == [1, 2, 3, 5, 6]
    assert fact[5]["order_channel"] == "app" and fact[5]["quantity"] == 3


def test_persisted_snapshot_equals_single_pass_history(spark, feeds, tmp_path):
    from tidemark.plans.history import product_history
    from tidemark.plans.schedule import HISTORY_ONLY

    runs = schedule(feeds.runs)
    persisted = ScheduledPipeline(spark, feeds, str(tmp_path), HISTORY_ONLY).replay(runs).table("products_snapshot")
    assert rows(persisted) == rows(product_history(feeds.products, runs))


def test_separate_loads_continue_one_history_and_carry_new_columns(spark, feeds, tmp_path):
    runs = schedule(feeds.runs)
    assert ScheduledPipeline(spark, feeds, str(tmp_path), BRONZE_ONLY).run_next(runs) == runs[0]
    grown = Feeds(customers=feeds.customers, products=feeds.products, orders=feeds.orders.withColumn("till", F.lit("t1")), runs=feeds.runs)
    later = ScheduledPipeline(spark, grown, str(tmp_path), BRONZE_ONLY)
    assert later.run_next(runs) == runs[1]
    tills = {(r["order_id"], r["_batch_id"]): r["till"] for r in later.table("bronze_orders").collect()}
    assert tills[(1, "b1")] is None and tills[(5, "b2")] == "t1"


def test_new_feed_column_reaches_the_fact_of_later_runs(spark, feeds, tmp_path):
    runs = schedule(feeds.runs)
    ScheduledPipeline(spark, feeds, str(tmp_path), FACT_ONLY).run_next(runs)
    grown = Feeds(customers=feeds.customers, products=feeds.products, orders=feeds.orders.withColumn("till", F.lit("t1")), runs=feeds.runs)
    later = ScheduledPipeline(spark, grown, str(tmp_path), FACT_ONLY)
    later.run_next(runs)
    assert {r["order_id"]: r["till"] for r in later.table("fct_order_items").collect()} == {1: None, 2: None, 5: "t1"}


def test_a_run_writes_only_the_parts_it_touches(spark, tmp_path):
    orders = [order(str(i), f"2023-0{i}-10 00:00:00", f"2023-0{i}-10 01:00:00") for i in range(1, 6)]
    runs = [(i, f"b{i}", ts(f"2023-0{i + 1}-01 00:00:00"), "incremental", 1, "succeeded") for i in range(1, 6)]
    feeds = make_feeds(spark, CUSTOMERS, PRODUCTS, orders, runs)
    p = ScheduledPipeline(spark, feeds, str(tmp_path), FACT_ONLY)
    p.replay(schedule(feeds.runs)[:4])
    fact, bronze = p.store.parts("fct_order_items"), p.store.parts("bronze_orders")
    files = {f for f in tmp_path.rglob("*.parquet")}
    p.run(schedule(feeds.runs)[4])
    now = p.store.parts("fct_order_items")
    touched = {"order_month=2023-04-01", "order_month=2023-05-01"}  # the lookback reaches the newest order before
    assert {m for m in now if now[m] != fact.get(m)} == touched and len(now) == 5
    assert bronze.items() < p.store.parts("bronze_orders").items()
    written = {f.relative_to(tmp_path).parts[0] for f in tmp_path.rglob("*.parquet") if f not in files and f.parent.name not in touched}
    assert written == {"bronze_orders", "products_snapshot", "_incoming"}
    assert sorted(r["order_id"] for r in p.table("fct_order_items").collect()) == [1, 2, 3, 4, 5]


def test_a_run_reads_only_new_payloads_and_leaves_what_a_whole_rebuild_gives(spark, tmp_path, monkeypatch):
    # Made-up orders: one corrected after its first load, one without an id, one with a broken payload.
    late = order("2", "2023-02-01 01:00:00", "2023-02-02 00:00:00", qty=9, channel="app")
    broken = ("8", "7", "2023-02-10 00:00:00", "{", None, "o", ts("2023-02-10 01:00:00"))
    orders = [order("1", "2023-01-10 00:00:00", "2023-01-10 01:00:00"), order("2", "2023-01-31 23:00:00", "2023-01-31 23:30:00"), late,
              order(None, "2023-01-12 00:00:00", "2023-01-12 01:00:00"), order("3", "2023-02-11 00:00:00", "2023-02-11 01:00:00"), broken]
    orders.append(order("9", "2022-12-15 00:00:00", "2022-12-15 01:00:00"))
    runs = [(i, f"b{i}", ts(f"2023-0{i + 1}-01 00:00:00"), "incremental", 1, "succeeded") for i in (1, 2)]
    summed_up = []
    monkeypatch.setattr("tidemark.plans.schedule.fct_daily_sales", lambda fact: summed_up.append(fact) or fct_daily_sales(fact))
    feeds = make_feeds(spark, CUSTOMERS, PRODUCTS, orders, runs)
    first, second = schedule(feeds.runs)
    p = ScheduledPipeline(spark, feeds, str(tmp_path), FULL_WITHOUT_CHECKS)
    p.run(first)
    held = p.store.parts("int_orders_read")
    p.run(second)
    assert len(held) == 1 and held.items() < p.store.parts("int_orders_read").items()
    whole = RetailRun(spark, feeds.visible_at(second.as_of), second, history=p.table("products_snapshot"), bronze_orders=p.table("bronze_orders"))
    for name in ["silver_orders", "silver_order_items", "silver_quarantine"]:
        assert rows(p.table(name)) == rows(whole.table(name))
    assert {r["order_id"]: r["order_channel"] for r in p.table("silver_orders").collect()} == {1: "web", 2: "app", 3: "web", 9: "web"}
    assert rows(p.table("fct_daily_sales")) == rows(fct_daily_sales(p.table("fct_order_items")))
    assert {str(r[0]) for r in summed_up[-1].select("order_month").distinct().collect()} == {"2023-01-01", "2023-02-01"}


def test_every_load_logs_checks_sizes_and_rejects_and_a_stopped_one_repeats(spark, feeds, tmp_path):
    runs = schedule(feeds.runs)[:2]
    with pytest.raises(RuntimeError):
        ScheduledPipeline(spark, feeds, str(tmp_path)).run(runs[0], stop_after="tables")
    for _ in range(3):  # each load is a new pipeline that knows only the folder
        last = ScheduledPipeline(spark, feeds, str(tmp_path))
        last.run_next(runs)
    checks = last.table("check_results").collect()
    assert Counter(r["run_id"] for r in checks) == {1: 141, 3: 141}
    assert len({(r["run_id"], r["table_name"], r["check_name"], r["column_name"]) for r in checks}) == 282
    assert sum(r["table_name"] is None for r in checks) == 12
    sizes = {(r["run_id"], r["table_name"]): r["row_count"] for r in last.table("run_log").collect()}
    assert len(sizes) == 30 and sizes[1, "fct_order_items"] == 2 and sizes[3, "fct_order_items"] == last.table("fct_order_items").count()
    assert [tuple(r) for r in last.table("quarantine_trend").select("run_id", "entity", "dq_failure_reason", "rejected_rows").collect()] == [(3, "order", "future_dated_order", 1)]
    assert "fct_daily_sales" in last.store.create_views() and spark.table("fct_daily_sales").count() == last.table("fct_daily_sales").count()


def test_restating_a_period_equals_the_rebuilt_fact_there_and_leaves_the_rest(spark, feeds, tmp_path):
    runs = schedule(feeds.runs)
    p = ScheduledPipeline(spark, feeds, str(tmp_path), FACT_ONLY).replay(runs[:2])
    rebuilt = visible_full_build(spark, feeds, runs[1], p.table("products_snapshot")).fct_order_items
    january, february = ts("2023-01-01 00:00:00").date(), ts("2023-01-31 00:00:00").date()
    before = p.store.parts("fct_order_items")
    assert sorted(r["order_id"] for r in p.table("fct_order_items").collect()) == [1, 2, 5]  # order 3 came too late for the lookback
    for _ in range(2):
        p.restate(rebuilt, january, february)
        assert rows(p.table("fct_order_items").drop("order_month")) == rows(rebuilt)
    after = p.store.parts("fct_order_items")
    assert {m for m in after if after[m] != before[m]} == {"order_month=2023-01-01"}
    assert p.table("fct_daily_sales").agg(F.sum("line_count")).first()[0] == 4
    stale = rebuilt.where("order_id <> 1")
    p.restate(stale, january, february)
    assert 1 not in {r["order_id"] for r in p.table("fct_order_items").collect()}


def test_persisted_customer_history_equals_single_pass_history(spark, feeds, tmp_path):
    from tidemark.plans.history import customer_history

    # Made-up customers: a padded copy, a move, a bad date that closes the version, and a return.
    person = ("8", "Bo", "Ek", "b@c.de", "US", "2023-01-02")
    customers = [
        (*person, "2023-01-02 00:00:00", "c", ts("2023-01-02 00:00:00")),
        ("8", " bo ", "EK", "b@c.de", "usa", "2023-01-02", "2023-02-03 00:00:00", "c", ts("2023-02-03 00:00:00")),
        ("8", "Bo", "Ek", "b@c.de", "US", "bad", "2023-03-03 00:00:00", "c", ts("2023-03-03 00:00:00")),
        ("8", "Bo", "Ek", None, "DE", "2023-01-02", "2023-04-03 00:00:00", "c", ts("2023-04-03 00:00:00")),
    ]
    own = make_feeds(spark, [*CUSTOMERS, *customers], PRODUCTS, ORDERS, RUNS)
    runs = schedule(own.runs)
    persisted = ScheduledPipeline(spark, own, str(tmp_path), CUSTOMERS_ONLY).replay(runs).table("customer_history")
    assert rows(persisted) == rows(customer_history(own.customers, runs))
    found = [(r["country_code"], str(r["valid_from"])[:7], str(r["valid_to"])[:7]) for r in persisted.where("customer_id = 8").orderBy("valid_from").collect()]
    assert found == [("US", "2023-02", "2023-04"), ("DE", "2023-05", "None")]


def test_replayed_runs_overlap_and_leave_what_runs_one_by_one_leave(spark, feeds, tmp_path, monkeypatch):
    runs, second_has_orders, overlapped, stage, commit = schedule(feeds.runs), threading.Event(), [], TableStore._stage, TableStore.commit
    single = ScheduledPipeline(spark, feeds, str(tmp_path / "single"), FACT_ONLY)
    while single.run_next(runs):
        pass

    def staged(store, name, table):
        out = stage(store, name, table)
        if name == "bronze_orders" and store.last_as_of == str(runs[0].as_of):
            second_has_orders.set()
        return out

    def committed(store, run_id, *rest):
        if run_id == runs[0].run_id:
            overlapped.append(second_has_orders.wait(60))
        return commit(store, run_id, *rest)

    monkeypatch.setattr(TableStore, "_stage", staged)
    monkeypatch.setattr(TableStore, "commit", committed)
    replayed = ScheduledPipeline(spark, feeds, str(tmp_path / "replayed"), FACT_ONLY).replay(runs)
    assert overlapped == [True] and replayed.store.committed_runs == single.store.committed_runs
    for name in ["bronze_orders", "fct_order_items", "products_snapshot"]:
        assert rows(replayed.table(name).drop("payload")) == rows(single.table(name).drop("payload"))


def test_a_failed_run_stops_those_after_it_and_leaves_the_last_commit(spark, feeds, tmp_path, monkeypatch):
    runs, merge = schedule(feeds.runs), ScheduledPipeline._merge_fact

    def failing(self, prev, mark, rebuilt, ctx):
        if ctx.run_id == runs[1].run_id:
            raise ValueError("full disk")  # made up for this test
        return merge(self, prev, mark, rebuilt, ctx)

    monkeypatch.setattr(ScheduledPipeline, "_merge_fact", failing)
    pipeline = ScheduledPipeline(spark, feeds, str(tmp_path), FACT_ONLY)
    with pytest.raises(ValueError, match="full disk"):
        pipeline.replay(runs)
    assert pipeline.store.committed_runs == [(1, 1)] and pipeline.table("fct_order_items").count() == 2
    monkeypatch.setattr(ScheduledPipeline, "_merge_fact", merge)
    assert pipeline.replay(runs).store.committed_runs == [(run.run_id, run.attempt) for run in runs]


def test_restating_builds_the_rebuilt_fact_once(spark, feeds, tmp_path):
    runs, built = schedule(feeds.runs), spark.sparkContext.accumulator(0)
    p = ScheduledPipeline(spark, feeds, str(tmp_path), FACT_ONLY).replay(runs[:1])
    rebuilt = visible_full_build(spark, feeds, runs[0], p.table("products_snapshot")).fct_order_items

    def counted(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    p.restate(rebuilt.mapInArrow(counted, rebuilt.schema), ts("2023-01-01 00:00:00").date(), ts("2023-01-31 00:00:00").date())
    assert built.value == rebuilt.count() == 2
