"""Merged silver and live windows: right for any cut into batches, any order, and after a crash."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from conftest import assert_same_bag, duck_rows, rows_of
from pyspark.errors import StreamingQueryException

from emporium.operators.clickstream import cleanse_clickstream
from emporium.plans import traffic
from emporium.sources import upserts
from emporium.sources.storage import names_in
from emporium.streaming import live_traffic
from emporium.streaming.bronze import BRONZE_SCHEMA, stream_files
from emporium.streaming.live_traffic import count_new_events, traffic_by_window
from emporium.streaming.silver import merge_new_events, merge_report, read_silver

KEPT = ["session_id", "customer_id", "event_type", "event_ts", "event_date", "event_hour", "page", "source_file"]


def made_events(days: int = 4) -> dict[int, list[tuple]]:
    """Made-up events by ingestion day: late ones, replays with another page, and rows that cleaning drops."""
    pick = random.Random(3)
    landed: dict[int, list[tuple]] = {d: [] for d in range(1, days + 1)}
    for i in range(400):
        day = pick.randint(1, days)
        late = min(days, day + pick.choice([0, 0, 0, 1, 3]))
        kind = pick.choice(["search", " Click ", "cart", "checkout", "page_view", None])
        event = [f"s{i % 40}", pick.choice(["c1", "c2", None]), kind, f"2026-07-{day:02}T{i % 24:02}:{i % 60:02}:00", pick.choice(["Home", None])]
        landed[late].append((*event, None, f"f{late}", late))
        if i % 5 == 0 and late < days:
            landed[late + 1].append((*event[:4], "Replayed", None, f"f{late + 1}", late + 1))
        if i % 50 == 0:
            landed[late].append((event[0], "c1", "cart", "not-a-time", "home", None, f"f{late}", late))
    return landed


def table_of(spark, rows: list[tuple]):
    columns = [f.name for f in BRONZE_SCHEMA.fields]
    df = spark.createDataFrame(rows, "session_id string, customer_id string, event_type string, event_ts string, page string, device string, source_file string, day int")
    return df.selectExpr("* except(day)", "timestamp_seconds(unix_seconds(timestamp'2026-07-01 05:00:00Z') + 86400L * day) AS ingestion_timestamp").select(*columns)


def append(spark, rows: list[tuple], folder: str) -> None:
    table_of(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_merged_silver_equals_a_full_rebuild(spark, tmp_path, monkeypatch):
    landed, bronze, silver, checkpoint = made_events(), f"{tmp_path}/bronze", f"{tmp_path}/silver", f"{tmp_path}/checkpoint"

    def run() -> None:
        merge_new_events(stream_files(spark, bronze, BRONZE_SCHEMA, "parquet"), silver, checkpoint)

    append(spark, landed[1], bronze)
    run()
    first = names_in(spark, f"{silver}/data")
    append(spark, [("s1", "c1", "cart", "2026-07-01T00:00:30", "home", None, "f2", 2)] + landed[2], bronze)
    # The run stops after it has written rows and before they count, and is then repeated.
    write = upserts.write_text
    monkeypatch.setattr(upserts, "write_text", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(StreamingQueryException):
        run()
    assert merge_report(spark, silver).count() == 1
    monkeypatch.setattr(upserts, "write_text", write)
    run()
    # Two dates wait for one run; another run has nothing to do.
    append(spark, landed[3] + landed[4], bronze)
    run()
    before = names_in(spark, f"{silver}/data")
    run()
    assert names_in(spark, f"{silver}/data") == before != first

    bronze_rows = spark.read.parquet(bronze)
    assert_same_bag(rows_of(read_silver(spark, silver).select(*KEPT)), rows_of(cleanse_clickstream(bronze_rows).select(*KEPT)))
    report = [tuple(r) for r in merge_report(spark, silver).orderBy("run_date").collect()]
    assert len(report) == 4 and sum(r[1] for r in report) == bronze_rows.count()
    assert [r[4] for r in report] == [sum(r[2] for r in report[: i + 1]) for i in range(4)]
    assert report[-1][4] == read_silver(spark, silver).count() and sum(r[3] for r in report) > 0


def test_upsert_leaves_other_partitions_alone(spark, tmp_path):
    schema = "k int, v string, part string"
    root = str(tmp_path)
    upserts.upsert(spark.createDataFrame([(1, "a", "x"), (2, "a", "y")], schema), root, "1", ["k"], "part")
    state = upserts.upsert(spark.createDataFrame([(2, "b", "y"), (3, "b", "y")], schema), root, "2", ["k"], "part")
    assert state.partitions == {"x": ("1", 1), "y": ("2", 2)}
    assert upserts.upsert(spark.createDataFrame([(9, "z", "x")], schema), root, "2", ["k"], "part") == state  # done before
    assert upserts.upsert(spark.createDataFrame([], schema), root, "3", ["k"], "part").rows == 3
    table = upserts.read_upserted(spark, root, spark.createDataFrame([], schema).schema, "part")
    assert {tuple(r) for r in table.collect()} == {(1, "a", "x"), (2, "b", "y"), (3, "b", "y")}


def test_upsert_writes_only_its_own_rows(spark, tmp_path):
    schema = "k int, v string, part string"
    root, table = str(tmp_path), spark.createDataFrame([], schema).schema
    upserts.upsert(spark.createDataFrame([(k, "a", "x") for k in range(100)], schema), root, "1", ["k"], "part")
    upserts.upsert(spark.createDataFrame([(1, "b", "x"), (100, "b", "x")], schema), root, "2", ["k"], "part")
    state = upserts.upsert(spark.createDataFrame([(1, "c", "x"), (2, "c", "x")], schema), root, "3", ["k"], "part")
    assert [spark.read.parquet(f"{root}/data/step={s}").count() for s in (1, 2, 3)] == [100, 2, 2]
    rows = upserts.read_upserted(spark, root, table, "part").collect()
    assert len(rows) == state.rows == 101
    assert {r["k"]: r["v"] for r in rows if r["v"] != "a"} == {1: "c", 2: "c", 100: "b"}


@pytest.mark.parametrize("seed", [1, 2])
def test_live_windows_in_any_order(spark, tmp_path, monkeypatch, seed):
    rows = [r for day in made_events().values() for r in day]
    random.Random(seed).shuffle(rows)
    events, state, checkpoint = f"{tmp_path}/events", f"{tmp_path}/state", f"{tmp_path}/checkpoint"

    def run() -> None:
        count_new_events(stream_files(spark, events, BRONZE_SCHEMA, "parquet"), state, checkpoint)

    cuts = [0, 100 * seed, 300, len(rows)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        append(spark, rows[a:b], events)
        if i == 1:  # stops after the events are stored and before their windows have grown
            with monkeypatch.context() as stopped, pytest.raises(StreamingQueryException):
                stopped.setattr(live_traffic, "window_growth", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
                run()
        run()
    run()

    distinct = {(s, c, k.strip().lower(), t, p and p.lower()) for s, c, k, t, p, *_ in rows if c and k and t != "not-a-time"}
    distinct = {e for e in distinct if e[2] != "page_view"}
    window = {e: f"{e[3][:14]}{int(e[3][14:16]) // 5 * 5:02}:00" for e in distinct}
    total = Counter((window[e], e[2]) for e in distinct)
    sessions = Counter((w, k) for w, k, _ in {(window[e], e[2], e[0]) for e in distinct})
    got = {(r["window_start"].isoformat(), r["event_type"]): (r["total_events"], r["active_sessions"]) for r in traffic_by_window(spark, state).collect()}
    assert got == {k: (total[k], sessions[k]) for k in total}


@pytest.mark.parametrize(
    ("job", "sql"),
    [(traffic.merge_silver_clickstream, traffic.MERGE_SILVER_CLICKSTREAM_SQL), (traffic.live_traffic_by_window, traffic.LIVE_TRAFFIC_BY_WINDOW_SQL)],
)
def test_jobs_equal_their_reference_sql(spark, duck, sf001, job, sql):
    duck.execute("SET TimeZone = 'UTC'")
    assert_same_bag(rows_of(job(spark, sf001)), duck_rows(duck, sql))
