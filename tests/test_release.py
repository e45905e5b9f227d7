"""Quarantined rows are released once their parent has arrived, also if a run stops between the two tables."""

from __future__ import annotations

from collections import Counter

import pytest

from emporium.schemas import ENTITY_FORMAT, ENTITY_SOURCE_SCHEMA
from emporium.sources.files import CSV_OPTIONS, JSON_OPTIONS
from emporium.streaming import release
from emporium.streaming.incremental import curate_incremental, curated_so_far, incremental_counts, quality_trend


def land(spark, root: str, entity: str, day: str, rows: list[tuple]) -> None:
    """Land a made-up drop; columns that ``rows`` leave out are NULL."""
    names = ENTITY_SOURCE_SCHEMA[entity].fieldNames()
    full = [(*r, *[None] * (len(names) - len(r))) for r in rows]
    df = spark.createDataFrame(full, ENTITY_SOURCE_SCHEMA[entity]).selectExpr("*", f"date'{day}' AS dt")
    options = CSV_OPTIONS if ENTITY_FORMAT[entity] == "csv" else JSON_OPTIONS
    df.coalesce(1).write.mode("append").partitionBy("dt").options(**options).format(ENTITY_FORMAT[entity]).save(f"{root}/{entity}")


@pytest.fixture
def curated(spark, tmp_path) -> str:
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    land(spark, landing, "customers", "2026-07-11", [("c1",)])
    land(spark, landing, "products", "2026-07-11", [("p1", "toys", "1.5", "true")])
    land(spark, landing, "orders", "2026-07-11", [("o1", "c1"), ("o2", "c2"), ("o3", "c3"), ("o4", None), ("o5", "c2"), (None, "c1"), ("o1", "c1")])
    land(spark, landing, "order_items", "2026-07-11", [("o1", "p1", 1), ("o1", "p2", 1), ("o1", "p2", 1), ("o1", "gone", 1)])

    def run() -> None:
        curate_incremental(spark, landing, out, f"{tmp_path}/checkpoints")

    run()
    land(spark, landing, "customers", "2026-07-12", [("c2",)])
    land(spark, landing, "products", "2026-07-12", [("p2", "toys", "1.5", "true")])
    # Both copies of o2 lacked their customer or come again: one is curated now, so that of the first day stays out.
    land(spark, landing, "orders", "2026-07-12", [("o2", "c2"), ("o6", "c4"), ("o3", "c9")])
    run()
    land(spark, landing, "customers", "2026-07-13", [("c3",), ("c9",)])
    run()
    return out


def rows(spark, out: str, zone: str, entity: str) -> Counter:
    found = curated_so_far(spark, out, zone, entity)
    return Counter((r[0], r[1], str(r["dt"])[8:]) for r in found.collect())


def check(spark, out: str, report: Counter, before: dict) -> None:
    assert report == Counter({("orders", "11", 4, 2, 2): 1, ("orders", "12", 2, 0, 2): 1, ("order_items", "11", 3, 2, 1): 1})
    assert rows(spark, out, "curated", "orders") == Counter([("o1", "c1", "11"), ("o2", "c2", "12"), ("o5", "c2", "11"), ("o3", "c3", "11")])
    assert rows(spark, out, "curated", "order_items") == Counter({("o1", "p1", "11"): 1, ("o1", "p2", "11"): 2})
    for entity, bag in before.items():
        assert rows(spark, out, "curated", entity) + rows(spark, out, "quarantine", entity) == bag
    counts = {tuple(r) for r in incremental_counts(spark, out).collect()}
    assert {tuple(r)[:4] for r in quality_trend(spark, out).collect()} == counts


def as_counter(report) -> Counter:
    return Counter((r[0], str(r[1])[8:], *r[2:]) for r in report.collect())


@pytest.mark.parametrize("stops", ["replace_folders", "write_text"])
def test_release(spark, curated, monkeypatch, stops):
    before = {e: rows(spark, curated, "curated", e) + rows(spark, curated, "quarantine", e) for e in ("orders", "order_items")}
    with monkeypatch.context() as stopped, pytest.raises(OSError, match="stopped"):
        stopped.setattr(release, stops, lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        release.release_quarantined(spark, curated)
    check(spark, curated, as_counter(release.release_quarantined(spark, curated)), before)
    again = as_counter(release.release_quarantined(spark, curated))
    assert again == Counter({("orders", "11", 2, 0, 2): 1, ("orders", "12", 2, 0, 2): 1, ("order_items", "11", 1, 0, 1): 1})
