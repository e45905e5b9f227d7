"""Tables whose drops gain columns over time, and folders in which nothing has landed."""

from __future__ import annotations

import json
from pathlib import Path

from emporium.plans.medallion import run_medallion
from emporium.schemas import ORDERS_JSON
from emporium.sources.files import read_evolving
from emporium.streaming.bronze import ingest_evolving, read_bronze


def land(folder: Path, name: str, *records: dict) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(json.dumps(r) + "\n" for r in records))


def test_every_unread_file_widens_the_schema(spark, tmp_path):
    landing, paths = tmp_path / "landing", [f"{tmp_path}/{n}" for n in ("bronze", "checkpoint", "schema")]
    land(landing, "1.json", {"session_id": "s1", "page": "home"})
    first = ingest_evolving(spark, str(landing), *paths)
    assert "device" not in first.fieldNames()
    # Two files wait, and each brings a field of its own.
    land(landing, "2.json", {"session_id": "s2", "device": "web"})
    land(landing, "3.json", {"session_id": "s3", "coupon": 7, "ingestion_timestamp": "2026-07-01T10:00:00.123456Z"})
    schema = ingest_evolving(spark, str(landing), *paths)
    assert ingest_evolving(spark, str(landing), *paths) == schema
    rows = {r["session_id"]: r for r in read_bronze(spark, paths[0], schema).collect()}
    assert len(rows) == 3 and (rows["s1"]["page"], rows["s2"]["device"], rows["s3"]["coupon"], rows["s1"]["device"]) == ("home", "web", "7", None)
    assert rows["s1"]["source_file"].endswith("1.json") and rows["s3"]["ingestion_timestamp"].microsecond == 123456


def test_csv_drops_keep_line_breaks(spark, tmp_path):
    for day, text in (("2026-07-01", 'a,b\n1,"two\nlines"\n'), ("2026-07-02", "a,c\n2,x\n")):
        (tmp_path / f"dt={day}").mkdir()
        (tmp_path / f"dt={day}" / "part.csv").write_text(text)
    rows = read_evolving(spark, str(tmp_path), "csv").orderBy("a").collect()
    assert [(r["a"], r["b"], r["c"]) for r in rows] == [("1", "two\nlines", None), ("2", None, "x")]


def test_nothing_landed(spark, tmp_path):
    empty = read_evolving(spark, f"{tmp_path}/none", "json", ORDERS_JSON)
    assert empty.schema == ORDERS_JSON and empty.count() == 0
    (tmp_path / "landing").mkdir()
    tables = {r["table_name"]: r["total_records"] for r in run_medallion(spark, f"{tmp_path}/landing", f"{tmp_path}/out").collect()}
    assert len(tables) == 6 and set(tables.values()) == {0}
