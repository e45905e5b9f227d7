"""Drop landing round trips, partition pruning and schema evolution on files."""

from __future__ import annotations

import datetime as dt
import gzip
from collections import Counter

import pytest

from emporium.operators.clean import handle_nulls
from emporium.plans.sources import land_raw, read_drops, write_drops
from emporium.schemas import CUSTOMERS_CSV
from emporium.sources.files import load_manifest, read_evolving, read_latest_partition, scan_partition

# Made-up customer rows for the round trip, with quotes, commas, line breaks,
# padding, Unicode, empty text and NULLs.
ODD_CUSTOMERS = [
    ("c1", 'Ann "Nan" O\'Neil', "a@x.com", "+1-555, ext 3", "  Paris  ", dt.date(2026, 7, 11)),
    ("c2", "Zoë Łukasz", "", None, "line\nbreak", dt.date(2026, 7, 11)),
    ("c3", None, "b@y.org", "555", "X" * 1500, dt.date(2026, 7, 12)),
]


def test_csv_drops_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ODD_CUSTOMERS, "customer_id string, name string, email string, phone string, city string, dt date")
    write_drops(df, str(tmp_path / "customers"), "csv")
    back = read_drops(spark, str(tmp_path / "customers"), "csv", CUSTOMERS_CSV)
    expected = Counter(tuple(None if v == "" else v for v in r) for r in ODD_CUSTOMERS)
    assert Counter(map(tuple, handle_nulls(back).select(*df.columns).collect())) == expected


def test_landed_drops_are_packed_and_read_back_equal(spark, tmp_path):
    df = spark.createDataFrame(ODD_CUSTOMERS, "customer_id string, name string, email string, phone string, city string, dt date")
    folder = land_raw(spark, {"customers": df}, str(tmp_path))["customers"]
    files = list(tmp_path.glob("customers/dt=*/part-*"))
    assert files and all(f.name.endswith(".csv.gz") for f in files)
    assert all(gzip.open(f, "rt").readline().startswith("customer_id,name") for f in files)
    back = handle_nulls(read_drops(spark, folder, "csv", CUSTOMERS_CSV)).select(*df.columns)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, handle_nulls(df).collect()))


def test_latest_partition_reads_only_its_folder(spark, tmp_path):
    df = spark.createDataFrame([(1, dt.date(2026, 7, 9)), (2, dt.date(2026, 7, 10)), (3, dt.date(2026, 7, 10))], "n int, dt date")
    df.write.partitionBy("dt").parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    latest, value = read_latest_partition(table)
    assert value == dt.date(2026, 7, 10) and latest.count() == 2
    latest_plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in latest_plan and "2026-07-10" in latest_plan
    plan = scan_partition(table, dt.date(2026, 7, 9))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_csv_drops_matched_by_name(spark, tmp_path):
    (tmp_path / "t" / "dt=2026-07-11").mkdir(parents=True)
    (tmp_path / "t" / "dt=2026-07-12").mkdir(parents=True)
    (tmp_path / "t" / "dt=2026-07-11" / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "t" / "dt=2026-07-12" / "b.csv").write_text("b,a,c\n3,4,5\n")
    rows = sorted(tuple(r) for r in read_evolving(spark, str(tmp_path / "t"), "csv").select("a", "b", "c").collect())
    assert rows == [("1", "2", None), ("4", "3", "5")]


def test_manifest_reads_only_listed_files_and_fails_on_missing(spark, tmp_path):
    folder = tmp_path / "dt=2026-07-11"
    folder.mkdir()
    (folder / "one.csv").write_text("customer_id,name,email,phone,city\nc1,A,a@x,1,P\n")
    (folder / "two.csv").write_text("customer_id,name,email,phone,city\nc2,B,b@x,2,Q\n")
    manifest = tmp_path / "m.json"
    manifest.write_text('{"entries": [{"url": "%s", "mandatory": true}]}' % (folder / "one.csv"))
    rows = load_manifest(spark, str(manifest), CUSTOMERS_CSV).collect()
    assert [(r.customer_id, r.dt) for r in rows] == [("c1", dt.date(2026, 7, 11))]
    manifest.write_text('{"entries": [{"url": "%s", "mandatory": true}]}' % (folder / "gone.csv"))
    with pytest.raises(FileNotFoundError):
        load_manifest(spark, str(manifest), CUSTOMERS_CSV)
