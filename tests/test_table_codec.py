"""Bronze, silver and gold tables are stored with the denser codec."""

from __future__ import annotations

from emporium.sources.sinks import save_table
from emporium.sources.storage import names_in
from emporium.streaming.bronze import ingest_bronze, read_bronze


def test_tables_are_stored_densely(spark, tmp_path):
    landing, bronze, saved = f"{tmp_path}/landing", f"{tmp_path}/bronze", f"{tmp_path}/saved"
    spark.createDataFrame([("s1", "click"), ("s2", "cart")], "session_id string, event_type string").write.json(landing)
    assert ingest_bronze(spark, landing, bronze, f"{tmp_path}/checkpoint") == 2
    save_table(read_bronze(spark, bronze), saved)
    assert spark.read.parquet(saved).count() == 2
    for table in (bronze, saved):
        files = [name for name in names_in(spark, table) if name.endswith(".parquet")]
        assert files and all(name.endswith(".zstd.parquet") for name in files)
