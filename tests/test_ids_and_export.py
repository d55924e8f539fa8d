"""Distributed id numbering and the JSON export round trip."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from hallpass.functions.ids import max_id, number_rows, seq_bucket
from hallpass.plans import directory


def test_numbering_is_consecutive_in_order(spark):
    df = spark.range(0, 50000, 7).withColumnRenamed("id", "seq").repartition(5)
    existing = spark.createDataFrame([(40,), (12,)], "userid bigint")
    out = number_rows(df, ["seq"], seq_bucket("seq", 1000), "newid", max_id(existing, "userid"))
    rows = sorted((r.seq, r.newid) for r in out.collect())
    assert [n for _, n in rows] == list(range(41, 41 + len(rows)))


def test_export_round_trip(spark, small_dir, tmp_path):
    docs = directory.export_json(spark, small_dir, out_dir=str(tmp_path / "export"))
    profiles = {r.userid: r.asDict() for r in directory.user_profiles(spark, small_dir).collect()}
    written = spark.read.text(str(tmp_path / "export" / "profiles")).count()
    assert written == len(profiles) == docs.count()
    for row in docs.collect():
        parsed = json.loads(row.json)
        want = {k: v for k, v in profiles[row.userid].items() if v is not None}
        assert list(parsed) == [k for k in profiles[row.userid] if k in want]
        assert parsed == want
        assert "password" not in parsed


def test_load_tables_report(spark, small_dir):
    from hallpass.plans.ingest import load_tables
    report = {r.table_name: r for r in load_tables(spark, small_dir).collect()}
    assert all(r.schema_ok for r in report.values())
    assert report["users"].rows == spark.read.parquet(f"{small_dir}/users.parquet").count()
    assert report["requests"].null_keys == 0


def test_schema_mismatch_names_the_table(spark, tmp_path):
    import pytest
    from hallpass.sources.tables import SchemaMismatchError, read_table
    spark.createDataFrame([(1, "x")], "adminid string, userid string").write.parquet(
        str(tmp_path / "admins.parquet"))
    with pytest.raises(SchemaMismatchError, match="admins"):
        read_table(spark, str(tmp_path), "admins")
