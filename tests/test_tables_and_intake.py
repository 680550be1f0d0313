"""Snapshots, latest-version upserts, idempotent appends and landed-line parsing."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from cardiolens.plans import monitoring, quality
from cardiolens.plans.ingest import load_intake
from cardiolens.sources import intake
from cardiolens.sources.tables import (
    KEY_FOLDERS, append_new_keys, known_keys, latest_by_key, read_latest_table, read_snapshot, upsert_latest, write_snapshot, write_split)

T0 = dt.datetime(2024, 1, 1)


def _versions(spark, rows):
    return spark.createDataFrame(rows, "record_id long, loaded_at timestamp, chol double")


def test_upsert_any_order_and_replay(spark, scratch):
    rows = [(1, T0, 200.0), (1, T0 + dt.timedelta(days=2), 210.0), (2, T0, 180.0),
            (2, T0, 180.0), (3, T0 + dt.timedelta(days=1), float("nan")), (1, T0 + dt.timedelta(days=1), 205.0)]
    want = {(r.record_id, r.chol if r.chol == r.chol else "nan")
            for r in latest_by_key(_versions(spark, rows), "record_id", "loaded_at").collect()}
    assert want == {(1, 210.0), (2, 180.0), (3, "nan")}
    for i, order in enumerate(itertools.islice(itertools.permutations(range(3)), 3)):
        table = f"{scratch}/curated{i}"
        batches = [rows[0:2], rows[2:4], rows[4:6]]
        for b in order:
            upsert_latest(_versions(spark, batches[b]), table, "record_id", "loaded_at")
        upsert_latest(_versions(spark, batches[order[0]]), table, "record_id", "loaded_at")
        got = {(r.record_id, r.chol if r.chol == r.chol else "nan") for r in read_latest_table(spark, table, "record_id", "loaded_at").collect()}
        assert got == want


def test_interrupted_upsert_loses_nothing(spark, scratch, monkeypatch):
    from cardiolens.sources import tables

    table, first, second = f"{scratch}/curated", [(1, T0, 200.0), (2, T0, 180.0)], [(2, T0 + dt.timedelta(days=1), 190.0)]

    def content():
        return {(r.record_id, r.chol) for r in read_latest_table(spark, table, "record_id", "loaded_at").collect()}

    def stop(*_):
        raise KeyboardInterrupt

    upsert_latest(_versions(spark, first), table, "record_id", "loaded_at")
    for step in ("_write_part", "publish", "write_snapshot"):
        with monkeypatch.context() as patched:
            patched.setattr(tables, step, stop)
            with pytest.raises(KeyboardInterrupt):
                upsert_latest(_versions(spark, second), table, "record_id", "loaded_at", compact_after=2)
        assert content() in ({(1, 200.0), (2, 180.0)}, {(1, 200.0), (2, 190.0)})
    upsert_latest(_versions(spark, second), table, "record_id", "loaded_at", compact_after=2)
    assert content() == {(1, 200.0), (2, 190.0)}
    assert len(tables.published(spark, table)) == 1


def test_load_of_no_lines(spark, scratch):
    load_intake(spark.createDataFrame([], "file_name string, line_no int, line string"), f"{scratch}/store", f"{scratch}/bad")
    assert spark.read.schema(intake.ACCEPTED_SCHEMA).parquet(f"{scratch}/store").count() == 0


def test_snapshot_pointer_switches(spark, scratch):
    table = f"{scratch}/snap"
    assert read_snapshot(spark, table) is None
    write_snapshot(spark.range(3), table)
    write_snapshot(spark.range(5), table)
    assert read_snapshot(spark, table).count() == 5


def test_append_new_keys_is_idempotent(spark, scratch):
    table = f"{scratch}/store"
    df = spark.createDataFrame([("f", 1, "a"), ("f", 2, "b"), ("f", 2, "b")], "file_name string, line_no int, v string")
    append_new_keys(df, table, ["file_name", "line_no"])
    append_new_keys(df, table, ["file_name", "line_no"])
    assert spark.read.parquet(table).count() == 2


def test_appends_read_only_the_folders_of_their_keys(spark, scratch):
    rows = spark.range(400).selectExpr("concat('f', id div 2) as file_name", "cast(id % 2 as int) as line_no")
    append_new_keys(rows, f"{scratch}/store", ["file_name", "line_no"])
    new = spark.createDataFrame([("f7", 1), ("f7", 2)], "file_name string, line_no int").selectExpr("*", f"cast(pmod(xxhash64(file_name), {KEY_FOLDERS}) as int) as key_folder")
    known = known_keys(new, f"{scratch}/store", ["file_name", "line_no"])
    own = new.first()["key_folder"]
    assert {(r["file_name"], r["line_no"]) for r in known.collect()} == {
        (r["file_name"], r["line_no"]) for r in rows.filter(f"pmod(xxhash64(file_name), {KEY_FOLDERS}) = {own}").collect()}
    assert known.count() < 20 and "PartitionFilters: [isnotnull(key_folder" in known._jdf.queryExecution().toString()
    append_new_keys(new.drop("key_folder"), f"{scratch}/store", ["file_name", "line_no"])
    assert spark.read.parquet(f"{scratch}/store").count() == 401


def test_split_tables(spark, scratch):
    rows = spark.createDataFrame([(1, "valid", None), (2, "quarantined", "missing"), (3, "valid", None)], "id long, status string, reason string")
    tables = {"valid": f"{scratch}/good", "quarantined": f"{scratch}/bad"}
    assert spark.read.parquet(write_split(rows, "status", tables)).count() == 3
    assert [tuple(r) for r in read_snapshot(spark, tables["quarantined"]).collect()] == [(2, "missing")]
    write_split(rows.filter("id = 3"), "status", tables)
    assert [r["id"] for r in read_snapshot(spark, tables["valid"]).collect()] == [3]
    assert read_snapshot(spark, tables["quarantined"], rows.drop("status").schema).count() == 0


# Made-up landed lines covering every kind of line the loader must recognise.
LINES = [
    ("a.csv", 1, "﻿age,sex,cp,trestbps,chol,fbs,restecg,thalach,exang,oldpeak,slope,ca,thal,num\r"),
    ("a.csv", 2, "63.0,1.0,1.0,145.0,233.0,1.0,2.0,150.0,0.0,2.3,3.0,0.0,6.0,0.0\r"),
    ("a.csv", 3, "67, 1, 4, 160, 0, 0, 2, 108, 1, 1.5, 2, ?, 3, 2"),
    ("a.csv", 4, "   "),
    ("a.csv", 5, "67;1;4;160;286;0;2;108;1;1.5;2;3;3;2"),
    ("a.csv", 6, "67,1,4,160,286,0,2,108,1,1.5,2,3"),
    ("a.csv", 7, "67,1,4,160,286,0,2,108,1,1.5,2,3,3,2,9"),
    ("a.csv", 8, "67,abc,4,160,286,0,2,108,1,1.5,2,3,3,2"),
    ("a.csv", 9, "67,1.5,4,160,286,0,2,108,1,1.5,2,3,3,2"),
    ("a.csv", 10, "AGE,sex"),
    ("b.csv", 1, "41,0,2,130,204,0,2,172,0,1.4,1,0,3,0"),
    ("b.csv", 1, "41,0,2,130,204,0,2,172,0,1.4,1,0,3,0"),
]


def test_classify_lines(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    got = {(r.file_name, r.line_no): (r.kind, r.reason) for r in intake.classify_lines(df).collect()}
    assert got[("a.csv", 1)] == ("header", None) and got[("a.csv", 10)] == ("header", None)
    assert got[("a.csv", 2)] == ("accepted", None) and got[("a.csv", 3)] == ("accepted", None)
    assert got[("a.csv", 4)] == ("blank", None)
    assert got[("a.csv", 5)] == ("rejected", "field_count")
    assert got[("a.csv", 6)] == ("rejected", "field_count") and got[("a.csv", 7)] == ("rejected", "field_count")
    assert got[("a.csv", 8)] == ("rejected", "not_a_number")
    assert got[("a.csv", 9)] == ("rejected", "not_integral")
    row = intake.accepted_rows(intake.classify_lines(df)).filter(F.col("line_no") == 3).first()
    assert (row.age, row.chol, row.ca, row.target) == (67.0, 0.0, None, 2)
    summary = {r.file_name: r for r in intake.file_summary(df).collect()}
    a = summary["a.csv"]
    assert (a.lines, a.header_lines, a.blank_lines, a.accepted, a.rejected) == (10, 2, 1, 2, 5)
    assert summary["b.csv"].landed_twice and not a.landed_twice


def test_load_intake_twice_adds_nothing(spark, scratch):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    store, quarantine = f"{scratch}/store", f"{scratch}/quarantine"
    load_intake(df, store, quarantine)
    load_intake(df, store, quarantine)
    assert spark.read.parquet(store).count() == 3
    assert spark.read.parquet(quarantine).count() == 5


def test_csv_ingest_reads_fixed_schema(spark, scratch):
    from cardiolens.sources.jdbc import csv_ingest

    # Made-up exam lines in the landed layout, with '?' for missing values.
    path = f"{scratch}/exams.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("age,sex,ca\n63.0, 1,?\n41,0 ,2\n")
    df = csv_ingest(spark, path, "age double, sex int, ca int")
    assert [tuple(r) for r in df.orderBy("age").collect()] == [(41.0, 0, 2), (63.0, 1, None)]


@pytest.mark.parametrize("check, name", [(quality.exam_validation_quarantine, "exam_validation"), (quality.scoring_request_validation, "request_validation"),
                                         (monitoring.prediction_log_validation, "prediction_validation")])
def test_quarantined_rows_are_a_table_of_their_own(spark, odd_dir, check, name):
    found = check(spark, odd_dir)
    key = found.columns[0]
    counts = {r["status"]: r["count"] for r in found.groupBy("status").count().collect()}
    tables = {s: read_snapshot(spark, path) for s, path in quality.checked_tables(spark, name, odd_dir).items()}
    assert counts == {s: rows.count() for s, rows in tables.items()} and min(counts.values()) > 0
    assert tables["valid"].filter("reason is not null").isEmpty() and tables["quarantined"].filter("reason is null").isEmpty()
    assert len(tables["quarantined"].columns) > len(found.columns) and key in tables["quarantined"].columns
