"""Monthly archive and catalog: round trips, month replacement, file order, catalog upkeep."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from barflow.plans.archive_jobs import archive_csv_folder, archive_history_files
from barflow.sources import catalog, layouts
from barflow.sources.archive import BAR_DATA, NullTimeError, compact_months, month_files, scan_archive, \
    scan_flat_archive, write_monthly_archive
from barflow.sources.history_files import history_bad_rows, parse_history_times, valid_history_rows

BAR_SCHEMA = "datetime timestamp_ntz, symbol string, open double, high double, low double, close double, volume double"
# Hand-made rows: four daily bars over three months, one repeated time.
ROWS = [
    (dt.datetime(2021, 2, 1, 1), "EX:ABC", 12.0, 13.0, 11.5, 12.5, 300.0),
    (dt.datetime(2021, 1, 31, 1), "EX:ABC", 11.0, 12.5, 10.5, 12.0, 200.0),
    (dt.datetime(2020, 12, 31, 1), "EX:ABC", 9.0, 10.5, 8.5, 10.0, 50.0),
    (dt.datetime(2021, 1, 1, 1), "EX:ABC", 10.0, 11.5, 9.5, 11.0, 100.0),
    (dt.datetime(2021, 1, 1, 1), "EX:ABB", 10.0, 11.5, 9.5, 11.0, 100.0),
]


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="archive-test-")


def _months(df):
    return sorted((r.year, r.month, r.n) for r in df.groupBy("year", "month").agg(F.count("*").alias("n")).collect())


def test_round_trip_and_manifest(spark, root):
    bars = spark.createDataFrame(ROWS, BAR_SCHEMA)
    manifest = write_monthly_archive(bars, root)
    assert sorted(tuple(r) for r in manifest.collect()) == [
        (2020, "12", "2020/bars_2020_12.csv", 1), (2021, "01", "2021/bars_2021_01.csv", 3),
        (2021, "02", "2021/bars_2021_02.csv", 1)]
    back = scan_archive(spark, root, data_schema=BAR_DATA)
    assert sorted(tuple(r)[:7] for r in back.collect()) == sorted(ROWS)
    assert sorted(d for d in os.listdir(root) if d.startswith("year=")) == ["year=2020", "year=2021"]


def test_each_month_is_one_sorted_file(spark, root):
    write_monthly_archive(spark.createDataFrame(ROWS, BAR_SCHEMA), root)
    folder = os.path.join(root, "year=2021", "month=01")
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "datetime,symbol,open,high,low,close,volume"
    keys = [tuple(line.split(",")[:2]) for line in lines[1:]]
    assert keys == sorted(keys) and [k[1] for k in keys[:2]] == ["EX:ABB", "EX:ABC"]


def test_rewrite_replaces_only_present_months(spark, root):
    write_monthly_archive(spark.createDataFrame(ROWS, BAR_SCHEMA), root)
    write_monthly_archive(spark.createDataFrame([ROWS[1]], BAR_SCHEMA), root)
    assert _months(scan_archive(spark, root, data_schema=BAR_DATA)) == [(2020, "12", 1), (2021, "01", 1),
                                                                       (2021, "02", 1)]
    write_monthly_archive(spark.createDataFrame(ROWS, BAR_SCHEMA), root)
    write_monthly_archive(spark.createDataFrame(ROWS, BAR_SCHEMA), root)
    assert _months(scan_archive(spark, root, data_schema=BAR_DATA)) == [(2020, "12", 1), (2021, "01", 3),
                                                                       (2021, "02", 1)]


def test_null_time_fails_before_writing(spark, root):
    rows = ROWS + [(None, "EX:ABC", 1.0, 1.0, 1.0, 1.0, 1.0)]
    with pytest.raises(NullTimeError):
        write_monthly_archive(spark.createDataFrame(rows, BAR_SCHEMA), root)
    assert os.listdir(root) == []


def test_month_selection_prunes_partitions(spark, root):
    write_monthly_archive(spark.createDataFrame(ROWS, BAR_SCHEMA), root)
    df = scan_archive(spark, root, year=2021, months=["01"], data_schema=BAR_DATA)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "month" in plan
    assert df.count() == 3


# Made-up downloaded history files, including malformed lines.
LINES = [
    ("f1.csv", 0, "datetime,symbol,open,high,low,close,volume,trades"),
    ("f1.csv", 1, "2023-01-02 00:00:00,EX:A,1,2,0.5,1.5,10,7"),
    ("f1.csv", 2, "2023-02-30 00:00:00,EX:A,1,2,0.5,1.5,10,7"),
    ("f1.csv", 3, "2023-01-03,EX:A,1,2,0.5,1.5,x,7"),
    ("f1.csv", 4, ",EX:A,1,2,0.5,1.5,10,7"),
    ("f1.csv", 5, "31/12/2023,EX:A,1,2,0.5,1.5,10,7"),
    ("f2.csv", 0, "symbol,datetime,open,high,low,close,volume"),
    ("f2.csv", 1, "EX:B,2023-01-02 00:00:00,5,6,4,5.5,1"),
    ("f3.csv", 0, "date,symbol,open,high,low,close,volume"),
    ("f3.csv", 1, "2023-01-02,EX:C,1,1,1,1,1"),
    ("f4.csv", 0, "datetime,symbol,open,high,low,close,volume"),
]


def test_history_lines_bind_by_header_and_quarantine(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    valid = {(r.file_name, r.line_no): r for r in valid_history_rows(lines).collect()}
    assert set(valid) == {("f1.csv", 1), ("f1.csv", 3), ("f2.csv", 1)}
    assert valid[("f2.csv", 1)].symbol == "EX:B" and valid[("f2.csv", 1)].open == 5.0
    assert valid[("f1.csv", 3)].volume is None and valid[("f1.csv", 3)].datetime == dt.datetime(2023, 1, 3)
    assert valid[("f2.csv", 1)].trades is None and valid[("f1.csv", 1)].trades == 7
    bad = {(r.file_name, r.line_no): r.reason for r in history_bad_rows(lines).collect()}
    assert bad == {("f1.csv", 2): "bad_time", ("f1.csv", 4): "bad_time", ("f1.csv", 5): "bad_time",
                   ("f3.csv", 1): "no_datetime_column"}
    with pytest.raises(Exception):
        parse_history_times(lines, strict=True).collect()


def test_archive_keeps_other_columns_of_history_files(spark, root):
    # Made-up files; the second run brings other columns than the first.
    archive = os.path.join(root, "archive")
    for lines in ([("a.csv", 0, "vwap,datetime,symbol,close"), ("a.csv", 1, "1.25,2023-01-02,EX:A,1.5"), *LINES],
                  [("b.csv", 0, "datetime,symbol,Adj Close,year"), ("b.csv", 1, "2023-02-02,EX:B,7,FY23")]):
        archive_history_files(spark, spark.createDataFrame(lines, "file_name string, line_no int, line string"), archive)
    assert [name for name, _ in catalog.discover_columns(spark, archive)][8:] == ["vwap", "Adj_Close", "year_"]
    table = catalog.register_table(spark, archive, "extra_db", "bars")
    got = {tuple(r) for r in table.select("symbol", "close", "vwap", "Adj_Close", "year_", "month").collect()}
    assert {("EX:A", 1.5, 1.25, None, None, "01"), ("EX:B", None, None, 7, "FY23", "02")} <= got
    assert scan_archive(spark, archive).filter("symbol = 'EX:A' AND close = 1.5").count() == 3
    spark.sql("DROP TABLE extra_db.bars")


def test_catalog_register_evolve_and_deprecate(spark, root):
    archive = os.path.join(root, "archive")
    write_monthly_archive(spark.createDataFrame(ROWS, BAR_SCHEMA), archive)
    table = catalog.register_table(spark, archive, "test_db", "bars", "mkt_", "first")
    assert table.count() == 5
    assert catalog.registered_partitions(spark, "test_db.mkt_bars").count() == 3
    catalog.register_table(spark, archive, "test_db", "bars", "mkt_", "second")
    comment = spark.sql("DESCRIBE DATABASE test_db").filter(F.col("info_name") == "Comment").first().info_value
    assert comment == "first"
    assert spark.table("test_db.mkt_bars").count() == 5

    newer = spark.createDataFrame([(dt.datetime(2021, 3, 1), "EX:ABC", 1.0, 1.0, 1.0, 1.0, 1.0, 42)],
                                  BAR_SCHEMA + ", trades bigint")
    write_monthly_archive(newer, archive)
    changes = catalog.evolve_schema(spark, "test_db.mkt_bars")
    assert [tuple(r) for r in changes.collect()] == [("trades", "added", "bigint")]
    catalog.register_table(spark, archive, "test_db", "bars", "mkt_")
    t = spark.table("test_db.mkt_bars")
    assert t.count() == 6 and t.filter(F.col("trades").isNotNull()).count() == 1

    moved = os.path.join(root, "moved")
    os.rename(os.path.join(archive, "year=2020", "month=12"), moved)
    status = {(r.year, r.month): r.status for r in catalog.deprecate_missing(spark, "test_db.mkt_bars").collect()}
    assert status[(2020, "12")] == "deprecated" and status[(2021, "01")] == "active"
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES test_db.mkt_bars").collect()}
    assert props[catalog.DEPRECATED_PARTITIONS] == "year=2020/month=12" and props[catalog.DEPRECATED] == "false"
    assert catalog.registered_partitions(spark, "test_db.mkt_bars").count() == 4
    os.rename(moved, os.path.join(archive, "year=2020", "month=12"))
    status = catalog.deprecate_missing(spark, "test_db.mkt_bars").collect()
    assert {r.status for r in status} == {"active"}
    spark.sql("DROP TABLE test_db.mkt_bars")


def test_columns_bind_by_name(spark, root):
    """Files with reordered, missing and unknown columns, as other programs may write them."""
    files = {"year=2021/month=01/a.csv": "close,datetime,symbol\n5.5,2021-01-01 00:00:00,EX:A\n",
             "year=2021/month=02/b.csv": "datetime,symbol,note,close\n2021-02-01 00:00:00,EX:B,hi,7\n", "year=2021/month=02/c.csv": ""}
    flat = {"2021/bars_2021_01.csv": files["year=2021/month=01/a.csv"], "2021/bars_2021_02.csv": files["year=2021/month=02/b.csv"]}
    for folder, layout in (("ours", files), ("flat", flat)):
        for name, text in layout.items():
            os.makedirs(os.path.dirname(os.path.join(root, folder, name)), exist_ok=True)
            with open(os.path.join(root, folder, name), "w") as file:
                file.write(text)
    want = {("EX:A", None, 5.5, 2021, "01"), ("EX:B", None, 7.0, 2021, "02")}
    for rows in (scan_archive(spark, f"{root}/ours", data_schema=BAR_DATA), scan_flat_archive(spark, f"{root}/flat", BAR_DATA)):
        assert {tuple(r) for r in rows.select("symbol", "open", "close", "year", "month").collect()} == want
    everything = scan_archive(spark, f"{root}/ours", data_schema=None)
    assert {(r.symbol, r.note) for r in everything.collect()} == {("EX:A", None), ("EX:B", "hi")}


def test_registered_files_are_not_opened_again(spark, root, monkeypatch):
    archive = os.path.join(root, "archive")
    write_monthly_archive(spark.createDataFrame(ROWS, BAR_SCHEMA), archive)
    monkeypatch.setattr(layouts, "column_types", lambda *_: pytest.fail("a logged file was read"))
    monkeypatch.setattr(layouts, "headers", lambda _, paths: {p: pytest.fail("a logged file was opened") for p in paths})
    assert catalog.discover_columns(spark, archive)[:3] == [("datetime", "timestamp_ntz"), ("symbol", "string"), ("open", "double")]


def test_large_months_spread_in_overall_order(spark, root):
    rows = [(dt.datetime(2021, 1, 1) + dt.timedelta(minutes=i), "EX:HOT", 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(3000)] + ROWS[:1]
    write_monthly_archive(spark.createDataFrame(rows, BAR_SCHEMA).repartition(3), root, max_rows_per_file=500)
    report = {(r.year, r.month): tuple(r)[2:] for r in month_files(spark, root, BAR_DATA).collect()}
    assert report[(2021, "02")] == (1, 1, 0) and report[(2021, "01")][0] >= 5 and report[(2021, "01")][1:] == (3000, 0)
    names = sorted(os.listdir(os.path.join(root, "year=2021", "month=01")))
    times = [line for name in names if name.endswith(".csv") for line in open(os.path.join(root, "year=2021", "month=01", name)).read().split("\n")[1:-1]]
    assert len(times) == 3000 and times == sorted(times)


def test_order_is_checked_across_splits_and_months_are_compacted(spark, root):
    folder = os.path.join(root, "year=2021", "month=01")
    os.makedirs(folder)
    lines = [f"2021-01-{1 + i // 1440:02d} {i // 60 % 24:02d}:{i % 60:02d}:00,EX:A" for i in range(4000)]
    with open(os.path.join(folder, "a.csv"), "w") as file:  # each half is in order, and starts a split of its own
        file.write("\n".join(["datetime,symbol", *lines[2000:], *lines[:2000]]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(-(-os.path.getsize(os.path.join(folder, "a.csv")) // 2)))
    try:
        assert [tuple(r) for r in month_files(spark, root).collect()] == [(2021, "01", 1, 4000, 1)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert compact_months(spark, root) == [(2021, "01")] and compact_months(spark, root) == []
    assert [tuple(r) for r in month_files(spark, root).collect()] == [(2021, "01", 1, 4000, 0)]


def test_compaction_opens_each_header_once(spark, root, monkeypatch):
    folder = os.path.join(root, "year=2021", "month=01")
    os.makedirs(folder)
    for name in ("a", "b"):
        with open(os.path.join(folder, f"{name}.csv"), "w") as file:
            file.write("datetime,symbol\n2021-01-01 00:00:00,EX:A\n")
    opened, headers = [], layouts.headers
    monkeypatch.setattr(layouts, "headers", lambda spark, paths: headers(spark, [opened.append(path) or path for path in paths]))
    assert compact_months(spark, root) == [(2021, "01")]
    assert len(opened) == len(set(opened)) == 2


def test_widen_ladder():
    assert layouts.widen("int", "bigint") == "bigint"
    assert layouts.widen("bigint", "double") == "double"
    assert layouts.widen("double", "string") == "string"
    assert layouts.widen("timestamp_ntz", "double") == "string"
    assert layouts.widen(None, "double") == "double"
