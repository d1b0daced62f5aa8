"""Writers: partitions replaced on rerun, whole reports replaced, versions never lost."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.sources import sinks

T = dt.datetime(2026, 9, 21, 9, 0)


def snapshot_rows(spark, rows):
    data = [(r, d, "soap", "Soap 1kg", "Soap", "1kg", Decimal(p), Decimal(p), None, T) for r, d, p in rows]
    return spark.createDataFrame(data, schemas.SNAPSHOT)


def test_snapshot_table_rerun_replaces_partitions(spark, tmp_path):
    path = str(tmp_path / "snapshots")
    d1, d2 = dt.date(2026, 9, 14), dt.date(2026, 9, 21)
    sinks.write_snapshot_table(snapshot_rows(spark, [("a", d1, "1"), ("a", d2, "2"), ("b", d2, "3")]), path)
    sinks.write_snapshot_table(snapshot_rows(spark, [("a", d2, "9")]), path)
    sinks.write_snapshot_table(snapshot_rows(spark, [("a", d2, "9")]), path)
    got = sorted((r.retailer, r.snapshot_date, str(r.list_price)) for r in sinks.read_snapshot_table(spark, path).collect())
    assert got == [("a", d1, "1.00"), ("a", d2, "9.00"), ("b", d2, "3.00")]


def test_snapshot_partition_without_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "snapshots")
    day = dt.date(2026, 9, 14)
    both = snapshot_rows(spark, [("a", day, "1"), ("b", day, "3")])
    sinks.write_snapshot_table(both, path, both.select("retailer", "snapshot_date"))
    sinks.write_snapshot_table(both.limit(0), path, both.where("retailer = 'a'").select("retailer", "snapshot_date"))
    assert [r.retailer for r in sinks.read_snapshot_table(spark, path).collect()] == ["b"]


def test_report_is_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "report")
    change = lambda r: (r, "soap", "Soap", "1kg", "price", "1.00", "2.00", None, T, T)
    first = spark.createDataFrame([change("a"), change("b")], schemas.CHANGES)
    pivot = first.groupBy("retailer", "keyword").count()
    summary = first.groupBy("retailer", "attr_changed").count()
    sinks.sink_change_report(first, pivot, summary, path)
    second = spark.createDataFrame([change("b")], schemas.CHANGES)
    sinks.sink_change_report(second, second.groupBy("retailer", "keyword").count(),
                             second.groupBy("retailer", "attr_changed").count(), path)
    detail = sinks.read_change_detail(spark, path)
    assert [r.retailer for r in detail.collect()] == ["b"]
    csv = spark.read.option("header", "true").csv(f"{path}/detail_csv")
    assert csv.count() == 1 and sorted(csv.columns) == sorted(schemas.CHANGE_COLUMNS)
    stored = [str(x) if x is not None else None for x in detail.first()]
    assert [r for r in csv.select(*schemas.CHANGE_COLUMNS).first()][:3] == stored[:3]


def test_exported_text_reads_back_unchanged(spark, tmp_path):
    # Titles with odd characters, made up for the test.
    texts = ['a,b "c"', "line\nbreak\r\nand\rmore", " outer\t", "back\\slash\\", '\\"', "", "é😀", "null", "#x", '"', None]
    rows = spark.createDataFrame([(t, r, t, i) for i, t in enumerate(texts) for r in ("a", "b: 50%/c")], "title string, retailer string, brand string, n int")
    retailers = ["a", "b: 50%/c", "quiet = é/1%"]
    sinks.export_text(rows, str(tmp_path / "out"), retailers)
    got = sinks.read_text(spark, str(tmp_path / "out"), rows.schema)
    assert sorted(got.collect(), key=str) == sorted(rows.collect(), key=str)
    folders = list((tmp_path / "out").glob("retailer=*"))
    assert len(folders) == 3
    quiet = [f.read_text() for folder in folders if "quiet" in folder.name for f in folder.glob("*.csv")]
    assert quiet == ["title,brand,n\n"]
    # The next export leaves nothing of this one.
    sinks.export_text(rows.where("retailer = 'a' and n = 0"), str(tmp_path / "out"), retailers)
    assert [r.n for r in sinks.read_text(spark, str(tmp_path / "out"), rows.schema).collect()] == [0]
    assert len(list((tmp_path / "out").glob("retailer=*"))) == 3


def test_outbox_rerun_replaces_its_run_only(spark, tmp_path):
    path = str(tmp_path / "outbox")
    msg = spark.createDataFrame([("change", "a", "CI a: 21-Sep-26", 3, "<table></table>")],
                                "kind string, topic string, subject string, item_count bigint, body_html string")
    sinks.sink_outbox(msg, path, "r1")
    sinks.sink_outbox(msg, path, "r2")
    sinks.sink_outbox(msg.withColumn("item_count", F.lit(4).cast("bigint")), path, "r2")
    assert sinks.read_outbox(spark, path, "r1").count() == 1
    again = sinks.read_outbox(spark, path, "r2").collect()
    assert len(again) == 1 and again[0].item_count == 4
    sinks.sink_outbox(msg.limit(0), path, "r2")
    assert sinks.read_outbox(spark, path, "r2").count() == 0
    assert sinks.read_outbox(spark, path, "r1").count() == 1


def test_history_versions_keep_the_previous_one(spark, tmp_path):
    base = str(tmp_path / "history")
    row = ("x\n", "1 d", dt.date(2026, 9, 20), "u", "A", "pa", 1, T)
    one = spark.createDataFrame([row], schemas.POST_HISTORY)
    two = spark.createDataFrame([row, row], schemas.POST_HISTORY)
    assert sinks.sink_post_history(one, base) == 1
    assert sinks.sink_post_history(two, base) == 2
    assert sinks.read_post_history_version(spark, base).count() == 2
    assert sinks.read_post_history_version(spark, base, before=2).count() == 1
    # A folder without its completion marker is not a version, nor does it hide an earlier attempt.
    for name in ("version=3-1", "version=2-2"):
        (tmp_path / "history" / name).mkdir()
        (tmp_path / "history" / name / "part-0.parquet").write_bytes(b"incomplete")
    assert sinks.history_versions(spark, base) == [1, 2]
    assert sinks.read_post_history_version(spark, base).count() == 2
    assert sinks.sink_post_history(one, base, 2) == 2
    assert sinks.read_post_history_version(spark, base).count() == 1
