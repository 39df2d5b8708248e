"""Ingest and upsert: nothing is lost, and neither file layout nor batches change the result."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from pricebands.plans.ingest import infer_csv_types, load_csv_files, typed_feed
from pricebands.sources import csv_files, ingest, upsert
from pricebands.sources.csv_files import SCHEMAS, header_files, infer_types, read_csv
from pricebands.sources.tables import HISTORY, current_history, read_table
from pricebands.sources.versions import current_version

INPUTS = "7,1,2,3,4,0.5,NaN,,-99,1e3,0,1,4,3,18,5"  # made-up values of product_id to month
REQUEST_NAMES = [f.split()[0] for f in SCHEMAS["price_requests"].split(", ")]


def in_force(spark, folder):
    return spark.read.parquet(current_version(spark, str(folder)))


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("kind, note, end", [
    ("plain", 'says "{}", twice', "\n"), ("plain", "{}", "\r\n"), ("quoted", 'one\n\n"{}",\n2,"', "\n"), ("quoted", "{}\n", "\r\n"),
    ("loose", "one\n{}", "\n")])
def test_csv_records_may_cross_blocks(spark, tmp_path, small_blocks, kind, note, end):
    # Made-up notes with quotes and line breaks; 150-byte blocks cut records and fields anywhere.
    r = random.Random(3)
    rows = [(i, note.format("x" * r.randrange(1, 60)) if i % 3 else None) for i in range(90)]
    lines = ["id,note", *(f"{i}," + ("" if n is None else '"' + n.replace('"', '""') + '"') for i, n in rows)]
    if kind == "loose":
        lines.append('90,5" wide')
        rows.append((90, '5" wide'))
    (tmp_path / "a.csv").write_text(end.join(lines) + end, newline="")
    assert [k for _, k in header_files(spark, str(tmp_path))] == [kind]
    got = read_csv(spark, str(tmp_path), "id long, note string")
    assert sorted(map(tuple, got.collect())) == [(i, n, None) for i, n in rows]
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5


def test_types_fit_all_text(spark, tmp_path):
    # Made-up columns, named for the type that fits them, and for what spoils another.
    columns = {
        "bigint": ["1", "-9223372036854775808", "+7", ""], "double_for_size": ["1", "9223372036854775808", "2", "3"],
        "double": ["1.5", "-.5e-3", "Infinity", "NaN"], "double_for_missing": ["", "NaN", "", ""],
        "date": ["2024-02-29", "", "2023-01-01", "2023-12-31"], "string_for_day": ["2023-02-29", "2024-02-29", "", ""],
        "timestamp": ["2024-02-29 01:02:03.000004", "2024-02-29", "", "2024-03-01T10:00:00"], "string_for_hour": ["2024-02-29 25:00:00", "", "", ""],
        "string_for_space": [" 1", "2", "3", "4"], "string_for_mix": ["2024-02-29", "1", "", ""], "string_for_break": ['"1\n"', "2", "3", "4"]}
    rows = [",".join(x) for x in zip(*columns.values())]
    for name, parts in {"one": [rows], "many": [rows[2:], [], rows[:1], rows[1:2]]}.items():
        (tmp_path / name).mkdir()
        for i, part in enumerate(parts):
            (tmp_path / name / f"{i}.csv").write_text("\n".join([",".join(columns), *part]) + "\n")
    want = [(n, n.split("_")[0], sum(v in ("", "NaN") for v in values)) for n, values in columns.items()]
    assert infer_types(spark, str(tmp_path / "one")) == want == infer_types(spark, str(tmp_path / "many"))
    report = infer_csv_types(spark, str(tmp_path), str(tmp_path / "out"), ["one", "many"]).collect()
    assert [tuple(r) for r in report] == [(t, i, *w) for t in ("one", "many") for i, w in enumerate(want, 1)]
    loaded = in_force(spark, tmp_path / "out" / "many")
    assert [kind for _, kind in loaded.dtypes] == [kind for _, kind, _ in want]
    assert loaded.count() == 4 and loaded.where("double is null").count() == 1 and loaded.where("timestamp is not null").count() == 3


def test_files_are_searched_for_quotes_once(spark, tmp_path, monkeypatch):
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "a.csv").write_text("id,note\n1,x\n")
    asked = []
    monkeypatch.setattr(csv_files, "header_files", lambda *a: asked.append(a) or header_files(*a))
    infer_csv_types(spark, str(tmp_path), str(tmp_path / "out"), ["one"])
    assert len(asked) == 1
    assert [tuple(r) for r in in_force(spark, tmp_path / "out" / "one").collect()] == [(1, "x")]


def test_csv_records_are_typed_or_set_aside(spark, tmp_path):
    # Made-up records: sound ones, then one for each way to be unusable.
    names = ",".join(REQUEST_NAMES)
    for name in ("price_history", "price_requests", "submission_template"):
        (tmp_path / name).mkdir()
    time = "2024-05-03 01:02:03.000004"
    lines = [names, f"1,2024-05-03,{INPUTS},{time}", f'"2",2024-05-03,{INPUTS},{time}', f"3,2024-02-30,{INPUTS},{time}",
             f",2024-05-03,{INPUTS},{time}", f"5,2024-05-03,{INPUTS}", f"6,2024-05-03,{INPUTS},{time},9",
             f"x,2024-05-03,{INPUTS},{time}", f'8,"2024-\n05",{INPUTS},{time}']
    (tmp_path / "price_requests" / "a.csv").write_text("\n".join(lines) + "\n")
    turned = list(reversed(f"9,2024-05-03,{INPUTS},{time}".split(",")))
    (tmp_path / "price_requests" / "b.csv").write_text(",".join(reversed(REQUEST_NAMES)) + "\n" + ",".join(turned) + "\n")
    (tmp_path / "price_history" / "a.csv").write_text(names + ",price_p05,price_p95\n")
    (tmp_path / "submission_template" / "a.csv").write_text("price_p95,row_id,price_p05\n1.0,1,0.0\n")

    assert load_csv_files(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
    good = {r["row_id"]: r for r in in_force(spark, tmp_path / "out" / "price_requests").collect()}
    bad = in_force(spark, tmp_path / "out" / "price_requests-quarantine").collect()
    assert sorted(good) == [1, 2, 9]
    assert good[1].asDict() | {"row_id": 9} == good[9].asDict()
    assert (good[1]["precpt"], good[1]["avg_temperature"], good[1]["avg_wind_level"]) == (None, None, 1000.0)
    assert good[1]["loaded_at"].microsecond == 4 and good[1]["month"] == 5
    assert sorted(r["reason"] for r in bad) == ["invalid dt", "invalid dt", "invalid row_id", "null row_id",
                                                "wrong number of fields", "wrong number of fields"]
    template = in_force(spark, tmp_path / "out" / "submission_template").first()
    assert template.asDict() == {"row_id": 1, "price_p05": 0.0, "price_p95": 1.0}


@pytest.mark.parametrize("files", [1, 5])
def test_csv_history_equals_the_parquet_one(spark, data_dir, tmp_path, files):
    raw = read_table(spark, f"{data_dir}/odd", HISTORY)
    as_text = raw.withColumn("loaded_at", F.date_format("loaded_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    as_text.repartition(files).write.option("header", True).csv(str(tmp_path / "csv"))
    got, bad = ingest.split_feed(read_csv(spark, str(tmp_path / "csv"), SCHEMAS[HISTORY]))
    want, unusable = ingest.split_feed(raw)
    assert bad.count() == unusable.count() and got.schema.simpleString() == want.schema.simpleString()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_keeps_or_sets_aside_every_row(spark, data_dir, tmp_path):
    for _ in range(2):  # a rerun replaces the output
        good = ingest.ingest_history(spark, f"{data_dir}/odd", str(tmp_path / "t"), str(tmp_path / "q"))
    raw = read_table(spark, f"{data_dir}/odd", HISTORY)
    assert good.count() + in_force(spark, tmp_path / "q").count() == raw.count()
    assert good.where("dt is null or row_id is null or isnan(price_p05)").count() == 0


def test_upsert_ignores_batches_order_and_replays(spark, data_dir, tmp_path):
    feed = typed_feed(read_table(spark, f"{data_dir}/odd", HISTORY))
    table = str(tmp_path / "table")
    for part in (2, 0, 1, 0):
        upsert.merge_batch(spark, table, feed.where(F.pmod(F.hash("loaded_at", "row_id"), F.lit(3)) == part))
    got, want = upsert.read_current(spark, table), current_history(spark, f"{data_dir}/odd")
    want = want.select(got.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_merges_rewrite_the_table_only_now_and_then(spark, tmp_path):
    table, batches = str(tmp_path / "current"), 12
    rows = spark.range(0, batches * 500, 1, 2).select(F.col("id").alias("row_id"), F.timestamp_seconds("id").alias("loaded_at"))
    for n in range(batches):
        upsert.merge_batch(spark, table, rows.where((F.col("row_id") / 500).cast("int") == n))
    written = sum(spark.read.parquet(str(folder)).count() for folder in (tmp_path / "current").iterdir())
    assert written <= 3 * rows.count()
    assert upsert.read_current(spark, table).exceptAll(rows).isEmpty()
    assert upsert.read_current(spark, table).count() == rows.count()


def test_a_row_is_found_only_under_its_latest_date(spark, tmp_path):
    table, fields = str(tmp_path / "current"), "row_id long, loaded_at timestamp, dt date"
    days = [datetime.date(2024, 3, d) for d in (1, 2)]
    first = [(i, datetime.datetime(2024, 3, 3), days[0]) for i in range(3)]
    upsert.merge_batch(spark, table, spark.createDataFrame(first, fields))
    upsert.merge_batch(spark, table, spark.createDataFrame([(1, datetime.datetime(2024, 3, 4), days[1])], fields))
    for day, version, want in ((days[0], 1, [0, 1, 2]), (days[0], 2, [0, 2]), (days[1], 2, [1])):
        wanted = spark.createDataFrame([(day,)], "dt date")
        found = upsert.read_matching(spark, table, wanted, version, ["row_id", "loaded_at", "dt"])
        assert sorted(r.row_id for r in found.collect()) == want
