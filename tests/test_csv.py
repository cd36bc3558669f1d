"""CSV exports: parsing rules, a brute-force parser, sinks and tables."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
import uuid

import pytest
from pyspark.sql import functions as F

from batchlens.schema import BATCH_COLUMNS, BATCH_SCHEMA, BATCH_VERSION_SCHEMA
from batchlens.sources import csv_exports, files
from batchlens.plans import loading
from helpers import multiset

HEADER = ",".join(BATCH_COLUMNS)
GOOD = "7,2024-02-05,Plant_A,M3,Float,7.80,1387.07,89.43,3.25,1.97,0.80,Day,1248.14,439,0.0,0,41.45,Delayed"


def lines_table(spark, lines, export_id=1):
    rows = [(export_id, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "export_id bigint, line_no bigint, line string")


def brute_force(lines_rows):
    """Parse (export_id, line_no, line) rows with Python's csv module."""
    loaded, rejected = [], []
    for export_id, line_no, line in lines_rows:
        text = line[1:] if line.startswith("﻿") else line
        text = text[:-1] if text.endswith("\r") else text
        if text == "" or text == HEADER:
            continue
        fields = next(csv.reader([text]))
        if len(fields) != 18:
            rejected.append((export_id, line_no, line, "field_count"))
            continue
        values, ok = [], True
        for f, field in zip(fields, BATCH_SCHEMA.fields):
            if f == "":
                values.append(None)
                continue
            kind = field.dataType.typeName()
            if kind == "long":
                good = re.fullmatch(r"[+-]?[0-9]+", f) is not None
                values.append(int(f) if good else None)
            elif kind == "double":
                good = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", f) is not None
                values.append(float(f) if good else None)
            elif kind == "date":
                try:
                    good = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f) is not None
                    values.append(dt.date.fromisoformat(f) if good else None)
                except ValueError:
                    good = False
            else:
                good = True
                values.append(f)
            ok = ok and good
        if ok:
            loaded.append(tuple(values))
        else:
            rejected.append((export_id, line_no, line, "bad_value"))
    return loaded, rejected


def test_edge_lines(spark):
    # Export lines made up for the test: marks, breaks, quoting, bad values.
    lines = [
        "﻿" + HEADER + "\r",
        GOOD + "\r",
        "",
        "\r",
        HEADER,
        GOOD.replace("Delayed", '"Delayed"'),
        GOOD.replace("Float", '"Flo,at"'),
        GOOD.replace("Float", '"Fl""oat"'),
        GOOD.replace("Float", " Float\t"),
        GOOD.replace(",439,", ",,"),
        GOOD.replace(",439,", ',"",'),
        GOOD.replace(",439,", ",n/a,"),
        GOOD.replace(",3.25,", ",1.5.2,"),
        GOOD.replace("2024-02-05", "05/02/2024"),
        GOOD.replace("2024-02-05", "2024-02-30"),
        GOOD[:40],
        GOOD + ",extra",
        "#" * 20000,
    ]
    parsed = csv_exports.parse_exports(lines_table(spark, lines)).orderBy("line_no").collect()
    reasons = {r.line_no: r.reason for r in parsed}
    assert 1 not in reasons and 3 not in reasons and 4 not in reasons and 5 not in reasons
    assert [reasons[i] for i in (2, 6, 7, 8, 9, 10, 11)] == [None] * 7
    assert [reasons[i] for i in (12, 13, 14, 15)] == ["bad_value"] * 4
    assert [reasons[i] for i in (16, 17, 18)] == ["field_count"] * 3
    by_no = {r.line_no: r for r in parsed}
    assert by_no[6].shipment_status == "Delayed"
    assert by_no[7].glass_type == "Flo,at"
    assert by_no[8].glass_type == 'Fl"oat'
    assert by_no[9].glass_type == " Float\t"
    assert by_no[10].produced_units is None and by_no[11].produced_units is None
    assert by_no[2].production_date == dt.date(2024, 2, 5) and by_no[2].produced_units == 439


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_matches_brute_force(spark, data_root, folder):
    exports = spark.read.parquet(f"{data_root}/{folder}/batch_exports.parquet")
    want_loaded, want_rejected = brute_force([tuple(r) for r in exports.collect()])
    parsed = csv_exports.parse_exports(exports)
    got_loaded = csv_exports.loaded_rows(parsed).collect()
    got_rejected = csv_exports.quarantined_lines(parsed).collect()
    assert multiset(got_loaded) == multiset(want_loaded)
    assert multiset(got_rejected) == multiset(want_rejected)


def test_inferred_types(spark):
    lines = [HEADER, GOOD, GOOD.replace(",439,", ",n/a,")]
    schema = csv_exports.infer_schema(lines_table(spark, lines))
    types = {f.name: f.dataType.typeName() for f in schema.fields}
    assert types["batch_id"] == "long" and types["thickness_mm"] == "double"
    assert types["production_date"] == "date" and types["produced_units"] == "string"
    rows = csv_exports.scan_exports(lines_table(spark, lines), schema=None).collect()
    assert len(rows) == 2


def test_csv_round_trip_keeps_every_value(spark, odd, scratch):
    df = spark.read.parquet(f"{odd}/batches.parquet")
    path = f"{scratch}/csv-{uuid.uuid4().hex}"
    files.write_csv(df, path)
    with pytest.raises(Exception):
        files.write_csv(df, path)  # a written folder is never overwritten
    back = files.read_csv(spark, path, BATCH_VERSION_SCHEMA)
    assert back.schema == BATCH_VERSION_SCHEMA
    assert back.count() == df.count()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    tricky = spark.createDataFrame(
        [(1, " a\t", "", 1.0000000000000002, dt.datetime(2024, 1, 1, 0, 0, 0, 123456), float("nan")),
         (2, None, None, None, None, None)],
        "id bigint, t string, e string, d double, ts timestamp_ntz, n double")
    p2 = f"{scratch}/csv-{uuid.uuid4().hex}"
    files.write_csv(tricky, p2)
    rows = sorted(files.read_csv(spark, p2, tricky.schema).collect(), key=lambda r: r.id)
    assert rows[0].t == " a\t" and rows[0].e == "" and rows[0].d == 1.0000000000000002
    assert rows[0].ts.microsecond == 123456 and math.isnan(rows[0].n)
    assert rows[1].t is None and rows[1].e is None and rows[1].d is None


def test_csv_table_holds_one_copy_of_any_text(spark, scratch):
    texts = ["a\nb", "", None, "x\r\ny", "\r", ' "q" , ', "\\", '\\"', "#c", '""', "\n", "null", "\x00", "\u2028", '"a', "\ufeff", " "]
    df = spark.createDataFrame([(t, i, t) for i, t in enumerate(texts)] + [(None, None, None)], "a string, n long, b string")
    name = f"csv_{uuid.uuid4().hex[:8]}"
    for rows in (df, df.union(df), df.limit(0), df):   # every write replaces the one before
        assert multiset(files.replace_csv(rows, name, f"{scratch}/{name}").collect()) == multiset(rows.collect())
        assert spark.table(name).count() == rows.count()


@pytest.mark.parametrize("job", [loading.csv_write, loading.table_replace])
def test_second_run_replaces_the_first(spark, sf0001, job):
    batches = spark.read.parquet(f"{sf0001}/batches.parquet")
    name = f"again_{uuid.uuid4().hex[:8]}"
    job(spark, sf0001, name)
    assert multiset(job(spark, sf0001, name).collect()) == multiset(batches.collect())
    assert spark.table(name).count() == batches.count()


def test_missing_csv_raises(spark, scratch):
    with pytest.raises(Exception):
        files.read_csv(spark, f"{scratch}/nothing-{uuid.uuid4().hex}", BATCH_SCHEMA).count()


def test_replace_table_keeps_only_last_load(spark, sf0001, scratch):
    df = spark.read.parquet(f"{sf0001}/batches.parquet")
    name = f"t_{uuid.uuid4().hex[:8]}"
    path = f"{scratch}/tables/{name}"
    assert files.replace_table(df.limit(1000), name, path).count() == 1000
    assert files.replace_table(df.limit(3), name, path).count() == 3


def test_ensure_table_keeps_first_rows_and_fails_without_source(spark, data_root, scratch):
    name = f"p_{uuid.uuid4().hex[:8]}"
    location = f"{scratch}/tables/{name}"
    first = loading.ensure_production_table(
        spark, f"{data_root}/sf0.001/batch_exports.parquet", name, location).count()
    second = loading.ensure_production_table(
        spark, f"{data_root}/sf0.01/batch_exports.parquet", name, location).count()
    assert first == second
    # A new session's catalog forgets the table; the stored copy is kept.
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    with pytest.raises(Exception):
        loading.ensure_production_table(spark, f"{scratch}/missing.parquet", name, location)


def test_load_replaces_production_table(spark, data_root, scratch):
    name = f"prod_{uuid.uuid4().hex[:8]}"
    exports = spark.read.parquet(f"{data_root}/sf0.01/batch_exports.parquet")
    n = loading.load_exports(spark, exports, name, f"{scratch}/{name}").count()
    assert n == loading.csv_scan(spark, f"{data_root}/sf0.01").count()
    three = exports.where(F.col("line_no") <= 4)
    assert loading.load_exports(spark, three, name, f"{scratch}/{name}").count() == 3
    assert spark.table(f"{name}_quarantine").count() == 0


def test_upsert_exports_win_and_is_idempotent(spark, sf001):
    merged = loading.batch_upsert(spark, sf001)
    rows = {r.batch_id: r for r in merged.collect()}
    assert len(rows) == merged.count()
    parsed = csv_exports.parse_exports(spark.read.parquet(f"{sf001}/batch_exports.parquet"))
    loaded = parsed.where(F.col("reason").isNull() & F.col("batch_id").isNotNull()).collect()
    best = {}
    for r in loaded:
        if r.batch_id not in best or (r.export_id, r.line_no) > (best[r.batch_id].export_id, best[r.batch_id].line_no):
            best[r.batch_id] = r
    for bid, r in best.items():
        assert rows[bid].source == "exports"
        assert rows[bid].produced_units == r.produced_units
    stored = spark.read.parquet(f"{sf001}/batches.parquet").select("batch_id").distinct().count()
    assert len(rows) == len(set(best) | {r.batch_id for r in spark.read.parquet(f"{sf001}/batches.parquet").select("batch_id").distinct().collect()})
    assert sum(1 for r in rows.values() if r.source == "batches") == len(rows) - len(best)
    assert stored > 0


def test_long_quoted_junk_and_quotes_inside_fields(spark):
    # Made-up lines: junk after an open quote, and a quote in the middle of a field.
    pane = GOOD.replace(",Float,", ',5" pane,') if ",Float," in GOOD else GOOD.replace(GOOD.split(",")[4], '5" pane')
    rows = {r.line_no: r for r in csv_exports.parse_exports(
        lines_table(spark, [HEADER, '"' + "x" * 20_000, pane, GOOD + ",more"])).collect()}
    assert [rows[n].reason for n in (2, 3, 4)] == ["field_count", None, "field_count"]
    assert rows[3].glass_type == '5" pane'


def test_managed_table_is_replaced_and_kept(spark, sf0001, scratch):
    df = spark.read.parquet(f"{sf0001}/batches.parquet")
    name = f"managed_{uuid.uuid4().hex[:8]}"
    df.limit(5).write.saveAsTable(name)
    assert files.replace_table(df.limit(3), name, f"{scratch}/tables/{name}").count() == 3
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_before_")]
    assert len(kept) == 1 and spark.table(kept[0]).count() == 5
