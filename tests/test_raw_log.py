"""The imported log must not depend on how its lines are cut into files and blocks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buyagain.operators.cleaning import dedup_first, fill_in_order
from buyagain.schema import ORDER_LINE_SCHEMA
from buyagain.sources.raw_log import import_raw_log, read_quoted

COLUMNS = [c for c in ORDER_LINE_SCHEMA.names if c != "line_seq"]


def made_up_line(i):
    """A made-up order line; every third has no gender, and some texts hold quotes, commas and spaces."""
    city = ['"a ""b"", c"', " Upper ", "", '""', "é"][i % 5]
    row = {"order_id": i // 2, "order_detail_id": i, "customer_id": i % 7, "goods_id": 1, "order_pay_time": "2013-01-02T03:04:05", "batch_date": "2013-01-03"}
    row |= {"customer_city": city, "customer_gender": "" if i % 3 else i % 2, "goods_price": "NaN" if i % 4 == 0 else 1.5}
    return ",".join(str(row.get(c, "")) for c in COLUMNS)


def write_files(folder, lines, cuts):
    os.makedirs(folder)
    for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(lines)])):
        with open(f"{folder}/log-{n:03d}.csv", "w") as out:
            out.write("\n".join([",".join(COLUMNS), *lines[a:b]]) + "\n")


def test_places_do_not_depend_on_files_and_blocks(spark, tmp_path):
    lines = [made_up_line(i) for i in range(900)]
    write_files(tmp_path / "one", lines, [])
    write_files(tmp_path / "many", lines, [1, 2, 300, 300, 650])
    log = import_raw_log(spark, str(tmp_path / "one"), str(tmp_path / "a"))
    whole = log.orderBy("line_seq").collect()
    assert [r["line_seq"] for r in whole] == list(range(1, 901)) and [r["order_detail_id"] for r in whole] == list(range(900))
    assert {r["customer_city"] for r in whole} == {'a "b", c', " Upper ", None, "é"}
    assert {r["goods_price"] for r in whole} == {None, 1.5} and whole[0]["order_pay_time"] == dt.datetime(2013, 1, 2, 3, 4, 5)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        cut = import_raw_log(spark, str(tmp_path / "many"), str(tmp_path / "b"), line_breaks=False)
        assert cut.orderBy("line_seq").collect() == whole
        fill = lambda log: fill_in_order(dedup_first(log, ("order_id",), "line_seq"), ("customer_gender",)).orderBy("line_seq").collect()
        assert fill(cut) == fill(log)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_fields_may_hold_line_breaks(spark, tmp_path):
    lines = [made_up_line(4).replace("é", '"two\nlines"'), made_up_line(1)]
    write_files(tmp_path / "log", lines, [1])
    got = import_raw_log(spark, str(tmp_path / "log"), str(tmp_path / "out")).orderBy("line_seq").collect()
    assert [(r["line_seq"], r["customer_city"]) for r in got] == [(1, "two\nlines"), (2, " Upper ")]


def test_fields_with_line_breaks_are_read_in_blocks(spark, tmp_path):
    """Made-up cities, among them one longer than several blocks and one with a quote outside quotes."""
    cities = ['"two\nlines, ""quoted"""', 'a"b', '"\n\n"', '"' + "long\n" * 900 + '"', "plain", '"x\r\ny"', '"""\n"""']
    lines = [made_up_line(5 * i + 4).replace("é", cities[i % 7]) for i in range(200)]
    write_files(tmp_path / "log", lines, [90])
    whole = import_raw_log(spark, str(tmp_path / "log"), str(tmp_path / "whole")).orderBy("line_seq").collect()
    expected = ['two\nlines, "quoted"', 'a"b', "\n\n", "long\n" * 900, "plain", "x\r\ny", '"\n"']
    assert [(r["line_seq"], r["order_detail_id"], r["customer_city"]) for r in whole] == [(i + 1, 5 * i + 4, expected[i % 7]) for i in range(200)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1700")
    try:
        fields = T.StructType([f for f in ORDER_LINE_SCHEMA.fields if f.name != "line_seq"])
        assert read_quoted(spark, str(tmp_path / "log"), fields).rdd.getNumPartitions() > 50
        assert import_raw_log(spark, str(tmp_path / "log"), str(tmp_path / "cut")).orderBy("line_seq").collect() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_may_end_with_a_carriage_return(spark, tmp_path):
    write_files(tmp_path / "log", [made_up_line(1), made_up_line(2)], [])
    text = (tmp_path / "log" / "log-000.csv").read_text()
    for n, end in enumerate(("\r\n", "\r")):
        os.makedirs(tmp_path / str(n))
        (tmp_path / str(n) / "log.csv").write_bytes(text.replace("\n", end).encode())
        got = import_raw_log(spark, str(tmp_path / str(n)), str(tmp_path / f"out{n}")).orderBy("line_seq").collect()
        assert [(r["line_seq"], r["order_detail_id"], r["batch_date"]) for r in got] == [(i, i, dt.date(2013, 1, 3)) for i in (1, 2)]


def test_a_value_of_another_type_stops_the_import(spark, tmp_path):
    write_files(tmp_path / "log", [made_up_line(1).replace("2013-01-03", "soon")], [])
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        import_raw_log(spark, str(tmp_path / "log"), str(tmp_path / "out"))


def test_an_empty_log_has_no_lines(spark, tmp_path):
    write_files(tmp_path / "log", [], [])
    assert import_raw_log(spark, str(tmp_path / "log"), str(tmp_path / "out")).agg(F.count("*")).first()[0] == 0
