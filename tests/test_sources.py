"""Readers and writers: declared-schema CSV reads and the sorted score file."""

import glob
import os
import tempfile

import pytest

from buyagain.schema import ORDER_LINE_COLUMNS
from buyagain.sources.tables import read_orders, write_scores
from golden import golden_log


def _csv_of(spark, df, folder):
    text = df.select(*ORDER_LINE_COLUMNS)
    text.coalesce(1).write.mode("overwrite").option("header", True).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"
    ).csv(folder)
    return folder


def test_csv_round_trip_under_declared_schema(spark):
    folder = _csv_of(spark, golden_log(spark), tempfile.mkdtemp(prefix="csv-") + "/log")
    back = read_orders(spark, folder, fmt="csv")
    assert back.columns == ORDER_LINE_COLUMNS
    assert sorted(back.collect()) == sorted(golden_log(spark).collect())


def test_csv_value_that_does_not_fit_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-")
    header = ",".join(ORDER_LINE_COLUMNS)
    # A made-up line whose gender code is written '1.5', which no int column accepts.
    row = ["1", "100", "1", "7", "1", "2013-01-10 09:00:00", "1", "", "1", "", "", "1.5"] + [""] * 12
    with open(os.path.join(folder, "bad.csv"), "w") as f:
        f.write(header + "\n" + ",".join(row) + "\n")
    with pytest.raises(Exception):
        read_orders(spark, folder, fmt="csv").collect()


def test_score_file_is_headed_and_sorted_across_files(spark):
    scores = spark.createDataFrame([(k * 7919 % 1000, k / 1000.0) for k in range(1000)], "customer_id long, result double")
    folder = tempfile.mkdtemp(prefix="scores-") + "/out"
    write_scores(scores.repartition(5), folder)
    keys = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path) as f:
            lines = f.read().splitlines()
        if not lines:
            continue
        assert lines[0] == "customer_id,result"
        keys += [int(line.split(",")[0]) for line in lines[1:]]
    assert keys == sorted(keys) and len(keys) == 1000
    single = tempfile.mkdtemp(prefix="scores-") + "/one"
    write_scores(scores.repartition(5), single, single_file=True)
    assert len(glob.glob(os.path.join(single, "part-*.csv"))) == 1


def test_a_missing_column_fails_the_read(spark, tmp_path):
    path = str(tmp_path / "log")
    golden_log(spark).drop("goods_price").write.parquet(path)
    with pytest.raises(ValueError, match="goods_price"):
        read_orders(spark, path)
