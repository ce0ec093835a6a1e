"""Large quoted CSV files, cut into blocks of a few kB, against Python's csv module."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from loanbook.sources.csv import read_raw_csv
from loanbook.sources.csv_blocks import csv_records


@pytest.fixture()
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def written(folder, name, rows, line_end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as fh:
        csv.writer(fh, lineterminator=line_end).writerows([["id", "desc", "term"], *rows])


def made_up_rows(seed, n):
    """Fields made up for the test: quotes, line breaks, commas, and some fields longer than several blocks."""
    draw = random.Random(seed)
    parts = ['"', '""', "\n", "\r\n", ",", " x", "é", "\n\n", "word", '",\n"', ""]
    long = [[str(n), '",\n' * 4000, "a"], [str(n + 1), "\n" * 9000, '"'], [str(n + 2), "b" * 9000 + "\n", ""]]
    rows = [[str(i), "".join(draw.choices(parts, k=draw.randrange(9))), draw.choice(["36", "", "\n"])] for i in range(n)] + long
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_survive_every_cut(spark, scratch_dir, small_blocks, line_end):
    files = {f"{k}.csv": made_up_rows(k, 700) for k in range(3)} | {"small.csv": [["1", "a\nb", "c"]]}
    for name, rows in files.items():
        written(scratch_dir, name, rows, line_end)
    found = read_raw_csv(spark, scratch_dir, ["id", "desc", "term", "source_file"])
    assert sorted(map(tuple, found.collect())) == sorted((*r, name) for name, rows in files.items() for r in rows)


def test_a_large_file_is_read_by_many_tasks(spark, scratch_dir, small_blocks):
    written(scratch_dir, "a.csv", [[str(i), "two\nlines", "36"] for i in range(3000)])
    records = csv_records(spark, [f"{scratch_dir}/a.csv"])
    assert records.select(F.spark_partition_id()).distinct().count() > 10


def test_unpaired_quotes_fail(spark, scratch_dir, small_blocks):
    written(scratch_dir, "a.csv", [[str(i), "x", "36"] for i in range(500)])
    with open(f"{scratch_dir}/a.csv", "a") as fh:
        fh.write('1,"never closed,36\n')
    with pytest.raises(ValueError, match="quote"):
        read_raw_csv(spark, scratch_dir, ["id"])
