"""Raw loan files as headed CSV, every field read as text.

Quoted fields may hold commas, doubled quotes and line breaks. Spark's own reader
takes such a file as one task. That suits files of up to one split
(``spark.sql.files.maxPartitionBytes``); larger ones are read by many tasks, see
``loanbook.sources.csv_blocks``. The rows are the same. The staging scan returns
empty fields as the empty string, never NULL.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.schema import RAW_COLUMNS, RAW_SCHEMA
from loanbook.sources.csv_blocks import SPLIT_BYTES, csv_records
from loanbook.sources.store import _fs_and_path

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return tuple(next(csv.reader([(lines.readLine() or "").removeprefix("\ufeff")]), []))
    finally:
        lines.close()


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str] = tuple(RAW_COLUMNS)) -> DataFrame:
    """``columns`` of all headed raw loan files under ``path``, with an empty field as the empty string.

    Fields go by each file's own header, so column order may differ between files
    and further columns are ignored. Files with equal headers are read together. A
    missing column fails the job, but for source_file: it is then the file's name.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length").collect()
    if not found:
        raise ValueError(f"no files under {path}")
    split_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(SPLIT_BYTES))
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for name, length in sorted(map(tuple, found)):
        groups.setdefault((_header(spark, name), length > split_bytes), []).append(name)
    parts = [spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))]
    for (names, is_large), files in groups.items():
        missing = sorted(set(columns) - set(names) - {"source_file"})
        if missing:
            raise ValueError(f"{files[0]} lacks {', '.join(missing)}")
        places = [f"_{i}" for i in range(len(names))]  # header names may clash or repeat
        schema = ", ".join(f"{p} string" for p in places)
        if is_large:
            rows = csv_records(spark, files).select(F.col("path").alias("file"), F.from_csv("record", schema, CSV_OPTIONS).alias("row")).select("file", "row.*")
        else:
            rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(files).withColumn("file", F.col("_metadata.file_path"))
        own = {c: F.coalesce(F.col(places[names.index(c)]), F.lit("")) if c in names
               else F.element_at(F.split("file", "/"), -1) for c in columns}
        parts.append(rows.select(*[value.alias(c) for c, value in own.items()]))
    return reduce(DataFrame.union, parts)


def stream_raw_csv(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw loan files under ``path`` as a stream with the fixed all-text schema.

    Unlike the staging scan, a blank field stays NULL here: the stream feeds
    cleaning directly, which treats a blank field as missing, exactly as it
    does for the raw table. A file whose header differs from the schema fails the job.
    """
    reader = (spark.readStream.schema(RAW_SCHEMA).options(**CSV_OPTIONS)
              .option("enforceSchema", "false").option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path).select(*RAW_COLUMNS)


CSV_STAGING_SCAN_SQL = "SELECT " + ", ".join(f'COALESCE("{c}", \'\') AS "{c}"' for c in RAW_COLUMNS) + " FROM loan_file"
