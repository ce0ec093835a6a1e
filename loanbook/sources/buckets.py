"""Tables in buckets by a hash of their key: an update writes only the buckets it changes.

A manifest names each bucket's present folder, with its row count and a checksum
of its rows. An update merges the buckets its keys fall into, writes those whose
rows come out different to a new folder, and leaves the rest to the folders they
are in. The new manifest makes all of it visible at once. If nothing comes out
different, nothing is written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.sources import store

ROWS_A_BUCKET, MOST_BUCKETS = 2_000_000, 50_000
_WRITTEN: set[str] = set()  # bucket folders that this process wrote


class Bucket(NamedTuple):
    path: str
    rows: int
    checksum: Decimal


class Table(NamedTuple):
    """``size`` buckets, of which those with rows are in ``buckets`` by number."""
    size: int
    schema: StructType
    buckets: dict[int, Bucket]


def write_manifest(spark: SparkSession, table: Table, path: str) -> None:
    found = [(number, *bucket) for number, bucket in table.buckets.items()]
    schema = "size int, schema string, buckets array<struct<number int, path string, rows long, checksum decimal(38,0)>>"
    spark.createDataFrame([(table.size, table.schema.json(), found)], schema).coalesce(1).write.mode("overwrite").parquet(path)


def read_manifest(spark: SparkSession, path: str) -> Table:
    row = spark.read.parquet(path).first()
    return Table(row["size"], StructType.fromJson(json.loads(row["schema"])), {b["number"]: Bucket(*b[1:]) for b in row["buckets"]})


def read(spark: SparkSession, table: Table, numbers: Iterable[int] | None = None) -> DataFrame:
    """All rows, or those of the buckets ``numbers``."""
    paths = [table.buckets[n].path for n in (table.buckets if numbers is None else numbers) if n in table.buckets]
    return spark.read.schema(table.schema).parquet(*paths) if paths else spark.createDataFrame([], table.schema)


def _number(key: str, size: int):
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def _written(rows: DataFrame, key: str, size: int, old: dict[int, Bucket], folder: str) -> dict[int, Bucket]:
    """The buckets of ``rows``. Only those that differ from ``old`` are written."""
    numbered = rows.withColumn("bucket", _number(key, size))
    prints = numbered.groupBy("bucket").agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("checksum"))
    now = {r["bucket"]: (r["rows"], r["checksum"]) for r in prints.collect()}
    changed = [n for n, is_now in now.items() if n not in old or old[n][1:] != is_now]
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    if changed:
        some = numbered if len(changed) == len(now) else numbered.where(F.col("bucket").isin(changed))
        some.repartition("bucket").write.partitionBy("bucket").parquet(path)
    new = {n: Bucket(f"{path}/bucket={n}", *now[n]) for n in changed}
    _WRITTEN.update(b.path for b in new.values())
    return {n: new.get(n) or old[n] for n in now}


def _size(table: Table | None, rows: int) -> int:
    """Buckets for a table of ``rows`` rows. It keeps those of ``table`` until it needs more than twice as many."""
    needed = min(MOST_BUCKETS, rows // ROWS_A_BUCKET + 1)
    return table.size if table and needed <= 2 * table.size else needed


def replaced(table: Table | None, rows: DataFrame, key: str, folder: str) -> Table:
    """A table of just ``rows``. Buckets that hold the same rows as in ``table`` stay where they are,
    unless the table has outgrown their number."""
    spark, once = rows.sparkSession, f"{folder.rstrip('/')}/all-{uuid.uuid4().hex}"
    rows.write.parquet(once)  # rows may be costly to make, and are looked at several times
    rows = spark.read.schema(rows.schema).parquet(once)
    size = _size(table, rows.count())
    new = Table(size, rows.schema, _written(rows, key, size, table.buckets if table and table.size == size else {}, folder))
    store.remove(spark, once)
    return new


def upserted(table: Table | None, updates: DataFrame, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
             folder: str) -> Table:
    """``table`` after ``merge(stored rows, updates)``, which must work key by key. A table that
    outgrows its buckets is dealt into more of them, so a bucket stays small enough for one task."""
    if table is None:
        return replaced(None, merge(None, updates), key, folder)
    if _size(table, sum(b.rows for b in table.buckets.values()) + updates.count()) != table.size:
        return replaced(table, merge(read(updates.sparkSession, table), updates), key, folder)
    touched = [r[0] for r in updates.select(_number(key, table.size)).distinct().collect()]
    merged = merge(read(updates.sparkSession, table, touched), updates)
    return Table(table.size, table.schema, table.buckets | _written(merged, key, table.size, table.buckets, folder))


def drop_replaced(spark: SparkSession, folder: str, kept: Iterable[Table]) -> None:
    """Removes the buckets under ``folder`` that this process wrote and no table in ``kept`` uses.
    What earlier runs have replaced isn't touched."""
    used = {b.path for table in kept for b in table.buckets.values()}
    for path in [p for p in _WRITTEN if p.startswith(folder.rstrip("/") + "/") and p not in used]:
        store.remove(spark, path)
        _WRITTEN.discard(path)


def upsert(updates: DataFrame, root: str, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
           version: int | None = None) -> DataFrame:
    """Merges ``updates`` into the table stored at ``root`` and returns it.

    ``version`` numbers the result, as a streaming batch does: if it is there already,
    it is made again from the one before. The version before the new one stays
    readable; buckets that only older ones use are removed if this process wrote them.
    """
    spark, manifests = updates.sparkSession, f"{root.rstrip('/')}/manifest"
    last = store.latest_version(spark, manifests, below=version)
    table = None if last is None else read_manifest(spark, store.version_path(manifests, last))
    new = upserted(table, updates, key, merge, f"{root.rstrip('/')}/data")
    if table is None or new.buckets != table.buckets:
        number = version if version is not None else 0 if last is None else last + 1
        write_manifest(spark, new, store.version_path(manifests, number))
        drop_replaced(spark, f"{root.rstrip('/')}/data", [t for t in (table, new) if t])
    return read(spark, new)


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest version of the table that ``upsert`` keeps at ``root``; without one, no rows."""
    manifests = f"{root.rstrip('/')}/manifest"
    last = store.latest_version(spark, manifests)
    return spark.createDataFrame([], schema) if last is None else read(spark, read_manifest(spark, store.version_path(manifests, last)))
