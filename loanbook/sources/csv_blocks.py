"""Records of large quoted CSV files, each file read by many tasks.

A line break inside quotes belongs to its field, so where a block of a file
begins can't be told from the block alone. It can from the number of quotes
before it: with an odd number, the block begins inside a quoted field.

1. Quotes are counted per block, and summed up over the earlier blocks of a file.
2. Every block is read again and its lines are joined into whole records.
3. What a block's border cuts through is put together from both sides: one piece
   or two a block, so little is shuffled.

A quote inside a field must be doubled and the field quoted, as RFC 4180 has it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.sources.store import intermediate

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package


def _lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """(path, start, line) with the block each line begins in. The session of its own
    cuts files by size only, so that both readings find the same blocks."""
    own = spark.newSession()
    own.conf.set("spark.sql.files.minPartitionNum", "1")
    own.conf.set(SPLIT_BYTES, spark.conf.get(SPLIT_BYTES))
    return own.read.option("lineSep", "\n").text(list(files)).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))


def _joined_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of (block, inside, begins_file, line), with the lines of a block in order.

    ``piece`` is 0 for a whole record, 1 for the end of one that began in an earlier
    block (or all of a block inside one), and 2 for the beginning of one that goes on.
    """
    def out(block: int, piece: np.ndarray, records: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"block": pa.array(np.full(len(records), block)), "piece": pa.array(piece.astype(np.int32)), "record": records})

    block, rest, inside, continued, header = None, None, False, False, False

    def left() -> Iterator[pa.RecordBatch]:
        if rest is not None and len(rest):
            yield out(block, np.array([1 if continued else 2]), pa.array(["\n".join(rest.to_pylist())]))

    for batch in batches:
        blocks = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])).tolist() if len(blocks) else []
        for a, b in zip(cuts, [*cuts[1:], len(blocks)]):
            if blocks[a] != block:
                yield from left()
                block, rest = int(blocks[a]), None
                inside = continued = batch.column(1)[a].as_py()
                header = batch.column(2)[a].as_py()
            lines = batch.column(3).slice(a, b - a)
            quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy())
            ends = np.flatnonzero((quotes + inside) % 2 == 0) + 1
            inside = bool((quotes[-1] + inside) % 2)
            before = 0 if rest is None else len(rest)
            lines = lines if rest is None else pa.concat_arrays([rest, lines])
            if len(ends):
                offsets = np.append(0, ends + before)
                records = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), "\n")
                piece = np.zeros(len(records))
                piece[0], continued = continued, False
                if header:
                    records, piece, header = records.slice(1), piece[1:], False
                yield out(block, piece, records)
                lines = lines.slice(int(offsets[-1]))
            rest = lines
    yield from left()


def csv_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """(path, record) for each record of headed quoted CSV files, without headers and blank lines.

    Lines may end in ``\\n`` or ``\\r\\n``. A file whose quotes don't pair up fails the job.
    """
    lines = _lines(spark, files)
    block = F.xxhash64("path", "start")
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = intermediate(lines.groupBy("path", "start").agg(F.sum(quotes).alias("quotes"))
                          .withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
                          .withColumn("block", block), "csv-blocks")
    odd = blocks.groupBy("path").agg(F.sum("quotes").alias("quotes")).where("quotes % 2 = 1").first()
    if odd:
        raise ValueError(f"{odd['path']} has a quote without its partner")

    # One row a block of the files (128 MB by default), so a petabyte has some 8 million.
    about = F.broadcast(blocks.select("block", "inside", (F.col("start") == 0).alias("begins_file")))
    found = (lines.select(block.alias("block"), "line").join(about, "block").select("block", "inside", "begins_file", "line")
             .mapInArrow(_joined_lines, "block long, piece int, record string")
             .join(F.broadcast(blocks.select("block", "path", "start")), "block"))
    # Of one block, the end of an earlier record comes before the beginning of the next one.
    order = Window.partitionBy("path").orderBy("start", "piece")
    cut = found.where("piece > 0").withColumn("nth", F.count_if(F.col("piece") == 2).over(order))
    pieces = F.sort_array(F.collect_list(F.struct("start", "piece", "record")))
    mended = cut.groupBy("path", "nth").agg(F.array_join(F.transform(pieces, lambda p: p["record"]), "\n").alias("record"))
    records = found.where("piece = 0").select("path", "record").union(mended.select("path", "record"))
    return records.withColumn("record", F.regexp_replace("record", "\r$", "")).where("record <> ''")
