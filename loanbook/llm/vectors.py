"""Embedding vectors as whole numbers, packed for numpy.

Sums, distances and products of whole numbers are exact, so they come out the
same however Spark deals the rows and however often a task is run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.scratch import saved


def whole_vectors(vectors: DataFrame, size: int, scale: int, largest: int) -> DataFrame:
    """(id, vector) of every row of ``vectors`` (id, vector) with exactly ``size``
    components, each turned into floor(scale * component) and packed as int32.

    Null vectors and those with a null, non-finite or, after scaling, larger
    component than ``largest`` are left out. Null and repeated ids stay.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = pc.equal(pc.list_value_length(batch.column(1)), size).fill_null(False)
            batch = batch.filter(right)
            x = np.floor(scale * batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
            fine = (np.abs(x) <= largest).all(axis=1)
            packed = [v.tobytes() for v in x[fine].astype("<i4")]
            yield pa.record_batch({"id": batch.column(0).filter(pa.array(fine)), "vector": pa.array(packed, pa.binary())})

    rows = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>"))
    return saved(rows.mapInArrow(work, "id long, vector binary"), "vectors")


def unpacked(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a packed column, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "long") -> np.ndarray:
    """Sum over all rows of what ``of`` makes of a few rows: as many numbers, whatever the number of rows.

    Every task adds up its own rows first. Whole sums are exact Python integers.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = 0, 0
        for batch in batches:
            total, rows = total + of(unpacked(batch.column(1), size)).ravel(), rows + len(batch)
            if rows > 1 << 19:  # before whole sums can leave 64 bits
                yield pa.record_batch({"cell": pa.array(np.arange(len(total))), "value": pa.array(total)})
                total, rows = 0, 0
        if rows:
            yield pa.record_batch({"cell": pa.array(np.arange(len(total))), "value": pa.array(total)})

    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    cells = vectors.mapInArrow(work, f"cell long, value {kind}").groupBy("cell").agg(F.sum(value).alias("value")).collect()
    return np.array([int(r["value"]) if kind == "long" else r["value"] for r in sorted(cells)], object if kind == "long" else float)
