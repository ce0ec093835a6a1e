"""Groups of near-equal documents by SuperMinHash signatures.

Texts are compared as sets of distinct five-word runs, A-Z lower-cased. Two are
linked when 100 * shared >= 75 * united; groups are the connected components.

1. Every text gets its set's size, checksum and signature. Equal sets are one
   class from here on, so a thousand copies cost as much as one.
2. Signatures are cut into bands. Classes that share a band are compared by
   signature, which yields loose clusters.
3. Inside a cluster every pair whose signatures allow a link, and which isn't
   connected yet, is checked on the full sets.
4. The confirmed links give the groups.

Steps 2 and 3 compare in blocks of bounded size. In a large bucket or cluster, all
members are first compared with a few of them. Most are then connected, and only the
others have to meet every block. So a large group of near copies costs a few rows a
member.

A pair at the threshold shares none of the 32 bands with a probability of
5e-6, and the signature test is four standard deviations below the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.components import connected_components
from loanbook.llm.scratch import documents, saved
from loanbook.llm.superminhash import signature
from loanbook.llm.words import Words, mix, pieces

SHINGLE_WORDS = 5
PERCENT = 75
SLOTS, BANDS = 128, 32
LIKELY = int(SLOTS * 0.6)  # equal slots that a pair at the threshold reaches but for a chance of 1 in 10,000
BLOCK = 500  # members of a bucket or cluster that one task compares with as many others
REPRESENTATIVES = 6  # members of a large bucket or cluster that all others are compared with first


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in pieces(batch.column(1)):
            sets = Words(data, offsets).shingles(SHINGLE_WORDS)
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(lo, hi - lo),
                "content": batch.column(2).slice(lo, hi - lo),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "sum_a": pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                "sum_b": pa.array(np.array([mix(s + np.uint64(1)).sum() for s in sets], np.uint64).view(np.int64)),
                "signature": pa.array([(signature(s, SLOTS) & np.uint64(0xFFFF)).astype("<u2").tobytes() if len(s) else None
                                       for s in sets], pa.binary())})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text by its sorted distinct shingle hashes, as bytes."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for lo, hi, data, offsets in pieces(batch.column(at)):
            sets = [s.tobytes() for s in Words(data, offsets).shingles(SHINGLE_WORDS)]
            part = batch.slice(lo, hi - lo)
            yield part.set_column(at, pa.field("shingles", pa.binary()), pa.array(sets, pa.binary()))


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    if len(x) > len(y):
        x, y = y, x
    if 100 * len(x) < PERCENT * len(y):
        return False
    at = np.searchsorted(y, x)
    shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
    return 100 * shared >= PERCENT * (len(x) + len(y) - shared)


def _spanning_links(ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray] | None, joined: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among these members, of which the first
    ``joined`` are already. With ``sets``, a link needs the full sets to agree, else
    only the signatures."""
    group, links = np.arange(len(ids)), []
    group[:joined] = 0
    for i in range(max(1, joined), len(ids)):
        equal = (signatures[:i] == signatures[i]).sum(axis=1)
        near = np.flatnonzero(equal >= LIKELY)
        near = near[np.argsort(-equal[near], kind="stable")]
        while len(near):
            j, near = near[0], near[1:]
            if group[j] != group[i] and (sets is None or _similar(sets[i], sets[j])):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[i]] = group[j]
                near = near[group[near] != group[j]]
    return links


def _parts(batches: Iterator[pa.RecordBatch], confirm: bool) -> Iterator[tuple[pa.Table, np.ndarray, list[np.ndarray] | None]]:
    """Members with their signatures and sets, one part at a time. Rows arrive sorted by part, and parts are bounded."""
    rest = None
    for batch in chain(batches, [None]):
        if batch is not None:
            rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if rest is None or not len(rest):
            continue
        part = rest["part"].to_numpy()
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        cuts = np.append(cuts, len(part)) if batch is None else cuts
        ids, first = rest["id"].to_numpy(), rest["first"].to_numpy()
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            # A repeated row comes more than once.
            own = a + np.flatnonzero(np.append(True, (ids[a + 1:b] != ids[a:b - 1]) | (first[a + 1:b] != first[a:b - 1])))
            if len(own) > 1:
                rows = rest.take(pa.array(own))
                signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2").reshape(-1, SLOTS)
                yield rows, signatures, [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()] if confirm else None
        rest = rest.slice(int(cuts[-1]))


def _linked(confirm: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each part. Members that are connected already come first."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, signatures, sets in _parts(batches, confirm):
            links = _spanning_links(rows["id"].to_numpy(), signatures, sets, int(rows["first"].to_numpy().sum()))
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})
    return work


def _near_first(confirm: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each member of a part, those of the representatives that it is linked with. These come first."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, signatures, sets in _parts(batches, confirm):
            ids, n = rows["id"].to_pylist(), int(rows["first"].to_numpy().sum())
            may = np.array([(signatures == signatures[k]).sum(axis=1) >= LIKELY for k in range(n)]).reshape(n, len(ids))
            near = [[ids[k] for k in range(n) if may[k, i] and (sets is None or _similar(sets[i], sets[k]))] for i in range(n, len(ids))]
            yield pa.record_batch({"id": pa.array(ids[n:], pa.int64()), "bucket": rows["bucket"].slice(n).combine_chunks(),
                                   "near": pa.array(near, pa.list_(pa.int64()))})
    return work


def _every_pair(members: DataFrame) -> DataFrame:
    """Deals each bucket's members into parts that hold two blocks each, so that
    every two members meet in one part and no part grows with its bucket.
    ``members`` has the bucket's ``size``."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    return (members.withColumn("blocks", blocks).withColumn("block", _block(F.col("blocks")))
            .withColumn("other", F.explode(other)).withColumn("first", F.lit(0))
            .withColumn("part", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))))


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(7)), blocks).cast("int")


def _compared(parts: DataFrame, work: Callable, schema: str, confirm: bool) -> DataFrame:
    columns = ["part", "first", "id", "bucket", "signature"] + ["shingles"] * confirm
    return parts.select(columns).repartition("part").sortWithinPartitions("part", F.desc("first"), "id").mapInArrow(work(confirm), schema)


def _large_links(members: DataFrame, confirm: bool) -> DataFrame:
    """Links of buckets with more than a block of members."""
    every = F.explode(F.sequence(F.lit(0), F.ceil(F.col("size") / BLOCK).cast("int") - 1))
    lots = F.array(*[F.min(F.struct(F.xxhash64("id", F.lit(k)), "id"))["id"] for k in range(REPRESENTATIVES)])
    chosen = members.groupBy("bucket").agg(F.array_distinct(lots).alias("ids")).select("bucket", F.explode("ids").alias("id"))
    first = members.join(chosen, ["bucket", "id"]).withColumn("block", every).withColumn("first", F.lit(1))
    own = members.withColumn("block", _block(F.ceil(F.col("size") / BLOCK).cast("int"))).withColumn("first", F.lit(0))
    parts = first.unionByName(own).withColumn("part", F.xxhash64("bucket", "block"))
    near = saved(_compared(parts, _near_first, "id long, bucket long, near array<long>", confirm), "near")

    # Sets of representatives that share a member are connected; the one with most members grows by these.
    kinds = near.where("size(near) > 0").groupBy("bucket", "near").count().groupBy("bucket").agg(
        F.max_by("near", "count").alias("most"), F.collect_set("near").alias("kinds"))
    grown = F.col("most")
    for _ in range(REPRESENTATIVES):
        grown = F.aggregate("kinds", grown, lambda all_, kind: F.when(F.arrays_overlap(all_, kind), F.array_union(all_, kind)).otherwise(all_))
    state = near.join(kinds.select("bucket", grown.alias("grown")), "bucket", "left").select(
        "id", "bucket", F.coalesce(F.arrays_overlap("near", "grown"), F.lit(False)).alias("joined"))
    counts = state.groupBy("bucket").agg(F.count_if("joined").alias("n_joined"), F.count_if(~F.col("joined")).alias("n_open")).where("n_open > 0")
    left = saved(members.join(state, ["bucket", "id"]).join(counts, "bucket"), "open")

    open_blocks, joined_blocks = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("n_open", "n_joined"))
    still_open, joined = left.where("NOT joined"), left.where("joined")
    against = still_open.where("n_joined > 0").withColumn("k", _block(open_blocks)).withColumn(
        "j", F.explode(F.sequence(F.lit(0), joined_blocks - 1))).withColumn("first", F.lit(0)).unionByName(
        joined.withColumn("j", _block(joined_blocks)).withColumn("k", F.explode(F.sequence(F.lit(0), open_blocks - 1))).withColumn("first", F.lit(1)))
    pairs = _every_pair(still_open.withColumn("size", F.col("n_open")))
    columns = ["part", "first", "id", "bucket", "signature"] + ["shingles"] * confirm
    parts = against.withColumn("part", F.xxhash64("bucket", F.lit("against"), "k", "j")).select(columns).union(pairs.select(columns))
    return near.select(F.col("id").alias("a"), F.explode("near").alias("b")).union(_compared(parts, _linked, "a long, b long", confirm))


def _links(members: DataFrame, sizes: DataFrame, confirm: bool) -> DataFrame:
    """(a, b): links that connect what is connected in each bucket. ``members`` has id, bucket,
    the bucket's size, signature and, to ``confirm`` links on full sets, text. ``sizes`` has
    the sizes of all buckets."""
    rows = members.select(["id", "bucket", "size", "signature"] + ["text"] * confirm)
    if confirm:
        rows = rows.mapInArrow(_sets, "id long, bucket long, size long, signature binary, shingles binary")
    if sizes.where(F.col("size") > BLOCK).isEmpty():
        return _compared(_every_pair(rows), _linked, "a long, b long", confirm)
    rows = saved(rows, "members")
    return _compared(_every_pair(rows.where(F.col("size") <= BLOCK)), _linked, "a long, b long", confirm).union(
        _large_links(rows.where(F.col("size") > BLOCK), confirm))


def _content(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"].cast("string"))


def _grouped_rows(docs: DataFrame) -> DataFrame:
    """near_duplicate_groups with ``content``, the text's hash, which tells texts with the same id apart."""
    checksum = ["n_shingles", "sum_a", "sum_b"]
    signed = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _content(docs).alias("content")).mapInArrow(
        _signed, "doc_id long, content long, n_shingles long, sum_a long, sum_b long, signature binary")
        .withColumn("row", F.monotonically_increasing_id()), "signed")
    compared = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(compared.groupBy(*checksum).agg(
        F.min("row").alias("id"), F.min(F.struct("doc_id", "content", "row")).alias("first")), "classes")
    firsts = compared.select(F.col("row").alias("id"), "doc_id", "content", "signature").join(classes.select("id"), "id")

    width = 2 * SLOTS // BANDS
    bands = F.array(*(F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width)) for k in range(BANDS)))
    banded = saved(firsts.select("id", F.explode(bands).alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = banded.join(shared, "band").join(firsts.select("id", "signature"), "id").withColumnRenamed("band", "bucket")
    clusters = saved(connected_components(_links(members, shared, confirm=False)), "clusters")

    sizes = clusters.groupBy("component").agg((F.count("*") + 1).alias("size"))
    clustered = (clusters.withColumnRenamed("node", "id").union(sizes.selectExpr("component", "component")).distinct()
                 .join(sizes, "component")
                 .join(firsts, "id"))
    texts = docs.select(F.col("doc_id").cast("long"), _content(docs).alias("content"), F.col("text").cast("string")).join(
        clustered, ["doc_id", "content"])
    groups = connected_components(_links(texts.withColumnRenamed("component", "bucket"), sizes, confirm=True))

    grouped = saved(classes.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")), "grouped")
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    found = compared.select("doc_id", "content", "row", *checksum).join(grouped.join(kept, "component"), checksum).select(
        "doc_id", "content", "n_shingles", F.col("kept.doc_id").alias("component_id"), (F.col("row") == F.col("kept.row")).alias("kept"))
    alone = signed.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "content", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return found.union(alone)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest doc_id of the row's group and ``kept`` marks
    one row that has it. A text without words is its own group. A row without
    an id belongs to no group (null) and is kept. Rows that repeat an id are
    compared each by its own text.
    """
    return _grouped_rows(docs).drop("content")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, data_dir))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group: one with the smallest id."""
    key = ["doc_id", " content"]
    rows = saved(_grouped_rows(docs).where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("doc_id", F.col("content").alias(" content")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")).where("NOT kept OR n > 1"), "dropped")
    keyed = docs.withColumn(" content", _content(docs))
    rest = keyed.join(rows, key, "left_anti").select(docs.columns)
    repeated = rows.where("kept")  # the same id and text more than once
    if repeated.isEmpty():
        return rest
    return rest.union(keyed.join(repeated, key, "left_semi").dropDuplicates(key).select(docs.columns))
