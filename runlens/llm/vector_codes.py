"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by Lloyd's algorithm with resident members: a part
of a vector lives with the owner of its entry.  Owners sum up the members they
hold, and only parts whose nearest entry changed move to another owner.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import written

#: An entry's members are dealt to more owners for every so many vectors of the table.
MEMBERS_PER_OWNER = 1 << 20
#: Integer components lie below this size, so that squared distances fit 64 bits.
LARGEST = 1 << 28


class Members(NamedTuple):
    """Parts of one position that live with one owner: row numbers and integer components."""
    position: int
    entry: int
    rows: np.ndarray
    values: np.ndarray


def nearest(values: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the lowest of equally near ones, and its squared distance."""
    peak = max(np.abs(values).max(initial=0), np.abs(codebook).max(initial=0))
    exact = np.float64 if int(peak) ** 2 * values.shape[1] < 1 << 50 else np.int64
    entries, distances = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    c = codebook.astype(exact)
    for at in range(0, len(values), 4096):
        x = values[at:at + 4096].astype(exact)
        squares = (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)
        entries[at:at + 4096] = squares.argmin(axis=1)
        distances[at:at + 4096] = squares.min(axis=1)
    return entries, distances


class Owners:
    """Who owns the members of a codebook entry; the salt spreads entries with many members."""

    def __init__(self, entries: int, salts: int):
        self.entries, self.salts = entries, salts

    def deal(self, position: int, entries: np.ndarray, rows: np.ndarray, values: np.ndarray
             ) -> Iterator[tuple[int, Members]]:
        owners = (position * self.entries + entries) * self.salts + rows % self.salts
        order = np.argsort(owners, kind="stable")
        cuts = np.flatnonzero(np.diff(owners[order])) + 1
        for own in np.split(order, cuts) if len(order) else ():
            yield int(owners[own[0]]), Members(position, int(entries[own[0]]), rows[own], values[own])


def _settle(members: RDD, codebooks: list[np.ndarray], owners: Owners, n_parts: int) -> RDD:
    """Members with the owner of their nearest entry: the others stay where they are."""

    def assign(blocks: Iterator[tuple[int, Members]]) -> Iterator[tuple[int, tuple[bool, Members]]]:
        for owner, (position, entry, rows, values) in blocks:
            entries, _ = nearest(values, codebooks[position])
            stays = entries == entry
            if stays.any():
                yield owner, (True, Members(position, entry, rows[stays], values[stays]))
            for new, own in owners.deal(position, entries[~stays], rows[~stays], values[~stays]):
                yield new, (False, own)

    assigned = members.mapPartitions(assign, preservesPartitioning=True).persist(StorageLevel.DISK_ONLY)
    stay = assigned.filter(lambda pair: pair[1][0])
    stay.partitioner = members.partitioner  # no key among them changed
    moved = assigned.filter(lambda pair: not pair[1][0]).partitionBy(n_parts)
    return stay.union(moved).mapValues(lambda value: value[1])


def _means(members: RDD, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with every entry that has members at their mean, rounded down."""
    sums = (members.map(lambda pair: ((pair[1].position, pair[1].entry), np.r_[
        len(pair[1].rows), pair[1].values.sum(axis=0, dtype=np.int64)]))
            .reduceByKey(np.add).collect())  # one row for each entry
    new = [book.copy() for book in codebooks]
    for (position, entry), (count, *total) in sums:
        new[position][entry] = np.array(total) // count
    return new


def encode_vectors(vectors: DataFrame, columns: list[str] | None = None, parts: int = 4, entries: int = 256,
                   rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks (entries x components, one for each part).

    ``vectors`` holds ``vec_id`` and an array ``embedding``.  The codes have
    ``vector`` (``columns`` of the input, all by default), ``codes`` (an entry
    number for each part) and ``error`` (squared distance to the entries).

    Components become integers, ``floor(scale * x)``.  A vector is left out if
    it is null, if a component is null, not finite or of ``LARGEST`` and more
    as an integer, or if it is not as long as the vector with the smallest id.
    Codebooks start as the parts of the ``entries`` smallest ids (null last);
    with fewer vectors they have fewer entries.  Repeated rows are encoded
    each for itself.  The result of an empty table is empty.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = written(
        vectors.filter(F.col("embedding").isNotNull() & usable)
        .select(F.struct(*[F.col(f"`{c}`") for c in columns or vectors.columns]).alias("vector"),
                F.col("vec_id").alias("id"), whole.cast("array<int>").alias("numbers"))
        .withColumn("row", F.monotonically_increasing_id()), "vectors")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "numbers").limit(entries).select("numbers").collect()
    size = len(first[0].numbers) if first else 0
    rows = rows.filter(F.size("numbers") == size)
    start = [r.numbers for r in first if len(r.numbers) == size]
    start = np.array(start, np.int64).reshape(len(start), size)
    cuts = [size * i // parts for i in range(parts + 1)]
    codebooks = [start[:, a:b] for a, b in zip(cuts, cuts[1:])]
    n = rows.count()
    owners = Owners(entries, 1 + n // MEMBERS_PER_OWNER)
    n_parts = max(spark.sparkContext.defaultParallelism, n * size * 4 >> 26)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["row"].to_numpy()
            numbers = batch["numbers"].flatten().to_numpy().reshape(len(own), size)
            blocks = [(owner, m.position, m.entry, m.rows.tobytes(), m.values.tobytes())
                      for position, (a, b) in enumerate(zip(cuts, cuts[1:]))
                      for owner, m in owners.deal(
                          position, nearest(numbers[:, a:b], codebooks[position])[0], own, numbers[:, a:b])]
            if blocks:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)],
                                                 ["owner", "position", "entry", "rows", "numbers"])

    def unpacked(block) -> tuple[int, Members]:
        own = np.frombuffer(block.rows, np.int64)
        return block.owner, Members(block.position, block.entry, own,
                                    np.frombuffer(block.numbers, np.int32).reshape(
                                        len(own), len(block.numbers) // 4 // len(own)))

    def final_codes(blocks: Iterator[tuple[int, Members]]) -> Iterator[tuple]:
        for _, (position, _, own, values) in blocks:
            found, distances = nearest(values, codebooks[position])
            yield position, own.tobytes(), found.tobytes(), distances.tobytes()

    def one_row_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, *packed in zip(*(batch.column(i).to_pylist() for i in range(4))):
                own, found, distances = (np.frombuffer(p, np.int64) for p in packed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(np.full(len(own), position, np.int32)),
                     pa.array(found.astype(np.int32)), pa.array(distances)],
                    ["row", "position", "entry", "error"])

    members = (rows.select("row", "numbers")
               .mapInArrow(deal, "owner long, position long, entry long, rows binary, numbers binary")
               .rdd.map(unpacked).partitionBy(n_parts))
    for turn in range(rounds if n else 0):
        if turn:
            members = _settle(members, codebooks, owners, n_parts)
        codebooks = _means(members, codebooks)
    packed = spark.createDataFrame(members.mapPartitions(final_codes),
                                   "position int, rows binary, entries binary, errors binary")
    codes = (written(packed.mapInArrow(one_row_each, "row long, position int, entry int, error long"),
                     "vector-codes")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("position", "entry"))).alias("parts"),
                                 F.sum("error").alias("error")))
    return (rows.join(codes, "row").select("vector", F.col("parts.entry").alias("codes"), "error"),
            codebooks)
