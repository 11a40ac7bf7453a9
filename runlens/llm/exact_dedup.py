"""Exact duplicates: counting quotient filters find repeated fingerprints, bytes decide."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import written

WHITE_SPACE = b" \t\n\v\f\r"
#: Fingerprints of a range, which one task merges, as a power of two.
RANGE_SIZE_BITS = 16
#: Below its range a fingerprint has its quotient, the lowest bits are the stored remainder.
QUOTIENT_BITS = 12


def build_filters(fingerprints: np.ndarray, range_bits: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """Counting quotient filters of 64-bit fingerprints, one per range that has any.

    The top ``range_bits`` of a fingerprint name its range.  A filter holds
    the quotients in use, how many remainders each has, the remainders in
    ascending order and their counts.  Quotient and remainder make up the
    rest of the fingerprint, so nothing is lost.
    """
    values, counts = np.unique(fingerprints.astype(np.uint64), return_counts=True)
    low = np.uint64(64 - range_bits - QUOTIENT_BITS)
    quotients = values >> low
    cuts = np.flatnonzero(np.r_[True, _range(values[1:], range_bits) != _range(values[:-1], range_bits)][:len(values)])
    for a, b in zip(cuts, [*cuts[1:], len(values)]):
        used, lengths = np.unique(quotients[a:b], return_counts=True)
        yield (int(_range(values[a:a + 1], range_bits)[0]), used.tobytes(), lengths.astype(np.uint32).tobytes(),
               (values[a:b] & np.uint64((1 << int(low)) - 1)).tobytes(), counts[a:b].astype(np.int64).tobytes())


def _range(values: np.ndarray, range_bits: int) -> np.ndarray:
    return values >> np.uint64(64 - range_bits) if range_bits else values * np.uint64(0)


def merge_filters(filters: Iterable[tuple[bytes, bytes, bytes, bytes]], range_bits: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and summed counts of one range's filters, in ascending order."""
    values, counts = [], []
    for quotients, lengths, remainders, n in filters:
        values.append(np.repeat(np.frombuffer(quotients, np.uint64), np.frombuffer(lengths, np.uint32))
                      << np.uint64(64 - range_bits - QUOTIENT_BITS) | np.frombuffer(remainders, np.uint64))
        counts.append(np.frombuffer(n, np.int64))
    merged, at = np.unique(np.concatenate(values), return_inverse=True)
    sums = np.zeros(len(merged), np.int64)
    np.add.at(sums, at, np.concatenate(counts))
    return merged, sums


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.fill_null(batch["text"], "")
        plain = [x.translate(None, WHITE_SPACE) for x in text.cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pc.utf8_length(text).cast(pa.int64()),
            pa.array(np.array([xxhash.xxh64_intdigest(x) for x in plain], np.uint64).view(np.int64)),
            pa.array([hashlib.sha256(x).hexdigest() for x in plain], pa.string())],
            ["doc_id", "n_chars", "fingerprint", "text_sha256"])


def _plain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plain = [x.translate(None, WHITE_SPACE)
                 for x in pc.fill_null(batch["text"], "").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.array([xxhash.xxh64_intdigest(x) for x in plain], np.uint64).view(np.int64)),
            pa.array(plain, pa.binary())], ["fingerprint", "plain"])


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Values of the column ``fingerprint`` that occur more than once.

    Each partition sends its filters, sorted and counted, instead of its
    rows; a value that fills a third of the table arrives once per partition.
    The number of ranges follows the number of rows.
    """
    range_bits = (fingerprints.count() >> RANGE_SIZE_BITS).bit_length()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One set of filters for the whole partition; 8 bytes are held per row."""
        own = [batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64) for batch in batches]
        rows = list(build_filters(np.concatenate(own), range_bits)) if own else []
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*rows)],
                ["range", "quotients", "lengths", "remainders", "counts"])

    def repeated(filters: pd.DataFrame) -> pd.DataFrame:
        values, counts = merge_filters(
            zip(filters["quotients"], filters["lengths"], filters["remainders"], filters["counts"]), range_bits)
        return pd.DataFrame({"fingerprint": values[counts > 1].view(np.int64)})

    return (fingerprints.select("fingerprint")
            .mapInArrow(build, "range long, quotients binary, lengths binary, remainders binary, counts binary")
            .groupBy("range").applyInPandas(repeated, "fingerprint long"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored.  Texts
    are equal when they agree in every byte without ASCII white space; null
    counts as empty.  Of equal texts the row with the most characters stays,
    then the smallest id (null last); of rows equal in both, one stays.
    Returns one row per input row, none for an empty table.

    Only texts whose fingerprint repeats are compared: they are grouped by
    their bytes, copies being combined before the shuffle.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = written(
        docs.mapInArrow(_digest_batches, f"doc_id {kind}, n_chars long, fingerprint long, "
                                         "text_sha256 string")
        .withColumn("row", F.monotonically_increasing_id()), "exact-dedup-digests")
    same_bytes = (
        docs.select("text").mapInArrow(_plain_batches, "fingerprint long, plain binary")
        .join(repeated_fingerprints(rows), "fingerprint", "left_semi")
        .groupBy("fingerprint", "plain").agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("plain", 256).alias("text_sha256"), "group_size"))
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row")))
    # aggregated before the join, so that a large group arrives as one row a task
    winners = (rows.groupBy("text_sha256").agg(best.alias("best")).join(same_bytes, "text_sha256")
               .select("text_sha256", "group_size", (-F.col("best.id")).alias("keep_id"),
                       (-F.col("best.row")).alias("keep_row")))
    alone = F.col("keep_row").isNull()
    return rows.join(winners, "text_sha256", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")
