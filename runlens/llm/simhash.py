"""Near duplicates by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.components import connected_components
from runlens.session import written

HASH_SEED = 42
#: Fingerprints of one key that are compared with each other in one task.
LARGEST_BUCKET = 20_000
#: Up to this size every two fingerprints of a bucket are compared; beyond, a search spans it.
SMALL_BUCKET = 32


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of the lower-cased words: a bit is set if over half of the shingles' hashes set it.

    Words stand between ASCII white space and only A-Z are lower-cased.
    Repeated shingles count each time; fewer words make one shingle, none the
    fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.uint64)[0])


def segments(bits: list[int], distance: int) -> list[list[int]]:
    """``bits`` cut so that ``distance`` differing bits leave one segment with at most one."""
    return [[int(b) for b in part] for part in np.array_split(bits, distance // 2 + 1) if len(part)]


def variant_keys(fingerprints: DataFrame, distance: int, level: int) -> DataFrame:
    """One row per segment and wildcard bit: ``key``, ``used`` (bits that the key fixes) and
    the fingerprint.

    At level 0 the whole fingerprint is cut into segments.  Each segment
    gives one key per bit, made of the segment's other bits, so two
    fingerprints within ``distance`` share a key.  Above, the rows are members
    of buckets too large to compare; what their key has not fixed is cut
    again, which keeps that promise within the bucket.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            old, used = batch["key"].to_numpy(), batch["used"].to_numpy().view(np.uint64)
            for mask in np.unique(used):
                rows = used == mask
                own, before = values[rows], old[rows]
                free = [b for b in range(64) if not int(mask) >> b & 1]
                for part in segments(free, distance):
                    whole = sum(1 << b for b in part)
                    for wild in part:
                        rest = own & np.uint64(whole & ~(1 << wild))
                        key = [xxhash.xxh64_intdigest(np.array([k, r, wild], np.int64).tobytes())
                               for k, r in zip(before, rest.view(np.int64))] if level else \
                            (rest >> np.uint64(part[0])).astype(np.int64) * 64 + wild
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.array(key).astype(np.uint64).view(np.int64)),
                            pa.array(np.full(len(own), int(mask) | whole, np.uint64).view(np.int64)),
                            pa.array(own.view(np.int64))], ["key", "used", "fingerprint"])

    return fingerprints.mapInArrow(keys, "key long, used long, fingerprint long")


def first_common_key(difference: np.ndarray, distance: int) -> np.ndarray:
    """The wildcard bit of the first key that two fingerprints share at level 0, given their XOR."""
    bit = np.full(len(difference), -1)
    for part in reversed(segments(list(range(64)), distance)):
        own = difference & np.uint64(sum(1 << b for b in part))
        differing = np.bitwise_count(own)
        bit = np.where(differing == 0, part[0],
                       np.where(differing == 1, np.bitwise_count(own - np.uint64(1)), bit))
    return bit


def spanning_links(bucket: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``distance`` that connect all that is connected in the bucket, at most one
    per member: each found member claims the unclaimed ones near it."""
    left, ends = bucket, ([], [])
    while len(left):
        found, left = [left[0]], left[1:]
        while found and len(left):
            at = found.pop()
            near = np.bitwise_count(left ^ at) <= distance
            new = left[near]
            ends[0].append(np.full(len(new), at))
            ends[1].append(new)
            found.extend(new)
            left = left[~near]
    return tuple(np.concatenate(e) if e else bucket[:0] for e in ends)


def _compare(distance: int, largest: int, level: int):
    """Links of sorted buckets; rows of buckets over ``largest`` come back unlinked (no ``other``).

    At level 0, where keys end with their wildcard bit, two fingerprints that
    share many small buckets are linked in the first of them only.
    """
    def links(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        lengths = np.diff(np.r_[starts, len(keys)])
        small = np.repeat(lengths <= SMALL_BUCKET, lengths)
        for step in range(1, SMALL_BUCKET):
            pairs = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
            if not len(pairs):
                break
            difference = values[pairs] ^ values[pairs + step]
            near = np.bitwise_count(difference) <= distance
            pairs, difference = pairs[near], difference[near]
            near = pairs if level else pairs[first_common_key(difference, distance) == keys[pairs] % 64]
            yield values[near], values[near + step]
        for i in np.flatnonzero(lengths > SMALL_BUCKET):
            yield spanning_links(values[starts[i]:starts[i] + lengths[i]], distance)

    def rows(key, used, one, other) -> pa.RecordBatch:
        other = pa.nulls(len(one), pa.int64()) if other is None else pa.array(other.view(np.int64))
        return pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array(used), pa.array(one.view(np.int64)), other],
            ["key", "used", "fingerprint", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = used = np.empty(0, np.int64)
        value, too_large = np.empty(0, np.uint64), None
        for batch in _and_end(batches):
            if batch is not None:
                key = np.r_[key, batch["key"].to_numpy()]
                used = np.r_[used, batch["used"].to_numpy()]
                value = np.r_[value, batch["fingerprint"].to_numpy().view(np.uint64)]
            # the last key may go on in the next batch
            end = len(key) if batch is None else np.searchsorted(key, key[-1]) if len(key) else 0
            if len(key) - end > largest:
                too_large, end = key[-1], len(key)
            starts = np.flatnonzero(np.r_[True, key[1:end] != key[:end - 1]]) if end else []
            lengths = np.diff(np.r_[starts, end]).astype(int) if end else []
            over = np.repeat(np.array(lengths) > largest, lengths) if end else np.empty(0, bool)
            if too_large is not None:
                over |= key[:end] == too_large
            if over.any():
                yield rows(key[:end][over], used[:end][over], value[:end][over], None)
            fits = ~over
            if fits.any():
                for one, other in links(key[:end][fits], value[:end][fits]):
                    if len(one):
                        none = np.zeros(len(one), np.int64)
                        yield rows(none, none, one, other)
            key, used, value = key[end:], used[end:], value[end:]

    return compare


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(fingerprints: DataFrame, distance: int = 4,
                      largest: int = LARGEST_BUCKET) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``distance`` bits.

    Within a bucket of equal keys, links that join what other links join
    already may be left out; every connection stays.
    """
    start = fingerprints.select(F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("used"),
                                "fingerprint")
    level, links = 0, None
    while True:
        found = written(
            variant_keys(start, distance, level).repartition("key").sortWithinPartitions("key")
            .mapInArrow(_compare(distance, largest, level),
                        "key long, used long, fingerprint long, other long"), "fingerprint-links")
        new = found.filter("other is not null").select("fingerprint", "other")
        links = new if links is None else links.unionByName(new)
        start, level = found.filter("other is null").select("key", "used", "fingerprint"), level + 1
        if start.isEmpty():
            return links


def near_duplicates(docs: DataFrame, columns: list[str] | None = None, shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """Groups of near duplicates: ``document`` (``columns`` of the input, all by default),
    ``fingerprint`` (long), ``component_id`` and ``kept``.

    ``docs`` holds ``doc_id`` and ``text``.  Fingerprints link at ``distance``
    or fewer differing bits, and linked documents form a group.  Its
    ``component_id`` is the smallest id in it; that document is kept, and one
    row of it if the row is repeated.  Null ids come last and are kept only
    in groups without any id.  Null, empty and blank texts have the
    fingerprint 0 and so are near duplicates of each other.
    """
    def with_fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"], "").cast(pa.binary()).to_pylist()
            values = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["document"], batch["id"], pa.array(values.view(np.int64))],
                ["document", "id", "fingerprint"])

    inputs = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("document"),
                         F.col("doc_id").alias("id"), "text")
    kinds = {f.name: f.dataType.simpleString() for f in inputs.schema}
    rows = written(inputs.mapInArrow(
        with_fingerprint, f"document {kinds['document']}, id {kinds['id']}, fingerprint long")
        .withColumn("row", F.monotonically_increasing_id()), "fingerprinted")
    best = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    distinct = rows.groupBy("fingerprint").agg(best.alias("best"))
    roots = connected_components(fingerprint_links(distinct, distance))
    grouped = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    first = grouped.groupBy("root").agg(F.min("best").alias("first"))
    groups = grouped.join(first, "root").select("fingerprint", "first")
    return rows.join(groups, "fingerprint").select(
        "document", "fingerprint", F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"))


def remove_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, in the same columns."""
    return near_duplicates(docs, None, shingle, distance).filter("kept").select("document.*")
