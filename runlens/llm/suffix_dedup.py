"""Removing byte strings that stand in several places, found by sorting suffixes.

A window is a string of fixed length.  Its key is the smallest hash of the
short grams in it, so equal windows have equal keys, and neighbours mostly
share theirs.  Keys that occur once need no more work.  The text under windows
of one repeated key is a segment; segments of a key meet in one task, which
sorts their suffixes: multikey quicksort orders them to a shallow depth, blind
tries order those that still agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import written

#: Bytes that are hashed at a time.
BLOCK = 1 << 20
#: Bytes of segments that a task sorts together.
PART_BYTES = 1 << 23
#: A key with more bytes of segments is not sorted by one task; its windows are counted by digest.
LARGEST_KEY = 3 << 23
#: Suffixes are ordered by this many bytes before tries take over.
SHALLOW = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Consecutive windows with one key: text number, first window, windows, key and, at least
    2 if the key's gram occurs again among them, occurrences."""
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    times: np.ndarray


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of each ``gram`` consecutive bytes; ``gram`` is a power of two."""
    h = (data.astype(np.uint64) + np.uint64(1)) * _ODD
    h ^= h >> np.uint64(29)
    step, factor = 1, 0xD6E8FEB86659FD93
    while step < gram:
        h = h[:-step] * np.uint64(factor) + h[step:]
        step, factor = 2 * step, factor * factor + 2 & (1 << 64) - 1
    h ^= h >> np.uint64(32)
    h *= _ODD
    return h ^ (h >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _blocks(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts (number, offset, bytes) in lists of about ``BLOCK`` bytes; longer ones in
    pieces that share no window."""
    pieces, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, BLOCK):
            pieces.append((number, at, text[at:at + BLOCK + length - 1]))
            size += len(pieces[-1][2])
            if size >= BLOCK:
                yield pieces
                pieces, size = [], 0
    if pieces:
        yield pieces


def key_runs(texts: list[bytes], length: int) -> Runs:
    """All windows of all texts, as runs of one key."""
    gram = 1 << max(length // 6, 1).bit_length() - 1
    width, found = length - gram + 1, [[np.zeros(0, np.int64)] * 5]
    for pieces in _blocks(texts, length):
        h = gram_hashes(np.frombuffer(b"".join(p[2] for p in pieces), np.uint8), gram)
        keys = sliding_minimum(h, width)
        sizes = np.array([len(p[2]) for p in pieces])
        first = np.cumsum(sizes) - sizes
        past = first + sizes - length + 1  # behind a piece's last window
        cuts = np.unique(np.r_[np.flatnonzero(keys[1:] != keys[:-1]) + 1, first, past])
        lo, hi = cuts[:-1], cuts[1:] - 1
        piece = np.searchsorted(first, lo, "right") - 1
        inside = lo < past[piece]
        lo, hi, piece = lo[inside], hi[inside], piece[inside]
        windows = np.lib.stride_tricks.sliding_window_view(h, width)
        leftmost = lo + windows[lo].argmin(axis=1)
        rightmost = hi + width - 1 - windows[hi][:, ::-1].argmin(axis=1)
        found.append([np.array([p[0] for p in pieces])[piece],
                      lo - first[piece] + np.array([p[1] for p in pieces])[piece], hi - lo + 1,
                      keys[lo].view(np.int64), 1 + (leftmost < rightmost)])
    return Runs(*map(np.concatenate, zip(*found)))


def quicksorted(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the suffixes that agree with another in ``depth`` bytes, in order, and where
    each group of such suffixes begins.  Eight bytes are one key of the multikey quicksort."""
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    order, group = np.arange(len(starts), dtype=np.int32), np.zeros(len(starts), np.int32)
    for at in range(0, depth, 8):
        word = words[starts[order] + at].astype(np.uint64)
        by = np.lexsort((word, group)) if at else np.argsort(word)
        order, group, word = order[by], group[by], word[by]
        new = np.r_[True, (word[1:] != word[:-1]) | (group[1:] != group[:-1])][:len(order)]
        tied = ~(new & np.r_[new[1:], True][:len(order)])
        order, new = order[tied], new[tied]
        group = np.cumsum(new, dtype=np.int32)
    return order, np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(group)])


def common_prefix(data: bytes, a: int, b: int, size: int) -> int:
    """How many of the next ``size`` bytes from ``a`` and from ``b`` agree."""
    for at in range(0, size, 128):
        x, y = data[a + at:a + min(at + 128, size)], data[b + at:b + min(at + 128, size)]
        if x != y:
            differ = int.from_bytes(x) ^ int.from_bytes(y)
            return at + len(x) - (differ.bit_length() + 7) // 8
    return size


def trie_shared(data: bytes, starts: list[int], sizes: list[int]) -> list[int]:
    """The longest prefix that each string shares with another one of the group.

    Inner nodes of the blind trie are [depth, children by the byte at that
    depth, one string below]; leaves are string numbers.  A string looks for
    its place by those bytes alone and is compared once, with the leaf it
    arrives at: no other string shares more with it.  A string that ends has a
    byte of its own there; of equal strings only the first is put in.
    """
    root, first, twins = 0, {data[starts[0]:starts[0] + sizes[0]]: 0}, []
    for i in range(1, len(starts)):
        start, size, node, path = starts[i], sizes[i], root, []
        twin = first.setdefault(data[start:start + size], i)
        if twin != i:
            twins.append((i, twin))
            continue
        while node.__class__ is list:
            path.append(node)
            depth = node[0]
            node = node[1].get(data[start + depth] if depth < size else ~i, node[2])
        leaf = below = node
        shared = common_prefix(data, start, starts[leaf], min(size, sizes[leaf]))
        while path and path[-1][0] > shared:
            below = path.pop()
        own = data[start + shared] if shared < size else ~i
        if path and path[-1][0] == shared:
            path[-1][1][own] = i
            continue
        other = data[starts[leaf] + shared] if shared < sizes[leaf] else ~leaf
        split = [shared, {other: below, own: i}, leaf]
        if path:
            path[-1][1][data[start + path[-1][0]]] = split
        else:
            root = split
    longest, nodes = [0] * len(starts), [root] if root else []
    while nodes:
        depth, children, _ = nodes.pop()
        for child in children.values():
            if child.__class__ is list:
                nodes.append(child)
            else:
                longest[child] = depth
    for i, twin in twins:
        longest[i] = longest[twin] = sizes[i]
    return longest


def repeated_windows(segments: list[bytes], times: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Windows that stand in more than one place, as runs: segment number, first window, windows.

    ``times`` says how often each segment occurs.  Where all members of a
    group are one byte behind the members of another group of that size, they
    share one byte less than those, and no trie is needed.
    """
    sizes = np.array([len(s) for s in segments], np.int64)
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(segments), dtype=np.int32), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = within + (np.cumsum(sizes) - sizes)[owner]
    whole = b"".join(segments)
    order, firsts = quicksorted(np.frombuffer(whole + bytes(8), np.uint8), starts,
                                min(SHALLOW, length) // 8 * 8)
    shared = np.zeros(len(owner), np.int64)
    known = np.ones(len(owner), bool)
    if len(order):
        group_sizes = np.diff(np.r_[firsts, len(order)])
        group = np.full(len(owner) + 1, -1, np.int32)
        group[order] = np.repeat(np.arange(len(firsts), dtype=np.int32), group_sizes)
        before = np.where(within[order] % length == 0, -1, group[order - 1])
        low, high = np.minimum.reduceat(before, firsts), np.maximum.reduceat(before, firsts)
        follows = (low == high) & (low >= 0) & (group_sizes[low] == group_sizes)
        known[order] = ~np.repeat(follows, group_sizes)
        ends = np.cumsum(sizes)[owner]
        for g in np.flatnonzero(~follows).tolist():
            own = order[firsts[g]:firsts[g] + group_sizes[g]]
            # windows up to the next one that is looked up follow from twice the length
            shared[own] = trie_shared(whole, starts[own].tolist(),
                                      np.minimum(ends[own] - starts[own], 2 * length).tolist())
    at = np.arange(len(owner))
    last = np.maximum.accumulate(np.where(known, at, 0))
    repeated = (shared[last] - (at - last) >= length) | (times[owner] > 1)
    new = repeated & ~np.r_[False, repeated[:-1] & (owner[1:] == owner[:-1])][:len(owner)]
    heads = np.flatnonzero(new)
    lengths = np.add.reduceat(repeated.astype(np.int64), heads) if len(heads) else heads
    return owner[heads], within[heads], lengths


def removed_spans(starts: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal byte runs that the windows cover."""
    order = np.argsort(starts, kind="stable")
    begin, end = starts[order], np.maximum.accumulate((starts + windows + length - 1)[order])
    new = np.r_[True, begin[1:] > end[:-1]]
    return begin[new], end[np.r_[new[1:], True]]


def _batch(columns: dict[str, object]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def remove_repeated_bytes(docs: DataFrame, columns: list[str] | None = None, length: int = 400) -> DataFrame:
    """Texts without the bytes of any string of ``length`` bytes that also starts elsewhere:
    ``document`` (``columns`` of the input, all by default), ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the other bytes, one after another).

    ``docs`` holds ``doc_id`` and ``text``, read as UTF-8.  No copy stays, not
    even the first.  Strings lie within one row's text, may overlap, and are
    judged on the input.  Null texts count as empty.  Repeated rows are
    copies of each other.  What is kept may be cut within a character.
    """
    if length < 16:
        raise ValueError("length must be at least 16 bytes")
    # a row is known by two hashes; rows that agree in both hold the same text
    place = [F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("hash")]
    texts = docs.filter(F.octet_length("text") >= length).select(*place, "text")

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = key_runs(batch["text"].cast(pa.binary()).to_pylist(), length)
            yield _batch({"id": batch["id"].to_numpy()[runs.text], "hash": batch["hash"].to_numpy()[runs.text],
                          **runs._asdict()}).drop_columns("text")

    runs = written(texts.mapInArrow(find_runs, "id long, hash long, start long, windows long, key long, "
                                               "times long"), "suffix-runs")
    keys = written(runs.groupBy("key").agg(F.sum("times").alias("times"),
                                           F.sum(F.col("windows") + length - 1).alias("size"))
                   .filter("times > 1").select("key", "size"), "suffix-keys")
    size = keys.agg(F.sum("size")).first()[0] or 0
    wanted = (runs.join(keys, "key").groupBy("id", "hash")
              .agg(F.collect_set(F.struct("start", "windows", "key", (F.col("size") > LARGEST_KEY).alias("large")))
                   .alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, own = batch["runs"], batch["runs"].flatten()
            text = batch["text"].cast(pa.binary()).to_pylist()
            row = np.repeat(np.arange(len(text)), pc.list_value_length(lists).to_numpy())
            start, windows = own.field("start").to_numpy(), own.field("windows").to_numpy()
            for a in range(0, len(row), 1 << 14):
                part = slice(a, a + (1 << 14))
                segments = [text[i][s:s + n + length - 1] for i, s, n in
                            zip(row[part].tolist(), start[part].tolist(), windows[part].tolist())]
                yield _batch({
                    "id": batch["id"].to_numpy()[row[part]], "hash": batch["hash"].to_numpy()[row[part]],
                    "start": start[part], "key": own.field("key")[part], "large": own.field("large")[part],
                    "digest": np.array([xxhash.xxh64_intdigest(s) for s in segments], np.uint64).view(np.int64),
                    "segment": pa.array(segments, pa.binary())})

    segments = written(texts.join(wanted, ["id", "hash"]).mapInArrow(
        cut, "id long, hash long, start long, key long, large boolean, digest long, segment binary"),
        "suffix-segments")
    distinct = segments.groupBy("key", "digest", "segment", "large").agg(F.count("*").alias("times"))

    def sort(own: pa.Table) -> pa.Table:
        segment, at, windows = repeated_windows(
            own["segment"].to_pylist(), own["times"].to_numpy(), length)
        return pa.Table.from_arrays([own["key"].take(pa.array(segment)), own["digest"].take(pa.array(segment)),
                                     pa.array(at), pa.array(windows)], ["key", "digest", "at", "windows"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, digest, segment, times in zip(*(batch[c].to_pylist() for c in
                                                     ("key", "digest", "segment", "times"))):
                n = len(segment) - length + 1
                yield _batch({"key": np.full(n, key), "digest": np.full(n, digest), "at": np.arange(n),
                              "window": [hashlib.blake2b(segment[i:i + length], digest_size=16).digest()
                                         for i in range(n)], "times": np.full(n, times)})

    parts = max(1, size // PART_BYTES)
    found = (distinct.filter(~F.col("large"))
             .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
             .groupBy("part").applyInArrow(sort, "key long, digest long, at long, windows long"))
    if not keys.filter(F.col("size") > LARGEST_KEY).isEmpty():
        windows = distinct.filter("large").mapInArrow(
            digests, "key long, digest long, at long, window binary, times long")
        several = windows.groupBy("window").agg(F.sum("times").alias("n")).filter("n > 1")
        found = found.unionByName(windows.join(several, "window", "left_semi").select(
            "key", "digest", "at", F.lit(1).cast("long").alias("windows")))
    spans = written(
        segments.select("id", "hash", "start", "key", "digest").join(written(found, "suffix-repeats"),
                                                                     ["key", "digest"])
        .groupBy("id", "hash").agg(F.collect_set(F.struct((F.col("start") + F.col("at")).alias("start"), "windows"))
                                   .alias("spans")), "suffix-spans")
    inputs = (docs.select(F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("document"),
                          *place, "text").join(spans, ["id", "hash"], "left").select("document", "text", "spans"))
    kind = inputs.schema["document"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch["text"], "").cast(pa.binary())
            kept, removed, n_spans = text.to_pylist(), np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
            for i in np.flatnonzero(batch["spans"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                own = batch["spans"][i].values
                begin, end = removed_spans(own.field("start").to_numpy(), own.field("windows").to_numpy(), length)
                removed[i], n_spans[i] = (end - begin).sum(), len(begin)
                kept[i] = b"".join(kept[i][a:b] for a, b in
                                   zip([0, *end.tolist()], [*begin.tolist(), len(kept[i])]))
            yield pa.RecordBatch.from_arrays(
                [batch["document"], pc.binary_length(text).cast(pa.int64()), pa.array(removed), pa.array(n_spans),
                 pa.array(kept, pa.binary())], ["document", "n_bytes", "n_removed", "n_spans", "kept"])

    return inputs.mapInArrow(remove, f"document {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
