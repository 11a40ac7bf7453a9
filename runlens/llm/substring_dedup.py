"""Removing passages that an earlier document has too, with a count-min prefilter.

Documents are read in chunks.  A chunk asks two questions about its windows of
consecutive words, each answered by one bit a window: does the merged sketch
count the window more than once, and does a document with a smaller id have
it?  Only windows estimated repeated are asked the second question.  Texts
stay where they are; questions travel as packed arrays.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import run_folder, written

#: Consecutive documents of a task that make up a chunk.
CHUNK_ROWS = 1024
#: A text of more bytes is a chunk of its own.
LONG_TEXT = 1 << 17
#: Bytes of text in a bucket of chunks, which one task reads, and behind a part of the questions.
BUCKET_BYTES = 1 << 26
#: Rows of the count-min sketch, each with its own odd multiplier.
SKETCH_ROWS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_MULTIPLIERS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_NO_ID = np.iinfo(np.int64).max
QUESTION = "chunk long, about int, part int, packed binary"


class Windows(NamedTuple):
    """Windows of a chunk: number and first word, document, and 64 + 32 bits of identity."""
    words: pa.Array
    n_words: np.ndarray
    at: np.ndarray
    doc_ids: np.ndarray
    high: np.ndarray
    low: np.ndarray


def windows_of(docs: pa.Table, width: int) -> Windows:
    text = pc.ascii_trim_whitespace(pc.fill_null(docs["text"].combine_chunks(), ""))
    lists = pc.ascii_split_whitespace(text)
    words = lists.flatten()
    words = words.filter(pc.not_equal(words, ""))  # an empty text splits into one empty word
    n_words = (pc.list_value_length(lists).to_numpy(zero_copy_only=False)
               - pc.equal(text, "").to_numpy(zero_copy_only=False))
    each = words.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in each.dictionary.cast(pa.binary()).to_pylist()],
                      np.uint64)[each.indices.to_numpy()]
    ids = pc.fill_null(docs["doc_id"].combine_chunks(), _NO_ID).to_numpy()
    left = np.repeat(np.cumsum(n_words), n_words) - np.arange(len(words))
    at = np.flatnonzero(left >= width)
    sums = []
    for values, multiplier in ((hashes, _MULTIPLIERS[0]), (hashes ^ (hashes >> np.uint64(29)),
                                                           _MULTIPLIERS[1])):
        total = np.zeros(len(at), np.uint64)
        for i in range(width):
            total = total * np.uint64(multiplier) + values[at + i]
        sums.append(total ^ (total >> np.uint64(32)))
    return Windows(words, n_words, at, np.repeat(ids, n_words)[at], sums[0],
                   (sums[1] * np.uint64(_MULTIPLIERS[0]) >> np.uint64(32)).astype(np.uint32))


def pack(values: np.ndarray) -> bytes:
    """Ascending integers as gaps of the fewest bytes, after one byte that says how many."""
    gaps = np.diff(values, prepend=values[:1] * 0)
    width = next(w for w in (2, 4, 8) if w == 8 or not len(gaps) or gaps[1:].max(initial=0) < 1 << 8 * w)
    return bytes([width]) + values[:1].tobytes() + gaps[1:].astype(f"u{width}").tobytes()


def unpack(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, f"u{packed[0]}", offset=9).astype(np.uint64)
    return np.cumsum(np.r_[np.frombuffer(packed, np.uint64, 1, 1), gaps], dtype=np.uint64)


def _parts(chunk: int, about: int, values: np.ndarray, part_bits: int, payload) -> Iterator[tuple]:
    """Ascending ``values`` cut by their top bits, one question for each part."""
    part = (values >> np.uint64(64 - part_bits)).astype(np.int32)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]).tolist() if len(part) else []
    for a, b in zip(cuts, [*cuts[1:], len(values)]):
        yield chunk, about, int(part[a]), payload(a, b)


def _table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                                ["chunk", "about", "part", "packed"])


def _counters(windows: Windows, multiplier: int, counter_bits: int) -> np.ndarray:
    """Each window's counter, as the top bits of 64."""
    mask = np.uint64((1 << 64) - (1 << (64 - counter_bits)))
    return windows.high * np.uint64(multiplier) & mask


def _answers(packed: pa.Table, about: int, n: int) -> np.ndarray:
    own = packed.filter(pc.equal(packed["about"], about)).sort_by("part")["packed"].to_pylist()
    bits = [np.unpackbits(np.frombuffer(a, np.uint8, offset=4), count=int.from_bytes(a[:4], "little"))
            for a in own]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(n, bool)


def _answer(questions: pa.Table, values: list[np.ndarray], yes: np.ndarray) -> pa.Table:
    ends = np.cumsum([len(v) for v in values])
    packed = [len(own).to_bytes(4, "little") + np.packbits(own).tobytes()
              for own in np.split(yes, ends[:-1])]
    return questions.set_column(3, "packed", pa.array(packed, pa.binary()))


def _estimated_repeated(windows: Windows, answers: pa.Table, counter_bits: int) -> np.ndarray:
    """Windows whose every counter was raised more than once, here or by another chunk."""
    repeated = np.ones(len(windows.at), bool)
    for row, multiplier in enumerate(SKETCH_ROWS):
        counters, own, times = np.unique(_counters(windows, multiplier, counter_bits),
                                         return_inverse=True, return_counts=True)
        repeated &= ((times > 1) | _answers(answers, row, len(counters)))[own]
    return np.flatnonzero(repeated)


def _distinct(windows: Windows, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen windows in order of identity and id, and which of them begin a new identity."""
    order = chosen[np.lexsort((windows.doc_ids[chosen], windows.low[chosen], windows.high[chosen]))]
    high, low = windows.high[order], windows.low[order]
    return order, np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])][:len(order)]


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Texts without the words of windows that a document with a smaller id has too:
    ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (kept words, one space apart).

    ``docs`` holds an integer ``doc_id`` and ``text``; other columns are
    ignored.  Words stand between ASCII white space.  A window is ``width``
    consecutive words of one document; windows are judged on the input.  Null
    texts have no words, texts of fewer words no window.  Null ids count as
    greater than all others; rows of one id never remove each other's words.

    First pass: every chunk raises its windows' counters in the sketch's
    rows.  A chunk sends the numbers of the counters it raised; the merge
    tells it which of them other chunks raised too.  Estimates are never too
    low, so no repeated window is lost.  Second pass: windows estimated
    repeated are grouped by their identity of 96 bits, each chunk sending
    every window once with the smallest id that has it.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(spark.sparkContext.defaultParallelism, size // BUCKET_BYTES)
    part_bits = max(1, (n_parts - 1).bit_length())
    # A table in buckets of whole chunks: the passes below join answers without moving texts.
    name = f"passages_{uuid.uuid4().hex}"
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                 F.monotonically_increasing_id().alias("row"))
     .select("doc_id", "text", F.when(F.octet_length("text") > LONG_TEXT, -1 - F.col("row"))
             .otherwise(F.floor(F.col("row") / CHUNK_ROWS)).alias("chunk"))
     .write.bucketBy(n_parts, "chunk").option("path", run_folder(spark, "passages")).saveAsTable(name))
    texts = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # leaves the catalog; its files and this plan stay
    counter_bits = max(part_bits, (size // 2).bit_length())

    def sketch(own: pa.Table) -> pa.Table:
        chunk, windows, rows = own["chunk"][0].as_py(), windows_of(own, width), []
        for row, multiplier in enumerate(SKETCH_ROWS):
            raised = np.unique(_counters(windows, multiplier, counter_bits))
            short = raised >> np.uint64(64 - counter_bits)
            rows += _parts(chunk, row, raised, part_bits, lambda a, b: pack(short[a:b]))
        return _table(rows)

    def raised_by_others(questions: pa.Table) -> pa.Table:
        values = [unpack(p) for p in questions["packed"].to_pylist()]
        _, own, chunks = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        return _answer(questions, values, (chunks > 1)[own])

    def ask_exactly(own: pa.Table, answers: pa.Table) -> pa.Table:
        if not own.num_rows:
            return _table([])
        windows = windows_of(own, width)
        order, new = _distinct(windows, _estimated_repeated(windows, answers, counter_bits))
        sent = order[new]
        high, low, ids = windows.high[sent], windows.low[sent], windows.doc_ids[sent]
        return _table(list(_parts(own["chunk"][0].as_py(), len(SKETCH_ROWS), high, part_bits,
                                  lambda a, b: high[a:b].tobytes() + ids[a:b].tobytes()
                                  + low[a:b].tobytes())))

    def in_smaller_id(questions: pa.Table) -> pa.Table:
        high, ids, low = [], [], []
        for packed in questions["packed"].to_pylist():
            n = len(packed) // 20
            high.append(np.frombuffer(packed, np.uint64, n))
            ids.append(np.frombuffer(packed, np.int64, n, 8 * n))
            low.append(np.frombuffer(packed, np.uint32, n, 16 * n))
        all_high, all_ids, all_low = map(np.concatenate, (high, ids, low))
        order = np.lexsort((all_ids, all_low, all_high))
        h, w = all_high[order], all_low[order]
        new = np.r_[True, (h[1:] != h[:-1]) | (w[1:] != w[:-1])]
        smallest = all_ids[order][new][np.cumsum(new) - 1]
        yes = np.empty(len(order), bool)
        yes[order] = all_ids[order] > smallest
        return _answer(questions, high, yes)

    def cut(own: pa.Table, answers: pa.Table) -> pa.Table:
        windows = windows_of(own, width) if own.num_rows else None
        if windows is None:
            return result.empty_table()
        order, new = _distinct(windows, _estimated_repeated(windows, answers, counter_bits))
        group = np.cumsum(new) - 1
        ids = windows.doc_ids[order]
        elsewhere = _answers(answers, len(SKETCH_ROWS), int(new.sum()))
        gone = windows.at[order[elsewhere[group] | (ids > ids[new][group])]] if len(order) else order
        change = np.zeros(len(windows.words) + 1, np.int64)
        change[gone] += 1  # a word begins one window at most
        np.subtract.at(change, gone + width, 1)
        kept = np.cumsum(change[:-1]) == 0
        ends = np.r_[0, np.cumsum(windows.n_words)]
        n_kept = np.diff(np.r_[0, np.cumsum(kept)][ends])
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_kept)], pa.int32()),
                                         windows.words.filter(pa.array(kept)))
        return pa.Table.from_arrays([
            own["doc_id"].combine_chunks(), pa.array(windows.n_words, pa.int64()),
            pa.array(windows.n_words - n_kept, pa.int64()), pc.binary_join(lists, " ")], schema=result)

    result = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("text", pa.string())])
    estimates = written(
        texts.groupBy("chunk").applyInArrow(sketch, QUESTION)
        .groupBy("about", "part").applyInArrow(raised_by_others, QUESTION), "passage-estimates")
    repeats = (texts.groupBy("chunk").cogroup(estimates.groupBy("chunk"))
               .applyInArrow(ask_exactly, QUESTION)
               .groupBy("part").applyInArrow(in_smaller_id, QUESTION))
    answers = written(repeats, "passage-repeats").unionByName(estimates)
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")
