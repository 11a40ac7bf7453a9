"""Benchmark passages in texts, edited or not: CGK embedding, bit sampling, edit distance."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.licenses import WORD_TABLE, words_of

#: Items looked for in one pass over the texts; more items take more passes.
BLOCK_ITEMS = 20_000
#: Sampled places of an embedding that must agree, and how often a place does for an edited copy.
SAMPLED, AGREEMENT = 2, 0.5
#: Longest walk over a window; edits leave less and less of a longer one equal.
WALK_STEPS = 24
#: Shorter benchmark items are not looked for.
LEAST_WORDS = 5
#: Share of edited passages that sampling should find.
TARGET_RECALL = 0.98
#: Words of an item are marked in so many bits, to count those that a window shares with it.
MEMBER_BITS = 1024
#: Items up to this much longer share windows of one size.
CLASS_STEP = 1.25


class Item(NamedTuple):
    item_id: int
    words: np.ndarray
    places: dict[int, int]  # for each word the bits of its positions
    most_edits: int


def embed(words: np.ndarray, starts: np.ndarray, steps: np.ndarray, sampled: np.ndarray,
          wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that begin at ``starts``: their numbers, and the sampled places of their CGK
    embedding as one code; windows whose first sampled word is not ``wanted`` are left out.

    A pointer walks over the window; each step writes the word under it and
    then moves on or stays, as a random function of step and word says.  Equal
    rests of two windows fall into step again after an edit, so few edits
    leave most of the embedding equal.  ``wanted`` has a place for every word
    number and one more for unknown words, which are -1.
    """
    rows, at, codes = np.arange(len(starts)), starts.copy(), None
    numbers = np.arange(len(wanted), dtype=np.uint64) + np.uint64(1)
    for step in range(int(sampled[-1]) + 1):
        word = words[at]
        if step in sampled:
            if codes is None:
                keep = wanted[word]
                rows, at, word = rows[keep], at[keep], word[keep]
                codes = np.zeros(len(rows), np.int64)
            codes = codes * np.int64(1_000_003) + word
        at += (numbers * steps[step] >> np.uint64(63)).astype(np.int64)[word]
    return rows, codes


def least_edits(item: Item, words: list[int]) -> int:
    """Edit distance in words between the item and the nearest run of ``words``.

    Columns of the distance table are kept as bits that say where it rises
    and falls, so each word takes a few integer operations.
    """
    size = len(item.words)
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, size
    for word in words:
        same = item.places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        rise, fall = (down | ~(across | up)) & full, up & across
        score += bool(rise & last) - bool(fall & last)
        rise, fall, vertical = rise << 1, fall << 1, same | down
        up, down = (fall | ~(vertical | rise)) & full, rise & vertical & full
        best = min(best, score)
    return best


class Matcher:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, seed: int = 42):
        split = [(item_id, words_of((text or "").encode())) for item_id, text in items]
        self.vocabulary = sorted({word for _, words in split for word in words})
        number = {word: i for i, word in enumerate(self.vocabulary)}
        random = np.random.default_rng(seed)
        repeats = math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - AGREEMENT ** SAMPLED))
        sizes: dict[int, list[Item]] = defaultdict(list)
        for item_id, words in split:
            if len(words) >= LEAST_WORDS:
                places: dict[int, int] = defaultdict(int)
                for i, word in enumerate(words):
                    places[number[word]] |= 1 << i
                size = math.floor(CLASS_STEP ** math.floor(math.log(len(words), CLASS_STEP) + 1e-9) + 1e-9)
                sizes[size].append(Item(item_id, np.array([number[w] for w in words], np.int64),
                                        dict(places), math.floor(len(words) * (1 - similarity) + 1e-9)))
        self.classes = []
        for size, own in sizes.items():
            heads = np.concatenate([item.words[:size] for item in own])
            begins = np.arange(len(own)) * size
            tables = []
            for _ in range(repeats):
                # a walk of as many steps as words never leaves the window; in a long one each
                # table walks over another part, so that edits in one place spoil few tables
                walk = min(size, WALK_STEPS)
                skipped = int(random.integers(size - walk + 1))
                steps = random.integers(1, 1 << 63, walk, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
                sampled = np.sort(random.choice(walk, min(SAMPLED, walk), replace=False))
                first, wanted = sampled[:1], np.ones(len(self.vocabulary) + 1, bool)
                seen = embed(heads, begins + skipped, steps, first, wanted)[1]
                codes = embed(heads, begins + skipped, steps, sampled, wanted)[1]
                order = np.argsort(codes, kind="stable")
                tables.append((skipped, steps, sampled, np.isin(np.arange(len(wanted)), seen),
                               codes[order], order))
            members = np.zeros((len(own), MEMBER_BITS), bool)
            for i, item in enumerate(own):
                members[i, item.words % MEMBER_BITS] = True
            self.classes.append((size, own, members, tables))

    def find(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """For each text the items in it and their edits."""
        plain = pa.array([t.translate(WORD_TABLE).strip() for t in texts.cast(pa.binary()).to_pylist()],
                         pa.binary()).cast(pa.string())
        lists = pc.ascii_split_whitespace(plain)
        each = lists.flatten().dictionary_encode()
        known = pc.fill_null(pc.index_in(each.dictionary, pa.array(self.vocabulary, pa.binary())
                                         .cast(pa.string())), -1).to_numpy()
        words = known[each.indices.to_numpy()].astype(np.int64)
        # unknown words before each text, as words missing from an item move its window's start back,
        # and at the end, so that windows begin anywhere in the last text
        gap = max((item.most_edits for _, own, _, _ in self.classes for item in own), default=0)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        starts = offsets + gap * np.arange(len(offsets))
        spaced = np.full(starts[-1] + max((own[0] for own in self.classes), default=0), -1)
        spaced[np.arange(len(words)) + gap * np.repeat(np.arange(1, len(offsets)), np.diff(offsets))] = words
        words = spaced
        text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
        ends = starts[1:][text_of]
        hits = np.r_[0, np.cumsum(words >= 0)]
        found: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(texts))]
        for size, items, members, tables in self.classes:
            # an edit takes at most one of the item's words out of the window
            most_edits = max(item.most_edits for item in items)
            last = len(ends)
            at = np.flatnonzero((hits[size:size + last] - hits[:last] >= size - most_edits)
                                & (np.arange(last) + size - most_edits <= ends))
            for block in np.array_split(at, len(at) // 100_000 + 1):
                pairs = self._candidates(block, words, size, items, members, tables)
                self._verify(pairs, words, starts, text_of, items, found)
        return [sorted(own.values(), key=lambda x: (x[0] is None, x)) for own in found]

    @staticmethod
    def _candidates(at, words, size, items, members, tables) -> Iterator[tuple[int, int]]:
        """Items and windows that agree in one of the tables and in enough words."""
        pairs = [np.empty(0, np.int64)]
        for skipped, steps, sampled, wanted, codes, owners in tables:
            rows, own = embed(words, at + skipped, steps, sampled, wanted)
            left, right = np.searchsorted(codes, own), np.searchsorted(codes, own, side="right")
            rows, left, n = rows[right > left], left[right > left], (right - left)[right > left]
            each = np.arange(n.sum()) + np.repeat(left - (np.cumsum(n) - n), n)
            pairs.append(owners[each] * len(words) + np.repeat(at[rows], n))
        pairs = np.unique(np.concatenate(pairs))
        least = np.array([size - item.most_edits for item in items])
        for block in np.array_split(pairs, len(pairs) // 100_000 + 1):
            item, start = np.divmod(block, len(words))
            near = words[start[:, None] + np.arange(size)]
            shared = (members[item[:, None], near % MEMBER_BITS] & (near >= 0)).sum(axis=1)
            enough = shared >= least[item]
            yield from zip(item[enough].tolist(), start[enough].tolist())

    @staticmethod
    def _verify(pairs, words, starts, text_of, items, found) -> None:
        checked: dict[int, int] = {}
        for number, start in pairs:
            item, text = items[number], int(text_of[start])
            if start < checked.get(number, -1):
                continue  # lies in a stretch compared already
            # a window may begin some edits beside the passage
            a = max(start - item.most_edits, int(starts[text]))
            b = min(start + len(item.words) + 2 * item.most_edits, int(starts[text + 1]))
            near = words[a:b].tolist()
            # an edit takes away one of the item's distinct words at most
            if len(item.places.keys() - near) > item.most_edits:
                continue
            edits = least_edits(item, near)
            if edits <= item.most_edits:
                key = id(item)
                found[text][key] = min((item.item_id, edits), found[text].get(key, (item.item_id, edits)))
                checked[number] = b - len(item.words) + item.most_edits


def find_leaks(docs: DataFrame, benchmark: DataFrame, columns: list[str] | None = None,
               similarity: float = 0.8) -> DataFrame:
    """Benchmark items that stand in each text: ``document`` (``columns`` of the input, all by
    default) and ``leaks``, an array of ``item_id`` and ``edits``.

    ``docs`` holds ``text``, ``benchmark`` holds ``item_id`` and ``text``.  An
    item leaks if some run of the text's words is within an edit distance of
    (1 - ``similarity``) times the item's words; case and punctuation do not
    count.  Each leaked item is named once per text with its fewest edits.
    Null texts have no leaks, and repeated items are separate ones.  Items of
    fewer than ``LEAST_WORDS`` words stand in ordinary prose and never leak.

    Windows of an item's size are candidates where enough of their words occur
    in the benchmark at all, which no leak fails.  They are embedded so that
    few edits change little, long ones in part, and looked up by sampled places of the
    embedding, repeatedly until the target recall is reached; the edit
    distance decides.
    """
    marked = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("document"), "text",
        F.expr("cast(array() as array<struct<item_id: bigint, edits: bigint>>)").alias("leaks"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in marked.schema)
    leaks = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64())]))
    blocks = max(1, math.ceil(benchmark.count() / BLOCK_ITEMS))

    def search(items: list[tuple[int, str]]):
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items, similarity)
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    new = matcher.find(pc.fill_null(part["text"], ""))
                    rows = [old + [{"item_id": i, "edits": e} for i, e in own]
                            for old, own in zip(part["leaks"].to_pylist(), new)]
                    yield pa.RecordBatch.from_arrays(
                        [part["document"], part["text"], pa.array(rows, leaks)],
                        ["document", "text", "leaks"])
        return apply

    for block in range(blocks):
        items = [tuple(row) for row in benchmark.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
            .select(F.col("item_id").cast("long"), "text").collect()]  # about BLOCK_ITEMS rows
        marked = marked.mapInArrow(search(items), schema)
    return marked.select("document", "leaks")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, in the same columns."""
    return find_leaks(docs, benchmark, None, similarity).filter("size(leaks) = 0").select("document.*")
