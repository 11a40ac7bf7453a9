"""Token-id files, compressed by a Re-Pair grammar per shard and decoded by document."""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 2
#: A shard ends with the document that fills it.
SHARD_TOKENS = 1_000_000
#: Pairs below this count get no rule.
LEAST_PAIRS = 8
#: Rounds go on while they shorten a shard by at least this share.
LEAST_GAIN = 0.01
#: Pairs that one round can replace, as a power of two.
ROUND_BITS = 14
#: Lower-case letters that normalisation leaves alone, and capitals that become one of them.
LETTERS, CAPITALS = "a-zß-öø-ÿа-яぁ-ゖ一-鿿", "À-ÖØ-ÞА-Я"
#: A stop never joins a letter or digit before it in one token.  Letters that the tokenizer
#: turns into a letter and a mark would, so only those of these ranges are parted from it.
STOP_BEHIND = rf"([A-Z0-9{LETTERS}])([.,;:!?])$"
#: Distinct parts of words whose ids a process remembers; then it starts anew.
KNOWN_PARTS = 1 << 19
#: Texts are encoded together up to about this size.
BYTES_AT_ONCE = 8 << 20
#: Such letters and printable ASCII without apostrophes (contractions) and bars (special tokens), and
#: what its words always fall into: letters, single digits and other characters.
SIMPLE_WORD = rf"^[!-&(-@\[-`{{}}~{LETTERS}{CAPITALS}]+$"
SIMPLE_PARTS = rf"([{LETTERS}]+|[0-9]|[^0-9{LETTERS}]+)"
#: The model reads bytes as characters: those that Latin-1 prints as such, the others from U+0100 on.
BYTE_LETTERS = np.arange(256, dtype="<u2")
BYTE_LETTERS[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)
BYTE_LETTERS[ord("\n")] = ord("\n")  # stands between parts
FILE_SCHEMA = ("shard long, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens long, "
               "first_rule long, rules binary, rule_lengths binary, symbols binary")


def replace_pairs(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: ``ids`` shortened, and the pair that each new symbol from ``first_rule`` on stands for.

    Each round counts the adjacent pairs, gives every frequent one a new
    symbol and replaces it from left to right.  Of pairs that meet in the
    round's table the most frequent is taken, the others in a later round.
    """
    rules, symbols = [np.empty((0, 2), np.uint32)], ids.astype(np.uint64)
    n_rules = 0
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        ordered = np.sort(pairs)
        frequent = ordered[LEAST_PAIRS - 1:]
        frequent = frequent[frequent == ordered[:len(frequent)]]  # a pair's copies but the first LEAST_PAIRS - 1
        starts = np.flatnonzero(np.r_[True, frequent[1:] != frequent[:-1]][:len(frequent)])
        chosen = frequent[starts][np.argsort(np.diff(np.r_[starts, len(frequent)]), kind="stable")]
        table = np.zeros(1 << ROUND_BITS, np.uint64)
        table[_slots(chosen)] = chosen  # the last, most frequent one stays
        hits = np.flatnonzero(table.take(_slots(pairs)) == pairs)
        hits = hits[pairs[hits] != 0]
        # in a run of hits every second pair overlaps the one before
        at = np.arange(len(hits))
        run_start = np.maximum.accumulate(np.where(np.r_[True, np.diff(hits) > 1][:len(hits)], at, 0))
        hits = hits[(at - run_start) & 1 == 0]
        if len(hits) < LEAST_GAIN * len(symbols):
            break
        slots = _slots(pairs[hits])
        used = np.sort(table[np.bincount(slots, minlength=len(table)) > 0])
        rules.append(np.stack([used >> np.uint64(32), used & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        numbers = np.zeros(1 << ROUND_BITS, np.uint64)
        numbers[_slots(used)] = np.arange(len(used), dtype=np.uint64) + np.uint64(first_rule + n_rules)
        symbols[hits] = numbers[slots]
        symbols = np.delete(symbols, hits + 1)
        n_rules += len(used)
    return symbols.astype(np.uint32), np.concatenate(rules)


def _slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - ROUND_BITS)).view(np.int64)


def expand(symbols: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """The ids behind ``symbols``; only rules that stand under them are looked up."""
    ids = symbols
    while (inner := ids >= first_rule).any():
        width = 1 + inner
        ends = np.cumsum(width)
        longer = np.empty(int(ends[-1]), np.uint32)
        longer[ends[~inner] - 1] = ids[~inner]
        pairs = rules[ids[inner] - np.uint32(first_rule)]
        longer[ends[inner] - 2], longer[ends[inner] - 1] = pairs[:, 0], pairs[:, 1]
        ids = longer
    return ids


def decode(shard: dict, start: int = 0, end: int | None = None) -> bytes:
    """Ids ``start`` to ``end`` of a shard, as little-endian 32-bit integers.

    The expansion lengths tell which symbols cover the range; only these are
    expanded.
    """
    first = shard["first_rule"]
    symbols = np.frombuffer(shard["symbols"], np.uint32)
    lengths = np.r_[np.uint32(1), np.frombuffer(shard["rule_lengths"], np.uint32)]
    ends = np.cumsum(lengths[np.where(symbols >= first, symbols.astype(np.int64) - first + 1, 0)],
                     dtype=np.int64)
    end = shard["n_tokens"] if end is None else end
    a, b = np.searchsorted(ends, [start, end - 1], side="right") if end > start else (0, -1)
    own, rules = symbols[a:b + 1], np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2)
    if len(own) > len(rules):  # then each rule is expanded once, not wherever it stands
        every = np.r_[np.arange(first, dtype=np.uint32),
                      expand(np.arange(first, first + len(rules), dtype=np.uint32), first, rules)]
        offsets = np.r_[np.arange(first), first + np.r_[0, np.cumsum(lengths[1:], dtype=np.int64)]]
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(every)).take(
            pa.array(own)).flatten().to_numpy()
    else:
        ids = expand(own, first, rules)
    skip = start - (int(ends[a - 1]) if a else 0)
    return ids[skip:skip + end - start].tobytes()


class PartIds:
    """The token ids of all parts of words seen so far, each encoded once."""

    def __init__(self, tokens: Tokenizer):
        self.tokens = tokens
        self.parts = pa.array([], pa.string())  # takes a fraction of the memory of a dict
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1 << 12, np.int32)

    def of_words(self, words: pa.Array) -> pa.ListArray:
        """Ids of distinct words: what the tokenizer always parts is encoded apart."""
        parts = pc.ascii_split_whitespace(pc.if_else(
            pc.match_substring_regex(words, SIMPLE_WORD),
            pc.replace_substring_regex(pc.utf8_lower(words), SIMPLE_PARTS, r"\1 "),
            pc.replace_substring_regex(words, STOP_BEHIND, r"\1 \2")))
        each = parts.flatten().dictionary_encode()
        numbers = self.numbers_of(each.dictionary.cast(pa.string()))
        taken = self.lists().take(pa.array(numbers[each.indices.to_numpy()]))
        return pa.ListArray.from_arrays(taken.offsets.take(parts.offsets), taken.flatten())

    def _encode(self, parts: pa.Array) -> pa.ListArray:
        """Ids of new parts."""
        simple = pc.match_substring_regex(parts, SIMPLE_WORD)
        tokenize = self.tokens.model.tokenize  # simple parts are what the other steps would hand to it
        known = np.frombuffer("\n".join(_texts(parts.filter(simple))).encode(), np.uint8)
        ids, ends = [], [0]
        for part in BYTE_LETTERS[known].tobytes().decode("utf-16-le").split("\n") if len(known) else ():
            ids += [token.id for token in tokenize(part)]
            ends.append(len(ids))
        for own in self.tokens.encode_batch_fast(_texts(parts.filter(pc.invert(simple))), add_special_tokens=False):
            ids += own.ids
            ends.append(len(ids))
        place = np.empty(len(ends) - 1, np.int64)
        place[np.argsort(~simple.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(place))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.uint32())).take(pa.array(place))

    def numbers_of(self, parts: pa.Array) -> np.ndarray:
        """Each distinct part's number in :meth:`lists`."""
        if len(self.parts) > KNOWN_PARTS:
            self.parts = pa.array([], pa.string())
        n = len(self.parts)
        found = pc.index_in(parts, self.parts)
        numbers = pc.fill_null(found, n).to_numpy().astype(np.int64)
        if found.null_count:
            new = parts.filter(found.is_null())
            numbers[numbers == n] += np.arange(len(new))
            lists = self._encode(new)
            start = int(self.ends[n]) if n else 0
            ends = start + lists.offsets.to_numpy()
            self.ids, self.ends = _room(self.ids, int(ends[-1])), _room(self.ends, n + len(ends))
            self.ids[start:ends[-1]] = lists.flatten().to_numpy()
            self.ends[n:n + len(ends)] = ends
            self.parts = pa.concat_arrays([self.parts, new])
        return numbers

    def lists(self) -> pa.ListArray:
        n = len(self.parts)
        return pa.ListArray.from_arrays(pa.array(self.ends[:n + 1]), pa.array(self.ids[:self.ends[n]]))


def _texts(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()  # faster than to_pylist


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with place for ``size`` ones."""
    return values if size <= len(values) else np.r_[values, np.zeros(max(size, len(values)), values.dtype)]


@functools.lru_cache(maxsize=1)
def _part_ids(tokenizer: str) -> PartIds:
    """Kept for the later tasks of a process, which meet mostly the same parts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return PartIds(Tokenizer.from_str(tokenizer))


def _encoder(tokenizer: str):
    """Encodes columns of texts word by word, with the ids that the tokenizer gives the whole text."""
    known = _part_ids(tokenizer)

    def encode(column: pa.Array) -> Iterator[bytes]:
        part = np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
        for a, b in zip(cuts, cuts[1:]):
            values, ends = encode_some(column.slice(a, b - a))
            pa.default_memory_pool().release_unused()  # the process may go on with other work for long
            for start, end in zip(ends, ends[1:]):
                yield values[start:end].tobytes()

    def encode_some(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
        """The ids of all texts, and where each text's begin and end."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # else a special token may be named
            texts = pc.ascii_lower(texts)
        words = pc.ascii_split_whitespace(texts)
        each, ends = words.flatten().dictionary_encode(), words.offsets.to_numpy()
        del texts, words
        taken = known.of_words(each.dictionary).take(each.indices)
        return taken.flatten().to_numpy(), taken.offsets.to_numpy()[ends - ends[:1]].tolist()

    return encode, known.tokens.get_vocab_size(with_added_tokens=True)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Writes the token ids of all texts in ascending ``doc_id`` order to a new folder.

    ``tokenizer`` is the JSON text of a tokenizer that lower-cases, splits at
    white space and never joins letters, digits and other characters.
    ``end_id`` follows every document; a null text has no other id.  Null ids
    come first; rows of one id stand next to each other.

    A row of the files is a shard: ``doc_ids`` and ``doc_tokens`` (documents
    and their number of ids), ``symbols`` (ids below ``first_rule``, rules
    from there on), ``rules`` (two symbols each) and ``rule_lengths`` (ids
    behind each rule), all numbers little-endian 32-bit.  Spark commits each
    task's files as a whole, so a lost executor leaves no half-written shard.
    """
    end = end_id.to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first_rule = _encoder(tokenizer)
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def shard() -> pa.RecordBatch:
            symbols, rules = replace_pairs(np.frombuffer(b"".join(texts), np.uint32), first_rule)
            lengths: list[int] = []
            for a, b in rules.tolist():
                lengths.append((lengths[a - first_rule] if a >= first_rule else 1)
                               + (lengths[b - first_rule] if b >= first_rule else 1))
            return pa.RecordBatch.from_arrays([
                pa.array([number]), pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())), pa.array([size]),
                pa.array([first_rule]), pa.array([rules.tobytes()]),
                pa.array([np.array(lengths, np.uint32).tobytes()]), pa.array([symbols.tobytes()])],
                ["shard", "doc_ids", "doc_tokens", "n_tokens", "first_rule", "rules", "rule_lengths",
                 "symbols"])

        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(),
                                      encode(pc.fill_null(batch["text"], ""))):
                ids.append(doc_id)
                texts.append(tokens + end)
                size += len(texts[-1]) // 4
                if size >= shard_tokens:
                    yield shard()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield shard()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, FILE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids`` (little-endian 32-bit integers) and ``ids_crc32``."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = decode(shard)
                sizes = np.array(shard["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                texts = [ids[4 * a:4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard["doc_ids"], pa.int64()), pa.array(ends - sizes + shard["before"]),
                    pa.array(sizes), pa.array(texts, pa.binary()),
                    pa.array([zlib.crc32(t) for t in texts], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids", "ids_crc32"])

    shards = spark.read.schema(FILE_SCHEMA).parquet(path)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.select("shard", "n_tokens", F.shiftright("shard", 32).alias("task"))
    tasks = sizes.groupBy("task").agg(F.sum("n_tokens").alias("n")).select(
        "task", F.coalesce(F.sum("n").over(earlier.orderBy("task")), F.lit(0)).alias("tasks_before"))
    starts = sizes.join(tasks, "task").select(
        "shard", (F.col("tasks_before") + F.coalesce(
            F.sum("n_tokens").over(earlier.partitionBy("task").orderBy("shard")), F.lit(0)))
        .alias("before"))
    return shards.join(starts, "shard").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long")
