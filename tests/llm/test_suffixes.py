"""Repeated byte strings against brute force on made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from runlens.llm import jobs, suffix_dedup


def made_up_texts(seed=8, n=60):
    """Texts that share passages, with periodic, repeated, null, empty and very long ones."""
    rng = random.Random(seed)
    shared = ["".join(rng.choices("abcd é", k=k)) for k in (17, 30, 60, 150)]
    texts = []
    for _ in range(n):
        parts = ["".join(rng.choices("abcd é", k=rng.randint(0, 60))) for _ in range(3)]
        parts += rng.choices(shared, k=rng.randint(0, 3))
        rng.shuffle(parts)
        texts.append("".join(parts))
    return [*texts, *texts[:5], "a" * 300, "ab" * 90, "xyz" * 40 + "q", None, "", "c" * 15, texts[0] + "z",
            "".join(rng.choices("efgh", k=3000))]


def brute_force(texts, length):
    """Bytes of each text, which of them go, as a mask."""
    texts = [(t or "").encode() for t in texts]
    windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if windows[text[i:i + length]] > 1:
                gone[i:i + length] = True
        yield text, gone


@pytest.mark.parametrize("length", [16, 24, 50])
@pytest.mark.parametrize("sizes", [{}, {"BLOCK": 200, "PART_BYTES": 500}, {"LARGEST_KEY": 150}])
def test_repeated_bytes(spark, monkeypatch, length, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(suffix_dedup, name, size)
    texts = made_up_texts()
    rows = [(i if i else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    found = {r.document.doc_id or 0: r for r in suffix_dedup.remove_repeated_bytes(docs, None, length).collect()}
    assert len(found) == len(texts)
    for i, (text, gone) in enumerate(brute_force(texts, length)):
        spans = int((gone & ~np.r_[False, gone[:-1]][:len(gone)]).sum())
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), int(gone.sum()), spans)
        assert bytes(row.kept) == bytes(np.frombuffer(text, np.uint8)[~gone])


def test_windows_of_one_part():
    rng = random.Random(9)
    texts = [t.encode() for t in made_up_texts(10, 30) if t and len(t.encode()) >= 20]
    texts += [bytes(rng.choices(b"ab", k=400)) for _ in range(5)]
    texts = list(dict.fromkeys(texts))
    found = suffix_dedup.repeated_windows(texts, np.ones(len(texts), int), 20)
    masks = [np.zeros(len(t), bool) for t in texts]
    for segment, at, n in zip(*(x.tolist() for x in found)):
        masks[segment][at:at + n + 19] = True
    for mask, (_, gone) in zip(masks, brute_force([t.decode() for t in texts], 20)):
        assert (mask == gone).all()


def test_registered_columns(spark, tmp_path):
    text = "".join(random.Random(11).choices("abcdefgh ", k=500))
    rows = [(1, text), (2, "now " + text), (3, text[:399]), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.repeated_bytes_removed(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert found[0].__fields__ == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def sha(data):
        return hashlib.sha256(data).hexdigest()

    assert [tuple(r) for r in found] == [
        (1, 500, 500, 1, sha(b"")), (2, 504, 500, 1, sha(b"now ")), (3, 399, 0, 0, sha(text[:399].encode())),
        (4, 0, 0, 0, sha(b""))]
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_bytes(docs).count() == 0
