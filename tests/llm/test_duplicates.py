"""Exact, near and partial duplicates against brute force on made-up texts."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from runlens.llm import exact_dedup, line_dedup, simhash, substring_dedup
from runlens.llm.components import connected_components

WORDS = "aa bb cc dd ee ff gg hh ii jj kk ll mm nn oo pp".split()


def made_up_texts(seed=1, n=60):
    """Texts that share passages and lines, with null, empty, blank and repeated ones."""
    rng = random.Random(seed)
    shared = [" ".join(rng.choices(WORDS, k=20)) for _ in range(4)]
    texts = []
    for _ in range(n):
        parts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 25))) for _ in range(rng.randint(1, 4))]
        parts += rng.sample(shared, rng.randint(0, 3))
        rng.shuffle(parts)
        texts.append("\n".join(parts))
    return [*texts, *texts[:8], texts[0].replace(" ", "  "), None, "", " \n\t", None, "é ß\n" * 5]


def frame(spark, texts):
    rows = [(i * 3, text, "x", i) for i, text in enumerate(texts)]
    # extra columns named like the operators' own
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n_removed int")


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, made_up_texts()).repartition(5).cache()


@pytest.mark.parametrize("range_bits", [16, 2])
def test_exact_duplicates(docs, monkeypatch, range_bits):
    monkeypatch.setattr(exact_dedup, "RANGE_SIZE_BITS", range_bits)
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    groups = {}
    for row in docs.collect():
        plain = "".join(c for c in row.text or "" if c not in " \t\n\v\f\r")
        groups.setdefault(plain, []).append((-len(row.text or ""), row.doc_id))
    assert len(found) == sum(map(len, groups.values()))
    for plain, rows in groups.items():
        for _, doc_id in rows:
            own = found[doc_id]
            assert (own.keep_id, own.group_size) == (min(rows)[1], len(rows))
            assert own.kept == (doc_id == own.keep_id)
            assert own.text_sha256 == hashlib.sha256(plain.encode()).hexdigest()


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a b")] * 3 + [(None, "ab")], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(rows).filter("kept").count() == 1


@pytest.mark.parametrize("bits", [0, 3, 10])
def test_quotient_filters_merge_without_loss(bits):
    import numpy as np
    values = np.random.default_rng(1).integers(0, 1 << 63, 500, dtype=np.uint64)
    parts = [np.r_[values, values[:50]], values[:100]]
    ranges = {}
    for part in parts:
        for number, *own in exact_dedup.build_filters(part, bits):
            ranges.setdefault(number, []).append(own)
    counts = {}
    for filters in ranges.values():
        counts |= dict(zip(*(x.tolist() for x in exact_dedup.merge_filters(filters, bits))))
    assert counts == {v: 1 + (i < 50) + (i < 100) for i, v in enumerate(values.tolist())}


@pytest.mark.parametrize("largest", [simhash.LARGEST_BUCKET, 15])
def test_fingerprint_links_connect_like_all_pairs(spark, largest):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
              for c in centres for _ in range(25)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in itertools.combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
            root[max(find(a), find(b))] = min(find(a), find(b))
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.fingerprint_links(frame, 4, largest)
    assert links.filter("bit_count(fingerprint ^ other) > 4").isEmpty()
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == {v: find(v) for v in signed}


def test_near_duplicates(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.fingerprint & (1 << 64) - 1 == simhash.fingerprint((row.document.text or "").encode())
    by_text = {}
    for row in rows:
        by_text.setdefault(" ".join((row.document.text or "").split()), set()).add(row.component_id)
    assert all(len(ids) == 1 for ids in by_text.values())
    kept = simhash.remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})


def test_repeated_line_runs(docs):
    seen, removed, order = {}, {}, sorted(docs.collect(), key=lambda r: r.doc_id)
    for row in order:
        lines = row.text.split("\n") if row.text is not None else []
        windows = [(start, lines[start:start + 2]) for start in range(max(len(lines) - 1, min(len(lines), 1)))]
        windows += [(i, [line]) for i, line in enumerate(lines) if len(line.split()) >= 5]
        for start, window in windows:
            place = seen.setdefault(tuple(window), (row.doc_id, start))
            if place < (row.doc_id, start):
                removed.setdefault(row.doc_id, set()).update(range(start, start + len(window)))
    found = {r.doc_id: r for r in line_dedup.remove_repeated_runs(docs, run=2).collect()}
    assert removed and len(found) == len(order)
    for row in order:
        gone = removed.get(row.doc_id, set())
        kept = None if row.text is None else "\n".join(
            line for i, line in enumerate(row.text.split("\n")) if i not in gone)
        assert (found[row.doc_id].text, found[row.doc_id].n_removed) == (kept, len(gone))


def test_single_lines_and_short_texts(spark):
    long, unspaced = "all rights are reserved here", "版权所有翻印必究"
    texts = [f"one\n{long}\ntwo", f"{long}\nthree", f"four\n{unspaced}\nfive\nsix", f"seven\n{unspaced}\none",
             "short\ntext", "short\ntext", "short", "text\nshort\ntext\nshort"]
    found = line_dedup.remove_repeated_runs(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [
        texts[0], "three", texts[2], "seven\none", "short\ntext", "", "short", texts[7]]


def test_repeated_passages(docs, monkeypatch):
    for name, size in {"CHUNK_ROWS": 7, "LONG_TEXT": 200, "BUCKET_BYTES": 3000}.items():
        monkeypatch.setattr(substring_dedup, name, size)
    width, first, order = 6, {}, sorted(docs.collect(), key=lambda r: r.doc_id)
    for row in order:
        words = (row.text or "").split()
        for start in range(len(words) - width + 1):
            first.setdefault(tuple(words[start:start + width]), row.doc_id)
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, width).collect()}
    assert len(found) == len(order) and not docs.sparkSession.catalog.listTables()
    for row in order:
        words, gone = (row.text or "").split(), set()
        for start in range(len(words) - width + 1):
            if first[tuple(words[start:start + width])] < row.doc_id:
                gone.update(range(start, start + width))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        own = found[row.doc_id]
        assert (own.n_words, own.n_removed, own.text) == (len(words), len(gone), kept)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for operator in (exact_dedup.exact_duplicates, line_dedup.remove_repeated_runs,
                     simhash.remove_near_duplicates, substring_dedup.remove_repeated_passages):
        assert operator(empty).count() == 0
    assert connected_components(spark.createDataFrame([], "a long, b long")).where(F.lit(True)).count() == 0
