"""Fill-in-the-middle examples and vector codes against plain versions on made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from runlens.llm import infill, jobs, vector_codes


@pytest.mark.parametrize("n", [0, 1, 16, 17, 400, 5000])
def test_skip_list_finds_every_rank(n):
    lengths = np.random.default_rng(n).integers(1, 9, n)
    units, ends = infill.SkipList(lengths, n), np.r_[0, np.cumsum(lengths)]
    assert len(units.lanes) >= 1 + (n > 16) + (n > 1000)
    assert [units.chars_before(rank) for rank in range(n + 1)] == ends.tolist()


def plain_example(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return n, "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_infill_examples(spark, tmp_path):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab \n<PSM>é漢🙂\0", k=rng.choice([1, 5, 80, 3000]))) for _ in range(150)]
    texts += [None, "", "a<S>b", "x" * 200_000, texts[0]]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, form string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = jobs.infill_examples(spark, str(tmp_path)).collect()
    assert found[0].__fields__ == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                                   "restored_sha256"]
    assert {r.form for r in found} == {"plain", "psm", "spm"} and len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        *parts, example = plain_example(row.doc_id, text)
        assert list(row) == [row.doc_id, *parts, sha(example), sha(text)]


def test_infill_cuts_between_words(spark):
    docs = spark.createDataFrame([(i, f" one  two {i} three\n") for i in range(60)] + [(None, "a b")] * 2,
                                 "doc_id long, text string")
    rows = infill.fill_in_middle(docs, unit=r"\S+", plain_percent=0).collect()
    ends = {0, 6, 10, *(11 + len(str(i)) for i in range(60)), *(17 + len(str(i)) for i in range(60))}
    for row in rows[:60]:
        assert row.n == 4 and row.form != "plain"
        assert {row.prefix_chars, row.prefix_chars + row.middle_chars} <= ends
    assert rows[60] == rows[61]
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def plain_codes(vectors, parts=4, entries=256, rounds=4):
    whole = np.floor(1024 * np.array([v for _, v in vectors], np.float64)).astype(int)
    codes, errors, books = [], np.zeros(len(vectors), int), []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            squares = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            own = squares.argmin(axis=1)
            if turn < rounds:
                for e in range(len(book)):
                    if (own == e).any():
                        book[e] = part[own == e].sum(axis=0) // (own == e).sum()
        codes.append(own)
        errors += squares.min(axis=1)
        books.append(book)
    return np.array(codes).T, errors, books


@pytest.mark.parametrize("members", [vector_codes.MEMBERS_PER_OWNER, 30])
def test_embedding_codes(spark, tmp_path, monkeypatch, members):
    monkeypatch.setattr(vector_codes, "MEMBERS_PER_OWNER", members)
    rng = np.random.default_rng(6)
    values = rng.normal(0, 0.1, (900, 8)).astype(np.float32)
    values[300:600] = values[7]  # a third of all rows is one vector
    values[610] = 3000.0  # needs more than doubles hold
    vectors = [(i * 2, v.tolist()) for i, v in enumerate(values)]
    odd = [(1, None), (3, [0.1] * 7 + [None]), (5, [float("nan")] * 8), (7, [float("inf")] * 8), (1801, [0.1] * 4)]
    rows = [(i, v, None if i % 5 == 0 else i % 3) for i, v in vectors + odd]
    random.Random(7).shuffle(rows)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(
        str(tmp_path / "embeddings.parquet"))
    codes, errors, books = plain_codes(vectors)
    found = {r.vec_id: r for r in jobs.embedding_codes(spark, str(tmp_path)).collect()}
    numbers = sha(",".join(str(x) for book in books for x in book.ravel()))
    by_label = {}
    for (i, _), error in zip(vectors, errors):
        by_label[i % 5 and i % 3 + 1] = by_label.get(i % 5 and i % 3 + 1, 0) + error
    assert len(found) == len(vectors)
    for (i, _), code, error in zip(vectors, codes, errors):
        assert list(found[i]) == [i, bytes(code.tolist()).hex(), error, by_label[i % 5 and i % 3 + 1], numbers]


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(2, [1.0, 2.0]), (1, [3.0, 4.0]), (1, [3.0, 4.0])],
                                  "vec_id long, embedding array<double>")
    codes, books = vector_codes.encode_vectors(frame, parts=2)
    assert [len(book) for book in books] == [3, 3]
    assert sorted((r.vector.vec_id, r.codes, r.error) for r in codes.collect()) == [
        (1, [0, 0], 0), (1, [0, 0], 0), (2, [2, 2], 0)]
    assert vector_codes.encode_vectors(frame.limit(0))[0].count() == 0
    empty = vector_codes.encode_vectors(frame.selectExpr("vec_id", "array_remove(array(1d), 1d) embedding"))[0]
    assert [(r.codes, r.error) for r in empty.collect()] == [([0, 0, 0, 0], 0)] * 3
