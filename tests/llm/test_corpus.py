"""Languages, leaks, licences, quotations, mixing and token files on made-up rows."""

import os
import random
import re
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from runlens.llm import decontamination, language, licenses, mixing, quotations, token_files

# Made-up languages: words from different letters.
ALPHABETS = {"one": "abcde", "two": "fghij", "three": "éàklm"}


def words(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, ALPHABETS[lang], rng.randint(5, 60)), lang, "kept")
            for i in range(200) for lang in [rng.choice(list(ALPHABETS))]]
    rows += [(200, None, "one", ""), (201, "12 34 ! \u00b2 \u00bd \u2167", "two", ""), (202, "", None, ""),
             (203, words(rng, ALPHABETS["two"], 5000), None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    found = {r.document.doc_id: r for r in language.predict_languages(docs).collect()}
    assert len(found) == len(rows)
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in found)
    assert all(0 <= r.score <= 1 for r in found.values())
    held = [r for i, r in found.items() if r.held_out and i < 200]
    assert np.mean([r.lang_pred == r.document.lang for r in held]) > 0.95
    assert [found[i].lang_pred for i in (200, 201, 202, 203)] == ["und", "und", "und", "two"]
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r.lang_pred for r in language.predict_languages(unlabelled).collect()} == {"und"}


def test_gradients_match_differences():
    rng = np.random.default_rng(4)
    spans = rng.integers(1, 256, (5, 3)).astype(np.uint8)
    inputs = rng.standard_normal((3 * language.UNITS, 256)).astype(np.float32)
    recurrent = (rng.standard_normal((3 * language.UNITS, language.UNITS)) * 0.5).astype(np.float32)
    outer = rng.standard_normal((5, language.UNITS, 3)).astype(np.float32)
    trace = []
    language.read_spans(spans, inputs, recurrent, trace)
    _, found = language._through_time(spans, recurrent, trace, outer)
    for at in [(0, 0), (language.UNITS, 3), (2 * language.UNITS + 1, 2)]:
        ends = []
        for step in (1e-2, -1e-2):
            moved = recurrent.copy()
            moved[at] += step
            ends.append((language.read_spans(spans, inputs, moved) * outer).sum(dtype=np.float64))
        assert found[at] == pytest.approx((ends[0] - ends[1]) / 2e-2, rel=0.05, abs=0.02)


def test_leaks_of_edited_items(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnop"
    items = [(i, words(rng, letters, rng.randint(12, 50))) for i in range(60)]
    rows, expected = [], {}
    for i, text in items:
        own = text.split()
        for _ in range(len(own) // 10):
            own[rng.randrange(len(own))] = "changed"
        rows.append((i, f"{words(rng, letters, 70)} {' '.join(own).upper()}, {words(rng, letters, 70)}"))
        expected[i] = i
    rows += [(100 + i, words(rng, letters, 200)) for i in range(60)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (None, None), (99, "")], "item_id long, text string")
    leaks = {r.document.doc_id: [x.item_id for x in r.leaks]
             for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert len(leaks) == len(rows)
    assert np.mean([leaks[i] == [i] for i in expected]) >= 0.95
    assert not any(own for i, own in leaks.items() if i >= 100)
    assert decontamination.find_leaks(docs, benchmark.limit(0)).filter("size(leaks) > 0").isEmpty()


@pytest.mark.parametrize("size", [40, 300, 800])
@pytest.mark.parametrize("kinds", ["replace", "remove", "replace remove add"])
def test_leaks_with_all_edits_allowed(size, kinds):
    rng = random.Random(size)
    items = [[f"w{rng.randrange(20_000)}" for _ in range(size)] for _ in range(100)]
    texts = []
    for item in items:
        own = [[word] for word in item]
        for at in rng.sample(range(size), size // 5):
            own[at] = {"replace": ["new"], "remove": [], "add": ["new", item[at]]}[rng.choice(kinds.split())]
        texts.append(" ".join(word for words in own for word in words))
    matcher = decontamination.Matcher([(i, " ".join(item)) for i, item in enumerate(items)], 0.8)
    found = matcher.find(pa.array(texts))
    assert np.mean([[x[0] for x in own] == [i] for i, own in enumerate(found)]) >= decontamination.TARGET_RECALL


def test_leaks_at_the_end_of_a_batch():
    item = [f"w{i}" for i in range(50)]
    matcher = decontamination.Matcher([(1, " ".join(item))], 0.8)
    assert matcher.find(pa.array(["other words", " ".join(item[:41])])) == [[], [(1, 9)]]
    assert matcher.find(pa.array([""])) == [[]]


def test_least_edits_is_the_edit_distance():
    rng = random.Random(6)
    for _ in range(200):
        pattern, text = rng.choices(range(4), k=rng.randint(1, 9)), rng.choices(range(4), k=rng.randint(0, 14))
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            new = [i]
            for j, t in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
            row = new
        places = {p: sum(1 << i for i, q in enumerate(pattern) if q == p) for p in pattern}
        item = decontamination.Item(0, np.array(pattern), places, 0)
        assert decontamination.least_edits(item, text) == min(row)


def test_licenses(spark):
    permission = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                  "software and associated documentation files")
    texts = ["Under the MIT License; see the mit license.", f"x y {permission} (the Software)",
             "permission to copy this software", "Licensed under the Apache License, Version 2.0.",
             "mitlicense gnu general public", None, "", "ccby CC-BY é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [found[i].labels for i in range(8)] == [
        "mit", "mit", "", "apache,apache-2.0", "", "", "", "cc-by"]
    assert [found[i].n_base for i in range(8)] == [2, 0, 0, 1, 0, 0, 0, 1]
    assert (found[0].first_word, found[0].last_word, found[0].n_words) == (2, 6, 8)
    assert (found[5].n_words, found[5].first_word, found[1].base_labels) == (0, None, "")
    assert all(0 <= r.score <= 1 for r in found.values()) and found[1].score > 0.9


def test_titles_and_identifiers(spark):
    texts = {"// SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
             "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999": "lgpl",
             "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "gpl,gpl-3.0",
             "This file is CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
             "The committee granted the public a license to attribution of version 3 of mit software.": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(texts.values())


def test_published_license_notices(spark):
    header = """
     * This program is free software{} you can redistribute it and/or modify
     * it under the terms of the GNU {}General Public License as published by
     * the Free Software Foundation{} version {} of the License{}
     *
     * This program is distributed in the hope that it will be useful,"""
    later = ", or\n     * (at your option) any later version."
    deed = "This work is licensed under a Creative Commons Attribution{} License. To view a copy of this license"
    texts = {
        header.format(":", "", ", either", 3, later): "gpl-3.0",
        header.format(";", "", "; either", 2, later): "gpl-2.0",
        header.format(";", "", ";", 2, "."): "gpl-2.0",
        header.format(";", "Lesser ", "; either", "2.1", later): "lgpl",
        header.format(";", "Library ", "; either", 2, later): "lgpl",
        header.format(":", "Affero ", ", either", 3, later): "agpl",
        deed.format(" 4.0 International"): "cc-by",
        deed.format("-NonCommercial 4.0 International"): "cc-by-nc",
        deed.format("-NonCommercial-ShareAlike 4.0 International"): "cc-by-nc,cc-by-nc-sa",
        deed.format("-ShareAlike 3.0 Unported"): "cc-by-sa",
        deed.format("-NoDerivatives 4.0 International"): "cc-by-nd",
        "Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "The creative commons of the village": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(docs).collect()}
    assert [[x for x in found[i] if x != "gpl"] for i in range(len(texts))] == [x.split(",") for x in texts.values()]


def test_quotations(spark):
    # Made-up conversations.
    rows = [(1, 0, "a", "Shall we meet?\nMonday suits me."),
            (1, 1, "b", "> Shall we   meet?\n> Monday suits me.\n\nYes."),
            (1, 2, "a", "> > Shall we meet?\n> Yes.\nFine"),
            (1, 3, "c", "> monday suits me.\nNot me."), (1, 4, "c", "> lost words\nWhat?"),
            (2, 0, "a", "Shall we meet?"), (2, 1, "b", None), (None, None, None, "> x")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): (r.parent_turn, r.root_turn, r.depth, r.text, r.n_quotes)
             for r in quotations.link_quotations(messages).collect()}
    assert found == {
        (1, 0): (None, 0, 0, "Shall we meet?\nMonday suits me.", 0), (1, 1): (0, 0, 1, "Yes.", 1),
        (1, 2): (1, 0, 2, "Fine", 2), (1, 3): (0, 0, 1, "Not me.", 1), (1, 4): (None, 4, 0, "What?", 1),
        (2, 0): (None, 0, 0, "Shall we meet?", 0), (2, 1): (None, 1, 0, None, 0),
        (None, None): (None, None, 0, "", 1)}


def test_quotations_of_parts(spark):
    # Made-up conversation.
    first = ("Hello all,\n\nthe old printer on the second floor is broken again and nobody knows why. "
             "Who can help?\n\nThe new one arrives in May.")
    rows = [(1, 0, "a", first), (1, 1, "b", "Thanks for telling us.\nI will be away."),
            (1, 2, "c", "> Who can help?\nI can."),
            (1, 3, "d", "> the second floor is broken\n> again and nobody knows\nI do."),
            (1, 4, "e", "> Hello all,\nHello.\n> The new one arrives in May.\nGood."),
            (1, 5, "f", "> I will be away.\nUntil when?"), (1, 6, "g", "> The new printer is broken.\nReally?")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.turn: (r.parent_turn, r.text) for r in quotations.link_quotations(messages).collect()}
    assert [found[turn] for turn in range(2, 7)] == [
        (0, "I can."), (0, "I do."), (0, "Hello.\nGood."), (1, "Until when?"), (None, "Really?")]


def test_mix_meets_targets(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "c", "c", "c", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, "a")], "doc_id long, text string, source string")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    targets, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        if not full:
            targets |= share
            break
        targets |= {s: 2.0 * sizes[s] for s in full}
        free, left = free - full, left - sum(2 * sizes[s] for s in full)
    found = mixing.with_copies(docs, ["source"]).collect()
    assert len(found) == 3001 and all(0 <= r.copies <= 2 for r in found)
    for source, target in targets.items():
        own = [r for r in found if r.document.source == source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(target, rel=0.03)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)


def test_mix_of_repeated_ids_does_not_depend_on_order(spark):
    rows = [(i % 3, f"word{i}", "a") for i in range(60)]
    mixes = [sorted(r.text for r in mixing.mix_sources(spark.createDataFrame(
        own, "doc_id long, text string, source string")).collect()) for own in (rows, rows[::-1])]
    assert mixes[0] == mixes[1]


def test_short_items_are_ordinary_prose(spark):
    docs = spark.createDataFrame([(1, "oh yes it is, and one two three four five")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, "One two three four five.")], "item_id long, text string")
    row = decontamination.find_leaks(docs, items).first()
    assert [(leak.item_id, leak.edits) for leak in row.leaks] == [(2, 0)]


def test_letters_that_gain_a_mark_keep_their_stop(spark):
    """Every letter and sign before stops, as the tokenizer reads the whole text."""
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = [chr(c) for c in range(33, 0x30000) if not 0xD800 <= c < 0xE000 and (c < 0x3400 or c % 97 == 0
                                                                                or 0xFA00 < c < 0xFB50)]
    texts = [" ".join(f"a{c}. {c}, x{c}{c};" for c in letters[i:i + 50]) for i in range(0, len(letters), 50)]
    encode, _ = token_files._encoder(path.read_text("utf-8"))
    wanted = Tokenizer.from_file(str(path)).encode_batch(texts, add_special_tokens=False)
    for text, ids, own in zip(texts, encode(pa.array(texts)), wanted):
        assert np.frombuffer(ids, np.uint32).tolist() == own.ids, text


def test_token_files(spark, tmp_path):
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(8)
    texts = [words(rng, "abcdeéß'.,!?0123", rng.randint(0, 60)) for _ in range(150)]
    texts += [None, "", "<|endoftext|> The END.", "it's, 'S", "x" * 5000, " ".join(["same words again"] * 900)]
    docs = spark.createDataFrame([(len(texts) - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path.read_text("utf-8"), shard_tokens=1500)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(str(path)), 0
    assert [r.doc_id for r in found] == list(range(1, len(texts) + 1))
    for row, text in zip(found, reversed(texts)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(row.ids, np.uint32).tolist() == ids
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(row.ids))
        start += len(ids)
    shard = max(spark.read.parquet(str(tmp_path / "ids")).collect(), key=lambda r: r.n_tokens).asDict()
    whole = token_files.decode(shard)
    assert len(shard["symbols"]) < len(whole) / 4
    for a, b in [(0, 5), (7, 7), (1000, 2001), (shard["n_tokens"] - 1, shard["n_tokens"])]:
        assert token_files.decode(shard, a, b) == whole[4 * a:4 * b]


def test_later_tasks_of_a_process_know_the_parts_of_words(monkeypatch):
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
    list(token_files._encoder(tokenizer)[0](pa.array(["Plain, words 12"])))

    def fail(*args):
        raise AssertionError("encoded again")

    monkeypatch.setattr(token_files.PartIds, "_encode", fail)
    found, = token_files._encoder(tokenizer)[0](pa.array(["words21 plain,"]))
    assert np.frombuffer(found, np.uint32).tolist() == Tokenizer.from_str(tokenizer).encode(
        "words21 plain,", add_special_tokens=False).ids


def test_known_parts_take_little_memory():
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    letters = "abcdefghijklmnopqrstuvwxyz"
    parts = [a + b + c + "q" for a in letters for b in letters for c in letters]
    tracemalloc.start()
    try:
        before = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
        known = token_files.PartIds(tokenizer)
        known.of_words(pa.array(parts))
        taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert taken < 60 * len(parts)
    assert known.of_words(pa.array(parts[::500])).to_pylist() == [
        own.ids for own in tokenizer.encode_batch(parts[::500], add_special_tokens=False)]


def test_words_follow_the_pattern():
    text = "Ab-c\tÀé_9\x7f\x0bZ q"
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert [w.decode() for w in licenses.words_of(text.encode())] == re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
