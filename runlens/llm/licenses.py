"""Finding licence notices in texts by a positional index of rare words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever they stand, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices: label, wording, and the phrases without which it is not this licence.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license", "version 2"]),
    ("gpl-2.0", "licensed under the gnu general public license version 2",
     ["general public license", "version 2"]),
    ("gpl-3.0", "licensed under the gnu general public license version 3",
     ["general public license", "version 3"]),
    ("lgpl", "under the terms of the gnu lesser general public license", ["lesser general public"]),
    ("agpl", "under the terms of the gnu affero general public license", ["affero general public"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("cc-by-nd", "licensed under cc by nd 4 0", ["cc by nd"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files",
     ["permission is hereby granted", "free of charge"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met",
     ["redistribution and use", "source and binary forms"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted", ["with or without fee"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license"]),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     ["unencumbered software", "public domain"]),
    ("lgpl", "under the terms of the gnu library general public license", ["library general public"]),
]
# the header that the GPL asks for in each file, with and without later versions
NOTICES += [
    (f"gpl-{version}.0", "under the terms of the gnu general public license as published by the free software "
     f"foundation {either}version {version} of the license",
     ["gnu general public license as published by", f"version {version}"])
    for version in (2, 3) for either in ("either ", "")]
# the names of Creative Commons licences in full, as their deeds and notices spell them
NOTICES += [
    (label, f"creative commons attribution {terms}", [f"creative commons attribution {terms}"])
    for label, spellings in {
        "cc-by": ["1 0", "2 0", "2 5", "3 0", "4 0"],
        "cc-by-nc": ["noncommercial", "non commercial"],
        "cc-by-sa": ["sharealike", "share alike"],
        "cc-by-nd": ["noderivatives", "noderivs", "no derivatives", "no derivs", "no derivative works"],
    }.items() for terms in spellings]
# Creative Commons licences with two further terms
NOTICES += [
    (label, wording, [wording]) for label, wordings in {
        "cc-by-nc-sa": ["cc by nc sa", "attribution noncommercial sharealike", "attribution non commercial share alike"],
        "cc-by-nc-nd": ["cc by nc nd", "attribution noncommercial noderivatives", "attribution noncommercial noderivs"],
    }.items() for wording in wordings]
# the titles of the GNU licences, which head the licence texts themselves
NOTICES += [
    (label, title, [title]) for label, title in {
        "gpl-2.0": "gnu general public license version 2", "gpl-3.0": "gnu general public license version 3",
        "lgpl": "gnu lesser general public license", "agpl": "gnu affero general public license"}.items()]
# one-line notices in source files; further words such as "or later" may follow
NOTICES += [
    (label, f"spdx license identifier {name}", [f"spdx license identifier {name}"]) for label, name in {
        "mit": "mit", "apache-2.0": "apache 2 0", "gpl-2.0": "gpl 2 0", "gpl-3.0": "gpl 3 0", "lgpl": "lgpl",
        "agpl": "agpl", "bsd": "bsd", "isc": "isc", "mpl-2.0": "mpl 2 0", "unlicense": "unlicense",
        "cc-by": "cc by", "cc-by-nc": "cc by nc", "cc-by-sa": "cc by sa", "cc-by-nd": "cc by nd",
        "cc-by-nc-sa": "cc by nc sa", "cc-by-nc-nd": "cc by nc nd"}.items()]
#: Indexed words of a notice, and how many of them must agree on its place.
RARE_WORDS, AGREEING = 4, 2

_OTHER = bytes(c for c in range(128) if not chr(c).isalnum())
WORD_TABLE = bytes.maketrans(_OTHER + bytes(range(65, 91)), b" " * len(_OTHER) + bytes(range(97, 123)))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and any other characters beyond ASCII."""
    return text.translate(WORD_TABLE).split()


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return pc.fill_null(batch["text"], "").cast(pa.binary()).to_pylist()


def _starts(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """All places where the phrase's words stand consecutively."""
    found, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                found.append(at)
    except ValueError:
        return found


def document_frequencies(docs: DataFrame, notices: list) -> tuple[dict[bytes, int], int]:
    """In how many texts each word of the notices occurs, and the number of texts."""
    vocabulary = {word for _, wording, _ in notices for word in wording.encode().split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in _texts(batch):
                seen.update(vocabulary.intersection(words_of(text)))
            seen[b""] += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.decode() for w in seen], pa.string()), pa.array(list(seen.values()), pa.int64())],
            ["word", "texts"])

    rows = docs.select("text").mapInArrow(count, "word string, texts long").groupBy("word").agg(
        F.sum("texts").alias("texts")).collect()  # one row per word of the notices
    counts = {row["word"].encode(): row["texts"] for row in rows}
    return counts, counts.pop(b"", 0)


def rare_word_index(notices: list, counts: dict[bytes, int], n_texts: int
                    ) -> dict[bytes, list[tuple[int, int]]]:
    """Postings (notice, position) of every notice's words of highest inverse document frequency."""
    postings = defaultdict(list)
    for number, (_, wording, _) in enumerate(notices):
        words = wording.encode().split()
        idf = {w: math.log((n_texts + 1) / (counts.get(w, 0) + 1)) for w in words}
        for word in sorted(idf, key=lambda w: (-idf[w], w))[:RARE_WORDS]:
            postings[word] += [(number, i) for i, w in enumerate(words) if w == word]
    return dict(postings)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: list | None = None) -> DataFrame:
    """Licences named in each text: ``doc_id``, ``n_words``, ``n_base``, ``first_word``,
    ``last_word``, ``base_labels``, ``labels`` and ``score``.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored and null
    texts are empty.  ``n_base`` counts the places of all ``phrases``;
    ``first_word`` and ``last_word`` are the first and last of them, as word
    numbers from 0, null without any.

    ``labels`` adds licences recognised by their notice.  The rarest words of
    each notice, by document frequency over the whole table, are indexed with
    their positions.  Where a text has such words, each votes for the place at
    which the notice would begin; where two agree, the notice's mandatory
    phrases must stand within its length.  ``score`` is the largest share of a
    notice's words found in their places, 1 for a text with a base phrase and
    0 for one without a licence.  Labels are distinct, sorted and joined by
    commas; without any they are empty.
    """
    phrases, notices = phrases or BASE_PHRASES, notices or NOTICES
    index = rare_word_index(notices, *document_frequencies(docs, notices))
    base = [(phrase.encode().split(), label) for phrase, label in phrases.items()]
    known = [(label, wording.encode().split(), [p.encode().split() for p in keys])
             for label, wording, keys in notices]

    def noticed(words: list[bytes]) -> dict[str, float]:
        votes = defaultdict(set)
        for at, word in enumerate(words):
            for number, position in index.get(word, ()):
                votes[number, at - position].add(word)
        found: dict[str, float] = {}
        for (number, start), agreeing in votes.items():
            label, wording, keys = known[number]
            if len(agreeing) < AGREEING:
                continue
            span = words[max(start, 0):start + len(wording)]
            if all(_starts(span, key) for key in keys):
                share = sum(words[start + i:start + i + 1] == [w] for i, w in enumerate(wording)
                            if start + i >= 0) / len(wording)
                found[label] = max(share, found.get(label, 0))
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                words = words_of(text)
                places = [(at, label) for phrase, label in base for at in _starts(words, phrase)]
                own = noticed(words)
                labels = {label for _, label in places}
                rows.append((len(words), len(places), min(places)[0] if places else None,
                             max(places)[0] if places else None, ",".join(sorted(labels)),
                             ",".join(sorted(labels | own.keys())),
                             1.0 if places else max(own.values(), default=0.0)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                 "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
