"""Fill-in-the-middle examples: texts cut at two random places and put in another order."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One in this many nodes of a lane also stands in the lane above.
LANE_RATIO = 16
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")


class SkipList:
    """An indexable skip list over the units of one text.

    Every node knows how many units and how many code points lie between it
    and the next node of its lane, and where it stands in the lane below.
    """

    def __init__(self, unit_chars: np.ndarray, seed: int = 0):
        """``unit_chars``: each unit's length in code points."""
        rng = np.random.default_rng(seed)
        units, chars = np.ones(len(unit_chars), np.int64), unit_chars
        self.lanes = [(units, chars, None)]
        while len(units) > LANE_RATIO:
            # the first node heads every lane; the next ones are promoted by chance
            gaps = rng.geometric(1 / LANE_RATIO, 2 + 2 * len(units) // LANE_RATIO)
            below = np.r_[0, np.cumsum(gaps)]
            below = below[below < len(units)]
            if len(below) == len(units):
                continue
            units, chars = np.add.reduceat(units, below), np.add.reduceat(chars, below)
            self.lanes.append((units, chars, below))

    def chars_before(self, rank: int) -> int:
        """Code points in the first ``rank`` units, found from the top lane downwards."""
        node = seen = chars = 0
        for widths, char_widths, below in reversed(self.lanes):
            while node < len(widths) and seen + widths[node] <= rank:
                seen += int(widths[node])
                chars += int(char_widths[node])
                node += 1
            if seen == rank:
                break
            node = int(below[node])
        return chars


def unit_lengths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit; what stands between two matches belongs to the earlier one."""
    if unit is None:
        return np.ones(len(text), np.int64)
    starts = [m.start() for m in unit.finditer(text) if m.end() > m.start()]
    return np.diff([0, *starts[1:], len(text)]) if text else np.zeros(0, int)


def rearrange(text: str, numbers: list[int], unit: re.Pattern | None, plain_percent: int,
              suffix_first_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """One text's number of units, form, code points of prefix and middle, and example."""
    lengths = unit_lengths(text, unit)
    n = len(lengths)
    if not text or any(m in text for m in MARKERS) or numbers[2] % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    units = SkipList(lengths, numbers[0])
    a, b = sorted(units.chars_before(h % (n + 1)) for h in numbers[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if numbers[3] % 100 < suffix_first_percent:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, columns: list[str] | None = None, unit: str | None = None,
                   seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """An example of each text: ``document`` (``columns`` of the input, all by default),
    ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``example``.

    ``docs`` holds ``doc_id`` and ``text``.  Texts are cut before and after
    the middle, each time at the end of a unit: a code point, or a match of
    the regular expression ``unit`` with all that follows up to the next one.
    Form ``psm`` is prefix, suffix, middle and ``spm`` suffix, prefix, middle,
    each part behind its marker.  Form ``plain`` is the text as it was:
    ``plain_percent`` of the texts, those that hold a marker, and empty ones;
    its parts have null lengths.  Null texts count as empty.  Cuts and form
    depend on ``seed`` and ``doc_id`` alone, so reruns and repeated rows
    agree; all null ids count as one id.
    """
    inputs = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("document"),
                         F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    kind = inputs.schema["document"].dataType.simpleString()
    pattern = re.compile(unit) if unit else None

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].to_pylist(), pc.fill_null(batch["text"], "").to_pylist()):
                digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
                rows.append(rearrange(text, [int(digest[i:i + 8], 16) for i in range(0, 32, 8)],
                                      pattern, plain_percent, suffix_first_percent))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["document"], *map(pa.array, zip(*rows), kinds)] if rows else
                [batch["document"], *(pa.array([], k) for k in kinds)],
                ["document", "n", "form", "prefix_chars", "middle_chars", "example"])

    return inputs.mapInArrow(examples, f"document {kind}, n long, form string, prefix_chars long, "
                                       "middle_chars long, example string")


def restored_text(example: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(example, "|".join(MARKERS))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(example))
