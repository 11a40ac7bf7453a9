"""Removing repeated lines and runs of lines, found by winnowing over line hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.session import written

#: Letters of writing systems without spaces between words; each counts as a word.
UNSPACED = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"


def _line_ids(text: Column, line_words: int) -> Column:
    """128 bits per line, as two independent 64-bit hashes, and whether it has too few words to
    be compared alone."""
    enough = rf"^\s*+(?:(?:[{UNSPACED}]|[^\s{UNSPACED}]++)\s*+){{{line_words}}}"
    return F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b"),
        (~line.rlike(enough)).alias("short")))


def _anchors(lines: Column, run: int) -> Column:
    """Each long line, and the least line of every window of ``run`` lines (or of a whole text
    of fewer) with a short one, each place once."""
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(lines) - run + 1)),
                      lambda start: F.exists(F.slice(lines, start, run), lambda line: line["short"]))
    least = F.transform(starts, lambda start: F.array_min(F.transform(
        F.slice(lines, start, run),
        lambda line, i: F.struct(line.alias("line"), (start + i).alias("at"), F.lit(False).alias("alone")))))
    alone = F.transform(lines, lambda line, i: F.struct(
        line.alias("line"), (i + 1).alias("at"), F.lit(True).alias("alone")))
    return F.concat(F.array_distinct(least), F.filter(alone, lambda place: ~place["line"]["short"]))


def remove_repeated_runs(docs: DataFrame, run: int = 3, line_words: int = 5) -> DataFrame:
    """``docs`` with later copies of repeated lines and line runs deleted from ``text``, and the
    columns ``n_lines`` and ``n_removed``.

    A line of at least ``line_words`` words goes if it also stands at an
    earlier place: in a document with a smaller ``doc_id`` (null first) or
    further up in the same text.  Shorter lines, which recur by chance, go if
    they lie in ``run`` consecutive lines that also stand at an earlier place,
    or if their whole text has fewer lines and an earlier text is equal.
    Copies are judged on the input, not on what is left.  Input columns of
    those two names are replaced.

    Of each window of ``run`` lines the least line hash is its anchor.  Equal
    runs have equal anchors, so only around anchors that repeat are windows
    compared, up to ``run`` - 1 lines to both sides; the copies of a longer
    run overlap and go together.  A long line is a window of its own, and
    windows of long lines alone need no comparison.  Each window is compared
    with its first place alone, never with all others.

    Null texts stay null with 0 lines; an empty text has one empty line.
    Rows equal in id and text count as one document, so they are treated
    alike.
    """
    placed = docs.select(F.struct("*").alias("document")).select(
        "document", F.col("document.doc_id").alias("id"),
        F.xxhash64("document.text").alias("text_hash"))
    alone = F.col("anchor.alone")
    anchors = written(
        placed.withColumn("lines", _line_ids(F.col("document.text"), line_words))
        .select("id", "text_hash", "lines", F.explode(_anchors(F.col("lines"), run)).alias("anchor"))
        .withColumn("first", F.when(alone, F.col("anchor.at"))
                    .otherwise(F.greatest(F.lit(1), F.col("anchor.at") - run + 1)))
        .select("id", "text_hash", F.struct("anchor.line", "anchor.alone").alias("anchor"), "first",
                F.slice("lines", F.col("first"), F.when(alone, 1).otherwise(
                    F.col("anchor.at") - F.col("first") + run)).alias("around")), "line-anchors")
    repeated = anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    windows = written(
        anchors.join(repeated, "anchor", "left_semi")
        .select("id", "text_hash", "first", "around", F.explode(F.sequence(
            F.lit(0), F.greatest(F.lit(0), F.size("around") - run))).alias("i"))
        .select(F.slice("around", F.col("i") + 1, run).alias("window"),
                F.struct("id", "text_hash", (F.col("first") + F.col("i")).alias("start"))
                .alias("place")), "line-windows")
    firsts = windows.groupBy("window").agg(F.min("place").alias("earliest"))
    covered = (
        windows.join(firsts, "window").filter("place > earliest")
        .groupBy(F.col("place.id").alias("in_id"), F.col("place.text_hash").alias("in_text"))
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence(
            F.col("place.start"), F.col("place.start") + F.size("window") - 1)))).alias("covered")))
    lines = F.split("document.text", "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), F.col("covered")),
                       lambda i: F.get(lines, i - 1))
    columns = [F.col(f"document.`{c}`") if c != "text" else
               F.when(F.col("covered").isNull(), F.col("document.text"))
               .otherwise(F.array_join(kept, "\n")).alias("text")
               for c in docs.columns if c not in ("n_lines", "n_removed")]
    return placed.join(covered, F.col("id").eqNullSafe(F.col("in_id"))
                       & (F.col("text_hash") == F.col("in_text")), "left").select(
        *columns, F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"))
