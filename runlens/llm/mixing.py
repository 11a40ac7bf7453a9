"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Expected copies are whole multiples of 1 / UNIT, so that prefix sums stay exact.
UNIT = 1 << 24
#: Documents of one source and size class are ranked in so many separate parts.
PARTS = 256
#: Above every size class (eight for each doubling of a 64-bit size).
CLASSES = 1000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Size and target of every source; ``sizes`` holds ``source`` and ``size`` of each document.

    Sources take ``weights`` in turn, ordered by code point with null last.
    They divide ``share`` times the whole size by weight; a target stops at
    ``most`` times its source's size and the others divide the excess, again
    by weight.  That fixed point is one level: with sources ordered by size
    per weight, the level is what the fuller sources leave, per remaining
    weight, at its highest.  An empty source has target 0.  Works on one row
    per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("ratio", "rank")
    rest = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(ordered))
        .withColumn("weight", weight)
        .withColumn("ceiling", F.lit(most) * F.col("source_size"))
        .withColumn("ratio", F.col("ceiling") / F.col("weight"))
        .withColumn("left", F.lit(share) * F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size",
                F.least("ceiling", F.col("weight") * F.col("level")).alias("target"))
    )


def with_copies(docs: DataFrame, columns: list[str] | None = None, seed: int = 42, **targets) -> DataFrame:
    """How often the mix takes each document: ``document`` (``columns`` of the input, all by
    default), ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` holds ``doc_id``, ``text`` and ``source``; ``targets`` are the
    options of :func:`source_targets`.  Every document of a source expects
    target / source size copies.  Along the source's documents the expected
    copies are summed up from one random offset, and a document is taken once
    for each whole number that its step crosses.  The order goes up through
    the size classes with half of the documents and down with the others:
    neighbours are of like size and both ends are small, so the offset hardly
    moves the number of words taken.  So no document is taken
    more often than its expected copies rounded up, and the words taken stay
    near the target.

    The rank of a document is its rank within its part (source, size class
    and hash of the id) plus the rows of the parts before, so a source that
    holds most documents is still ranked by many tasks.  Null ids, texts and
    sources are ordinary values; null and empty texts have size 0.  Repeated
    rows are taken separately.  The same rows give the same mix.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("document"), "source",
        F.col("doc_id").alias("id"), word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("hash"))
    sized = (sized.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int"))
             .withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
             .withColumn("size_class", F.when(F.col("part") % 2 == 0, F.col("size_class"))
                         .otherwise(2 * CLASSES - F.col("size_class"))))
    key = ["source", "size_class", "part"]
    parts = sized.groupBy(*key).agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    earlier = (Window.partitionBy("source").orderBy("size_class", "part")
               .rowsBetween(Window.unboundedPreceding, -1))
    steps = source_targets(parts, **targets).select(
        F.col("source").alias("of"), "source_size", "target",
        F.coalesce(F.round(F.try_divide("target", "source_size") * UNIT), F.lit(0))
        .cast("long").alias("step"))
    parts = (parts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
             .join(steps, F.col("source").eqNullSafe(F.col("of")))
             .select(F.col("source").alias("of"), F.col("size_class").alias("of_class"),
                     F.col("part").alias("of_part"), "before", "source_size", "target", "step"))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("size", "id", "hash"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(UNIT))
    return (
        sized.withColumn("rank", rank)
        .join(parts, F.col("source").eqNullSafe(F.col("of"))
              & (F.col("size_class") == F.col("of_class")) & (F.col("part") == F.col("of_part")))
        .withColumn("reached", (F.col("before") + F.col("rank")) * F.col("step") + offset)
        .withColumn("copies", F.floor(F.col("reached") / UNIT)
                    - F.floor((F.col("reached") - F.col("step")) / UNIT))
        .select("document", "size", "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame, seed: int = 42, **targets) -> DataFrame:
    """The mixed documents, each as often as the mix takes it, with the columns of ``docs``."""
    return (with_copies(docs, None, seed, **targets).filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))
