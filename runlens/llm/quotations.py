"""Conversations without quotations, ordered by the replies that the quotations show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import checkpoint_root, written

QUOTE_MARKS = r"^(?:[ \t]*>)*"
#: So many words in a row show where they come from, wherever a quotation was cut.
TELLING_WORDS = 8


def _normalised(text: Column) -> Column:
    """Lower-case words one space apart, so that re-wrapped quotations still match."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _with_parts(passages: DataFrame) -> DataFrame:
    """Adds ``whole``, the hash of the words in ``lines``, and ``parts``, the hashes of their lines,
    sentences and runs of ``TELLING_WORDS`` words."""
    hashes = F.transform(F.split("words", " "), lambda word: F.xxhash64(word))
    runs = F.when(F.size("hashes") >= TELLING_WORDS, F.transform(
        F.sequence(F.lit(1), F.size("hashes") - TELLING_WORDS + 1),
        lambda start: F.xxhash64(F.slice("hashes", start, TELLING_WORDS)))).otherwise(
            F.expr("cast(array() as array<bigint>)"))
    pieces = F.concat(F.transform("lines", _normalised), F.split("words", r"(?<=[.!?]) "))
    return (
        passages.withColumn("words", _normalised(F.array_join("lines", " "))).filter("words != ''")
        .withColumn("hashes", hashes)
        .withColumn("whole", F.xxhash64("words"))
        .withColumn("parts", F.concat(F.transform(
            F.filter(pieces, lambda piece: piece != ""), lambda piece: F.xxhash64(piece)), runs))
        .drop("words", "hashes")
    )


def quoted_passages(messages: DataFrame) -> DataFrame:
    """Runs of lines of one quote level: ``message``, ``level`` (0: own words), ``place``, ``lines``.

    A line's level is the number of ``>`` marks before it.
    """
    return (
        messages.select("message", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .withColumn("marks", F.regexp_extract("line", QUOTE_MARKS, 0))
        .withColumn("level", F.length(F.regexp_replace("marks", r"[^>]", "")))
        .withColumn("line", F.expr("substring(line, length(marks) + 1)"))
        .withColumn("line", F.when(F.col("level") > 0, F.regexp_replace("line", "^ ", ""))
                    .otherwise(F.col("line")))
        # lines of one level that follow each other share this difference
        .withColumn("run", F.col("at") - F.row_number().over(
            Window.partitionBy("message", "level").orderBy("at")))
        .groupBy("message", "level", "run")
        .agg(F.min("at").alias("place"), F.array_sort(F.collect_list(F.struct("at", "line")))
             .alias("lines"))
        .select("message", "level", "place", F.col("lines.line").alias("lines"))
    )


def _reply_roots(replies: DataFrame) -> DataFrame:
    """Each message's first ancestor and its distance from it.

    Every round doubles the distance that a message's pointer spans, so a
    chain of n replies takes about log2(n) rounds.
    """
    checkpoint_root(replies.sparkSession)
    known = replies.select("message", F.coalesce("parent", "message").alias("root"),
                           F.col("parent").isNotNull().cast("long").alias("depth")).checkpoint()
    while True:
        above = known.select(F.col("message").alias("root"), F.col("root").alias("next"),
                             F.col("depth").alias("more"))
        if known.join(above.filter("more > 0"), "root", "left_semi").isEmpty():
            return known
        known = known.join(above, "root").select(
            "message", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth")
        ).checkpoint()


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages with the quotations taken out and the message that each answers.

    ``messages`` holds ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    per message: those columns with ``text`` reduced to the writer's own
    words, ``parent_turn`` (the message answered), ``root_turn`` (the message
    that began this line of replies), ``depth`` (replies since then) and
    ``n_quotes`` (quoted passages taken out).  Ordered by conversation,
    ``root_turn`` and ``turn``, every reply comes after what it answers.

    A passage quoted at the first level is looked up, by the hash of its
    normalised words, among what earlier turns of the same conversation wrote
    themselves: as a whole message, passage, line or sentence, and by its own
    lines, sentences and runs of eight words, so that a quotation of any part
    finds its origin.  Each of these points to the latest turn that has it; a
    passage comes from where it stands whole, or else from where most of its
    parts do.  The latest origin of a message's quotations is the answered
    message.  Deeper levels are quotations of quotations and only taken out.
    A quotation whose origin is missing is taken out too, and the message
    begins a line of its own.

    Null texts stay null; a text of quotations alone becomes empty.  Messages
    without a conversation or turn answer none.  Rows equal in all columns
    count once, rows that only share conversation and turn are kept apart.
    """
    messages = written(
        messages.select("conv_id", "turn", "role", "text").distinct()
        .withColumn("message", F.monotonically_increasing_id()), "messages")
    passages = written(quoted_passages(messages), "quoted-passages")
    own = passages.filter("level = 0")
    whole = own.groupBy("message").agg(F.array_sort(F.collect_list(F.struct("place", "lines")))
                                       .alias("parts")).select(
        "message", F.flatten("parts.lines").alias("lines"))
    key = messages.select("message", "conv_id", "turn")
    placed = key.dropna()
    said = (
        _with_parts(whole).select("message", F.explode(F.array_append("parts", F.col("whole"))).alias("unit"))
        .unionByName(own.select("message", F.xxhash64(_normalised(F.array_join("lines", " "))).alias("unit")))
        .distinct().join(placed, "message")
        .select("conv_id", "unit", "turn", F.lit(True).alias("said"), "message",
                F.lit(None).cast("int").alias("place"), F.lit(None).cast("int").alias("weight")))
    # a whole passage outweighs all its parts
    quoted = (
        _with_parts(passages.filter("level = 1")).join(placed, "message")
        .select("conv_id", "turn", "message", "place", F.explode(F.array_append(
            F.transform("parts", lambda part: F.struct(part.alias("unit"), F.lit(1).alias("weight"))),
            F.struct(F.col("whole").alias("unit"), (F.size("parts") + 1).alias("weight")))).alias("part"))
        .select("conv_id", "part.unit", "turn", F.lit(False).alias("said"), "message", "place", "part.weight"))
    # quotations sort before what their own turn says, so only earlier turns precede them
    before = Window.partitionBy("conv_id", "unit").orderBy("turn", "said").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    parents = (
        said.unionByName(quoted)
        .withColumn("origin", F.max(F.when(F.col("said"), F.struct("turn", "message"))).over(before))
        .filter("not said and origin is not null")
        .groupBy("message", "place", "origin").agg(F.sum("weight").alias("weight"))
        .groupBy("message", "place").agg(F.max(F.struct("weight", "origin")).alias("best"))
        .groupBy("message").agg(F.max("best.origin").alias("answered"))
        .select("message", F.col("answered.message").alias("parent"),
                F.col("answered.turn").alias("parent_turn")))
    replies = written(messages.select("message").join(parents, "message", "left"), "replies")
    roots = _reply_roots(replies).join(
        key.select(F.col("message").alias("root"), F.col("turn").alias("root_turn")), "root")
    quotes = passages.filter("level > 0").groupBy("message").agg(F.count("*").alias("n_quotes"))
    own_text = F.regexp_replace(F.array_join("lines", "\n"), r"^\s+|\s+$", "")
    return (
        messages.join(replies, "message").join(roots, "message")
        .join(whole, "message", "left").join(quotes, "message", "left")
        .select("conv_id", "root_turn", "depth", "turn", "parent_turn", "role",
                F.when(F.col("n_quotes").isNull(), F.col("text"))
                .otherwise(F.coalesce(own_text, F.lit(""))).alias("text"),
                F.coalesce("n_quotes", F.lit(0)).cast("long").alias("n_quotes"))
    )
