"""Step timing from run logs.

A log is a job's ordered lines.  Step-marker lines (``||| starting NAME`` /
``||| finished NAME``) are kept and timed; each maximal run of consecutive
markers with one name is one step, from its first marker to its last.
Every window is bounded by a range size, not by the length of one log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.time import whole_seconds_between
from runlens.session import written

# A step marker: '[' date 'T' time (fraction and zone ignored), any text,
# '||| ', the verb 'starting' or 'finished', a space and an ASCII word name.
MARKER_PATTERN = (r"\[([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})"
                  r".*\|\|\| (starting|finished) ([A-Za-z0-9_]+)")


def log_markers(lines: DataFrame) -> DataFrame:
    """Marker lines with their time (whole seconds, date kept) and step name.

    The filter runs before any shuffle, so only marker lines travel further.
    """
    line = F.col("line")
    stamp = F.concat(F.regexp_extract(line, MARKER_PATTERN, 1), F.lit("T"),
                     F.regexp_extract(line, MARKER_PATTERN, 2))
    return (lines.where(line.rlike(MARKER_PATTERN))
            .select("job_id", "line_no", stamp.try_cast("timestamp_ntz").alias("ts"),
                    F.regexp_extract(line, MARKER_PATTERN, 4).alias("name")))


LINE_RANGE = 1 << 16
TIE_RANGE = 1 << 16
_NO_END = 2 ** 63 - 1  # sorts steps without an end after every duration


def _before(partition: list[str], order: str) -> Column:
    """Sum of ``_n`` over the earlier rows of a partition (0 for the first)."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_n").over(w), F.lit(0))


def log_steps(markers: DataFrame, line_range: int = LINE_RANGE) -> DataFrame:
    """Steps as runs of consecutive same-name markers (gaps and islands).

    A marker starts a step when the marker before it in its job has another
    name (or there is none); ``step_no`` counts the starts up to it.  Markers
    are ordered within a job and a range of ``line_range`` line numbers, so
    no window holds more than ``line_range`` markers however long one log
    is: each range learns the last name of the job's earlier ranges, and its
    count of earlier starts, from a per-range table with one row per job
    and range.
    """
    m = markers.withColumn("_range", F.floor(F.col("line_no") / F.lit(line_range)))
    in_range = Window.partitionBy("job_id", "_range").orderBy("line_no")
    # Within a range the first marker counts as a start until the range
    # before it is known; the per-range table corrects it.
    local = (m.withColumn("_prev", F.lag("name").over(in_range))
             .withColumn("_n", F.when(F.col("_prev").isNull()
                                      | (F.col("_prev") != F.col("name")), 1).otherwise(0))
             .withColumn("_local", F.sum("_n").over(in_range.rowsBetween(
                 Window.unboundedPreceding, Window.currentRow))))
    ranges = (local.groupBy("job_id", "_range")
              .agg(F.min_by("name", "line_no").alias("_first"),
                   F.max_by("name", "line_no").alias("_last"),
                   F.sum("_n").alias("_starts")))
    by_range = Window.partitionBy("job_id").orderBy("_range")
    carried = ranges.withColumn("_carry", F.lag("_last").over(by_range))
    continues = F.col("_carry").isNotNull() & (F.col("_carry") == F.col("_first"))
    fix = F.when(continues, 1).otherwise(0)
    offsets = (carried.withColumn("_n", F.col("_starts") - fix)
               .select("job_id", "_range", fix.alias("_fix"),
                       _before(["job_id"], "_range").alias("_offset")))
    numbered = (local.join(offsets, ["job_id", "_range"])
                .withColumn("step_no", F.col("_offset") + F.col("_local") - F.col("_fix")))
    steps = (numbered.groupBy("job_id", "step_no")
             .agg(F.min("name").alias("name"),
                  F.min("line_no").alias("first_line"),
                  F.min_by("ts", "line_no").alias("started"),
                  F.max_by("ts", "line_no").alias("last_ts"),
                  F.count(F.lit(1)).alias("markers")))
    ended = F.when(F.col("markers") > 1, F.col("last_ts"))
    return steps.select("job_id", "step_no", "name", "started", ended.alias("ended"),
                        whole_seconds_between(F.col("started"), ended).alias("seconds"))


def duration_ranks(steps: DataFrame, tie_range: int = TIE_RANGE) -> DataFrame:
    """``duration_rank`` of each step within its job: by seconds (steps
    without an end last), ties in step order.

    A rank is the number of the job's steps with a shorter duration, plus
    those with the same duration and a lower step number, plus one.  The
    first term is a running sum over one row per job and distinct duration;
    ties are counted over step-number ranges of ``tie_range`` steps, so no
    window grows with the number of steps in one job.
    """
    key = steps.withColumn("_s", F.coalesce(F.col("seconds"), F.lit(_NO_END)))
    key = key.withColumn("_r", F.floor(F.col("step_no") / F.lit(tie_range)))
    per_range = key.groupBy("job_id", "_s", "_r").agg(F.count(F.lit(1)).alias("_n"))
    shorter = (per_range.groupBy("job_id", "_s").agg(F.sum("_n").alias("_n"))
               .select("job_id", "_s", _before(["job_id"], "_s").alias("_shorter")))
    tied = per_range.select("job_id", "_s", "_r", _before(["job_id", "_s"], "_r").alias("_tied"))
    within = F.row_number().over(Window.partitionBy("job_id", "_s", "_r").orderBy("step_no"))
    return (key.withColumn("_within", within)
            .join(shorter, ["job_id", "_s"]).join(tied, ["job_id", "_s", "_r"])
            .withColumn("duration_rank", F.col("_shorter") + F.col("_tied") + F.col("_within"))
            .drop("_s", "_r", "_shorter", "_tied", "_within"))


def log_step_timing(lines: DataFrame, line_range: int = LINE_RANGE,
                    tie_range: int = TIE_RANGE) -> DataFrame:
    """Each job's steps with start, end, seconds, rank by duration and total minutes.

    The total is a per-job aggregate joined back, so a job with a huge log
    is summed in parallel.  The marker lines and the steps are each written
    once (under the shared checkpoint folder), so the log is scanned once
    however often the later steps read them.
    """
    markers = written(log_markers(lines), "log_markers")
    steps = written(log_steps(markers, line_range), "log_steps")
    minutes = (steps.groupBy("job_id")
               .agg((F.sum("seconds") / F.lit(60.0)).alias("job_minutes")))
    ranked = duration_ranks(steps, tie_range).join(minutes, "job_id")
    return ranked.select("job_id", F.col("step_no").cast("int"), "name", "started", "ended",
                         "seconds", F.col("duration_rank").cast("int"),
                         F.coalesce("job_minutes", F.lit(0.0)).alias("job_minutes"))


def step_duration_stats(lines: DataFrame, line_range: int = LINE_RANGE) -> DataFrame:
    """Per step name: steps, steps that never ended, mean and longest duration."""
    steps = log_steps(written(log_markers(lines), "log_markers"), line_range)
    return (steps.groupBy("name")
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.count(F.when(F.col("seconds").isNull(), 1)).alias("open_steps"),
                 F.avg("seconds").alias("mean_seconds"),
                 F.max("seconds").alias("max_seconds")))


STAMP = r"\[[0-9]{4}-[0-9]{2}-[0-9]{2}T[^\]]*\]"


def message(line: str) -> Column:
    """A log line without its time stamp, with numbers as ``#`` and white space as single blanks."""
    text = F.regexp_replace(line, f"^{STAMP}", "")
    return F.trim(F.regexp_replace(F.regexp_replace(text, "[0-9]+", "#"), r"[\x09-\x0D ]+", " "))


def has_message(line: str) -> Column:
    """Whether :func:`message` is not empty, found without making it."""
    return F.col(line).rlike(rf"^(?:{STAMP})?+[\x09-\x0D ]*+[^\x09-\x0D ]")


def failure_signatures(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Log lines grouped by their text without time stamp, numbers and spacing: lines, jobs,
    failed jobs and their share.

    Lines are counted per signature and job first, so a message that every
    run logs is combined by many tasks.
    """
    per_job = (logs.select(message("line").alias("signature"), "job_id").where("signature != ''")
               .groupBy("signature", "job_id").agg(F.count("*").alias("lines")))
    failed = runs.where(F.col("result") == "failed").select(F.col("id").alias("job_id"), F.lit(1).alias("failed"))
    return (per_job.join(failed, "job_id", "left").groupBy("signature")
            .agg(F.sum("lines").alias("lines"), F.count("job_id").alias("jobs"),
                 F.count("failed").alias("failed_jobs"))
            .select("*", F.try_divide("failed_jobs", "jobs").alias("failed_share")))
