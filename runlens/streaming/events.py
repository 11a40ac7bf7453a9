"""Job events from the message bus: reading, decoding and rejecting.

Every function here accepts a batch or a streaming DataFrame, so the same
decoding backs the stream jobs and their batch checks.  Decoding stays on
the JVM: ``is_valid_utf8`` for the bytes and one ``from_json`` for the text,
whose fields are read as VARIANT so that a value of the wrong JSON type
becomes NULL instead of being coerced.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.json import complete_object, parse_object
from runlens.schemas import JOB_EVENTS
from runlens.sources.tables import is_directory

# JSON fields of an event body and the column each one fills, with its type.
INT_FIELDS = (("id", "job_id"), ("group_id", "group_id"))
TEXT_FIELDS = (("TEST", "test"), ("ARCH", "arch"), ("BUILD", "build"), ("FLAVOR", "flavor"),
               ("MACHINE", "machine"), ("result", "result"), ("HDD_1", "hdd_1"))

EVENT_COLUMNS = ["topic", "site", "kind", "published_at", "job_id", "group_id", "test", "arch",
                 "build", "flavor", "machine", "result", "hdd_1"]
REJECT_COLUMNS = ["topic", "published_at", "reason", "body_bytes"]

INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"


def read_job_events(spark: SparkSession, source: str, binding: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The job-event table as a stream of ``topic, body, published_at``.

    ``source`` is a folder that producers append Parquet files to, or a
    single Parquet file (then its folder is watched for that file name);
    ``binding`` optionally keeps only topics matching a bus pattern.
    """
    reader = spark.readStream.schema(JOB_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        source = folder
    events = reader.parquet(source)
    return events if binding is None else events.where(topic_matches(binding))


def topic_pattern_regex(pattern: str) -> str:
    """A bus binding pattern as an anchored regular expression.

    '.' is literal, '*' is any run of non-dots and '#' is anything; the
    whole topic must match.
    """
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append("[^.]*")
        elif ch == "#":
            parts.append(".*")
        else:
            parts.append(re.escape(ch))
    return "(?s)^" + "".join(parts) + r"(?![\s\S])"  # ``$`` would match before a last line end


def topic_matches(pattern: str, topic: str = "topic") -> Column:
    return F.col(topic).rlike(topic_pattern_regex(pattern))


def _typed(value: Column, json_type: str, spark_type: str) -> Column:
    """The value if it has ``json_type``, else NULL."""
    return F.when(F.schema_of_variant(value) == json_type,
                  F.try_variant_get(value, "$", spark_type))


def decode_job_events(raw: DataFrame) -> DataFrame:
    """Every message with its typed fields, or the reason it cannot be decoded.

    Columns: the event columns plus ``reason`` (NULL for decodable messages,
    else 'invalid_utf8' or 'malformed_json') and ``body_bytes``.  A body is
    decodable if it is one complete JSON object; of a repeated key the last
    value counts.
    """
    text = F.col("body").cast("string")
    wanted = ", ".join(f"{key}:variant" for key, _ in INT_FIELDS + TEXT_FIELDS)
    parsed = raw.select("topic", "body", "published_at", F.is_valid_utf8(text).alias("_utf8"),
                        parse_object(text, wanted).alias("_parsed"))
    checked = parsed.select("topic", "body", "published_at", "_utf8",
                            F.when(F.col("_utf8"), complete_object("_parsed", text)).alias("_obj"))
    reason = (F.when(~F.col("_utf8"), F.lit(INVALID_UTF8))
              .when(F.col("_obj").isNull(), F.lit(MALFORMED_JSON)))
    two_dots = F.col("topic").rlike(r"(?s)\..*\.")
    site = F.when(two_dots, F.regexp_extract("topic", r"(?s)^(.*)\.[^.]*\.[^.]*$", 1))
    kind = F.when(two_dots, F.regexp_extract("topic", r"(?s)([^.]*\.[^.]*)$", 1)).otherwise(
        F.col("topic"))
    obj = F.col("_obj")
    fields = [_typed(obj[key], "BIGINT", "bigint").alias(name) for key, name in INT_FIELDS]
    fields += [_typed(obj[key], "STRING", "string").alias(name) for key, name in TEXT_FIELDS]
    row = F.struct(F.col("topic"), site.alias("site"), kind.alias("kind"), F.col("published_at"),
                   *fields, reason.alias("reason"), F.octet_length("body").alias("body_bytes"))
    # The decoded row leaves through a generator: filters on its fields stay
    # above it instead of being pushed down with the parse inlined into each
    # condition, so every message is parsed once.
    return checked.select(F.inline(F.array(row)))


def decoded_events(decoded: DataFrame) -> DataFrame:
    """The decodable messages as typed event rows."""
    return decoded.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected_events(decoded: DataFrame) -> DataFrame:
    """The messages that cannot be decoded, with the reason."""
    return decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def topic_site(suffix: str = ".job.done") -> Column:
    """The topic without its ending ``suffix`` (NULL for other topics)."""
    return F.when(F.col("topic").endswith(suffix),
                  F.expr(f"left(topic, char_length(topic) - {len(suffix)})"))
