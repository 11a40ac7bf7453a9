"""Ready-made jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import (decontamination, exact_dedup, infill, language, licenses, line_dedup, mixing, simhash,
                         substring_dedup, suffix_dedup, vector_codes)
from runlens.llm.token_files import read_token_files, write_token_files
from runlens.session import run_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def line_runs_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of runs of three or more lines."""
    return line_dedup.remove_repeated_runs(_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_removed", "text")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal text that stays in its place."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    return mixing.with_copies(_documents(spark, folder), ["doc_id"]).select(
        "document.doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(_documents(spark, folder), ["doc_id"]).select(
        "document.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", "kept")


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes every document's token ids to new token files and reads them back.

    ``tokenizer`` is the path of a tokenizer file, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = run_folder(spark, "token-files", folder)
    write_token_files(_documents(spark, folder), path, Path(tokenizer).read_text("utf-8"))
    return read_token_files(spark, path).drop("ids")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences that it names."""
    return licenses.scan_licenses(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language."""
    return language.predict_languages(_documents(spark, folder), ["doc_id"]).select(
        "document.doc_id", "held_out", "lang_pred", "score")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words left after removing passages of documents with smaller ids."""
    return substring_dedup.remove_repeated_passages(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, edited or not: one row for each pair."""
    leaks = decontamination.find_leaks(
        _documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), ["doc_id"])
    return leaks.select("document.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-the-middle example and the text rebuilt from it, as checksums."""
    return infill.fill_in_middle(_documents(spark, folder), ["doc_id"]).select(
        "document.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(infill.restored_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes left after removing all strings of 400 bytes that stand elsewhere too."""
    return suffix_dedup.remove_repeated_bytes(_documents(spark, folder), ["doc_id"]).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code of four bytes and its error, alone and over all vectors of its label."""
    codes, codebooks = vector_codes.encode_vectors(
        spark.read.parquet(f"{folder}/embeddings.parquet"), ["vec_id", "label"])
    numbers = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    codes = codes.select("vector.*", "codes", "error")
    of_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
