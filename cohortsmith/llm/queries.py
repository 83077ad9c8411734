"""Queries that run each operator on a data directory and return one summary row per document.

The directory contains the tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``) and,
for decontamination, ``benchmark`` (``item_id``, ``text``).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    equal_null,
    lit,
    sha2,
    size,
    transform,
)

from cohortsmith.llm.corpus import read_table, repartition_small_corpus
from cohortsmith.llm.decontamination import find_contamination
from cohortsmith.llm.divergence import apply_quality_rules, build_language_references
from cohortsmith.llm.jaccard_join import jaccard_join
from cohortsmith.llm.language import fit_language_model, identify_languages
from cohortsmith.llm.licence_scan import compute_licence_idf, scan_licences
from cohortsmith.llm.mixing import cyclic_weights, mix_sources
from cohortsmith.llm.repeated_spans import remove_repeated_spans
from cohortsmith.llm.secret_scan import DETECTORS, fit_secret_model, scan_secrets
from cohortsmith.llm.token_archive import write_token_archive
from cohortsmith.llm.tokenization import Vocabulary
from cohortsmith.llm.weak_labels import fit_quality_classifier, score_quality
from cohortsmith.storage import output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if the corpus is small."""
    return repartition_small_corpus(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality, using weak supervision."""
    docs = documents(spark, data_dir)
    return score_quality(docs, fit_quality_classifier(docs)).select(
        "doc_id", "score", "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mix, and its source's size and target."""
    source_entry = col("sources")[0]
    return build_standard_mix(documents(spark, data_dir)).select(
        "doc_id",
        "size",
        source_entry["source_size"].alias("source_size"),
        source_entry["target"].alias("target"),
        "taken",
        "copies",
    )


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2, a 150% word budget and at most two passes."""
    return mix_sources(docs, cyclic_weights(3, 1, 2), budget=1.5, max_passes=2)


def build_secret_report(docs: DataFrame, labelled_findings: DataFrame) -> DataFrame:
    """Summarise the secret findings in each document.

    Strict findings are counted by kind and hashed. All findings are listed as ``kind:start:end``.
    """
    strict_findings = F.filter("findings", lambda finding: finding["is_strict"])

    def count_strict(kind: str) -> Column:
        return size(
            F.filter(strict_findings, lambda finding: finding["kind"] == kind)
        ).cast("bigint")

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(docs, fit_secret_model(labelled_findings)).select(
        "doc_id",
        *[
            count_strict(detector.kind).alias(f"n_{detector.kind}")
            for detector in DETECTORS
            if detector.is_strict
        ],
        sha2(format_spans(strict_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        array_max("findings.probability").alias("max_probability"),
    )


def token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token archive, then read it back and summarise its contents."""
    return archive_and_verify(read_table(spark, data_dir, "documents"), out_dir)


def archive_and_verify(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token archive, then read it back and return each document's offset and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    folder = output_folder(docs.sparkSession, out_dir, "tokens")
    vocabulary = Vocabulary.from_file(tokenizer_path, END_ID, word_by_word=True)
    archived_df = write_token_archive(docs, folder.path, vocabulary).read(
        as_uint32=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return archived_df.select("doc_id", "start", "n_tokens", checksum, "stored_bytes")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    columns = ("doc_id", "held_out", "lang_pred", "score", "bits_per_byte", "accepted")
    return predict_languages(documents(spark, data_dir)).select(*columns)


def predict_languages(docs: DataFrame) -> DataFrame:
    """Mark a quarter of the IDs as ``held_out``, train on the rest, and predict for all documents.

    A document with a null ID is not held out.
    """
    is_held_out = equal_null(crc32(col("doc_id").cast("string")) % 4, lit(2))
    model = fit_language_model(docs.where(~is_held_out))
    return identify_languages(docs.withColumn("held_out", is_held_out), model)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte spans and return removal counts and a hash of the remaining text."""
    return remove_repeated_spans(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's histograms and filter result."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    quality_df = apply_quality_rules(docs, build_language_references(docs))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    joined_df = jaccard_join(documents(spark, data_dir))
    return joined_df.select("doc_id", "n_shingles", "component_id", "n_links")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of licence family names and all matched labels for each document."""
    docs = documents(spark, data_dir)
    name_matches = F.filter("licences", lambda match: match["is_name"])
    return scan_licences(docs, compute_licence_idf(docs)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        array_join(array_sort(array_distinct(name_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )
