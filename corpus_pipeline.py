"""From raw documents to a token archive for training: a pipeline of five stages.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
but the last preserve the input columns, regardless of their names. Every stage processes texts of
any length without truncation, accepts nulls in any column, and returns no rows for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cohortsmith.llm.corpus import (
    SMALL_BATCH_SETTINGS,
    read_table,
    repartition_small_corpus,
    make_temp_column_name,
)
from cohortsmith.llm.decontamination import find_contamination
from cohortsmith.llm.jaccard_join import drop_near_duplicates
from cohortsmith.llm.mixing import repeat_documents
from cohortsmith.llm.queries import (
    archive_and_verify,
    predict_languages,
    build_standard_mix,
)
from cohortsmith.session import create_session
from cohortsmith.storage import materialize, release

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Texts that are null or contain no letters are dropped; duplicate rows are kept or dropped
    together. A null ``lang`` only excludes a row from training, but if no row has a label, all
    documents are dropped.
    """
    return _select_rows(docs, lambda df: predict_languages(df).where("accepted"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact or near duplicates.

    Null ids sort last, and ties are broken by content. Texts without words never match and are kept.
    """
    return drop_near_duplicates(repartition_small_corpus(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept; duplicate rows are kept or dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _select_rows(
        docs, lambda df: find_contamination(df, benchmark).where("n_hit = 0")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, returning zero, one or two copies of each.

    A null source counts as a separate source, texts without words are dropped, and duplicate rows
    get the same number of copies.
    """
    return _select_rows(docs, lambda df: repeat_documents(build_standard_mix(df)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rows to a token archive, read it back, and return their locations and checksums.

    A document sampled twice is stored twice. A null or empty text is stored as just the end token
    id. Null ids sort first.
    """
    return archive_and_verify(docs, out_dir)


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediates as Parquet in shared storage.

    The archive is written to ``out_dir``, by default a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, output_stage) = STAGES
    for _, stage in filter_stages:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    report = output_stage(spark, docs, sf_dir, out_dir)
    release(docs)
    return report


def _select_rows(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Select rows with ``transform``, preserving input columns even if they collide with its output.

    The result is evaluated lazily, so the small batch sizes are set on the session, unless they
    are already configured.
    """
    for key, value in SMALL_BATCH_SETTINGS.items():
        docs.sparkSession.conf.set(key, docs.sparkSession.conf.get(key, value))
    aliases = [
        name if name in _OPERATOR_INPUT_COLUMNS else make_temp_column_name()
        for name in docs.columns
    ]
    return (
        transform(repartition_small_corpus(docs).toDF(*aliases))
        .select(*aliases)
        .toDF(*docs.columns)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents and benchmark")
    parser.add_argument("out_dir", help="new folder for the token archive")
    arguments = parser.parse_args()
    stored = run(
        create_session("corpus pipeline"), arguments.data_dir, arguments.out_dir
    )
    stored.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
