"""Run streaming queries with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from cohortsmith.config import Streaming
from cohortsmith.session import session_settings
from cohortsmith.storage import Folder, temporary_copy

BatchWriter = Callable[[int, DataFrame], bool]
_QUERY_ID_FILE = "_query_id"

# State grows with the registry, so store it in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream_df: DataFrame, folder: Folder, settings: Streaming, write_batch: BatchWriter
) -> None:
    """Run a stream, calling ``write_batch`` with each micro-batch's version and changed rows.

    Versions start at 1. After a restart, an uncommitted batch is replayed with the same version and
    rows, so ``write_batch`` must be idempotent. It may consume the batch at most once and returns
    whether it did. If no file has ever arrived, it is called once with an empty batch as version 0.
    """
    spark = folder.spark
    checkpoint_folder = folder / "progress"
    if folder.read_text(_QUERY_ID_FILE) is not None and not checkpoint_folder.exists():
        raise RuntimeError(
            f"The tables in {folder.path} have lost their progress folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_id + 1, batch_df):
            # Force evaluation: the state store only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    missing_settings = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with session_settings(spark, missing_settings):
        query = writer.option("checkpointLocation", checkpoint_folder.path).start()
    try:
        folder.write_text(_QUERY_ID_FILE, query.id)
        query.awaitTermination()
    finally:
        query.stop()
    if not (checkpoint_folder / "commits").names():
        write_batch(0, spark.createDataFrame([], stream_df.schema))


def with_materialized_batches(
    spark: SparkSession, write_batch: Callable[[int, DataFrame], None]
) -> BatchWriter:
    """Materialize each batch for ``write_batch``, so it can be reread and has a known size."""

    def write_materialized_batch(version: int, batch_df: DataFrame) -> bool:
        with temporary_copy(batch_df, spark) as materialized_df:
            write_batch(version, materialized_df)
        return True

    return write_materialized_batch


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. Batch timestamps, which are stable on replay, identify new rows.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    flagged_df = grouped.agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.where("_is_new").drop("_is_new")
