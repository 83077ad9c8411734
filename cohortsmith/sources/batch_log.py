"""An append-only Parquet table with exactly-once batch writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortsmith.storage import Folder


class BatchLog:
    """A table with one ``batch=<version>`` partition per batch, readable by any Parquet reader.

    ``partition_by`` further partitions each batch to enable partition pruning.
    """

    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()):
        self.folder = folder
        self.partition_by = partition_by

    def append(self, version: int, df: DataFrame) -> bool:
        """Write a batch, or return False if it already exists."""
        is_new = not self._part(version).has_table()
        if self.partition_by:
            # Without rebalancing, every task would write a file to every partition directory.
            df = df.hint("rebalance", *self.partition_by)
        if is_new:
            self._part(version).write_table(df, self.partition_by)
        return is_new

    def read_batch(self, version: int) -> DataFrame:
        """Read a single batch."""
        return self._part(version).read_table()

    def read(self, before: int | None = None) -> DataFrame:
        """Read all complete batches, optionally only those with a version less than ``before``."""
        batch_dirs = [name for name in self.folder.names() if name.startswith("batch=")]
        versions = sorted(int(name.removeprefix("batch=")) for name in batch_dirs)
        for version in reversed(versions):
            if self._part(version).has_table():
                schema = self._part(version).table_schema().add("batch", "long")
                reader = self.folder.spark.read.schema(schema)
                end = version + 1 if before is None else min(before, version + 1)
                return (
                    reader.parquet(self.folder.path)
                    .where(col("batch") < end)
                    .drop("batch")
                )
        raise FileNotFoundError(f"Nothing has been stored in {self.folder.path}")

    def _part(self, version: int) -> Folder:
        return self.folder / f"batch={version}"
