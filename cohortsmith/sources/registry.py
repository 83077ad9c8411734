"""Read a registry's source tables with their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, struct, xxhash64

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.functions.parsing import normalize_date_string
from cohortsmith.operators.columns import rename_columns
from cohortsmith.operators.values import nullify_non_finite
from cohortsmith.sources.missing_columns import (
    require_columns_in_files,
    fail_on_markers,
    with_markers,
)
from cohortsmith.storage import Folder


class Registry:
    """A folder with one Parquet file or folder per configured source."""

    def __init__(
        self, spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
    ):
        self.spark = spark
        self.folder = Folder(spark, data_dir)
        self.config = config
        self._tables: dict[str, DataFrame] = {}

    def raw(self, source: str) -> DataFrame:
        """Read a source as stored, raising an error if any file is missing a declared column."""
        if (df := self._tables.get(source)) is None:
            source_config = self.config.sources[source]
            path = self._location(source).path
            require_columns_in_files(
                self.spark, path, source_config.schema, source_config.table
            )
            df = self._tables[source] = self.spark.read.schema(
                source_config.schema
            ).parquet(path)
        return df

    def read(self, source: str, row_id: str | None = None) -> DataFrame:
        """Read a source and apply ``normalize``.

        If set, ``row_id`` names an extra column identifying each row by file path hash and row index.
        """
        df = self.raw(source)
        if row_id:
            row_id_col = struct(
                xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
            )
            df = df.withColumn(row_id, row_id_col)
        return self.normalize(df, source)

    def normalize(self, raw_df: DataFrame, source: str) -> DataFrame:
        """Rename columns to their standard names and replace NaN and infinite values with null.

        Dates in a column's configured formats are rewritten as ``YYYY-MM-DD``.
        """
        source_config = self.config.sources[source]
        date_formats = self.config.date_formats_of(source_config)
        date_cols = {
            name: normalize_date_string(col(name), formats)
            for name, formats in date_formats.items()
        }
        return nullify_non_finite(
            rename_columns(raw_df.withColumns(date_cols), source_config.standard_names)
        )

    def read_stream(self, source: str) -> DataFrame:
        """Like ``read``, but stream files as they arrive in the source's folder.

        A file missing a declared column fails its micro-batch, and none of that batch is committed.
        """
        location = self._location(source)
        if location.exists():
            path = location.path
            has_files = not self._files([source]).isEmpty()
        else:
            # The file stream source accepts a single file only as a glob pattern.
            path = location.path.removesuffix(".parquet") + "[.]parquet"
            has_files = True
        if has_files:
            self.raw(source)
        source_config = self.config.sources[source]
        reader = self.spark.readStream.schema(with_markers(source_config.schema))
        reader = reader.option(
            "maxBytesPerTrigger", self.config.streaming.max_bytes_per_batch
        )
        return self.normalize(
            fail_on_markers(reader.parquet(path), source_config.table), source
        )

    def fingerprint(self, sources: Sequence[str]) -> str:
        """Fingerprint the configuration and the sources' file metadata without reading any rows.

        Cached file listings are invalidated, so later reads are never older than the fingerprint.
        """
        file_hash = xxhash64("path", "length", "modificationTime")
        file_count, digest = (
            self._files(sources).agg(count("*"), bit_xor(file_hash)).first()
        )
        for source in sources:
            self._tables.pop(source, None)
        return f"{self.config.fingerprint}/{file_count}/{digest}"

    def _files(self, sources: Sequence[str]) -> DataFrame:
        paths = sorted({self._location(source).path for source in sources})
        return self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )

    def _location(self, source: str) -> Folder:
        return self.folder / f"{self.config.sources[source].table}.parquet"
