"""Manage folders and intermediate tables on the cluster's shared file system.

Everything goes through Hadoop's file system API, so a path may be local, HDFS or an object store.
"""

import atexit
import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from datetime import datetime, timezone
from functools import cache, cached_property, partial
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortsmith.session import run_concurrently, session_settings

_MANIFEST = "_manifest.json"
_REPLACED = "_replaced"
_WRITE_WITHOUT_SORTING = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
# Scratch folders created by this process that have not been removed yet.
_owned_scratch_folders: set["Folder"] = set()
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, "Folder"] = WeakKeyDictionary()


class Folder:
    """A folder that holds a Parquet table, small text files or subfolders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._file_system.isDirectory(self._locate())

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        listing = self._file_system.listStatus(self._locate())
        return sorted(status.getPath().getName() for status in listing)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return (
            self._file_system.makeQualified(self._locate())
            .toUri()
            .toString()
            .rstrip("/")
        )

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file to the folder."""
        with closing(self._file_system.create(self._locate(name), True)) as stream:
            stream.write(content)

    def read_bytes(self, name: str) -> bytes | None:
        """Read a small binary file from the folder, or return None if it does not exist."""
        if not self._file_system.exists(self._locate(name)):
            return None
        with closing(self._file_system.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file to the folder."""
        self.write_bytes(name, text.encode("utf-8"))

    def read_text(self, name: str) -> str | None:
        """Read a small UTF-8 file from the folder, or return None if it does not exist."""
        content = self.read_bytes(name)
        return None if content is None else content.decode("utf-8")

    def set_aside(self) -> None:
        """Archive this folder under the sibling folder ``_replaced`` so its path can be reused.

        Data written by earlier runs or other tools is never deleted. Spark ignores the archive.
        """
        if not self.exists():
            return
        source_path = self._locate()
        archive = Folder(self.spark, source_path.getParent().toString()) / _REPLACED
        self._file_system.mkdirs(archive._locate())
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
        self._move(source_path, archive._locate(f"{source_path.getName()}-{timestamp}"))

    def write_table(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        stamp: str | None = None,
    ) -> DataFrame:
        """Write ``rows`` as this folder's table, archiving any existing one, and read it back.

        A manifest is written last as a commit marker, distinguishing complete from partial writes.
        It also records ``stamp``, the fingerprint of the table's inputs.
        """
        self.set_aside()
        rows.write.partitionBy(*partition_by).parquet(self.path)
        return self._seal(rows.schema, stamp)

    def write_routed(
        self,
        rows: DataFrame,
        names: Sequence[str],
        stamp: str | None = None,
        within: str = "",
    ) -> dict[str, DataFrame]:
        """Write several tables in one pass, sending each row to the subfolder named by ``route``.

        The ``route`` column is dropped, as are rows whose route is not in ``names``.
        If ``within`` is set, each table is written to ``<name>/<within>``.
        """
        staging = self / f"_routing-{uuid.uuid4().hex}"
        with session_settings(self.spark, _WRITE_WITHOUT_SORTING):
            rows.write.partitionBy("route").parquet(staging.path)
        tables, empty_df = {}, rows.drop("route").limit(0)
        for name in names:
            table = self / name / within
            partition = staging / f"route={name}"
            if not partition.exists():
                empty_df.write.parquet(partition.path)
            table.set_aside()
            self._file_system.mkdirs(table._locate().getParent())
            self._move(partition._locate(), table._locate())
            tables[name] = table._seal(empty_df.schema, stamp)
        _remove_scratch(staging)
        return tables

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently, each to a subfolder named after it."""
        writes = [
            partial((self / name).write_table, rows) for name, rows in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def has_table(self) -> bool:
        """Return whether the folder holds a committed table."""
        return self._file_system.exists(self._locate(_MANIFEST))

    def has_intact_table(self, stamp: str) -> bool:
        """Return whether the table is committed, matches ``stamp`` and has its recorded size."""
        if not self.has_table():
            return False
        manifest = self._manifest()
        data_bytes = self._size() - self._size(_MANIFEST)
        return manifest["stamp"] == stamp and manifest["bytes"] == data_bytes

    def table_stamp(self) -> str | None:
        """Return the input fingerprint recorded in the table's manifest."""
        return self._manifest()["stamp"]

    def table_schema(self) -> StructType:
        """Return the schema recorded in the table's manifest."""
        return StructType.fromJson(self._manifest()["schema"])

    def read_table(self) -> DataFrame:
        """Read the folder's table, which must be committed."""
        return self._read(self.table_schema())

    def _seal(self, schema: StructType, stamp: str | None) -> DataFrame:
        manifest = {"schema": schema.jsonValue(), "bytes": self._size(), "stamp": stamp}
        temp_name = f"{_MANIFEST}.draft"
        self.write_text(temp_name, json.dumps(manifest))
        self._move(self._locate(temp_name), self._locate(_MANIFEST))
        return self._read(schema)

    def _read(self, schema: StructType) -> DataFrame:
        rows = self.spark.read.schema(schema).parquet(self.path)
        return rows if rows.columns == schema.names else rows.select(*schema.names)

    def _manifest(self) -> dict:
        text = self.read_text(_MANIFEST)
        if text is None:
            raise FileNotFoundError(f"There is no complete table in {self.path}")
        return json.loads(text)

    def _move(self, source, target) -> None:
        if not self._file_system.rename(source, target):
            raise OSError(f"Could not move {source} to {target}")

    def _size(self, name: str = "") -> int:
        return self._file_system.getContentSummary(self._locate(name)).getLength()

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._locate().getFileSystem(self.spark._jsc.hadoopConfiguration())


def shared_folder(spark: SparkSession) -> Folder:
    """This application's part of the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without the setting: there a temporary folder is shared enough.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _local_folder()
    return Folder(spark, root) / f"cohortsmith-{context.applicationId}"


def output_folder(spark: SparkSession, out_dir: str | None, job: str) -> Folder:
    """Return the folder at ``out_dir`` if given, otherwise a unique folder for this job run."""
    if out_dir is not None:
        return Folder(spark, out_dir)
    return shared_folder(spark) / f"{job}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` once by writing them to the shared folder and reading them back.

    Unlike a cache, the copy survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives the planner accurate size statistics for choosing join strategies.
    """
    folder = _new_scratch_folder(rows.sparkSession)
    materialized_df = _copy_to(folder, rows)
    _scratch_folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of ``materialize`` results that will not be read again.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _scratch_folder_by_df.pop(df, None):
            _remove_scratch(folder)


@contextmanager
def temporary_copy(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the copy through ``spark`` and delete it on context exit."""
    folder = _new_scratch_folder(spark)
    try:
        yield _copy_to(folder, rows)
    finally:
        _remove_scratch(folder)


@atexit.register
def clear_scratch() -> None:
    """Delete the scratch folders created by ``materialize`` in this process.

    Runs at process exit. A long-running session can call it once no result depends on them.
    """
    for folder in list(_owned_scratch_folders):
        _remove_scratch(folder)


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="cohortsmith-")


def _new_scratch_folder(spark: SparkSession) -> Folder:
    folder = shared_folder(spark) / "scratch" / uuid.uuid4().hex
    if folder.exists():
        raise FileExistsError(folder.path)
    _owned_scratch_folders.add(folder)
    return folder


def _copy_to(folder: Folder, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def _remove_scratch(folder: Folder) -> None:
    """Delete a scratch folder on a best-effort basis, since leftover files only waste space."""
    _owned_scratch_folders.discard(folder)
    with suppress(Py4JError, ConnectionError):
        folder._file_system.delete(folder._locate(), True)
