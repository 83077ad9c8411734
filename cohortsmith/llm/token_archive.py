"""Store token ids in binary files, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, and whole-file compression prevents random access. A
dictionary trained on id arrays keeps frames small while letting each be read independently. An
archive is a directory containing:

* ``shards/*.zst``: one zstandard frame per document, ordered by ``doc_id``. A frame holds the ids
  as little-endian unsigned integers, 16-bit if the vocabulary fits and 32-bit otherwise.
* ``dictionary.zdict``: the dictionary. Pass it to ``zstd -d -D`` to decompress a whole shard.
* ``index``: a Parquet table with each document's ``doc_id``, ``start`` (global token offset),
  ``n_tokens`` and the ``file``, ``offset`` and ``length`` of its frame.
* ``archive.json``: the id width, the end-of-document id and the SHA-256 checksums of the dictionary
  and tokenizer. This manifest is written last and marks the archive as complete.
"""

import hashlib
import json
import math
import re
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64

from cohortsmith.llm.arrays import (
    CHUNK_BYTES,
    as_bytes,
    to_list_array,
    sizes_to_offsets,
    find_run_offsets,
    slice_by_budget,
)
from cohortsmith.llm.corpus import sample_texts, store
from cohortsmith.llm.tokenization import (
    Encoder,
    Vocabulary,
    make_cached_encoder_factory,
)
from cohortsmith.operators.skew import get_shuffle_partitions
from cohortsmith.storage import Folder, release

MANIFEST = "archive.json"
DICTIONARY = "dictionary.zdict"
_FRAME_INDEX_SCHEMA = (
    "doc_id bigint, shard int, start bigint, n_tokens bigint, file string, offset bigint,"
    " length bigint"
)


class TokenArchive:
    """Reader for a complete token archive. Verifies the dictionary checksum on open."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        manifest = self.folder.read_text(MANIFEST)
        if manifest is None:
            raise FileNotFoundError(f"There is no complete token archive in {path}")
        self.manifest = json.loads(manifest)
        self.dictionary = self.folder.read_bytes(DICTIONARY) or b""
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"The dictionary in {path} is not the one that its shards need"
            )
        self.index = (self.folder / "index").read_table()

    def read(self, where: Column | None = None, as_uint32: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens``, ``stored_bytes`` and ``ids`` per document.

        ``where`` is a predicate on the index; only matching frames are read. Ids are returned as an
        array, or as packed little-endian unsigned 32-bit integers if ``as_uint32`` is set.
        """
        shards_uri = (self.folder / "shards").uri()
        dictionary = self.dictionary
        id_type = np.dtype(self.manifest["id_type"])

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for batch in batches:
                for rows, frames in _read_frames(batch, shards_uri):
                    arrays = [
                        np.frombuffer(decompressor.decompress(f), id_type)
                        for f in frames
                    ]
                    counts = [len(array) for array in arrays]
                    if as_uint32:
                        ids = pa.array(
                            [array.astype("<u4").tobytes() for array in arrays]
                        )
                    else:
                        ids = to_list_array(
                            np.concatenate(arrays).astype(np.int32),
                            sizes_to_offsets(counts),
                        )
                    columns = [
                        rows["doc_id"],
                        rows["start"],
                        counts,
                        rows["length"],
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n", "length", "ids"]
                    )

        schema = (
            "doc_id bigint, start bigint, n_tokens bigint, stored_bytes bigint, ids "
        )
        filtered_index = self.index if where is None else self.index.where(where)
        # Partition by shard: the index is far smaller than the data, so its size understates the work.
        by_shard = filtered_index.repartitionById(
            max(self.manifest["shards"], 1), "shard"
        )
        return by_shard.sortWithinPartitions("start").mapInArrow(
            read_frames, schema + ("binary" if as_uint32 else "array<int>")
        )


def write_token_archive(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    shard_bytes: int = 256 * 1024 * 1024,
    level: int = 3,
    dictionary_bytes: int = 110 * 1024,
    max_sample_texts: int = 2000,
    max_sample_bytes: int = 4_000_000,
) -> TokenArchive:
    """Tokenize every document and write a new archive to a path accessible to all executors.

    Each shard covers up to about ``shard_bytes`` of text. The dictionary is trained on a sample of
    distinct texts capped by ``max_sample_texts`` and ``max_sample_bytes``. If the sample is too
    small for training, it is used as a raw content dictionary.

    Rows are neither truncated nor deduplicated. A null or empty text is stored as just the
    end-of-document id. Null document ids sort first, and ties are broken by a hash of the text.
    Other columns are ignored, and empty input produces an empty archive.

    Each task attempt writes its own file, and the index references only files from successful
    attempts. An executor failure therefore leaves at worst an orphaned file.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    docs = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    encoder = Encoder(vocabulary)
    probe = [b"Two  words,\tand\nmore "]
    if encoder.serialize(probe) != encoder.text_by_text(probe):
        raise ValueError(
            "This tokenizer keeps white space or case and cannot encode word by word"
        )
    sample = sample_texts(docs, max_sample_texts, max_sample_bytes)
    dictionary = _train_dictionary(sample, encoder, dictionary_bytes, level)

    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = min(
        get_shuffle_partitions(spark), math.ceil(text_bytes / CHUNK_BYTES)
    )
    n_shards = max(1, parallelism, math.ceil(text_bytes / shard_bytes))
    # The input partition id is the last range key only so heavily duplicated rows can span shards.
    ordered = docs.withColumns(
        {"hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    ordered = ordered.repartitionByRange(n_shards, "doc_id", "hash", "origin")
    ordered = ordered.sortWithinPartitions("doc_id", "hash").select("doc_id", "text")
    write_shard = _make_shard_writer(folder / "shards", vocabulary, dictionary, level)
    frame_index = store(ordered.mapInArrow(write_shard, _FRAME_INDEX_SCHEMA))
    (folder / "index").write_table(_with_global_offsets(frame_index))
    release(frame_index)

    manifest = {
        "id_type": encoder.id_type.str,
        "end_id": vocabulary.end_id,
        "shards": n_shards,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(vocabulary.definition.encode()).hexdigest(),
    }
    folder.write_bytes(DICTIONARY, dictionary)
    folder.write_text(MANIFEST, json.dumps(manifest, indent=2))
    return TokenArchive(spark, path)


def _train_dictionary(
    sample: DataFrame, encoder: Encoder, size: int, level: int
) -> bytes:
    arrays = encoder.serialize(sorted(as_bytes(sample.toArrow()["text"])))
    try:
        return zstandard.train_dictionary(
            size, arrays, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Prefix with zeros so raw content is not mistaken for a dictionary header.
        return b"".join([bytes(8), *arrays])[:size]


def _make_shard_writer(
    shards_dir: Folder, vocabulary: Vocabulary, dictionary: bytes, level: int
):
    shards_uri = shards_dir.uri()
    get_encoder = make_cached_encoder_factory(shards_dir.spark, vocabulary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        shard_id = TaskContext.get().partitionId()
        filename = f"{shard_id:06d}-{uuid.uuid4().hex}.zst"
        file_system, folder = _resolve_filesystem(shards_uri)
        file_system.create_dir(folder)
        tokens_written = bytes_written = 0
        with file_system.open_output_stream(
            f"{folder}/{filename}", compression=None
        ) as file:
            for batch in batches:
                arrays = encoder.serialize(as_bytes(batch["text"]))
                frames = [compressor.compress(array) for array in arrays]
                file.write(b"".join(frames))
                counts = (
                    np.array([len(array) for array in arrays])
                    // encoder.id_type.itemsize
                )
                starts = tokens_written + sizes_to_offsets(counts)
                offsets = bytes_written + sizes_to_offsets(
                    [len(frame) for frame in frames]
                )
                tokens_written, bytes_written = starts[-1], offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard_id, np.int32),
                        "start": starts[:-1],
                        "n_tokens": counts,
                        "file": pa.repeat(filename, len(batch)),
                        "offset": offsets[:-1],
                        "length": np.diff(offsets),
                    }
                )

    return write_shard


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _with_global_offsets(frame_index: DataFrame) -> DataFrame:
    """Convert ``start`` to a global offset. The unpartitioned window has only one row per shard."""
    totals = frame_index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - col("total")
    joined = frame_index.join(
        totals.select("shard", shard_offset.alias("earlier")), "shard"
    )
    return joined.withColumn("start", col("start") + col("earlier")).select(
        *frame_index.columns
    )


def _read_frames(
    index: pa.RecordBatch, shards_uri: str
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield (index rows, frames) pairs, fetching each chunk of contiguous frames in one read."""
    file_system, folder = _resolve_filesystem(shards_uri)
    shards, offsets, lengths = (
        index[name].to_numpy() for name in ("shard", "offset", "length")
    )
    gaps = offsets - sizes_to_offsets(lengths)[:-1]
    for first, last in pairwise(find_run_offsets(shards, gaps).tolist()):
        with file_system.open_input_file(f"{folder}/{index['file'][first]}") as file:
            for rows in slice_by_budget(lengths[first:last], CHUNK_BYTES):
                bounds = sizes_to_offsets(lengths[first:last][rows]).tolist()
                content = file.read_at(bounds[-1], int(offsets[first + rows.start]))
                yield index[first:last][rows], [
                    content[a:b] for a, b in pairwise(bounds)
                ]
