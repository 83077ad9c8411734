"""Remove every substring of a given length that occurs more than once in a corpus.

A Burrows-Wheeler transform (BWT) of the whole corpus would not fit in one task, so suffixes are
first partitioned such that identical substrings always land in the same partition:

1. The *anchor* of a window is its minimizer (the substring with the smallest hash), so equal
   windows have equal anchors. Consecutive windows with the same anchor form a *segment*.
2. A segment with a unique anchor contains no repeats. Identical segments are counted and
   deduplicated into one *variant*; all of their windows are repeats.
3. The variants of an anchor are shuffled to one task, which builds a BWT per shard, merges the
   BWTs, and finds repeated windows from the common prefixes of the suffixes.
4. A skewed anchor with too many variants for one task is split by re-segmenting with a longer
   anchor. This terminates: once the anchor spans the window, all segments in a group are identical.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
    substr,
    transform,
    xxhash64,
)

from cohortsmith.llm.arrays import (
    GOLDEN_RATIO_64,
    RANGES_SCHEMA,
    as_bytes,
    sizes_to_offsets,
    split_batches,
    expand_ranges,
    hash_items,
    merge_ranges,
    find_run_offsets,
    slice_by_budget,
    sum_runs,
    unpack_ranges,
)
from cohortsmith.llm.burrows_wheeler import find_repeat_offsets
from cohortsmith.llm.corpus import (
    annotate,
    look_up,
    store,
    stores_result,
    sum_range_lengths,
)
from cohortsmith.operators.joins import attach, with_partner
from cohortsmith.storage import release

# Chunks of this size fit in the CPU cache.
_CHUNK_BYTES = 64 * 1024
_SHARD_BYTES = 16 * 1024
_KEY_SCHEMA = "struct<first: bigint, second: bigint>"
_REPEATS_SCHEMA = f"key {_KEY_SCHEMA}, start bigint, end bigint"


def remove_repeated_spans(
    docs: DataFrame, length: int = 200, max_task_bytes: int = 256 * 1024
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte window that occurs more than once.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Occurrences may
    be in the same document and may overlap. All occurrences are removed, including the first, and
    all are detected on the original input.

    Adds ``n_bytes``, ``removed_spans`` (maximal ranges, end exclusive), ``n_removed`` and ``kept``
    (the remaining bytes, which may be cut mid-character). Anchor groups larger than
    ``max_task_bytes`` are split further, which does not affect the result. Segments are treated as
    identical if they match on 128 bits of hash.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows count as
    repeats regardless of their ids. Existing output columns are overwritten, and empty input
    produces empty output.
    """
    if length < 1:
        raise ValueError("A repeat must be at least one byte long")
    key = _make_key(coalesce(col("doc_id").cast("bigint"), lit(0)), xxhash64("text"))
    texts = docs.select(key.alias("key"), col("text").cast("binary").alias("bytes"))
    with_spans = look_up(
        docs, key, _find_ranges_to_remove(texts, length, max_task_bytes)
    )
    schema = f"n_bytes bigint, removed_spans {RANGES_SCHEMA}, kept binary"
    cleaned = annotate(with_spans, _remove_ranges, schema, "removed_spans")
    return cleaned.withColumn("n_removed", sum_range_lengths("removed_spans"))


def _make_key(first: Column, second: Column) -> Column:
    return struct(first.alias("first"), second.alias("second"))


@stores_result
def _find_ranges_to_remove(texts: DataFrame, length: int, max_bytes: int) -> DataFrame:
    repeats = _find_repeats(texts, length, max(length // 3, 1), max_bytes)
    return repeats.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("removed_spans")
    )


def _find_repeats(
    texts: DataFrame, length: int, anchor_length: int, max_bytes: int
) -> DataFrame:
    """Return ranges of ``bytes`` that together cover exactly each ``key``'s repeated windows."""
    segments = store(_split_into_segments(texts, length, anchor_length))
    anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
    )
    anchors = store(anchors.select("anchor"))
    candidates = store(segments.join(anchors, "anchor", "left_semi"))
    release(segments, anchors)

    variant_key = _make_key(col("anchor"), col("content")).alias("variant")
    location = struct("key", "start")
    variants = candidates.groupBy("anchor", "content", "size").agg(
        F.sum("copies").alias("copies"), F.min(location).alias("place")
    )
    variants = store(
        variants.select(variant_key, "anchor", "size", "copies", "place.*")
    )
    duplicates = with_partner(
        candidates.select("*", variant_key), variants.where("copies > 1"), "variant"
    )

    needs_comparison = ((count("*") > 1) & (F.min("copies") == 1)).alias("is_open")
    groups = variants.groupBy("anchor").agg(
        F.sum("size").alias("group_bytes"), needs_comparison
    )
    unresolved = attach(variants, groups.where("is_open"), ["anchor"]).where("is_open")
    with_bytes = store(_with_variant_bytes(unresolved, texts))
    is_skewed = (col("group_bytes") > max_bytes) & lit(anchor_length < length)
    # Materialize the most expensive step so it is not recomputed after an executor failure.
    repeats = store(_compare_by_anchor(with_bytes.where(~is_skewed), length))
    repeats = repeats.unionByName(duplicates.select("key", "start", "end"))

    skewed = with_bytes.where(is_skewed)
    if skewed.isEmpty():
        return repeats
    next_anchor_length = length - (length - anchor_length) // 6
    nested = skewed.select(col("variant").alias("key"), "bytes")
    nested = _find_repeats(nested, length, next_anchor_length, max_bytes).toDF(
        "variant", "from", "to"
    )
    joined = nested.join(skewed.select("variant", "key", "start"), "variant")
    return repeats.union(
        joined.select("key", *[col("start") + col(bound) for bound in ("from", "to")])
    )


def _split_into_segments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return one row per segment, collapsing runs of identical segments (as in periodic text)."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes"):
            strings = as_bytes(batch["bytes"])
            content, offsets = b"".join(strings), sizes_to_offsets(
                [len(string) for string in strings]
            )
            rows, starts, ends, anchors = _compute_segments(
                content, offsets, length, anchor_length
            )
            hashes = hash_items(
                content[a:b] for a, b in zip(starts.tolist(), ends.tolist())
            )
            run_offsets = find_run_offsets(rows, hashes)
            first = run_offsets[:-1]
            last = run_offsets[1:] - 1
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows[first]),
                    "start": (starts - offsets[rows])[first],
                    "end": (ends - offsets[rows])[last],
                    "size": (ends - starts)[first],
                    "copies": np.diff(run_offsets),
                    "anchor": anchors[first].view(np.int64),
                    "content": hashes[first].view(np.int64),
                }
            )

    schema = (
        f"{_REPEATS_SCHEMA}, size bigint, copies bigint, anchor bigint, content bigint"
    )
    return texts.where(octet_length("bytes") >= length).mapInArrow(
        segment_batches, schema
    )


def _compute_segments(
    content: bytes, offsets: np.ndarray, length: int, anchor_length: int
) -> tuple:
    """Return the text index, start, end and anchor hash of each segment in concatenated texts."""
    data = np.frombuffer(content, np.uint8)
    chunk_runs = []
    for start in range(0, len(data) - length + 1, _CHUNK_BYTES):
        hashes = _hash_substrings(
            data[start : start + _CHUNK_BYTES + length - 1], anchor_length
        )
        minimizers = _find_minimizers(hashes, length - anchor_length + 1)
        run_starts = find_run_offsets(minimizers)[:-1]
        chunk_runs.append(
            (
                run_starts + start,
                minimizers[run_starts] + start,
                hashes[minimizers[run_starts]],
            )
        )
    run_starts, minimizers, anchors = map(np.concatenate, zip(*chunk_runs))
    distinct = find_run_offsets(minimizers)[:-1]
    run_starts = np.append(run_starts[distinct], len(data))
    anchors = anchors[distinct]

    # Window runs were computed across text boundaries, so clip them to each text.
    start_limits = offsets[1:] - length + 1
    first_runs = np.searchsorted(run_starts, offsets[:-1], "right") - 1
    counts = np.searchsorted(run_starts, start_limits) - first_runs
    rows = np.repeat(np.arange(len(counts)), counts)
    runs = expand_ranges(first_runs, counts)
    ends = np.minimum(run_starts[runs + 1], start_limits[rows]) + length - 1
    return rows, np.maximum(run_starts[runs], offsets[rows]), ends, anchors[runs]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring by combining hashes of possibly overlapping halves."""
    span = 8 if length >= 8 else 1
    blocks = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1)
    hashes = blocks.astype(np.uint64) * GOLDEN_RATIO_64
    while span < length:
        step = min(span, length - span)
        left = hashes[:-step]
        hashes = ((left ^ (left >> np.uint64(29))) + hashes[step:]) * GOLDEN_RATIO_64
        span = span + step
    return hashes


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & index_mask).view(np.int64)


def _with_variant_bytes(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each variant's bytes from its representative occurrence, reading each text once."""
    variant_struct = struct("variant", "anchor", "group_bytes", "start", "size")
    variants_by_key = variants.groupBy("key").agg(
        collect_list(variant_struct).alias("wanted")
    )

    def add_bytes(variant):
        start = variant["start"].cast("int")
        size = variant["size"].cast("int")
        return variant.withField("bytes", substr("bytes", start + 1, size))

    joined = attach(texts, variants_by_key, ["key"]).where(isnotnull("wanted"))
    return joined.select("key", inline(transform("wanted", add_bytes))).distinct()


def _compare_by_anchor(variants: DataFrame, length: int) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            strings = as_bytes(batch["bytes"])
            n_shards = max(2, math.ceil(sum(map(len, strings)) / _SHARD_BYTES))
            rows, starts = find_repeat_offsets(strings, length, n_shards)
            merged = merge_ranges(rows, starts, starts + length, len(batch))
            rows, starts, ends = unpack_ranges(merged)
            offsets = batch["start"].to_numpy()[rows]
            columns = [batch["key"].take(rows), offsets + starts, offsets + ends]
            yield pa.record_batch(columns, ["key", "start", "end"])

    # This stage costs far more per byte than others, so small partitions must not be coalesced.
    n_partitions = int(variants.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = variants.select("anchor", "key", "start", "bytes").repartition(
        n_partitions, "anchor"
    )
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        compare_batches, _REPEATS_SCHEMA
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted batches into small batches without splitting an anchor group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(batch["anchor"].to_numpy())
        sizes = sum_runs(pc.binary_length(batch["bytes"]).to_numpy(), offsets)
        chunks = [
            batch[offsets[s.start] : offsets[s.stop]]
            for s in slice_by_budget(sizes, _CHUNK_BYTES)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> tuple:
    strings = as_bytes(texts)
    spans = merge_ranges(*unpack_ranges(ranges), len(texts))
    _, starts, ends = unpack_ranges(spans)
    starts, ends = starts.tolist(), ends.tolist()
    cleaned = [
        b"".join(
            text[a:b]
            for a, b in zip([0, *ends[first:last]], [*starts[first:last], None])
        )
        for text, (first, last) in zip(strings, pairwise(spans.offsets.to_pylist()))
    ]
    return [len(text) for text in strings], spans, cleaned
