"""An exact similarity self-join of documents on their sets of word shingles.

Before the T-occurrence search in ``block_search``, the corpus is reduced without losing matches:

1. Identical texts are deduplicated into one *node*. A node is pruned if too many of its shingles
   are unique to it to reach the threshold. A fixed fraction of the hash range is enough to prove
   this for most nodes.
2. The remaining nodes' shingles are counted. Shingles unique to a node only add to its size, and
   shingles with the same posting list merge into one weighted token, whose *home* is the smallest
   node id in that list. Nodes with the same size and tokens, such as copies that differ only in a
   date, are grouped into one *profile*.
"""

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from cohortsmith.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    to_list_array,
    sizes_to_offsets,
    expand_ranges,
    hash_items,
    offsets_to_run_ids,
    mix64,
    is_run_start,
    sum_runs,
)
from cohortsmith.llm.block_search import BlockSearch, TileSize, min_overlap
from cohortsmith.llm.corpus import (
    WORD_PATTERN,
    annotate,
    look_up,
    store,
    stores_result,
    text_or_empty,
)
from cohortsmith.operators.joins import attach
from cohortsmith.operators.key_filter import build_key_filter


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than
    ``shingle_words`` forms a single shingle. Adds ``n_shingles``, ``n_links`` (the number of other
    matching rows), ``component_id`` (the smallest ``doc_id`` in the row's connected component)
    and ``component_key``, which identifies a component even when ids are null or duplicated.

    A text that is null or has no words matches nothing and has a null key. Duplicate rows match
    each other. Null ids are ignored, so ``component_id`` is null if all of a component's ids are.
    Texts are compared without truncation, using 64-bit shingle hashes. Existing output columns are
    overwritten, and empty input produces empty output.

    Counting links requires comparing all profiles in a near-duplicate cluster, tile by tile.
    ``drop_near_duplicates`` does not need the counts and avoids that cost.
    """
    share = _parse_threshold(shingle_words, threshold)
    nodes = _cluster_texts(docs, shingle_words, share, tile, BlockSearch.count_links)
    components = nodes.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.min("key").alias("component_key")
    )
    has_words = col("n_shingles") > 0
    n_links = col("alike") - 1 + coalesce("links", lit(0))
    lookup_df = attach(
        nodes.withColumnRenamed("size", "n_shingles"), components, ["root"]
    ).select(
        "key",
        "n_shingles",
        when(has_words, n_links).otherwise(0).alias("n_links"),
        "component_id",
        when(has_words, col("component_key")).alias("component_key"),
    )
    component_id = when(has_words, col("component_id")).otherwise(col("doc_id"))
    return look_up(docs, _text_digest(), lookup_df).withColumn(
        "component_id", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, unchanged.

    Null ids sort last. Ties are broken by text digest, then by the other columns. Texts that are
    null or have no words match nothing, so they are all kept. The columns are unchanged, and empty
    input produces empty output.
    """
    share = _parse_threshold(shingle_words, threshold)
    nodes = _cluster_texts(docs, shingle_words, share, tile, BlockSearch.connect)
    canonical_key = min_by(
        struct("key", "doc_id"), struct(isnull("doc_id"), "doc_id", "key")
    )
    canonical_keys = (
        nodes.where("size > 0").groupBy("root").agg(canonical_key.alias("identity"))
    )

    dedup_key = struct(_text_digest().alias("key"), "doc_id").alias("identity")
    grouped = docs.select(dedup_key, struct("*").alias("row")).groupBy("identity")
    deduplicated = grouped.agg(
        min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    )
    canonical_docs = deduplicated.join(canonical_keys, "identity", "left_semi").select(
        "row.*"
    )
    return canonical_docs.union(docs.where(~text_or_empty().rlike(WORD_PATTERN)))


def compute_shingle_sets(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = TokenizedTexts(texts, lower=True)
    codes, vocabulary = words.encode()
    word_hashes = hash_items(vocabulary.to_numpy(zero_copy_only=False))[codes]
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = expand_ranges(words.bounds[:-1], counts)
    lengths = np.repeat(words.counts, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        next_words = word_hashes.take(starts + offset, mode="clip")
        hashes = mix64(hashes + next_words * (offset < lengths))
    text_offsets = sizes_to_offsets(counts)
    for text_hashes in np.split(hashes, text_offsets[1:-1]):
        text_hashes.sort()
    is_first = is_run_start(offsets_to_run_ids(text_offsets), hashes)
    return hashes[is_first], sizes_to_offsets(sum_runs(is_first, text_offsets))


def _parse_threshold(shingle_words: int, threshold: float) -> Fraction:
    share = Fraction(threshold).limit_denominator(10_000)
    if shingle_words < 1 or not 0 < share <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    return share


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


@stores_result
def _cluster_texts(
    docs: DataFrame,
    shingle_words: int,
    share: Fraction,
    tile: TileSize,
    search: Callable[[BlockSearch], DataFrame],
) -> DataFrame:
    """Return one row per node with its component ``root`` and its profile's search results.

    ``alike`` counts the rows that a node matches within its profile, including its own.
    """
    texts = docs.select(_text_digest().alias("key"), "doc_id", "text")
    nodes = _screen_candidates(texts, shingle_words, share)
    token_sets = _build_token_sets(
        _load_full_shingle_sets(nodes.where("may_link"), texts, shingle_words), share
    )
    profiles = token_sets.groupBy("shape").agg(
        F.min("node").alias("profile"),
        F.sum("rows").alias("weight"),
        *[
            any_value(name).alias(name)
            for name in ("size", "shared", "tokens", "homes")
        ],
    )
    profiles = store(profiles)
    search_results = search(BlockSearch(profiles, share, tile))

    profile_results = profiles.drop("size", "tokens").join(
        search_results, "profile", "left"
    )
    joined = nodes.join(
        attach(token_sets.select("node", "shape"), profile_results, ["shape"]),
        "node",
        "left",
    )
    # Nodes in a profile overlap on exactly its tokens, which may not meet the Jaccard threshold.
    overlap, size = col("shared"), col("size")
    is_clique = overlap * share.denominator >= (2 * size - overlap) * share.numerator
    return joined.select(
        *("key", "doc_id", "size", *search_results.drop("profile", "root").columns),
        when(is_clique, col("weight")).otherwise(col("rows")).alias("alike"),
        coalesce("root", when(is_clique, col("profile")), "node").alias("root"),
    )


def _with_shingles(
    texts: DataFrame, shingle_words: int, sample_fraction: Fraction = 1
) -> DataFrame:
    """Add each set's full ``size`` and its ``shingles`` in the lowest part of the hash range."""
    max_hash = np.uint64(max(math.ceil(min(sample_fraction, 1) * 2**64) - 1, 0))

    def shingle_chunk(chunk: pa.Array) -> tuple:
        hashes, offsets = compute_shingle_sets(as_bytes(chunk), shingle_words)
        is_sampled = hashes <= max_hash
        sampled = to_list_array(
            hashes[is_sampled].view(np.int64),
            sizes_to_offsets(sum_runs(is_sampled, offsets)),
        )
        return np.diff(offsets), sampled

    return annotate(texts, shingle_chunk, "size bigint, shingles array<bigint>").drop(
        "text"
    )


@stores_result
def _screen_candidates(
    texts: DataFrame, shingle_words: int, share: Fraction
) -> DataFrame:
    """Deduplicate texts into nodes with ``rows``, minimum ``doc_id``, ``size`` and ``may_link``."""
    sample_fraction = Fraction(4, 3) * (1 - share) + Fraction(1, 50)
    grouped = _with_shingles(texts, shingle_words, sample_fraction).groupBy("key")
    deduplicated = grouped.agg(
        count("*").alias("rows"),
        F.min("doc_id").alias("doc_id"),
        *[any_value(name).alias(name) for name in ("size", "shingles")],
    )
    shingled = store(deduplicated.withColumn("node", monotonically_increasing_id()))
    postings = shingled.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    posting_stats = postings.agg(
        count("*").alias("length"), F.min("node").alias("node")
    )
    singleton_counts = (
        posting_stats.where("length = 1").groupBy("node").agg(count("*").alias("alone"))
    )
    max_overlap = col("size") - coalesce("alone", lit(0))
    is_candidate = (col("size") > 0) & (max_overlap >= min_overlap(share))
    nodes = shingled.drop("shingles").join(singleton_counts, "node", "left")
    return nodes.withColumn("may_link", is_candidate).drop("alone")


def _load_full_shingle_sets(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute each node's full ``shingles`` from its smallest-id row, without shuffling text."""
    shingled = _with_shingles(
        texts.where(build_key_filter(nodes, "doc_id")), shingle_words
    )
    deduplicated = shingled.select("key", "shingles").dropDuplicates(["key"])
    return deduplicated.join(nodes, "key").select("node", "rows", "size", "shingles")


@stores_result
def _build_token_sets(nodes: DataFrame, share: Fraction) -> DataFrame:
    """Build ``tokens``, rarest-token ``homes`` and a digest for nodes with enough shared shingles."""
    shingled = store(nodes)
    postings = shingled.select("node", explode("shingles").alias("shingle"))
    posting_stats = postings.groupBy("shingle").agg(
        count("*").alias("length"),
        bit_xor(xxhash64("node")).alias("token"),
        F.min("node").alias("home"),
    )
    shared_by_node = (
        attach(postings, posting_stats, ["shingle"]).where("length > 1").groupBy("node")
    )
    rarest_first = sort_array(collect_list(struct("length", "token", "home")))
    token_sets = shared_by_node.agg(
        rarest_first.alias("lists"), count("*").alias("shared")
    )
    prefix_length = (col("shared") - min_overlap(share) + 1).cast("int")
    token_sets = token_sets.join(shingled.drop("shingles"), "node").where(
        prefix_length > 0
    )
    home_nodes = array_distinct(F.slice("lists.home", 1, prefix_length))
    token_sets = token_sets.withColumns(
        {"tokens": col("lists.token"), "homes": home_nodes}
    ).drop("lists")
    return token_sets.withColumn("shape", sha2(to_json(struct("size", "tokens")), 256))
