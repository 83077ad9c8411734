"""Set similarity join using T-occurrence search over blocks sized to fit in a task.

Two matching sets share at least one of their rarest tokens. Every token maps to a blocking key
(``home``), and a set is replicated to the block of each of its rarest tokens. A task indexes a
block and searches it with DivideSkip. Oversized blocks are split into tiles, and each task handles
one tile pair. Tasks return link counts and a spanning forest rather than the matching pairs.
"""

import math
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cohortsmith.llm.components import connected_components
from cohortsmith.llm.corpus import store
from cohortsmith.llm.divide_skip import InvertedIndex
from cohortsmith.operators.joins import attach
from cohortsmith.operators.skew import get_shuffle_partitions

_RECORD_COLUMNS = ("profile", "weight", "size", "tokens", "homes")


class TileSize(NamedTuple):
    """Approximate size limits for a tile. They bound task size without affecting results."""

    records: int = 500
    tokens: int = 100_000


def min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap a set of ``size`` elements needs to meet the threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


@dataclass(frozen=True)
class BlockSearch:
    """Jaccard similarity search over ``profiles``, a materialized DataFrame of token sets.

    Each row has a ``profile`` ID, a ``weight`` (the number of rows the set represents), the set's
    ``size``, the ``tokens`` it shares with other sets, and its blocking keys (``homes``). Both
    searches return one row per linked profile, with the smallest ID in its component as ``root``.
    """

    profiles: DataFrame
    threshold: Fraction
    tile_size: TileSize

    def count_links(self) -> DataFrame:
        """Search all tile pairs and add ``links``, the total weight of each profile's matches."""
        matches_df = self._search(self._visits().withColumn("searching", col("tiles")))
        links_df = matches_df.groupBy("profile").agg(F.sum("links").alias("links"))
        return _with_root(
            links_df, connected_components(matches_df.select("profile", "tree"))
        )

    def connect(self) -> DataFrame:
        """Find the same roots as ``count_links``, skipping pairs already known to be connected.

        The first pass compares each block's first tile with all of its tiles. The second covers
        only profiles outside the block's largest component, so a large cluster of near-duplicates
        takes linear time.
        """
        assignments_df = self._visits()
        matches_df = self._search(assignments_df.withColumn("searching", lit(1)))
        roots_df = connected_components(matches_df.select("profile", "tree"))
        if retiled_df := self._tiles_for_strays(
            _with_root(assignments_df.where("tiles > 1"), roots_df)
        ):
            new_matches_df = self._search(retiled_df)
            roots_df = connected_components(
                roots_df.union(new_matches_df.select("profile", "tree"))
            )
            matches_df = matches_df.union(new_matches_df)
        return _with_root(matches_df.select("profile").distinct(), roots_df)

    def _visits(self) -> DataFrame:
        """Explode profiles by blocking key and assign tiles, dropping single-profile blocks."""
        exploded_df = self.profiles.withColumn("home", explode("homes"))
        num_tiles = when(
            count("*") > 1, self._tiles_for(count("*"), F.sum(F.size("tokens")))
        )
        sized_df = attach(
            exploded_df,
            exploded_df.groupBy("home").agg(num_tiles.alias("tiles")),
            ["home"],
        )
        return sized_df.where(isnotnull("tiles")).withColumn(
            "tile", _assign_tile("tiles")
        )

    def _tiles_for_strays(self, assignments_df: DataFrame) -> DataFrame | None:
        """Retile blocks with multiple components, or return None if there are none.

        The largest component goes into ``resting`` tiles, which are not compared with each other.
        """
        components_df = assignments_df.groupBy("home", "root").agg(
            count("*").alias("records"), F.sum(F.size("tokens")).alias("load")
        )
        largest = F.max(struct("records", "load", "root"))
        remaining_totals = [F.sum(name) - largest[name] for name in ("records", "load")]
        blocks_df = components_df.groupBy("home").agg(
            largest["root"].alias("main"),
            self._tiles_for(*remaining_totals).alias("searching"),
            self._tiles_for(largest["records"], largest["load"]).alias("resting"),
        )
        multi_component_df = store(blocks_df.where("searching > 0"))
        if multi_component_df.isEmpty():
            return None
        num_query_tiles = col("searching")
        is_outside_largest = col("root") != col("main")
        tile = when(is_outside_largest, _assign_tile("searching")).otherwise(
            num_query_tiles + _assign_tile("resting")
        )
        joined_df = attach(assignments_df, multi_component_df, ["home"]).where(
            num_query_tiles > 0
        )
        return joined_df.withColumns(
            {"tile": tile, "tiles": num_query_tiles + col("resting")}
        )

    def _tiles_for(self, num_records: Column, num_tokens: Column) -> Column:
        num_tiles = greatest(
            num_records / self.tile_size.records, num_tokens / self.tile_size.tokens
        )
        return least(ceil(num_tiles), num_records)

    def _search(self, tiled_df: DataFrame) -> DataFrame:
        """Compare the first ``searching`` tiles of each block with all tiles in that block."""
        is_query_tile = col("tile") < col("searching")
        num_pairs = when(is_query_tile, col("tiles")).otherwise(col("searching"))
        other_tile = explode(sequence(lit(0), num_pairs - 1)).alias("other")
        paired_df = tiled_df.select(*_RECORD_COLUMNS, "home", "tile", other_tile)
        tile_pair = {"low": least("tile", "other"), "high": greatest("tile", "other")}
        group_keys = ("home", *tile_pair)
        threshold = self.threshold
        # A row costs far more here than in other stages, so small partitions must not be coalesced.
        partitioned_df = paired_df.withColumns(tile_pair).repartition(
            get_shuffle_partitions(tiled_df.sparkSession), *group_keys
        )
        matches_df = partitioned_df.groupBy(*group_keys).applyInArrow(
            lambda records: _search_tiles(records, threshold),
            "profile long, tree long, links long",
        )
        return store(matches_df)


def _assign_tile(num_tiles_col: str) -> Column:
    return pmod(xxhash64("profile"), num_tiles_col)


def _with_root(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(roots_df.toDF("profile", "root"), "profile", "left")
    return joined_df.withColumn("root", coalesce("root", "profile"))


def _search_tiles(records: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked profile's local root (smallest connected ID) and total match weight."""
    order, ranges = _plan_search_ranges(records)
    records = records.take(order)
    profiles, weights, sizes = (
        records[name].to_numpy() for name in ("profile", "weight", "size")
    )
    earlier_keys = _get_earlier_block_keys(records)
    tokens = records["tokens"].combine_chunks()
    index = InvertedIndex(tokens.values.to_numpy(), tokens.offsets.to_numpy())
    links = np.zeros(len(order), np.int64)
    roots = profiles.copy()
    for query, candidates in ranges:
        size = int(sizes[query])
        min_size = int(sizes[candidates.start : candidates.stop].min())
        required_overlap = math.ceil(
            threshold * max(size, (size + min_size) / (1 + threshold))
        )
        matches, overlaps = index.search(query, required_overlap, candidates)
        union_sizes = size + sizes[matches] - overlaps
        matches = matches[
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        ]
        if earlier_keys[query]:
            matches = matches[
                [earlier_keys[query].isdisjoint(earlier_keys[i]) for i in matches]
            ]
        links[query] += weights[matches].sum()
        links[matches] += weights[query]
        roots_to_merge = np.append(roots[matches], roots[query])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    linked = np.flatnonzero(links)
    return pa.table(
        {"profile": profiles[linked], "tree": roots[linked], "links": links[linked]}
    )


def _get_earlier_block_keys(records: pa.Table) -> list[set[int]]:
    """Return each profile's blocking keys that are smaller than the current block's key.

    To avoid double counting, a pair is counted only in the block of its smallest shared key.
    """
    block_key = records["home"][0].as_py()
    return [
        {key for key in keys if key < block_key}
        for keys in records["homes"].to_pylist()
    ]


def _plan_search_ranges(
    records: pa.Table,
) -> tuple[np.ndarray, list[tuple[int, range]]]:
    """Return a sort order for a task's records and each query's candidate range in that order.

    Within one tile, each record searches the preceding records. With two tiles, the second searches
    the first. Pairs that share the most frequent earlier blocking key are skipped.
    """
    earlier_keys = _get_earlier_block_keys(records)
    top_keys = {
        key
        for key, _ in Counter(k for keys in earlier_keys for k in keys).most_common(1)
    }
    has_top_key = np.array([not top_keys.isdisjoint(keys) for keys in earlier_keys])
    low_tile = records["low"][0].as_py()
    high_tile = records["high"][0].as_py()
    in_second_tile = records["tile"].to_numpy() != low_tile
    order = np.lexsort([~has_top_key, in_second_tile])
    top_key_count = int((has_top_key & ~in_second_tile).sum())
    first_tile_size = int((~in_second_tile).sum())
    ranges = [
        (
            query,
            range(
                top_key_count * has_top_key[order[query]], min(query, first_tile_size)
            ),
        )
        for query in range(0 if low_tile == high_tile else first_tile_size, len(order))
    ]
    return order, [(query, candidates) for query, candidates in ranges if candidates]
