"""Mix overlapping sources to target weights using minimum-cost flow.

Documents that belong to the same set of sources form a *pool*. Words flow from the pools to their
sources' quotas. Each additional pass over a pool costs more than the previous one, so the
minimum-cost flow repeats documents as little and as evenly as possible. Only per-pool aggregates
are collected to the driver. Each pool's documents are then selected in a seeded order, wrapping
around as needed, until each of its sources has its allocation.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cohortsmith.llm.corpus import (
    WORD_PATTERN,
    collect_at_most,
    store,
    make_temp_column_name,
    text_or_empty,
)
from cohortsmith.storage import release

Source = str | None
Pool = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Number of repetition cost increments per pass over a pool.
STEPS_PER_PASS = 16
_ALLOCATIONS_SCHEMA = (
    "array<struct<source: string, passes: bigint, after: bigint, through: bigint>>"
)
_SOURCE_STATS_SCHEMA = "array<struct<size: bigint, target: double>>"


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_passes: int = 2,
    memberships: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
    max_pools: int = 100_000,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``memberships`` is an array of a document's source names and defaults to just its ``source``.
    Null is a valid source name, and is also used for documents with no sources. ``size`` defaults
    to the whitespace-delimited word count; null or negative sizes are treated as 0. ``weights``
    maps sources to weights, or is a function from the sorted sources to such a mapping. A source
    without a weight gets no allocation. See ``compute_capped_targets`` for the other limits.

    Adds ``size``, ``copies``, ``taken`` (their product) and ``sources``, which holds the
    ``source_size``, ``target`` and allocated ``copies`` for each of the document's sources. A
    pool's allocation to a source is accurate to within one document. Sources fall short of their
    targets if they overlap too much to meet them all. Raises an error if there are more than
    ``max_pools`` distinct sets of sources.

    Documents of size 0, such as null and empty texts, are never selected. Long documents are never
    split. Rows with the same ``doc_id`` and text are treated as one document and get the same
    number of copies. Existing output columns are overwritten, and empty input produces empty
    output.
    """
    if budget < 0 or max_passes < 1:
        raise ValueError(
            "The budget cannot be negative, and one pass at least must be allowed"
        )
    names = array("source") if memberships is None else memberships
    names = array_sort(array_distinct(names.cast("array<string>")))
    pool = when(F.size(names) > 0, names).otherwise(array(lit(None).cast("string")))
    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    size = greatest((n_words if size is None else size).cast("bigint"), lit(0))
    rank = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)

    ranked_df = store(
        docs.select(pool.alias("pool"), rank.alias("rank"), size.alias("size"))
    )
    totals_df = ranked_df.groupBy("pool").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    pool_stats = collect_at_most(totals_df, max_pools, "different sets of sources")
    pool_stats.sort(key=lambda row: [_nulls_last(source) for source in row.pool])
    pool_sizes = {tuple(row.pool): row.size for row in pool_stats}
    source_sizes = Counter()
    for sources, total in pool_sizes.items():
        source_sizes.update(dict.fromkeys(sources, total))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=_nulls_last))
    target_total = Fraction(budget) * sum(pool_sizes.values())
    targets = compute_capped_targets(source_sizes, weights, target_total, max_passes)
    flows = solve_min_cost_flow(
        pool_sizes, {s: round(t) for s, t in targets.items()}, max_passes
    )
    allocations = _allocate_rank_ranges(
        ranked_df, pool_sizes, flows, max((row.rows for row in pool_stats), default=0)
    )
    release(ranked_df)

    # One row per pool, so ``max_pools`` bounds the broadcast size.
    join_key, allocations_col, stats_col, size_col = (
        make_temp_column_name() for _ in range(4)
    )
    allocations_df = docs.sparkSession.createDataFrame(
        [
            (
                list(sources),
                allocations[sources],
                [(source_sizes[s], float(targets[s])) for s in sources],
            )
            for sources in pool_sizes
        ],
        f"{join_key} array<string>, {allocations_col} {_ALLOCATIONS_SCHEMA}, {stats_col} {_SOURCE_STATS_SCHEMA}",
    )

    def build_source_entry(allocation: Column, stats: Column) -> Column:
        adjustment = (rank <= allocation["through"]).cast("int") - (
            rank <= allocation["after"]
        ).cast("int")
        return struct(
            allocation["source"].alias("source"),
            stats["size"].alias("source_size"),
            stats["target"].alias("target"),
            when(col(size_col) > 0, allocation["passes"] + adjustment)
            .otherwise(0)
            .alias("copies"),
        )

    joined_df = docs.withColumn(size_col, size).join(
        broadcast(allocations_df), pool == col(join_key)
    )
    source_entries = zip_with(allocations_col, stats_col, build_source_entry)
    mixed_df = joined_df.withColumns({"size": col(size_col), "sources": source_entries})
    copies = aggregate(
        "sources", lit(0).cast("bigint"), lambda acc, entry: acc + entry["copies"]
    )
    mixed_df = mixed_df.withColumns({"copies": copies, "taken": copies * col("size")})
    return mixed_df.drop(join_key, allocations_col, stats_col, size_col)


def repeat_documents(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times."""
    temp_col = make_temp_column_name()
    repeats = array_repeat(lit(0), col("copies").cast("int"))
    return mixed_df.withColumn(temp_col, explode(repeats)).drop(temp_col)


def cyclic_weights(*pattern: float) -> Weights:
    """Return a function that cycles weights over the sources (code point order, null last)."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_passes: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_passes`` times its size.

    Any excess is redistributed among the other sources by weight until none exceeds its cap.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = total * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_passes * sizes[source]))
        total = total - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def solve_min_cost_flow(
    pool_sizes: Mapping[Pool, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Source, Counter]:
    """Return how many words each source draws from each pool in a minimum-cost maximum flow.

    Each pool is supplied by parallel arcs of increasing cost, one per repetition step. These are
    the only arcs with a cost, so the shortest augmenting path always starts with the cheapest one
    that can still reach an unmet quota, and a breadth-first search finds the rest of the path.
    """
    flows: dict[Source, Counter] = defaultdict(Counter)
    unmet, dead_ends = Counter(quotas), set()
    for step in range(max_passes * STEPS_PER_PASS):
        for pool, size in pool_sizes.items():
            supply = size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS
            while supply and (
                path := _find_augmenting_path(pool, flows, unmet, dead_ends)
            ):
                reverse_arcs = [
                    (source, next_pool)
                    for (_, source), (next_pool, _) in pairwise(path)
                ]
                end_source = path[-1][1]
                amount = min(
                    supply,
                    unmet[end_source],
                    *[flows[s][next_pool] for s, next_pool in reverse_arcs],
                )
                for from_pool, source in path:
                    flows[source][from_pool] += amount
                for source, next_pool in reverse_arcs:
                    flows[source][next_pool] -= amount
                supply -= amount
                unmet[end_source] -= amount
    return flows


def _find_augmenting_path(
    start: Pool, flows: dict[Source, Counter], unmet: Counter, dead_ends: set[Source]
) -> list[tuple[Pool, Source]]:
    """Return a path of (pool, source) arcs to an unmet quota, or an empty list if none exists.

    Each pool after the first reroutes flow away from the previous source on the path. Sources that
    cannot reach an unmet quota never will again, so they are cached in ``dead_ends``.
    """
    paths = deque([(start, source)] for source in start if source not in dead_ends)
    seen = set(start)
    while paths:
        path = paths.popleft()
        source = path[-1][1]
        if unmet[source] > 0:
            return path
        for pool in +flows[source]:
            next_sources = [
                other for other in pool if other not in seen and other not in dead_ends
            ]
            seen.update(next_sources)
            paths.extend([*path, (pool, other)] for other in next_sources)
    dead_ends.update(seen)
    return []


def _allocate_rank_ranges(
    ranked_df: DataFrame,
    pool_sizes: dict[Pool, int],
    flows: dict[Source, Counter],
    max_pool_rows: int,
) -> dict[Pool, list[tuple]]:
    """Return the wraparound count and start and end ranks for each source in each pool."""
    boundaries = {
        pool: [
            divmod(offset, max(size, 1))
            for offset in accumulate(
                (flows[source][pool] for source in pool), initial=0
            )
        ]
        for pool, size in pool_sizes.items()
    }
    cutoffs = {
        (pool, offset)
        for pool in boundaries
        for _, offset in boundaries[pool]
        if offset
    }
    cutoff_ranks = defaultdict(
        lambda: -1,
        _find_cutoff_ranks(ranked_df, list(cutoffs), max_pool_rows) if cutoffs else {},
    )
    return {
        pool: [
            (
                source,
                end[0] - start[0],
                cutoff_ranks[pool, start[1]],
                cutoff_ranks[pool, end[1]],
            )
            for source, (start, end) in zip(pool, pairwise(boundaries[pool]))
        ]
        for pool in boundaries
    }


def _find_cutoff_ranks(
    ranked_df: DataFrame, cutoffs: Sequence[tuple[Pool, int]], max_pool_rows: int
) -> dict[tuple[Pool, int], int]:
    """Find the inclusive rank whose cumulative size is closest to each (pool, word count) cutoff.

    Ranks are range-partitioned into about ``sqrt(max_pool_rows)`` slices. One running sum covers
    the slice totals and another covers the slice containing the cutoff, so no task has to process
    an entire pool.
    """
    targets = [(list(pool), n_words) for pool, n_words in cutoffs]
    targets = ranked_df.sparkSession.createDataFrame(
        targets, "pool array<string>, words bigint"
    )
    slice_bits = math.isqrt(max_pool_rows).bit_length()
    sliced_df = ranked_df.withColumn("slice", shiftright("rank", 63 - slice_bits))
    size = col("size")
    size_before = col("before")
    n_words = col("words")
    contains_cutoff = (size_before < n_words) & (n_words <= size_before + size)

    slice_totals_df = sliced_df.groupBy("pool", "slice").agg(
        F.sum("size").alias("size")
    )
    slice_totals_df = slice_totals_df.withColumn(
        "before", _exclusive_running_sum("slice", "pool")
    )
    cutoff_slices_df = slice_totals_df.join(broadcast(targets), "pool").where(
        contains_cutoff
    )
    cutoff_slices_df = cutoff_slices_df.select(
        "pool", "slice", "words", size_before.alias("earlier")
    )
    ranks_df = sliced_df.join(broadcast(cutoff_slices_df), ["pool", "slice"])
    ranks_df = ranks_df.groupBy("pool", "words", "earlier", "rank").agg(
        F.sum("size").alias("size")
    )
    ranks_df = ranks_df.withColumn(
        "before", col("earlier") + _exclusive_running_sum("rank", "pool", "words")
    )
    overshoots = (2 * (n_words - size_before) < size).cast("int")
    cutoff_ranks_df = ranks_df.where(contains_cutoff).select(
        "pool", "words", col("rank") - overshoots
    )
    return {
        (tuple(pool), n_words): rank
        for pool, n_words, rank in cutoff_ranks_df.collect()
    }


def _exclusive_running_sum(order_col: str, *partition_cols: str) -> Column:
    return F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("size")


def _nulls_last(source: Source) -> tuple[bool, str]:
    return source is None, source or ""
