"""Tests for source targets, min-cost flow against exhaustive search, and document sampling."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cohortsmith.llm.mixing import (
    STEPS_PER_PASS,
    compute_capped_targets,
    solve_min_cost_flow,
    mix_sources,
    repeat_documents,
)
from tests.llm.corpora import collect_by_id
from tests.support import get_physical_plan, table

POOLS = [pool for size in (1, 2, 3) for pool in combinations("abc", size)]
TAGGED_DOCS_SCHEMA = "doc_id bigint, text string, tags array<string>"


def repetition_cost(allocation, sizes):
    """Return the total cost, where the k-th word from a pool costs its repetition step number."""
    steps = (
        -(-k * STEPS_PER_PASS // sizes[p])
        for p in allocation
        for k in range(1, allocation[p] + 1)
    )
    return sum(steps)


def is_feasible_allocation(allocation, quotas):
    """Check Hall's condition: no subset of pools supplies more than its sources' combined quota."""
    subsets = (
        subset for size in range(1, 5) for subset in combinations(allocation, size)
    )
    return all(
        sum(map(allocation.get, subset)) <= sum(map(quotas.get, set().union(*subset)))
        for subset in subsets
    )


@settings(max_examples=120)
@given(
    st.dictionaries(st.sampled_from(POOLS), st.integers(0, 3), max_size=4),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 7))),
)
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    flows = solve_min_cost_flow(sizes, quotas, max_passes=2)
    for source, pool_flows in flows.items():
        assert sum(pool_flows.values()) <= quotas[source]
        assert all(
            n_words >= 0 and source in pool for pool, n_words in pool_flows.items()
        )
    allocation = {
        pool: sum(pool_flows[pool] for pool_flows in flows.values()) for pool in sizes
    }
    candidates = (
        dict(zip(sizes, c))
        for c in product(*[range(2 * n + 1) for n in sizes.values()])
    )
    optimum = min(
        (-sum(c.values()), repetition_cost(c, sizes))
        for c in candidates
        if is_feasible_allocation(c, quotas)
    )
    assert (-sum(allocation.values()), repetition_cost(allocation, sizes)) == optimum


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 55, "c": 1000, None: 1000, "unweighted": 5}
    targets = compute_capped_targets(
        sizes, {"a": 1, "b": 1, "c": 1, None: 2}, Fraction(520), 2
    )
    assert targets == {"a": 20, "b": 110, "c": 130, None: 260, "unweighted": 0}


@pytest.fixture(scope="module")
def overlapping(spark):
    tags = [["a"], ["b", "a", "a"], ["b"], ["a", "b"]]
    return table(
        spark,
        TAGGED_DOCS_SCHEMA,
        [(n, "word " * (5 + n % 11), tags[n % 4]) for n in range(800)],
    )


def run_source_mix(docs, **options):
    return mix_sources(docs, {"a": 2, "b": 1}, memberships=col("tags"), **options)


@pytest.mark.parametrize("budget, copies", [(0.5, {0, 1}), (1.0, {1}), (1.5, {1, 2})])
def test_multi_source_documents_fill_quotas_before_upsampling(
    overlapping, budget, copies
):
    rows = run_source_mix(overlapping, budget=budget).collect()
    assert {row.copies for row in rows} == copies
    words_by_source = Counter()
    total = budget * sum(row.size for row in rows)
    for row in rows:
        words_by_source.update(
            {entry.source: entry.copies * row.size for entry in row.sources}
        )
    assert words_by_source == pytest.approx(
        {"a": total * 2 / 3, "b": total / 3}, abs=15
    )


def test_sampling_depends_on_seed_but_not_partitioning(overlapping):
    sampled = run_source_mix(overlapping, budget=0.5)
    repartitioned = run_source_mix(overlapping.repartition(7), budget=0.5)
    assert collect_by_id(sampled, "copies") == collect_by_id(repartitioned, "copies")
    assert collect_by_id(sampled, "copies") != collect_by_id(
        run_source_mix(overlapping, budget=0.5, seed=1), "copies"
    )
    assert "hashpartitioning" not in get_physical_plan(sampled)


def test_handles_missing_sources_weights_and_sizes(spark):
    rows = [
        (0, "x y", None),
        (1, "x y", []),
        (2, "x", ["other"]),
        (3, None, [None]),
        (4, " ", []),
    ]
    mix = mix_sources(
        table(spark, TAGGED_DOCS_SCHEMA, rows), {None: 1}, 9, 3, memberships=col("tags")
    )
    assert (
        collect_by_id(mix, "size", "copies", "taken")
        == [(2, 3, 6)] * 2 + [(1, 0, 0)] + [(0, 0, 0)] * 2
    )
    assert collect_by_id(repeat_documents(mix), "doc_id") == [0, 0, 0, 1, 1, 1]


def test_exceeding_max_pools_raises_instead_of_truncating(overlapping):
    with pytest.raises(ValueError, match="more than 2 different sets"):
        run_source_mix(overlapping, max_pools=2)
