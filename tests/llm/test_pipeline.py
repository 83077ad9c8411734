"""Tests that each stage consumes the previous stage's output and leaves clean documents unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from cohortsmith.storage import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    replace_random_words,
    generate_prose,
)
from tests.parallel import side_by_side
from tests.support import assert_same_rows, collect_rows, table

# Column names that collide with those that operators add or use, or that look like a nested field path.
CONFLICTING_COLUMNS_SCHEMA = (
    "Score string, size string, copies string, row string, `n_hit.x` string"
)


def test_each_stage_removes_its_injected_bad_rows(spark, tmp_path):
    benchmark_text = generate_prose(500, 30)
    benchmark = table(spark, "item_id int, text string", [(1, benchmark_text)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    languages = enumerate([*SYLLABLES] * 12)
    clean_rows = [
        (n, generate_prose(n, 120, lang), lang, f"src{n % 4}") for n, lang in languages
    ]
    clean_rows += [(None, generate_prose(40), None, None)]
    bad_rows_by_stage = [
        [
            (50, None, "aa", "src0"),
            (51, "12 34", "aa", "src0"),
            (52, "没有见过的文字", None, "src0"),
        ],
        [
            (60, *clean_rows[0][1:]),
            (61, replace_random_words(clean_rows[1][1], 0, 1), "bb", "src3"),
            clean_rows[2],
        ],
        [
            (
                70,
                f"{generate_prose(70)} {' '.join(benchmark_text.split()[5:15])}",
                "aa",
                "src1",
            )
        ],
    ]

    def build_rows(bad_row_groups):
        return [
            (*row, *"abcde") for group in [clean_rows, *bad_row_groups] for row in group
        ]

    docs = table(
        spark,
        f"{DOCUMENTS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}",
        build_rows(bad_rows_by_stage),
    )
    *filter_stages, mix, write_tokens = (stage for _, stage in corpus_pipeline.STAGES)
    for n_completed, stage in enumerate(filter_stages, start=1):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert_same_rows(docs, build_rows(bad_rows_by_stage[n_completed:]))

    mixed = materialize(mix(spark, docs, str(tmp_path)))
    copy_counts = Counter(collect_rows(mixed))
    assert mixed.schema == docs.schema and copy_counts.keys() <= set(build_rows([]))
    assert set(copy_counts.values()) == {1, 2}
    assert copy_counts.total() == pytest.approx(1.5 * len(clean_rows), abs=2)
    report = write_tokens(spark, mixed, str(tmp_path))
    assert_same_rows(report.select("doc_id"), mixed.select("doc_id"))


@pytest.mark.parametrize(
    "name, kept",
    {
        "language_id": 0,
        "jaccard_join": 2,
        "decontamination": 2,
        "source_mix": 0,
        "token_output": 2,
    }.items(),
)
@side_by_side
def test_each_stage_handles_all_null_rows(spark, awkward_corpus, name, kept):
    docs = table(
        spark,
        f"{DOCUMENTS_SCHEMA}, n_hit string, component_id string",
        [(None,) * 6] * 2,
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs, awkward_corpus).collect())
        == kept
    )


@pytest.mark.parametrize("corpus", ["awkward", "empty"])
@side_by_side
def test_end_to_end_run_writes_archive(spark, corpora, corpus, tmp_path):
    report_rows = corpus_pipeline.run(spark, corpora[corpus], str(tmp_path)).collect()
    assert (tmp_path / "archive.json").exists()
    copy_counts = Counter(row.doc_id for row in report_rows)
    assert bool(copy_counts) == (corpus == "awkward")
    non_alphabetic_ids = {100, 101, 102, 104}
    near_duplicate_ids = {301, 302}
    contaminated_ids = {3, 105, 400}
    assert not copy_counts.keys() & (
        non_alphabetic_ids | near_duplicate_ids | contaminated_ids
    )
    assert copy_counts[300] <= 2
