"""Tests that all operators preserve rows, pass through extra columns and overwrite colliding ones."""

import pytest
from pyspark.sql.functions import lit

from cohortsmith.llm.decontamination import find_contamination
from cohortsmith.llm.divergence import apply_quality_rules, build_language_references
from cohortsmith.llm.jaccard_join import jaccard_join
from cohortsmith.llm.language import fit_language_model, identify_languages
from cohortsmith.llm.licence_scan import compute_licence_idf, scan_licences
from cohortsmith.llm.mixing import cyclic_weights, mix_sources
from cohortsmith.llm.repeated_spans import remove_repeated_spans
from cohortsmith.llm.secret_scan import fit_secret_model, scan_secrets
from cohortsmith.llm.weak_labels import fit_quality_classifier, score_quality
from tests.llm.corpora import EDGE_CASE_ROWS, DOCUMENTS_SCHEMA, generate_prose
from tests.parallel import side_by_side
from tests.support import assert_same_rows, table

FINDINGS_SCHEMA = "text string, start int, end int, is_secret boolean"
OPERATORS = {
    "quality classifier": lambda docs: score_quality(
        docs, fit_quality_classifier(docs)
    ),
    "source mix": lambda docs: mix_sources(docs, cyclic_weights(1, 2)),
    "secret scan": lambda docs: scan_secrets(
        docs,
        fit_secret_model(
            table(docs.sparkSession, FINDINGS_SCHEMA, [(None, 0, 1, True)])
        ),
    ),
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "decontamination": lambda docs: find_contamination(
        docs,
        table(docs.sparkSession, "item_id int, text string", [(1, generate_prose(3))]),
    ),
    "repeated spans": remove_repeated_spans,
    "quality rules": lambda docs: apply_quality_rules(
        docs, build_language_references(docs)
    ),
    "jaccard join": jaccard_join,
    "licence scan": lambda docs: scan_licences(docs, compute_licence_idf(docs)),
}
INTERNAL_COLUMN_NAMES = [
    "key",
    "node",
    "rank",
    "pool",
    "group",
    "count",
    "bytes",
    "word",
    "votes",
    "a.b c",
]


@pytest.mark.parametrize("name", OPERATORS)
@side_by_side
def test_extra_columns_pass_through_without_affecting_results(spark, name):
    docs = table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)
    baseline = OPERATORS[name](docs).toArrow()
    assert_same_rows(baseline.select(docs.columns), EDGE_CASE_ROWS)

    added_columns = [
        column for column in baseline.column_names if column not in docs.columns
    ]
    with_extra_columns = docs.repartition(3).withColumns(
        dict.fromkeys(added_columns + INTERNAL_COLUMN_NAMES, lit("mine"))
    )
    result = OPERATORS[name](with_extra_columns).toArrow()
    assert sorted(result.column_names) == sorted(with_extra_columns.columns)
    assert_same_rows(result.select(baseline.column_names), baseline)
    assert all(
        set(result[column].to_pylist()) == {"mine"} for column in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [0, 2])
@side_by_side
def test_handles_empty_or_all_null_input(spark, name, rows):
    result = OPERATORS[name](table(spark, DOCUMENTS_SCHEMA, [(None,) * 4] * rows))
    assert len(result.collect()) == rows
    assert len(result.columns) > 4
