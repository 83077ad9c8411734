"""Compare the queries with brute-force results on sample, edge-case and empty corpora."""

import os
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cohortsmith.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.parallel import side_by_side
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.parametrize("corpus", ["sample", "awkward", "empty"])


def read(corpus_dir, *columns, name="documents"):
    return collect_rows(
        pq.read_table(f"{corpus_dir}/{name}.parquet", columns=list(columns))
    )


def assert_per_document(result_df, corpus_dir, compute_expected):
    """Assert that the leading columns after ``doc_id`` match ``compute_expected(texts)``."""
    docs = read(corpus_dir, "doc_id", "text")
    expected = [
        (doc_id, *values)
        for (doc_id, _), values in zip(docs, compute_expected([t for _, t in docs]))
    ]
    n_columns = len(expected[0]) if expected else None
    assert_same_rows(result_df.select(result_df.columns[:n_columns]), expected)


@side_by_side
def test_benchmark_overlap(spark, corpora, corpus):
    items = read(corpora[corpus], "item_id", "text", name="benchmark")

    def compute_expected(texts):
        overlaps = brute_force.contamination(texts, items)
        return [
            (n, len(matches), len(ids), sha256(",".join(ids)), bool(matches))
            for n, matches, ids in overlaps
        ]

    assert_per_document(
        queries.benchmark_overlap(spark, corpora[corpus]),
        corpora[corpus],
        compute_expected,
    )


@side_by_side
def test_repeated_passages(spark, as_if_large, corpora, corpus):
    def compute_expected(texts):
        removals = brute_force.repeats(texts, 200)
        return [
            (size, size - len(deduped), len(spans), sha256(deduped))
            for size, spans, deduped in removals
        ]

    assert_per_document(
        queries.repeated_passages(spark, corpora[corpus]),
        corpora[corpus],
        compute_expected,
    )


@side_by_side
def test_quality_verdicts(spark, corpora, corpus):
    verdicts_df = queries.quality_verdicts(spark, corpora[corpus])
    assert_per_document(
        verdicts_df, corpora[corpus], partial(map, brute_force.base_counts)
    )
    assert verdicts_df.where("kept IS NULL OR (base_failed AND kept)").isEmpty()


@side_by_side
def test_near_duplicates(spark, as_if_large, corpora, corpus):
    expected = brute_force.find_jaccard_components(
        read(corpora[corpus], "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicates(spark, corpora[corpus]), expected)


@side_by_side
def test_licence_labels(spark, corpora, corpus):
    def compute_expected(texts):
        for text in texts:
            matches = brute_force.find_licence_names(text)
            first_last_positions = (
                (matches[0][0], matches[-1][0]) if matches else (None, None)
            )
            labels = ",".join(sorted({label for _, label in matches}))
            yield len(brute_force.plain_words(text)), len(
                matches
            ), *first_last_positions, labels

    assert_per_document(
        queries.licence_labels(spark, corpora[corpus]),
        corpora[corpus],
        compute_expected,
    )


@side_by_side
def test_token_ids(spark, corpora, corpus):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    )

    def compute_expected(texts):
        for text in texts:
            token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            yield len(token_ids), zlib.crc32(np.array(token_ids, "<u4").tobytes())

    result_df = queries.token_ids(spark, corpora[corpus])
    assert_per_document(result_df.drop("start"), corpora[corpus], compute_expected)
    rows = sorted(result_df.collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    doc_ids = [-1 if row.doc_id is None else row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids)


@side_by_side
def test_source_mix(spark, corpora, corpus):
    docs = read(corpora[corpus], "doc_id", "text", "source")
    sizes = [len(brute_force.spaced_words(text)) for _, text, _ in docs]
    totals = Counter()
    for (_, _, source), size in zip(docs, sizes):
        totals[source] += size
    sorted_sources = sorted(totals, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while unallocated := weights.keys() - targets.keys():
        rate = (1.5 * sum(sizes) - sum(targets.values())) / sum(
            map(weights.get, unallocated)
        )
        capped_targets = {
            s: 2.0 * totals[s] for s in unallocated if rate * weights[s] > 2 * totals[s]
        }
        targets |= capped_targets or {
            source: rate * weights[source] for source in unallocated
        }

    mix_df = queries.source_mix(spark, corpora[corpus])
    expected = [
        (doc_id, n, totals[s], targets[s]) for (doc_id, _, s), n in zip(docs, sizes)
    ]
    assert_same_rows(mix_df.select("doc_id", "size", "source_size", "target"), expected)
    rows = mix_df.collect()
    assert all(
        row.taken == row.copies * row.size and row.copies in (0, 1, 2) for row in rows
    )
    for source, target in targets.items():
        doc_counts = Counter(
            (doc_id, n) for (doc_id, _, s), n in zip(docs, sizes) if s == source
        )
        source_rows = [
            row
            for row in rows
            if row[:2] in doc_counts and row.source_size == totals[source]
        ]
        max_group_size = max(n * copies for (_, n), copies in doc_counts.items())
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_group_size / 2 + 1
        )


@side_by_side
def test_document_languages(spark, corpora, corpus):
    docs = read(corpora[corpus], "doc_id", "text", "lang")
    rows = queries.document_languages(spark, corpora[corpus]).collect()

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2

    assert_same_rows(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in rows],
        [(n, is_held_out(n), any(map(str.isalpha, text or ""))) for n, text, _ in docs],
    )
    assert all(0 <= row.score <= 1 for row in rows)
    if corpus == "sample":
        true_lang_by_id = {doc_id: lang for doc_id, _, lang in docs}
        assert (
            np.mean(
                [r.lang_pred == true_lang_by_id[r.doc_id] for r in rows if r.held_out]
            )
            > 0.99
        )
