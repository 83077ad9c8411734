"""Quality rules that compare a document's histograms with a per-language reference.

Prose in a given language has a stable distribution of character classes and common words. All-caps
text, symbol-heavy text and keyword lists diverge from that distribution, which the Jensen-Shannon
distance measures on a scale from 0 to 1.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from cohortsmith.llm.arrays import as_bytes, split_batches, offsets_to_run_ids
from cohortsmith.llm.corpus import annotate, collect_at_most
from cohortsmith.llm.text_statistics import CHARACTER_CLASSES, TextStatistics

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, reference_lang string, char_distance double,"
    " word_distance double, kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for the character and word distances.

    The distance thresholds apply only to texts with at least ``min_judged_chars`` characters or
    ``min_judged_words`` words respectively, after correcting for sampling noise at that length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.35
    min_judged_chars: int = 100
    min_judged_words: int = 50

    def fails_base(self, stats: TextStatistics) -> np.ndarray:
        """Return a mask of the texts that are too short or too repetitive."""
        is_repetitive = (
            100 * stats.n_repeat_words > self.max_repeat_percent * stats.n_words
        )
        return (stats.n_words < self.min_words) | is_repetitive


@dataclass(frozen=True)
class LanguageReference:
    """Character class and common word histograms. The last word bin counts all other words."""

    class_counts: np.ndarray
    words: list[bytes]
    word_counts: np.ndarray


def build_language_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_top_words: int = 32,
    max_languages: int = 1000,
) -> dict[str, LanguageReference]:
    """Build reference histograms from the documents that have a ``lang`` and pass the base rules.

    Word frequency ties are broken by byte order. Raises ``ValueError`` if there are more retained
    bins than ``max_languages`` references can hold.
    """
    n_classes = len(CHARACTER_CLASSES)

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            stats = TextStatistics(as_bytes(batch["text"]))
            languages = batch["lang"].dictionary_encode()
            language_ids = np.where(
                rules.fails_base(stats), -1, languages.indices.to_numpy()
            )
            for language_id in np.unique(language_ids[language_ids >= 0]):
                lang = languages.dictionary[language_id]
                mask = language_ids == language_id
                totals = [
                    *stats.class_counts[mask].sum(axis=0),
                    stats.n_words[mask].sum(),
                ]
                yield _build_histogram_batch(
                    lang, False, [bytes([i]) for i in range(n_classes + 1)], totals
                )
                counts = np.bincount(stats.codes[np.repeat(mask, stats.n_words)])
                word_ids = np.flatnonzero(counts)
                yield _build_histogram_batch(
                    lang, True, stats.vocabulary.take(word_ids), counts[word_ids]
                )

    labelled = docs.select(col("lang").cast("string").alias("lang"), "text").dropna()
    bins = labelled.mapInArrow(
        count_bins, "lang string, is_word boolean, bin binary, n bigint"
    )
    bins = bins.groupBy("lang", "is_word", "bin").agg(F.sum("n").alias("n"))
    rank = row_number().over(
        Window.partitionBy("lang", "is_word").orderBy(desc("n"), "bin")
    )
    max_bins = max(n_top_words, n_classes + 1)
    top_bins = bins.withColumn("place", rank).where(col("place") <= max_bins)
    rows = collect_at_most(
        top_bins, max_languages * (max_bins + n_classes + 1), "reference counts"
    )

    references = {}
    for language, lang_bins in pd.DataFrame(rows, columns=top_bins.columns).groupby(
        "lang"
    ):
        *class_counts, total_words = lang_bins[~lang_bins.is_word].sort_values("bin").n
        top_words = lang_bins[lang_bins.is_word].sort_values("place").head(n_top_words)
        word_counts = np.append(top_words.n, total_words - top_words.n.sum())
        words = [bytes(word) for word in top_words.bin]
        references[language] = LanguageReference(
            np.array(class_counts), words, word_counts
        )
    return references


def apply_quality_rules(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the ``TextStatistics`` counts, ``base_failed``, both distances and ``kept``.

    Each document is compared with the reference for its ``lang``. A null or unknown language falls
    back to the first reference with the smallest word distance; ``reference_lang`` records the one
    used. A document is kept if it passes the base rules and both distance checks.

    If a text is null or has no words, or there are no references, the distances are null and only
    the base rules apply. Long texts are not truncated. Duplicate rows get identical results,
    existing output columns are overwritten, and empty input produces empty output.
    """
    reference_langs = np.array(list(references), object)

    def evaluate_chunk(texts: pa.Array, languages: pa.Array) -> tuple:
        stats = TextStatistics(as_bytes(texts))
        base_failed = rules.fails_base(stats)
        counts = [stats.n_words, stats.word_chars, stats.n_symbols, stats.n_dup_lines]
        base_metrics = (*counts, stats.n_repeat_words, base_failed)
        if not references:
            return *base_metrics, *[[None] * len(texts)] * 3, ~base_failed
        comparisons = np.array(
            [_compare_to_reference(stats, ref, rules) for ref in references.values()]
        )
        declared_ids = (
            pc.index_in(languages, pa.array(reference_langs, languages.type))
            .fill_null(-1)
            .to_numpy()
        )
        reference_ids = np.where(
            declared_ids >= 0, declared_ids, comparisons[:, 1].argmin(axis=0)
        )
        *distances, diverges = comparisons[reference_ids, :, np.arange(len(texts))].T
        reference_metrics = [
            pa.array(values, mask=stats.n_words == 0)
            for values in (reference_langs[reference_ids], *distances)
        ]
        return *base_metrics, *reference_metrics, ~base_failed & (diverges == 0)

    return annotate(docs, evaluate_chunk, _METRICS_SCHEMA, col("lang").cast("string"))


def jensen_shannon_divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's divergence from ``reference`` in bits. Its square root is the distance."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    return np.clip(_entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2, 0, 1)


def _compare_to_reference(
    stats: TextStatistics, reference: LanguageReference, rules: QualityRules
) -> list:
    """Return each text's character and word distances, and whether either fails its check."""
    n_bins = len(reference.word_counts)
    top_words = pa.array(reference.words, stats.vocabulary.type)
    code_to_bin = (
        pc.index_in(stats.vocabulary, top_words).fill_null(n_bins - 1).to_numpy()
    )
    flat_indices = (
        offsets_to_run_ids(stats.words.bounds) * n_bins + code_to_bin[stats.codes]
    )
    word_counts = np.bincount(
        flat_indices, minlength=len(stats.n_words) * n_bins
    ).reshape(-1, n_bins)
    char_distance, is_char_outlier = _check_distance(
        stats.class_counts,
        reference.class_counts,
        rules.max_char_distance,
        rules.min_judged_chars,
    )
    word_distance, is_word_outlier = _check_distance(
        word_counts,
        reference.word_counts,
        rules.max_word_distance,
        rules.min_judged_words,
    )
    return [char_distance, word_distance, is_char_outlier | is_word_outlier]


def _check_distance(
    counts: np.ndarray, reference: np.ndarray, max_distance: float, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    divergence = jensen_shannon_divergence(counts, reference)
    length = counts.sum(axis=1)
    # Expected divergence of a sample of this length drawn from the reference distribution.
    sampling_bias = (len(reference) - 1) / (8 * np.log(2) * np.maximum(length, 1))
    return np.sqrt(divergence), (length >= min_length) & (
        divergence - sampling_bias > max_distance**2
    )


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _build_histogram_batch(
    language: pa.Scalar, is_word: bool, labels, counts
) -> pa.RecordBatch:
    n_rows = len(counts)
    columns = [
        pa.repeat(language, n_rows),
        pa.repeat(is_word, n_rows),
        pa.array(labels, pa.binary()),
    ]
    columns.append(pa.array(counts, pa.int64()))
    return pa.record_batch(columns, ["lang", "is_word", "bin", "n"])
