"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in its longest
context; if it was never seen in that context, the model encodes an escape and backs off to the next
shorter one. The predicted language is the one that encodes the text in the fewest bits. Counts are
not updated during scoring, so a text's code length is independent of the other texts scored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cohortsmith.llm.arrays import (
    CHUNK_BYTES,
    as_bytes,
    sizes_to_offsets,
    chunks,
    sum_runs,
)
from cohortsmith.llm.corpus import annotate, sample_texts

UNDETERMINED = "und"
MAX_ORDER = 6

# An n-gram (context plus next byte) is packed into one integer; a leading 1 bit marks its length.
_LENGTH_MARKERS = 1 << (8 * np.arange(MAX_ORDER + 2))
_UNSEEN_BYTE_BITS = 8


@dataclass(frozen=True)
class ContextTree:
    """PPM code lengths for one language, using escape method C with exclusion.

    A context's escape weight is the number of distinct bytes seen after it. Those bytes are then
    excluded from the shorter context, which ``escape_bits`` already accounts for.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build the tree from the counts of each byte in its longest context."""
        levels = [pd.Series(counts, grams)]
        while len(with_context := levels[-1][_has_context(levels[-1].index)]):
            levels.append(
                with_context.groupby(
                    _shorten_context(with_context.index.to_numpy())
                ).sum()
            )
        all_counts = pd.concat(levels).groupby(level=0).sum()
        grams = all_counts.index.to_numpy()
        counts = all_counts.to_numpy()

        contexts, context_idx = np.unique(grams >> 8, return_inverse=True)
        n_distinct = np.bincount(context_idx)
        weight = np.bincount(context_idx, counts) + n_distinct
        has_context = _has_context(grams)
        counts_in_parent = counts[
            np.searchsorted(grams, _shorten_context(grams[has_context]))
        ]
        excluded = np.bincount(
            context_idx[has_context], counts_in_parent, len(contexts)
        )
        parent_weight = weight[
            np.searchsorted(contexts, _shorten_context(contexts[1:]))
        ]
        # The empty context sorts first and backs off to a uniform distribution over all 256 bytes.
        remaining_mass = np.append(
            max(256 - n_distinct[0], 1) / 256, 1 - excluded[1:] / parent_weight
        )
        gram_bits = np.log2(weight[context_idx] / counts)
        return cls(
            grams, gram_bits, contexts, np.log2(weight / n_distinct * remaining_mass)
        )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while len(pending):
            node, is_seen = _lookup_keys(self.grams, grams)
            bits[pending[is_seen]] += self.gram_bits[node[is_seen]]
            pending = pending[~is_seen]
            grams = grams[~is_seen]
            node, is_seen = _lookup_keys(self.contexts, grams >> 8)
            bits[pending[is_seen]] += self.escape_bits[node[is_seen]]
            can_back_off = _has_context(grams)
            bits[pending[~can_back_off]] += _UNSEEN_BYTE_BITS
            pending = pending[can_back_off]
            grams = _shorten_context(grams[can_back_off])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree per language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        totals = np.zeros((len(texts), len(self.trees)))
        for grams, offsets in _iter_longest_ngrams(texts, self.order):
            gram_idx, unique_grams = pd.factorize(grams, sort=True, size_hint=1 << 16)
            for column, tree in enumerate(self.trees.values()):
                totals[:, column] += sum_runs(
                    tree.bits(unique_grams)[gram_idx], offsets
                )
        return totals


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    max_texts: int = 1000,
    max_bytes: int = 2_000_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the ``text`` of documents with a non-null ``lang``.

    Each language is fitted on a sample of at most ``max_texts`` distinct texts, and sampling stops
    once it reaches ``max_bytes``. This bounds the size of the model, which every task needs.
    Raises an error if there are more than ``max_languages`` distinct labels.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["group"].unique():
                texts = batch["text"].filter(pc.equal(batch["group"], language))
                for rows in chunks(texts):
                    for grams, _ in _iter_longest_ngrams(as_bytes(texts[rows]), order):
                        unique_grams, counts = np.unique(grams, return_counts=True)
                        columns = [
                            pa.repeat(language, len(unique_grams)),
                            unique_grams,
                            counts,
                        ]
                        yield pa.record_batch(columns, ["lang", "gram", "count"])

    def build_tree(gram_counts: pa.Table) -> pa.Table:
        tree = ContextTree.from_counts(
            gram_counts["gram"].to_numpy(), gram_counts["count"].to_numpy()
        )
        return pa.table(
            {"lang": gram_counts["lang"][:1], **{k: [v] for k, v in vars(tree).items()}}
        )

    sample_df = sample_texts(docs, max_texts, max_bytes, col("lang"), max_languages)
    counts_df = sample_df.mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    trees_df = counts_df.groupBy("lang").applyInArrow(
        build_tree,
        "lang string, grams array<bigint>, gram_bits array<double>,"
        " contexts array<bigint>, escape_bits array<double>",
    )
    trees = {
        language.as_py(): ContextTree(*[field.values.to_numpy() for field in fields])
        for language, *fields in zip(*trees_df.toArrow().sort_by("lang").columns)
    }
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Add the ``lang_pred``, ``score``, ``bits_per_byte`` and ``accepted`` columns.

    The score is the language's posterior probability under a uniform prior; ties go to the first
    language by name. A prediction is accepted if it reaches ``min_score`` and the text encodes in
    at most ``max_bits_per_byte``, which rejects text in an unknown script.

    If a text is null or has no letters, or the model has no languages, the prediction is ``und``
    with score 0 and null bits, and is not accepted. Long texts are not truncated. Duplicate rows
    get the same prediction, existing output columns are overwritten, and empty input produces
    empty output.
    """
    languages = np.array(list(model.trees), object)

    def predict(texts: pa.Array, has_letter: pa.Array) -> tuple:
        encoded = as_bytes(texts)
        is_scorable = has_letter.to_numpy(zero_copy_only=False)
        if not model.trees:
            return tuple(
                [value] * len(texts) for value in (UNDETERMINED, 0.0, None, False)
            )
        bits = model.code_lengths(encoded)
        min_bits = bits.min(axis=1)
        score = is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte = min_bits / np.maximum([len(text) for text in encoded], 1)
        accepted = (
            is_scorable & (score >= min_score) & (bits_per_byte <= max_bits_per_byte)
        )
        predicted = np.where(is_scorable, languages[bits.argmin(axis=1)], UNDETERMINED)
        return predicted, score, pa.array(bits_per_byte, mask=~is_scorable), accepted

    has_letter = coalesce(col("text").rlike(r"\p{L}"), lit(False))
    schema = "lang_pred string, score double, bits_per_byte double, accepted boolean"
    return annotate(docs, predict, schema, has_letter)


def _iter_longest_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte's longest n-gram in chunks, along with the text offsets in each chunk."""
    offsets = sizes_to_offsets([len(text) for text in texts])
    padded = b"".join([bytes(7), *texts])
    last_eight_bytes = np.ndarray(offsets[-1], ">i8", padded, strides=1)
    for start in range(0, offsets[-1], CHUNK_BYTES):
        grams = _ngram_suffix(last_eight_bytes[start : start + CHUNK_BYTES], order + 1)
        for depth in reversed(range(order)):
            prefix_idx = offsets[:-1] + depth - start
            prefix_idx = prefix_idx[(prefix_idx >= 0) & (prefix_idx < len(grams))]
            grams[prefix_idx] = _ngram_suffix(grams[prefix_idx], depth + 1)
        yield grams, np.clip(offsets - start, 0, len(grams))


def _ngram_suffix(grams: np.ndarray, length) -> np.ndarray:
    marker = _LENGTH_MARKERS[length]
    return grams & (marker - 1) | marker


def _shorten_context(grams: np.ndarray) -> np.ndarray:
    return _ngram_suffix(grams, np.searchsorted(_LENGTH_MARKERS, grams, "right") - 2)


def _has_context(grams) -> np.ndarray:
    return grams >= _LENGTH_MARKERS[2]


def _lookup_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
