"""Licence notice detection using a positional inverted index of rare words.

Each template is indexed by its words with the highest inverse document frequency (IDF) in the
corpus, along with their positions. When a document contains an indexed word, each posting votes for
a candidate start position of its template. Only candidates with at least two votes are verified.
The scan uses only per-row column expressions, so documents are neither shuffled nor sent to Python
workers.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from cohortsmith.llm.corpus import make_temp_column_name, text_or_empty
from cohortsmith.llm.licence_notices import NAMES, NOTICES, Template

TEMPLATES = (*NAMES, *NOTICES)
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_licence_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed IDF of every template word over all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _split(template.text)}
    )
    matched_words = array_distinct(
        F.filter(_tokenize(), lambda word: word.isin(vocabulary))
    )
    # Append an empty-string sentinel to each document to get the document count in the same pass.
    words_df = docs.select(explode(array_append(matched_words, "")).alias("word"))
    doc_freq = defaultdict(int, words_df.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def scan_licences(
    docs: DataFrame,
    idf: Mapping[str, float],
    templates: Sequence[Template] = TEMPLATES,
    rare_words: int = 5,
    min_score: float = 0.75,
    slack: int = 4,
) -> DataFrame:
    """Add ``n_words``, the matches as ``licences``, their sorted ``labels`` and best ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Word
    positions are zero-based. A match has a ``label``, ``start`` and ``end`` positions, a ``score``
    and ``is_name``. Every occurrence of a licence name matches with score 1. A notice matches when
    two of its ``rare_words`` rarest words occur at the expected distance and the surrounding window
    (the notice's span plus ``slack`` words on each side) contains all key phrases and at least
    ``min_score`` of the notice's words, weighted by IDF. On IDF ties, earlier words are indexed.

    A text without matches, including a null or empty one, has score 0. Long texts are not
    truncated. Duplicate rows get the same matches, existing output columns are overwritten, and
    empty input produces empty output.
    """
    entries = [_entry(template, idf) for template in templates]
    postings = defaultdict(list)
    for template_id, entry in enumerate(entries):
        by_rarity = sorted(enumerate(entry["words"]), key=lambda item: -idf[item[1]])
        for offset, word in by_rarity[: max(rare_words, 2)]:
            # Duplicate the posting of a single-word template so that it can reach two votes.
            copies = 2 if len(by_rarity) == 1 else 1
            postings[word] += [template_id - offset * len(entries)] * copies
    template_lookup = _typed_literal(
        entries,
        "array<struct<label: string, is_name: boolean, words: array<string>,"
        " shares: array<double>, key_phrases: array<string>>>",
    )
    words_col = make_temp_column_name()
    votes_col = make_temp_column_name()

    def verify(candidate: Column) -> Column:
        template_id = pmod(candidate, len(entries))
        start = ((candidate - template_id) / len(entries)).cast("int")
        return _verify_match(
            col(words_col), start, template_lookup[template_id.cast("int")], slack
        )

    scanned_df = docs.withColumn(words_col, _prevent_inlining(_tokenize()))
    votes = _collect_votes(col(words_col), postings, len(entries))
    scanned_df = scanned_df.withColumn(votes_col, _prevent_inlining(votes))
    candidates = array_distinct(
        F.filter(votes_col, lambda vote, i: vote == get(votes_col, i + 1))
    )
    matches = F.filter(
        transform(candidates, verify), lambda match: match["score"] >= min_score
    )
    scanned_df = scanned_df.withColumns(
        {"n_words": size(words_col).cast("bigint"), "licences": matches}
    )
    summary = {
        "labels": array_sort(array_distinct("licences.label")),
        "score": coalesce(array_max("licences.score"), lit(0.0)),
    }
    return scanned_df.withColumns(summary).drop(words_col, votes_col)


def _collect_votes(
    words: Column, postings: Mapping[str, list[int]], n_templates: int
) -> Column:
    """Return the indexed words' sorted votes, encoded as ``start * n_templates + template_id``."""
    index = _typed_literal(postings, "map<string, array<bigint>>")

    def get_votes(word: Column, position: Column) -> Column:
        base = position.cast("bigint") * n_templates
        return when(
            word.isin(list(postings)),
            transform(index[word], lambda posting: base + posting),
        )

    return sort_array(flatten(array_compact(transform(words, get_votes))))


def _verify_match(words: Column, start: Column, template: Column, slack: int) -> Column:
    """Return the template's match at ``start``, with a null score if a key phrase is missing."""
    margin = when(template["is_name"], 0).otherwise(slack)
    window_start = greatest(start - margin, lit(0))
    end = start + size(template["words"])
    window_words = F.slice(words, window_start + 1, end + margin - window_start)
    window_text = concat(lit(" "), array_join(window_words, " "), lit(" "))
    penalties = zip_with(
        template["words"],
        template["shares"],
        lambda word, weight: when(array_contains(window_words, word), 0.0).otherwise(
            weight
        ),
    )
    score = aggregate(penalties, lit(1.0), lambda acc, penalty: acc - penalty)
    has_phrases = forall(
        template["key_phrases"], lambda phrase: window_text.contains(phrase)
    )
    return struct(
        template["label"].alias("label"),
        greatest(start, lit(0)).cast("bigint").alias("start"),
        least(end, size(words)).cast("bigint").alias("end"),
        when(has_phrases, score).alias("score"),
        template["is_name"].alias("is_name"),
    )


def _entry(template: Template, idf: Mapping[str, float]) -> dict:
    words = _split(template.text)
    if not words:
        raise ValueError(f"The template {template.label} has no words")
    total_idf = sum(idf[word] for word in words)
    phrases = template.key_phrases or (template.text,)
    return {
        "label": template.label,
        "is_name": not template.key_phrases,
        "words": words,
        "shares": [idf[word] / total_idf for word in words],
        "key_phrases": [f" {' '.join(_split(phrase))} " for phrase in phrases],
    }


def _tokenize() -> Column:
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _split(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_LOWER_CASE))


def _prevent_inlining(value: Column) -> Column:
    """Wrap the value in a generator so Spark cannot inline it into a higher-order function."""
    return explode(array(value))


def _typed_literal(value, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
