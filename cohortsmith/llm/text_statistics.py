"""Character, word and line counts used to assess text quality."""

import string
from functools import cached_property

import numpy as np

from cohortsmith.llm.arrays import TokenizedTexts, sum_runs

REPEAT_WINDOW = 3

# UTF-8 leading bytes for each character class.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>",
    "other_punctuation": b"\"'()+-/=@[\\]^_`{}~",
    "control": bytes([*range(32), 127]),
    "two_bytes": bytes(range(0xC0, 0xE0)),
    "three_bytes": bytes(range(0xE0, 0xF0)),
    "four_bytes": bytes(range(0xF0, 0x100)),
}


class TextStatistics:
    """Per-text counts for a batch of texts, with words split on ASCII whitespace."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.words = TokenizedTexts(texts)
        self.n_words = self.words.counts
        self.codes, self.vocabulary = self.words.encode()

    @cached_property
    def class_counts(self) -> np.ndarray:
        """Counts of characters in words, with one column per entry of ``CHARACTER_CLASSES``."""
        counts = self.words.byte_counts()
        columns = [
            counts[:, list(lead_bytes)].sum(axis=1)
            for lead_bytes in CHARACTER_CLASSES.values()
        ]
        return np.stack(columns, axis=1)

    def count_of(self, *classes: str) -> np.ndarray:
        """Count the characters in each text that belong to the given classes."""
        columns = [list(CHARACTER_CLASSES).index(name) for name in classes]
        return self.class_counts[:, columns].sum(axis=1)

    @property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        return self.class_counts.sum(axis=1)

    @property
    def n_symbols(self) -> np.ndarray:
        """Number of symbol characters (``#*$%&|<>``)."""
        return self.count_of("symbol")

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        lines_per_text = (
            [line for line in text.split(b"\n") if line.strip()] for text in self.texts
        )
        return np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        )

    @cached_property
    def is_repeated(self) -> np.ndarray:
        """Whether each word is part of a word trigram that repeats within its text."""
        return self.words.in_repeated_window(self.codes, REPEAT_WINDOW)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words flagged by ``is_repeated``, including first occurrences."""
        return self.count_words(self.is_repeated)

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words in each text for which ``mask`` is true."""
        return sum_runs(mask, self.words.bounds)
