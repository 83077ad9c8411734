"""Tokenize texts into serialized arrays of token ids."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortsmith.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    to_list_array,
    sizes_to_offsets,
)

MAX_KNOWN_BYTES = 48 * 1024 * 1024
_PIECES_PER_CALL = 512
# Latin letters that are safe under Unicode normalization, plus optional trailing punctuation.
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿŒœ]+)(?P<punctuation>[!-&(-/:;?]*)$"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` tokenizer and the end-of-document token id.

    Set ``word_by_word`` only if the tokenizer ignores case and whitespace, and no token spans
    whitespace or the end of a run of letters. Tasks then tokenize each word once and cache the
    result, which produces the same ids many times faster.
    """

    definition: str
    end_id: int
    word_by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, word_by_word: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer JSON file. Executors receive its contents and do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, word_by_word)


class Encoder:
    """A tokenizer wrapper that caches the token ids of previously seen words."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        token_to_id = self.tokenizer.get_vocab()
        max_id = max(vocabulary.end_id, *token_to_id.values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self.end = np.array(vocabulary.end_id, self.id_type).tobytes()
        self._by_word = vocabulary.word_by_word

        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_word = np.zeros(max_id + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in token_to_id.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._known_letters = _PieceCache()
        self._known_rests = _PieceCache()

    def serialize(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's token ids plus the end-of-document id, packed as ``id_type``."""
        return self.word_by_word(texts) if self._by_word else self.text_by_text(texts)

    def text_by_text(self, texts: list[bytes]) -> list[bytes]:
        """Tokenize each text as a whole, bypassing the cache."""
        return [ids + self.end for ids in self._encode(texts).to_pylist()]

    def word_by_word(self, texts: list[bytes]) -> list[bytes]:
        """Build the ``text_by_text`` result from cached ids of each word's letters and remainder."""
        words = TokenizedTexts(texts)
        codes, distinct = words.encode()
        distinct = distinct.view(pa.large_string())
        letters, punctuation = pc.extract_regex(distinct, _PLAIN_WORD_PATTERN).flatten()
        word_ids = pc.binary_join_element_wise(
            self._known_letters.ids_of(
                pc.utf8_lower(letters).fill_null(""), self._encode_letters
            ),
            self._known_rests.ids_of(pc.coalesce(punctuation, distinct), self._encode),
            b"",
        )
        ids_per_text = pc.binary_join(
            to_list_array(word_ids.take(codes), words.bounds), b""
        )
        return [ids + self.end for ids in ids_per_text.to_pylist()]

    def _encode(self, texts: list[bytes]) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), self.id_type)
        return _ids_to_binary_array(ids, sizes_to_offsets(list(map(len, id_lists))))

    def _encode_letters(self, words: list[bytes]) -> pa.Array:
        """Encode words as one text, at half the cost, if end-of-word tokens mark every boundary."""
        ids = np.frombuffer(self._encode([b" ".join(words)])[0].as_py(), self.id_type)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            _ids_to_binary_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode(words)
        )


def make_cached_encoder_factory(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a factory that shares one encoder across all tasks on a Python worker."""
    # A worker caches its copy of a broadcast value for as long as its tasks reference it.
    encoder_cache = spark.sparkContext.broadcast([])

    def get_encoder() -> Encoder:
        # Each task has one core; the tokenizer would otherwise start one thread per host core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if not encoder_cache.value:
            encoder_cache.value.append(Encoder(vocabulary))
        return encoder_cache.value[0]

    return get_encoder


class _PieceCache:
    """An Arrow-backed cache of token ids per text piece, capped at about ``MAX_KNOWN_BYTES``."""

    def __init__(self):
        self._table = pa.schema(
            {"piece": pa.large_string(), "ids": pa.binary()}
        ).empty_table()

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[list[bytes]], pa.Array]
    ) -> pa.Array:
        """Return the serialized ids of each piece, passing only cache misses to ``encode``."""
        dict_array = pieces.dictionary_encode()
        positions = pc.index_in(self._table["piece"], dict_array.dictionary)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._table["ids"].filter(positions.is_valid())
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        new_pieces = dict_array.dictionary.take(misses)
        batches = (
            new_pieces.slice(i, _PIECES_PER_CALL)
            for i in range(0, len(new_pieces) + 1, _PIECES_PER_CALL)
        )
        new_ids = pa.concat_arrays([encode(as_bytes(batch)) for batch in batches])
        if self._table.nbytes < MAX_KNOWN_BYTES:
            self._table = pa.concat_tables(
                [self._table, pa.table({"piece": new_pieces, "ids": new_ids})]
            )
        code_to_row = np.argsort(np.concatenate([hits, misses]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            code_to_row[dict_array.indices]
        )


def _ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` into an Arrow binary array with one value per slice."""
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
