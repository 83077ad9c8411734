"""Tests that full and per-document archive reads return exactly the tokenizer's token IDs."""

import os
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from cohortsmith.llm import tokenization
from cohortsmith.llm.token_archive import TokenArchive, write_token_archive
from cohortsmith.llm.tokenization import Encoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)

TEXTS = [*EDGE_CASE_TEXTS, *(generate_prose(n, 25) for n in range(600))]


def load_vocabulary(filename, end_id=1, word_by_word=False):
    return Vocabulary.from_file(
        Path(os.environ["TOKENIZER_DIR"]) / filename, end_id, word_by_word
    )


def expected_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary("word_bpe_49k.json", word_by_word=True)


@pytest.fixture(scope="module")
def archive(spark, vocabulary, tmp_path_factory):
    conflicting_columns = dict.fromkeys(["start", "shard", "hash", "ids"], lit("mine"))
    docs_df = (
        make_documents(spark, TEXTS).withColumns(conflicting_columns).repartition(4)
    )
    archive_dir = tmp_path_factory.mktemp("archive") / "a b"
    return write_token_archive(
        docs_df, archive_dir, vocabulary, shard_bytes=40_000, dictionary_bytes=4096
    )


def test_round_trip_preserves_token_ids(archive, vocabulary):
    expected = expected_ids(vocabulary, TEXTS)
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    assert archive.manifest["shards"] == 3
    assert collect_by_id(archive.read(), "start", "ids") == list(zip(offsets, expected))


def test_reads_individual_documents_by_offset(archive, vocabulary):
    doc_ids = [0, 20, 21, 23, 590]
    actual = collect_by_id(archive.read(col("doc_id").isin(doc_ids)), "ids")
    assert actual == expected_ids(vocabulary, [TEXTS[n] for n in doc_ids])


def test_shards_are_readable_without_spark_and_dictionary_improves_compression(
    archive, vocabulary
):
    archive_dir = Path(archive.folder.path)
    dictionary = zstandard.ZstdCompressionDict(
        (archive_dir / "dictionary.zdict").read_bytes()
    )
    compressed = b"".join(
        path.read_bytes() for path in sorted(archive_dir.glob("shards/*.zst"))
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        compressed, read_across_frames=True
    )
    arrays = [np.array(ids, "<u2").tobytes() for ids in expected_ids(vocabulary, TEXTS)]
    assert reader.read() == b"".join(arrays)
    assert dictionary.dict_id() != 0
    assert len(compressed) < 0.9 * sum(
        len(zstandard.compress(array)) for array in arrays
    )


def test_supports_32_bit_ids_ignores_orphan_files_and_rejects_wrong_dictionary(
    spark, tmp_path
):
    uint32_vocab = load_vocabulary("byte_bpe_50k.json", end_id=70_000)
    write_token_archive(
        make_documents(spark, EDGE_CASE_TEXTS[:5]), tmp_path, uint32_vocab
    )
    # Simulate a partial shard left behind by a failed task.
    (tmp_path / "shards" / "000000-lost.zst").write_bytes(b"half a frame")
    assert collect_by_id(TokenArchive(spark, tmp_path).read(), "ids") == expected_ids(
        uint32_vocab, EDGE_CASE_TEXTS[:5]
    )
    with pytest.raises(FileExistsError):
        write_token_archive(make_documents(spark, ["again"]), tmp_path, uint32_vocab)

    TokenArchive(spark, tmp_path).folder.write_bytes("dictionary.zdict", b"another")
    with pytest.raises(ValueError, match="not the one"):
        TokenArchive(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        TokenArchive(spark, tmp_path / "shards")


def test_word_by_word_mode_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    byte_level_vocab = load_vocabulary("byte_bpe_50k.json", word_by_word=True)
    with pytest.raises(ValueError, match="word by word"):
        write_token_archive(make_documents(spark, ["a b"]), tmp_path, byte_level_vocab)


def test_word_cache_overflow_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_KNOWN_BYTES", 100)
    encoder = Encoder(vocabulary)
    texts = [(text or "").encode() for text in TEXTS[:40]]
    serialized = encoder.serialize(texts[:20]) + encoder.serialize(texts[20:])
    assert serialized == encoder.text_by_text(texts)


def test_word_by_word_encoding_matches_full_text_encoding_on_edge_cases(vocabulary):
    fragments = [
        *[
            "J",
            "ab",
            "É",
            "ß",
            "Œ",
            "İ",
            "Σ",
            "\u030c",
            "\u0338",
            "7",
            "中",
            " ",
            "\n",
            "\u00a0",
        ],
        *[
            "'",
            "'S",
            "'ll",
            ".",
            "!?",
            "-",
            "<",
            "=",
            "\x1c",
            "<|endoftext|>",
            "<|ENDOFTEXT|>",
        ],
    ]
    texts = [
        "".join(parts).encode()
        for length in range(4)
        for parts in product(fragments, repeat=length)
    ]
    texts += [f"{chr(code)}x{chr(code)}".encode() for code in range(0x250)] + [
        b"cut\xc3 off\xff."
    ]
    encoder = Encoder(vocabulary)
    assert encoder.word_by_word(texts) == encoder.text_by_text(texts)
