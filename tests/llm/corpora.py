"""Small test corpora. All text is synthetic, and its data quality issues are intentional."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": ["the", "on", "er", "ing", "sh", "a", "wh", "ble", "st", "ea"],
    "bb": ["ción", "ño", "que", "la", "ez", "ll", "do", "í", "ra", "mi"],
    "cc": ["sch", "ung", "ei", "ß", "keit", "zu", "pf", "ö", "ge", "tz"],
}


def generate_prose(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, with short words occurring most often."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.title() if starts_sentence else word) + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with placeholder words."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame with sequential ids from 0 and a single language and source."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "aa", "web") for n, text in enumerate(texts)],
    )


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by ``doc_id``, as tuples, or as values for a single column."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !?",
    "\0\0 nul\0byte \x1c\x1f \x7f",
    "no break space K İ ſ é \U0001f600\U0001f600 中文",
    "line\nline\n\n\n line\nline\r\nline",
    "a" * 700,
    "ab " * 300,
    "<|endoftext|> it's <|startoftext|>x",
]

# Covers nulls in every column, duplicate ids, rows and texts, and a text exceeding a task's chunk size.
EDGE_CASE_ROWS = [
    *[
        (n, generate_prose(n, lang=lang), lang, f"src{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 8)
    ],
    *[(100 + n, text, "aa", "odd") for n, text in enumerate(EDGE_CASE_TEXTS)],
    (None, generate_prose(200), "aa", "src0"),
    (None, generate_prose(201), None, None),
    (None, None, None, None),
    (None, None, None, None),
    (7, generate_prose(202), "aa", None),
    *[(300, generate_prose(203), "aa", "src1")] * 3,
    (301, generate_prose(203).upper(), None, "src2"),
    (302, replace_random_words(generate_prose(0), 1, 1), "aa", "src3"),
    (
        400,
        generate_prose(204, 3000) + " " * 2_200_000 + generate_prose(3),
        "aa",
        "long",
    ),
]
