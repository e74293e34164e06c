"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from staycourse.runtime import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "anchor cuts fingerprint ids kept key label rest row score shard size start stop words".split()


def generate_text(
    seed: int,
    num_words: int,
    vocabulary: int = 5_000,
    syllables: str = "ka lo mi ne ru sa té vo",
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(syllable_list[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    )


LONG_TEXT = generate_text(1, 130_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Ünïcödé 雪 🙂 no break \x00 nul"),
    (6, generate_text(2, 80)),
    (6, generate_text(2, 80)),
    (7, generate_text(3, 70)),
    (7, "a lesser text under the same id"),
    (-8, generate_text(3, 70)),
    (None, generate_text(2, 80)),
    (None, None),
    (2**62, f"{LONG_TEXT} {generate_text(2, 40)}"),
]
# Rows with a non-null ID as the document comparison operators see them: deduplicated to the maximum text per ID.
EDGE_CASE_CORPUS = {
    key: max(text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id == key)
    for key, _ in EDGE_CASE_ROWS
    if key is not None
}
NULL_ID_TEXTS = [text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is None]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding null metadata and columns that collide with internal names."""
    return create_local_df(spark, rows, "doc_id bigint, text string").selectExpr(
        "*",
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
        *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )


def generate_overlapping_corpus(
    seed: int, num_docs: int, vocabulary: int
) -> dict[int, str]:
    """Generate texts from overlapping excerpts, random words and single-word runs. A third are exact duplicates."""
    rng = random.Random(seed)
    passages = [generate_text(seed + i, 60, vocabulary).split() for i in range(3)]

    def generate_segment() -> str:
        start = rng.randrange(50)
        size = rng.randrange(1, 35)
        excerpt = " ".join(rng.choice(passages)[start : start + size])
        return rng.choice(
            [
                excerpt,
                excerpt,
                generate_text(rng.randrange(10**6), size, vocabulary),
                "la " * size,
            ]
        )

    texts = [
        rng.choice([" ", "\n"]).join(
            generate_segment() for _ in range(rng.randrange(1, 5))
        )
        for _ in range(num_docs)
    ]
    texts[::3] = texts[:1] * len(texts[::3])
    return dict(zip(rng.sample(range(10 * num_docs), num_docs), texts))


def read_example_table(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_example_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    table = read_example_table(data_dir, table_name)
    return dict(zip(table.iloc[:, 0], table["text"]))
