"""Corpus pipeline: filter toxic documents, deduplicate, remove benchmark contamination and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory, which also contains the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

Null and empty texts are never flagged as toxic or contaminated; they are deduplicated to a single row. The second stage
also deduplicates by id. Rows with a null id can only be dropped by the toxicity filter. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.llm import bpe, decontamination, simhash, suffix_dedup, toxicity
from staycourse.llm.corpus import VALID_TEXT_BYTES, stored
from staycourse.llm.queries import read_table, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents and drop documents classified as toxic."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings and drop documents that become empty as a result."""
    deduped_df = suffix_dedup.remove_repeated_bytes(docs).filter(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("kept_text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(
            F.col("n_removed") > 0, F.length("kept_text")
        ).otherwise(columns["n_chars"])
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` (true if the ids decode to the text)."""
    tokenizer = bpe.Tokenizer(spark, bpe.Vocabulary.load())
    encoded_df = tokenizer.encode(
        docs, round_trip=True, text_sha256=f"sha2({VALID_TEXT_BYTES}, 256)"
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "n_tokens", "sha2(decoded, 256) = text_sha256 AS round_trip"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
