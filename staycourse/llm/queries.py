"""Queries that apply each corpus operator to the full ``documents`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    quality,
    sharding,
    simhash,
    toxicity,
)
from staycourse.llm.substring_dedup import remove_repeated_words
from staycourse.llm.suffix_dedup import remove_repeated_bytes

SHARDS = 24

_ID_CHECKSUM = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY))"
# Predicates selecting each classifier's holdout set, which is excluded from training and reserved for evaluation.
TOXICITY_HOLDOUT = f"{_ID_CHECKSUM} % 5 <=> 0"
LANGUAGE_HOLDOUT = f"{_ID_CHECKSUM} % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labeled documents outside the holdout set."""
    return toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT ({TOXICITY_HOLDOUT})")
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count and clustered by language, source and size."""
    assignments = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS, balance="rows"
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all licenses detected in it."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "license",
        "similarity",
        "bigint(size(matches)) AS n_matches",
        "concat_ws(',', sort_array(array_distinct(matches.license))) AS licenses",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. 20% of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, toxicity_model(spark, docs, data_dir)
    ).selectExpr(
        "doc_id",
        f"{TOXICITY_HOLDOUT} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}) AS predicted",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded bytes."""
    tokenizer = bpe.Tokenizer(spark, bpe.Vocabulary.load(ranks_path))
    return tokenizer.encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings; return per-document counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and the isolation forest."""
    quality_df = quality.assess_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    stats_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select("doc_id", *stats_columns, "base_failed", "kept", "anomaly")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. 25% of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(f"NOT ({LANGUAGE_HOLDOUT})"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id", f"{LANGUAGE_HOLDOUT} AS held_out", "language AS lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return per-document counts and a hash of the remaining text."""
    return remove_repeated_words(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )
