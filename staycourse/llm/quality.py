"""Quality filtering with two fixed rules and an isolation forest whose threshold is calibrated on labeled data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import literal, share
from staycourse.llm.corpus import stored, apply_text_udf
from staycourse.llm.isolation import IsolationForest
from staycourse.llm.texts import Texts, Words, between, offsets_of
from staycourse.operators.frames import with_columns, summarise
from staycourse.runtime import collect_bounded

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
TREES, ROWS_PER_TREE = 200, 256
# Fallback when the labeled data has no good documents or no bad ones.
DEFAULT_THRESHOLD = 0.6

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)
# Use only ratios as features, so that length alone doesn't make a document an outlier.
FOREST_INPUTS = (
    share("word_chars", "n_words"),
    share("n_symbols", "n_words"),
    share("n_dup_lines", "n_lines"),
    share("n_repeat_words", "n_words"),
    share("n_capitals", "word_chars"),
    share("n_digits", "word_chars"),
    share("n_punctuation", "word_chars"),
)

_SCORE_BINS = 1000
_MIN_SPLIT_WEIGHT = 0.03


def _repeated_word_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    codes, vocabulary = words.encode()
    starts = words.window_starts(3)
    keys = words.owner[starts]
    for offset in range(3):
        if len(keys) and (int(keys.max()) + 1) * len(vocabulary) >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(vocabulary) + codes[starts + offset]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    covered = np.zeros(len(codes), dtype=bool)
    covered[
        starts[order[np.concatenate([duplicates, duplicates + 1])], None] + np.arange(3)
    ] = True
    return covered


def _statistics(texts: Texts) -> pa.Array:
    data, words = texts.data, texts.words()
    lines = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    ]
    is_upper = between(data, "A", "Z")
    is_digit = between(data, "0", "9")
    word_bytes = np.diff(offsets_of(words.stops - words.starts)[words.offsets])
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes - texts.count(data & 0xC0 == 0x80),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(text_lines) - len(set(text_lines)) for text_lines in lines],
        "n_repeat_words": np.bincount(
            words.owner[_repeated_word_mask(words)], minlength=len(texts)
        ),
        "n_lines": list(map(len, lines)),
        "n_capitals": texts.count(is_upper),
        "n_digits": texts.count(is_digit),
        "n_punctuation": texts.count(
            between(data, "!", "~") & ~(is_upper | is_digit | between(data, "a", "z"))
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in STATISTICS], STATISTICS
    )


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the `STATISTICS` of each full text, and ``base_failed`` (too short or too repetitive).

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored, and a
    line is a duplicate if it equals an earlier one. Only ASCII capitals, digits and punctuation are counted.
    """
    stats_col = apply_text_udf(
        _statistics, f"struct<{', '.join(f'{name}: long' for name in STATISTICS)}>"
    )
    stats_df = docs.select("doc_id", stats_col.alias("counted")).select(
        "doc_id", "counted.*"
    )
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_columns(
        stats_df, base_failed=f"n_words < {MIN_WORDS} OR {is_repetitive}"
    )


def compute_split_weights(labeled_df: DataFrame) -> np.ndarray:
    """Return each feature's split weight: the fraction of the variance of ``good`` it explains, plus a small constant.

    Without weighting, a harmless outlier such as one duplicate line would isolate a document as quickly as junk does.
    """
    r_squared_exprs = (
        share(
            f"pow(covar_pop({feature}, int(good)), 2)",
            f"var_pop({feature}) * var_pop(int(good))",
        )
        for feature in FOREST_INPUTS
    )
    return (
        np.round(labeled_df.selectExpr(*r_squared_exprs).first(), 2) + _MIN_SPLIT_WEIGHT
    )


def fit_forest(
    stats_df: DataFrame, split_weights: np.ndarray, num_trees: int, rows_per_tree: int
) -> IsolationForest:
    """Fit an isolation forest on a uniform, hash-based sample of ``rows_per_tree`` documents per tree."""
    shuffled_df = stats_df.orderBy(F.xxhash64("doc_id", *STATISTICS))
    sample = (
        shuffled_df.limit(num_trees * rows_per_tree)
        .selectExpr(f"array({', '.join(FOREST_INPUTS)})")
        .toArrow()
    )
    features = (
        sample.column(0)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FOREST_INPUTS))
    )
    return IsolationForest.grow(features, split_weights, num_trees, rows_per_tree)


def with_anomaly_score(stats_df: DataFrame, forest: IsolationForest) -> DataFrame:
    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.anomaly(
                features.flatten().to_numpy().reshape(-1, len(FOREST_INPUTS))
            )
        )

    features = F.array(*map(F.expr, FOREST_INPUTS))
    return stats_df.withColumn(
        "anomaly", F.arrow_udf(score, "double").asNondeterministic()(features)
    )


def calibrate_threshold(labeled_df: DataFrame) -> float:
    """Return the ``anomaly`` threshold that minimizes classification errors on ``good``, or the middle one if tied.

    Uses a histogram of the scores, so every labeled row contributes.
    """
    binned_df = with_columns(labeled_df, step=f"int(floor(anomaly * {_SCORE_BINS}))")
    counts = np.zeros((2, _SCORE_BINS + 1), dtype=np.int64)
    for is_good, score_bin, n in collect_bounded(
        summarise(binned_df, ["good", "step"], n="count(*)"), "the score histogram"
    ):
        counts[int(is_good), score_bin] = n
    if not counts.any(axis=1).all():
        return DEFAULT_THRESHOLD
    bad_accepted, good_accepted = map(offsets_of, counts)
    errors = bad_accepted + good_accepted[-1] - good_accepted
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_BINS


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_trees: int = TREES,
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Return each row's `rule_statistics`, ``anomaly`` score and ``kept`` flag (passes the rules and isn't anomalous).

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); null labels are ignored. A null or empty text has
    no words and fails. Duplicate rows and rows with a null id are scored like any other, and a score equal to the
    threshold is rejected. Empty input returns an empty DataFrame.
    """
    stats_df = stored(rule_statistics(docs))
    passing_df = stats_df.filter("NOT base_failed")
    valid_labels = (
        labels.selectExpr("doc_id", "boolean(quality) AS good")
        .filter("good IS NOT NULL")
        .distinct()
    )
    labeled_df = stored(passing_df.join(valid_labels, "doc_id"))
    forest = fit_forest(
        passing_df, compute_split_weights(labeled_df), num_trees, rows_per_tree
    )
    threshold = calibrate_threshold(with_anomaly_score(labeled_df, forest))
    return with_columns(
        with_anomaly_score(stats_df, forest),
        kept=f"NOT base_failed AND anomaly < {literal(threshold)}",
    )
