"""Monte Carlo simulation of the recall gap under the null hypothesis of equal recall."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from staycourse.fairness.groups import pooled_recall
from staycourse.functions.sql import literal, over
from staycourse.operators.frames import with_columns, summarise
from staycourse.policy import MAX_RECALL_GAP
from staycourse.runtime import snapshot

_GROUP_KEYS = ["decision_rule", "attribute"]


def power_check(rates: DataFrame, trials: int = 5_000, seed: int = 1) -> DataFrame:
    """Simulate equal recall at the observed group sizes, for attributes with more than two gated groups.

    Each group uses its own random stream seeded by its name, so results do not depend on partitioning.
    """
    groups = snapshot(
        with_columns(
            rates,
            gated_groups=f"int(count_if(gated) {over(_GROUP_KEYS)})",
            pooled_recall=pooled_recall(_GROUP_KEYS),
            stream="shiftrightunsigned(xxhash64(decision_rule, attribute, group_name), 1)",
        )
    )

    def sample_recalls(batches):
        for batch in batches:
            for group in batch.itertuples():
                rng = np.random.default_rng([seed, group.stream])
                recalls = (
                    rng.binomial(group.positives, group.pooled_recall, trials)
                    / group.positives
                )
                yield pd.DataFrame(
                    [(group.decision_rule, group.attribute, recalls)],
                    columns=[*_GROUP_KEYS, "recalls"],
                )

    samples = (
        groups.where("gated AND gated_groups > 2")
        .mapInPandas(
            sample_recalls,
            "decision_rule string, attribute string, recalls array<double>",
        )
        .selectExpr(*_GROUP_KEYS, "posexplode(recalls) AS (trial, recall)")
    )
    gap_stats = summarise(
        summarise(samples, [*_GROUP_KEYS, "trial"], gap="max(recall) - min(recall)"),
        _GROUP_KEYS,
        null_median_gap="median(gap)",
        null_p95_gap="percentile(gap, 0.95)",
        pass_probability=f"avg(int(gap <= {literal(MAX_RECALL_GAP)}))",
    )
    return (
        groups.select(*_GROUP_KEYS, "gated_groups", "pooled_recall")
        .distinct()
        .join(gap_stats, _GROUP_KEYS, "left")
    )
