"""Compute transaction anomaly scores to detect accidental bulk edits.

Each feature contributes its surprisal: the negative log of the fraction of training transactions with a value
at least as large (Li et al., "ECOD", 2022). The model is one histogram per feature, so its size is independent
of the data volume, and the feature with the highest surprisal explains a score.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    exp,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    struct,
)

from mirrorlog.functions.envelope import LSN
from mirrorlog.jobs.chain import SECOND_CUTOFF
from mirrorlog.jobs.monitoring.activity import transaction_summary
from mirrorlog.operators.scratch import ScratchStore

FEATURES = (
    "bill_changes",
    "line_changes",
    "menu_changes",
    "delete_count",
    "workstation_count",
    "duration_seconds",
)

# Bins grow by a factor of sqrt(2), so fewer than 130 bins cover even the largest count.
_BINS_PER_DOUBLING = 2


def _bin(feature: str) -> Column:
    return expr(f"int(log2(1 + greatest({feature}, 0)) * {_BINS_PER_DOUBLING})")


def fit_surprisal_model(
    transactions: DataFrame, features: Sequence[str]
) -> dict[str, list[float]]:
    """Compute each feature's surprisal per bin, up to one bin past the highest observed."""
    histogram = (
        transactions.select(posexplode(array(*map(_bin, features))))
        .groupBy("pos", "col")
        .count()
    )
    counts: list[dict[int, int]] = [{} for _ in features]
    for feature_index, bin_index, count in histogram.collect():
        counts[feature_index][bin_index] = count

    def compute_surprisals(bin_counts: dict[int, int]) -> list[float]:
        reversed_counts = [
            bin_counts.get(bin_index, 0)
            for bin_index in range(max(bin_counts, default=0) + 1, -1, -1)
        ]
        tail_counts = list(accumulate(reversed_counts))[::-1]
        return [math.log((tail_counts[0] + 1) / (count + 1)) for count in tail_counts]

    return dict(zip(features, map(compute_surprisals, counts), strict=True))


def add_anomaly_scores(
    transactions: DataFrame, model: dict[str, list[float]]
) -> DataFrame:
    """Add the anomaly score as `odd_score` and its top contributing feature as `main_reason`."""

    def get_surprisal(feature: str) -> Column:
        last_bin = len(model[feature]) - 1
        bin_surprisals = expr(
            f"array({', '.join(f'{value!r}D' for value in model[feature])})"
        )
        # Beyond the fitted range, each additional bin halves the probability.
        extra_bins = greatest(_bin(feature) - last_bin, lit(0))
        return get(
            bin_surprisals, least(_bin(feature), lit(last_bin))
        ) + extra_bins * math.log(2)

    surprisals = {feature: get_surprisal(feature) for feature in model}
    reasons = array(
        *(
            struct(col.alias("surprise"), lit(name).alias("name"))
            for name, col in surprisals.items()
        )
    )
    # Log-mean-exp lets one extreme feature outweigh several mildly unusual ones, which tend to be correlated.
    score = log(sum(exp(col) for col in surprisals.values()) / len(surprisals))
    return transactions.withColumns(
        {"odd_score": score, "main_reason": array_max(reasons)["name"]}
    )


def score_new_transactions(
    transactions: DataFrame,
    train_end_lsn: str,
    review_fraction: float,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score transactions after `train_end_lsn` and flag those above the `1 - review_fraction` training quantile."""
    transactions = ScratchStore(transactions.sparkSession).save(transactions)
    is_training = F.col(LSN) <= train_end_lsn
    scored = add_anomaly_scores(
        transactions, fit_surprisal_model(transactions.filter(is_training), features)
    )
    quantiles = scored.filter(is_training).approxQuantile(
        "odd_score", [1 - review_fraction], review_fraction / 20
    )
    return scored.filter(~is_training).withColumn(
        "needs_review", F.col("odd_score") > max(quantiles, default=math.inf)
    )


def odd_transaction_scores(
    spark: SparkSession,
    data_dir: str,
    train_end_lsn: str = SECOND_CUTOFF,
    review_fraction: float = 0.002,
) -> DataFrame:
    """Score each POS transaction after `train_end_lsn` and flag anomalies for manual review."""
    return score_new_transactions(
        transaction_summary(spark, data_dir), train_end_lsn, review_fraction
    )
