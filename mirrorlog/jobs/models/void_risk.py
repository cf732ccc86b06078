"""Predict whether a newly opened bill will be voided."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, struct

from mirrorlog.functions.envelope import INSERT, LOG_ORDER, LSN, has_operation
from mirrorlog.jobs.chain import BILLS, SECOND_CUTOFF, ChainDataset
from mirrorlog.operators.scratch import ScratchStore

_OPENING_COLUMNS = ["channel", "guests", "tran_date", "total_amount"]

# Categorical features and their cardinalities. Hashing the channel avoids a scan to collect its distinct values.
_CATEGORY_CARDINALITIES = {
    "pmod(hash(channel), 32)": 32,
    "hour(tran_date)": 24,
    "if(guests > 6, 6, guests)": 7,
}


def build_bill_examples(changes: DataFrame) -> DataFrame:
    """Build one example per bill opened in the feed, with its first row image and a `was_voided` label."""
    return (
        changes.groupBy("pr_key")
        .agg(
            F.min(struct(*LOG_ORDER, "status", *_OPENING_COLUMNS)).alias("first"),
            F.expr("bool_or(status <=> 'void') AS was_voided"),
        )
        .select("pr_key", "was_voided", "first.*")
        .filter(has_operation(INSERT) & (col("status") == "open"))
    )


def _build_feature_expressions() -> list[str]:
    """Return a SQL expression for each feature. Null categories are one-hot encoded as all zeros."""
    indicators = [
        f"double({expr} <=> {level})"
        for expr, cardinality in _CATEGORY_CARDINALITIES.items()
        for level in range(cardinality)
    ]
    return [
        *indicators,
        "double(total_amount IS NULL)",
        "coalesce(log1p(abs(double(total_amount))), 0)",
    ]


def predict_void_probabilities(examples: DataFrame, train_end_lsn: str) -> DataFrame:
    """Fit a logistic regression on bills opened at or before `train_end_lsn` and score the later ones."""
    is_training = col(LSN) <= train_end_lsn
    examples = ScratchStore(examples.sparkSession).save(examples)
    log_odds = lit(0.0)
    if not examples.filter(is_training).isEmpty():
        training = examples.filter(is_training).select(
            array_to_vector(
                F.expr(f"array({', '.join(_build_feature_expressions())})")
            ).alias("features"),
            col("was_voided").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.005, tol=1e-4).fit(training)
        # Score with a SQL expression to stay within whole-stage codegen and avoid building vectors.
        weighted_features = zip(
            model.coefficients.toArray().tolist(),
            _build_feature_expressions(),
            strict=True,
        )
        terms = [
            f"{weight!r}D * {feature}"
            for weight, feature in weighted_features
            if weight
        ]
        log_odds = F.expr(" + ".join(terms) or "0") + model.intercept
    probability = 1 / (1 + exp(-log_odds))
    return examples.filter(~is_training).select(
        "pr_key", "was_voided", probability.alias("void_probability")
    )


def void_risk_model(
    spark: SparkSession, data_dir: str, train_end_lsn: str = SECOND_CUTOFF
) -> DataFrame:
    """Predict the void probability of each bill opened after `train_end_lsn`, using features known at opening."""
    return predict_void_probabilities(
        build_bill_examples(ChainDataset(spark, data_dir).changes(BILLS)), train_end_lsn
    )
