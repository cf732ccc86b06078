import math
import random
from collections import Counter
from fractions import Fraction

from mirrorlog.operators.statistics import (
    profile_columns,
    exact_quantiles,
    frequent_values,
)
from mirrorlog.session import create_small_df
from tests.comparing import assert_rows


def test_quantiles_are_exact_across_buckets_and_signs(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randrange(-500, 500) for _ in range(300)],
        "hot": [3] * 94 + [9] * 6,
        "single": [-1],
    }
    counts = [
        (name, value, count)
        for name, values in groups.items()
        for value, count in Counter(values).items()
    ]
    histogram_df = create_small_df(
        spark, counts, "name string, value bigint, count bigint"
    )
    percentiles = {f"p{pct}": pct for pct in (1, 50, 94, 95, 100)}
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(Fraction(pct, 100) * len(values)) - 1]
                for pct in percentiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_rows(
        exact_quantiles(histogram_df, ["name"], "value", percentiles, bucket_bits=4),
        expected,
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 75 = 1 THEN -1 WHEN id % 300 = 2 THEN -2 ELSE id END AS v"
    )
    ((_, value, estimate),) = frequent_values(df, ["v"], 0.0075).collect()
    assert value == "-1" and abs(estimate - 4000) <= 300
    ((_, row_count, null_count, distinct_count),) = profile_columns(df).collect()
    assert (row_count, null_count) == (300_000, 100_000) and abs(
        distinct_count - 195_002
    ) <= 0.03 * 195_002
