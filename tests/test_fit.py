"""The closed-form trend fit against worked cases and against Spark ML's solver."""

import pytest
from pyspark.sql import functions as F

from regioncast.operators.forecast import fit_long_series

# (x values, y values, slope, intercept) worked out for penalty 0.3, mixing 0.8.
CASES = [
    (list(range(2, 10)), [100 + 10 * x for x in range(2, 10)], 9.869411, 100.718238),
    (list(range(2, 10)), [5] * 8, 0.0, 5.0),
    (list(range(2, 10)), [3, 3, 3, 3, 3, 3, 4, 3], 0.0, 3.125),
    (list(range(2, 10)), [0, 0, 0, 0, 1, 1, 1, 1], 0.076546, 0.078997),
    (list(range(2, 10)), [14, 12, 11, 8, 7, 5, 2, 1], -1.775734, 17.266535),
    (list(range(2, 10)) + [9], [14, 12, 11, 8, 7, 5, 2, 1, 1], -1.772897, 17.218173),
    ([8, 9], [10, 20], 9.407115, -64.960474),
    ([9], [7], 0.0, 7.0),
    ([9, 9], [4, 8], 0.0, 6.0),
]


def _series(spark, cases):
    rows = [(i, float(x), float(y)) for i, (xs, ys, _, _) in enumerate(cases) for x, y in zip(xs, ys)]
    return spark.createDataFrame(rows, "series long, x double, y double")


def test_worked_cases(spark):
    df = _series(spark, CASES).select("series", F.col("x").cast("int").alias("time_passed"), "y")
    fits = {r.series: r for r in fit_long_series(df, ["series"]).collect()}
    for i, (_, _, slope, intercept) in enumerate(CASES):
        assert fits[i].slope == pytest.approx(slope, abs=1e-6)
        assert fits[i].intercept == pytest.approx(intercept, abs=1e-6)
        if slope == 0:
            assert str(fits[i].slope) == "0.0"


def test_matches_spark_ml_linear_regression(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    cases = CASES[:7] + [
        (list(range(850, 858)), [1000 + 3 * x + (x % 3) * 50 for x in range(850, 858)], None, None),
        (list(range(0, 8)), [-5, 40, -7, 33, 2, 80, 1, 12], None, None),
    ]
    df = _series(spark, cases)
    fits = {
        r.series: r
        for r in fit_long_series(df.select("series", F.col("x").cast("int").alias("time_passed"), "y"), ["series"]).collect()
    }
    assembled = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    for i in range(len(cases)):
        model = LinearRegression(maxIter=100, regParam=0.3, elasticNetParam=0.8, tol=1e-12).fit(
            assembled.where(F.col("series") == i).select("features", F.col("y").alias("label"))
        )
        slope = float(model.coefficients[0])
        assert fits[i].slope == pytest.approx(slope, rel=1e-5, abs=1e-7)
        assert fits[i].intercept == pytest.approx(model.intercept, rel=1e-5, abs=1e-5)
