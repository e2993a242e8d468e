import math
import statistics

import numpy as np
import pytest

from halfstar.errors import DataCheckError
from halfstar.functions.student import t_quantile
from halfstar.operators.bootstrap import bootstrap_means
from halfstar.operators.correlation import corr_test
from halfstar.operators.histogram import histograms
from halfstar.operators.smoothing import smooth, smooth_with_confidence_band
from tests.quality import assert_confidence_band, student_t_probability
from tests.support import rows


def test_pearson_correlation_including_degenerate_cases(table):
    samples = {
        "even": [2, 1, 4, 3, 6, 5, None],
        "odd": [2, 1, 4, 3, 6],
        "three": [1, 3, 2],
        "two": [1, 2],
        "constant": [3.7] * 5,
        "line": [0.9, 0.7, 0.5, 0.3],
    }
    points = [
        (name, x, y)
        for name, values in samples.items()
        for x, y in enumerate(values, start=1)
    ]
    corr_df = corr_test(
        table("name string, x int, y double", points), "x", "y", by=["name"]
    )
    results = {row[0]: row[1:] for row in rows(corr_df)}
    assert results["even"] == pytest.approx(
        (6, 0.828571, 4, 2.959800, 0.041563, 0.051929, 0.980685), abs=1e-6
    )
    t = results["odd"][3] / math.sqrt(3)
    assert results["odd"][4] == pytest.approx(
        1 - 2 / math.pi * (t / (1 + t * t) + math.atan(t))
    )
    assert results["three"] == pytest.approx(
        (3, 0.5, 1, 1 / math.sqrt(3), 2 / 3, None, None)
    )
    assert results["two"] == (2, *[None] * 6) and results["constant"] == (
        5,
        *[None] * 6,
    )
    assert results["line"] == (4, -1, 2, None, 0, -1, -1)


def test_histogram_bins_are_centred_right_closed_and_kept_when_empty(table):
    samples = {"a": [1, 2, 3, 4, 5, 9, None], "flat": [7, 7], "gap": [0, 10]}
    df = table(
        "name string, x int", [(name, x) for name, xs in samples.items() for x in xs]
    )
    assert rows(histograms(df, "name", "x", bins=3)) == [
        ("a", 0, -2, 2, 2, pytest.approx(math.log10(2))),
        ("a", 1, 2, 6, 3, pytest.approx(math.log10(3))),
        ("a", 2, 6, 10, 1, 0),
        ("flat", 0, 7, 7, 2, pytest.approx(math.log10(2))),
        ("gap", 0, -2.5, 2.5, 1, 0),
        ("gap", 1, 2.5, 7.5, 0, None),
        ("gap", 2, 7.5, 12.5, 1, 0),
    ]


def test_smooth_recovers_quadratic(table):
    quadratic = np.polynomial.Polynomial([1, 0.5, -0.02])
    points_df = table(
        "x int, y double", [(x, float(quadratic(x))) for x in range(20)] + [(25, -50.0)]
    )
    grid_index, grid_x, trend = np.array(
        rows(smooth(points_df, "x", "y", y_range=(0, 5)))
    ).T
    assert grid_index.tolist() == list(range(80))
    np.testing.assert_allclose(
        [grid_x, trend], [np.linspace(0, 19, 80), quadratic(grid_x)], atol=1e-10
    )


def test_smooth_stays_accurate_with_x_outlier(table):
    x = np.array([*range(20), 1900.0])
    y = 3 + np.sin(x)
    for _, grid_x, trend in rows(
        smooth(table("x double, y double", list(zip(x, y, strict=True))), "x", "y")
    ):
        distance = np.abs(x - grid_x)
        in_window = distance < np.sort(distance)[14]
        weight = (1 - (distance[in_window] / np.sort(distance)[14]) ** 3) ** 3
        assert trend == pytest.approx(
            np.polynomial.Polynomial.fit(
                x[in_window], y[in_window], 2, w=weight**0.5
            )(grid_x),
            rel=1e-7,
        )


def test_smooth_returns_null_trend_for_too_few_points(table):
    points_df = table("x int, y double", [(1, 2), (2, 3), (4, 3), (7, 1)])
    assert {trend for *_, trend in rows(smooth(points_df, "x", "y"))} == {None}


def test_t_quantile_matches_closed_forms_and_numerical_integration():
    assert t_quantile(0.975, 1) == pytest.approx(math.tan(0.475 * math.pi), abs=1e-11)
    assert t_quantile(0.1, 2) == pytest.approx(-0.8 / math.sqrt(0.18), abs=1e-12)
    for probability, dof in [
        (0.975, 1.01),
        (0.9995, 1.5),
        (0.975, 7.3),
        (0.6, 48.25),
        (0.975, 3000),
    ]:
        assert student_t_probability(
            t_quantile(probability, dof), dof
        ) == pytest.approx(probability - 0.5, abs=1e-11)


@pytest.mark.parametrize(
    ("ages", "level"), [(range(7), 0.95), ([*range(30), *range(50, 90, 3), 140], 0.8)]
)
def test_confidence_band_matches_dense_matrix_reference(table, ages, level):
    x = np.array(ages, float)
    y = 3 + np.sin(x / 9) + np.random.default_rng(0).normal(0, 0.2, len(x))
    points_df = table(
        "x double, y double", [*zip(x, y, strict=True), (3.5, None)]
    ).repartition(3)
    assert_confidence_band(
        smooth_with_confidence_band(points_df, "x", "y", level=level).toPandas(),
        x,
        y,
        level,
    )


def test_confidence_band_is_null_for_six_points_and_rejects_unbinned_input(
    spark, table
):
    points_df = table("x int, y double", [(x * x, x % 3) for x in range(6)])
    band = rows(smooth_with_confidence_band(points_df, "x", "y"))
    assert [row[:3] for row in band] == rows(smooth(points_df, "x", "y")) and {
        row[3:] for row in band
    } == {(None,) * 4}
    with pytest.raises(DataCheckError, match="means of bins"):
        smooth_with_confidence_band(spark.range(5000), "id", "id")


def test_bootstrap_resamples_duplicates_independently_and_ignores_partitioning(table):
    values = [0.0] * 600 + [float(1 + i % 20) for i in range(400)]
    df = table("x double", [(x,) for x in values])
    means, repartitioned_means = (
        rows(bootstrap_means(input_df, "x", ["x"], 400, seed=1))
        for input_df in (df, df.repartition(5))
    )
    assert means == repartitioned_means
    standard_error = statistics.stdev(values) / math.sqrt(len(values))
    assert statistics.stdev(mean for _, mean in means) == pytest.approx(
        standard_error, rel=0.12
    )
