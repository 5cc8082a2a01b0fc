"""Bootstrap intervals against drawing single rows, and how often they cover the true error."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.operators import intervals
from ratewise.plans import jobs

from .conftest import data_dir, duck


def _scored(spark, real, predict):
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(real, predict))]
    return spark.createDataFrame(rows, "id long, real double, predict double")


def _by_metric(df):
    return {r["metric"]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("cells", [1 << 16, 1 << 12])
def test_cells_vary_like_single_rows(spark, cells):
    """With 4,096 cells, each holds about five rows."""
    rng = np.random.default_rng(3)
    real = rng.integers(1, 6, 20_000)
    predict = 3 + 0.4 * (real - 3) + rng.normal(size=len(real))
    drawn = intervals.drawn_metrics(intervals.cell_sums(_scored(spark, real, predict), "id", cells=cells))
    picks = [rng.integers(len(real), size=len(real)) for _ in range(2_000)]
    plain = {"mae": [np.abs(real[p] - predict[p]).mean() for p in picks],
             "rmse": [np.sqrt(((real[p] - predict[p]) ** 2).mean()) for p in picks],
             "r": [np.corrcoef(real[p], predict[p])[0, 1] for p in picks]}
    for metric, values in plain.items():
        want = np.quantile(values, [0.025, 0.975])
        assert np.abs(np.quantile(drawn[metric], [0.025, 0.975]) - want).max() < 0.1 * (want[1] - want[0])


def test_intervals_cover_the_true_error():
    """Of 200 samples with a true MAE of 0.5, about 95% have it in their interval."""
    rng = np.random.default_rng(5)
    covered = 0
    for _ in range(200):
        error = rng.uniform(0, 1, 400)
        sums = np.column_stack([np.ones(400), error, error**2, *np.zeros((5, 400))])
        low, high = np.quantile(intervals.drawn_metrics(sums, draws=500)["mae"], [0.025, 0.975])
        covered += low <= 0.5 <= high
    assert 180 <= covered <= 199


def test_partitioning_does_not_matter(spark):
    rng = np.random.default_rng(1)
    scored = _scored(spark, rng.integers(1, 6, 500), rng.uniform(1, 5, 500))
    assert _by_metric(intervals.error_intervals(scored.repartition(7), "id")) == _by_metric(intervals.error_intervals(scored.coalesce(1), "id"))


def test_undefined_metrics(spark):
    assert set(_by_metric(intervals.error_intervals(_scored(spark, [], []), "id")).values()) == {(None, None, None)}
    same = _by_metric(intervals.error_intervals(_scored(spark, [4, 4, 4], [13 / 3] * 3), "id"))
    assert same["r"] == (None, None, None)
    assert same["mae"] == pytest.approx((1 / 3,) * 3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_encloses_the_measured_errors(spark, folder):
    """Stored reviews, each rating predicted by its product's mean."""
    real, predict = duck(data_dir(folder)).sql(
        "SELECT overall AS real, avg(overall) OVER (PARTITION BY asin) AS predict FROM reviews "
        "WHERE asin IS NOT NULL AND overall BETWEEN 1 AND 5").fetchnumpy().values()
    want = {"mae": np.abs(real - predict).mean(), "rmse": np.sqrt(((real - predict) ** 2).mean()), "r": np.corrcoef(real, predict)[0, 1]}
    got = _by_metric(jobs.error_intervals(spark, data_dir(folder)))
    assert {m: v[0] for m, v in got.items()} == pytest.approx(want)
    assert all(low < value < high for value, low, high in got.values())
