"""How sure measured errors are: bootstrap intervals from one pass over the scored rows.

A bootstrap draws all rows anew thousands of times.  Here every row falls, by the
hash of its id, into one of 65,536 cells, and the cells are drawn instead.  Each is
a random sample of the rows, so sums over drawn cells vary as sums over drawn rows
do, with a relative error of the width of about 1 in 200.  With far fewer rows than
cells nearly every row has a cell of its own, which is the plain bootstrap.

Spark adds up each cell.  The cells, of which there are never more, are then drawn
on the driver; that work is the same for a thousand rows and for a trillion.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators import metrics

CELLS = 1 << 16
DRAWS = 2_000
SHARE = 0.95
DIGITS = 10          # sums in another order differ beyond these
LEAST_VARIANCE = 1e-12  # what rounding leaves of the variance of equal values
SCHEMA = "metric string, value double, low double, high double"


def cell_sums(scored: DataFrame, row_id: str, real: str = "real", predict: str = "predict", cells: int = CELLS) -> np.ndarray:
    """Per cell: rows, absolute and squared errors, and the sums and products that a correlation needs."""
    centre = scored.agg(F.avg(real)).first()[0] or 0.0  # near the mean, squares keep their digits
    x, y = F.col(real) - centre, F.col(predict) - centre
    error = F.col(real) - F.col(predict)
    sums = [F.sum(c) for c in (F.lit(1.0), F.abs(error), error * error, x, y, x * x, y * y, x * y)]
    rows = scored.groupBy(F.pmod(F.xxhash64(row_id), F.lit(cells)).alias("cell")).agg(*sums).orderBy("cell").collect()
    return np.array([r[1:] for r in rows], dtype=np.float64).reshape(-1, len(sums))


def drawn_metrics(sums: np.ndarray, draws: int = DRAWS, seed: int = 0) -> dict[str, np.ndarray]:
    """MAE, RMSE and correlation of every draw; a correlation that isn't defined is NaN."""
    rng = np.random.default_rng(seed)
    totals = np.stack([np.bincount(rng.integers(len(sums), size=len(sums)), minlength=len(sums)) @ sums for _ in range(draws)])
    absolute, squared, x, y, xx, yy, xy = (totals[:, 1:] / totals[:, :1]).T
    spread_x, spread_y = xx - x * x, yy - y * y
    defined = (spread_x > LEAST_VARIANCE) & (spread_y > LEAST_VARIANCE)
    r = np.full(draws, np.nan)
    r[defined] = ((xy - x * y)[defined] / np.sqrt((spread_x * spread_y)[defined])).clip(-1, 1)
    return {"mae": absolute, "rmse": np.sqrt(squared), "r": r}


def error_intervals(scored: DataFrame, row_id: str, share: float = SHARE, draws: int = DRAWS, seed: int = 0) -> DataFrame:
    """(metric, value, low, high) for the MAE, RMSE and Pearson correlation of scored rows (``real``, ``predict``).

    ``low`` and ``high`` enclose the middle ``share`` of the metric over draws of as many rows, with
    replacement.  All three are null where the metric isn't defined: without rows, or for the
    correlation of a constant column.
    """
    errors, fit = metrics.regression_errors(scored).first(), metrics.pearson_correlation(scored).first()
    values = {"mae": errors["mae"], "rmse": errors["rmse"], "r": fit["r"]}
    sums = cell_sums(scored, row_id)
    drawn = drawn_metrics(sums, draws, seed) if len(sums) else {}
    rows = []
    for metric, value in values.items():
        known = drawn[metric][~np.isnan(drawn[metric])] if drawn else np.empty(0)
        if value is None or not len(known):
            rows.append((metric, None, None, None))
            continue
        low, high = np.quantile(known, [(1 - share) / 2, (1 + share) / 2])
        rows.append((metric, *(round(float(v), DIGITS) for v in (value, low, high))))
    return scored.sparkSession.createDataFrame(rows, SCHEMA)
