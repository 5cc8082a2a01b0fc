"""Encoder features of stored images: attach to products, summarise and standardise.

Standardisation statistics have one row per vector position, so their size is
the encoder's output width, not the data size.  The width is checked before
the statistics are taken to the driver and embedded as literal arrays, the
same way a fitted MLlib scaler holds its means and deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.paths import image_columns

MAX_WIDTH = 1 << 16


def features_by_path(image_features: DataFrame) -> DataFrame:
    """One row per path with non-null features; copies of a path are identical."""
    usable = image_features.where(F.col("features").isNotNull())
    return usable.groupBy("path").agg(F.min_by("features", "encoder").alias("features"))


def features_by_stem(image_features: DataFrame) -> DataFrame:
    """The features of the lowest path of each stem; null when that path has none."""
    named = image_features.withColumn("stem", image_columns(F.col("path"))["stem"])
    return named.groupBy("stem").agg(F.min_by("features", "path").alias("features"))


def first_rows(products: DataFrame, key: str = "asin", row_id: str = "product_row_id") -> DataFrame:
    """The lowest row id of each non-null key (an aggregate, so a repeated key costs one partial row per task)."""
    return products.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(row_id).alias(row_id))


def attach_image_features(products: DataFrame, image_features: DataFrame) -> DataFrame:
    """Every product row with ``image``: set only on the first row of an asin that has a stored file."""
    firsts = first_rows(products).join(
        features_by_stem(image_features).withColumnRenamed("stem", "asin"), "asin"
    ).select("product_row_id", F.col("features").alias("image"))
    return products.select("product_row_id", "asin").join(firsts, "product_row_id", "left")


def feature_stats(vectors: DataFrame, column: str = "features") -> DataFrame:
    """(position, n, mean, std) with population standard deviation, over non-null vectors."""
    exploded = vectors.where(F.col(column).isNotNull()).select(F.posexplode(column).alias("position", "_x"))
    return exploded.groupBy("position").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("_x").cast("double")).alias("mean"),
        F.stddev_pop(F.col("_x").cast("double")).alias("std"),
    ).select(F.col("position").cast("int"), F.col("n").cast("long"), "mean", "std")


def standardize(vectors: DataFrame, stats: DataFrame, column: str = "features", out: str = "image") -> DataFrame:
    """(x - mean) / std per position, 0 where std is 0."""
    rows = stats.select("position", "mean", "std").orderBy("position").limit(MAX_WIDTH + 1).collect()
    if len(rows) > MAX_WIDTH:
        raise ValueError(f"feature vectors wider than {MAX_WIDTH}")
    if [r["position"] for r in rows] != list(range(len(rows))):
        raise ValueError("feature statistics must cover positions 0..width-1")
    means = F.lit([float(r["mean"]) for r in rows])
    stds = F.lit([float(r["std"]) for r in rows])
    scaled = F.transform(
        F.col(column),
        lambda x, i: F.when(F.element_at(stds, i + 1) == 0, F.lit(0.0)).otherwise(
            (x.cast("double") - F.element_at(means, i + 1)) / F.element_at(stds, i + 1)
        ),
    )
    return vectors.withColumn(out, scaled)


_BY_PATH_SQL = """
SELECT path, arg_min(features, encoder) AS features FROM image_features
WHERE features IS NOT NULL GROUP BY path
"""

_STATS_SQL = f"""
SELECT CAST(i - 1 AS INTEGER) AS position, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS std
FROM (SELECT unnest(features)::DOUBLE AS x, unnest(range(1, len(features) + 1)) AS i FROM ({_BY_PATH_SQL}))
GROUP BY i
"""

IMAGE_FEATURE_STATS_SQL = _STATS_SQL

STANDARDIZE_IMAGE_FEATURES_SQL = f"""
WITH v AS ({_BY_PATH_SQL}),
     s AS (SELECT list(mean ORDER BY position) AS means, list(std ORDER BY position) AS stds FROM ({_STATS_SQL}))
SELECT path, list_transform(features, lambda x, i: CASE WHEN s.stds[i] = 0 THEN 0.0
                                                       ELSE (x::DOUBLE - s.means[i]) / s.stds[i] END) AS image
FROM v, s
"""

ATTACH_IMAGE_FEATURES_SQL = """
WITH f AS (
  SELECT left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$'))
              - length(regexp_extract(regexp_extract(path, '[^/]*$'), '^.+(\\.[^.]*)$', 1))) AS stem,
         path, features FROM image_features),
     best AS (SELECT stem, arg_min(features, path) AS features, bool_or(true) AS present FROM f GROUP BY stem),
     firsts AS (SELECT asin, min(product_row_id) AS product_row_id FROM products WHERE asin IS NOT NULL GROUP BY asin)
SELECT p.product_row_id, p.asin, b.features AS image
FROM products p
LEFT JOIN firsts fr ON fr.product_row_id = p.product_row_id
LEFT JOIN best b ON b.stem = fr.asin
"""
