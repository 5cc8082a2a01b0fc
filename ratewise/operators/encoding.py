"""Dense 0-based codes for item and user ids, in code-point order of the ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.ranking import add_positions


def encode_values(df: DataFrame, column: str, value: str = "value", code: str = "code") -> DataFrame:
    """(value, code) for each distinct non-null value; codes run 0..count-1 without gaps."""
    distinct = df.select(F.col(column).alias(value)).where(F.col(value).isNotNull()).distinct()
    ranked = add_positions(distinct, [F.col(value).asc()], name="_pos")
    return ranked.select(value, (F.col("_pos") - 1).cast("int").alias(code))


def encode_ids(df: DataFrame, item: str = "asin", user: str = "reviewerID") -> DataFrame:
    """(kind, value, code) for kinds 'item' and 'user'."""
    items = encode_values(df, item).select(F.lit("item").alias("kind"), "value", "code")
    users = encode_values(df, user).select(F.lit("user").alias("kind"), "value", "code")
    return items.unionByName(users)


ENCODE_IDS_SQL = """
SELECT 'item' AS kind, asin AS value, CAST(row_number() OVER (ORDER BY asin) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT asin FROM reviews WHERE asin IS NOT NULL)
UNION ALL
SELECT 'user', reviewerID, CAST(row_number() OVER (ORDER BY reviewerID) - 1 AS INTEGER)
FROM (SELECT DISTINCT reviewerID FROM reviews WHERE reviewerID IS NOT NULL)
"""
