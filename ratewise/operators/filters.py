"""Row filters: empty-text rows and minimum-support filters on items and users.

Support counts are grouped aggregates (partially aggregated before the
shuffle, so a product holding a large share of the reviews costs one partial
count per task), joined back by a join that keeps the rows of such products
spread over all tasks.  A window count would send every row of a hot key to one
task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.skew import join_per_key
from ratewise.session import checkpoint_root

log = logging.getLogger(__name__)

ITEM_MINIMUM = 5
USER_MINIMUM = 2


def drop_all_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop a row only when every listed column is null; '' and [] count as present."""
    return df.na.drop(how="all", subset=cols)


def drop_any_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop a row when any listed column is null."""
    return df.na.drop(how="any", subset=cols)


def min_rows(df: DataFrame, key: str, k: int, row_id: str = "review_id") -> DataFrame:
    """Keep rows whose non-null ``key`` has at least ``k`` rows; null keys are dropped."""
    keyed = df.where(F.col(key).isNotNull())
    qualified = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k)
    return join_per_key(keyed, qualified, key, "_n", row_id).select(*df.columns)


def filter_min_support(df: DataFrame, item_min: int = ITEM_MINIMUM, user_min: int = USER_MINIMUM,
                       item: str = "asin", user: str = "reviewerID") -> DataFrame:
    """Items first, then users, one pass each: an item may end below its minimum."""
    return min_rows(min_rows(df, item, item_min), user, user_min)


def iterated_support_filter(df: DataFrame, item_min: int = ITEM_MINIMUM, user_min: int = USER_MINIMUM,
                            item: str = "asin", user: str = "reviewerID") -> tuple[DataFrame, int]:
    """Repeat both filters until no row is removed; returns the rows and the number of rounds.

    Every round but the last removes rows, so the loop ends.
    Each round is checkpointed to the shared checkpoint folder so the lineage
    stays one round deep and a lost executor recomputes one round only.
    """
    checkpoint_root(df.sparkSession)
    current = df.where(F.col(item).isNotNull() & F.col(user).isNotNull()).checkpoint()
    size = current.count()
    rounds = 0
    while True:
        rounds += 1
        nxt = filter_min_support(current, item_min, user_min, item, user).checkpoint()
        new_size = nxt.count()
        log.info("support filter round %d: %d -> %d rows", rounds, size, new_size)
        current = nxt
        if new_size == size:
            break
        size = new_size
    return current, rounds


DROP_EMPTY_PRODUCTS_SQL = """
SELECT product_row_id, asin FROM products
WHERE title IS NOT NULL OR brand IS NOT NULL OR description IS NOT NULL
"""

DROP_EMPTY_REVIEWS_SQL = """
SELECT review_id, asin, reviewerID FROM reviews
WHERE reviewText IS NOT NULL OR summary IS NOT NULL
"""

FILTER_MIN_ITEM_REVIEWS_SQL = """
SELECT review_id, asin FROM reviews
WHERE asin IN (SELECT asin FROM reviews WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 5)
"""

FILTER_MIN_SUPPORT_SQL = """
WITH items AS (
  SELECT review_id, asin, reviewerID FROM reviews
  WHERE asin IN (SELECT asin FROM reviews WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 5))
SELECT review_id, asin, reviewerID FROM items
WHERE reviewerID IN (SELECT reviewerID FROM items WHERE reviewerID IS NOT NULL
                     GROUP BY reviewerID HAVING count(*) >= 2)
"""
