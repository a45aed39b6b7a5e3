"""Expert review workflow: sample products, find label discrepancies and apply corrections."""

from pyspark.sql import DataFrame, SparkSession

from inciscope.jobs.rate import apply_reviews, rate
from inciscope.operators import reviews
from inciscope.plans.ratings import (
    BAND_SQL,
    RATED_PRODUCTS_SQL,
    RATING_INPUTS,
    rated_products,
)
from inciscope.schema import EMISSIONS, REVIEWS
from inciscope.sources.snapshot import Snapshot

_VERDICTS_SQL = """
SELECT DISTINCT review_id, ingredient_id, reviewed_at, lower(trim(expert_label, ' ')) AS verdict
FROM expert_reviews
WHERE verdict IN ('low', 'medium', 'high')
"""

REVIEW_SAMPLE_SQL = f"""
SELECT product_id,
       row_number() OVER (ORDER BY md5('42:' || source || ':' || code), product_id)::INT
           AS sample_no,
       code, product_name, avg_score
FROM ({RATED_PRODUCTS_SQL})
WHERE band = 'high'
QUALIFY sample_no <= 100
"""


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of high-impact products for expert review."""
    return reviews.review_sample(rated_products(Snapshot(spark, data_dir)), size, seed)


REVIEW_DISCREPANCIES_SQL = f"""
WITH tallies AS (
    SELECT ingredient_id, verdict AS expert_label, count(*) AS votes,
           sum(count(*)) OVER (PARTITION BY ingredient_id)::BIGINT AS review_count
    FROM ({_VERDICTS_SQL}) GROUP BY ingredient_id, verdict
)
SELECT ingredient_id, estimated_impact AS model_label, confidence_score, expert_label,
       review_count, votes
FROM tallies JOIN ingredient_emissions USING (ingredient_id)
WHERE votes > review_count / 2 AND estimated_impact IN ('low', 'medium', 'high')
  AND estimated_impact <> expert_label
"""


def review_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingredients whose stored label differs from the majority expert label."""
    snapshot = Snapshot(spark, data_dir)
    return reviews.review_discrepancies(
        snapshot.read(REVIEWS), snapshot.read(EMISSIONS)
    )


RERATE_AFTER_REVIEWS_SQL = f"""
WITH latest AS (
    SELECT ingredient_id, first(verdict ORDER BY reviewed_at DESC, review_id DESC) AS verdict
    FROM ({_VERDICTS_SQL}) GROUP BY ingredient_id
), reviewed AS (
    SELECT ingredient_id,
           verdict IS NOT NULL AND verdict IS DISTINCT FROM estimated_impact AS changed,
           list_position(['low', 'medium', 'high'], coalesce(verdict, estimated_impact)) AS value
    FROM ingredient_emissions FULL JOIN latest USING (ingredient_id)
), weighed AS (
    SELECT product_id, changed, value, coalesce(percentage_estimated, 1) AS weight
    FROM product_ingredients JOIN reviewed USING (ingredient_id) WHERE value IS NOT NULL
)
SELECT product_id, count(*) FILTER (changed) AS changed_links, avg_score AS old_score,
       band AS old_impact, sum(weight * value) / sum(weight) AS new_score,
       {BAND_SQL.format(score="new_score")} AS new_impact
FROM weighed JOIN ({RATED_PRODUCTS_SQL}) USING (product_id)
WHERE has_ingredients
GROUP BY product_id, avg_score, band HAVING changed_links > 0 AND sum(weight) > 0
"""


def rerate_after_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert expert labels into the classifications and return the rerated products."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.branch(*RATING_INPUTS)
    rate(warehouse)
    return apply_reviews(warehouse, snapshot.read(REVIEWS))
