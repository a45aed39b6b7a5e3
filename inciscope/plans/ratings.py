"""Product ratings and their sensitivity to rating policy, confidence threshold and missing data."""

from pyspark.sql import DataFrame, SparkSession

from inciscope.jobs.rate import rate
from inciscope.operators import propagation, ratings
from inciscope.operators.ratings import RatingPolicy
from inciscope.schema import EMISSIONS, LINKS, PRODUCTS, RATINGS
from inciscope.sources.snapshot import Snapshot

RATING_INPUTS = (PRODUCTS, LINKS, EMISSIONS)

# SQL template that maps the column named by `score` to an impact band.
BAND_SQL = """
CASE WHEN round({score}, 9) < 1.5 THEN 'low' WHEN round({score}, 9) < 2.5 THEN 'medium'
     WHEN {score} IS NOT NULL THEN 'high' END"""
_AVG_SCORE_BAND_SQL = BAND_SQL.format(score="avg_score")

_SCORED_LINKS_SQL = """
SELECT product_id, ingredient_id, percentage_estimated,
       coalesce(percentage_estimated, 1) AS weight, coalesce(confidence_score, 0) AS confidence,
       list_position(['low', 'medium', 'high'], estimated_impact) AS value
FROM product_ingredients LEFT JOIN ingredient_emissions USING (ingredient_id)
"""
_HAS_INGREDIENTS_SQL = "product_id IN (SELECT id FROM products WHERE has_ingredients)"

PRODUCT_IMPACT_SQL = f"""
SELECT product_id, sum(weight * value) / sum(weight) AS avg_score, {_AVG_SCORE_BAND_SQL} AS estimated_impact,
       'weighted_ingredient_aggregation' AS method
FROM ({_SCORED_LINKS_SQL})
WHERE value IS NOT NULL AND {_HAS_INGREDIENTS_SQL}
GROUP BY product_id HAVING sum(weight) > 0
"""


def product_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each product by its weighted mean ingredient impact and return the stored ratings."""
    warehouse = Snapshot(spark, data_dir).branch(*RATING_INPUTS)
    rate(warehouse)
    return warehouse.read(RATINGS).select(
        "product_id", "avg_score", "estimated_impact", "method"
    )


RATED_PRODUCTS_SQL = f"""
SELECT products.*, id AS product_id, avg_score, coalesce(estimated_impact, 'unknown') AS band
FROM products LEFT JOIN ({PRODUCT_IMPACT_SQL}) ON id = product_id
"""


def rated_products(snapshot: Snapshot) -> DataFrame:
    """Return every product in the snapshot with its rating, computed on the fly."""
    scores = ratings.rate_formulas(snapshot.read(LINKS), snapshot.read(EMISSIONS))
    return ratings.with_ratings(snapshot.read(PRODUCTS), scores)


PRODUCT_IMPACT_EQUAL_SHARE_SQL = f"""
SELECT product_id, sum(share * value) / sum(share) AS avg_score, {_AVG_SCORE_BAND_SQL} AS estimated_impact
FROM (SELECT *, coalesce(percentage_estimated, 1 / count(*) OVER (PARTITION BY product_id)) AS share
      FROM ({_SCORED_LINKS_SQL}) WHERE value IS NOT NULL)
GROUP BY product_id HAVING sum(share) > 0
"""


def product_impact_equal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate products with the offline policy: a missing percentage defaults to an equal share."""
    snapshot = Snapshot(spark, data_dir)
    scores = ratings.rate_formulas(
        snapshot.read(LINKS), snapshot.read(EMISSIONS), RatingPolicy.EQUAL_SHARE
    )
    return scores.drop("classified_links")


PRODUCT_IMPACT_NEUTRAL_SQL = f"""
SELECT product_id,
       CASE WHEN count(value) > 0 AND sum(share) > 0
            THEN sum(share * coalesce(value, 1.5)) / sum(share) END AS avg_score,
       coalesce({_AVG_SCORE_BAND_SQL}, 'unclassified') AS estimated_impact
FROM (SELECT *, coalesce(percentage_estimated, 1 / count(*) OVER (PARTITION BY product_id)) AS share
      FROM ({_SCORED_LINKS_SQL}) WHERE {_HAS_INGREDIENTS_SQL})
GROUP BY product_id
"""


def product_impact_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate products with the neutral policy: an unclassified ingredient scores 1.5."""
    return ratings.rate_products(
        *_read_rating_inputs(spark, data_dir), RatingPolicy.NEUTRAL
    ).drop("classified_links")


POLICY_COMPARISON_SQL = f"""
SELECT band AS default_band, coalesce(e.estimated_impact, 'unknown') AS equal_share_band,
       coalesce(nullif(n.estimated_impact, 'unclassified'), 'unknown') AS neutral_band,
       count(*) AS product_count, 100 * count(*) / sum(count(*)) OVER () AS pct_of_products
FROM ({RATED_PRODUCTS_SQL})
LEFT JOIN ({PRODUCT_IMPACT_EQUAL_SHARE_SQL}) e USING (product_id)
LEFT JOIN ({PRODUCT_IMPACT_NEUTRAL_SQL}) n USING (product_id)
GROUP BY 1, 2, 3
"""


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products for each combination of bands assigned by the three rating policies."""
    return ratings.compare_policies(*_read_rating_inputs(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH thresholds AS (SELECT unnest([0, 50, 60, 70, 80, 90]) AS threshold_pct),
rated AS (
    SELECT threshold_pct, sum(weight * value) / sum(weight) AS avg_score, {_AVG_SCORE_BAND_SQL} AS band
    FROM ({_SCORED_LINKS_SQL}) JOIN thresholds ON confidence >= threshold_pct / 100
    WHERE value IS NOT NULL AND {_HAS_INGREDIENTS_SQL}
    GROUP BY threshold_pct, product_id HAVING sum(weight) > 0
)
SELECT t.threshold_pct,
       (SELECT count(*) FROM ingredient_emissions
        WHERE estimated_impact IN ('low', 'medium', 'high')
          AND coalesce(confidence_score, 0) >= t.threshold_pct / 100) AS ingredient_count,
       count(band) AS rated_count, count(*) FILTER (band = 'low') AS low_count,
       count(*) FILTER (band = 'medium') AS medium_count,
       count(*) FILTER (band = 'high') AS high_count
FROM thresholds t LEFT JOIN rated USING (threshold_pct)
GROUP BY t.threshold_pct
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classified ingredients and rated products at each confidence threshold."""
    return ratings.sweep_thresholds(*_read_rating_inputs(spark, data_dir))


REFORMULATION_OPPORTUNITIES_SQL = f"""
SELECT product_id, ingredient_id, avg_score, estimated_impact,
       avg_score - weight * (value - 1) / sum(weight) OVER (PARTITION BY product_id) AS new_score,
       {BAND_SQL.format(score="new_score")} AS new_impact
FROM ({_SCORED_LINKS_SQL}) JOIN ({PRODUCT_IMPACT_SQL}) USING (product_id)
WHERE value IS NOT NULL
QUALIFY weight * (value - 1) > 0 AND row_number() OVER (
    PARTITION BY product_id ORDER BY weight * (value - 1) DESC, ingredient_id) = 1
"""


def reformulation_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ingredient in each product whose replacement would lower the score the most."""
    return ratings.reformulation_opportunities(*_read_rating_inputs(spark, data_dir))


RATING_RELIABILITY_SQL = f"""
SELECT product_id, 100 * sum(if(value IS NULL, 0, weight)) / sum(weight) AS classified_pct,
       sum(weight * coalesce(value, 1)) / sum(weight) AS min_score,
       sum(weight * coalesce(value, 3)) / sum(weight) AS max_score,
       sum(weight * confidence) FILTER (value IS NOT NULL)
           / nullif(sum(weight) FILTER (value IS NOT NULL), 0) AS avg_confidence
FROM ({_SCORED_LINKS_SQL})
WHERE {_HAS_INGREDIENTS_SQL}
GROUP BY product_id HAVING sum(weight) > 0
"""


def rating_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's classification coverage and its lower and upper score bounds."""
    return ratings.rating_reliability(*_read_rating_inputs(spark, data_dir))


def propagate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of unclassified ingredients from co-occurrence with classified ones."""
    snapshot = Snapshot(spark, data_dir)
    return propagation.propagate_impact(snapshot.read(LINKS), snapshot.read(EMISSIONS))


def _read_rating_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [Snapshot(spark, data_dir).read(table) for table in RATING_INPUTS]
