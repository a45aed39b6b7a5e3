"""Dashboard reports."""

from pyspark.sql import Column, DataFrame, SparkSession

from inciscope.operators import reports
from inciscope.plans.publishing import INGREDIENTS_CO2_SQL, ingredients_co2
from inciscope.plans.ratings import RATED_PRODUCTS_SQL, rated_products
from inciscope.schema import EMISSIONS, LINKS, PRODUCTS
from inciscope.sources.snapshot import Snapshot

_LIST_ITEMS_SQL = """list_distinct([trim(item, ' ') FOR item IN string_split(coalesce({}, ''), ',')
                             IF trim(item, ' ') <> ''])"""
_PRODUCT_COUNT_SQL = "(SELECT count(*) FROM product_ingredients l WHERE l.ingredient_id = facts.ingredient_id)"

EXECUTIVE_KPIS_SQL = f"""
SELECT count(*) FILTER (has_ingredients) AS products_analyzed, count(avg_score) AS products_rated,
       avg(avg_score) AS avg_impact_score,
       100 * count(*) FILTER (band = 'high') / nullif(count(avg_score), 0) AS high_impact_pct
FROM ({RATED_PRODUCTS_SQL})
"""


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary KPIs: products analyzed, mean score and high-impact percentage."""
    return reports.executive_kpis(rated_products(Snapshot(spark, data_dir)))


IMPACT_DISTRIBUTION_SQL = f"""
SELECT impact_label, sort_order, count(id) AS product_count,
       100 * count(id) / nullif((SELECT count(*) FROM products), 0) AS pct_of_products
FROM (VALUES ('high', 1), ('medium', 2), ('low', 3), ('unknown', 4)) AS t (impact_label, sort_order)
LEFT JOIN ({RATED_PRODUCTS_SQL}) ON band = impact_label
GROUP BY impact_label, sort_order
"""


def impact_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per impact band, reporting unrated products as 'unknown'."""
    return reports.impact_distribution(rated_products(Snapshot(spark, data_dir)))


IMPACT_BY_DIMENSION_SQL = f"""
WITH rated AS ({RATED_PRODUCTS_SQL}), listed AS (
    SELECT 'brand' AS dimension, unnest({_LIST_ITEMS_SQL.format("brands")}) AS member, * FROM rated
    UNION ALL SELECT 'category', unnest({_LIST_ITEMS_SQL.format("categories")}), * FROM rated
    UNION ALL SELECT 'country', unnest({_LIST_ITEMS_SQL.format("countries")}), * FROM rated
)
SELECT dimension, member, count(*) AS product_count, count(avg_score) AS rated_count,
       avg(avg_score) AS avg_score,
       100 * count(*) FILTER (band = 'low') / nullif(rated_count, 0) AS pct_low,
       100 * count(*) FILTER (band = 'medium') / nullif(rated_count, 0) AS pct_medium,
       100 * count(*) FILTER (band = 'high') / nullif(rated_count, 0) AS pct_high
FROM listed
GROUP BY dimension, member
"""


def impact_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product count, mean score and band percentages per brand, category and country."""
    return reports.impact_by_dimension(rated_products(Snapshot(spark, data_dir)))


TOP_BRANDS_SQL = f"""
SELECT ranking,
       row_number() OVER (PARTITION BY ranking ORDER BY sign * round(avg_score, 9), member)::INT
           AS place,
       member AS brand, rated_count, avg_score
FROM (SELECT *, unnest(['highest', 'lowest']) AS ranking, unnest([-1, 1]) AS sign
      FROM ({IMPACT_BY_DIMENSION_SQL}) WHERE dimension = 'brand' AND rated_count > 0)
QUALIFY place <= 10
"""


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten brands by mean impact score."""
    return reports.top_brands(rated_products(Snapshot(spark, data_dir)))


IMPACT_CUBE_SQL = f"""
WITH by_brand AS (
    SELECT *, unnest({_LIST_ITEMS_SQL.format("brands")} || ['']) AS brand FROM ({RATED_PRODUCTS_SQL})
), by_category AS (
    SELECT *, unnest({_LIST_ITEMS_SQL.format("categories")} || ['']) AS category FROM by_brand
), by_country AS (
    SELECT *, unnest({_LIST_ITEMS_SQL.format("countries")} || ['']) AS country FROM by_category
)
SELECT brand, category, country, count(*) AS product_count, count(avg_score) AS rated_count,
       count(*) FILTER (band = 'high') AS high_count, avg(avg_score) AS avg_score
FROM by_country
GROUP BY brand, category, country
"""


def impact_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard measures for every combination of brand, category and country filters."""
    return reports.impact_cube(rated_products(Snapshot(spark, data_dir)))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of product scores per category."""
    return reports.score_quantiles(rated_products(Snapshot(spark, data_dir)))


def approx_brand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of all and of high-impact ingredients per brand."""
    return reports.brand_profile(
        *map(Snapshot(spark, data_dir).read, (PRODUCTS, LINKS, EMISSIONS))
    )


HIGH_IMPACT_INGREDIENTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY product_count DESC, inci_name) AS place
FROM (SELECT ingredient_id, inci_name, confidence_score, {_PRODUCT_COUNT_SQL} AS product_count
      FROM ({INGREDIENTS_CO2_SQL}) facts WHERE estimated_impact = 'high')
"""


def high_impact_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all high-impact ingredients by the number of products that use them."""
    links = Snapshot(spark, data_dir).read(LINKS)
    return reports.high_impact_ingredients(ingredients_co2(spark, data_dir), links)


CONFIDENCE_VS_USAGE_SQL = f"""
SELECT ingredient_id, inci_name, estimated_impact, confidence_score, trust_level,
       {_PRODUCT_COUNT_SQL} AS product_count
FROM ({INGREDIENTS_CO2_SQL}) facts
"""


def confidence_vs_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingredient's classification confidence and product count."""
    links = Snapshot(spark, data_dir).read(LINKS)
    return reports.confidence_vs_usage(ingredients_co2(spark, data_dir), links)


CONFIDENCE_HISTOGRAM_SQL = """
SELECT bin_no::INT AS bin_no, (bin_no - 1) / 10 AS lower_edge, bin_no / 10 AS upper_edge,
       count(ingredient_id) AS ingredient_count,
       100 * ingredient_count / nullif(sum(ingredient_count) OVER (), 0) AS pct_of_ingredients
FROM range(1, 11) AS bins (bin_no)
LEFT JOIN ingredient_emissions ON confidence_score >= (bin_no - 1) / 10
    AND (confidence_score < bin_no / 10 OR bin_no = 10 AND confidence_score = 1)
GROUP BY bin_no
"""


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of classification confidence."""
    return reports.confidence_histogram(Snapshot(spark, data_dir).read(EMISSIONS))


CLASSIFICATION_COVERAGE_SQL = f"""
SELECT count(*) AS ingredient_count, count(*) FILTER (impact_score > 0) AS classified_count,
       100 * classified_count / nullif(count(*), 0) AS coverage_pct,
       100 * coalesce(sum(uses) FILTER (impact_score > 0), 0)
           / nullif((SELECT count(*) FROM product_ingredients), 0) AS link_coverage_pct
FROM (SELECT impact_score, {_PRODUCT_COUNT_SQL} AS uses FROM ({INGREDIENTS_CO2_SQL}) facts)
"""


def classification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification coverage for ingredients and for product-ingredient links."""
    links = Snapshot(spark, data_dir).read(LINKS)
    return reports.classification_coverage(ingredients_co2(spark, data_dir), links)


CLASSIFICATION_BACKLOG_SQL = f"""
WITH uses AS (
    SELECT ingredient_id, avg_score IS NULL AND coalesce(percentage_estimated, 1) > 0 AS unlocks
    FROM product_ingredients JOIN ({RATED_PRODUCTS_SQL}) USING (product_id)
    WHERE has_ingredients
)
SELECT ingredient_id, inci_name, count(unlocks) AS product_count,
       count(*) FILTER (unlocks) AS unlock_count,
       row_number() OVER (ORDER BY unlock_count DESC, product_count DESC, ingredient_id) AS place
FROM ({INGREDIENTS_CO2_SQL}) LEFT JOIN uses USING (ingredient_id)
WHERE impact_score = 0
GROUP BY ingredient_id, inci_name
"""


def classification_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unclassified ingredients by how many products would gain a rating from labeling each."""
    snapshot = Snapshot(spark, data_dir)
    ingredient_facts = ingredients_co2(spark, data_dir)
    return reports.classification_backlog(
        ingredient_facts, rated_products(snapshot), snapshot.read(LINKS)
    )


PRODUCT_DRILLTHROUGH_SQL = f"""
SELECT product_id, ingredient_id, product_name, band AS product_impact, inci_name, rank,
       percentage_estimated, estimated_impact AS ingredient_impact, confidence_score
FROM product_ingredients
JOIN ({RATED_PRODUCTS_SQL}) USING (product_id)
JOIN ({INGREDIENTS_CO2_SQL}) USING (ingredient_id)
"""


def product_drillthrough(
    spark: SparkSession, data_dir: str, product_filter: Column | str | None = None
) -> DataFrame:
    """Return the ingredient breakdown of all products, or of those matching ``product_filter``."""
    snapshot = Snapshot(spark, data_dir)
    ingredient_facts = ingredients_co2(spark, data_dir)
    links = snapshot.read(LINKS)
    return reports.product_drillthrough(
        rated_products(snapshot), ingredient_facts, links, product_filter
    )
