"""Data quality profiling, release checks and table constraint validation."""

from pyspark.sql import DataFrame, SparkSession

from inciscope.jobs import inspection
from inciscope.operators import constraints, quality
from inciscope.operators.ratings import rate_products
from inciscope.operators.scoring import LexiconScorer
from inciscope.plans.classification import BEST_SCORE_SQL, SCORE_INGREDIENTS_SQL
from inciscope.plans.dictionary import VARIANT_SPELLINGS_SQL
from inciscope.plans.ratings import PRODUCT_IMPACT_SQL, RATING_INPUTS
from inciscope.schema import EMISSIONS, INGREDIENTS, LEXICON, PRODUCTS, RAW_PRODUCTS
from inciscope.sources.scratch import scratch_path
from inciscope.sources.snapshot import Snapshot

INSPECTION_REPORT_SQL = """
WITH numbers AS (
    SELECT 'raw_products' AS section,
           MAP {'total_count': count(*)::DOUBLE, 'unique_sources': count(DISTINCT source)} AS m
    FROM raw_products
    UNION ALL
    SELECT 'products',
           MAP {'total_count': count(*), 'with_ingredients': count(*) FILTER (has_ingredients),
                'without_ingredients': count(*) FILTER (NOT has_ingredients),
                'unique_brands': count(DISTINCT brands),
                'missing_brands': count(*) FILTER (coalesce(brands, '') = ''),
                'ingredients_coverage': 100 * avg(if(has_ingredients, 1, 0))}
    FROM products
    UNION ALL
    SELECT 'ingredients',
           MAP {'total_ingredients': count(*), 'unique_ingredients': count(DISTINCT inci_name)}
    FROM ingredients
    UNION ALL
    SELECT 'product_ingredients',
           MAP {'total_relationships': count(*), 'with_percentage': count(percentage_estimated),
                'avg_ingredients_per_product': avg(rank),
                'links_per_product': count(*) / nullif(count(DISTINCT product_id), 0)}
    FROM product_ingredients
    UNION ALL
    SELECT 'data_quality', MAP {'duplicate_ingredients': count(*)}
    FROM (SELECT inci_name FROM ingredients GROUP BY inci_name HAVING count(*) > 1)
)
SELECT section, unnest(map_keys(m)) AS metric, unnest(map_values(m)) AS number_value,
       NULL::TIMESTAMP AS time_value
FROM numbers
UNION ALL SELECT 'raw_products', 'earliest_date', NULL, min(ingested_at) FROM raw_products
UNION ALL SELECT 'raw_products', 'latest_date', NULL, max(ingested_at) FROM raw_products
"""


def inspection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the raw, product, ingredient and link tables."""
    return inspection.inspect(
        Snapshot(spark, data_dir).branch(*inspection.INSPECTED_TABLES)
    )


EXPORT_FIELD_COUNTS_SQL = """
SELECT count(product_name) AS has_name, count(brands) AS has_brands,
       count(categories) AS has_categories, count(*) FILTER (has_ingredients) AS has_ingredients
FROM products
"""


def export_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export completeness counts for the main product fields to CSV and return the exported row."""
    warehouse = Snapshot(spark, data_dir).branch(PRODUCTS)
    return inspection.export_field_counts(warehouse, scratch_path(spark, "export"))


SOURCE_COUNTS_SQL = """
SELECT source, count(*) AS record_count, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM raw_products
GROUP BY source
"""


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw record count and the first and last ingestion timestamps per source."""
    return quality.source_counts(Snapshot(spark, data_dir).read(RAW_PRODUCTS))


STAGE_PROGRESS_SQL = f"""
SELECT 'Raw Products' AS stage, count(*) AS row_count FROM raw_products
UNION ALL SELECT 'Parsed Products', count(*) FROM products
UNION ALL SELECT 'Classified Ingredients', count(*) FROM ingredient_emissions
UNION ALL SELECT 'Product Metrics', count(*) FROM ({PRODUCT_IMPACT_SQL})
"""


def stage_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage, from ingestion to rating."""
    read = Snapshot(spark, data_dir).read
    ratings = rate_products(*map(read, RATING_INPUTS))
    return quality.stage_progress(
        read(RAW_PRODUCTS), read(PRODUCTS), read(EMISSIONS), ratings
    )


SANITY_CHECKS_SQL = f"""
WITH confidences AS (
    SELECT if(e.ingredient_id IS NULL, {BEST_SCORE_SQL}, coalesce(confidence_score, 0))
               AS confidence
    FROM ({SCORE_INGREDIENTS_SQL}) LEFT JOIN ingredient_emissions e USING (ingredient_id)
), checks AS (
    SELECT 'score_range' AS check_name, count(*)::DOUBLE AS observed, observed = 0 AS passed
    FROM ({PRODUCT_IMPACT_SQL}) WHERE abs(avg_score - 2) > 1 + 1e-9
    UNION ALL
    SELECT 'low_confidence', 100 * avg(if(confidence < 0.6, 1, 0)) AS observed, observed < 20
    FROM confidences
    UNION ALL
    SELECT 'list_coverage', 100 * avg(if(has_ingredients, 1, 0)) AS observed, observed >= 80
    FROM products
    UNION ALL
    SELECT 'variant_spellings', count(*), count(*) = 0 FROM ({VARIANT_SPELLINGS_SQL})
)
SELECT check_name, observed, coalesce(passed, false) AS passed FROM checks
"""


def sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run release checks: score range, low-confidence rate, list coverage, spelling variants."""
    read = Snapshot(spark, data_dir).read
    ratings = rate_products(*map(read, RATING_INPUTS))
    return quality.sanity_checks(
        read(PRODUCTS),
        read(INGREDIENTS),
        read(EMISSIONS),
        ratings,
        LexiconScorer(read(LEXICON)),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unique, not-null, check and foreign key constraint violations in the stored tables."""
    snapshot = Snapshot(spark, data_dir)
    tables = (*inspection.INSPECTED_TABLES, EMISSIONS)
    return constraints.constraint_violations(
        {table: snapshot.read(table) for table in tables}
    )
