"""Detect and deduplicate ingredient names: exact duplicates, spelling variants and typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inciscope.jobs import maintenance
from inciscope.operators import imports, spelling
from inciscope.schema import EMISSIONS, IMPORTED_DICTIONARY, INGREDIENTS, LINKS
from inciscope.sources.snapshot import Snapshot

_NORMAL_FORM_SQL = r"regexp_replace(lower(inci_name), '[^\p{L}\p{Nd}]', '', 'g')"

CLEAN_DICTIONARY_SQL = r"""
SELECT inci_name, arg_max(id, row_no) AS id, count(*) AS row_count
FROM csv_ingredients
WHERE regexp_matches(inci_name, '[^\t-\r\x85\p{Z}]')
GROUP BY inci_name
"""


def clean_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank names and deduplicate the imported dictionary, keeping the last id per name."""
    return imports.clean_dictionary(Snapshot(spark, data_dir).read(IMPORTED_DICTIONARY))


DUPLICATE_INGREDIENTS_SQL = """
SELECT inci_name, count(*) AS row_count, count(*) OVER () AS duplicate_names
FROM csv_ingredients
WHERE inci_name IS NOT NULL
GROUP BY inci_name HAVING count(*) > 1
ORDER BY inci_name LIMIT 5
"""


def duplicate_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate names in the imported dictionary and return up to five examples."""
    return imports.duplicate_names(Snapshot(spark, data_dir).read(IMPORTED_DICTIONARY))


VARIANT_SPELLINGS_SQL = f"""
SELECT form AS normalized_name, count(*) AS variant_count,
       list(inci_name ORDER BY inci_name) AS variants
FROM (SELECT inci_name, {_NORMAL_FORM_SQL} AS form FROM ingredients)
WHERE form <> ''
GROUP BY form HAVING count(*) > 1
"""


def variant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case or special characters."""
    return spelling.variant_spellings(Snapshot(spark, data_dir).read(INGREDIENTS))


MERGE_VARIANT_SPELLINGS_SQL = f"""
WITH survivors AS (
    SELECT id AS old_id, min(id) OVER (PARTITION BY {_NORMAL_FORM_SQL}) AS new_id
    FROM ingredients WHERE {_NORMAL_FORM_SQL} <> ''
), moved AS (
    SELECT product_id, coalesce(new_id, ingredient_id) AS ingredient_id, id AS link_id,
           percentage_estimated, rank
    FROM product_ingredients LEFT JOIN survivors ON old_id = ingredient_id
)
SELECT *, count(*) OVER pair AS merged_links
FROM moved
WINDOW pair AS (PARTITION BY product_id, ingredient_id)
QUALIFY link_id = min(link_id) OVER pair
"""


def merge_variant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each group of spelling variants into one ingredient and return the remapped links."""
    warehouse = Snapshot(spark, data_dir).branch(INGREDIENTS, LINKS, EMISSIONS)
    return maintenance.merge_variant_spellings(warehouse).select(
        *LINKS.key,
        col("id").alias("link_id"),
        "percentage_estimated",
        "rank",
        "merged_links",
    )


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names that are transitively connected by spelling variants or single typos."""
    return spelling.spelling_clusters(Snapshot(spark, data_dir).read(INGREDIENTS))
