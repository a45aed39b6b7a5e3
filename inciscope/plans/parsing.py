"""Individual parsing steps, each applied to all raw product records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inciscope.functions.names import DEFAULT_NAME_RULES
from inciscope.operators import blends, parsing
from inciscope.operators.rows import repartition_small_scan
from inciscope.schema import RAW_PRODUCTS
from inciscope.sources.snapshot import Snapshot


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of the schemaless records, per source."""
    return parsing.field_profile(_read_raw_products(spark, data_dir))


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product fields from every record that has a name."""
    return parsing.extract_fields(_read_raw_products(spark, data_dir))


def normalize_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's total quantity and unit, multiplying by the pack count for multipacks."""
    return parsing.normalize_quantities(_read_raw_products(spark, data_dir))


def normalize_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, case-normalize, deduplicate and sort each record's brands."""
    return parsing.normalize_list(_read_raw_products(spark, data_dir), "brands")


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip numbers and units from category lists, then normalize case, deduplicate and sort."""
    return parsing.normalize_list(_read_raw_products(spark, data_dir), "categories")


def normalize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip codes and noise from country lists, then normalize case, deduplicate and sort."""
    return parsing.normalize_list(_read_raw_products(spark, data_dir), "countries")


def clean_ingredient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw ingredient name with its cleaned name and mention count."""
    clean_name_col = DEFAULT_NAME_RULES.clean(col("raw_name")).alias("clean_name")
    return parsing.count_entry_texts(_read_raw_products(spark, data_dir)).select(
        "raw_name", clean_name_col, "mention_count"
    )


def filter_valid_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw ingredient name, marked as valid or with a rejection reason."""
    verdict_col = DEFAULT_NAME_RULES.verdict(col("raw_name")).alias("verdict")
    return parsing.count_entry_texts(_read_raw_products(spark, data_dir)).select(
        "raw_name", verdict_col
    )


def explode_text_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each free-text ingredient list into one ranked row per valid ingredient."""
    return parsing.explode_text_ingredients(_read_raw_products(spark, data_dir))


def explode_structured_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid structured entry, with its cleaned name, percentage and rank."""
    return parsing.explode_structured_ingredients(_read_raw_products(spark, data_dir))


def ingredient_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each named record's ingredients from its structured list, falling back to text."""
    return parsing.ingredient_mentions(_read_raw_products(spark, data_dir))


def flatten_blends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested ingredient lists of any depth so blend components can be classified."""
    return blends.flatten_blends(_read_raw_products(spark, data_dir))


def _read_raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(Snapshot(spark, data_dir).read(RAW_PRODUCTS))
