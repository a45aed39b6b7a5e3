"""Data quality profiles and release checks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import TimestampNTZType

from inciscope.functions.expressions import percent
from inciscope.functions.impact import CONFIDENCE_THRESHOLD
from inciscope.operators.rows import explode_records
from inciscope.operators.scoring import (
    Scorer,
    dictionary_names,
    label_names,
    pending_names,
)
from inciscope.operators.spelling import variant_spellings

MAX_LOW_CONFIDENCE_PCT = 20
MIN_LIST_COVERAGE_PCT = 80
_SCORE_TOLERANCE = 1e-9


def inspection_report(
    raw: DataFrame, products: DataFrame, ingredients: DataFrame, links: DataFrame
) -> DataFrame:
    """Return data quality metrics for the four tables as rows of section, metric and value."""
    row_count = count("*")
    has_ingredients = col("has_ingredients")
    brands = col("brands")
    name_counts = ingredients.groupBy("inci_name").agg(row_count.alias("copies"))
    is_duplicate = col("inci_name").isNotNull() & (col("copies") > 1)
    sections = (
        _build_report_section(
            "raw_products",
            raw,
            total_count=row_count,
            unique_sources=count_distinct("source"),
            earliest_date=F.min("ingested_at"),
            latest_date=F.max("ingested_at"),
        ),
        _build_report_section(
            "products",
            products,
            total_count=row_count,
            with_ingredients=count_if(has_ingredients),
            without_ingredients=count_if(~has_ingredients),
            unique_brands=count_distinct(brands),
            missing_brands=count_if(brands.isNull() | (brands == "")),
            ingredients_coverage=percent(count_if(has_ingredients), row_count),
        ),
        _build_report_section(
            "ingredients",
            name_counts,
            total_ingredients=zeroifnull(F.sum("copies")),
            unique_ingredients=count("inci_name"),
        ),
        _build_report_section(
            "product_ingredients",
            links,
            total_relationships=row_count,
            with_percentage=count("percentage_estimated"),
            # Dashboards expect the mean rank under this name; links_per_product is the true mean.
            avg_ingredients_per_product=avg("rank"),
            links_per_product=try_divide(row_count, count_distinct("product_id")),
        ),
        _build_report_section(
            "data_quality", name_counts, duplicate_ingredients=count_if(is_duplicate)
        ),
    )
    return reduce(DataFrame.unionByName, sections)


def _build_report_section(name: str, df: DataFrame, **metrics: Column) -> DataFrame:
    aggregated = df.agg(*(value.alias(metric) for metric, value in metrics.items()))

    def build_row(metric: str) -> dict[str, object]:
        is_timestamp = isinstance(aggregated.schema[metric].dataType, TimestampNTZType)
        return {
            "section": name,
            "metric": metric,
            "number_value": (lit(None) if is_timestamp else col(metric)).cast("double"),
            "time_value": (col(metric) if is_timestamp else lit(None)).cast(
                "timestamp_ntz"
            ),
        }

    return aggregated.select(explode_records(map(build_row, metrics)))


def field_counts(products: DataFrame) -> DataFrame:
    """Return one row with counts of products that have a name, brands, categories, ingredients."""
    return products.agg(
        count("product_name").alias("has_name"),
        count("brands").alias("has_brands"),
        count("categories").alias("has_categories"),
        count_if("has_ingredients").alias("has_ingredients"),
    )


def source_counts(raw: DataFrame) -> DataFrame:
    """Return the raw record count and the first and last ingestion time for each source."""
    return raw.groupBy("source").agg(
        count("*").alias("record_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def stage_progress(
    raw: DataFrame, products: DataFrame, emissions: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count the rows at each pipeline stage."""
    stages: Mapping[str, DataFrame] = {
        "Raw Products": raw,
        "Parsed Products": products,
        "Classified Ingredients": emissions,
        "Product Metrics": ratings,
    }
    counts = (
        df.select(lit(stage).alias("stage"), count("*").alias("row_count"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, counts)


def sanity_checks(
    products: DataFrame,
    ingredients: DataFrame,
    emissions: DataFrame,
    ratings: DataFrame,
    scorer: Scorer,
) -> DataFrame:
    """Return one row per release check, with its ``observed`` value and whether it ``passed``.

    Results below the threshold are never stored, so the stored ones alone would always pass the
    confidence check. Pending names are therefore scored and counted too.
    """
    observed = col("observed")

    def build_check(
        name: str, df: DataFrame, metric: Column, condition: Column
    ) -> DataFrame:
        return df.agg(metric.cast("double").alias("observed")).select(
            lit(name).alias("check_name"),
            observed,
            condition.eqNullSafe(True).alias("passed"),
        )

    confidence = zeroifnull("confidence_score").alias("confidence")
    stored = (
        dictionary_names(ingredients)
        .join(emissions, "ingredient_id")
        .select(confidence)
    )
    pending = label_names(pending_names(ingredients, emissions), scorer).select(
        confidence
    )
    in_range = col("avg_score").between(1 - _SCORE_TOLERANCE, 3 + _SCORE_TOLERANCE)
    checks = (
        build_check("score_range", ratings, count_if(~in_range), observed == 0),
        build_check(
            "low_confidence",
            stored.unionByName(pending),
            percent(count_if(col("confidence") < CONFIDENCE_THRESHOLD), count("*")),
            observed < MAX_LOW_CONFIDENCE_PCT,
        ),
        build_check(
            "list_coverage",
            products,
            percent(count_if("has_ingredients"), count("*")),
            observed >= MIN_LIST_COVERAGE_PCT,
        ),
        build_check(
            "variant_spellings",
            variant_spellings(ingredients),
            count("*"),
            observed == 0,
        ),
    )
    return reduce(DataFrame.unionByName, checks)
