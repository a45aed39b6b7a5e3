"""Refresh the dashboard report tables from the stored ratings."""

from functools import partial

from pyspark.sql import DataFrame

from inciscope.operators import reports
from inciscope.operators.quality import source_counts, stage_progress
from inciscope.operators.ratings import with_ratings
from inciscope.operators.views import ingredient_facts
from inciscope.schema import WAREHOUSE_TABLES, Table
from inciscope.session import run_concurrently
from inciscope.sources.warehouse import Warehouse


def refresh_dashboards(warehouse: Warehouse) -> dict[str, str]:
    """Overwrite each ``report_<name>`` table and return the table locations by report name."""
    raw, products, ingredients, links, emissions, ratings = map(
        warehouse.read, WAREHOUSE_TABLES
    )
    rated_df = with_ratings(products, ratings)
    facts_df = ingredient_facts(ingredients, emissions)
    report_dfs = {
        "executive_kpis": reports.executive_kpis(rated_df),
        "impact_distribution": reports.impact_distribution(rated_df),
        "top_brands": reports.top_brands(rated_df),
        "impact_by_dimension": reports.impact_by_dimension(rated_df),
        "impact_cube": reports.impact_cube(rated_df),
        "high_impact_ingredients": reports.high_impact_ingredients(facts_df, links),
        "confidence_vs_usage": reports.confidence_vs_usage(facts_df, links),
        "confidence_histogram": reports.confidence_histogram(emissions),
        "classification_coverage": reports.classification_coverage(facts_df, links),
        "source_counts": source_counts(raw),
        "stage_progress": stage_progress(raw, products, emissions, ratings),
    }

    def write_report(name: str, df: DataFrame) -> tuple[str, str]:
        table = Table(f"report_{name}", dict(df.dtypes))
        warehouse.replace(table, df)
        return name, warehouse.location(table)

    write_tasks = (partial(write_report, name, df) for name, df in report_dfs.items())
    return dict(run_concurrently(warehouse.spark, *write_tasks))
