"""Data quality reports and checks that leave the warehouse tables unchanged."""

from pyspark.sql import DataFrame

from inciscope.functions.impact import UNCLASSIFIED
from inciscope.jobs.rate import load_rating_policy
from inciscope.operators.constraints import constraint_violations
from inciscope.operators.quality import field_counts, inspection_report, sanity_checks
from inciscope.operators.ratings import RatingPolicy
from inciscope.operators.scoring import Scorer
from inciscope.schema import (
    EMISSIONS,
    INGREDIENTS,
    LINKS,
    PRODUCTS,
    RATINGS,
    RAW_PRODUCTS,
    WAREHOUSE_TABLES,
)
from inciscope.sources.csv_files import read_csv, write_csv
from inciscope.sources.warehouse import Warehouse

INSPECTED_TABLES = (RAW_PRODUCTS, PRODUCTS, INGREDIENTS, LINKS)


def inspect(warehouse: Warehouse, export_to: str | None = None) -> DataFrame:
    """Return the inspection report, and export the field counts to ``export_to`` if given."""
    if export_to:
        export_field_counts(warehouse, export_to)
    return inspection_report(*map(warehouse.read, INSPECTED_TABLES))


def export_field_counts(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write the ``data_field_counts`` CSV under ``folder``, then read it back and return it."""
    counts_df = field_counts(warehouse.read(PRODUCTS))
    path = f"{folder}/data_field_counts"
    write_csv(counts_df, path)
    return read_csv(warehouse.spark, path, dict(counts_df.dtypes))


def check(warehouse: Warehouse, scorer: Scorer) -> DataFrame:
    """Run the four release checks on the warehouse. Failures are returned as rows, not raised."""
    return sanity_checks(
        *map(warehouse.read, (PRODUCTS, INGREDIENTS, EMISSIONS, RATINGS)), scorer
    )


def audit(warehouse: Warehouse) -> DataFrame:
    """Return the violations of all constraints declared on the six main tables.

    Under the neutral policy, ``unclassified`` is a valid rating.
    """
    table_dfs = {table: warehouse.read(table) for table in WAREHOUSE_TABLES}
    if load_rating_policy(warehouse) is RatingPolicy.NEUTRAL:
        table_dfs[RATINGS] = table_dfs[RATINGS].replace(
            UNCLASSIFIED, None, "estimated_impact"
        )
    return constraint_violations(table_dfs)
