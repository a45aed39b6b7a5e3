"""Offline CSV workflow: export the catalog, classify it externally, and import the results."""

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, lit, localtimestamp, struct

from inciscope.functions.impact import is_confident
from inciscope.jobs.rate import add_rating_metadata
from inciscope.operators.imports import (
    clean_dictionary,
    get_first_valid_results,
    is_valid_result,
)
from inciscope.operators.numbering import iter_chunks
from inciscope.operators.ratings import RatingPolicy, rate_formulas
from inciscope.operators.scoring import Scorer, dictionary_names, label_names
from inciscope.schema import EMISSIONS, INGREDIENTS, LINKS, PRODUCTS, RATINGS, Table
from inciscope.session import run_concurrently
from inciscope.sources import folders
from inciscope.sources.csv_files import SECONDS_FORMAT, append_csv, read_csv, write_csv
from inciscope.sources.scratch import materialize
from inciscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXCHANGED_TABLES = (PRODUCTS, INGREDIENTS, LINKS, EMISSIONS)
OFFLINE_CHUNK_SIZE = 500


@dataclass(frozen=True)
class CsvFolder:
    """CSV tables, each a single file ``<name>.csv``, a directory of part files ``<name>``, or both.

    Spark writes only to the directory, whose rows are ordered after those of the single file.
    """

    spark: SparkSession
    folder: str

    def parts(self, table: Table) -> str:
        return f"{self.folder}/{table.name}"

    def paths(self, table: Table) -> list[str]:
        candidates = (f"{self.parts(table)}.csv", self.parts(table))
        return [path for path in candidates if folders.exists(self.spark, path)]

    def read(
        self,
        table: Table,
        columns: Mapping[str, str] | None = None,
        optional: Collection[str] = (),
    ) -> DataFrame:
        """Read the given columns, defaulting to the table's full schema; see `read_csv`."""
        columns = columns or table.columns
        paths = self.paths(table) or [self.parts(table)]
        single_line_cols = [
            name for name, dtype in table.columns.items() if dtype != "string"
        ]
        dfs = [
            read_csv(self.spark, path, columns, optional, single_line_cols)
            for path in paths
        ]
        if "row_no" in columns:
            dfs = [
                df.withColumn(
                    "row_no", struct(lit(path_index).alias("piece"), "row_no")
                )
                for path_index, df in enumerate(dfs)
            ]
        return reduce(DataFrame.unionByName, dfs)

    def read_all(self, tables: Iterable[Table]) -> list[DataFrame]:
        """Read several tables in full, fetching their headers concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.read, table) for table in tables)
        )


def export_tables(warehouse: Warehouse, folder: str) -> CsvFolder:
    """Export products, ingredients, links and classifications as CSV, overwriting prior exports."""
    csv_folder = CsvFolder(warehouse.spark, folder)
    run_concurrently(
        warehouse.spark,
        *(
            partial(write_csv, warehouse.read(t), csv_folder.parts(t))
            for t in EXCHANGED_TABLES
        ),
    )
    return csv_folder


def pending_offline(csv_folder: CsvFolder) -> DataFrame:
    """Return ``id``, ``inci_name`` and ``first_row`` for dictionary names without a result."""
    df = csv_folder.read(
        INGREDIENTS, {"id": "bigint", "inci_name": "string", "row_no": "bigint"}
    )
    names_df = clean_dictionary(df, F.min("row_no").alias("first_row")).filter(
        "id IS NOT NULL"
    )
    if not csv_folder.paths(EMISSIONS):
        return names_df
    classified_ids_df = csv_folder.read(EMISSIONS, {"ingredient_id": "bigint"}).toDF(
        "id"
    )
    return names_df.join(classified_ids_df, "id", "left_anti")


def classify_offline(
    csv_folder: CsvFolder,
    scorer: Scorer,
    threshold: float | None = None,
    chunk_size: int | None = OFFLINE_CHUNK_SIZE,
) -> None:
    """Append results for unclassified names, then overwrite the ratings CSV ``co2_metrics``.

    Results are appended after every ``chunk_size`` names, in dictionary file order, or all at once
    if it is None. Ratings use the equal-share policy. If the directory has no results yet, all
    names are classified.
    """

    def append_results() -> None:
        confidence = col("confidence_score")
        for chunk_df in iter_chunks(
            pending_offline(csv_folder), ["first_row", "id"], chunk_size
        ):
            df = (
                label_names(dictionary_names(chunk_df), scorer)
                .filter(is_confident(confidence, threshold))
                .withColumn("confidence_score", bround(confidence, 4))
                .withColumn("created_at", localtimestamp())
            )
            append_csv(
                df.select(*EMISSIONS.columns),
                csv_folder.parts(EMISSIONS),
                SECONDS_FORMAT,
            )

    def materialize_links() -> DataFrame:
        required_cols = (*LINKS.key, "percentage_estimated")
        return materialize(
            csv_folder.read(LINKS, {c: LINKS.columns[c] for c in required_cols})
        )

    _, links = run_concurrently(csv_folder.spark, append_results, materialize_links)
    labels = csv_folder.read(EMISSIONS, *_result_columns(EMISSIONS))
    ratings = rate_formulas(
        links, get_first_valid_results(labels, EMISSIONS), RatingPolicy.EQUAL_SHARE
    )
    write_csv(
        add_rating_metadata(ratings).select(*RATINGS.columns),
        csv_folder.parts(RATINGS),
        SECONDS_FORMAT,
    )


def load_results(
    warehouse: Warehouse, emissions_csv: str, ratings_csv: str | None = None
) -> int:
    """Overwrite the stored classifications, and optionally the ratings, from CSV files.

    Loads the first valid row for each key. Returns the number of rows rejected for lacking a key
    or a valid label.
    """
    paths = {EMISSIONS: emissions_csv, RATINGS: ratings_csv}
    # Open both files before writing, so a bad path or header leaves both tables unchanged.
    imported_dfs = {
        table: read_csv(warehouse.spark, path, *_result_columns(table))
        for table, path in paths.items()
        if path
    }
    rejected_count = 0
    for table, df in imported_dfs.items():
        policy_note = RatingPolicy.EQUAL_SHARE.value if table is RATINGS else ""
        invalid_count, _ = run_concurrently(
            warehouse.spark,
            df.filter(~is_valid_result(table)).count,
            partial(
                warehouse.replace,
                table,
                get_first_valid_results(df, table),
                policy_note,
            ),
        )
        if invalid_count:
            log.warning("Rejected %d rows for %s", invalid_count, table.name)
        rejected_count += invalid_count
    return rejected_count


def _result_columns(table: Table) -> tuple[dict[str, str], set[str]]:
    """Return a results file's read schema, with values as strings, and its optional columns."""
    columns = dict.fromkeys(table.columns, "string") | {table.primary_key: "bigint"}
    return columns | {"row_no": "bigint"}, set(columns) - {
        table.primary_key,
        "estimated_impact",
    }
