"""Clean dictionaries and results imported from files that were edited by hand offline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, when

from inciscope.functions.expressions import named_struct
from inciscope.functions.impact import is_label
from inciscope.functions.text import empty_to_null, strip
from inciscope.operators.rows import row_count
from inciscope.schema import Table

# The format a cell must match to be cast to each data type.
_CELL_PATTERNS = {
    "bigint": r"^-?[0-9]+\z",
    "double": r"^-?[0-9]+(?:\.[0-9]+)?\z",
    "timestamp_ntz": r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def clean_dictionary(imported: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate non-blank names, returning each name's last id, row count and ``extra_aggs``."""
    return (
        imported.filter(strip("inci_name") != "")
        .groupBy("inci_name")
        .agg(
            max_by("id", "row_no").alias("id"),
            count("*").alias("row_count"),
            *extra_aggs
        )
    )


def duplicate_names(dictionary: DataFrame, max_examples: int = 5) -> DataFrame:
    """Return the first duplicate names, with row counts and the total number of such names."""
    duplicates = (
        dictionary.filter(col("inci_name").isNotNull())
        .groupBy("inci_name")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )
    examples = duplicates.orderBy("inci_name").limit(max_examples)
    return examples.withColumn("duplicate_names", row_count(duplicates))


def is_valid_result(table: Table) -> Column:
    """Check that an imported row has a primary key and a label of exactly low, medium or high."""
    has_label = coalesce(is_label(col("estimated_impact")), lit(False))
    return col(table.primary_key).isNotNull() & has_label


def get_first_valid_results(imported: DataFrame, table: Table) -> DataFrame:
    """Return the first valid row per key by ``row_no``, with cells cast to the table's types.

    Cells that are empty or do not match the expected format for their type become null.
    """

    def cast_column(name: str, data_type: str) -> Column:
        cell = col(name)
        if data_type == "string":
            return empty_to_null(cell)
        return when(cell.rlike(_CELL_PATTERNS[data_type]), cell.try_cast(data_type))

    key = table.primary_key
    imported_cols = imported.columns
    typed_cols = {
        name: cast_column(name, data_type)
        for name, data_type in table.columns.items()
        if name != key and name in imported_cols
    }
    return (
        imported.filter(is_valid_result(table))
        .groupBy(key)
        .agg(min_by(named_struct(**typed_cols), "row_no").alias("first"))
        .select(key, "first.*")
    )
