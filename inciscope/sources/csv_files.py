"""Read and write UTF-8 CSV with a header and doubled quotes, as used by spreadsheets and pandas."""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from inciscope.sources import folders

SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROSECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_SPARK_OUTPUT_FILE_PATTERN = re.compile(
    r"\.?(part-\d+-.*\.csv|_SUCCESS|_temporary)(\.crc)?"
)

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame, folder: str, time_format: str = MICROSECONDS_FORMAT
) -> None:
    """Overwrite a folder with the rows as CSV part files.

    Raises ``FileExistsError`` if the folder contains anything other than Spark CSV output.
    """
    if not _contains_only_spark_output(rows.sparkSession, folder):
        raise FileExistsError(
            f"{folder} holds files that are no CSV parts; it is left as it is"
        )
    rows.write.options(**_DIALECT, timestampNTZFormat=time_format).csv(
        folder, "overwrite"
    )


def append_csv(
    rows: DataFrame, folder: str, time_format: str = MICROSECONDS_FORMAT
) -> None:
    """Append rows to a folder of CSV part files, aligning columns with the existing header."""
    spark = rows.sparkSession
    if any(name[0] not in "._" for name in folders.list_children(spark, folder)):
        columns = rows.columns
        null_col = lit(None).cast("string")
        header = _read_header(spark, folder) or columns
        rows = rows.select(
            [name if name in columns else null_col.alias(name) for name in header]
        )
    rows.write.options(**_DIALECT, timestampNTZFormat=time_format).csv(folder, "append")


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    optional: Collection[str] = (),
    single_line_columns: Collection[str] = (),
) -> DataFrame:
    """Read the given columns from a CSV file or folder and cast them to the given types.

    Columns are matched by header name; a missing column raises unless it is ``optional``. Empty
    values and failed casts become null. Request ``row_no`` to get a sort key: the file's own
    ``row_no`` column if present, otherwise the row's position in the input.

    Quoted values may contain line breaks, so each file is read by a single task. A file can be
    split across tasks only if all of its columns are listed in ``single_line_columns``.
    """
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"No CSV data at {path}")
    header = _read_header(spark, path) or list(columns)
    missing = [name for name in columns if name not in {*header, *optional, "row_no"}]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    def build_column(name: str, dtype: str) -> Column:
        value = (
            _cast_cell(col(name), dtype) if name in header else lit(None).cast(dtype)
        )
        if name != "row_no":
            return value
        # Each part file is read sequentially by one task, so the generated IDs follow file order.
        part = lit("") if name in header else col("_metadata.file_name")
        row = value if name in header else monotonically_increasing_id()
        return struct(part.alias("part"), row.alias("row"))

    is_splittable = set(header) <= set(single_line_columns) and "row_no" not in columns
    raw_df = spark.read.options(**_DIALECT, multiLine=not is_splittable).csv(
        path,
        StructType([StructField(name, StringType()) for name in header]),
        # Part files are parsed by position, so Spark must validate that their headers match.
        enforceSchema=folders.is_file(spark, path),
        # Auto-detect line endings only for non-Spark files: detection drops NUL from quoted values.
        lineSep="\n" if _contains_only_spark_output(spark, path) else None,
    )
    return raw_df.select(
        [build_column(name, dtype).alias(name) for name, dtype in columns.items()]
    )


def _contains_only_spark_output(spark: SparkSession, folder: str) -> bool:
    return all(
        map(_SPARK_OUTPUT_FILE_PATTERN.fullmatch, folders.list_children(spark, folder))
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_DIALECT, multiLine=True).csv(path).columns


def _cast_cell(cell: Column, dtype: str) -> Column:
    if dtype in ("int", "bigint"):
        # pandas writes 12 as 12.0 in integer columns that contain nulls.
        cell = when(cell.endswith(".0"), left(cell, length(cell) - 2)).otherwise(cell)
    return cell.try_cast(dtype)
