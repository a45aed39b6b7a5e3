"""Parse and validate records from incoming dumps, and report on load results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    min_by,
    posexplode_outer,
    row_number,
    spark_partition_id,
    struct,
    transform,
    when,
)

from inciscope.functions.expressions import bind, cache_expression
from inciscope.functions.json_faults import diagnose_json_error
from inciscope.functions.json_text import extract_json_objects
from inciscope.functions.json_values import (
    json_object,
    json_value,
    string_value,
    text_field,
    use_standard_json,
)
from inciscope.functions.text import strip
from inciscope.operators.joins import lookup_join
from inciscope.operators.rows import with_column_once
from inciscope.sources.scratch import materialize

# Validation statuses for a line or document element.
BLANK = "blank"
MALFORMED = "malformed"
NOT_AN_OBJECT = "not_an_object"
NO_CODE = "no_code"
OFFERED = "offered"

EDITABLE_FIELDS = (
    "brands",
    "categories",
    "countries",
    "ingredients_text",
    "product_name",
    "quantity",
)

_SKETCH_LANES = 256


def with_parsed_record(df: DataFrame, text_column: str, *keys: str) -> DataFrame:
    """Parse the given keys of a JSON column into ``record``, which is null for non-objects."""
    use_standard_json(df.sparkSession)
    return with_column_once(df, "record", _parse_record(text_column, keys))


@cache_expression
def _parse_record(text_column: str, keys: tuple[str, ...]) -> Column:
    return json_object(col(text_column), keys)


def extract_raw_mentions(df: DataFrame, text_column: str) -> DataFrame:
    """Extract the non-empty raw text of each top-level structured ingredient as ``raw_name``."""
    entries = col("record.ingredients").try_cast("array<struct<text: variant>>")
    texts = transform(entries["text"], string_value)
    return (
        with_parsed_record(df, text_column, "ingredients")
        .select(explode(texts).alias("raw_name"))
        .filter(col("raw_name") != "")
    )


def with_archive_positions(archived_lines: DataFrame) -> DataFrame:
    """Add ``position``, the load order, to archived lines from their file name and line number."""
    return archived_lines.withColumn("position", struct("file_name", "line_no"))


def validate_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Add each line's ``product_code``, ``status`` and a ``record`` with any additional keys."""
    return _validate_records(lines, "line_text", _invalid_line_status(), *keys)


@cache_expression
def _invalid_line_status() -> Column:
    text = col("line_text")
    return (
        when(strip(text) == "", BLANK)
        .when(json_value(text).isNull(), MALFORMED)
        .otherwise(NOT_AN_OBJECT)
    )


@cache_expression
def _document_objects() -> Column:
    return extract_json_objects(col("body"))


def validate_documents(documents: DataFrame) -> DataFrame:
    """Explode documents into one validated row per element.

    Adds ``element_no``, ``raw_json``, ``product_code`` and ``status``. A malformed document
    produces a single ``MALFORMED`` row, and an empty array produces a single ``BLANK`` row.
    """
    use_standard_json(documents.sparkSession)
    elements = (
        with_column_once(documents, "objects", _document_objects())
        .withColumn("is_malformed", col("objects").isNull())
        .select("*", posexplode_outer("objects").alias("index", "raw_json"))
        .drop("body", "objects")
        .withColumns(
            {"element_no": col("index") + 1, "position": struct("position", "index")}
        )
    )
    invalid_status = (
        when(col("is_malformed"), MALFORMED)
        .when(col("index").isNull(), BLANK)
        .otherwise(NOT_AN_OBJECT)
    )
    return _validate_records(elements, "raw_json", invalid_status).drop(
        "is_malformed", "index"
    )


def _validate_records(
    df: DataFrame, text_column: str, invalid_status: Column, *keys: str
) -> DataFrame:
    records = with_parsed_record(df, text_column, "code", *keys)
    records_with_code = with_column_once(
        records, "product_code", _product_code(text_column)
    )
    status = (
        when(col("product_code").isNotNull(), OFFERED)
        .when(col("record").isNotNull(), NO_CODE)
        .otherwise(invalid_status)
    )
    return with_column_once(records_with_code, "status", status)


@cache_expression
def _product_code(text_column: str) -> Column:
    """Return the record's code if it is a non-empty string or non-zero integer, otherwise null."""
    record = col("record")
    is_string = string_value(record["code"]).isNotNull()
    return bind(
        text_field(record, col(text_column), "code"),
        lambda code: when((code != "") & ((code != "0") | is_string), code),
    )


def count_status(*statuses: str) -> Column:
    """Return an aggregate that counts validated rows with any of the given statuses."""
    return count_if(col("status").isin(*statuses))


def load_report(lines: DataFrame) -> DataFrame:
    """Count the total, blank, valid JSON and malformed lines in each file."""
    return (
        validate_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_status(BLANK).alias("blank_count"),
            count_status(OFFERED, NO_CODE, NOT_AN_OBJECT).alias("loaded_count"),
            count_status(MALFORMED).alias("error_count"),
        )
    )


def document_report(documents: DataFrame) -> DataFrame:
    """Flag malformed documents and count each document's elements, in total and with a code."""
    return (
        validate_documents(documents)
        .groupBy("file_name", "source")
        .agg(
            (count_status(MALFORMED) > 0).alias("is_malformed"),
            count_status(OFFERED, NO_CODE, NOT_AN_OBJECT).alias("element_count"),
            count_status(OFFERED).alias("offered"),
        )
    )


def errors_with_line_numbers(lines: DataFrame) -> DataFrame:
    """Return the malformed lines in the output of `read_lines`, each with its ``line_no``.

    The line number is the position within the block plus the line count of the file's preceding
    blocks. Other lines are only counted, so no file is ever sorted or moved to a single partition.
    """
    file_cols = ["file_name", "file_id", "source"]
    block_key = struct(*file_cols, "block_start").alias("block")
    error = when(col("status") == MALFORMED, struct("counter", "line_text"))
    summary = materialize(
        validate_lines(lines)
        .select("position.*", "source", "line_text", "status")
        .groupBy(*file_cols, "block_start", error.alias("error"))
        .agg(F.min("counter").alias("first_counter"), count("*").alias("lines"))
    )
    running_total = F.sum(F.sum("lines")).over(
        Window.partitionBy(*file_cols).orderBy("block_start")
    )
    block_offsets = summary.groupBy(*file_cols, "block_start").agg(
        (running_total - F.sum("lines") - F.min("first_counter") + 1).alias("shift")
    )
    errors = summary.filter(col("error").isNotNull()).select(
        *file_cols, block_key, "error.*"
    )
    return lookup_join(
        errors, block_offsets.select(block_key, "shift"), "block"
    ).select(*file_cols, (col("counter") + col("shift")).alias("line_no"), "line_text")


def first_errors(lines: DataFrame, max_per_file: int = 10) -> DataFrame:
    """Return the first malformed lines of each file read by `read_lines`, with line numbers."""
    error_no = row_number().over(
        Window.partitionBy("file_name", "file_id").orderBy("line_no")
    )
    return (
        errors_with_line_numbers(lines)
        .withColumn("error_no", error_no)
        .filter(col("error_no") <= max_per_file)
        .select("file_name", "line_no", "error_no", "line_text")
    )


def explain_errors(errors: DataFrame) -> DataFrame:
    """Return each malformed line with its ``reason`` and ``error_column`` in the stripped text."""
    diagnostics = errors.withColumn("fault", diagnose_json_error(strip("line_text")))
    return diagnostics.select("file_name", "line_no", "source", "line_text", "fault.*")


def audit_load(lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Count the records per file that lack a code, are already stored, new, or duplicates."""
    code = col("product_code")
    record_count = col("records")
    code_counts = (
        validate_lines(lines)
        .groupBy("file_name", code)
        .agg(count_status(OFFERED, NO_CODE).alias("records"))
    )
    stored = raw_products.select(code, lit(True).alias("is_stored"))
    # Each code is already aggregated to one row per file, which bounds the window partition size.
    first_file = F.min("file_name").over(Window.partitionBy(code))
    joined = code_counts.join(stored, "product_code", "left").withColumn(
        "first_file", first_file
    )

    def count_records_if(condition: Column) -> Column:
        return F.sum(when(condition, record_count).otherwise(0))

    is_new = code.isNotNull() & col("is_stored").isNull()
    inserted_count = count_if(is_new & (col("file_name") == col("first_file")))
    return joined.groupBy("file_name").agg(
        F.sum(record_count).alias("record_count"),
        count_records_if(code.isNull()).alias("no_code"),
        count_records_if(code.isNotNull()).alias("offered"),
        count_records_if(col("is_stored")).alias("already_stored"),
        inserted_count.alias("inserted"),
        (count_records_if(is_new) - inserted_count).alias("repeated"),
    )


def find_dropped_edits(lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Find codes whose skipped duplicates differ from the retained record, and the changed fields.

    A field has changed if and only if it has more than one distinct value across the code's
    records. Two aggregations are therefore enough, with no record-to-record join.
    """
    field_cols = [
        string_value(col("record")[name]).alias(name) for name in EDITABLE_FIELDS
    ]
    incoming = materialize(
        validate_lines(lines, *EDITABLE_FIELDS)
        .filter(col("product_code").isNotNull())
        .groupBy("product_code", *field_cols)
        .agg(count("*").alias("copies"), F.min("position").alias("position"))
    )
    matched = raw_products.join(
        incoming.select("product_code").distinct(), "product_code"
    )
    stored = with_parsed_record(matched, "raw_json", *EDITABLE_FIELDS).select(
        "product_code", *field_cols, lit(1).alias("copies")
    )
    # Stored records have a null position, which sorts first when wrapped in a struct.
    versions = (
        incoming.unionByName(stored, allowMissingColumns=True)
        .groupBy("product_code", *EDITABLE_FIELDS)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("position")).alias("first_seen"),
        )
    )

    def has_changed(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    changed_fields = concat_ws(
        ",", *(when(has_changed(name), name) for name in EDITABLE_FIELDS)
    )
    return (
        versions.groupBy("product_code")
        .agg(
            (F.sum("copies") - 1).alias("skipped_count"),
            (F.sum("copies") - min_by("copies", "first_seen")).alias("edited_count"),
            changed_fields.alias("changed_fields"),
        )
        .filter(col("edited_count") > 0)
    )


def frequent_mentions(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the raw ingredient texts that make up at least ``min_share`` of all mentions.

    Builds fixed-size frequent-items sketches in one pass and merges them in two stages. The error
    in each count is less than ``tolerance`` times the total mentions, so the result may include
    texts whose share is within ``tolerance`` below ``min_share``.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("Expected 0 < tolerance < min_share <= 1")
    # A sketch of size m has an error of at most 3.5 / m of the total. This size keeps the error
    # under half the tolerance, leaving the other half as a margin for the threshold.
    sketch_size = int(8 / tolerance)
    threshold = min_share - tolerance / 2
    partial_sketches = (
        extract_raw_mentions(lines, "line_text")
        .withColumn("lane", spark_partition_id() % _SKETCH_LANES)
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(raw_name, {sketch_size})").alias("sketch"),
            count("*").alias("mentions"),
        )
    )
    # Group by a constant so that empty tasks emit no row; Spark cannot combine zero sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("mentions").alias("mentions"),
    )
    top_k = expr(
        f"approx_top_k_estimate(sketch, {int(1 / (min_share - tolerance)) + 1})"
    )
    return (
        merged_sketch.select("mentions", inline(top_k))
        .filter(col("count") >= col("mentions") * threshold)
        .select(col("item").alias("raw_name"), col("count").alias("estimated_count"))
    )
