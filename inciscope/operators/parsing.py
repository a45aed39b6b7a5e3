"""Parse raw JSON records into product fields and ingredient mentions.

Each operator parses a record once, extracts only the keys it needs, and never shuffles raw records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    inline,
    left,
    lit,
    posexplode,
    to_json,
    when,
)

from inciscope.functions.expressions import bind, cache_expression, percent
from inciscope.functions.json_values import (
    json_value,
    string_value,
    text_field,
    use_standard_json,
)
from inciscope.functions.lists import LIST_RULES, clean_list
from inciscope.functions.mentions import (
    LABEL_TEXT_FIELDS,
    MENTION_FIELDS,
    mentions,
    structured_mentions,
    label_text_mentions,
)
from inciscope.functions.names import DEFAULT_NAME_RULES, NameRules
from inciscope.functions.quantities import parse_pack_size
from inciscope.functions.text import empty_to_null, strip
from inciscope.operators.feed import extract_raw_mentions, with_parsed_record
from inciscope.operators.joins import lookup_join
from inciscope.operators.rows import with_column_once


def extract_fields(raw: DataFrame) -> DataFrame:
    """Extract descriptive fields from records with a product name, leaving lists as raw text."""
    return _parse_named_records(raw, "quantity", *LIST_RULES).select(
        *_identity_columns(),
        _stripped_field("quantity").alias("quantity_text"),
        *(_field(name).alias(f"{name}_text") for name in LIST_RULES),
    )


def normalize_quantities(raw: DataFrame) -> DataFrame:
    """Parse each record's quantity into ``total_quantity`` and ``unit``."""
    sizes = _parse_records(raw, "quantity").select(
        "raw_product_id", _pack_size().alias("size")
    )
    return sizes.select("raw_product_id", "size.*")


def normalize_list(raw: DataFrame, name: str) -> DataFrame:
    """Return each record's cleaned ``brands``, ``categories`` or ``countries``."""
    return _parse_records(raw, name).select("raw_product_id", _cleaned_list(name))


def count_entry_texts(raw: DataFrame) -> DataFrame:
    """Count the mentions of each distinct top-level structured ingredient text (``raw_name``)."""
    texts = extract_raw_mentions(raw, "raw_json")
    return texts.groupBy("raw_name").agg(count("*").alias("mention_count"))


def explode_text_ingredients(
    raw: DataFrame, rules: NameRules = DEFAULT_NAME_RULES
) -> DataFrame:
    """Explode each record's label text into one ranked row per valid ingredient."""
    return (
        _parse_records(raw, *LABEL_TEXT_FIELDS)
        .select("raw_product_id", inline(label_text_mentions(col("record"), rules)))
        .select("raw_product_id", "rank", "inci_name")
    )


def explode_structured_ingredients(
    raw: DataFrame, rules: NameRules = DEFAULT_NAME_RULES
) -> DataFrame:
    """Explode each record's structured ingredient list into one row per valid entry."""
    return (
        _parse_records(raw, "ingredients")
        .select("raw_product_id", inline(structured_mentions(col("record"), rules)))
        .drop("origin")
    )


def ingredient_mentions(
    raw: DataFrame, rules: NameRules = DEFAULT_NAME_RULES
) -> DataFrame:
    """Return one row per ingredient mention for records with a product name.

    Mentions come from the structured list, falling back to the label text.
    """
    return (
        _parse_named_records(raw, *MENTION_FIELDS)
        .select("raw_product_id", posexplode(_mentions(rules)))
        .select("raw_product_id", (col("pos") + 1).alias("mention_no"), "col.*")
        .drop("entry_no")
    )


def parse_products(raw: DataFrame, rules: NameRules = DEFAULT_NAME_RULES) -> DataFrame:
    """Parse each named record into a cleaned product with an array of ingredient ``mentions``."""
    parsed = _parse_named_records(raw, "quantity", *LIST_RULES, *MENTION_FIELDS).select(
        *_identity_columns(),
        *(_cleaned_list(name) for name in LIST_RULES),
        _stripped_field("quantity").alias("quantity_text"),
        _pack_size().alias("size"),
        _mentions(rules).alias("mentions"),
    )
    return parsed.select("*", "size.*").drop("size")


def field_profile(raw: DataFrame) -> DataFrame:
    """Count records by source, top-level key and JSON type."""
    use_standard_json(raw.sparkSession)
    fields = json_value(col("raw_json")).try_cast("map<string, variant>")
    prefix = col("opening")
    json_type = (
        when(prefix.startswith('"'), "string")
        .when(prefix.startswith("["), "array")
        .when(prefix.startswith("{"), "object")
        .when(prefix.isin("tr", "fa"), "boolean")
        .when(prefix == "nu", "null")
        .otherwise("number")
    )
    profile = (
        raw.select("source", explode(fields).alias("field_name", "value"))
        .select("source", "field_name", left(to_json("value"), lit(2)).alias("opening"))
        .groupBy("source", "field_name", json_type.alias("json_type"))
        .agg(
            count("*").alias("record_count"),
            count_if(prefix.isin('""', "[]", "{}")).alias("empty_count"),
        )
    )
    totals = raw.groupBy("source").agg(count("*").alias("total"))
    return (
        lookup_join(profile, totals, "source")
        .withColumn("pct_of_source", percent("record_count", "total"))
        .drop("total")
    )


def _parse_records(raw: DataFrame, *keys: str) -> DataFrame:
    return with_parsed_record(
        raw.withColumnRenamed("id", "raw_product_id"), "raw_json", *keys
    )


def _parse_named_records(raw: DataFrame, *keys: str) -> DataFrame:
    records = _parse_records(raw, "product_name", *keys)
    records_with_name = with_column_once(
        records, "product_name", _stripped_field("product_name")
    )
    return records_with_name.filter(col("product_name").isNotNull())


def _identity_columns() -> list[Column | str]:
    return [
        "raw_product_id",
        "source",
        col("product_code").alias("code"),
        "product_name",
    ]


@cache_expression
def _field(key: str) -> Column:
    return text_field(col("record"), col("raw_json"), key)


@cache_expression
def _stripped_field(key: str) -> Column:
    return bind(strip(_field(key)), empty_to_null)


@cache_expression
def _cleaned_list(name: str) -> Column:
    return clean_list(_field(name), LIST_RULES[name]).alias(name)


@cache_expression
def _pack_size() -> Column:
    return parse_pack_size(string_value(col("record.quantity")))


@cache_expression
def _mentions(rules: NameRules) -> Column:
    return mentions(col("record"), rules)
