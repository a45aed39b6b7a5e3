"""Flattening of arbitrarily nested ingredient lists."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    format_string,
    lit,
    posexplode,
    when,
)

from inciscope.functions.json_text import MAX_DEPTH, is_too_deep
from inciscope.functions.json_values import first_non_empty_string
from inciscope.functions.text import strip
from inciscope.operators.feed import with_parsed_record
from inciscope.sources.scratch import materialize

_ENTRIES_DDL = "array<struct<text: variant, id: variant, ingredients: variant>>"


def flatten_blends(raw: DataFrame, levels_per_pass: int = 8) -> DataFrame:
    """Return one row per entry at any depth, with its path, top-level blend and leaf flag.

    The first pass explodes the top level, where most entries are leaves. Only entries with children
    continue, several levels per shuffle-free pass, so a few deep records do not slow down the rest.
    Raises an error if a record exceeds Spark's parsing depth limit of about 500 nested blends.
    """
    if levels_per_pass < 1:
        raise ValueError("levels_per_pass must be at least 1")
    null_string = lit(None).cast("string")
    depth_error = format_string(
        f"Raw product %d nests over {MAX_DEPTH} levels deep", "id"
    )
    validated = raw.filter(
        assert_true(~is_too_deep(strip("raw_json")), depth_error).isNull()
    )
    entries = with_parsed_record(validated, "raw_json", "ingredients").select(
        col("id").alias("raw_product_id"),
        null_string.alias("entry_path"),
        lit(0).alias("depth"),
        null_string.alias("raw_name"),
        null_string.alias("blend_name"),
        lit(False).alias("is_leaf"),
        col("record.ingredients").try_cast(_ENTRIES_DDL).alias("unopened"),
    )
    flattened = []
    while True:
        levels = levels_per_pass if flattened else 1
        entries = materialize(_explode_levels(entries, levels).filter(col("depth") > 0))
        is_flattened = col("is_leaf") | col("unopened").isNull()
        flattened.append(entries.filter(is_flattened).drop("unopened"))
        entries = entries.filter(~is_flattened)
        if entries.isEmpty():
            return reduce(DataFrame.unionByName, flattened)


def _explode_levels(entries: DataFrame, levels: int) -> DataFrame:
    """Explode ``levels`` nesting levels, each emitting the parent (position 0) and its children."""
    position = col("position")
    child = col("part")
    depth = col("depth")
    is_child = position > 0
    parent_and_children = concat(array(lit(None)), coalesce("unopened", array()))
    exploded = posexplode(parent_and_children).alias("position", "part")
    next_level_columns = {
        "entry_path": concat_ws(
            ".", "entry_path", when(is_child, position.cast("string"))
        ),
        "depth": depth + is_child.cast("int"),
        "raw_name": when(
            is_child, first_non_empty_string(child["text"], child["id"])
        ).otherwise(col("raw_name")),
        "blend_name": when(is_child & (depth == 1), col("raw_name")).otherwise(
            col("blend_name")
        ),
        "unopened": child["ingredients"].try_cast(_ENTRIES_DDL),
    }
    has_children = exists("unopened", lambda entry: entry.isNotNull()).eqNullSafe(True)
    is_leaf = when(is_child, ~has_children).otherwise(col("is_leaf"))
    for _ in range(levels):
        entries = (
            entries.select("*", exploded)
            .filter(~is_child | child.isNotNull())
            .withColumns(next_level_columns)
            .withColumn("is_leaf", is_leaf)
            .drop("position", "part")
        )
    return entries
