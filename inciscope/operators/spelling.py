"""Detect spelling variants and typos in the ingredient dictionary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    min_by,
    overlay,
    posexplode_outer,
    sequence,
    sort_array,
    sqrt,
    substr,
    when,
    xxhash64,
)

from inciscope.functions.text import find_all_matches, normalize_name
from inciscope.operators.components import connected_components
from inciscope.operators.joins import lookup_join
from inciscope.operators.rows import repartition_small_scan
from inciscope.sources.scratch import materialize

# Shorter names that differ by one letter are usually different substances.
MIN_TYPO_LENGTH = 8

_MIN_PIECE_LENGTH = 64


def variant_spellings(ingredients: DataFrame) -> DataFrame:
    """Return each normalized name that has multiple spellings, with the list of variants."""
    return (
        _with_normal_forms(ingredients)
        .filter(col("form") != "")
        .groupBy(col("form").alias("normalized_name"))
        .agg(
            count("*").alias("variant_count"),
            sort_array(collect_list("inci_name")).alias("variants"),
        )
        .filter(col("variant_count") > 1)
    )


def build_survivor_mapping(ingredients: DataFrame) -> DataFrame:
    """Map each duplicate ``ingredient_id`` to ``survivor_id``, the lowest id among its variants."""
    names = _with_normal_forms(ingredients)
    return (
        lookup_join(names, _distinct_forms(names), "form")
        .filter(col("id") != col("form_id"))
        .select(col("id").alias("ingredient_id"), col("form_id").alias("survivor_id"))
    )


def remap_links(links: DataFrame, survivor_mapping: DataFrame) -> DataFrame:
    """Remap links to the surviving ingredient ids and deduplicate, keeping the oldest link."""
    return (
        lookup_join(links, survivor_mapping, "ingredient_id", "left")
        .groupBy(
            "product_id",
            coalesce("survivor_id", "ingredient_id").alias("ingredient_id"),
        )
        .agg(
            F.min("id").alias("id"),
            min_by("percentage_estimated", "id").alias("percentage_estimated"),
            min_by("rank", "id").alias("rank"),
            count("*").alias("merged_links"),
        )
    )


def spelling_clusters(ingredients: DataFrame) -> DataFrame:
    """Cluster ingredients transitively connected by spelling variants and single-edit typos."""
    names = _with_normal_forms(ingredients)
    forms = materialize(_distinct_forms(names))
    components = connected_components(_typo_edges(forms)).toDF("form_id", "root")
    clusters = forms.join(components, "form_id", "left").select(
        "form", "spellings", coalesce("root", "form_id").alias("cluster_id")
    )
    sizes = clusters.groupBy("cluster_id").agg(F.sum("spellings").alias("cluster_size"))
    return lookup_join(
        names, lookup_join(clusters, sizes, "cluster_id"), "form", "left"
    ).select(
        col("id").alias("ingredient_id"),
        coalesce("cluster_id", "id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _with_normal_forms(ingredients: DataFrame) -> DataFrame:
    return ingredients.select(
        "id", "inci_name", normalize_name("inci_name").alias("form")
    )


def _distinct_forms(names: DataFrame) -> DataFrame:
    return (
        names.groupBy("form")
        .agg(F.min("id").alias("form_id"), count("*").alias("spellings"))
        .filter(col("form") != "")
    )


def _typo_edges(forms: DataFrame) -> DataFrame:
    """Build enough edges to connect all forms at edit distance 1, without pairwise comparison.

    Uses symmetric deletion: each form emits itself and each of its single-letter deletions as keys.
    Forms with the same key and deletion position differ by a substitution, and are linked to their
    lowest id. A form equal to that key differs from them by a deletion. Digits are never deleted,
    so linked forms have the same digits. A key is shared by at most one form per position and
    letter of the alphabet, which bounds skew regardless of dictionary size.
    """
    position, segment = col("place"), col("piece")
    letters = when(col("is_shorter"), array()).otherwise(
        find_all_matches(segment, "(?s).")
    )
    deletion_variant = coalesce(overlay(segment, lit(""), position + 1, 1), segment)
    hashes = (hash_fn("context", deletion_variant) for hash_fn in (xxhash64, F.hash))
    deletion_keys = (
        _split_into_segments(
            repartition_small_scan(forms.filter(length("form") >= MIN_TYPO_LENGTH))
        )
        .select(
            "form_id",
            "context",
            segment,
            posexplode_outer(letters).alias("place", "letter"),
        )
        .filter(position.isNull() | col("letter").rlike(r"\P{Nd}"))
        # Replace the text with a 96-bit hash so that shuffled rows have a small, fixed size.
        .select("form_id", position, *hashes)
        .toDF("form_id", "place", "high_bits", "low_bits")
    )
    # The shorter form has a null position, so it sorts first.
    window = Window.partitionBy("high_bits", "low_bits").orderBy(position)
    shorter_id = F.min(when(position.isNull(), col("form_id"))).over(window)
    substitution_id = F.min("form_id").over(window.rangeBetween(0, 0))
    return deletion_keys.select(
        "form_id", coalesce(shorter_id, substitution_id).alias("neighbour_id")
    )


def _split_into_segments(forms: DataFrame) -> DataFrame:
    """Split each form into candidate edit segments, as both the longer and shorter form of a pair.

    ``context`` is a hash of all text outside the segment. Most names fit in one segment; for very
    long names, segmenting avoids rehashing the full text for every letter.
    """
    start = col("start")
    length_diff = col("is_shorter").cast("int")
    longer_length = length("form") + length_diff
    step = greatest(lit(_MIN_PIECE_LENGTH), sqrt(longer_length).cast("int"))
    end = start + step - length_diff
    prefix = left("form", start)
    suffix = substr("form", end + 1)
    return (
        forms.withColumn("is_shorter", explode(lit([False, True])))
        .withColumn("start", explode(sequence(lit(0), longer_length - 1, step)))
        .withColumn("piece", substr("form", start + 1, end - start))
        .withColumn("context", xxhash64(prefix, start, suffix))
    )
