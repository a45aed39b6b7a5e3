"""Human-readable summaries of the stored catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from inciscope.operators.joins import lookup_join
from inciscope.operators.numbering import max_id
from inciscope.operators.ratings import join_link_scores, with_ratings
from inciscope.operators.reports import with_product_count
from inciscope.operators.scoring import dictionary_names


def is_new_since(snapshot: DataFrame) -> Column:
    """Flag rows added since an earlier snapshot of the table. Relies on ids being increasing."""
    return (col("id") > max_id(snapshot)).alias("is_new")


def with_link_counts(
    products: DataFrame, links: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add each product's ``link_count`` (0 if none) and any extra aggregates over its links."""
    per_product = links.groupBy(col("product_id").alias("id")).agg(
        count("*").alias("link_count"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return products.join(per_product, "id", "left").fillna(0, "link_count")


def enrich_links(
    links: DataFrame, products: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Add the product's source, code and name, and the ingredient's name, to each link."""
    product_lookup = products.select(
        col("id").alias("product_id"), "source", "code", "product_name"
    )
    named_links = lookup_join(links, dictionary_names(ingredients), "ingredient_id")
    return lookup_join(named_links, product_lookup, "product_id")


def rating_summary(
    products: DataFrame, links: DataFrame, emissions: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each product with its total and classified ingredient counts and its rating."""
    scored_links = join_link_scores(links, emissions, with_unlabelled=True)
    with_counts = with_link_counts(
        products, scored_links, classified_count=count("value")
    )
    return with_ratings(with_counts, ratings).select(
        "code",
        "source",
        "product_name",
        "link_count",
        zeroifnull("classified_count").alias("classified_count"),
        "avg_score",
        "estimated_impact",
    )


def label_totals(
    impacts: DataFrame,
    product_facts: DataFrame,
    ingredient_facts: DataFrame,
    bridge: DataFrame,
) -> DataFrame:
    """Return the impact dimension with product, ingredient and link counts per label."""
    label = col("estimated_impact").alias("impact_label")
    product_counts = product_facts.groupBy(label).agg(count("*").alias("product_count"))
    ingredient_counts = (
        with_product_count(ingredient_facts, bridge)
        .groupBy(label)
        .agg(
            count("*").alias("ingredient_count"),
            F.sum("product_count").alias("link_count"),
        )
    )
    with_counts = impacts.join(product_counts, "impact_label", "left")
    return with_counts.join(ingredient_counts, "impact_label", "left").fillna(0)
