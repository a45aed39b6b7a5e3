"""Estimate the impact of unclassified ingredients from co-occurring ingredients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from inciscope.functions.impact import NEUTRAL_VALUE
from inciscope.operators.joins import lookup_join
from inciscope.operators.ratings import join_link_scores
from inciscope.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 3


def propagate_impact(
    links: DataFrame, emissions: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute an ``estimated_score`` for each linked, unlabelled ingredient by label propagation.

    Each iteration sets every product to the mean of its ingredients' values, then every unlabelled
    ingredient to the mean of its products' values. Labelled values never change, so they are
    summed per product once and only the links to unlabelled ingredients are iterated over.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    # Track values as offsets from neutral, so ingredients no label reaches stay exactly neutral.
    scored_links = join_link_scores(links, emissions, with_unlabelled=True)
    product_totals = scored_links.groupBy("product_id").agg(
        count("*").alias("size"),
        zeroifnull(F.sum(col("value") - NEUTRAL_VALUE)).alias("labelled_sum"),
    )
    unlabelled = scored_links.filter(col("value").isNull()).select(
        "product_id", "ingredient_id"
    )
    unlabelled_links = materialize(
        lookup_join(unlabelled, product_totals, "product_id")
    )

    offsets = _average_product_means(unlabelled_links.withColumn("open_sum", lit(0.0)))
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            offsets = materialize(offsets)
        offset_sums = (
            lookup_join(unlabelled_links, offsets, "ingredient_id")
            .groupBy("product_id")
            .agg(F.sum("offset").alias("open_sum"))
        )
        offsets = _average_product_means(
            lookup_join(unlabelled_links, offset_sums, "product_id")
        )
    score = col("offset") + NEUTRAL_VALUE
    return offsets.select(
        "ingredient_id", "product_count", score.alias("estimated_score")
    )


def _average_product_means(unlabelled_links: DataFrame) -> DataFrame:
    product_mean = (col("labelled_sum") + col("open_sum")) / col("size")
    return unlabelled_links.groupBy("ingredient_id").agg(
        count("*").alias("product_count"), avg(product_mean).alias("offset")
    )
