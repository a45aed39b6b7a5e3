"""Predict a product's category from its ingredients."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from inciscope.functions.lists import members
from inciscope.learning.holdout import TEST, TRAIN, in_split, fraction_true, split
from inciscope.learning.voting import predict_by_vote
from inciscope.operators.joins import lookup_join
from inciscope.operators.numbering import with_global_row_number
from inciscope.operators.rows import row_count
from inciscope.sources.scratch import materialize

log = logging.getLogger(__name__)

# Pseudo-count of uninformative products that shrinks each ingredient's votes towards zero.
_SMOOTHING = 20
# Votes are fixed-point multiples of this unit, which makes their sum order-independent. A vote is
# between -1 and 1, so the scaled value fits in an int.
_VOTE_UNIT = 1e-9


def predict_categories(
    products: DataFrame, links: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return a ``predicted_category`` for every linked product, and the test set hit rate.

    An ingredient's vote for a category is the category's frequency among its products minus the
    overall frequency, so ubiquitous ingredients such as water carry almost no weight. Every link
    votes on each category its ingredient appeared in, however small the weight. Ties are broken by
    ascending category name.
    """
    categories = col("categories")
    formulas = links.groupBy("product_id").agg(
        collect_list("ingredient_id").alias("formula")
    )
    linked_products = materialize(
        products.select(
            col("id").alias("product_id"), members(categories).alias("categories")
        )
        .join(formulas, "product_id")
        .withColumn("split", split(size(categories) > 0, "product_id"))
    )
    train = linked_products.filter(in_split(TRAIN))
    counts = (
        train.select(explode(categories).alias("category")).groupBy("category").count()
    )
    category_counts = materialize(with_global_row_number(counts, ["category"], "place"))

    scoring_input = linked_products.withColumn(
        "categories", when(in_split(TEST), categories)
    )
    winners = predict_by_vote(scoring_input, _fit_vote_weights(train, category_counts))
    category_lookup = category_counts.select(col("place").alias("winner"), "category")
    most_frequent = category_counts.select(
        min_by("category", struct(-col("count"), "category"))
    ).scalar()
    predicted = coalesce("category", most_frequent)
    predictions = materialize(
        lookup_join(winners, category_lookup, "winner", "left").select(
            "product_id", "split", predicted.alias("predicted_category"), categories
        )
    )
    is_hit = array_contains(categories, col("predicted_category"))
    hit_rate = predictions.filter(in_split(TEST)).agg(fraction_true(is_hit)).first()[0]
    log.info("Category model: test hit rate %s", hit_rate)
    return predictions.drop("categories"), hit_rate


def _fit_vote_weights(train: DataFrame, category_counts: DataFrame) -> DataFrame:
    cooccurrences = (
        train.select(explode("formula").alias("ingredient_id"), "categories")
        .select("ingredient_id", posexplode("categories").alias("index", "category"))
        .groupBy("ingredient_id", "category")
        # "first" counts a product only under its first category, so it sums to the usage count.
        .agg(count("*").alias("together"), count_if(col("index") == 0).alias("first"))
    )
    usage_count = F.sum("first").over(Window.partitionBy("ingredient_id"))
    weight = (col("together") - usage_count * col("count") / row_count(train)) / (
        usage_count + _SMOOTHING
    )
    return lookup_join(cooccurrences, category_counts, "category").select(
        "ingredient_id",
        col("place").cast("int").alias("candidate"),
        (weight / _VOTE_UNIT).cast("int").alias("vote"),
    )
