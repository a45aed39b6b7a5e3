"""Keep the stored product ratings in sync with the stored classifications."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, localtimestamp, struct

from inciscope.operators.joins import lookup_join
from inciscope.operators.ratings import RATING_METHOD, RatingPolicy, rate_products
from inciscope.operators.reviews import latest_verdicts
from inciscope.operators.rows import cached
from inciscope.schema import EMISSIONS, LINKS, PRODUCTS, RATINGS
from inciscope.sources.scratch import materialize
from inciscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REVIEW_METHOD = "expert_review"

# Tolerance for floating-point differences caused by summation order.
_SCORE_TOLERANCE = 1e-12


def load_rating_policy(warehouse: Warehouse) -> RatingPolicy:
    """Return the policy used to compute the stored ratings."""
    return RatingPolicy(warehouse.note(RATINGS) or RatingPolicy.DEFAULT)


def rate(warehouse: Warehouse, policy: RatingPolicy | None = None) -> None:
    """Recompute and overwrite all ratings. Readers see the old ones until the write succeeds.

    The policy is stored with the ratings and applies to later jobs until another is passed here.
    """
    policy = policy or load_rating_policy(warehouse)
    dfs = (warehouse.read(table) for table in (PRODUCTS, LINKS, EMISSIONS))
    warehouse.replace(
        RATINGS, add_rating_metadata(rate_products(*dfs, policy)), policy.value
    )


def refresh_ratings(warehouse: Warehouse) -> None:
    """Run `rate`, unless the warehouse has no ratings that could be stale."""
    if warehouse.note(RATINGS) or not warehouse.read(RATINGS).isEmpty():
        rate(warehouse)


def add_rating_metadata(ratings: DataFrame) -> DataFrame:
    """Add the ``method`` and ``updated_at`` columns to ratings."""
    return ratings.withColumns(
        {"method": lit(RATING_METHOD), "updated_at": localtimestamp()}
    )


def find_affected_products(warehouse: Warehouse, ingredients: DataFrame) -> DataFrame:
    """Return products linked to any given ``ingredient_id``, with their ``changed_links`` count."""
    changed_ids_df = ingredients.select("ingredient_id").distinct()
    links = lookup_join(warehouse.read(LINKS), changed_ids_df, "ingredient_id")
    return links.groupBy("product_id").agg(F.count("*").alias("changed_links"))


def rerate(
    warehouse: Warehouse,
    affected_df: DataFrame,
    links: DataFrame | None = None,
    emissions: DataFrame | None = None,
) -> int:
    """Incrementally recompute the rating of each ``product_id`` in ``affected_df``.

    Ratings are upserted or deleted to match a full `rate`. Only changed ratings are written, and
    their count is returned. ``links`` and ``emissions`` override the stored tables when those are
    about to change.
    """
    links = warehouse.read(LINKS) if links is None else links
    emissions = warehouse.read(EMISSIONS) if emissions is None else emissions
    with cached(affected_df.select("product_id").distinct()) as ids_df:
        # Once Spark knows the id set is small, it can filter the tables without shuffling them.
        count, min_id, max_id = ids_df.agg(
            F.count("*"), F.min("product_id"), F.max("product_id")
        ).first()
        log.info("Rerating %d products", count)
        if not count:
            return 0

        def filter_by_ids(df: DataFrame, key: str = "product_id") -> DataFrame:
            return lookup_join(
                df.filter(col(key).between(min_id, max_id)), ids_df.toDF(key), key
            )

        old_df = filter_by_ids(warehouse.read(RATINGS)).select(
            "product_id", struct("*").alias("old")
        )
        is_unchanged = expr(
            "estimated_impact <=> old.estimated_impact AND classified_links = old.classified_links"
            f" AND abs(coalesce(avg_score, 0) - coalesce(old.avg_score, 0)) <= {_SCORE_TOLERANCE}"
        )
        with cached(filter_by_ids(links.drop("id", "rank"))) as affected_links:
            products = filter_by_ids(warehouse.read(PRODUCTS), "id")
            new_df = rate_products(
                products, affected_links, emissions, load_rating_policy(warehouse)
            )
            changes_df = (
                add_rating_metadata(new_df)
                .join(old_df, "product_id", "full")
                .filter(~is_unchanged.eqNullSafe(True))
            )
            return warehouse.upsert(
                RATINGS, changes_df, deleted=col("estimated_impact").isNull()
            )


def apply_reviews(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Replace each ingredient's label with its latest verdict and rerate the affected products.

    Returns those products with their old and new ratings. Ratings are written before labels, so if
    the job fails in between, a rerun still detects the verdicts as changes and completes it.
    """
    emissions = warehouse.read(EMISSIONS)
    changed_df = materialize(
        latest_verdicts(reviews)
        .withColumnRenamed("verdict", "estimated_impact")
        .join(emissions, ["ingredient_id", "estimated_impact"], "left_anti")
        .withColumns(
            {
                "confidence_score": lit(1.0),
                "method": lit(REVIEW_METHOD),
                "created_at": localtimestamp(),
            }
        )
    )
    merged_df = emissions.join(changed_df, "ingredient_id", "left_anti").unionByName(
        changed_df
    )
    old_ratings = warehouse.read(RATINGS).selectExpr(
        "product_id", "avg_score AS old_score", "estimated_impact AS old_impact"
    )
    affected_df = materialize(
        find_affected_products(warehouse, changed_df).join(
            old_ratings, "product_id", "left"
        )
    )
    rerate(warehouse, affected_df, emissions=merged_df)
    warehouse.upsert(EMISSIONS, changed_df)
    updates = affected_df.join(warehouse.read(RATINGS), "product_id")
    return updates.selectExpr(
        "product_id",
        "changed_links",
        "old_score",
        "coalesce(old_impact, 'unknown') AS old_impact",
        "avg_score AS new_score",
        "estimated_impact AS new_impact",
    )
