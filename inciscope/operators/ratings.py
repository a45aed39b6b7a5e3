"""Rate products by the weighted mean impact of their ingredients.

The three rating policies differ only in how they weight missing percentages and unlabelled
ingredients. All are derived from the same per-product sums, which Spark pre-aggregates before the
shuffle. This avoids a window over each product's links and lets the policies share one pass.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from inciscope.functions.expressions import percent
from inciscope.functions.impact import (
    LABELS,
    NEUTRAL_VALUE,
    UNCLASSIFIED,
    UNKNOWN,
    impact_band,
    impact_value,
    is_label,
)
from inciscope.operators.joins import hot_key_lookup_join
from inciscope.operators.rows import explode_records, row_count

RATING_METHOD = "weighted_ingredient_aggregation"
SWEEP_PERCENTS = (0, 50, 60, 70, 80, 90)


class RatingPolicy(Enum):
    """Policy for weighting missing percentages and unlabelled ingredients.

    DEFAULT ignores unlabelled ingredients and uses a weight of 1 for a missing percentage.
    EQUAL_SHARE, the offline policy, uses 1/n, where n is the number of labelled links. NEUTRAL
    uses 1/n, where n counts all links, and gives unlabelled ingredients the value 1.5.
    """

    DEFAULT = "default"
    EQUAL_SHARE = "equal_share"
    NEUTRAL = "neutral"


def labelled_ingredients(emissions: DataFrame) -> DataFrame:
    """Return the ``value`` and ``confidence`` of ingredients labelled low, medium or high."""
    label = col("estimated_impact")
    return emissions.filter(is_label(label)).select(
        "ingredient_id",
        impact_value(label).alias("value"),
        coalesce("confidence_score", lit(0.0)).alias("confidence"),
    )


def join_link_scores(
    links: DataFrame, emissions: DataFrame, with_unlabelled: bool = False
) -> DataFrame:
    """Join each link to its ingredient's ``value`` and ``confidence``.

    Links to unlabelled ingredients are dropped unless ``with_unlabelled`` is set.
    """
    how = "left" if with_unlabelled else "inner"
    return hot_key_lookup_join(
        links, labelled_ingredients(emissions), "ingredient_id", how
    )


def link_weight() -> Column:
    """Return a link's weight under the default policy."""
    return coalesce("percentage_estimated", lit(1.0))


def rate_formulas(
    links: DataFrame, emissions: DataFrame, policy: RatingPolicy = RatingPolicy.DEFAULT
) -> DataFrame:
    """Compute avg_score, estimated_impact and classified_links for each product id in ``links``.

    Formulas without a score are omitted, except under NEUTRAL, where they are ``unclassified``.
    """
    sums = _formula_sums(
        links, emissions, with_unlabelled=policy is RatingPolicy.NEUTRAL
    )
    scored = sums.select(
        "product_id", _score(policy).alias("avg_score"), "classified_links"
    )
    score = col("avg_score")
    if policy is not RatingPolicy.NEUTRAL:
        scored = scored.filter(score.isNotNull())
    band = coalesce(impact_band(score), lit(UNCLASSIFIED))
    return scored.select(
        "product_id", score, band.alias("estimated_impact"), "classified_links"
    )


def rate_products(
    products: DataFrame,
    links: DataFrame,
    emissions: DataFrame,
    policy: RatingPolicy = RatingPolicy.DEFAULT,
) -> DataFrame:
    """Return the `rate_formulas` results for products flagged as having ingredients."""
    return _filter_flagged_products(rate_formulas(links, emissions, policy), products)


def with_ratings(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add avg_score and impact band to every product, defaulting to null and ``unknown``.

    ``ratings`` is the stored table or the result of `rate_formulas`. The output is keyed by
    ``product_id`` and is the base dataset for reports.
    """
    has_ingredients = col("has_ingredients")
    joined = products.withColumnRenamed("id", "product_id").join(
        ratings.select("product_id", "avg_score", "estimated_impact"),
        "product_id",
        "left",
    )
    band = col("estimated_impact")
    return joined.withColumns(
        {
            "avg_score": when(has_ingredients, col("avg_score")),
            "estimated_impact": when(has_ingredients & is_label(band), band).otherwise(
                UNKNOWN
            ),
        }
    )


def compare_policies(
    products: DataFrame, links: DataFrame, emissions: DataFrame
) -> DataFrame:
    """Count products by the combination of bands assigned by the three policies."""

    def assign_band(policy: RatingPolicy) -> Column:
        is_eligible = (
            lit(True) if policy is RatingPolicy.EQUAL_SHARE else col("has_ingredients")
        )
        band = when(is_eligible, impact_band(col(policy.value)))
        return coalesce(band, lit(UNKNOWN)).alias(f"{policy.value}_band")

    scores = _formula_sums(links, emissions, with_unlabelled=True).select(
        col("product_id").alias("id"),
        *(_score(policy).alias(policy.value) for policy in RatingPolicy),
    )
    return (
        products.join(scores, "id", "left")
        .groupBy(*map(assign_band, RatingPolicy))
        .agg(count("*").alias("product_count"))
        .withColumn("pct_of_products", percent("product_count", row_count(products)))
    )


def sweep_thresholds(
    products: DataFrame,
    links: DataFrame,
    emissions: DataFrame,
    thresholds: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Count retained ingredients and rated products per band at each confidence threshold.

    Thresholds are percentages. The links are joined and grouped once, with a pair of sums for
    each threshold.
    """

    def meets_threshold(threshold: int) -> Column:
        return col("confidence") >= threshold / 100

    def compute_score(threshold: int) -> Column:
        return _weighted_mean(
            when(meets_threshold(threshold), link_weight()), col("value")
        )

    scores = (
        join_link_scores(links, emissions)
        .groupBy("product_id")
        .agg(
            *(
                compute_score(threshold).alias(f"score_{threshold}")
                for threshold in thresholds
            )
        )
    )
    band = impact_band(col("score"))
    band_counts = (
        _filter_flagged_products(scores, products)
        .select(
            explode_records(
                {"threshold_pct": t, "score": col(f"score_{t}")} for t in thresholds
            )
        )
        .groupBy("threshold_pct")
        .agg(
            count("score").alias("rated_count"),
            *(count_if(band == label).alias(f"{label}_count") for label in LABELS),
        )
    )
    ingredient_counts = labelled_ingredients(emissions).select(
        explode_records(
            {"threshold_pct": t, "ingredient_count": count_if(meets_threshold(t))}
            for t in thresholds
        )
    )
    return ingredient_counts.join(band_counts, "threshold_pct", "left").fillna(0)


def reformulation_opportunities(
    products: DataFrame, links: DataFrame, emissions: DataFrame
) -> DataFrame:
    """Find the ingredient whose low-impact replacement most lowers each rated product's score."""
    gain = link_weight() * (col("value") - 1)
    formulas = (
        join_link_scores(links, emissions)
        .groupBy("product_id")
        .agg(
            min_by("ingredient_id", struct(-gain, "ingredient_id")).alias(
                "ingredient_id"
            ),
            _score_from_excess(F.sum(gain), F.sum(link_weight())).alias("avg_score"),
            _score_from_excess(F.sum(gain) - F.max(gain), F.sum(link_weight())).alias(
                "new_score"
            ),
            F.max(gain).alias("gain"),
        )
    )
    return _filter_flagged_products(formulas.filter(col("gain") > 0), products).select(
        "product_id",
        "ingredient_id",
        "avg_score",
        impact_band(col("avg_score")).alias("estimated_impact"),
        "new_score",
        impact_band(col("new_score")).alias("new_impact"),
    )


def rating_reliability(
    products: DataFrame, links: DataFrame, emissions: DataFrame
) -> DataFrame:
    """Compute each formula's labelled share of weight, score bounds and mean confidence.

    The bounds assume that the unlabelled ingredients are either all low or all high impact.
    """
    weight, value = link_weight(), col("value")
    labelled_weight = F.sum(when(value.isNotNull(), weight).otherwise(0.0))
    formulas = (
        join_link_scores(links, emissions, with_unlabelled=True)
        .groupBy("product_id")
        .agg(
            (try_divide(labelled_weight, F.sum(weight)) * 100).alias("classified_pct"),
            _weighted_mean(weight, coalesce(value, lit(1))).alias("min_score"),
            _weighted_mean(weight, coalesce(value, lit(3))).alias("max_score"),
            try_divide(F.sum(weight * col("confidence")), labelled_weight).alias(
                "avg_confidence"
            ),
        )
    )
    return _filter_flagged_products(
        formulas.filter(col("min_score").isNotNull()), products
    )


def _filter_flagged_products(
    product_metrics: DataFrame, products: DataFrame
) -> DataFrame:
    flagged_ids = products.filter("has_ingredients").select(
        col("id").alias("product_id")
    )
    # An inner join is not pushed below the aggregation, so it runs on one row per product.
    return product_metrics.join(flagged_ids, "product_id")


def _score_from_excess(excess: Column, weight: Column) -> Column:
    """Compute a score from the weighted excess over 1. Unlike a plain mean, it stays in [1, 3]."""
    return 1 + try_divide(excess, weight)


def _weighted_mean(weight: Column, value: Column) -> Column:
    return _score_from_excess(F.sum(weight * (value - 1)), F.sum(weight))


def _formula_sums(
    links: DataFrame, emissions: DataFrame, with_unlabelled: bool
) -> DataFrame:
    """Compute per-product sums separately for links with stated and missing percentages."""
    stated_pct = coalesce("percentage_estimated", lit(0.0))
    is_pct_missing = col("percentage_estimated").isNull().cast("int")
    is_labelled = col("value").isNotNull().cast("int")
    excess = coalesce(col("value") - 1, lit(0))
    return (
        join_link_scores(links, emissions, with_unlabelled)
        .groupBy("product_id")
        .agg(
            count("*").alias("links"),
            count("value").alias("classified_links"),
            F.sum(stated_pct * is_labelled).alias("stated"),
            F.sum(stated_pct * excess).alias("stated_excess"),
            F.sum(stated_pct * (1 - is_labelled)).alias("stated_unlabelled"),
            F.sum(is_pct_missing * is_labelled).alias("gaps"),
            F.sum(is_pct_missing * excess).alias("gaps_excess"),
            F.sum(is_pct_missing * (1 - is_labelled)).alias("gaps_unlabelled"),
        )
    )


def _score(policy: RatingPolicy) -> Column:
    missing_pct_divisor = {
        RatingPolicy.DEFAULT: lit(1),
        RatingPolicy.EQUAL_SHARE: col("classified_links"),
        RatingPolicy.NEUTRAL: col("links"),
    }[policy]

    def weighted_sum(suffix: str = "") -> Column:
        return col(f"stated{suffix}") + try_divide(f"gaps{suffix}", missing_pct_divisor)

    if policy is not RatingPolicy.NEUTRAL:
        return _score_from_excess(weighted_sum("_excess"), weighted_sum())
    unlabelled = weighted_sum("_unlabelled")
    score = _score_from_excess(
        weighted_sum("_excess") + (NEUTRAL_VALUE - 1) * unlabelled,
        weighted_sum() + unlabelled,
    )
    return when(col("classified_links") > 0, score)
