"""Sample products for expert review and aggregate the verdicts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    lower,
    max_by,
    md5,
    row_number,
    struct,
    trim,
)

from inciscope.functions.impact import LABELS, best_label, is_label


def review_sample(
    rated_products: DataFrame, size: int = 100, seed: int = 42
) -> DataFrame:
    """Sample high-impact products deterministically by hashing the seed and product key."""
    sort_columns = ["lot", "product_id"]
    sample = (
        rated_products.filter(col("estimated_impact") == "high")
        .withColumn("lot", md5(concat_ws(":", lit(str(seed)), "source", "code")))
        .orderBy(*sort_columns)
        .limit(size)
    )
    sample_no = row_number().over(Window.orderBy(*sort_columns)).alias("sample_no")
    return sample.select("product_id", sample_no, "code", "product_name", "avg_score")


def normalize_verdicts(reviews: DataFrame) -> DataFrame:
    """Trim and lowercase expert labels into ``verdict``, keeping only low, medium and high."""
    return reviews.select(
        "review_id",
        "ingredient_id",
        "reviewed_at",
        lower(trim("expert_label")).alias("verdict"),
    ).filter(is_label(col("verdict")))


def vote_counts(reviews: DataFrame) -> DataFrame:
    """Return each ingredient's ``review_count`` and votes per label, after deduplicating reviews."""
    return (
        normalize_verdicts(reviews)
        .select("review_id", "ingredient_id", "verdict")
        .distinct()
        .groupBy("ingredient_id")
        .agg(
            count("*").alias("review_count"),
            *(count_if(col("verdict") == label).alias(label) for label in LABELS),
        )
    )


def majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the ingredients with a strict majority verdict, exposed as ``expert_label``."""
    return (
        vote_counts(reviews)
        .select(
            "ingredient_id",
            best_label(LABELS).alias("expert_label"),
            "review_count",
            greatest(*LABELS).alias("votes"),
        )
        .filter(col("votes") * 2 > col("review_count"))
    )


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` for each reviewed ingredient."""
    latest = max_by("verdict", struct("reviewed_at", "review_id"))
    return (
        normalize_verdicts(reviews)
        .groupBy("ingredient_id")
        .agg(latest.alias("verdict"))
    )


def review_discrepancies(reviews: DataFrame, emissions: DataFrame) -> DataFrame:
    """Return the ingredients whose stored label differs from the experts' majority verdict."""
    label = col("estimated_impact")
    model_labels = emissions.filter(is_label(label)).select(
        "ingredient_id", label.alias("model_label"), "confidence_score"
    )
    reviewed = model_labels.join(majority_verdicts(reviews), "ingredient_id")
    return reviewed.filter(col("model_label") != col("expert_label"))
