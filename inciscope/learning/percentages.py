"""Impute undisclosed percentages from the order of ingredients on product labels."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, floor, lit, log2, rint

from inciscope.learning.holdout import TEST, TRAIN, in_split, split
from inciscope.operators.joins import lookup_join
from inciscope.sources.scratch import materialize

log = logging.getLogger(__name__)

# Log-scale bins for lengths and ranks keep small values distinct and pool sparse large ones.
_BINS_PER_DOUBLING = 8
# Medians are computed from a histogram with this many buckets per percentage point.
_STEPS_PER_PERCENT = 50


@dataclass(frozen=True)
class HoldoutMae:
    """Test set mean absolute error of the model and of the equal-share baseline."""

    model: float | None
    equal_share: float | None


def impute_percentages(links: DataFrame) -> tuple[DataFrame, HoldoutMae]:
    """Return a ``predicted_percentage`` for every link, and the test set mean absolute error.

    Labels list ingredients by descending percentage. The estimate is the median percentage of the
    training links in the same rank and list length bin, since the median minimises absolute error.
    Bins with no training data fall back to an equal share.
    """
    actual = col("percentage_estimated")
    length = col("length")
    lengths = links.groupBy("product_id").agg(count("*").alias("length"))
    binned_links = materialize(
        lookup_join(links, lengths, "product_id")
        .withColumn("split", split(actual.isNotNull(), "product_id"))
        .withColumn(
            "cell", _log_bin(length) * 1024 + coalesce(_log_bin("rank"), lit(-1))
        )
        .drop("id", "rank")
    )
    medians = materialize(_compute_medians(binned_links.filter(in_split(TRAIN))))
    predicted = coalesce("median", 100 / length)
    estimates = lookup_join(binned_links, medians, "cell", "left")

    mae_exprs = (
        avg(F.abs(estimate - actual)) for estimate in (predicted, 100 / length)
    )
    mae = HoldoutMae(*estimates.filter(in_split(TEST)).agg(*mae_exprs).first())
    log.info("%s", mae)
    columns = (
        "product_id",
        "ingredient_id",
        "split",
        predicted.alias("predicted_percentage"),
    )
    return estimates.select(*columns), mae


def _log_bin(value: Column | str) -> Column:
    """Return the log-scale bin: below 512 for positive 64-bit integers, null if not positive."""
    return floor(log2(value) * _BINS_PER_DOUBLING + 0.5)


def _compute_medians(train: DataFrame) -> DataFrame:
    """Compute medians from a histogram, which is partition-independent unlike a quantile sketch."""
    bucket = (
        rint(col("percentage_estimated") * _STEPS_PER_PERCENT).cast("int").alias("step")
    )
    window = Window.partitionBy("cell")
    reaches_median = F.sum("count").over(window.orderBy("step")) * 2 >= F.sum(
        "count"
    ).over(window)
    return (
        train.groupBy("cell", bucket)
        .count()
        .withColumn("reaches_half", reaches_median)
        .filter("reaches_half")
        .groupBy("cell")
        .agg((F.min("step") / _STEPS_PER_PERCENT).alias("median"))
    )
