"""Calibrate classifier confidence scores to the probability of expert agreement."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from inciscope.functions.impact import LABELS, impact_value, is_label
from inciscope.operators.joins import lookup_join
from inciscope.operators.reviews import vote_counts
from inciscope.sources.scratch import materialize

_STEP_DDL = "start double, stop double, agreed bigint, examples bigint"
# Number of partitions that one task merges at each level.
_MERGE_FAN_IN = 32
# Bins for the range join: a prediction joins only to the steps that overlap its confidence bin.
_CONFIDENCE_BINS = 4096


def calibrate_confidence(emissions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each labelled prediction's ``calibrated`` confidence using isotonic regression.

    Reviews are aggregated by confidence before fitting. The fit is a step function whose values are
    distinct fractions, so it has at most about n^(2/3) steps for n reviews. Confidence ranges are
    fitted in parallel and then merged hierarchically, entirely on the executors.
    """
    label = col("estimated_impact")
    confidence = col("confidence_score")
    predictions = materialize(
        emissions.filter(is_label(label) & confidence.isNotNull())
        .join(vote_counts(reviews), "ingredient_id", "left")
        .select(
            "ingredient_id",
            confidence,
            zeroifnull("review_count").alias("example_count"),
            get(array(*LABELS), impact_value(label) - 1).alias("agreed"),
        )
    )
    steps = (
        predictions.filter(col("example_count") > 0)
        .groupBy(confidence.alias("start"))
        .agg(F.sum("agreed").alias("agreed"), F.sum("example_count").alias("examples"))
    )
    num_partitions = int(
        emissions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    steps = _pool_adjacent_violators(steps.repartitionByRange("start"))
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _MERGE_FAN_IN)
        steps = _pool_adjacent_violators(
            steps.repartitionByRange(num_partitions, "start")
        )

    steps = materialize(steps)
    is_first = col("start") == steps.select(F.min("start")).scalar()
    start, stop = col("start"), col("stop")
    binned_steps = steps.withColumn(
        "start", when(is_first, float("-inf")).otherwise(start)
    ).withColumn(
        "cell", explode(sequence(_confidence_bin(start), _confidence_bin(stop)))
    )
    return (
        lookup_join(
            predictions.drop("agreed").withColumn("cell", _confidence_bin(confidence)),
            binned_steps,
            "cell",
            "left",
        )
        .filter(start.isNull() | (start <= confidence) & (confidence < stop))
        .select(
            "ingredient_id",
            confidence,
            "example_count",
            (col("agreed") / col("examples")).alias("calibrated"),
        )
    )


def _confidence_bin(confidence: Column) -> Column:
    return floor(least(greatest(confidence, lit(0.0)), lit(1.0)) * _CONFIDENCE_BINS)


def _pool_adjacent_violators(steps: DataFrame) -> DataFrame:
    """Merge adjacent steps in each partition until the agreement rate is strictly increasing."""

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = []
        for batch in batches:
            for start, agreed, examples in zip(*batch.to_pydict().values()):
                while stack and stack[-1][1] * examples >= agreed * stack[-1][2]:
                    start, prev_agreed, prev_examples = stack.pop()
                    agreed = agreed + prev_agreed
                    examples = examples + prev_examples
                stack.append((start, agreed, examples))
        if stack:
            starts, agreed, examples = zip(*stack)
            stops = [*starts[1:], float("inf")]
            yield pa.record_batch(
                {"start": starts, "stop": stops, "agreed": agreed, "examples": examples}
            )

    sorted_steps = steps.select("start", "agreed", "examples").sortWithinPartitions(
        "start"
    )
    return sorted_steps.mapInArrow(pool_partition, _STEP_DDL)
