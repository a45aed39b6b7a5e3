"""Test the physical plan properties that determine whether the jobs scale on a cluster."""

import re

import pytest
from pyspark.sql.functions import avg, count, spark_partition_id

from inciscope import Snapshot
from inciscope.operators.joins import lookup_join, tiled_join
from inciscope.operators.parsing import parse_products
from inciscope.operators.ratings import RatingPolicy, rate_formulas
from inciscope.plans import (
    classification,
    parsing,
    publishing,
    quality,
    ratings,
    reports,
)
from inciscope.schema import RAW_PRODUCTS
from tests.support import assert_matches_sql, track_computed_rows, override_spark_conf

# Lower Spark's thresholds so that test data is treated as skewed and too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_final_plan(spark, df, capsys):
    df.collect()
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def max_partition_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def links(spark):
    """Return skewed product-ingredient links, a third of which reference the same ingredient."""
    return spark.range(300_000, numPartitions=16).selectExpr(
        "id DIV 3 AS product_id",
        "if(id % 3 = 0, 0, id % 5000) AS ingredient_id",
        "id % 97 + 0.5D AS percentage_estimated",
    )


def test_chained_lookup_joins_against_aggregate_split_hot_key(spark, links):
    usage = links.groupBy("ingredient_id").agg(count("*").alias("uses"))
    with override_spark_conf(spark, LARGE_SCALE_CONF):
        baseline_df = links.join(usage, "ingredient_id").where("product_id + uses > 0")
        first_join_df = lookup_join(links, usage, "ingredient_id")
        second_join_df = lookup_join(
            first_join_df, usage.toDF("ingredient_id", "again"), "ingredient_id"
        )
        assert max_partition_share(baseline_df) > 0.33
        assert (
            max_partition_share(second_join_df.where("product_id + uses + again > 0"))
            < 0.1
        )


@pytest.mark.parametrize("policy", RatingPolicy)
def test_rating_uses_skew_join_and_no_window(spark, links, policy, capsys):
    emissions = spark.range(5000).selectExpr(
        "id AS ingredient_id", "'low' AS estimated_impact", "1D AS confidence_score"
    )
    with override_spark_conf(spark, LARGE_SCALE_CONF):
        avg_score_df = rate_formulas(links, emissions, policy).agg(avg("avg_score"))
        plan = get_final_plan(spark, avg_score_df, capsys)
    assert "skew=true" in plan
    assert "Window" not in plan


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ratings.product_impact_equal_share, ratings.PRODUCT_IMPACT_EQUAL_SHARE_SQL),
        (ratings.rating_reliability, ratings.RATING_RELIABILITY_SQL),
    ],
    ids=["inner", "left"],
)
def test_broadcasting_only_hot_keys_preserves_all_links(
    spark, data_dir, query, sql, monkeypatch
):
    monkeypatch.setattr("inciscope.operators.joins.BROADCAST_FILE_BYTES", 0)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = query(spark, data_dir)
        assert any("intermediate" in file for file in result.inputFiles())
        assert_matches_sql(result, data_dir, sql)


def test_tiled_join_distributes_all_hot_key_matches_across_partitions(spark):
    left = spark.range(3000).selectExpr("if(id < 1500, 0, id) AS key", "id AS a")
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "16"}):
        pairs = tiled_join(left, left.toDF("key", "b"), "key", "a", tile_rows=10)
        assert pairs.count() == pairs.distinct().count() == 1500 * 1500 + 1500
        assert max_partition_share(pairs) < 0.2


def test_tiled_join_detects_hot_keys_in_one_pass(spark):
    df = spark.range(100).selectExpr("0L AS key", "id AS a")
    left, row_counter = track_computed_rows(df)
    tiled_join(left, df.toDF("key", "b"), "key", "a", tile_rows=10)
    assert row_counter.value == 100


def test_records_are_parsed_once_without_shuffle(spark, sample_dir, capsys):
    parsed_df = parse_products(Snapshot(spark, sample_dir).read(RAW_PRODUCTS))
    plan = get_final_plan(spark, parsed_df, capsys)
    assert plan.count("from_json(ArrayType") == 1
    assert "Exchange" not in plan


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    plan = get_final_plan(spark, reports.executive_kpis(spark, sample_dir), capsys)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "id:bigint,has_ingredients:boolean",
        "ingredient_id:bigint,estimated_impact:string",
        "product_id:bigint,ingredient_id:bigint,percentage_estimated:double",
    ]
    assert "PushedFilters: [In(estimated_impact" in plan


def test_top_brands_applies_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_final_plan(spark, reports.top_brands(spark, sample_dir), capsys)
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        parsing.ingredient_mentions,
        parsing.raw_field_profile,
        classification.score_ingredients,
        ratings.policy_comparison,
        ratings.threshold_sweep,
        publishing.products_co2,
        reports.impact_cube,
        reports.product_drillthrough,
        quality.sanity_checks,
    ],
)
def test_no_python_udf_cross_join_collect_agg_or_forced_broadcast(
    spark, odd_dir, query, capsys
):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query(spark, odd_dir).explain()
    assert not re.search(
        "Python|Pandas|Cartesian|Broadcast|collect_", capsys.readouterr().out
    )
