from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc

from inciscope import Snapshot, Warehouse
from inciscope.operators.numbering import with_global_row_number, with_deterministic_ids
from inciscope.schema import EMISSIONS, INGREDIENTS, LINKS
from inciscope.session import run_concurrently
from inciscope.sources import folders, scratch
from tests.support import (
    assert_rows,
    create_df,
    override_spark_conf,
    append_tables,
    write_snapshot,
)


def labels(warehouse):
    return dict(
        warehouse.read(EMISSIONS).select("ingredient_id", "estimated_impact").collect()
    )


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.read(EMISSIONS)
    assert df.collect() == []
    assert df.dtypes == list(EMISSIONS.columns.items())


@pytest.mark.parametrize("repeatable_ids", [False, True])
@pytest.mark.usefixtures("any_table_size")
def test_insert_new_skips_existing_keys_and_assigns_unique_ids(
    spark, warehouse, repeatable_ids
):
    append_tables(warehouse, {INGREDIENTS: [(2**40, "0"), (-1, "1")]})
    names = spark.range(5000).select(col("id").cast("string").alias("inci_name"))
    assert warehouse.insert_new(INGREDIENTS, names, repeatable_ids) == 4998
    ids = dict(warehouse.read(INGREDIENTS).select("inci_name", "id").collect())
    assert (ids["0"], ids["1"], len(set(ids.values()))) == (2**40, -1, 5000)
    assert warehouse.insert_new(INGREDIENTS, names, repeatable_ids) == 0
    assert_rows(warehouse.read(INGREDIENTS).select("inci_name", "id"), ids.items())


def test_insert_new_does_not_reuse_ids_referenced_by_orphan_rows(spark, warehouse):
    append_tables(
        warehouse,
        {INGREDIENTS: [(1, "Aqua")], EMISSIONS: [(2, "high")], LINKS: [(1, 1, 3)]},
    )
    warehouse.insert_new(INGREDIENTS, spark.sql("SELECT 'Musk' AS inci_name"))
    assert warehouse.read(INGREDIENTS).filter("inci_name = 'Musk'").first()["id"] > 3


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace(EMISSIONS, create_df(spark, EMISSIONS, [(1, "low")]))
    failing_df = spark.range(4).selectExpr(
        "if(id = 3, raise_error('lost'), id) AS ingredient_id"
    )
    with pytest.raises(PySparkException):
        warehouse.replace(EMISSIONS, failing_df)
    assert labels(Warehouse(spark, warehouse.root)) == {1: "low"}
    warehouse.replace(EMISSIONS, create_df(spark, EMISSIONS, [(2, "high")]))
    append_tables(warehouse, {EMISSIONS: [(3, "low")]})
    assert labels(Warehouse(spark, warehouse.root)) == {2: "high", 3: "low"}


def test_upsert_updates_and_inserts_but_skips_rewrite_for_empty_input(spark, warehouse):
    append_tables(warehouse, {EMISSIONS: [(1, "low"), (2, "low")]})
    assert (
        warehouse.upsert(
            EMISSIONS, create_df(spark, EMISSIONS, [(2, "high"), (3, None)])
        )
        == 2
    )
    assert labels(warehouse) == {1: "low", 2: "high", 3: None}
    location = warehouse.location(EMISSIONS)
    assert warehouse.upsert(EMISSIONS, create_df(spark, EMISSIONS, [])) == 0
    assert warehouse.location(EMISSIONS) == location


def test_small_upsert_writes_one_file_regardless_of_shuffle_partitions(
    spark, warehouse
):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "200"}):
        conf_before = spark.conf.getAll
        warehouse.upsert(
            EMISSIONS, spark.range(999).selectExpr("-id AS ingredient_id").distinct()
        )
        assert spark.conf.getAll == conf_before
    assert len(warehouse.read(EMISSIONS).inputFiles()) == 1


def test_version_cleanup_preserves_versions_from_other_runs(spark, warehouse):
    df = create_df(spark, EMISSIONS, [(1, "low")])
    warehouse.replace(EMISSIONS, df)
    reopened_warehouse = Warehouse(spark, warehouse.root)
    for _ in range(5):
        reopened_warehouse.replace(EMISSIONS, df)
    assert [
        Path(folder).name for folder in reopened_warehouse.superseded(EMISSIONS)
    ] == ["v1", "v4", "v5"]


def test_branch_writes_do_not_modify_snapshot(spark, tmp_path):
    snapshot = Snapshot(spark, write_snapshot(tmp_path, {EMISSIONS: [(1, "low")]}))
    branch = snapshot.branch(EMISSIONS)
    append_tables(branch, {EMISSIONS: [(2, "low")]})
    branch.upsert(EMISSIONS, create_df(spark, EMISSIONS, [(1, "high")]))
    assert labels(branch) == {1: "high", 2: "low"}
    assert labels(snapshot) == {1: "low"}


def test_scratch_tables_are_stored_in_checkpoint_dir_until_released(spark):
    file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folders.qualify_path(spark, file).startswith(
        folders.qualify_path(spark, checkpoint_dir)
    )
    scratch.release_intermediates(spark)
    assert not folders.exists(spark, file)
    assert folders.exists(spark, checkpoint_dir)


def test_deterministic_ids_do_not_depend_on_partitioning(spark):
    def generate_ids(num_partitions):
        keys = spark.range(150_000, numPartitions=num_partitions).toDF("key")
        return dict(with_deterministic_ids(keys, ["key"]).collect())

    baseline_ids = generate_ids(1)
    assert baseline_ids == generate_ids(7)
    assert len(set(baseline_ids.values())) == len(baseline_ids)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000).withColumn("heat", col("id") % 3)
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(df, [desc("heat"), "id"], "place")
    expected_order = sorted(range(1000), key=lambda n: (-(n % 3), n))
    assert_rows(numbered_df.select("place", "id"), enumerate(expected_order, 1))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
