import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from inciscope.llm import queries, top_k
from inciscope.llm.top_k import top_k_inner_products
from tests.llm import by_hand
from tests.llm.support import column, get_executed_plan
from tests.support import assert_rows


def create_vectors_df(spark, rows, element_type="bigint"):
    pairs = rows.items() if isinstance(rows, dict) else rows
    return spark.createDataFrame(
        list(pairs), f"vec_id bigint, vector array<{element_type}>"
    )


def generate_skewed_vectors(count):
    """Generate vectors with widely varying norms and most of their variance in a few directions."""
    rng = np.random.default_rng(9)
    rotation = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    scales = rng.lognormal(2, 1, (count, 1))
    return (scales * rng.normal(size=(count, 12)) * 0.6 ** np.arange(12)) @ rotation


@pytest.mark.parametrize("kind, dtype", [("bigint", int), ("double", float)])
def test_blocked_and_sharded_search_matches_brute_force(spark, kind, dtype):
    items = dict(enumerate(generate_skewed_vectors(900).astype(dtype).tolist()))
    items |= {vec_id: items[0] for vec_id in range(1000, 1450)} | {-1: [dtype(0)] * 12}
    query_vectors = {
        vec_id: vector
        for vec_id, vector in items.items()
        if vec_id % 25 == 0 or vec_id < 0
    }
    result_df = top_k_inner_products(
        create_vectors_df(spark, query_vectors, kind),
        create_vectors_df(spark, items, kind),
        7,
        True,
        20,
        shard_items=400,
    )
    expected = by_hand.brute_force_top_k(query_vectors, items, 7, skip_own_id=True)
    assert sorted(map(tuple, result_df.collect())) == [
        pytest.approx(row) for row in sorted(expected)
    ]


def test_most_pairs_are_pruned_before_scoring(monkeypatch):
    values = generate_skewed_vectors(5000)
    scored_counts = []
    exact_scores = top_k._exact_scores
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[1])) or exact_scores(*args),
    )
    table = pa.table({"vec_id": range(5000), "vector": values.tolist()})
    basis = np.linalg.svd(values, full_matrices=False)[2][:3].T
    query_vectors = top_k.Vectors(table[:100], basis)
    item_vectors = top_k.Vectors(table, basis)
    top_k.scan_top_k(query_vectors, item_vectors, np.full(100, -np.inf), 10, False)
    assert sum(scored_counts) < 0.03 * 100 * 5000


def test_low_norm_items_are_pruned_before_search(spark):
    items = {vec_id: [vec_id, 1] for vec_id in range(300)}
    result_df = top_k_inner_products(
        create_vectors_df(spark, {0: [1, 0]}),
        create_vectors_df(spark, items),
        shard_items=20,
    )
    assert "InArrow" not in get_executed_plan(result_df)
    assert_rows(result_df, by_hand.brute_force_top_k({0: [1, 0]}, items, 10))


def test_scores_beyond_double_precision_are_exact(spark):
    items = {vec_id: [2**31, vec_id] for vec_id in range(40)}
    result_df = top_k_inner_products(
        create_vectors_df(spark, {1: items[1]}), create_vectors_df(spark, items), 3
    )
    assert_rows(result_df, by_hand.brute_force_top_k({1: items[1]}, items, 3))


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    valid_vectors = {1: [1, 2], 2: [-3], 3: [], 4: [0, 5, 1]}
    edge_case_rows = [
        (1, [1, 2]),
        (4, [0, 4]),
        (None, [9]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
    ]
    df = create_vectors_df(spark, [*valid_vectors.items(), *edge_case_rows]).selectExpr(
        "*", "0 score", "0 shard", "0 rank"
    )
    assert_rows(
        top_k_inner_products(df, df),
        by_hand.brute_force_top_k(valid_vectors, valid_vectors, 10),
    )
    assert top_k_inner_products(df, create_vectors_df(spark, [])).isEmpty()
    assert top_k_inner_products(create_vectors_df(spark, []), df).isEmpty()


def test_query_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        [1.0, -0.0001],
        [0.5, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [None, 1.0],
        None,
    ]
    embedding = pa.array(rows, pa.list_(pa.float32()))
    table = pa.table({"vec_id": [0, 1, 100, 200, 300, 400], "embedding": embedding})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_rows(
        queries.nearest_vectors(spark, str(tmp_path)), [(0, 1, 1, 1024 * 512 - 1024)]
    )


def test_query_matches_brute_force(spark, sample_dir):
    embeddings = column(sample_dir, "embeddings", "vec_id", "embedding")
    items = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in embeddings.items()
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in items.items() if vec_id % 100 == 0
    }
    assert_rows(
        queries.nearest_vectors(spark, sample_dir),
        by_hand.brute_force_top_k(query_vectors, items, 10, True),
    )
