import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    corpus,
    get_executed_plan,
    generate_text,
    words,
)
from tests.support import assert_rows

CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(100, 200)}
SHARED_PASSAGE = "(" + generate_text(1, 55) + ")"
# The low-quality texts and the credential below are synthetic test data.
DIRTY_DOCS = {
    **{doc_id: " | ".join(words(doc_id, 100)) for doc_id in range(200, 220)},
    300: CLEAN_DOCS[100],
    301: CLEAN_DOCS[101] + " and more",
    302: generate_text(2, 100) + "1" + SHARED_PASSAGE,
    303: SHARED_PASSAGE + "2" + generate_text(3, 100),
    304: generate_text(4, 100) + " token=madeup123",
}
EXPECTED_CLEANED_DOCS = {
    302: generate_text(2, 100) + "1",
    303: "2" + generate_text(3, 100),
    304: generate_text(4, 100) + " <SECRET>",
}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("corpus")
    docs_df = corpus(spark, CLEAN_DOCS | DIRTY_DOCS, ("lang", "source"))
    docs_df.withColumn("n_chars", length("text").cast("bigint")).write.parquet(
        f"{snapshot_dir}/documents.parquet"
    )
    labels_df = spark.range(100, 160).selectExpr("id AS doc_id", "1 AS quality")
    labels_df.write.parquet(f"{snapshot_dir}/labels.parquet")
    return str(snapshot_dir)


def test_each_stage_removes_targeted_defects_and_preserves_clean_documents(
    spark, snapshot, tmp_path
):
    docs_df = spark.read.parquet(f"{snapshot}/documents.parquet")
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, snapshot).write.parquet(str(tmp_path / name))
        input_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(collect_by_id(input_df).keys() - collect_by_id(docs_df).keys())
        )
    assert dropped_ids == [list(range(200, 220)), [300, 301], [], []]
    texts = CLEAN_DOCS | EXPECTED_CLEANED_DOCS
    assert_rows(
        docs_df,
        [(doc_id, text, "lang", "source", len(text)) for doc_id, text in texts.items()],
    )


def test_quality_stage_filters_rows_independently_without_shuffle(spark, snapshot):
    clean_rows = [
        *CLEAN_DOCS.items(),
        (None, generate_text(5, 150)),
        (500, generate_text(6, 150)),
    ]
    low_quality_rows = [(doc_id, DIRTY_DOCS[doc_id]) for doc_id in range(200, 220)]
    docs_df = corpus(
        spark,
        [
            *clean_rows,
            *low_quality_rows,
            (None, DIRTY_DOCS[200]),
            (500, DIRTY_DOCS[201]),
        ],
        ("n_words", "n"),
    )
    filtered_df = corpus_pipeline.filter_quality(spark, docs_df, snapshot)
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("measure(") == 1
    )
    assert_rows(filtered_df, [(*row, "n_words", "n") for row in clean_rows])


def test_pipeline_packs_cleaned_documents(spark, snapshot):
    encode = by_hand.build_reference_encoding().encode_ordinary
    expected = [
        (doc_id, len(encode(text)))
        for doc_id, text in (CLEAN_DOCS | EXPECTED_CLEANED_DOCS).items()
    ]
    assert_rows(
        corpus_pipeline.run(spark, snapshot).select("doc_id", "n_tokens"), expected
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, snapshot, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    extra_columns = (
        "score",
        "kept",
        "secrets",
        "removed_spans",
        "changed",
        "others",
        "row",
        "a.b",
        "a`b",
    )
    long_row = (9, generate_text(9, 50_000))
    result_df = stage(
        spark, corpus(spark, [*EDGE_CASE_ROWS, long_row], extra_columns), snapshot
    )
    if name == "packing":
        assert {row.doc_id for row in result_df.collect()} == {*EDGE_CASE_DOCUMENTS, 9}
    else:
        rows = EDGE_CASE_DOCUMENTS.items() if name.endswith("dedup") else EDGE_CASE_ROWS
        assert_rows(result_df, [(*row, *extra_columns) for row in (*rows, long_row)])
    assert stage(spark, corpus(spark, []), snapshot).isEmpty()
