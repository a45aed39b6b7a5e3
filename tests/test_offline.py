import csv
import random
import re
from datetime import datetime
from types import SimpleNamespace

import pytest

from inciscope import Snapshot
from inciscope.jobs.offline import (
    EXCHANGED_TABLES,
    CsvFolder,
    classify_offline,
    export_tables,
    load_results,
)
from inciscope.operators.scoring import LexiconScorer
from inciscope.schema import EMISSIONS, LEXICON, LINKS, RATINGS
from inciscope.sources.csv_files import append_csv, read_csv, write_csv
from tests.support import (
    Interrupted,
    assert_rows,
    create_df,
    override_spark_conf,
    append_tables,
)


def write_input_file(path, *rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def read_output_rows(folder):
    rows = []
    for part_file in folder.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_special_characters_round_trip_through_spark_and_python_csv_readers(
    spark, tmp_path
):
    rng = random.Random(6)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "0",
        "é",
        "🌿",
        "null",
        "NA",
        "'",
    ]
    tokens += ["\0", "\x1a", "\x85", "\N{LINE SEPARATOR}", "\N{BYTE ORDER MARK}"]
    rows = [(n, "".join(rng.choices(tokens, k=rng.randint(1, 5)))) for n in range(3000)]
    rows = [(text, n, text) for n, text in rows] + [(None, -1, None)]
    columns = {"first": "string", "n": "bigint", "last": "string"}
    write_csv(spark.createDataFrame(rows, list(columns)), str(tmp_path / "texts"))
    assert_rows(read_csv(spark, str(tmp_path / "texts"), columns), rows)
    actual = {
        int(row["n"]): row["last"] or None
        for row in read_output_rows(tmp_path / "texts")
    }
    assert actual == {n: text for text, n, _ in rows}


def test_export_overwrites_previous_output_and_is_lossless_except_empty_strings(
    spark, data_dir, tmp_path
):
    warehouse = Snapshot(spark, data_dir).branch(*EXCHANGED_TABLES)
    export_tables(warehouse, str(tmp_path))
    csv_folder = export_tables(warehouse, str(tmp_path))
    for table in EXCHANGED_TABLES:
        assert_rows(
            csv_folder.read(table), warehouse.read(table).replace("", None).collect()
        )


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    path = write_input_file(tmp_path / "notes.csv", ["id"], [1])
    for target in (str(tmp_path), path):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(3), target)
    assert read_output_rows(tmp_path) == [{"id": "1"}]


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    header = ["", "note.x", "rank", "id"]
    path = write_input_file(
        tmp_path / "a.csv", header, [0, "x", "2.0", 7], [1, "y", "?", 8]
    )
    columns = {"id": "bigint", "rank": "int", "unit": "string"}
    assert_rows(
        read_csv(spark, path, columns, optional=["unit"]),
        [(7, 2, None), (8, None, None)],
    )
    with pytest.raises(ValueError, match="unit"):
        read_csv(spark, path, columns)
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "missing.csv"), columns)


def test_append_csv_aligns_columns_with_existing_header(spark, tmp_path):
    write_input_file(tmp_path / "old.csv", ["b", "extra", "a"], [2, "x", 1])
    append_csv(spark.createDataFrame([(3, 4)], "a int, b int"), str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}), [(1, 2), (3, 4)]
    )


@pytest.fixture
def workspace(spark, tmp_path):
    write_input_file(
        tmp_path / "ingredients.csv",
        ["inci_name", "id"],
        ["Musk", 9],
        ['Aqua, "pure"\nwater', 1],
        [" ", 2],
        ["Musk", 3],
        ["NA", 4],
    )
    write_input_file(
        tmp_path / "product_ingredients.csv",
        ["product_id", "ingredient_id", "percentage_estimated"],
        *[[10, 1, 2], [10, 3, ""], [11, 9, 50], [11, 2, 50], [12, 4, ""]],
    )
    return CsvFolder(spark, str(tmp_path))


@pytest.fixture
def scorer(spark):
    return LexiconScorer(
        create_df(spark, LEXICON, [("aqua", "low", 4), ("musk", "high", 8)])
    )


def scores(workspace):
    return workspace.read(RATINGS).select("product_id", "avg_score")


def test_classify_offline_runs_from_scratch_and_is_idempotent(
    workspace, scorer, tmp_path
):
    for _ in range(2):
        classify_offline(workspace, scorer)
        results = read_output_rows(tmp_path / EMISSIONS.name)
        assert sorted(tuple(row.values())[:4] for row in results) == [
            ("1", "low", "0.7143", "lexicon"),
            ("3", "high", "0.8182", "lexicon"),
            ("4", "low", "0.3333", "lexicon"),
        ]
        assert all(
            re.fullmatch(r"[\d-]{10} [\d:]{8}", row["created_at"]) for row in results
        )
        assert_rows(scores(workspace), [(10, 1.4), (12, 1.0)])


def test_classify_offline_resumes_using_first_valid_label_per_ingredient(
    workspace, scorer, tmp_path
):
    write_input_file(
        tmp_path / "ingredient_emissions.csv",
        ["estimated_impact", "ingredient_id", "confidence_score"],
        *[
            ["High", 1, ""],
            ["medium", 1, "nan"],
            ["high", 1, ""],
            ["?", 4, ""],
            ["low", "", ""],
        ],
    )
    classify_offline(workspace, scorer)
    assert [
        row["ingredient_id"] for row in read_output_rows(tmp_path / EMISSIONS.name)
    ] == ["3"]
    assert_rows(scores(workspace), [(10, 2.2)])


def test_classify_offline_persists_chunks_in_file_order_and_resumes_after_failure(
    workspace, scorer, tmp_path
):
    scored_names = []

    def score_or_fail(names_df):
        scored_names.extend(row.inci_name for row in names_df.collect())
        if scored_names[2:] == ["NA"]:
            raise Interrupted
        return scorer.score(names_df)

    def read_stored_ids():
        return sorted(
            row["ingredient_id"] for row in read_output_rows(tmp_path / EMISSIONS.name)
        )

    flaky_scorer = SimpleNamespace(score=score_or_fail, method="stub")
    with pytest.raises(Interrupted):
        classify_offline(workspace, flaky_scorer, chunk_size=1)
    assert read_stored_ids() == ["1", "3"]
    classify_offline(workspace, flaky_scorer, chunk_size=1)
    assert read_stored_ids() == ["1", "3", "4"]
    assert [name[:4] for name in scored_names] == ["Musk", "Aqua", "NA", "NA"]


@pytest.mark.parametrize(("last", "cell"), [("rank", 1), ("remark", "two\nlines")])
def test_links_csv_is_splittable_unless_it_may_contain_multiline_text(
    spark, tmp_path, last, cell
):
    rows = ([product_id, cell] for product_id in range(2000))
    write_input_file(tmp_path / f"{LINKS.name}.csv", ["product_id", last], *rows)
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        links_df = CsvFolder(spark, str(tmp_path)).read(LINKS, {"product_id": "bigint"})
        assert (links_df.rdd.getNumPartitions() > 1) == (last == "rank")
        assert_rows(links_df, zip(range(2000)))


def test_load_results_overwrites_both_tables(warehouse, tmp_path):
    append_tables(warehouse, {EMISSIONS: [(99, "low")], RATINGS: [(99, "low")]})
    emissions_path = write_input_file(
        tmp_path / "emissions.csv",
        list(EMISSIONS.columns),
        [1, "High", "0.9", "m", "2026-01-01 00:00:00"],
        [1, "low", "87.5", "", "2026-03-29 02:30:00"],
        [1, "high", "0.9", "m", "2026-01-01 00:00:00"],
        [2, "high", "0,9", "m", "2026-02-30 00:00:00"],
        ["", "low", "0.9", "m", ""],
    )
    header = ["product_id", "estimated_impact"]
    ratings_path = write_input_file(tmp_path / "ratings.csv", header, [5, "high"])
    with pytest.raises(FileNotFoundError):
        load_results(warehouse, emissions_path, str(tmp_path / "missing.csv"))
    assert_rows(warehouse.read(EMISSIONS).select("ingredient_id"), [(99,)])
    for _ in range(2):
        assert load_results(warehouse, emissions_path, ratings_path) == 2
        assert_rows(
            warehouse.read(EMISSIONS),
            [
                (1, "low", 87.5, None, datetime(2026, 3, 29, 2, 30)),
                (2, "high", None, "m", None),
            ],
        )
        assert_rows(warehouse.read(RATINGS), [(5, "high", None, None, None, None)])
