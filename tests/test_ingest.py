import gzip
import json

import pytest

from inciscope.jobs.ingest import LoadSummary, find_malformed, ingest
from inciscope.operators.feed import first_errors
from inciscope.schema import RAW_PRODUCTS
from inciscope.sources.dumps import read_lines
from tests import by_hand
from tests.odd_catalog import EDGE_CASE_BODIES, EDGE_CASE_LINES
from tests.support import assert_rows, override_spark_conf, append_tables, write_dump

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "1",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def read_raw_products(warehouse, *columns):
    return warehouse.read(RAW_PRODUCTS).select("product_code", *columns)


@pytest.mark.parametrize("name", ["dump.jsonl", "dump 1+1.jsonl.gz"])
def test_edge_case_lines_are_ingested_verbatim_and_deduplicated(
    warehouse, tmp_path, name
):
    path = write_dump(tmp_path / name, EDGE_CASE_LINES * 2)
    line_by_code = {by_hand.code(by_hand.load(line)): line for line in EDGE_CASE_LINES}
    del line_by_code[None]
    malformed_count = 2 * [by_hand.status(line) for line in EDGE_CASE_LINES].count(
        "malformed"
    )
    assert ingest(warehouse, path, "shop") == LoadSummary(
        2 * len(line_by_code), len(line_by_code), malformed_count
    )
    assert ingest(warehouse, path, "shop") == LoadSummary(
        2 * len(line_by_code), 0, malformed_count
    )
    assert_rows(
        read_raw_products(warehouse, "raw_json", "source", "file_name"),
        [(code, line, "shop", name) for code, line in line_by_code.items()],
    )
    assert warehouse.read(RAW_PRODUCTS).filter("ingested_at IS NULL").isEmpty()


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF])
@pytest.mark.usefixtures("any_table_size")
def test_keeps_first_record_across_partitions_files_sources_and_runs(
    spark, warehouse, tmp_path, conf
):
    def make_lines(prefix):
        return [
            json.dumps({"code": n % 400 + 1, "at": f"{prefix}{n}"}) for n in range(1000)
        ]

    write_dump(tmp_path / "in/source=z%2Fz/a.jsonl", make_lines("a"))
    write_dump(tmp_path / "in/y/b.jsonl.gz", [*make_lines("b"), '{"code":"late"}'])
    append_tables(warehouse, {RAW_PRODUCTS: [(5, "old", "1", "{}")]})
    with override_spark_conf(spark, SMALL_PARTITIONS_CONF | conf):
        assert ingest(warehouse, str(tmp_path / "in")) == LoadSummary(2001, 400, 0)
        assert ingest(warehouse, str(tmp_path / "in")) == LoadSummary(2001, 0, 0)
    expected = [(str(n + 1), "z/z", make_lines("a")[n]) for n in range(1, 400)]
    expected += [("1", "old", "{}"), ("late", "y", '{"code":"late"}')]
    assert_rows(read_raw_products(warehouse, "source", "raw_json"), expected)
    assert warehouse.read(RAW_PRODUCTS).select("id").distinct().count() == len(expected)


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF])
@pytest.mark.parametrize("lines", [[], ["", "{}"]])
@pytest.mark.usefixtures("any_table_size")
def test_dump_without_records_inserts_no_rows(spark, warehouse, tmp_path, lines, conf):
    append_tables(warehouse, {RAW_PRODUCTS: [(5, "old", "1", "{}")]})
    with override_spark_conf(spark, conf):
        assert ingest(
            warehouse, write_dump(tmp_path / "a.jsonl", lines)
        ) == LoadSummary(0, 0, 0)


def test_missing_path_or_unknown_format_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest(warehouse, str(tmp_path / "missing.jsonl"))
    with pytest.raises(ValueError, match="xml"):
        ingest(warehouse, str(tmp_path), file_format="xml")


def test_explicit_path_to_file_ignored_by_spark_raises(warehouse, tmp_path):
    with pytest.raises(ValueError, match="_a.jsonl"):
        ingest(warehouse, write_dump(tmp_path / "_a.jsonl", ['{"code":"1"}']))


def test_json_documents_are_ingested_per_element(warehouse, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for index, body in enumerate(EDGE_CASE_BODIES):
        name, content = f"{index:02}.json", body.encode()
        if index % 2:
            name = f"{name}.gz"
            content = gzip.compress(content)
        (input_dir / name).write_bytes(content)
    assert ingest(warehouse, str(input_dir), "shop", "json") == LoadSummary(4, 3, 6)
    assert ingest(warehouse, str(input_dir), "shop", "json").inserted == 0
    malformed_rows = find_malformed(warehouse.spark, str(input_dir), "json").collect()
    assert sorted(int(row.file_name[:2]) for row in malformed_rows) == [
        1,
        6,
        7,
        8,
        9,
        10,
    ]
    rows = read_raw_products(warehouse, "file_name", "element_no", "raw_json").collect()
    assert sorted((*row[:3], repr(json.loads(row.raw_json))) for row in rows) == [
        ("77", "13.json.gz", 1, repr({"code": 77, "name": "é\n🌿"})),
        ("d6", "12.json", 5, repr({"code": "d6", "rank": 2.0, "n": 1e-7})),
        ("d8", "14.json", 2, repr({"code": "d8"})),
    ]


def test_large_json_document_is_fully_ingested(warehouse, tmp_path):
    records = [
        {"code": code, "ingredients_text": "Aqua, " * 100} for code in range(1, 40_001)
    ]
    (tmp_path / "all.json").write_text(json.dumps(records))
    assert ingest(
        warehouse, str(tmp_path / "all.json"), "shop", "json"
    ).inserted == len(records)


@pytest.mark.parametrize("large_gzip_bytes", [1, 1 << 30])
def test_errors_are_numbered_per_file_across_partitions(
    spark, tmp_path, large_gzip_bytes
):
    # The malformed lines are synthetic test data.
    valid_lines = ["", *['{"code":"1"}'] * 6]
    lines = [
        f"broken {n}" if n % 170 == 1 else valid_lines[n % 7] for n in range(1, 2000)
    ]
    for name in ("a.jsonl", "b.jsonl.gz"):
        write_dump(tmp_path / name, lines)
    write_dump(tmp_path / "clean.jsonl", ["{}"])
    expected = [
        (name, 170 * n + 1, n + 1, f"broken {170 * n + 1}")
        for name in ("a.jsonl", "b.jsonl.gz")
        for n in range(10)
    ]
    with override_spark_conf(spark, SMALL_PARTITIONS_CONF):
        assert_rows(
            first_errors(read_lines(spark, str(tmp_path), "s", large_gzip_bytes)),
            expected,
        )
