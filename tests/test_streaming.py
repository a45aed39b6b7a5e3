"""Test stream recovery by failing between a write and its commit, so a restart replays the batch."""

import json
import os
from collections import Counter, defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from inciscope import Snapshot
from inciscope.jobs.rate import rate
from inciscope.operators.catalog import enrich_links
from inciscope.operators.ratings import RatingPolicy, with_ratings
from inciscope.operators.scoring import LexiconScorer
from inciscope.schema import (
    EMISSIONS,
    FEED_HEALTH,
    FEED_LINES,
    INGREDIENTS,
    LANDED_FILES,
    LEXICON,
    LINKS,
    PRODUCTS,
    RATINGS,
    RAW_PRODUCTS,
    REJECTED_NAMES,
)
from inciscope.sources import folders
from inciscope.sources.scratch import materialize
from inciscope.streaming import catalog, feed, runner
from tests import by_hand
from tests.support import (
    create_arrow_table,
    assert_rows,
    create_df,
    fail_on_write,
    read_rows,
    override_spark_conf,
    append_tables,
    write_dump,
)


def create_input_stream(spark, folder, table, rows):
    folder = folder / "inbox"
    folder.mkdir()
    for file_index in range(2):
        arrow_table = create_arrow_table(
            table, [vars(row) for row in rows[file_index::2]]
        )
        pq.write_table(arrow_table, folder / f"{file_index}.parquet")
    return runner.stream_table(spark, table, str(folder), files_per_batch=1)


def run_with_batch_replay(warehouse, table, start_query):
    with fail_on_write(warehouse, table, after_write=True):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            start_query().awaitTermination()
    assert not warehouse.read(table).isEmpty()
    start_query().awaitTermination()


def test_ingest_resumes_without_duplicates_or_rereading(warehouse, tmp_path):
    def write_input_file(file_index, *codes):
        lines = [f'{{"code":"{code}","line":{i}}}' for i, code in enumerate(codes)]
        path = write_dump(
            tmp_path / "in" / "shop" / f"{file_index}.jsonl{'.gz' * (file_index % 2)}",
            lines,
        )
        os.utime(path, (file_index * 10**7,) * 2)

    def start_query():
        return feed.stream_ingest(warehouse, str(tmp_path / "in"), files_per_batch=2)

    write_input_file(2, "a", "b", "a")
    write_input_file(3, "b", "c")
    write_input_file(4, "c", "d")
    run_with_batch_replay(warehouse, RAW_PRODUCTS, start_query)
    write_input_file(1, "a", "e")
    write_input_file(4, "edited after landing")
    start_query().awaitTermination()
    assert warehouse.read(LANDED_FILES).count() == 4
    assert_rows(
        warehouse.read(RAW_PRODUCTS).select("source", "file_name", "raw_json"),
        [
            ("shop", "2.jsonl", '{"code":"a","line":0}'),
            ("shop", "2.jsonl", '{"code":"b","line":1}'),
            ("shop", "3.jsonl.gz", '{"code":"c","line":1}'),
            ("shop", "4.jsonl", '{"code":"d","line":1}'),
            ("shop", "1.jsonl.gz", '{"code":"e","line":1}'),
        ],
    )


@pytest.mark.parametrize("seconds_apart", [0, -1])
def test_backlog_is_committed_in_file_name_order_regardless_of_mtime(
    warehouse, tmp_path, monkeypatch, seconds_apart
):
    file_names = ["0.jsonl", "1 [a]*{b}.jsonl", "2.jsonl"]
    for file_index, file_name in enumerate(file_names):
        path = write_dump(
            tmp_path / "in" / file_name, ['{"code":"a"}', f'{{"code":"{file_index}"}}']
        )
        os.utime(path, (10**9 + file_index * seconds_apart,) * 2)
    start_query = partial(
        feed.stream_ingest, warehouse, str(tmp_path / "in"), files_per_batch=1
    )
    insert_counts = []
    original_land_lines = feed.land_lines
    monkeypatch.setattr(
        feed,
        "land_lines",
        lambda *args: insert_counts.append(original_land_lines(*args).inserted),
    )
    run_with_batch_replay(warehouse, LANDED_FILES, start_query)
    assert insert_counts == [2, 1, 1]
    ingested_df = warehouse.read(RAW_PRODUCTS).select("product_code", "file_name")
    assert_rows(ingested_df, [("a", file_names[0]), *zip("012", file_names)])


def test_feed_health_counts_late_lines_once_in_any_time_zone(
    spark, warehouse, odd_dir, tmp_path
):
    lines = read_rows(odd_dir, FEED_LINES)
    hourly_counts = defaultdict(Counter)
    for line in lines:
        hour = line.received_at.replace(minute=0, second=0, microsecond=0)
        hourly_counts[line.source, hour][by_hand.status(line.line_text)] += 1
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        stream = create_input_stream(spark, tmp_path, FEED_LINES, lines)
        start_query = partial(feed.stream_feed_health, warehouse, stream)
        run_with_batch_replay(warehouse, FEED_HEALTH, start_query)
    assert_rows(
        warehouse.read(FEED_HEALTH),
        [
            (
                *key,
                counts.total(),
                counts["blank"],
                counts["malformed"],
                counts["offered"],
            )
            + (counts["no_code"] + counts["not_an_object"],)
            for key, counts in hourly_counts.items()
        ],
    )


@pytest.mark.parametrize("table", [PRODUCTS, LINKS], ids=lambda table: table.name)
@pytest.mark.usefixtures("any_table_size")
def test_stream_parse_handles_batch_replay(spark, warehouse, odd_dir, tmp_path, table):
    raw_products = read_rows(odd_dir, RAW_PRODUCTS)
    stream = create_input_stream(spark, tmp_path, RAW_PRODUCTS, raw_products)
    run_with_batch_replay(
        warehouse, table, lambda: catalog.stream_parse(warehouse, stream)
    )
    expected = [
        (row.source, row.product_code, name, *values)
        for row in raw_products
        for name, values in by_hand.first_mentions(by_hand.record(row.raw_json)).items()
    ]
    links = enrich_links(*map(warehouse.read, (LINKS, PRODUCTS, INGREDIENTS)))
    assert_rows(
        links.select(*PRODUCTS.key, "inci_name", "percentage_estimated", "rank"),
        expected,
    )
    assert warehouse.read(INGREDIENTS).count() == len({row[2] for row in expected})


def test_chained_streams_read_upstream_tables_incrementally(spark, warehouse):
    scorer = LexiconScorer(
        create_df(spark, LEXICON, [("aqua", "low", 9), ("musk", "high", 9)])
    )
    for key, name in enumerate(("Aqua", "Musk")):
        record = json.dumps({"product_name": "Mist", "ingredients_text": name})
        append_tables(warehouse, {RAW_PRODUCTS: [(key, "shop", name, record)]})
        parse_query = catalog.stream_parse(warehouse)
        parse_query.awaitTermination()
        assert [progress.numInputRows for progress in parse_query.recentProgress] == [1]
        catalog.stream_classify(warehouse, scorer).awaitTermination()
        catalog.stream_ratings(warehouse).awaitTermination()
    rated_df = with_ratings(warehouse.read(PRODUCTS), warehouse.read(RATINGS))
    assert_rows(
        rated_df.select("code", "estimated_impact"), [("Aqua", "low"), ("Musk", "high")]
    )


def test_running_rating_stream_detects_new_links_and_replaced_tables(spark, warehouse):
    def assert_scores(*expected):
        query.processAllAvailable()
        assert_rows(warehouse.read(RATINGS).select("product_id", "avg_score"), expected)

    products = [{"id": key, "has_ingredients": True} for key in (1, 2)]
    append_tables(
        warehouse, {PRODUCTS: products, LINKS: [(1, 1, 7)], EMISSIONS: [(7, "high")]}
    )
    rate(warehouse, RatingPolicy.NEUTRAL)
    query = catalog.stream_ratings(warehouse, every="1 second")
    try:
        assert_scores((1, 3.0))
        append_tables(warehouse, {LINKS: [(2, 2, 7), (3, 2, 8)]})
        assert_scores((1, 3.0), (2, 2.25))
        warehouse.replace(EMISSIONS, create_df(spark, EMISSIONS, [(7, "low")]))
        assert_scores((1, 1.0), (2, 1.25))
    finally:
        query.stop()


def test_micro_batch_cleans_up_scratch_tables(spark, warehouse, odd_dir, tmp_path):
    scratch_files = []
    stream = create_input_stream(spark, tmp_path, LINKS, read_rows(odd_dir, LINKS))

    def materialize_batch(batch_df):
        scratch_files.extend(materialize(batch_df).inputFiles())

    runner.start(warehouse, "probe", stream, materialize_batch).awaitTermination()
    assert scratch_files and not any(
        folders.exists(spark, file) for file in scratch_files
    )


@pytest.mark.usefixtures("any_table_size")
def test_stream_classify_handles_batch_replay(spark, odd_dir, tmp_path):
    snapshot = Snapshot(spark, odd_dir)
    warehouse = snapshot.branch(EMISSIONS)
    scorer = LexiconScorer(snapshot.read(LEXICON))
    ingredients, lexicon, emissions = (
        read_rows(odd_dir, t) for t in (INGREDIENTS, LEXICON, EMISSIONS)
    )
    stream = create_input_stream(spark, tmp_path, INGREDIENTS, ingredients)
    start_query = partial(catalog.stream_classify, warehouse, scorer, stream)
    run_with_batch_replay(warehouse, EMISSIONS, start_query)

    columns = ("ingredient_id", "estimated_impact", "confidence_score", "method")
    existing = {
        row.ingredient_id: [getattr(row, name) for name in columns] for row in emissions
    }
    scored = [
        (row.id, *by_hand.lexicon_label(row.inci_name, lexicon), "lexicon")
        for row in ingredients
        if row.id not in existing
    ]
    accepted = [row for row in scored if row[2] >= 0.6]
    assert_rows(
        warehouse.read(EMISSIONS).select(*columns), [*existing.values(), *accepted]
    )
    assert_rows(
        warehouse.read(REJECTED_NAMES).select(*columns), set(scored) - set(accepted)
    )


@pytest.mark.parametrize("table", [EMISSIONS, RATINGS], ids=lambda table: table.name)
def test_stream_ratings_matches_batch_run_despite_duplicate_input(
    spark, odd_dir, tmp_path, table
):
    snapshot = Snapshot(spark, odd_dir)
    warehouse = snapshot.branch(PRODUCTS, LINKS)
    batch_warehouse = snapshot.branch(PRODUCTS, LINKS, EMISSIONS)
    emissions = read_rows(odd_dir, EMISSIONS)
    stream = create_input_stream(spark, tmp_path, EMISSIONS, emissions + emissions[::3])
    run_with_batch_replay(
        warehouse, table, lambda: catalog.stream_ratings(warehouse, stream)
    )
    rate(batch_warehouse)
    expected = batch_warehouse.read(RATINGS).drop("updated_at").collect()
    assert_rows(warehouse.read(RATINGS).drop("updated_at"), expected)


def test_micro_batches_use_adaptive_query_execution(
    spark, warehouse, odd_dir, tmp_path
):
    aqe_settings = []

    def record_aqe_setting(batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    stream = create_input_stream(spark, tmp_path, LINKS, read_rows(odd_dir, LINKS))
    runner.start(warehouse, "probe", stream, record_aqe_setting).awaitTermination()
    assert aqe_settings == ["true", "true"]
