"""CLI for ``python -m inciscope`` and spark-submit, with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from inciscope.functions.impact import CONFIDENCE_THRESHOLD
from inciscope.jobs import inspection, maintenance, offline, publish, revise
from inciscope.jobs.classify import CHUNK_SIZE, classify, refresh_emissions
from inciscope.jobs.dashboards import refresh_dashboards
from inciscope.jobs.full_run import RunSummary, run_all
from inciscope.jobs.ingest import (
    FILE_FORMATS,
    diagnose_malformed,
    find_malformed,
    ingest,
)
from inciscope.jobs.parse import parse
from inciscope.jobs.rate import apply_reviews, rate
from inciscope.learning.entailment import (
    DEFAULT_MODEL,
    OnnxEntailment,
    TransformersEntailment,
)
from inciscope.learning.name_model import NameModel, learn_ingredient_labels
from inciscope.operators.ratings import RatingPolicy
from inciscope.operators.scoring import (
    FOOTPRINT_TEMPLATE,
    SOURCING_TEMPLATE,
    ZERO_SHOT_METHOD,
    BatchScorer,
    LexiconScorer,
    Scorer,
)
from inciscope.plans import named_queries
from inciscope.schema import (
    EMISSIONS,
    INGREDIENTS,
    LEXICON,
    MODEL_SCORES,
    PRODUCTS,
    REVIEWS,
    Table,
)
from inciscope.session import build_session
from inciscope.sources.scratch import release_intermediates
from inciscope.sources.warehouse import Warehouse
from inciscope.streaming.catalog import stream_parse
from inciscope.streaming.feed import FILES_PER_BATCH, stream_ingest

# Registers a subcommand given its name, description and handler.
CommandFactory = Callable[[str, str, Callable[..., object]], ArgumentParser]

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary. Exceptions propagate, giving a non-zero exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("inciscope").setLevel(logging.INFO)
    spark = build_session()
    result = args.job(spark, args)
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(result)
    release_intermediates(spark)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "inciscope", description="Rate products by their ingredients."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_spark_command(
        name: str, description: str, job: Callable[..., object]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        return subparser

    def add_warehouse_command(
        name: str, description: str, job: Callable[..., object]
    ) -> ArgumentParser:
        subparser = add_spark_command(
            name, description, lambda spark, a: job(Warehouse(spark, a.warehouse), a)
        )
        subparser.add_argument("warehouse", help="the folder of the stored tables")
        return subparser

    _add_ingest_commands(add_warehouse_command)
    _add_rating_commands(add_warehouse_command)
    _add_maintenance_commands(add_warehouse_command)
    _add_file_commands(add_spark_command)
    return parser


def _add_ingest_commands(add_command: CommandFactory) -> None:
    parser = add_command(
        "run", "all stages, from dump files to published ratings", _run_all
    )
    _add_dump_options(parser)
    _add_classify_options(parser)
    _add_database_options(parser)

    parser = add_command(
        "ingest", "land dump files", lambda w, a: ingest(w, a.path, a.source, a.format)
    )
    _add_dump_options(parser)
    parser.add_argument("--format", choices=FILE_FORMATS, default="jsonl")

    parser = add_command(
        "watch",
        "land the dump files that are new in a folder",
        lambda w, a: stream_ingest(
            w, a.path, a.source, a.batch_files, a.every
        ).awaitTermination(),
    )
    _add_dump_options(parser)
    parser.add_argument(
        "--batch-files",
        type=int,
        default=FILES_PER_BATCH,
        help="files to commit at a time",
    )
    parser.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )

    parser = add_command(
        "parse",
        "parse landed records",
        lambda w, a: (
            stream_parse(w).awaitTermination() if a.new_only else parse(w, a.limit)
        ),
    )
    scope_group = parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--limit", type=int, default=0, help="raw rows to parse; 0 means all"
    )
    scope_group.add_argument(
        "--new-only", action="store_true", help="skip what such runs have parsed"
    )


def _add_rating_commands(add_command: CommandFactory) -> None:
    parser = add_command(
        "classify",
        "classify pending ingredients and rate all products",
        lambda w, a: classify(
            w, _build_scorer(w.spark, a), a.threshold, a.use_threshold, a.chunk_size
        ),
    )
    _add_classify_options(parser)

    parser = add_command(
        "rate",
        "replace all product ratings",
        lambda w, a: rate(w, a.policy and RatingPolicy(a.policy)),
    )
    parser.add_argument(
        "--policy",
        choices=[policy.value for policy in RatingPolicy],
        help="by default the last one used",
    )

    parser = add_command(
        "refresh",
        "replace all classifications with a logged model run",
        lambda w, a: refresh_emissions(
            w, _read(w.spark, MODEL_SCORES, a.path), a.threshold
        ),
    )
    parser.add_argument("path", help="the model's responses, as Parquet")
    parser.add_argument("--threshold", type=float, default=CONFIDENCE_THRESHOLD)

    parser = add_command(
        "load-results",
        "replace stored results with offline ones; prints the number of rejected rows",
        lambda w, a: offline.load_results(w, a.emissions_csv, a.ratings_csv),
    )
    parser.add_argument("emissions_csv")
    parser.add_argument("ratings_csv", nargs="?")

    parser = add_command(
        "apply-reviews",
        "merge expert verdicts and rerate the products they touch",
        lambda w, a: apply_reviews(w, _read(w.spark, REVIEWS, a.path)),
    )
    parser.add_argument("path", help="the reviews, as Parquet")

    parser = add_command(
        "train",
        "train the name classifier on the stored labels; prints its test accuracy",
        lambda w, a: learn_ingredient_labels(
            w.read(INGREDIENTS), w.read(EMISSIONS), a.path
        )[1],
    )
    parser.add_argument("path", help="a new path to save the model at")


def _add_maintenance_commands(add_command: CommandFactory) -> None:
    parser = add_command(
        "inspect", "report on quality", lambda w, a: inspection.inspect(w, a.export)
    )
    parser.add_argument(
        "--export", metavar="FOLDER", help="also write the field counts as CSV"
    )

    parser = add_command(
        "check",
        "run the release checks",
        lambda w, a: inspection.check(w, _build_scorer(w.spark, a)),
    )
    _add_scorer_options(parser, FOOTPRINT_TEMPLATE)

    parser = add_command(
        "publish",
        "publish the analytics views",
        lambda w, a: publish.publish_views(w, a.database, a.view_database),
    )
    _add_database_options(parser)

    parser = add_command(
        "export",
        "write the catalog as CSV",
        lambda w, a: offline.export_tables(w, a.folder).folder,
    )
    parser.add_argument("folder")

    parser = add_command(
        "delete", "delete products and names with all that rests on them", _delete
    )
    for table_name in ("products", "ingredients"):
        parser.add_argument(
            f"--{table_name}",
            default="false",
            metavar="SQL",
            help=f"a condition on the {table_name} to delete",
        )

    for name, description, job in (
        (
            "update",
            "update stored products to their landed versions",
            revise.apply_product_updates,
        ),
        ("dashboards", "refresh the report tables", refresh_dashboards),
        ("star-schema", "rebuild the dimensional model", publish.build_star_schema),
        ("audit", "count violations of the table rules", inspection.audit),
        (
            "sync-flags",
            "align has_ingredients with the links",
            maintenance.sync_ingredient_flags,
        ),
        (
            "merge-spellings",
            "merge variant spellings",
            maintenance.merge_variant_spellings,
        ),
    ):
        add_command(name, description, lambda w, _, job=job: job(w))


def _add_file_commands(add_command: CommandFactory) -> None:
    parser = add_command(
        "errors",
        "show malformed input",
        lambda spark, a: find_malformed(spark, a.path, a.format),
    )
    parser.add_argument("path", help="dump files, plain or gzip")
    parser.add_argument("--format", choices=FILE_FORMATS, default="jsonl")

    parser = add_command(
        "diagnose",
        "tell where and why lines are malformed",
        lambda spark, a: diagnose_malformed(spark, a.path, a.source),
    )
    _add_dump_options(parser)

    parser = add_command(
        "classify-offline",
        "classify and rate within a folder of CSV files",
        lambda spark, a: offline.classify_offline(
            offline.CsvFolder(spark, a.folder),
            _build_scorer(spark, a),
            a.threshold,
            a.chunk_size,
        ),
    )
    parser.add_argument("folder")
    parser.add_argument("--threshold", type=float)
    _add_chunk_option(parser, offline.OFFLINE_CHUNK_SIZE)
    _add_scorer_options(parser, SOURCING_TEMPLATE)

    parser = add_command("query", "run a named query on a snapshot", _run_query)
    query_names = sorted(named_queries())
    parser.add_argument(
        "name", choices=query_names, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("data_dir", help="a folder of Parquet tables")
    parser.add_argument(
        "--output", help="a new path to save the result at, instead of showing it"
    )


def _run_all(warehouse: Warehouse, args: Namespace) -> RunSummary:
    option_names = (
        "source",
        "database",
        "view_database",
        "threshold",
        "use_threshold",
        "chunk_size",
    )
    options = {name: getattr(args, name) for name in option_names}
    return run_all(
        warehouse, args.path, _build_scorer(warehouse.spark, args), **options
    )


def _delete(warehouse: Warehouse, args: Namespace) -> DataFrame:
    products = warehouse.read(PRODUCTS).filter(args.products)
    ingredients = warehouse.read(INGREDIENTS).filter(args.ingredients)
    return revise.cascade_deletes(warehouse, products, ingredients)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame | str:
    result = named_queries()[args.name](spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return args.output


def _add_dump_options(parser: ArgumentParser) -> None:
    parser.add_argument("path", help="dump files, plain or gzip")
    parser.add_argument(
        "--source", help="the sender; by default each file's folder name"
    )


def _add_database_options(parser: ArgumentParser) -> None:
    parser.add_argument("--database", default="inciscope")
    parser.add_argument("--view-database", default="analytics")


def _add_classify_options(parser: ArgumentParser) -> None:
    _add_scorer_options(parser, FOOTPRINT_TEMPLATE)
    parser.add_argument("--threshold", type=float, default=CONFIDENCE_THRESHOLD)
    parser.add_argument("--no-threshold", dest="use_threshold", action="store_false")
    _add_chunk_option(parser, CHUNK_SIZE)


def _add_chunk_option(parser: ArgumentParser, default: int) -> None:
    parser.add_argument(
        "--chunk-size",
        type=lambda size: int(size) or None,
        default=default,
        help="names to store at a time; 0 means all",
    )


def _add_scorer_options(parser: ArgumentParser, template: str) -> None:
    scorer_group = parser.add_mutually_exclusive_group()
    scorer_group.add_argument(
        "--model", default=DEFAULT_MODEL, help="a transformers entailment model"
    )
    scorer_group.add_argument(
        "--onnx", metavar="FOLDER", help="an entailment model exported to ONNX"
    )
    scorer_group.add_argument(
        "--name-model", metavar="PATH", help="a saved name classifier"
    )
    scorer_group.add_argument(
        "--lexicon", metavar="PATH", help="a word list, as Parquet"
    )
    parser.add_argument(
        "--template", default=template, help="the entailment hypothesis"
    )
    parser.add_argument(
        "--batch-size", type=int, default=32, help="names per model call"
    )


def _build_scorer(spark: SparkSession, args: Namespace) -> Scorer:
    if args.lexicon:
        return LexiconScorer(_read(spark, LEXICON, args.lexicon))
    if args.name_model:
        return NameModel.load(spark, args.name_model)
    model = (
        OnnxEntailment(args.onnx) if args.onnx else TransformersEntailment(args.model)
    )
    method = ZERO_SHOT_METHOD if model == TransformersEntailment() else "zero-shot"
    return BatchScorer(model, method, args.template, args.batch_size)


def _read(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(path)
