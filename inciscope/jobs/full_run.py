"""Run the pipeline end to end, from dump files to published ratings."""

from dataclasses import dataclass

from inciscope.functions.impact import CONFIDENCE_THRESHOLD
from inciscope.jobs.classify import CHUNK_SIZE, ClassifySummary, classify
from inciscope.jobs.ingest import LoadSummary, ingest
from inciscope.jobs.inspection import inspect
from inciscope.jobs.parse import ParseSummary, parse
from inciscope.jobs.publish import publish_views
from inciscope.operators.scoring import Scorer
from inciscope.schema import Table
from inciscope.session import run_concurrently
from inciscope.sources.warehouse import Warehouse

INSPECTION_REPORT = Table(
    "inspection_report",
    {
        "section": "string",
        "metric": "string",
        "number_value": "double",
        "time_value": "timestamp_ntz",
    },
)


@dataclass(frozen=True)
class RunSummary:
    loaded: LoadSummary
    parsed: ParseSummary
    classified: ClassifySummary


def run_all(
    warehouse: Warehouse,
    path: str,
    scorer: Scorer,
    source: str | None = None,
    database: str = "inciscope",
    view_database: str = "analytics",
    threshold: float = CONFIDENCE_THRESHOLD,
    use_threshold: bool = True,
    chunk_size: int | None = CHUNK_SIZE,
) -> RunSummary:
    """Ingest, parse, inspect, classify, rate and publish. Also writes ``inspection_report``.

    A failed stage aborts the run and its error propagates. Every stage is idempotent, so rerun
    the pipeline to resume.
    """
    load_summary = ingest(warehouse, path, source)
    parse_summary = parse(warehouse)
    classify_summary, _ = run_concurrently(
        warehouse.spark,
        lambda: classify(warehouse, scorer, threshold, use_threshold, chunk_size),
        lambda: warehouse.replace(INSPECTION_REPORT, inspect(warehouse)),
    )
    publish_views(warehouse, database, view_database)
    return RunSummary(load_summary, parse_summary, classify_summary)
