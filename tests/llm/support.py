"""Test helpers for building and inspecting small synthetic corpora."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu an el ir os ür".split()
)

# Covers duplicate rows, an ID with conflicting texts, a null ID, and null and empty texts.
EDGE_CASE_ROWS = [(1, "same row"), (1, "same row"), (2, "a"), (2, "b")]
EDGE_CASE_ROWS += [(None, "no id"), (3, None), (4, "")]
EDGE_CASE_DOCUMENTS = {1: "same row", 2: "b", 3: None, 4: ""}

# Use small Arrow batches and many partitions so groups of rows span batch and task boundaries.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def corpus(spark, rows, extra_columns=()):
    """Build a (doc_id, text) DataFrame from pairs or a dict.

    Each column in ``extra_columns`` is filled with its own name.
    """
    pairs = rows.items() if isinstance(rows, dict) else rows
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs], schema
    )
    return spark.createDataFrame(table).select(
        "*", *(lit(name).alias(name) for name in extra_columns)
    )


def words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(count)
    ]


def generate_text(seed, n_words):
    return " ".join(words(seed, n_words))


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def column(folder, table, key_col, value_col):
    columns = pq.read_table(
        Path(folder, f"{table}.parquet"), columns=[key_col, value_col]
    ).to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
