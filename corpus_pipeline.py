"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the snapshot directory containing
the ``documents`` and ``labels`` tables. Every stage except the last preserves the input columns
and recomputes ``n_chars`` for rows whose text changed.

Null and empty texts pass through every stage except the first, which scores them like any other
text. Texts are never truncated, and ties are broken by the smaller id. The first and fourth stages
process each row by its text regardless of id; the others drop rows with a null id and treat rows
with the same id as one document. Extra columns pass through unchanged, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from inciscope.llm.byte_pair import Tokenizer, count_tokens
from inciscope.llm.corpus import run_steps
from inciscope.llm.near_dedup import drop_near_duplicates
from inciscope.llm.packing import pack_sequences
from inciscope.llm.quality_classifier import drop_low_quality
from inciscope.llm.secret_scan import redact_secrets, scan_secrets
from inciscope.llm.suffix_dedup import remove_repeats
from inciscope.llm.tables import read_good_doc_ids, held_out, read_documents
from inciscope.sources.scratch import scratch_path

# About fifty short words.
MIN_REPEAT_BYTES = 250


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_good_doc_ids(spark, sf_dir).filter(~held_out()))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, 80% similarity)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that become empty as a result."""
    deduped = remove_repeats(_nest_extra_columns(docs), MIN_REPEAT_BYTES)
    changed = size("removed_spans") > 0
    return _restore_columns(
        deduped.withColumn("changed", changed).filter(~changed | (col("text") != "")),
        docs,
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder."""
    scanned = scan_secrets(_nest_extra_columns(docs), scratch_path(spark, "ledger"))
    return _restore_columns(
        redact_secrets(scanned.withColumn("changed", size("secrets") > 0)), docs
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's BPE tokens into training sequences."""
    return pack_sequences(count_tokens(docs, Tokenizer.load()))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("suffix_dedup", remove_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = run_steps(spark, lambda: stage(spark, docs, sf_dir))
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and an ``others`` struct of every column except ``text``.

    Nesting avoids name collisions with the columns that an operator adds.
    """
    other_columns = (
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    )
    return docs.select("doc_id", "text", struct(*other_columns).alias("others"))


def _restore_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` after `_nest_extra_columns`.

    ``n_chars``, if present, is recomputed for rows whose ``changed`` flag is set.
    """
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("changed"), length).otherwise(columns["n_chars"])
    return nested_df.select(*(column.alias(name) for name, column in columns.items()))
