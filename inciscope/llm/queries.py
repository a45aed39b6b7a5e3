"""Corpus operators exposed as named ``(spark, data_dir)`` queries over a snapshot's full tables.

For operators with large outputs, the query returns counts and SHA-256 digests instead, so that two
runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from inciscope.llm.byte_pair import Tokenizer, count_tokens, decode, encode
from inciscope.llm.corpus import broadcast_if_small
from inciscope.llm.license_scan import scan_licenses
from inciscope.llm.near_dedup import find_near_duplicates
from inciscope.llm.packing import pack_sequences
from inciscope.llm.quality_classifier import classify_quality
from inciscope.llm.quality_rules import apply_quality_rules
from inciscope.llm.secret_scan import BASE_RULES, scan_secrets
from inciscope.llm.shared_passages import find_shared_passages
from inciscope.llm.sketches import SimilarityConfig
from inciscope.llm.suffix_dedup import remove_repeats
from inciscope.llm.surrogates import replace_personal_data
from inciscope.llm.tables import read_good_doc_ids, held_out, read_documents, read_table
from inciscope.llm.top_k import top_k_inner_products
from inciscope.sources.scratch import scratch_path

SURROGATE_KEY_SETTING = "spark.inciscope.surrogateSecret"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating 400-byte substrings.

    A passage of over 50 words can be shorter than 400 bytes, in which case it is kept.
    ``n_shared_words`` counts the input words in passages of over 50 words that also occur in
    another document, whether or not they are removed.
    """
    docs = read_documents(spark, data_dir)
    shared_word_counts = (
        find_shared_passages(docs, min_words=51)
        .groupBy("doc_id")
        .agg(F.sum(col("end") - col("start")).alias("n_shared_words"))
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    dedup_stats = remove_repeats(docs, min_bytes=400).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    return (
        dedup_stats.join(shared_word_counts.hint("merge"), "doc_id", "left")
        .fillna({"n_shared_words": 0})
        .withColumn("has_shared_passage", col("n_shared_words") > 0)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger; return counts per base rule and spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        read_documents(spark, data_dir), scratch_path(spark, "ledger")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document's BPE tokens fall in training sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        count_tokens(read_documents(spark, data_dir), Tokenizer.load())
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the 50k byte-level vocabulary, then decode it."""
    tokenizer = Tokenizer.load()
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return decode(encode(read_documents(spark, data_dir), tokenizer), tokenizer).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data (PII) in each text with surrogates.

    The key is read from the Spark setting `SURROGATE_KEY_SETTING`. If unset, the key is empty, and
    anyone could check a guessed original value against its surrogate.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    return replace_personal_data(read_documents(spark, data_dir), key).select(
        "doc_id",
        "text",
        size("replacements").cast("bigint").alias("n_replaced"),
        "replacements",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels outside the 20% holdout."""
    positives = read_good_doc_ids(spark, data_dir).filter(~held_out())
    return classify_quality(read_documents(spark, data_dir), positives).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their strictest class and the matched sentences."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "license_class", "license_sentences"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using those labelled good as the trusted corpus."""
    docs = read_documents(spark, data_dir)
    trusted_docs = docs.join(
        broadcast_if_small(read_good_doc_ids(spark, data_dir)), "doc_id", "left_semi"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, trusted_docs).select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, return the top 10 other vectors by fixed-point inner product."""

    def to_fixed_point(component: Column) -> Column:
        scaled = 1024 * component.cast("double")
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    items = embeddings.select(
        "vec_id", transform("embedding", to_fixed_point).alias("vector")
    )
    queries = items.filter(col("vec_id") % 100 == 0)
    return top_k_inner_products(queries, items, 10, skip_own_id=True)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and an 80% Jaccard threshold."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
