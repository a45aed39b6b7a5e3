"""Queries that classify ingredients as low, medium or high impact."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from inciscope.functions.impact import CONFIDENCE_THRESHOLD, is_confident
from inciscope.jobs import classify
from inciscope.learning.entailment import OnnxEntailment
from inciscope.operators import responses
from inciscope.operators.numbering import with_global_row_number
from inciscope.operators.scoring import (
    BatchModel,
    BatchScorer,
    LexiconScorer,
    Scorer,
    dictionary_names,
    label_names,
    pending_names,
)
from inciscope.schema import (
    EMISSIONS,
    INGREDIENTS,
    LEXICON,
    LINKS,
    MODEL_SCORES,
    PRODUCTS,
)
from inciscope.sources.snapshot import Snapshot

log = logging.getLogger(__name__)

ENTAILMENT_MODEL_SETTING = "spark.inciscope.entailmentModel"

BEST_LABEL_SQL = """
CASE WHEN score_low >= greatest(score_medium, score_high) THEN 'low'
     WHEN score_medium >= score_high THEN 'medium' ELSE 'high' END"""
BEST_SCORE_SQL = "greatest(score_low, score_medium, score_high)"

# Lexicon scores for a relation `names` with the columns id and inci_name.
LEXICON_SCORES_SQL = r"""
SELECT id AS ingredient_id, low / (low + medium + high) AS score_low,
       medium / (low + medium + high) AS score_medium, high / (low + medium + high) AS score_high
FROM (
    SELECT id, 1 + coalesce(sum(weight) FILTER (impact_label = 'low'), 0) AS low,
           1 + coalesce(sum(weight) FILTER (impact_label = 'medium'), 0) AS medium,
           1 + coalesce(sum(weight) FILTER (impact_label = 'high'), 0) AS high
    FROM (SELECT id, regexp_extract_all(lower(inci_name), '[\p{L}\p{Nd}]+') AS words FROM names)
    LEFT JOIN impact_lexicon ON weight >= 1 AND list_contains(words, term)
    GROUP BY id
)
"""

_LATEST_RESPONSES_SQL = """
SELECT * FROM model_scores
WHERE score_low BETWEEN 0 AND 1 AND score_medium BETWEEN 0 AND 1 AND score_high BETWEEN 0 AND 1
  AND NOT isnan(score_low + score_medium + score_high)
QUALIFY row_number() OVER (
    PARTITION BY inci_name, prompt ORDER BY scored_at DESC, response_id DESC) = 1
"""

PENDING_INGREDIENTS_SQL = """
SELECT id AS ingredient_id, inci_name, row_number() OVER (ORDER BY inci_name) AS queue_no
FROM ingredients
WHERE id NOT IN (SELECT ingredient_id FROM ingredient_emissions)
"""


def pending_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredients pending classification, numbered in processing order."""
    snapshot = Snapshot(spark, data_dir)
    pending = pending_names(snapshot.read(INGREDIENTS), snapshot.read(EMISSIONS))
    return with_global_row_number(pending, ["inci_name", "ingredient_id"], "queue_no")


SCORE_INGREDIENTS_SQL = f"WITH names AS (FROM ingredients) {LEXICON_SCORES_SQL}"


def score_ingredients(
    spark: SparkSession,
    data_dir: str,
    model: BatchModel | None = None,
    batch_size: int = 32,
) -> DataFrame:
    """Return label probabilities for every ingredient, using ``model`` or by default the lexicon."""
    snapshot = Snapshot(spark, data_dir)
    if model:
        scorer = BatchScorer(model, method="custom", batch_size=batch_size)
    else:
        scorer = LexiconScorer(snapshot.read(LEXICON))
    return scorer.score(dictionary_names(snapshot.read(INGREDIENTS))).drop("inci_name")


def zero_shot_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every ingredient with the ONNX entailment model in ``spark.inciscope.entailmentModel``.

    No weights ship with this package. Without the setting, this falls back to the lexicon scorer:
    a warning is logged and ``method`` is ``lexicon`` instead of ``zero-shot``.
    """
    snapshot = Snapshot(spark, data_dir)
    model_dir = spark.conf.get(ENTAILMENT_MODEL_SETTING, None)
    if model_dir:
        scorer = BatchScorer(OnnxEntailment(model_dir), method="zero-shot")
    else:
        log.warning(
            "%s is not set; labelling with the word list", ENTAILMENT_MODEL_SETTING
        )
        scorer = LexiconScorer(snapshot.read(LEXICON))
    return label_names(dictionary_names(snapshot.read(INGREDIENTS)), scorer)


CLASSIFY_INCREMENTAL_SQL = f"""
SELECT ingredient_id, estimated_impact, confidence_score, method, false AS is_new
FROM ingredient_emissions
UNION ALL
SELECT ingredient_id, {BEST_LABEL_SQL}, {BEST_SCORE_SQL}, 'lexicon', true
FROM ({SCORE_INGREDIENTS_SQL}) ANTI JOIN ingredient_emissions USING (ingredient_id)
WHERE {BEST_SCORE_SQL} >= 0.6
"""


def classify_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pending names, recompute all product ratings and return stored classifications."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.branch(INGREDIENTS, EMISSIONS, PRODUCTS, LINKS)
    classify.classify(warehouse, LexiconScorer(snapshot.read(LEXICON)), chunk_size=None)
    existing = snapshot.read(EMISSIONS).select(
        "ingredient_id", lit(False).alias("is_new")
    )
    classifications = warehouse.read(EMISSIONS).drop("created_at")
    return classifications.join(existing, "ingredient_id", "left").fillna(
        True, "is_new"
    )


REJECTED_INGREDIENTS_SQL = f"""
SELECT ingredient_id, inci_name, {BEST_LABEL_SQL} AS estimated_impact,
       {BEST_SCORE_SQL} AS confidence_score
FROM ({SCORE_INGREDIENTS_SQL}) JOIN ingredients ON id = ingredient_id
ANTI JOIN ingredient_emissions USING (ingredient_id)
WHERE {BEST_SCORE_SQL} < 0.6
"""


def rejected_ingredients(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Return pending names with confidence below ``threshold``. Defaults to the lexicon scorer."""
    snapshot = Snapshot(spark, data_dir)
    pending = pending_names(snapshot.read(INGREDIENTS), snapshot.read(EMISSIONS))
    labelled = label_names(pending, scorer or LexiconScorer(snapshot.read(LEXICON)))
    return labelled.filter(~is_confident(col("confidence_score"), threshold)).drop(
        "method"
    )


TOP_LABEL_SQL = f"""
SELECT inci_name, prompt, response_id, {BEST_LABEL_SQL} AS estimated_impact,
       {BEST_SCORE_SQL} AS confidence_score, confidence_score >= 0.6 AS accepted
FROM ({_LATEST_RESPONSES_SQL})
"""


def top_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce model responses to one label and confidence score per name and prompt."""
    return responses.top_labels(Snapshot(spark, data_dir).read(MODEL_SCORES))


REFRESH_EMISSIONS_SQL = f"""
SELECT id AS ingredient_id, estimated_impact, confidence_score, 'zero-shot-distilbart' AS method
FROM ({TOP_LABEL_SQL}) JOIN ingredients USING (inci_name)
WHERE prompt = 'footprint' AND accepted
"""


def refresh_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all classifications with a new model run's results and return the stored table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.branch(INGREDIENTS, EMISSIONS)
    classify.refresh_emissions(warehouse, snapshot.read(MODEL_SCORES))
    return warehouse.read(EMISSIONS).drop("created_at")


PROMPT_ENSEMBLE_SQL = f"""
WITH labelled AS (
    SELECT *, {BEST_LABEL_SQL} AS label FROM ({_LATEST_RESPONSES_SQL})
    WHERE prompt IN ('footprint', 'sourcing')
), combined AS (
    SELECT inci_name, min(label) FILTER (prompt = 'footprint') AS footprint_label,
           min(label) FILTER (prompt = 'sourcing') AS sourcing_label, avg(score_low) AS score_low,
           avg(score_medium) AS score_medium, avg(score_high) AS score_high
    FROM labelled GROUP BY inci_name
)
SELECT inci_name, footprint_label, sourcing_label,
       footprint_label = sourcing_label AS prompts_agree,
       {BEST_LABEL_SQL} AS ensemble_label, {BEST_SCORE_SQL} AS ensemble_confidence
FROM combined
"""


def prompt_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each name's labels across the two prompts and compute the ensemble label."""
    return responses.prompt_ensemble(Snapshot(spark, data_dir).read(MODEL_SCORES))
