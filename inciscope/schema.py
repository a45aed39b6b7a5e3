"""Catalog table definitions: columns, keys and constraints.

Parquet does not enforce constraints. Writers rely on ``key`` to stay idempotent, and
``operators.constraints`` validates all constraints.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

_VALID_LABEL_SQL = "IN ('low', 'medium', 'high')"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key of a warehouse table.

    ``natural_key`` identifies a row when the primary key is a surrogate key. ``checks`` maps
    columns to SQL check constraints, and ``parents`` maps foreign keys to the referenced tables.
    """

    name: str
    columns: Mapping[str, str]
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, "Table"] = field(default_factory=dict)

    @property
    def primary_key(self) -> str:
        return next(iter(self.columns))

    @property
    def key(self) -> list[str]:
        """The key columns used to match incoming rows to existing rows."""
        return list(self.natural_key or (self.primary_key,))

    @property
    def identity(self) -> list[str]:
        """The columns that identify an existing row for updates and deletes."""
        return ["id"] if self.primary_key == "id" else self.key

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


# Raw records as received. Only the first record per product code is kept, across all sources.
RAW_PRODUCTS = Table(
    "raw_products",
    {
        "id": "bigint",
        "source": "string",
        "product_code": "string",
        "raw_json": "string",
        "ingested_at": "timestamp_ntz",
        "file_name": "string",
        "element_no": "int",
    },
    natural_key=("product_code",),
    required=("source", "raw_json"),
)

# Cleaned products. Brands, categories and countries are lists joined by ', '.
PRODUCTS = Table(
    "products",
    {
        "id": "bigint",
        "raw_product_id": "bigint",
        "product_name": "string",
        "code": "string",
        "brands": "string",
        "categories": "string",
        "countries": "string",
        "quantity_text": "string",
        "source": "string",
        "total_quantity": "double",
        "unit": "string",
        "has_ingredients": "boolean",
        "created_at": "timestamp_ntz",
    },
    natural_key=("source", "code"),
    required=("product_name", "code"),
    checks={"unit": "IN ('g', 'ml', 'l', 'kg')"},
    parents={"raw_product_id": RAW_PRODUCTS},
)

# Ingredient dictionary. Names are compared by exact match.
INGREDIENTS = Table(
    "ingredients",
    {
        "id": "bigint",
        "inci_name": "string",
        "function": "string",
        "normalized_name": "string",
        "co2_impact": "string",
        "is_good": "boolean",
        "created_at": "timestamp_ntz",
    },
    natural_key=("inci_name",),
    required=("inci_name",),
    checks={"co2_impact": _VALID_LABEL_SQL},
)

# Product-ingredient bridge table, with each ingredient's percentage and rank in the list.
LINKS = Table(
    "product_ingredients",
    {
        "id": "bigint",
        "product_id": "bigint",
        "ingredient_id": "bigint",
        "percentage_estimated": "double",
        "rank": "int",
    },
    natural_key=("product_id", "ingredient_id"),
    checks={"percentage_estimated": "BETWEEN 0 AND 100"},
    parents={"product_id": PRODUCTS, "ingredient_id": INGREDIENTS},
)

# Ingredient classifications. An ingredient with no row here is pending classification.
EMISSIONS = Table(
    "ingredient_emissions",
    {
        "ingredient_id": "bigint",
        "estimated_impact": "string",
        "confidence_score": "double",
        "method": "string",
        "created_at": "timestamp_ntz",
    },
    checks={"estimated_impact": _VALID_LABEL_SQL},
    parents={"ingredient_id": INGREDIENTS},
)

# Product ratings, one row per rated product.
RATINGS = Table(
    "co2_metrics",
    {
        "product_id": "bigint",
        "estimated_impact": "string",
        "method": "string",
        "updated_at": "timestamp_ntz",
        "avg_score": "double",
        "classified_links": "bigint",
    },
    checks={"estimated_impact": _VALID_LABEL_SQL},
    parents={"product_id": PRODUCTS},
)

WAREHOUSE_TABLES = (RAW_PRODUCTS, PRODUCTS, INGREDIENTS, LINKS, EMISSIONS, RATINGS)

# Auxiliary warehouse tables maintained by jobs.

# Classification results below the confidence threshold.
REJECTED_NAMES = Table(
    "rejected_ingredients",
    {
        "ingredient_id": "bigint",
        "inci_name": "string",
        "estimated_impact": "string",
        "confidence_score": "double",
        "method": "string",
        "created_at": "timestamp_ntz",
    },
)

# Maps each merged ingredient id to the id of the surviving record.
MERGED_IDS = Table(
    "merged_ingredient_ids", {"ingredient_id": "bigint", "survivor_id": "bigint"}
)

# Dump files fully processed by the ingestion stream.
LANDED_FILES = Table("landed_files", {"path": "string"})

# Hourly line counts per source, by ingestion outcome.
FEED_HEALTH = Table(
    "feed_health",
    {
        "source": "string",
        "hour_start": "timestamp_ntz",
        "line_count": "bigint",
        "blank_count": "bigint",
        "error_count": "bigint",
        "offered": "bigint",
        "no_code": "bigint",
    },
    natural_key=("source", "hour_start"),
)

# Input tables supplied by other teams and tools.

# JSON-lines dump files, archived line by line.
FEED_LINES = Table(
    "feed_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "source": "string",
        "received_at": "timestamp_ntz",
        "line_text": "string",
    },
)

# JSON dump files, one row per file.
FEED_DOCUMENTS = Table(
    "feed_documents",
    {
        "file_name": "string",
        "source": "string",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
)

# Logged responses from an external text model. May contain duplicates.
MODEL_SCORES = Table(
    "model_scores",
    {
        "response_id": "bigint",
        "inci_name": "string",
        "prompt": "string",
        "score_low": "double",
        "score_medium": "double",
        "score_high": "double",
        "scored_at": "timestamp_ntz",
    },
)

# Lowercase terms that indicate an impact label.
LEXICON = Table(
    "impact_lexicon", {"term": "string", "impact_label": "string", "weight": "int"}
)

# Expert labels for individual ingredients. May contain duplicates.
REVIEWS = Table(
    "expert_reviews",
    {
        "review_id": "bigint",
        "ingredient_id": "bigint",
        "expert_label": "string",
        "reviewed_at": "timestamp_ntz",
    },
)

# Rows imported from a manually edited dictionary file.
IMPORTED_DICTIONARY = Table(
    "csv_ingredients", {"id": "bigint", "inci_name": "string", "row_no": "bigint"}
)

# Rows imported from an offline run's results file, with values as unparsed strings.
IMPORTED_RESULTS = Table(
    "csv_emissions",
    {
        "row_no": "bigint",
        "ingredient_id": "bigint",
        "estimated_impact": "string",
        "confidence_score": "string",
        "method": "string",
        "created_at": "string",
    },
)
