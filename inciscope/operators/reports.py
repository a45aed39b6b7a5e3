"""Reporting tables for the dashboards.

``rated_products`` comes from `ratings.with_ratings` and ``facts`` from `views.ingredient_facts`.
Every measure uses partial aggregation, so a skewed brand or ingredient shuffles one row per task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    row_number,
    when,
    zeroifnull,
)

from inciscope.functions.expressions import percent
from inciscope.functions.impact import LABELS
from inciscope.functions.lists import members
from inciscope.operators.joins import lookup_join
from inciscope.operators.numbering import with_global_row_number
from inciscope.operators.ratings import link_weight, join_link_scores
from inciscope.operators.rows import explode_records, row_count
from inciscope.operators.views import impact_dimension
from inciscope.sources.scratch import materialize

DIMENSIONS = {"brand": "brands", "category": "categories", "country": "countries"}


def executive_kpis(rated_products: DataFrame) -> DataFrame:
    """Return one row with analysed and rated product counts, mean score and percent rated high."""
    return rated_products.agg(
        count_if("has_ingredients").alias("products_analyzed"),
        F.count("avg_score").alias("products_rated"),
        avg("avg_score").alias("avg_impact_score"),
        percent(_count_in_band("high"), F.count("avg_score")).alias("high_impact_pct"),
    )


def impact_distribution(rated_products: DataFrame) -> DataFrame:
    """Return the product count and percent per impact band, with unrated products as ``unknown``."""
    counts = rated_products.select(
        explode_records(
            {
                "impact_label": label,
                "product_count": _count_in_band(label),
                "pct_of_products": percent(_count_in_band(label), F.count("*")),
            }
            for label in (*LABELS, "unknown")
        )
    )
    label_order = impact_dimension(rated_products.sparkSession).select(
        "impact_label", "sort_order"
    )
    return label_order.join(counts, "impact_label")


def top_brands(rated_products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` brands by mean score."""
    brands = (
        rated_products.filter(col("avg_score").isNotNull())
        .select(explode(members("brands")).alias("brand"), "avg_score")
        .groupBy("brand")
        .agg(F.count("*").alias("rated_count"), avg("avg_score").alias("avg_score"))
    )
    score = F.round("avg_score", 9)
    rankings = explode_records(
        [{"ranking": "highest", "key": -score}, {"ranking": "lowest", "key": score}]
    )
    # Spark applies the limit before the shuffle, so each task emits at most k rows per ranking.
    rank = row_number().over(Window.partitionBy("ranking").orderBy("key", "brand"))
    return (
        brands.select("*", rankings)
        .select("ranking", rank.alias("place"), "brand", "rated_count", "avg_score")
        .filter(col("place") <= k)
    )


def impact_by_dimension(rated_products: DataFrame) -> DataFrame:
    """Return the product count, mean score and band percentages per brand, category and country."""
    lists = explode_records(
        {"dimension": name, "list": col(column)} for name, column in DIMENSIONS.items()
    )
    rated_count = F.count("avg_score")
    return (
        rated_products.select("*", lists)
        .withColumn("member", explode(members("list")))
        .groupBy("dimension", "member")
        .agg(
            F.count("*").alias("product_count"),
            rated_count.alias("rated_count"),
            avg("avg_score").alias("avg_score"),
            *(
                percent(_count_in_band(label), rated_count).alias(f"pct_{label}")
                for label in LABELS
            ),
        )
    )


def impact_cube(rated_products: DataFrame) -> DataFrame:
    """Aggregate measures for every brand, category and country combination; ``''`` means all.

    ``cube()`` over the exploded lists would count a product once per member in the totals.
    Appending an "all" member to each list instead counts a product exactly once per cube cell.
    """
    exploded = rated_products
    for name, column in DIMENSIONS.items():
        exploded = exploded.withColumn(name, explode(array_append(members(column), "")))
    return exploded.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("product_count"),
        F.count("avg_score").alias("rated_count"),
        _count_in_band("high").alias("high_count"),
        avg("avg_score").alias("avg_score"),
    )


def score_quantiles(
    rated_products: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Return the approximate 10th, 50th and 90th percentile scores per category."""
    quantiles = percentile_approx("avg_score", [0.1, 0.5, 0.9], int(1 / relative_error))
    return (
        rated_products.filter(col("avg_score").isNotNull())
        .select(explode(members("categories")).alias("category"), "avg_score")
        .groupBy("category")
        .agg(
            F.count("*").alias("rated_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )


def brand_profile(
    products: DataFrame, links: DataFrame, emissions: DataFrame, hll_precision: int = 14
) -> DataFrame:
    """Return each brand's product count and approximate distinct ingredient counts.

    Ingredients are counted both overall and for high impact only. HyperLogLog sketches with 14-bit
    precision have a standard error below 1%.
    """

    def approx_distinct(ingredient_id: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(ingredient_id, hll_precision))

    product_brands = products.select(
        col("id").alias("product_id"), members("brands").alias("brands")
    )
    ingredient_id = col("ingredient_id")
    brand = explode("brands").alias("brand")
    scored_links = join_link_scores(links, emissions, with_unlabelled=True)
    estimates = (
        lookup_join(scored_links, product_brands, "product_id")
        .select(brand, ingredient_id, "value")
        .groupBy("brand")
        .agg(
            approx_distinct(ingredient_id).alias("distinct_ingredients"),
            approx_distinct(when(col("value") == 3, ingredient_id)).alias(
                "distinct_high"
            ),
        )
    )
    counts = (
        product_brands.select(brand)
        .groupBy("brand")
        .agg(F.count("*").alias("product_count"))
    )
    return counts.join(estimates, "brand", "left").fillna(0)


def with_product_count(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``product_count``, the number of links to each ingredient."""
    usage = links.groupBy("ingredient_id").agg(F.count("*").alias("product_count"))
    return facts.join(usage, "ingredient_id", "left").fillna(0, "product_count")


def high_impact_ingredients(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Rank all high-impact ingredients by the number of products that use them."""
    high_impact = with_product_count(
        facts.filter(col("estimated_impact") == "high"), links
    )
    return with_global_row_number(
        high_impact.select(
            "ingredient_id", "inci_name", "confidence_score", "product_count"
        ),
        [desc("product_count"), "inci_name", "ingredient_id"],
        "place",
    )


def confidence_vs_usage(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ingredient's confidence score, trust level and product count."""
    return with_product_count(
        facts.drop("impact_score", "method", "recorded_at"), links
    )


def confidence_histogram(emissions: DataFrame, bins: int = 10) -> DataFrame:
    """Count classifications per equal-width confidence bin. The last bin includes 1."""
    confidence = col("confidence_score")

    def build_bin_record(bin_no: int) -> dict[str, object]:
        lower, upper = (bin_no - 1) / bins, bin_no / bins
        count = count_if(
            (confidence >= lower) & ((confidence < upper) | lit(bin_no == bins))
        )
        return {
            "bin_no": bin_no,
            "lower_edge": lower,
            "upper_edge": upper,
            "ingredient_count": count,
            "pct_of_ingredients": percent(count, F.count("*")),
        }

    histogram = explode_records(
        build_bin_record(bin_no) for bin_no in range(1, bins + 1)
    )
    return emissions.filter(confidence.between(0, 1)).select(histogram)


def classification_coverage(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row with the percentages of ingredients and of links that are classified."""
    is_classified = col("impact_score") > 0
    covered_links = zeroifnull(F.sum(when(is_classified, col("product_count"))))
    return (
        with_product_count(facts, links)
        .agg(
            F.count("*").alias("ingredient_count"),
            count_if(is_classified).alias("classified_count"),
            percent(count_if(is_classified), F.count("*")).alias("coverage_pct"),
            covered_links.alias("covered_links"),
        )
        .withColumn("link_coverage_pct", percent("covered_links", row_count(links)))
        .drop("covered_links")
    )


def classification_backlog(
    facts: DataFrame, rated_products: DataFrame, links: DataFrame
) -> DataFrame:
    """Rank unclassified ingredients by how many unrated products would gain a rating from each."""
    backlog = facts.filter(col("impact_score") == 0).select(
        "ingredient_id", "inci_name"
    )
    product_scores = rated_products.filter("has_ingredients").select(
        "product_id", "avg_score"
    )
    backlog_links = lookup_join(
        links, materialize(backlog.select("ingredient_id")), "ingredient_id"
    )
    usage = (
        lookup_join(backlog_links, product_scores, "product_id")
        .groupBy("ingredient_id")
        .agg(
            F.count("*").alias("product_count"),
            count_if(col("avg_score").isNull() & (link_weight() > 0)).alias(
                "unlock_count"
            ),
        )
    )
    return with_global_row_number(
        backlog.join(usage, "ingredient_id", "left").fillna(
            0, ["product_count", "unlock_count"]
        ),
        [desc("unlock_count"), desc("product_count"), "ingredient_id"],
        "place",
    )


def product_drillthrough(
    rated_products: DataFrame,
    facts: DataFrame,
    links: DataFrame,
    product_filter: Column | str | None = None,
) -> DataFrame:
    """Return each link with its ingredient's impact and its product's impact band.

    ``product_filter`` is a predicate on ``rated_products``; by default all products are included.
    """
    columns = (
        "product_id",
        "product_name",
        col("estimated_impact").alias("product_impact"),
    )
    if product_filter is None:
        products = rated_products.select(*columns)
    else:
        # Materialize so that Spark knows the filtered size and can avoid shuffling all links.
        products = materialize(rated_products.filter(product_filter).select(*columns))
    ingredients = facts.withColumnRenamed("estimated_impact", "ingredient_impact")
    return lookup_join(
        lookup_join(links, products, "product_id"), ingredients, "ingredient_id"
    ).select(
        "product_id",
        "ingredient_id",
        "product_name",
        "product_impact",
        "inci_name",
        "rank",
        "percentage_estimated",
        "ingredient_impact",
        "confidence_score",
    )


def _count_in_band(label: str) -> Column:
    return count_if(col("estimated_impact") == label)
