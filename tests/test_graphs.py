import itertools
import random
from collections import defaultdict
from os.path import commonprefix
from statistics import fmean

from inciscope.functions.impact import LABELS
from inciscope.operators import propagation, spelling
from inciscope.operators.components import connected_components
from inciscope.plans.dictionary import spelling_clusters
from inciscope.plans.ratings import propagate_impact
from inciscope.schema import EMISSIONS, INGREDIENTS, LINKS
from tests import by_hand
from tests.support import assert_rows, create_df, read_rows


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def are_neighbours(left, right):
    if left == right:
        return left != ""
    if min(len(left), len(right)) < 8 or abs(len(left) - len(right)) > 1:
        return False
    pos = len(commonprefix([left, right]))
    is_one_edit = any(
        left[pos + i :] == right[pos + j :] for i, j in ((1, 1), (0, 1), (1, 0))
    )
    return is_one_edit and list(filter(str.isdecimal, left)) == list(
        filter(str.isdecimal, right)
    )


def expected_clusters(names):
    normalized = {
        key: "".join(
            char for char in name.lower() if char.isalpha() or char.isdecimal()
        )
        for key, name in names
    }
    pairs = itertools.combinations(normalized, 2)
    clusters = find_connected_components(
        normalized,
        ((a, b) for a, b in pairs if are_neighbours(normalized[a], normalized[b])),
    )
    return [(key, min(cluster), len(cluster)) for key, cluster in clusters.items()]


def test_spelling_clusters(spark, data_dir):
    names = [(row.id, row.inci_name) for row in read_rows(data_dir, INGREDIENTS)]
    assert_rows(spelling_clusters(spark, data_dir), expected_clusters(names))


def test_spelling_clusters_with_many_similar_names_containing_digits(spark):
    rng = random.Random(4)
    texts = {
        "oil-" + "".join(rng.choices("ab1é水2", k=rng.randint(4, 6)))
        for _ in range(900)
    }
    names = list(zip(rng.sample(range(5000), len(texts)), sorted(texts)))
    assert_rows(
        spelling.spelling_clusters(create_df(spark, INGREDIENTS, names)),
        expected_clusters(names),
    )


def test_single_edit_is_detected_at_any_position_in_long_names(spark):
    rng, texts = random.Random(7), []
    for length in (63, 64, 65, 128, 129, 65 * 65):
        for pos in {0, 62, 63, 64, 65, 127, 128, length - 2, length - 1} & set(
            range(length)
        ):
            for edit in ("", "x", "xy", "1"):
                text = "".join(rng.choices("abcé", k=length))
                texts += [text, text[:pos] + edit + text[pos + 1 :]]
    names = list(enumerate(texts))
    assert_rows(
        spelling.spelling_clusters(create_df(spark, INGREDIENTS, names)),
        expected_clusters(names),
    )


def test_very_long_names_are_compared_without_truncation(spark):
    prefix = "shea butter, " * 20_000
    names = list(enumerate([prefix + "oil", prefix + "oel", prefix + "wax"]))
    result_df = spelling.spelling_clusters(create_df(spark, INGREDIENTS, names))
    assert_rows(result_df, [(0, 0, 2), (1, 0, 2), (2, 2, 1)])


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled = random.Random(1).sample(range(1000, 1300), 300)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(shuffled),
        (7, 7),
        (2, 1),
    ]
    edges += [(9999, leaf) for leaf in range(-200, -100)]
    components = find_connected_components(itertools.chain(*edges), edges)
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


def test_propagate_impact(spark, data_dir):
    links = read_rows(data_dir, LINKS)
    seed_scores = {
        row.ingredient_id: LABELS.index(row.estimated_impact) + 1
        for row in read_rows(data_dir, EMISSIONS)
        if row.estimated_impact in LABELS
    }
    products_by_ingredient = defaultdict(list)
    for link in links:
        if link.ingredient_id not in seed_scores:
            products_by_ingredient[link.ingredient_id].append(link.product_id)
    scores = dict.fromkeys(products_by_ingredient, 1.5) | seed_scores
    for _ in range(10):
        means = {
            p: fmean(map(scores.get, ids))
            for p, ids in by_hand.group_ingredients_by_product(links).items()
        }
        scores |= {
            key: fmean(map(means.get, products))
            for key, products in products_by_ingredient.items()
        }
    expected = [
        (key, len(products), scores[key])
        for key, products in products_by_ingredient.items()
    ]
    assert_rows(propagate_impact(spark, data_dir), expected)


def test_unreachable_ingredients_keep_exact_neutral_score(spark):
    links_df = create_df(spark, LINKS, [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 4)])
    result_df = propagation.propagate_impact(
        links_df, create_df(spark, EMISSIONS, [(4, "high")]), 2
    )
    assert [row.estimated_score for row in result_df.collect()] == [1.5] * 3
