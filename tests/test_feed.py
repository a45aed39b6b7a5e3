import json
import random
from collections import Counter, defaultdict

from inciscope.operators import feed
from inciscope.schema import FEED_DOCUMENTS, FEED_LINES, RAW_PRODUCTS
from tests import by_hand


def statuses_by_file(lines):
    status_counts = defaultdict(Counter)
    for line in lines:
        status_counts[line.file_name][by_hand.status(line.line_text)] += 1
    return status_counts


def assert_frequent_within_tolerance(result_df, texts):
    counts = Counter(
        name for text in texts for name in by_hand.entry_texts(by_hand.record(text))
    )
    total = counts.total()
    estimates = dict(result_df.collect())
    assert {name for name, count in counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for name, estimate in estimates.items():
        assert counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_frequent_mentions_stay_within_tolerance_when_sketches_overflow(spark):
    names = [f"rare {n}" for n in range(80_000)]
    names += [f"common {n}" for n in range(40) for _ in range(300 + 10 * n)]
    random.Random(3).shuffle(names)
    texts = [
        json.dumps(
            {"ingredients": [{"text": name} for name in names[start : start + 100]]}
        )
        for start in range(0, len(names), 100)
    ]
    lines_df = spark.createDataFrame([(text,) for text in texts], "line_text string")
    assert_frequent_within_tolerance(feed.frequent_mentions(lines_df), texts)
