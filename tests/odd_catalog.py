"""A small test catalog of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from inciscope import schema

ALL_TABLES = (
    schema.FEED_LINES,
    schema.FEED_DOCUMENTS,
    schema.RAW_PRODUCTS,
    schema.PRODUCTS,
    schema.INGREDIENTS,
    schema.LINKS,
    schema.EMISSIONS,
    schema.MODEL_SCORES,
    schema.LEXICON,
    schema.REVIEWS,
    schema.IMPORTED_DICTIONARY,
    schema.IMPORTED_RESULTS,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
COMBINING_ACCENT = "\N{COMBINING ACUTE ACCENT}"
NON_BMP_LETTER = "\N{MATHEMATICAL BOLD CAPITAL A}"

NAME_FRAGMENTS = [
    "Aqua",
    "Glycerin",
    "Shea Butter",
    "karité",
    "oil",
    "Fragrance",
    "INCI",
    "Ingrédients",
    "fr:",
    "Вода",
    "水",
    "E330",
    "e 12",
    "10ml",
    "5 g",
    "2.5%",
    "3%x",
    "fr: 7",
    "CI 77891",
    "(",
    ")",
    "[",
    "{",
    "*",
    "-",
    ":",
    "/",
    ".",
    "_",
    "²",
    "🌿",
    "Centella",
    "made in",
    "1,2-diol",
    "0",
    "\n",
    NO_BREAK_SPACE,
    EM_SPACE,
    COMBINING_ACCENT,
    NON_BMP_LETTER,
]
LIST_FRAGMENTS = [
    "l'eau",
    "ANTI-age",
    "face",
    "care",
    "h&m",
    "3m",
    "50",
    "ml",
    "C",
    "30°",
    "+",
    "états-unis",
    "en:spain",
    "UK",
    "ßal",
    "ǆon",
    "ΟΔΟΣ",
    "Лес",
    "花",
    "***",
    "_",
    ",",
    ",",
    ";",
    NO_BREAK_SPACE,
    COMBINING_ACCENT,
]
QUANTITY_FRAGMENTS = [
    "2",
    "50",
    "1,5",
    "0.25",
    ".",
    "1.2.3",
    "x",
    "X",
    "×",
    "ml",
    "L",
    "g",
    "kg",
    "mg",
    "oz",
    "lingettes",
    "/",
    NO_BREAK_SPACE,
]
HEADINGS = [
    "",
    "",
    "Ingredients: ",
    "İÇERİK / inci/",
    "Composition : Talc. INGRÉDIENT:",
    "Vinci:",
]
INVALID_TEXT_VALUES = [
    None,
    7,
    0,
    -3,
    1.0,
    2.5,
    10**25,
    10**45,
    True,
    [],
    ["a"],
    {},
    "",
    " ",
]
PERCENTS = [
    None,
    0,
    100,
    12.5,
    100.01,
    -2,
    1e-7,
    "30",
    " 8 ",
    "1e1",
    "+.5",
    "5.",
    "7d",
    "4%",
    "NaN",
    "",
    True,
    [1],
]
RANKS = [None, 1, 2, 9, -1, 2.0, "3", 2**31, True]
LABELS = ["low", "medium", "high"] * 4 + [None, "High", "unknown", "unclassified"]

EDGE_CASE_LINES = [
    "",
    " \t",
    EM_SPACE,
    "null",
    "17",
    '"text"',
    '[{"code":"1"}]',
    "{}",
    "oops",
    '{"code":"2"',
    '{"code":"2",}',
    "{'code':'2'}",
    '{"code":"2"} x',
    '{"code":"2"},',
    '{"code":"2"}]',
    '{"code":"2"}{"code":"3"}',
    '{"code":"2"},{"code":"3"}',
    '{"code":"2"},{"_seal":0}]',
    "1,2",
    '{"code":"2","x":NaN}',
    '{"code":"2","x":01}',
    '{"code":"2","x":"\t"}',
    '{"code":"2"}//',
    '{"code":0}',
    '{"code":-0}',
    '{"code":"0"}',
    '{"code":" "}',
    '{"code":""}',
    '{"code":null}',
    '{"code":false}',
    '{"code":true}',
    '{"code":4.0}',
    '{"code":4e2}',
    '{"code":-5}',
    '{"code":["6"]}',
    '{"Code":"7"}',
    '{"x":{"code":"8"}}',
    '{"code":"9","code":"10"}',
    '{"code":"11","code":null}',
    '{"code":"12","x":{"a":1,"a":2}}',
    '{"code":"13","_seal":[]}',
    f'{{"code":{10**25}}}',
    f'{{"code":{10**45}}}',
    f'{NO_BREAK_SPACE}{{"code":"14"}}{EM_SPACE}',
]
EDGE_CASE_BODIES = [
    "",
    " \n",
    "[]",
    "3",
    "null",
    '"text"',
    '[{"code":"d1"}',
    '[{"code":"d1"}] x',
    '[{"code":"d1"},]',
    '{"code":"d1"},{"code":"d2"}',
    '[{"code":"d1"}],[1]',
    '{"products":[{"code":"d3"}]}',
    '\n [7, null, [{"code":"d4"}], "{\\"code\\":\\"d5\\"}",\n {"code":"d6","rank":2.0,"n":1e-7}]\n',
    '{\n "code": 77,\n "name": "é\\n🌿"\n}',
    '[{"code":"d6"},{"code":"d7","code":"d8"},{"code":0}]',
]
FILE_NAMES = ["b.jsonl", "_a.jsonl.gz", "B 1+1%41.jsonl", "é:[x].jsonl.gz", "c.jsonl"]
SOURCES = ["north", "south/east", "a b%20"]

START_TIME = datetime(2026, 3, 29, 1, 30)


def generate_edge_case_tables(seed=1):
    """Return a list of rows for every input table, keyed by table definition."""
    rng = random.Random(seed)
    names = _generate_ingredient_names(rng)
    ids = [*names, 900, 901]
    return {
        schema.FEED_LINES: _generate_feed_lines(rng),
        schema.FEED_DOCUMENTS: _generate_feed_documents(rng),
        schema.RAW_PRODUCTS: [
            (
                n * 3,
                SOURCES[n % 3],
                f"c{n}",
                _generate_json_record(rng, f"c{n}"),
                rng.choice([None, _random_timestamp(rng)]),
            )
            for n in range(300)
        ],
        schema.PRODUCTS: [_generate_product(rng, n) for n in range(-5, 150)],
        schema.INGREDIENTS: list(names.items()),
        schema.LINKS: _generate_links(rng, ids),
        schema.EMISSIONS: [
            _generate_emission(rng, n) for n in rng.sample(ids, len(ids) * 2 // 3)
        ],
        schema.MODEL_SCORES: _add_duplicates(
            [_generate_response(rng, n, names) for n in range(200)]
        ),
        schema.LEXICON: [
            ("aqua", "low", 9),
            ("oil", "high", 2),
            ("karité", "low", 2),
            ("вода", "medium", 4),
            ("glycerin", "High", 5),
            ("shea", "high", 0),
            ("77891", "medium", 2),
        ],
        schema.REVIEWS: _add_duplicates(
            [
                (
                    n,
                    rng.choice(ids),
                    rng.choice([*LABELS, " LOW ", "\thigh", "unsure"]),
                    _random_timestamp(rng),
                )
                for n in range(150)
            ]
        ),
        schema.IMPORTED_DICTIONARY: [
            (
                n,
                rng.choice(
                    [*names.values(), *[None, "", NO_BREAK_SPACE, "NA", "null"] * 4]
                ),
                index * 2,
            )
            for index, n in enumerate(rng.sample(ids, len(ids)))
        ],
        schema.IMPORTED_RESULTS: [
            _generate_imported_result(rng, n * 7 % 61, ids) for n in range(61)
        ],
    }


def _random_text(rng, fragments, max_fragments):
    return "".join(
        rng.choice(fragments) + rng.choice(["", " "])
        for _ in range(rng.randint(1, max_fragments))
    )


def _random_timestamp(rng):
    return START_TIME + timedelta(
        minutes=20 * rng.randrange(9), microseconds=rng.choice([0, 123456])
    )


def _add_duplicates(rows):
    return rows + rows[::7]


def _drop_and_corrupt_fields(rng, fields):
    return {
        key: rng.choice(INVALID_TEXT_VALUES) if rng.random() < 0.12 else value
        for key, value in fields.items()
        if rng.random() < 0.85
    }


def _generate_ingredient_entries(rng, depth=0):
    entries = []
    for _ in range(rng.randint(0, 5)):
        entry = _drop_and_corrupt_fields(
            rng,
            {
                "text": _random_text(rng, NAME_FRAGMENTS, 4),
                "id": _random_text(rng, NAME_FRAGMENTS, 2),
            },
        )
        numeric_fields = {
            "percent_estimate": rng.choice(PERCENTS),
            "rank": rng.choice(RANKS),
        }
        entry |= _drop_and_corrupt_fields(rng, numeric_fields)
        if depth < 4 and rng.random() < 0.2:
            entry |= _drop_and_corrupt_fields(
                rng, {"ingredients": _generate_ingredient_entries(rng, depth + 1)}
            )
        entries.append(
            entry if rng.random() < 0.95 else rng.choice(["Aqua", None, [entry]])
        )
    return entries


def _generate_json_record(rng, code):
    def generate_ingredients_text():
        return rng.choice(HEADINGS) + ",".join(
            _random_text(rng, NAME_FRAGMENTS, 3) for _ in range(6)
        )

    fields = {
        "product_name": rng.choice(
            ["Cream", f"{EM_SPACE}Night  Oil\n", NO_BREAK_SPACE]
        ),
        "quantity": _random_text(rng, QUANTITY_FRAGMENTS, 7),
        "ingredients": _generate_ingredient_entries(rng),
        **{
            key: _random_text(rng, LIST_FRAGMENTS, 9)
            for key in ("brands", "categories", "countries")
        },
        **{
            f"ingredients_text{suffix}": generate_ingredients_text()
            for suffix in ("", "_xx", "_en")
        },
    }
    text = json.dumps(
        {"code": code, **_drop_and_corrupt_fields(rng, fields)},
        ensure_ascii=rng.random() < 0.5,
    )
    duplicate_keys_prefix = '{"product_name":"Overridden","":{"k":1,"k":2},'
    return text if rng.random() < 0.9 else duplicate_keys_prefix + text[1:]


def _generate_feed_lines(rng):
    records = [
        _generate_json_record(rng, f"c{rng.randrange(270, 340)}") for _ in range(120)
    ]
    lines = EDGE_CASE_LINES * 2 + records + records[:20] + ["{"] * 50
    rng.shuffle(lines)
    return [
        (file_name, line_no, SOURCES[file_index % 3], _random_timestamp(rng), line)
        for file_index, file_name in enumerate(FILE_NAMES)
        for line_no, line in enumerate(lines[file_index :: len(FILE_NAMES)], 1)
    ] + [("blank.jsonl", 1, "north", START_TIME, "")]


def _generate_feed_documents(rng):
    json_arrays = [
        "["
        + ",\n".join(
            _generate_json_record(rng, f"c{rng.randrange(290, 315)}") for _ in range(8)
        )
        + "]"
        for _ in range(4)
    ]
    return [
        (
            f"doc {index:02}.json" + ".gz" * (index % 2),
            SOURCES[index % 3],
            START_TIME,
            body,
        )
        for index, body in enumerate(EDGE_CASE_BODIES + json_arrays)
    ]


def _generate_ingredient_names(rng):
    names = {
        "Aqua",
        "AQUA",
        "aqua*",
        "***",
        "--",
        "Glycerin",
        "Glycérin",
        f"Glyce{COMBINING_ACCENT}rin",
        'Say "oil",\r\nback\\slash ',
        "PEG-10 Stearate",
        "PEG-11 Stearate",
        "PEG-1 Stearate",
        "PEG-10 Stearat",
        "PEG-1o Stearate",
        "Lanoline",
        "Lanolin",
        "Lanolina",
        "Lanolinas",
        f"Lanolin{NON_BMP_LETTER}s",
        "Лаванда масло",
        "Лаванда масла",
        *(_random_text(rng, NAME_FRAGMENTS, 3) for _ in range(40)),
    }
    return dict(zip(rng.sample(range(-3, 200), len(names)), sorted(names)))


def _generate_product(rng, product_id):
    list_values = [
        None,
        "",
        " , ",
        "A",
        "A, B",
        "B,A, A ",
        "a",
        f"C{NO_BREAK_SPACE}, É",
        "B",
    ]
    return {
        "id": product_id,
        "raw_product_id": rng.choice([None, 3, 4]),
        "product_name": rng.choice(
            ["Soap", ' "Best", \\ ever\r\n', '""', "#1\r", "NA", "🌸"]
        ),
        "code": rng.choice([f"c{product_id}", f"00{product_id}"]),
        **{
            key: rng.choice(list_values)
            for key in ("brands", "categories", "countries")
        },
        "source": rng.choice(SOURCES),
        "total_quantity": rng.choice([None, 0.1, 1e21]),
        "unit": rng.choice([None, "ml", "ML", "oz"]),
        "has_ingredients": rng.choice([True] * 5 + [False, None]),
        "created_at": rng.choice([None, _random_timestamp(rng)]),
    }


def _generate_links(rng, ingredient_ids):
    base_formulas = [
        rng.sample(ingredient_ids, size) for size in (0, 1, 2, 5, 6, 7, 9, 20)
    ]
    pairs = [
        (product_id, ingredient_id)
        for product_id in range(-5, 155)
        for ingredient_id in {
            *rng.choice(base_formulas),
            *rng.sample(ingredient_ids, rng.randint(0, 2)),
        }
    ]
    rng.shuffle(pairs)
    percentages = [None, None, 0.0, 0.0, 0.1, 25.0, 50.0, 100.0]
    return [
        (link_id, *pair, rng.choice(percentages), rng.choice([None, 0, 1, 2, 3]))
        for link_id, pair in enumerate(pairs)
    ]


def _generate_emission(rng, ingredient_id):
    confidence = rng.choice([None, 0.0, 0.3, 0.5, 0.6, 0.7, 0.9, 1.0, rng.random()])
    return (
        ingredient_id,
        rng.choice(LABELS),
        confidence,
        rng.choice([None, "model"]),
        _random_timestamp(rng),
    )


def _generate_response(rng, response_id, names):
    scores = rng.choices(
        [0.0, 0.2, 0.6, 1.0, rng.random()] * 4 + [None, float("nan"), 1.5], k=3
    )
    prompt = rng.choice(["footprint", "footprint", "sourcing", "Footprint"])
    return (
        response_id,
        rng.choice([*names.values(), "Unheard Of"]),
        prompt,
        *scores,
        _random_timestamp(rng),
    )


def _generate_imported_result(rng, row_no, ingredient_ids):
    numeric_strings = [
        None,
        "",
        "0.75",
        "-2",
        "87.5",
        "0,7",
        "nan",
        "1e-1",
        ".5",
        "5.",
        " 0.5",
        "0.5\n",
    ]
    timestamp_strings = [
        None,
        "2026-02-28 23:59:59",
        "2026-03-29 02:30:00",
        "2026-02-30 10:00:00",
        "2026-02-07 14",
        "2026-02-07T14:00:00",
        "2026-2-7 14:00:00",
        "2026-02-07 25:00:00",
        "yesterday",
    ]
    return (
        row_no,
        rng.choice([None, *ingredient_ids[:40]]),
        rng.choice(LABELS),
        rng.choice(numeric_strings),
        rng.choice([None, "", " ", "offline"]),
        rng.choice(timestamp_strings),
    )
