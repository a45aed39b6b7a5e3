"""Row-by-row reference implementations for testing the ingestion, parsing and rating Spark jobs."""

import itertools
import json
import math
import re
from collections import defaultdict

LABELS = ("low", "medium", "high")
LABEL_PREFIXES = "ingredients?|ingrédients?|inci|fr"
# Keywords that identify packaging text. Duplicated here to catch typos in the library's list.
PACKAGING_KEYWORDS = (
    "fabriqué, made in, responsable, distributeur, tel, tél, apply, massant, usage, mode d'emploi, "
    "external, enfants, parabens, alcohol, silicone, vaseline, paraffin, www., septona, "
    "providence, bouskoura, exports, crème, krem, crema, hydratante, producdtor, производител, "
    "дистрибутор, beneficios, consideraciones, puede causar, irritación, sana s.a, ste flower, "
    "hatrielle, loguy, prd, exp, batch, ingredien"
).split(", ")

MALFORMED = object()


def load(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text.strip(), parse_constant=reject_constant)
    except ValueError:
        return MALFORMED


def record(text):
    value = load(text)
    return value if isinstance(value, dict) else {}


def string(value):
    return value if type(value) is str else None


def scalar(value):
    return str(value) if type(value) in (str, int) else None


def list_or_empty(value):
    return value if isinstance(value, list) else []


def code(value):
    return scalar(value.get("code") or None) if isinstance(value, dict) else None


def status(text):
    value = load(text)
    if isinstance(value, dict):
        return "offered" if code(value) else "no_code"
    if value is not MALFORMED:
        return "not_an_object"
    return "malformed" if text.strip() else "blank"


def lines_by_code(lines):
    """Group lines by product code, in load order."""
    groups = defaultdict(list)
    for line in sorted(lines, key=lambda line: (line.file_name, line.line_no)):
        groups[code(load(line.line_text))].append(line)
    groups.pop(None, None)
    return groups


def parse_elements(body):
    value = load(body)
    return value if isinstance(value, list) else [value] * (value is not MALFORMED)


def entry_texts(fields):
    entries = (
        entry
        for entry in list_or_empty(fields.get("ingredients"))
        if isinstance(entry, dict)
    )
    return [entry["text"] for entry in entries if string(entry.get("text"))]


def stripped_field(fields, key):
    return (scalar(fields.get(key)) or "").strip() or None


def pack_size(fields):
    count = r"(?P<count>[0-9]+)"
    amount = r"(?P<amount>[0-9]+(\.[0-9]+)?)\s*(?P<unit>ml|l|g|kg)"
    fallback = r"(?P<amount>[0-9.]+)\s*((?P<unit>ml|l|g|kg)(?![a-z])|[a-z])"
    text = (string(fields.get("quantity")) or "").lower().replace(",", ".")
    patterns = (
        rf"{count}\s*x\s*{amount}",
        rf"{amount}\s*x\s*{count}",
        amount,
        fallback,
    )
    parsed = next(
        (m.groupdict() for pattern in patterns if (m := re.search(pattern, text))),
        {"amount": ""},
    )
    if not parsed["amount"].replace(".", "", 1).isdigit():
        return None, None
    return float(parsed["amount"]) * float(parsed.get("count", 1)), parsed["unit"]


def clean_list(fields, key):
    def is_valid_item(item):
        n_words = len(item.split())
        n_letters = sum(map(str.isalpha, item))
        if key == "brands":
            return n_words <= 5 and 2 * sum(map(str.isalnum, item)) >= len(item)
        if key == "countries":
            is_code = len(item) < 3 or any(map(str.isdecimal, item))
            return n_words <= 3 and 10 * n_letters >= 7 * len(item) and not is_code
        tokens = set(re.findall(r"\w+|.", item.lower()))
        is_noise = tokens & {"°", "+", "ml", "l", "kg", "g", "c"}
        return n_words <= 4 and 10 * n_letters >= 6 * len(item) and not is_noise

    items = map(str.strip, (scalar(fields.get(key)) or "").replace(";", ",").split(","))
    valid_items = {
        " ".join(item.title().split()) for item in items if item and is_valid_item(item)
    }
    return ", ".join(sorted(valid_items)) or None


# Patterns removed from an ingredient name, applied in order.
CLEANUP_PATTERNS = (
    rf"^\s*({LABEL_PREFIXES})[:/\s]*",
    r"\b\d+(\.\d+)?\s*(ml|l|g|kg|%)\b",
    r"\be\s*\d+",
    r"\bfr:\s*\d+",
    r"\b10ml\b",
    r"[(\[{].*",
    r"\A\W+|\W+\Z",
)


def clean_name(text):
    for pattern in CLEANUP_PATTERNS:
        text = re.sub(f"(?is){pattern}", "", text)
    name = " ".join(text.split())
    return name if name[2:] else None


def verdict(text):
    name = (clean_name(text) or "").lower()
    rejection_flags = {
        "empty": not name,
        "keyword": any(map(name.__contains__, PACKAGING_KEYWORDS)),
        "few_letters": sum("a" <= char <= "z" for char in name) < 2,
    }
    return next(itertools.compress(rejection_flags, rejection_flags.values()), "valid")


def structured_entries(fields):
    """Return (entry_no, name, percentage, rank) for each valid structured ingredient."""
    entries = list_or_empty(fields.get("ingredients"))
    if any(not isinstance(entry, dict) for entry in entries):
        return []
    rows = [
        (
            entry_no,
            clean_name(string(entry.get("text")) or string(entry.get("id")) or ""),
            _parse_percentage(entry.get("percent_estimate")),
            _parse_rank(entry.get("rank", entry_no)),
        )
        for entry_no, entry in enumerate(entries, 1)
    ]
    return [row for row in rows if verdict(row[1] or "") == "valid"]


def _parse_percentage(value):
    is_number = re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", str(value))
    number = float(value) if is_number else math.nan
    return number if 0 <= number <= 100 else None


def _parse_rank(value):
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def label_items(fields):
    texts = (
        string(fields.get(f"ingredients_text{suffix}")) for suffix in ("", "_xx", "_en")
    )
    text = next(filter(None, texts), "")
    headings = ("ingredients?", "ingrédients?", "inci", "composition")
    heading_ends = (
        m.end()
        for heading in headings
        if (m := re.search(rf"(?i){heading}\s*[:/]", text))
    )
    items, next_paren = [""], None
    for char in reversed(text[next(heading_ends, 0) :]):
        next_paren = char if char in "()" else next_paren
        if char == "," and next_paren != ")":
            items.insert(0, "")
        else:
            items[0] = char + items[0]
    prefixes = (
        "".join(itertools.takewhile(lambda c: c not in "([{", i.strip())) for i in items
    )
    names = (prefix.strip(" .,:;") for prefix in prefixes)
    return [name for name in names if name[2:] and verdict(name) == "valid"]


def mentions(fields):
    """Return (name, percentage, rank, origin) for each ingredient mention."""
    if not stripped_field(fields, "product_name"):
        return []
    structured = [(*row[1:], "structured") for row in structured_entries(fields)]
    return structured or [
        (name, None, n, "text") for n, name in enumerate(label_items(fields), 1)
    ]


def first_mentions(fields):
    """Map each ingredient name to the percentage and rank of its first mention."""
    return {
        name: (percentage, rank)
        for name, percentage, rank, _ in reversed(mentions(fields))
    }


def lexicon_label(name, lexicon):
    """Return the highest-scoring impact label for a name and its confidence."""
    words = "".join(
        c if c.isalpha() or c.isdecimal() else " " for c in name.lower()
    ).split()
    matches = [row for row in lexicon if row.term in words and row.weight > 0]
    scores = [
        1 + sum(r.weight for r in matches if r.impact_label == label)
        for label in LABELS
    ]
    return LABELS[scores.index(max(scores))], max(scores) / sum(scores)


def compute_rating(label_percentages):
    """Return (score, band) from (label, percentage) pairs, or (None, "unknown") if unrated."""
    pairs = [
        (LABELS.index(label) + 1, 1 if percentage is None else percentage)
        for label, percentage in label_percentages
        if label in LABELS
    ]
    total_weight = sum(weight for _, weight in pairs)
    if not total_weight:
        return None, "unknown"
    score = sum(value * weight for value, weight in pairs) / total_weight
    return score, LABELS[(round(score, 9) >= 1.5) + (round(score, 9) >= 2.5)]


def members(delimited_text):
    return {item.strip(" ") for item in (delimited_text or "").split(",")} - {""}


def group_ingredients_by_product(links):
    """Map each product ID to its set of ingredient IDs."""
    ingredients_by_product = defaultdict(set)
    for link in links:
        ingredients_by_product[link.product_id].add(link.ingredient_id)
    return ingredients_by_product


def ratings(products, links, emissions):
    """Map each product ID to its score and band."""
    labels = {row.ingredient_id: row.estimated_impact for row in emissions}
    label_percentages = defaultdict(list)
    for link in links:
        label_percentages[link.product_id].append(
            (labels.get(link.ingredient_id), link.percentage_estimated)
        )
    return {
        row.id: compute_rating(label_percentages[row.id] if row.has_ingredients else [])
        for row in products
    }
