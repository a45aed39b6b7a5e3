"""Parse pack sizes from free text such as ``2 x 50 ml``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    translate,
    when,
)

from inciscope.functions.expressions import bind, named_struct
from inciscope.functions.text import empty_to_null, find_all_matches

_UNIT = "(?:ml|l|g|kg)"
_COUNT = "(?<![0-9])[0-9]++"
_AMOUNT = rf"{_COUNT}(?:\.[0-9]++)?\s*{_UNIT}"

# Supported pack size patterns, most specific first.
_NOTATIONS = (
    rf"{_COUNT}\s*x\s*{_AMOUNT}",
    rf"{_AMOUNT}\s*x\s*{_COUNT}",
    _AMOUNT,
    r"(?<![0-9.])[0-9.]++\s*[a-z]+",
)


def parse_pack_size(quantity: Column) -> Column:
    """Return a struct of ``total_quantity`` and ``unit``, multiplying by any multipack count.

    Units are never converted, and any unit other than ml, l, g or kg becomes null. Both fields
    are null if the text contains no well-formed size.
    """
    text = translate(lower(quantity), ",", ".")
    return bind(bind(text, _extract_notation), _compute_total_quantity)


def _extract_notation(text: Column) -> Column:
    return coalesce(
        *(regexp_substr(text, lit(f"(?U){pattern}")) for pattern in _NOTATIONS)
    )


def _compute_total_quantity(notation: Column) -> Column:
    factors = find_all_matches(notation, "[0-9.]+").try_cast("array<double>")
    total = aggregate(factors, lit(1.0), lambda acc, factor: acc * factor)
    unit = regexp_extract(notation, rf"(?U)(?<![a-z]){_UNIT}(?=\s*x\s*[0-9]|\z)", 0)
    return when(
        total.isNotNull(), named_struct(total_quantity=total, unit=empty_to_null(unit))
    )
