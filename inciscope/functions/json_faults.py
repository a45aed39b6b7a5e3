"""Find the position and cause of JSON syntax errors, which Spark's parser does not report."""

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEY = "expected_key"
_COLON = "expected_colon"
_VALUE = "expected_value"
_COMMA = "expected_comma"

_SPACE = re.compile(r"[ \t\n\r]*")
# Both patterns match a token's longest valid prefix and set the "end" group if it is complete.
_STRING = re.compile(
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+(?:(?P<end>")|\\(?:u[0-9a-fA-F]*)?)?'
)
_SCALAR = re.compile(
    r"(?P<end>true|false|null|-?(?:0|[1-9]\d*+)(?:\.\d++|(?!\.))(?:[eE][+-]?\d++|(?![eE])))"
    r"|-?\d+(?:\.\d+)?[eE][+-]?|-?\d+\.|-|t(?:ru?)?|f(?:a(?:ls?)?)?|n(?:ul?)?|",
    re.ASCII,
)


def diagnose_json_error(text: Column) -> Column:
    """Return a struct of ``error_column`` and ``reason`` for malformed, stripped JSON text.

    ``error_column`` is the 1-based position of the first code point after the longest valid prefix.
    ``reason`` is ``cut_off``, ``extra_data``, ``bad_string``, or the token expected there:
    ``expected_key``, ``expected_colon``, ``expected_comma`` or ``expected_value``.
    """

    @pandas_udf("error_column int, reason string")
    def diagnose_batch(texts: pd.Series) -> pd.DataFrame:
        errors = [
            (prefix_length + 1, "cut_off" if prefix_length == len(text) else reason)
            for text, (prefix_length, reason) in zip(
                texts, map(_scan_valid_prefix, texts)
            )
        ]
        return pd.DataFrame(errors, columns=["error_column", "reason"])

    return diagnose_batch(text)


def _scan_valid_prefix(text: str) -> tuple[int, str]:
    """Return the length of the longest valid JSON prefix and the reason the scan stopped."""
    bracket_stack = []
    expected = _VALUE
    can_close = False
    pos = 0
    while True:
        pos = _SPACE.match(text, pos).end()
        char, end = text[pos : pos + 1], pos + 1
        if expected == _COMMA and not bracket_stack:
            return pos, "extra_data"
        if can_close and char == bracket_stack[-1]:
            bracket_stack.pop()
            expected = _COMMA
        elif (expected, char) == (_COMMA, ","):
            expected = _KEY if bracket_stack[-1] == "}" else _VALUE
        elif (expected, char) == (_COLON, ":"):
            expected = _VALUE
        elif expected == _VALUE and char in ("[", "{"):
            bracket_stack.append("]" if char == "[" else "}")
            expected = _VALUE if char == "[" else _KEY
        elif expected == _VALUE or (expected, char) == (_KEY, '"'):
            token = (_STRING if char == '"' else _SCALAR).match(text, pos)
            if not token["end"]:
                return token.end(), "bad_string" if char == '"' else _VALUE
            end = token.end()
            expected = _COLON if expected == _KEY else _COMMA
        else:
            return pos, expected
        pos = end
        can_close = expected == _COMMA or char in ("[", "{")
