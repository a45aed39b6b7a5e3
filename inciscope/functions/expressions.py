"""Shared helpers for building column expressions."""

import functools
import operator
from collections.abc import Callable, Hashable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    day,
    get,
    greatest,
    hour,
    lit,
    log2,
    make_timestamp_ntz,
    month,
    sequence,
    struct,
    transform,
    try_divide,
    try_multiply,
    year,
)


def cache_expression(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder, keyed by its arguments and the SparkContext.

    Building a large expression takes thousands of JVM calls, and a streaming query needs the
    same expressions in every micro-batch.
    """
    cached_build = functools.lru_cache(lambda _context, *args: build(*args))

    @functools.wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced.

    Spark does not eliminate common subexpressions inside lambdas or across ``when`` branches, so
    an expensive expression would otherwise be re-evaluated for every reference.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(
    numbers: Column,
    size: Column,
    combine: Callable[[Column, Column], Column] = operator.add,
) -> Column:
    """Return the inclusive prefix scan of an array of ``size`` numbers (default: cumulative sum).

    Appending totals one at a time would take quadratic time, so this scans in passes and doubles
    the stride on each pass.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            totals,
            lambda total, index: coalesce(
                combine(total, get(totals, index - stride)), total
            ),
        )

    levels = sequence(lit(0), log2(greatest(size, lit(1))).cast("int"))
    return aggregate(levels, numbers, scan_step)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(try_multiply(part, lit(100.0)), total)


def named_struct(**fields: object) -> Column:
    """Build a struct from the given columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def start_of_hour(ts: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, unaffected by DST in the session time zone."""
    zero = lit(0)
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), zero, zero)
