"""Audit of unique, not-null, check and foreign key constraints, which files do not enforce."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    count_if,
    expr,
    when,
    zeroifnull,
)

from inciscope.operators.rows import explode_records
from inciscope.schema import Table


def constraint_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count violations per table and rule, including zeros. All parent tables must be provided."""
    audits = (
        df.select(
            explode_records(
                {"table_name": table.name, "rule": rule, "violations": violations}
                for rule, violations in counts.items()
            )
        )
        for table in tables
        for df, counts in _build_constraint_checks(table, tables)
    )
    return reduce(DataFrame.unionByName, audits)


def _build_constraint_checks(
    table: Table, tables: Mapping[Table, DataFrame]
) -> Iterator[tuple[DataFrame, dict[str, Column]]]:
    """Yield each DataFrame to aggregate with its violation count expressions, keyed by rule."""
    df = tables[table]
    row_rules = {
        f"not_null:{name}": count_if(col(name).isNull())
        for name in (table.primary_key, *table.required)
    }
    for name, predicate in table.checks.items():
        row_rules[f"check:{name}"] = count_if(~expr(f"`{name}` {predicate}"))
    yield df, {**row_rules, **_uniqueness_check([table.primary_key])}
    if table.natural_key:
        yield df, _uniqueness_check(table.natural_key)
    for name, parent in table.parents.items():
        # Pre-aggregate by foreign key so that hot keys cannot skew the join.
        key_counts = df.filter(col(name).isNotNull()).groupBy(name).count()
        joined = key_counts.join(
            tables[parent].select("id"), col(name) == col("id"), "left"
        )
        orphan_count = F.sum(when(col("id").isNull(), col("count")))
        yield joined, {f"ref:{name}": zeroifnull(orphan_count)}


def _uniqueness_check(key: Sequence[str]) -> dict[str, Column]:
    return {
        f"unique:{'+'.join(key)}": call_function("count", *key) - count_distinct(*key)
    }
