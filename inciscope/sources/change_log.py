"""Merge-on-read change log for large tables: updated row versions and tombstones for deletes."""

from inciscope.schema import Table

SEQUENCE_COLUMN = "_sequence"
DELETED_COLUMN = "_deleted"


def log_ddl(table: Table) -> str:
    return f"{table.ddl}, {SEQUENCE_COLUMN} int, {DELETED_COLUMN} boolean"


def merge_on_read_sql(table: Table, base_relation: str, log_relation: str) -> str:
    """Build a query for the table's current state by merging its base rows with its change log."""
    columns = ", ".join(f"`{name}`" for name in table.columns)
    key_columns = ", ".join(table.identity)
    row_number_sql = f"row_number() OVER (PARTITION BY {key_columns} ORDER BY {SEQUENCE_COLUMN} DESC)"
    return (
        f"SELECT {columns} FROM {base_relation} AS kept LEFT ANTI JOIN {log_relation} AS changed USING ({key_columns})"
        f" UNION ALL SELECT {columns} FROM (SELECT *, {row_number_sql} AS _age FROM {log_relation})"
        f" WHERE _age = 1 AND NOT {DELETED_COLUMN}"
    )
