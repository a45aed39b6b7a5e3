"""Named, ready-to-run queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a snapshot: a read-only directory of Parquet tables. A query that writes runs its
job on a branch of the snapshot in scratch space and returns the job's stored output.

Constants ending in ``_SQL`` define expected results in DuckDB SQL, independently of the Spark code.
The tests compare query output against this reference SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = (
        f"{__name__}.{module_info.name}"
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
