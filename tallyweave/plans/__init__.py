"""Named queries over a directory of input tables.

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Queries
that wrap a job run it to completion in a scratch folder and return its stored output. Each module
has a companion `<module>_sql` with equivalent DuckDB SQL, used as the reference in tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyweave.plans import messages, posts, social, songs, users

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (users, messages, posts, social, songs)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
