"""Helpers that prevent repeated evaluation of an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Evaluate `expression` once per row, however many downstream filters reference it.

    Predicate pushdown inlines a projected expression into each filter, which repeats a regex
    match or JSON parse for every reference. The optimizer does not inline generator output.
    Use the result as a top-level column, not nested inside another expression.
    """
    return explode(array(expression))
