"""Small helpers for composing columns."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, F.lit(False))


def let_bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it.

    Spark's subexpression elimination normally handles this, but not inside a ``when`` branch.
    """
    return F.transform(F.array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, no matter how many downstream filters and projections reference it.

    Catalyst inlines a projected expression into every filter pushed below the projection, so a parser
    can run several times per row. Filters on a generator's output are never pushed down.
    """
    return F.explode(F.array(expr))


def row_number_in_task() -> Column:
    """Return the zero-based row index within the task's partition."""
    # The lower 33 bits of the id hold the row index within the partition; the upper bits hold the partition id.
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
