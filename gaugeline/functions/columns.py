"""Small helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    explode,
    isnotnull,
    lit,
    regexp_replace,
    sha2,
    substring,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*cols: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``na.drop``, this supports predicate pushdown."""
    return all_of(isnotnull(col) for col in cols)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once even if it is reused."""
    return transform(array(value), body)[0]


def with_pushdown_barrier(col: Column) -> Column:
    """Wrap an expression so downstream filters do not recompute it. Select it as its own column.

    When Spark pushes a filter through a projection, it inlines the column's expression at every
    reference in the filter. Filters on a generator's output are not pushed down.
    """
    return explode(array(col))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full BIGINT range."""
    dividend = as_column(dividend)
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )


def safe_folder_name(text: ColumnOrName) -> Column:
    """Return the text if it is a safe folder name, otherwise ``<slug>.<hash>``."""
    text = as_column(text)
    slug = substring(regexp_replace(text, r"[^\w-]", "-"), 1, 40)
    return when(text.rlike(r"\A[A-Za-z0-9][\w-]{0,99}\z"), text).otherwise(
        concat(slug, lit("."), sha2(text, 256))
    )
