"""Helpers shared by the column functions."""

import operator
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a large expression per SparkContext, as building it takes hundreds of JVM calls."""
    cached_build = cache(lambda sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def null_to_false(condition: Column) -> Column:
    """Convert a nullable condition to a boolean flag, treating null as false."""
    return condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true when there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def concat_matching_labels(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate the labels whose condition is true, in mapping order; empty string if none."""
    return F.concat_ws(
        separator,
        *(F.when(condition, label) for label, condition in conditions.items())
    )
