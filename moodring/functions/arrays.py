"""Help with expressions that take lambdas."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; an expression inside a lambda is evaluated per element."""
    return F.transform(F.array(value), body)[0]
