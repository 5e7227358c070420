"""Helpers for combining boolean conditions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical OR."""
    return reduce(operator.or_, conditions, lit(False))
