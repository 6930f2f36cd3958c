"""Small helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, array_join, sort_array


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark inlines a column expression at every reference, which would repeat an expensive parse for each field
    access. Aggregating an empty array binds the initial value to a lambda variable and, unlike `transform`, does
    not copy the result.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def quoted(name: str) -> str:
    """Quote `name` as a Spark identifier so that it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def join_sorted(values: Column) -> Column:
    """Sort a string array by code point and join it with commas."""
    return array_join(sort_array(values), ",")
