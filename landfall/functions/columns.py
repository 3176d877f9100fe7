"""General helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def finite(value: Column) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return when(F.abs(value) < float("inf"), value)


def all_null(values: Iterable[Column]) -> Column:
    return reduce(and_, (value.isNull() for value in values), lit(True))


def leaves(schema: StructType, parent: Column | None = None) -> list[Column]:
    """Recursively flatten structs into leaf columns, each aliased to its unqualified field name."""
    leaf_columns = []
    for field in schema:
        value = column(field.name) if parent is None else parent[field.name]
        if isinstance(field.dataType, StructType):
            leaf_columns += leaves(field.dataType, value)
        else:
            leaf_columns.append(value.alias(field.name))
    return leaf_columns


def sha256_digest(value: Column) -> Column:
    """Return a payload's 32-byte SHA-256 digest, for use as a compact, collision-resistant key."""
    return unhex(sha2(value, 256))


def row_index_in_partition() -> Column:
    """Return a row's zero-based index within its partition: the low 33 bits of `monotonically_increasing_id`."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)
