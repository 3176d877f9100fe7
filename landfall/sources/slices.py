"""Range partitioning of a table into slices on one column, for parallel reads over multiple connections."""

import datetime as dt
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, percentile_approx, size

from landfall.functions.columns import column
from landfall.runtime.reporting import require_settings

SliceBoundary = int | dt.date | dt.datetime


@dataclass(frozen=True)
class Slices:
    """Range partitions of an integer, date or timestamp column, defined by the ascending boundaries in `cuts`.

    No rows are filtered out: the first slice includes nulls and has no lower bound, and the last has no upper bound.
    """

    column: str
    cuts: tuple[SliceBoundary, ...]

    def __post_init__(self):
        require_settings(column=self.column)
        if any(low > high for low, high in pairwise(self.cuts)):
            raise ValueError("cut points must ascend")

    def number(self) -> Column:
        """Return each row's zero-based slice index."""
        value = column(self.column)
        return size(
            F.filter(array(*map(lit, self.cuts)), lambda boundary: value >= boundary)
        )

    def conditions(self, quoted_column: str) -> list[str]:
        """Return one SQL predicate per slice. Every row matches exactly one."""
        boundaries = [_sql_literal(boundary) for boundary in self.cuts]
        if not boundaries:
            return ["1 = 1"]
        return [
            f"{quoted_column} < {boundaries[0]} OR {quoted_column} IS NULL",
            *(
                f"{quoted_column} >= {low} AND {quoted_column} < {high}"
                for low, high in pairwise(boundaries)
            ),
            f"{quoted_column} >= {boundaries[-1]}",
        ]


def _sql_literal(boundary: SliceBoundary) -> str:
    """Format a boundary as a SQL literal, with aware timestamps in UTC. A non-UTC database only shifts the slices."""
    if isinstance(boundary, dt.datetime) and boundary.tzinfo:
        boundary = boundary.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return f"'{boundary}'" if isinstance(boundary, dt.date) else str(int(boundary))


def even_slices(
    col_name: str,
    num_slices: int,
    lower: SliceBoundary | None,
    upper: SliceBoundary | None,
) -> Slices:
    """Return `num_slices` equal-width slices between two bounds. An empty table has no bounds and gets one slice."""
    if num_slices < 1:
        raise ValueError("there must be at least one slice")
    if lower is None or upper is None:
        return Slices(col_name, ())
    return Slices(
        col_name,
        tuple(lower + (upper - lower) * i // num_slices for i in range(1, num_slices)),
    )


def balanced_slices(col_name: str, num_slices: int, snapshot_df: DataFrame) -> Slices:
    """Return up to `num_slices` slices with roughly equal row counts in a previous snapshot of the table.

    On skewed data, equal-width slices leave one connection with most of the work. Taking quantiles from the snapshot
    avoids this without querying the database. A single value cannot be split, so a hot key results in fewer slices.
    """
    if num_slices < 2:
        return even_slices(col_name, num_slices, None, None)
    quantiles = snapshot_df.agg(
        percentile_approx(
            column(col_name), [i / num_slices for i in range(1, num_slices)]
        )
    ).first()[0]
    return Slices(col_name, tuple(sorted(set(quantiles or ()))))
