"""Neighbours and running sums along histories of any length.

A window over a key puts all of that key's rows in one task.  Here a history is cut into
parts, for example days, and each (key, part) pair is a window of its own.  What a part takes
over from the others is worked out from one row per part.

``part`` has to follow the order: it never falls from one row to the next.  Keys and parts
aren't NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_parts(rows: DataFrame, key: str, part: str, summaries: list[Column], taken_over: list[Column]) -> DataFrame:
    """``rows`` with ``taken_over``, which looks at the ``summaries`` of all parts of the key."""
    parts = rows.groupBy(key, part).agg(*summaries)
    return rows.join(parts.select(key, part, *taken_over), [key, part])


def with_neighbour(rows: DataFrame, key: str, part: str, order: list[str], wanted: list[str], name: str,
                   ahead: bool = False, stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``name``: the ``wanted`` columns of the key's row just before (or ``ahead``: after), as a struct.

    It is NULL for the key's first (or last) row.  Rows are read twice once their parts are sorted;
    ``stage`` can write them there and return what it wrote, so that they are sorted only once."""
    row, within = F.struct(*wanted), Window.partitionBy(key, part).orderBy(*order)
    step, edge = (F.lead, F.first) if ahead else (F.lag, F.last)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = (rows.where(F.col(key).isNotNull() & F.col(part).isNotNull())
             .withColumns({name: step(row).over(within), "__edge": edge(row).over(whole)}))
    if stage:
        found = stage(found)
    # One row of each part has no neighbour there.  Only these are shuffled again, to look across parts.
    alone = F.col(name).isNull()
    beside = step("__edge").over(Window.partitionBy(key).orderBy(part))
    return found.where(~alone).unionByName(found.where(alone).withColumn(name, beside)).drop("__edge")


def with_sums_before(rows: DataFrame, key: str, part: str, order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add running sums: ``sums`` maps a column to the name of its sum over the key's earlier rows."""
    def before(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts, within = Window.partitionBy(key).orderBy(part), Window.partitionBy(key, part).orderBy(*order)
    joined = _with_parts(rows, key, part, [F.sum(c).alias(f"__{c}") for c in sums],
                         [before(f"__{c}", parts).alias(f"__before_{c}") for c in sums])
    return (joined.withColumns({name: before(c, within) + F.col(f"__before_{c}") for c, name in sums.items()})
            .drop(*[f"__before_{c}" for c in sums]))
