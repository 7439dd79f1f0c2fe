"""Generic star-schema operators: dimensions, key lookups, latest versions.

Nothing here knows about taxis; the trip models in ``cabstar.plans.models``
describe their dimensions with :class:`DimensionSpec` and use these operators.

Scale notes
-----------
* All dimensions of a build come from **one scan and one shuffle**: every row
  is unrolled into (dimension, key text, time) pairs, and one aggregation keeps
  the greatest time per pair.  The aggregation is partial before the shuffle,
  so a hot key (the busiest taxi, the ``''`` sentinel) becomes one row per map
  task and cannot skew the reduce side.
* Key lookups broadcast a dimension only after measuring it (rows and key
  bytes) against a byte budget; larger dimensions use a shuffle join, where
  adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cabstar.functions.columns import key_text, surrogate_key, time_code, time_code_text

# Default budget for a broadcast lookup side, in bytes of key and surrogate text.
BROADCAST_BUDGET_BYTES = 64 * 1024 * 1024
# Fixed per-row overhead assumed on top of the key text (surrogate key, row header).
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is derived from a source table.

    ``roles`` are the source columns whose values are members (one column for
    most dimensions; pickup and dropoff for role-playing ones).  ``key`` and
    ``sk`` name the natural and surrogate key columns; ``attributes`` are
    constant descriptive columns in output order; ``ts`` is the source column
    whose greatest value becomes ``ts_name``.
    """
    name: str
    roles: tuple[str, ...]
    key: str
    sk: str
    attributes: tuple[tuple[str, str], ...] = ()
    ts: str = "trip_start_timestamp"
    ts_name: str = "last_trip_ts"

    def output_columns(self) -> list[str]:
        return [self.sk, self.key, *[a for a, _ in self.attributes], self.ts_name]


def unroll_roles(df: DataFrame, specs: list[DimensionSpec]) -> DataFrame:
    """One row per (dimension, member key text, time) for every source row.

    Equivalent to a ``UNION`` of one projection per role, but it reads the
    source once.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = []
    for spec in specs:
        for role in spec.roles:
            pairs.append(F.struct(F.lit(spec.name).alias("dim"),
                                  key_text(role, types[role]).alias("key_text"),
                                  F.col(spec.ts).alias("ts")))
    return df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def union_roles(df: DataFrame, role_cols: list[str], as_name: str,
                carry: list[str] | None = None) -> DataFrame:
    """Stack several role columns into one column, distinct rows kept: the
    same as a ``UNION`` of one projection per role, from one scan."""
    carry = carry or []
    parts = [F.struct(F.col(c).alias(as_name), *[F.col(k) for k in carry]) for c in role_cols]
    return df.select(F.explode(F.array(*parts)).alias("__r")).select("__r.*").distinct()


def member_times(df: DataFrame, specs: list[DimensionSpec]) -> DataFrame:
    """(dim, key_text, ts): the greatest time per member of every dimension,
    compared as text.  Sort-based, as ``max`` of text is; see
    :func:`coded_member_times` for the hash-based form."""
    return (unroll_roles(df, specs)
            .groupBy("dim", "key_text")
            .agg(F.max("ts").alias("ts")))


def coded_member_times(df: DataFrame, specs: list[DimensionSpec]) -> DataFrame:
    """Per member: the greatest canonical time as a number (``code``), whether
    ``''`` occurs (``has_empty``) and how many other texts occur (``odd``).

    Every buffer is fixed width, so the aggregation hashes and is partial
    before the shuffle; :func:`decode_member_times` turns it back into text.
    """
    u = unroll_roles(df, specs)
    code = time_code(F.col("ts"))
    odd = F.col("ts").isNotNull() & (F.col("ts") != "") & code.isNull()
    return (u.groupBy("dim", "key_text")
            .agg(F.max(code).alias("code"),
                 F.max(F.when(F.col("ts") == "", F.lit(1))).alias("has_empty"),
                 F.count_if(odd).alias("odd")))


def odd_member_times(df: DataFrame, specs: list[DimensionSpec]) -> DataFrame:
    """Text maximum over the rows whose time is neither canonical nor ''."""
    u = unroll_roles(df, specs)
    odd = F.col("ts").isNotNull() & (F.col("ts") != "") & time_code(F.col("ts")).isNull()
    return u.where(odd).groupBy("dim", "key_text").agg(F.max("ts").alias("odd_ts"))


def decode_member_times(coded: DataFrame, odd: DataFrame | None = None) -> DataFrame:
    """(dim, key_text, ts) from :func:`coded_member_times`, merging the exact
    text maximum of odd times when there are any."""
    ts = (F.when(F.col("code").isNotNull(), time_code_text(F.col("code")))
          .when(F.col("has_empty") == 1, F.lit("")))
    if odd is None:
        return coded.select("dim", "key_text", ts.alias("ts"))
    joined = coded.join(odd, ["dim", "key_text"], "left")
    return joined.select("dim", "key_text", F.greatest(ts, F.col("odd_ts")).alias("ts"))


def shape_dimension(members: DataFrame, spec: DimensionSpec, source_types: dict) -> DataFrame:
    """Turn (dim, key_text, ts) rows of one dimension into its table layout."""
    key_type = source_types[spec.roles[0]]
    natural = F.col("key_text")
    if isinstance(key_type, (FloatType, DoubleType)):
        natural = natural.cast(key_type)
    cols = [surrogate_key(F.col("key_text")).alias(spec.sk), natural.alias(spec.key)]
    cols += [F.lit(value).alias(name) for name, value in spec.attributes]
    cols.append(F.col("ts").alias(spec.ts_name))
    return members.where(F.col("dim") == spec.name).select(*cols)


def build_dimensions(df: DataFrame, specs: list[DimensionSpec]) -> dict[str, DataFrame]:
    """Build every dimension in ``specs`` from one scan of ``df``.

    Returns lazy DataFrames sharing the one member aggregation; persist or
    write ``member_times`` first when several of them are materialised.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    members = member_times(df, specs)
    return {s.name: shape_dimension(members, s, types) for s in specs}


def build_dimensions_from_members(members: DataFrame, specs: list[DimensionSpec],
                                  source_types: dict) -> dict[str, DataFrame]:
    return {s.name: shape_dimension(members, s, source_types) for s in specs}


def lookup_side_bytes(dim: DataFrame, key: str) -> int:
    """Upper estimate of a lookup side's size: key text bytes plus overhead."""
    row = dim.agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.octet_length(F.col(key).cast("string"))).alias("b")).first()
    return int(row["n"] or 0) * ROW_OVERHEAD_BYTES + int(row["b"] or 0)


def lookup_size_metric(key: str):
    """The bytes of a lookup side's key text, observed while writing it."""
    return F.sum(F.octet_length(F.col(key).cast("string")))


def lookup_size(rows: int, key_bytes: int) -> int:
    """The size estimate of :func:`lookup_side_bytes` from observed figures."""
    return int(rows or 0) * ROW_OVERHEAD_BYTES + int(key_bytes or 0)


def fits_broadcast(dim: DataFrame, key: str,
                   budget_bytes: int = BROADCAST_BUDGET_BYTES) -> bool:
    """Whether a lookup side measured by :func:`lookup_side_bytes` fits the budget."""
    return lookup_side_bytes(dim, key) <= budget_bytes


def lookup_keys(df: DataFrame, dim: DataFrame, on: str, key: str, sk: str,
                alias: str | None = None, broadcast: bool | None = None) -> DataFrame:
    """Left equi-join adding the dimension's surrogate key for ``df[on]``.

    Rows without a match keep a NULL key; the row count never changes because
    a dimension holds each key once.  With ``broadcast`` None the dimension is
    measured and broadcast when it fits the byte budget; otherwise both sides
    shuffle on the key and adaptive execution splits skewed partitions.
    """
    out = alias or sk
    side = dim.select(F.col(key).alias("__k"), F.col(sk).alias(out))
    if broadcast is None:
        broadcast = fits_broadcast(dim, key)
    if broadcast:
        side = F.broadcast(side)
    return df.join(side, df[on] == side["__k"], "left").drop("__k")


def lookup_roles(df: DataFrame, dim: DataFrame, roles: dict[str, str], key: str, sk: str,
                 broadcast: bool | None = None) -> DataFrame:
    """Join one dimension once per role column; ``roles`` maps column -> output name.

    The size check runs once; a broadcast side is reused by every role.
    """
    if broadcast is None:
        broadcast = fits_broadcast(dim, key)
    for col, out in roles.items():
        side = dim.select(F.col(key).alias("__k"), F.col(sk).alias(out))
        if broadcast:
            side = F.broadcast(side)
        df = df.join(side, df[col] == side["__k"], "left").drop("__k")
    return df


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (then by the other columns).

    Implemented as ``max(struct(order..., rest...))``: the aggregate is partial
    before the shuffle, so many copies of one key collapse map-side, and the
    remaining columns make ties deterministic (identical copies give the same
    row; NULL sorts lowest).
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("__m")
    best = df.groupBy(*keys).agg(F.max(packed).alias("__m"))
    return best.select(*[F.col(k) for k in keys],
                       *[F.col("__m")[c].alias(c) for c in order + rest]).select(*df.columns)


def project_attributes(df: DataFrame, renames: dict[str, str] | None = None,
                       constants: dict[str, object] | None = None) -> DataFrame:
    """Select and rename columns, then add constant descriptive columns."""
    renames = renames or {}
    cols: list[Column] = [F.col(src).alias(dst) for src, dst in renames.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)
