"""Column expressions shared by models and reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Text hashed in place of a NULL part of a surrogate key, the usual convention
# of SQL warehouses that hash natural keys with MD5.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# The canonical trip-time text: fixed width, so text order is time order.
CANONICAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"


def time_code(col: str | Column) -> Column:
    """A canonical trip time as the number formed by its 17 digits; NULL for any
    other text.  Order-preserving, and fixed width, so ``max`` of it runs as a
    hash aggregation where ``max`` of text needs a sort."""
    c = _c(col)
    return F.when(c.rlike(CANONICAL_TIME), F.regexp_replace(c, "[^0-9]", "").cast("bigint"))


def time_code_text(col: str | Column) -> Column:
    """The canonical trip-time text of a :func:`time_code`."""
    s = F.lpad(_c(col).cast("string"), 17, "0")
    return F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"),
                    F.substring(s, 7, 2), F.lit("T"), F.substring(s, 9, 2), F.lit(":"),
                    F.substring(s, 11, 2), F.lit(":"), F.substring(s, 13, 2), F.lit("."),
                    F.substring(s, 15, 3))


def float_key_text(col: str | Column) -> Column:
    """Print a float key as text: whole values without a fraction (56.0 -> '56').

    Other values keep Spark's shortest decimal text.  This matches how SQL
    databases print whole floats, so hashed keys agree across engines.
    """
    c = _c(col)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(9.0e18))
    return F.when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))


def key_text(col: str | Column, dtype=None) -> Column:
    """Text form of a natural key as it is hashed."""
    if isinstance(dtype, (FloatType, DoubleType)):
        return float_key_text(col)
    return _c(col).cast("string")


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-', NULL parts marked.

    With one part this is simply ``md5(key)``.
    """
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_KEY_MARKER)) for p in parts]
    joined = texts[0] if len(texts) == 1 else F.concat_ws("-", *texts)
    return F.md5(joined)


def surrogate_key_of(df: DataFrame, *names: str) -> Column:
    """Surrogate key of columns of ``df``, printing float keys like integers."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return surrogate_key(*[key_text(n, types.get(n)) for n in names])


def nested_to_json(df: DataFrame, cols: list[str]) -> DataFrame:
    """Nested columns (structs, maps, arrays) of ``df`` as compact JSON text;
    text columns pass through unchanged."""
    from pyspark.sql.types import ArrayType, MapType, StructType

    nested = {f.name for f in df.schema.fields
              if f.name in cols and isinstance(f.dataType, (StructType, MapType, ArrayType))}
    return df.select(*[F.to_json(F.col(c)).alias(c) if c in nested else F.col(c)
                       for c in df.columns])


def message_key() -> Column:
    """A fresh random UUID (version 4, lower-case) per row, unrelated to the data."""
    return F.expr("uuid()")


def stamp_extracted(df: DataFrame, at: float | None = None, name: str = "extracted_ts") -> DataFrame:
    """Add the extraction time in epoch seconds: ``at``, or the query's start
    time (one value for the whole query, or per micro-batch on a stream)."""
    value = F.lit(at) if at is not None else F.unix_micros(F.current_timestamp()) / 1e6
    return df.withColumn(name, value.cast("double"))


def stamp_inserted(df: DataFrame, at=None, name: str = "_insert_ts") -> DataFrame:
    """Add the load time as a timestamp: ``at``, or the query's start time."""
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(name, value)


def trip_date(col: str | Column = "trip_start_timestamp") -> Column:
    """The date in the first ten characters of a trip time; NULL for ''."""
    c = _c(col)
    return F.when(c != "", F.substring(c, 1, 10).try_cast("date"))


def trip_month(col: str | Column = "trip_start_timestamp") -> Column:
    """'yyyy-MM' of a trip time; NULL for ''."""
    c = _c(col)
    return F.when(c != "", F.substring(c, 1, 7))


def trip_hour(col: str | Column = "trip_start_timestamp") -> Column:
    """Hour of day (characters 12-13) of a trip time; NULL for ''."""
    c = _c(col)
    return F.when(c != "", F.substring(c, 12, 2).try_cast("int"))


def trip_time(col: str | Column) -> Column:
    """A trip time text read as a timestamp without zone; NULL when not a time."""
    return _c(col).try_cast("timestamp_ntz")


def area_int(col: str | Column) -> Column:
    """A float community-area code as an int (0 stays 0)."""
    return _c(col).cast("int")


def cents(col: str | Column = "trip_total") -> Column:
    """Money as whole cents: value read as double, times 100, rounded half away
    from zero.  Summing cents keeps revenue exact and engine independent."""
    return F.round(_c(col).cast("double") * F.lit(100.0)).cast("bigint")


def epoch_day(col: str | Column) -> Column:
    """UTC date of an epoch-seconds value, independent of the session time zone."""
    days = F.floor(_c(col) / F.lit(86400.0)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
