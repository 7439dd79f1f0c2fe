"""Ad-hoc read-only SQL over the landing table and the models, and previews.

Tables are registered as temporary views under their own names.  A statement
is parsed by Spark's own parser as a query before it runs; anything else
(DDL, DML, commands) is refused, so it never executes.  This guards against
accidents; access control belongs to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREVIEW_ROWS = 7


class RefusedStatement(ValueError):
    """Raised for SQL that is not a read-only query."""


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Make each DataFrame visible to SQL under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def strip_terminator(sql: str) -> str:
    """Drop one trailing ';' (and surrounding spaces); other ';' stay."""
    text = sql.rstrip()
    if text.endswith(";"):
        text = text[:-1].rstrip()
    return text


def ensure_query(spark: SparkSession, sql: str) -> None:
    """Refuse statements other than queries, without running them."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseQuery(sql)
    except Exception as exc:
        first = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        raise RefusedStatement(f"only queries are allowed: {sql!r} ({first})") from None


def run_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run a user's read-only query; errors quote the query."""
    text = strip_terminator(sql)
    ensure_query(spark, text)
    try:
        return spark.sql(text)
    except Exception as exc:
        raise ValueError(f"query failed: {text!r}: {exc}") from exc


def preview(spark: SparkSession, sql: str, n: int | None = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of a query, whether or not it has its own limit;
    ``n=None`` keeps the query's own result."""
    df = run_sql(spark, sql)
    return df if n is None else df.limit(n)
