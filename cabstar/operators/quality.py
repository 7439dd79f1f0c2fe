"""Data-quality checks: each check is a DataFrame of failing rows.

A check's failure count is the number of rows of that DataFrame; grading turns
the count into ``pass``, ``warn`` or ``error`` by thresholds.  Checks are lazy,
so they can be counted, written for inspection, or both in one job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabstar.session import run_concurrently

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class Check:
    """A named check: its failing rows and grading thresholds.

    ``error_above``/``warn_above``: a failure count above the threshold gives
    that status (``None`` disables it).  By default any failure is an error.
    ``weight`` names a column of ``failing`` holding how many failures each of
    its rows stands for (failing rows grouped by key); without it every row
    is one failure.
    """
    name: str
    failing: DataFrame
    warn_above: int | None = None
    error_above: int | None = 0
    weight: str | None = None

    def failures(self):
        """The failure count as an aggregate expression over ``failing``."""
        if self.weight:
            return F.coalesce(F.sum(self.weight), F.lit(0)).cast("bigint")
        return F.count(F.lit(1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """One failure per row whose value is NULL (the text '' passes)."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One failure per non-NULL value found in more than one row.

    Aggregation is partial before the shuffle, so heavily repeated values
    collapse map-side.
    """
    return (df.where(F.col(col).isNotNull())
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """One failure per distinct non-NULL value outside ``values`` (exact)."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child keys without a parent row, with the number of child rows carrying
    each (``n_records``): one failure per such child row.

    Child keys are counted first (partial aggregation before the shuffle), so
    the anti join moves one row per distinct key and task instead of every
    child row; the planner broadcasts a small parent side.  Use the result as
    a :class:`Check` with ``weight="n_records"``.
    """
    keys = parent.select(F.col(pk).alias("__pk"))
    counted = (child.where(F.col(fk).isNotNull())
               .groupBy(fk).agg(F.count(F.lit(1)).alias("n_records")))
    return counted.join(keys, F.col(fk) == F.col("__pk"), "left_anti")


def grade(failures: int, warn_above: int | None, error_above: int | None) -> str:
    if error_above is not None and failures > error_above:
        return ERROR
    if warn_above is not None and failures > warn_above:
        return WARN
    return PASS


def grade_column(failures, warn_above: int | None, error_above: int | None):
    """The grading rule as a column expression."""
    out = F.lit(PASS)
    if warn_above is not None:
        out = F.when(failures > warn_above, F.lit(WARN)).otherwise(out)
    if error_above is not None:
        out = F.when(failures > error_above, F.lit(ERROR)).otherwise(out)
    return out


def grade_checks(results: DataFrame, thresholds: dict[str, tuple[int | None, int | None]],
                 default: tuple[int | None, int | None] = (None, 0)) -> DataFrame:
    """Grade a DataFrame of (check_name, failures) as pass, warn or error.

    ``thresholds`` maps a check name to (warn_above, error_above); other
    checks use ``default`` (any failure is an error).
    """
    status = None
    for name, (warn_above, error_above) in thresholds.items():
        branch = grade_column(F.col("failures"), warn_above, error_above)
        status = (F.when(F.col("check_name") == name, branch) if status is None
                  else status.when(F.col("check_name") == name, branch))
    fallback = grade_column(F.col("failures"), *default)
    status = fallback if status is None else status.otherwise(fallback)
    return results.withColumn("status", status)


def run_checks(spark: SparkSession, checks: list[Check],
               failures_folder: str | None = None) -> DataFrame:
    """Count every check and grade it; one row per check.

    With ``failures_folder`` each check's failing rows are written to
    ``<folder>/<check name>`` and counted in the same job, so they stay
    available for inspection; the checks run as concurrent jobs.  Without it
    one job counts every check.
    """
    if failures_folder is None:
        counts = [c.failing.agg(c.failures().alias("failures"))
                  .select(F.lit(c.name).alias("check_name"), "failures",
                          F.lit(c.warn_above).cast("bigint").alias("warn_above"),
                          F.lit(c.error_above).cast("bigint").alias("error_above"))
                  for c in checks]
        summary = counts[0]
        for c in counts[1:]:
            summary = summary.unionByName(c)
        rows = summary.collect()
        results = [(r.check_name, int(r.failures),
                    grade(int(r.failures), r.warn_above, r.error_above)) for r in rows]
    else:
        def keep_failures(c: Check) -> int:
            obs = Observation()
            (c.failing.observe(obs, c.failures().alias("n"))
             .write.mode("overwrite").parquet(f"{failures_folder}/{c.name}"))
            return int(obs.get["n"])

        counts = run_concurrently([(lambda c=c: keep_failures(c)) for c in checks])
        results = [(c.name, n, grade(n, c.warn_above, c.error_above))
                   for c, n in zip(checks, counts)]
    return spark.createDataFrame(results, "check_name string, failures bigint, status string")
