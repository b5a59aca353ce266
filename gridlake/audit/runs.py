"""Job health metrics derived from the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.market_time import day_of, seconds_between
from gridlake.operators.sequences import with_prefix_sum

_RUN_ORDER = ["start_time", "end_time", "status", "rows_in", "rows_out"]


def summarise_job_health(run_log: DataFrame) -> DataFrame:
    """Summarise each job's failures, longest failure streak, duration, and successful runs that lost rows.

    Consecutive failures have the same number of preceding successes, which serves as the streak ID.
    """
    succeeded = F.col("status") == "success"
    runs = run_log.filter("notebook_name IS NOT NULL").distinct()
    streaks = (
        with_prefix_sum(
            runs,
            ["notebook_name"],
            day_of("start_time"),
            _RUN_ORDER,
            succeeded.cast("int"),
        )
        .groupBy("notebook_name", "sum_before")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(~succeeded).alias("failures"),
            F.count_if(succeeded & (F.col("rows_out") == 0)).alias("empty"),
            F.count_if(succeeded & (F.col("rows_out") < F.col("rows_in"))).alias(
                "lossy"
            ),
            F.sum(seconds_between("start_time", "end_time")).alias("seconds"),
            F.max(F.struct(*_RUN_ORDER)).alias("last_run"),
            F.max(F.when(succeeded, F.col("end_time"))).alias("last_success_time"),
        )
    )
    return streaks.groupBy("notebook_name").agg(
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failures"),
        F.max("failures").alias("longest_failure_streak"),
        F.sum("empty").alias("empty_successes"),
        F.sum("lossy").alias("lossy_successes"),
        (F.sum("seconds") / F.sum("runs")).alias("mean_seconds"),
        F.max("last_run")["status"].alias("last_status"),
        F.max("last_success_time").alias("last_success_time"),
    )
