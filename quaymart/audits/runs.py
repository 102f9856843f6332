"""Run log reports. They accept either the output of `RunLog.read()` or a manually edited log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.operators.ranking import exact_median
from quaymart.plans.run_log import COMPLETE, NO_BOOKMARK, RESTART, STARTED
from quaymart.schemas import BATCH_LOG, JOB_CONFIG
from quaymart.sources.archive import Archive

# Any other status, or a job that has not run, maps to 0.
STATUS_CODES = {COMPLETE: -1, RESTART: 1, STARTED: 2}

_JOB_KEY_COLUMNS = ["phase", "job_id"]


def get_job_states(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each registered job's state in the latest batch of its phase, and its next action if started."""
    status_code = F.coalesce(
        *(F.when(F.col("status") == name, code) for name, code in STATUS_CODES.items()),
        F.lit(0),
    )
    latest_batch_per_phase = log.groupBy("phase").agg(
        F.max("batch_id").alias("batch_id")
    )
    states = (
        log.join(F.broadcast(latest_batch_per_phase), ["phase", "batch_id"])
        .groupBy(*_JOB_KEY_COLUMNS, "batch_id")
        .agg(
            F.max(status_code).alias("status_code"),
            F.max("bookmark").alias("bookmark"),
            F.min("bookmark").alias("min_bookmark"),
        )
    )
    next_action = F.expr(
        "CASE status_code WHEN 0 THEN 'start' WHEN 1 THEN 'resume' ELSE 'refuse' END"
    )
    return (
        jobs.selectExpr(*_JOB_KEY_COLUMNS, "upper(job_name) AS job_name")
        .distinct()
        .join(states, _JOB_KEY_COLUMNS, "left")
        .fillna({"batch_id": 0, "status_code": 0, "bookmark": NO_BOOKMARK})
        .withColumn("next_action", next_action)
    )


def compute_job_reliability(log: DataFrame) -> DataFrame:
    """Compute each job's run, retry, failure and completion counts, and the duration of completed runs."""
    runs = (
        log.filter("batch_id IS NOT NULL AND job_id IS NOT NULL")
        .drop("counts")
        .distinct()
        .groupBy(*_JOB_KEY_COLUMNS, "batch_id")
        .agg(
            F.expr("count(*) > 1 AS retried"),
            F.expr("any(error_message != '') AS failed"),
            F.expr(f"every(status <=> '{COMPLETE}') AS complete"),
            F.expr(
                "double(CAST(max(end_tms) - min(strt_tms) AS decimal(20,6))) AS elapsed"
            ),
        )
        .withColumn("seconds", F.expr("IF(complete AND elapsed >= 0, elapsed, NULL)"))
    )
    totals = runs.groupBy(*_JOB_KEY_COLUMNS).agg(
        F.count("*").alias("run_count"),
        F.count_if("retried").alias("retried_count"),
        F.count_if("failed").alias("error_count"),
        F.count_if("complete").alias("complete_count"),
        F.max("seconds").alias("max_seconds"),
    )
    return totals.join(
        exact_median(runs, _JOB_KEY_COLUMNS, "seconds"), _JOB_KEY_COLUMNS, "left"
    ).selectExpr(
        "* EXCEPT (median, max_seconds)", "median AS median_seconds", "max_seconds"
    )


def _read_archived_log(archive: Archive) -> DataFrame:
    return archive.read("batch_log", {**BATCH_LOG, "logfile": "string"})


def batch_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the state of every registered job from the archived run log."""
    archive = Archive(spark, source_dir)
    return get_job_states(
        _read_archived_log(archive), archive.read("job_config", JOB_CONFIG)
    )


def job_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report reliability and duration metrics for every job in the archived run log."""
    return compute_job_reliability(_read_archived_log(Archive(spark, source_dir)))
