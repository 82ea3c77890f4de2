"""Upload-job and storage-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scenery.operators import iolog as IO
from scenery.operators import jobs as J
from scenery.session import run_dir
from scenery.sources.tables import read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _paths(spark, folder):
    # Only the path column is read: the scan prunes the file contents.
    return _t(spark, folder, "image_files").select("path")


def resolve_params(spark: SparkSession, folder: str, config=None) -> DataFrame:
    """Each upload job's tile size, overlap, blending and mock flag."""
    return J.resolve_params(_t(spark, folder, "jobs"), config)


def job_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of every known job."""
    return J.job_status(_t(spark, folder, "jobs"), _t(spark, folder, "job_events"))


def job_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per upload job: status, timing, retries, file and tiles."""
    return J.job_report(_t(spark, folder, "jobs"), _t(spark, folder, "job_events"),
                        _paths(spark, folder), _t(spark, folder, "io_log"))


def list_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's stored tile file names in byte order."""
    return J.list_tiles(_t(spark, folder, "jobs"), _t(spark, folder, "io_log"))


def tile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tiles per job: total, original and enhanced."""
    return J.tile_counts(_t(spark, folder, "io_log"))


def recent_jobs(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The most recently modified job folders."""
    return J.recent_jobs(_t(spark, folder, "io_log"), n)


def run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles per second of each upload run."""
    return J.run_throughput(_t(spark, folder, "io_log"))


def resume_interrupted_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs left queued or running whose file still exists."""
    return J.resume_interrupted(_t(spark, folder, "jobs"), _t(spark, folder, "job_events"),
                                _paths(spark, folder))


def upload_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs whose file is missing and uploaded files no job claims."""
    return J.upload_reconcile(_t(spark, folder, "jobs"), _paths(spark, folder))


def io_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily storage activity per operation."""
    return IO.daily_summary(_t(spark, folder, "io_log"))


def io_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration quantiles per operation."""
    return IO.latency_quantiles(_t(spark, folder, "io_log"))


def io_audit_log(spark: SparkSession, folder: str, log_dir: str | None = None) -> DataFrame:
    """Append the access entries to an audit log and list it with its day."""
    log_dir = log_dir or run_dir(spark, "audit-log")
    IO.append_entries(_t(spark, folder, "io_log"), log_dir)
    return IO.read_entries(spark, log_dir).select(*IO.COLUMNS, "day")


def incomplete_scene_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Scene runs to run again: not all of their files are in storage."""
    return IO.incomplete_runs(_t(spark, folder, "io_log"))
