"""Upload-job bookkeeping: parameters, status from events, stored tiles.

Job events are an append-only stream of state changes; a job's current
event is the one with the greatest ``ts``, then the greatest ``seq``.
Stored files are read from the storage access log: a file exists when it
has a successful write and no successful delete after its last write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenery.functions.params import resolve_column

TERMINAL = ("SUCCESS", "FAILURE", "REVOKED")
OPEN_STATES = ("PENDING", "STARTED", "RETRY")

JOB_DIR = r"^/data/processed/([^/]+)/"
TILE_PATH = r"^/data/processed/([^/]+)/tiles/([^/]+)$"


def status_of(state: Column) -> Column:
    """Task state as shown to users; unknown states pass through."""
    return (F.when(state == "PENDING", "queued")
            .when(state.isin("STARTED", "RETRY"), "processing")
            .when(state == "SUCCESS", "completed")
            .when(state == "FAILURE", "failed")
            .otherwise(state))


def distinct_jobs(jobs: DataFrame) -> DataFrame:
    """One row per job id (repeated submissions are exact copies)."""
    return jobs.dropDuplicates(["job_id"])


def current_events(events: DataFrame) -> DataFrame:
    """Current event per job: greatest ``ts``, then greatest ``seq``.

    ``max_by`` is an aggregate, so repeated rows and a job's many events are
    reduced map-side; no window sorts a hot job's events in one task.
    """
    order = F.struct("ts", "seq")
    return events.groupBy("job_id").agg(
        F.max_by(F.struct("state", "error", "ts", "seq"), order).alias("cur")).select(
        "job_id", F.col("cur.state").alias("state"), F.col("cur.error").alias("error"),
        F.col("cur.ts").alias("ts"), F.col("cur.seq").alias("seq"))


def resolve_params(jobs: DataFrame, config=None) -> DataFrame:
    p = distinct_jobs(jobs).select("job_id", resolve_column(F.col("params"), config).alias("p"))
    return p.select("job_id", "p.tile_size", "p.overlap", "p.blending", "p.use_mock", "p.problem")


def job_status(jobs: DataFrame, events: DataFrame) -> DataFrame:
    ids = jobs.select("job_id").unionByName(events.select("job_id")).distinct()
    cur = current_events(events)
    return ids.join(cur, "job_id", "left").select(
        "job_id", F.coalesce(status_of(F.col("state")), F.lit("queued")).alias("status"),
        "error")


def limited_runs(events: DataFrame, now: DataFrame, limit: int) -> DataFrame:
    """Every start of a job, and how its run ended: with the job's next event within
    ``limit`` seconds (``ended``), at the limit (``timed_out``), or not yet (``running``).

    ``events``: ``job_id, seq, ts, state`` without repeats; ``now``: one row with the time
    in ``now``. The window holds the events of one job.
    """
    after = F.lead("ts").over(Window.partitionBy("job_id").orderBy("ts", "seq"))
    end = F.timestamp_micros(F.unix_micros("ts") + limit * 1_000_000)
    runs = (events.select("job_id", "seq", "ts", "state", after.alias("next"), end.alias("end"))
            .where(F.col("state") == "STARTED").crossJoin(F.broadcast(now)))  # one row
    outcome = F.when(F.col("next") <= F.col("end"), "ended").when(F.col("now") > F.col("end"), "timed_out").otherwise("running")
    return runs.select("job_id", "seq", F.col("ts").alias("started_at"), outcome.alias("outcome"),
                       F.when(outcome == "ended", F.col("next")).when(outcome == "timed_out", F.col("end")).alias("ended_at"))


def fail_overdue(current: DataFrame, now: DataFrame, limit: int) -> DataFrame:
    """Each job's ``status`` and ``error`` from its latest event (``job_id, state, error,
    ts``). A job is failed while that event is a start that passed the limit."""
    late = (F.col("state") == "STARTED") & (F.unix_micros("now") > F.unix_micros("ts") + limit * 1_000_000)
    return current.crossJoin(F.broadcast(now)).select(  # one row
        "job_id", F.when(late, "failed").otherwise(status_of(F.col("state"))).alias("status"),
        F.when(late, F.lit(f"time limit of {limit} s exceeded")).otherwise(F.col("error")).alias("error"))


def job_report(jobs: DataFrame, events: DataFrame, file_paths: DataFrame,
               io_log: DataFrame) -> DataFrame:
    ev = events.dropDuplicates()
    cur = current_events(ev)
    per_job = ev.groupBy("job_id").agg(
        F.min(F.when(F.col("state") == "STARTED", F.col("ts"))).alias("started_at"),
        F.count_distinct(F.when(F.col("state") == "RETRY", F.col("seq"))).alias("retries"))
    j = distinct_jobs(jobs).select("job_id", "path", "submitted_at")
    exists = j.select("path").distinct().join(
        file_paths.select("path").distinct(), "path", "left_semi").withColumn("file_exists", F.lit(True))
    tiles = (io_log.where(F.col("success") & (F.col("operation") == "write"))
             .select(F.regexp_extract("path", TILE_PATH, 1).alias("job_id"),
                     F.regexp_extract("path", TILE_PATH, 2).alias("name"), "path")
             .where((F.col("job_id") != "") & F.col("name").endswith("_enhanced.png"))
             .groupBy("job_id").agg(F.count_distinct("path").alias("tiles_written")))
    return (j.join(cur, "job_id", "left").join(per_job, "job_id", "left")
            .join(exists, "path", "left").join(tiles, "job_id", "left")
            .select("job_id",
                    F.coalesce(status_of(F.col("state")), F.lit("queued")).alias("status"),
                    "submitted_at", "started_at",
                    F.when(F.col("state").isin(*TERMINAL), F.col("ts")).alias("finished_at"),
                    F.coalesce("retries", F.lit(0)).cast("long").alias("retries"),
                    F.coalesce("file_exists", F.lit(False)).alias("file_exists"),
                    F.coalesce("tiles_written", F.lit(0)).cast("long").alias("tiles_written")))


def stored_files(io_log: DataFrame) -> DataFrame:
    """Paths that currently exist according to the access log: a successful
    write and no successful delete after the last successful write."""
    ok = io_log.where(F.col("success"))
    per = ok.groupBy("path").agg(
        F.max(F.when(F.col("operation") == "write", F.col("timestamp"))).alias("last_write"),
        F.max(F.when(F.col("operation") == "delete", F.col("timestamp"))).alias("last_delete"))
    return per.where(F.col("last_write").isNotNull() & (
        F.col("last_delete").isNull() | (F.col("last_delete") <= F.col("last_write"))))


def tile_files(io_log: DataFrame) -> DataFrame:
    """Stored files under a job's ``tiles`` folder, with job id and file name."""
    return stored_files(io_log).select(
        F.regexp_extract("path", TILE_PATH, 1).alias("job_id"),
        F.regexp_extract("path", TILE_PATH, 2).alias("name"), "path").where(F.col("job_id") != "")


def list_tiles(jobs: DataFrame, io_log: DataFrame) -> DataFrame:
    names = tile_files(io_log).where(
        F.col("name").endswith(".png") | F.col("name").endswith(".tif")
        | F.col("name").endswith(".jpg"))
    per = names.groupBy("job_id").agg(F.array_sort(F.collect_set("name")).alias("tiles"))
    ids = jobs.select("job_id").distinct()
    return ids.join(per, "job_id", "left").select(
        "job_id", F.coalesce("tiles", F.array().cast("array<string>")).alias("tiles"))


def tile_counts(io_log: DataFrame) -> DataFrame:
    t = tile_files(io_log)
    return t.groupBy("job_id").agg(
        F.count_distinct("path").alias("total"),
        F.count_distinct(F.when(F.col("name").endswith("_original.png"), F.col("path"))).alias("original"),
        F.count_distinct(F.when(F.col("name").endswith("_enhanced.png"), F.col("path"))).alias("enhanced"))


def recent_jobs(io_log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently modified job folders (a top-k report).

    ``orderBy().limit()`` plans as a distributed top-k, so only ``n`` rows per
    partition travel to the final merge.
    """
    folders = (io_log.where(F.col("success") & F.col("operation").isin("write", "delete"))
               .select(F.regexp_extract("path", JOB_DIR, 1).alias("job_id"), "timestamp")
               .where((F.col("job_id") != "") & (F.col("job_id") != "uploads"))
               .groupBy("job_id").agg(F.max("timestamp").alias("modified_at")))
    top = folders.orderBy(F.col("modified_at").desc(), F.col("job_id").asc()).limit(n)
    w = Window.orderBy(F.col("modified_at").desc(), F.col("job_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "job_id", "modified_at")


def run_throughput(io_log: DataFrame) -> DataFrame:
    writes = (io_log.where(F.col("success") & (F.col("operation") == "write"))
              .select(F.regexp_extract("path", JOB_DIR, 1).alias("job_id"), "path", "timestamp")
              .where((F.col("job_id") != "") & (F.col("job_id") != "uploads")))
    tile = F.regexp_extract("path", TILE_PATH, 2)
    per = writes.groupBy("job_id").agg(
        F.count_distinct(F.when((tile != "") & tile.endswith("_enhanced.png"), F.col("path")))
        .alias("num_tiles"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / 1e6)
        .alias("seconds"))
    per = per.where(F.col("num_tiles") > 0)
    return per.select("job_id", F.col("num_tiles").cast("long"), "seconds",
                      (F.col("num_tiles") / F.greatest("seconds", F.lit(1e-6))).alias("tiles_per_sec"))


def resume_interrupted(jobs: DataFrame, events: DataFrame, file_paths: DataFrame) -> DataFrame:
    cur = current_events(events)
    j = distinct_jobs(jobs).select("job_id", "path")
    j = j.join(file_paths.select("path").distinct(), "path", "left_semi")
    return j.join(cur, "job_id", "left").where(
        F.col("state").isNull() | F.col("state").isin(*OPEN_STATES)).select(
        "job_id", "path", F.col("state").alias("last_state"), F.col("ts").alias("last_ts"))


UPLOAD_PATH = r"^/data/processed/uploads/([^/]+)/([^/]+)$"


def upload_reconcile(jobs: DataFrame, file_paths: DataFrame) -> DataFrame:
    j = jobs.select("job_id", "path").distinct()
    files = file_paths.select("path").distinct()
    missing = j.join(files, "path", "left_anti").select(
        F.lit("missing_file").alias("kind"), "job_id", "path")
    uploads = files.where(F.col("path").rlike(UPLOAD_PATH))
    orphans = uploads.join(j.select("path").distinct(), "path", "left_anti").select(
        F.lit("orphan_file").alias("kind"),
        F.regexp_extract("path", UPLOAD_PATH, 1).alias("job_id"), "path")
    return missing.unionByName(orphans)
