"""Structured Streaming jobs.

Every job reads a table folder as a file stream, processes each micro-batch
with ``foreachBatch`` and merges the batch into a keyed result store. The
stream's checkpoint records which files were consumed, so a restart neither
skips nor repeats input; the keyed merges are idempotent, so a micro-batch
replayed after a failure leaves the same result. No job keeps unbounded
streaming state: the result store is the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenery.functions import manifest as M
from scenery.operators import catalog as C
from scenery.operators import iolog as IO
from scenery.operators import jobs as J
from scenery.plans import ingest as Ing
from scenery.plans import uploads as Up
from scenery.session import run_dir
from scenery.sources import upsert as U
from scenery.sources.tables import read_table


def source(spark: SparkSession, folder: str, name: str, schema=None,
           max_files: int | None = None) -> DataFrame:
    """Files ``<name>.parquet`` (a file or a folder of parts) under ``folder``
    as a stream."""
    # The pattern is part of the path: as a filter it would apply to the names of the
    # parts, too.
    files = f"{folder.rstrip('/')}/{name}*.parquet"
    r = spark.readStream.schema(schema or spark.read.parquet(files).schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(files)


def run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Start ``handler(batch_df, batch_id)`` over the stream; with
    ``available_now`` process what has arrived and stop."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


# -- job status --------------------------------------------------------------

STATUS_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("_bucket", T.IntegerType()),
])


def job_status_handler(store: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        cur = J.current_events(batch)
        U.upsert(cur, store, ["job_id"], F.struct("ts", "seq"), schema=STATUS_SCHEMA)
    return handle


def read_job_status(spark: SparkSession, store: str) -> DataFrame:
    s = U.read_merged(spark, store, STATUS_SCHEMA)
    return s.select("job_id", J.status_of(F.col("state")).alias("status"), "error",
                    F.col("ts").alias("updated_at"))


def job_status_stream(spark: SparkSession, folder: str, out: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Each job's current status, kept from the event stream; late and
    repeated events are merged by ``(ts, seq)``."""
    out = out or run_dir(spark, "job-status-stream")
    run(source(spark, folder, "job_events", max_files=max_files),
        job_status_handler(f"{out}/status"), f"{out}/checkpoint")
    return read_job_status(spark, f"{out}/status")


# -- time limit --------------------------------------------------------------

EVENT_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("_bucket", T.IntegerType()),
])

#: Seconds that one run of an upload job may take.
TIME_LIMIT = 7200


def read_limited_status(spark: SparkSession, out: str, limit: int = TIME_LIMIT) -> DataFrame:
    """Each job's status as of the latest event of all jobs; a run over the limit has failed."""
    current = U.read_merged(spark, f"{out}/status", STATUS_SCHEMA)
    return J.fail_overdue(current, current.agg(F.max("ts").alias("now")), limit)


def enforce_time_limit(spark: SparkSession, folder: str, out: str | None = None, limit: int = TIME_LIMIT,
                       max_files: int | None = None) -> DataFrame:
    """End runs of upload jobs that exceed ``limit`` seconds, from the event stream.

    Returns every run with its outcome so far. The clock is the latest event seen, so a
    run can time out without an event of its own, and a late event corrects a run that
    timed out too early. Open runs are part of the stored events and survive restarts.
    After each batch the jobs that are failed for their time are listed, with an error, in
    ``<out>/overdue``; :func:`read_limited_status` gives the status of all jobs.
    """
    out = out or run_dir(spark, "time-limit")
    latest = job_status_handler(f"{out}/status")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        U.upsert(batch.select("job_id", "seq", "ts", "state"), f"{out}/events", ["job_id", "seq"], F.struct("ts", "state"), schema=EVENT_SCHEMA)
        latest(batch, batch_id)
        overdue = read_limited_status(batch.sparkSession, out, limit).where(F.col("error").startswith("time limit"))
        overdue.write.mode("overwrite").parquet(f"{out}/overdue")
        batch.unpersist()

    run(source(spark, folder, "job_events", max_files=max_files), handle, f"{out}/checkpoint")
    events = U.read_merged(spark, f"{out}/events", EVENT_SCHEMA)
    return J.limited_runs(events, events.agg(F.max("ts").alias("now")), limit)


# -- access log --------------------------------------------------------------

ENTRY_SCHEMA = T.StructType(IO.IO_LOG_SCHEMA.fields + [
    T.StructField("entry_key", T.LongType()), T.StructField("day", T.DateType())])

COUNT_SCHEMA = T.StructType([
    T.StructField("operation", T.StringType()),
    T.StructField("entries", T.LongType()),
    T.StructField("failures", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("day", T.DateType()),
])


def io_log_handler(out: str):
    entries_dir, counts_dir = f"{out}/entries", f"{out}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (IO.distinct_entries(batch).withColumn("entry_key", IO.entry_key())
               .withColumn("day", F.to_date("timestamp")))
        new = new.checkpoint()
        days = new.select("day").distinct()
        try:
            seen = spark.read.schema(ENTRY_SCHEMA).parquet(entries_dir).join(days, "day", "left_semi")
            fresh = new.join(seen, [new[c].eqNullSafe(seen[c]) for c in IO.COLUMNS], "left_anti")
        except Exception as e:  # first batch
            if not U.is_missing_table(e):
                raise
            fresh = new
        fresh.write.mode("append").partitionBy("day").parquet(entries_dir)
        # Recount the touched days from the distinct stored entries; a replayed
        # batch appends duplicates that the recount ignores.
        stored = (spark.read.schema(ENTRY_SCHEMA).parquet(entries_dir).join(days, "day", "left_semi")
                  .select(*IO.COLUMNS, "day").dropDuplicates(IO.COLUMNS))
        counts = stored.groupBy("day", "operation").agg(
            F.count(F.lit(1)).alias("entries"),
            F.count(F.when(~F.col("success"), 1)).alias("failures"),
            F.coalesce(F.sum(F.when(F.col("success"), F.col("size_bytes"))), F.lit(0))
            .cast("long").alias("bytes")).select("operation", "entries", "failures", "bytes", "day")
        counts = counts.checkpoint()
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(counts_dir))
    return handle


def io_log_stream(spark: SparkSession, folder: str, out: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Running daily entries, failures and bytes per operation from the
    access-log stream, over distinct entries, late ones included."""
    out = out or run_dir(spark, "io-log-stream")
    run(source(spark, folder, "io_log", max_files=max_files), io_log_handler(out),
        f"{out}/checkpoint")
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{out}/daily").select(
        "day", "operation", "entries", "failures", "bytes")


# -- scene blocks ------------------------------------------------------------

def scene_block_handler(store: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        Ing.load_blocks(batch, store, batch_id)
    return handle


def scene_block_stream(spark: SparkSession, folder: str, store: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Merge arriving scene blocks into the clean store; late re-deliveries
    replace older blocks, bad rows are quarantined."""
    store = store or run_dir(spark, "block-stream")
    run(source(spark, folder, "scene_blocks", max_files=max_files), scene_block_handler(store),
        f"{store}/checkpoint")
    return Ing.read_store(spark, store)


# -- catalog -------------------------------------------------------------------

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("acq_date", T.DateType()),
    T.StructField("_bucket", T.IntegerType()),
])


def catalog_handler(aois: DataFrame, store: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        meets = C.filter_by_aoi(batch, aois)
        p = M.key_parts(F.col("key"))
        rows = meets.select("key", "product_name", F.when(p["ok"], p["acq_date"]).alias("acq_date"))
        U.upsert(rows, store, ["key"], F.col("key"), schema=CANDIDATE_SCHEMA)
    return handle


def catalog_stream(spark: SparkSession, folder: str, out: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Products meeting an area of interest, kept as manifests arrive."""
    out = out or run_dir(spark, "catalog-stream")
    aois = read_table(spark, folder, "aois").cache()
    run(source(spark, folder, "product_manifests", max_files=max_files),
        catalog_handler(aois, f"{out}/candidates"), f"{out}/checkpoint")
    return U.read_merged(spark, f"{out}/candidates", CANDIDATE_SCHEMA).select(
        "key", "product_name", "acq_date")


# -- uploads -------------------------------------------------------------------

UPLOAD_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("tile_size", T.IntegerType()),
    T.StructField("overlap", T.IntegerType()),
    T.StructField("blending", T.StringType()),
    T.StructField("use_mock", T.BooleanType()),
    T.StructField("tiles_count", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("_bucket", T.IntegerType()),
])

UPLOAD_PATH = r"^/data/processed/uploads/([^/]+)/[^/]+$"


def upload_handler(jobs: DataFrame, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(F.col("path").rlike(UPLOAD_PATH)).dropDuplicates(["path"])
        files = files.checkpoint()
        arrived = files.select(F.regexp_extract("path", UPLOAD_PATH, 1).alias("job_id"), "path")
        mine = J.distinct_jobs(jobs).join(arrived, ["job_id", "path"], "left_semi")
        try:  # a file that comes again was processed when it came first
            done = U.read_merged(batch.sparkSession, f"{out}/status", UPLOAD_SCHEMA).select("job_id")
            mine = mine.join(done, "job_id", "left_anti").checkpoint()
        except Exception as e:  # first batch
            if not U.is_missing_table(e):
                raise
        status, _, cached = Up.process(mine, files, f"{out}/results")
        U.upsert(status, f"{out}/status", ["job_id"], F.lit(batch_id), schema=UPLOAD_SCHEMA)
        Up.release(cached)
    return handle


def stream_uploads(spark: SparkSession, folder: str, out: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Process upload files as they arrive, by the rules of the batch job."""
    out = out or run_dir(spark, "upload-stream")
    jobs = read_table(spark, folder, "jobs")
    run(source(spark, folder, "image_files", max_files=max_files), upload_handler(jobs, out),
        f"{out}/checkpoint")
    return U.read_merged(spark, f"{out}/status", UPLOAD_SCHEMA).select(*Up.STATUS_COLUMNS)
