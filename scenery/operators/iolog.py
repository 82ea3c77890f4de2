"""The storage access log: an append-only table of reads, writes and deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenery.sources.upsert import is_missing_table

IO_LOG_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("user", T.StringType()),
])
COLUMNS = [f.name for f in IO_LOG_SCHEMA.fields]


def entry_key() -> Column:
    """A key for "equal in all columns" (nulls equal), used to drop entries
    flushed twice."""
    return F.xxhash64(*[F.col(c) for c in COLUMNS])


def distinct_entries(io_log: DataFrame) -> DataFrame:
    return io_log.select(*COLUMNS).dropDuplicates()


def normalized_user(user: Column) -> Column:
    """User name trimmed of white space and lower-cased ('Spark ' is 'spark')."""
    return F.lower(F.regexp_replace(user, r"^\s+|\s+$", ""))


def daily_summary(io_log: DataFrame) -> DataFrame:
    e = distinct_entries(io_log).withColumn("day", F.to_date("timestamp"))
    return e.groupBy("day", "operation").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(~F.col("success"), 1)).alias("failures"),
        F.coalesce(F.sum(F.when(F.col("success"), F.col("size_bytes"))), F.lit(0)).cast("long")
        .alias("bytes"),
        F.avg("duration_ms").alias("mean_duration_ms"),
        F.count_distinct(normalized_user(F.col("user"))).alias("users"))


#: What a scene run writes, with its date and image id.
RUN_FILES = {
    "original": r"^/data/input/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)_original\.[^./]+\z",
    "enhanced": r"^/data/output/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)_enhanced\.png\z",
    "metadata": r"^/data/metadata/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\.json\z",
}


def incomplete_runs(io_log: DataFrame) -> DataFrame:
    """Scene runs that lack their original, enhanced image or metadata.

    A file is stored if its last successful write is not followed by a successful
    delete. A run is known by any write entry, failed ones included. Entries are
    reduced per path, then per run, both map-side first.
    """
    last = lambda op: F.max(F.when((F.col("operation") == op) & F.col("success"), F.col("timestamp")))
    files = (io_log.where(F.col("operation").isin("write", "delete") & F.col("path").startswith("/data/"))
             .groupBy("path").agg(last("write").alias("written"), last("delete").alias("deleted"),
                                  F.max(F.col("operation") == "write").alias("known")).where("known"))
    kind = F.coalesce(*[F.when(F.col("path").rlike(p), F.struct(
        F.lit(k).alias("kind"), F.regexp_extract("path", p, 1).try_cast("date").alias("run_date"),
        F.regexp_extract("path", p, 2).alias("image_id"))) for k, p in RUN_FILES.items()])
    stored = F.col("written").isNotNull() & (F.col("deleted").isNull() | (F.col("deleted") <= F.col("written")))
    runs = files.select(kind.alias("f"), stored.alias("stored")).select("f.*", "stored").where("run_date is not null")
    has = [F.max((F.col("kind") == k) & F.col("stored")).alias(f"has_{k}") for k in RUN_FILES]
    return runs.groupBy("run_date", "image_id").agg(*has).where("not (has_original and has_enhanced and has_metadata)")


def latency_quantiles(io_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of durations per operation.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    ``n / accuracy``), merged map-side, so no operation's durations are ever
    sorted in one task.
    """
    e = distinct_entries(io_log)
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return e.groupBy("operation").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "operation", F.col("n").cast("long"), F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"))


def with_day(entries: DataFrame) -> DataFrame:
    return entries.withColumn("day", F.to_date("timestamp"))


AUDIT_SCHEMA = T.StructType(IO_LOG_SCHEMA.fields + [T.StructField("day", T.DateType())])
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def append_entries(entries: DataFrame, log_dir: str) -> None:
    """Append entries not yet in the audit log as JSON Lines, by UTC day.

    Only the days the new entries fall on are read to drop entries already
    logged (a flushed-twice entry counts once); old files are never
    rewritten. Nulls are written out so every record has all keys. Entries often
    report on files that their own plan writes, so they are stored first: that plan
    runs once.
    """
    spark = entries.sparkSession
    new = with_day(distinct_entries(entries)).checkpoint()
    try:
        days = new.select("day").distinct()
        old = read_entries(spark, log_dir).join(days, "day", "left_semi")
        new = new.join(old, [new[c].eqNullSafe(old[c]) for c in COLUMNS], "left_anti")
    except Exception as e:  # an empty or missing log has nothing to compare with
        if not is_missing_table(e):
            raise
    (new.write.mode("append").partitionBy("day").option("ignoreNullFields", "false")
     .option("timestampFormat", TS_FORMAT).json(log_dir))


def read_entries(spark: SparkSession, log_dir: str) -> DataFrame:
    """The audit log as a table with its day, read with its explicit schema."""
    return spark.read.schema(AUDIT_SCHEMA).option("timestampFormat", TS_FORMAT).json(log_dir)
