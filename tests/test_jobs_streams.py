"""Upload jobs, parameter resolution, latency quantiles and the streams
(a stream fed in several parts, with a restart, equals the batch result)."""

import math
import os
import tempfile
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from oracle import  norm
from scenery.functions import png
from scenery.functions.params import resolve, resolve_column
from scenery.plans import jobs, uploads
from scenery.streaming import streams


def test_resolve_params_rules():
    assert resolve(None)["problem"] is None and resolve("  ")["tile_size"] == 512
    assert resolve("not json")["problem"] == "unparseable"
    assert resolve("[1, 2]")["problem"] == "unparseable"
    r = resolve('{"tile_size": 256, "tile_size": 128, "overlap": "16", "blending": "NONE"}')
    assert (r["tile_size"], r["overlap"], r["blending"], r["problem"]) == (128, 32, "average", None)
    assert resolve('{"blending": "median"}')["problem"] == "blending"
    assert resolve('{"tile_size": 64, "overlap": 64}')["problem"] == "overlap"
    assert resolve('{"overlap": -1}')["problem"] == "overlap"
    assert resolve('{"use_mock": "yes"}')["use_mock"] is False
    assert resolve('{"tile_size": null, "use_mock": true}')["tile_size"] == 512
    assert resolve("{}", {"tile_size": 1024})["tile_size"] == 1024


def test_latency_quantiles_rank_error(spark, folder):
    rows = pq.read_table(f"{folder}/io_log.parquet").to_pandas().drop_duplicates()
    for r in jobs.io_latency_quantiles(spark, folder).collect():
        vals = np.sort(rows[rows.operation == r.operation].duration_ms.to_numpy())
        n = len(vals)
        assert r.n == n
        prev = -math.inf
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)
            assert got >= prev
            prev = got


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_process_jobs_statuses(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    store = tempfile.mkdtemp(prefix="scenery-up-")
    rows = {r.job_id: r for r in uploads.process_jobs(spark, folder, store=store).collect()}
    jobs_t = pq.read_table(f"{folder}/jobs.parquet").to_pylist()
    files = {f["path"]: f for f in pq.read_table(f"{folder}/image_files.parquet").to_pylist()}
    assert set(rows) == {j["job_id"] for j in jobs_t}
    for j in jobs_t:
        r = rows[j["job_id"]]
        assert (r.error is None) == (r.status == "completed")
        p = resolve(j["params"])
        if p["problem"]:
            assert r.status == "failed" and r.tile_size is None
            continue
        if j["path"] not in files:
            assert r.status == "failed"
            continue
        try:
            a, depth, _ = png.decode(files[j["path"]]["content"])
        except ValueError:
            assert r.status == "failed"
            continue
        assert r.status == "completed"
        assert (r.width, r.height) == (a.shape[1], a.shape[0])
        assert r.tiles_count == len(brute.ragged_tiles(a.shape[1], a.shape[0], r.tile_size, r.overlap))
        # The stored result equals the whole-image rule.
        a3 = np.repeat(a[:, :, :1], 3, axis=2) if a.shape[2] in (1, 2) else a[:, :, :3]
        tiles = brute.ragged_tiles(a.shape[1], a.shape[0], r.tile_size, r.overlap)
        kern = (lambda t: brute.unsharp(brute.median3(t))) if r.use_mock else None
        want = brute.mosaic(a3, tiles, r.blending, kern)
        got, _, _ = png.decode(open(f"{store}/processed/{r.job_id}/result_enhanced.png", "rb").read())
        assert np.array_equal(got, want)
        names = os.listdir(f"{store}/processed/{r.job_id}/tiles")
        assert len(names) == 2 * r.tiles_count


def test_write_tiles_decode_to_tiles(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    files = {f["path"]: f for f in pq.read_table(f"{folder}/image_files.parquet").to_pylist()}
    paths = {j["job_id"]: j["path"] for j in pq.read_table(f"{folder}/jobs.parquet").to_pylist()}
    rows = uploads.write_tiles(spark, folder).collect()
    assert rows
    for r in rows:
        a, _, _ = png.decode(files[paths[r.job_id]]["content"])
        a3 = np.repeat(a[:, :, :1], 3, axis=2) if a.shape[2] in (1, 2) else a[:, :, :3]
        t, _, _ = png.decode(bytes(r.content))
        tile = a3[r.y:r.y + r.height, r.x:r.x + r.width]
        assert r.name == f"tile_{r.tile_index:03d}_{r.kind}.png"
        if r.kind == "original":
            assert np.array_equal(t, tile)


def _split_table(folder, name, parts, dest):
    """Copy one table into ``parts`` files, in stored order, to feed a stream."""
    t = pq.read_table(f"{folder}/{name}.parquet")
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(dest, exist_ok=True)
    for i in range(parts):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       f"{dest}/{name}-part{i:02d}.parquet")


def _other_tables(folder, dest, skip):
    for t in ("scene_blocks", "image_files", "jobs", "job_events", "product_manifests",
              "product_objects", "amplitudes", "aois", "io_log"):
        if t != skip:
            os.symlink(f"{folder}/{t}.parquet", f"{dest}/{t}.parquet")


STREAMS = {
    "job_status_stream": ("job_events", streams.job_status_stream),
    "enforce_time_limit": ("job_events", streams.enforce_time_limit),
    "io_log_stream": ("io_log", streams.io_log_stream),
    "scene_block_stream": ("scene_blocks", streams.scene_block_stream),
}


def test_stream_uploads_equals_batch(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    src = tempfile.mkdtemp(prefix="scenery-src-")
    _other_tables(folder, src, "image_files")
    _split_table(folder, "image_files", 3, src)
    out = tempfile.mkdtemp(prefix="scenery-uploads-")
    streams.stream_uploads(spark, src, out, max_files=1)
    # All files of the first part arrive once more.
    os.link(f"{src}/image_files-part00.parquet", f"{src}/image_files-part09.parquet")
    got = {r.job_id: tuple(r) for r in streams.stream_uploads(spark, src, out, max_files=1).collect()}
    log = spark.read.json(f"{out}/results/io_log")
    assert log.count() == log.select("path").distinct().count() > 0
    batch = {r.job_id: tuple(r) for r in uploads.process_jobs(spark, folder).collect()}
    files = {f["path"] for f in pq.read_table(f"{folder}/image_files.parquet").to_pylist()}
    arrived = {j["job_id"] for j in pq.read_table(f"{folder}/jobs.parquet").to_pylist()
               if j["path"] in files}
    assert set(got) == arrived
    for k, v in got.items():
        assert v == batch[k]


PARTED = {
    "catalog_stream": "product_manifests",
    "enforce_time_limit": "job_events",
    "io_log_stream": "io_log",
    "job_status_stream": "job_events",
    "scene_block_stream": "scene_blocks",
    "stream_uploads": "image_files",
}


@pytest.mark.parametrize("name", sorted(PARTED))
def test_stream_reads_a_table_stored_as_parts(spark, scratch, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table, fn = PARTED[name], getattr(streams, name)
    _other_tables(folder, scratch, table)
    t = pq.read_table(f"{folder}/{table}.parquet")
    os.makedirs(f"{scratch}/{table}.parquet")
    pq.write_table(t.slice(0, t.num_rows // 2), f"{scratch}/{table}.parquet/part-0.parquet")
    pq.write_table(t.slice(t.num_rows // 2), f"{scratch}/{table}.parquet/part-1.parquet")
    got, want = (sorted(map(repr, fn(spark, d).collect())) for d in (scratch, folder))
    assert got == want != []


def test_audit_log_appends_only_new_entries(spark, folder):
    from scenery.operators import iolog
    log_dir = tempfile.mkdtemp(prefix="scenery-audit-")
    io = spark.read.parquet(f"{folder}/io_log.parquet")
    half = io.limit(40)
    iolog.append_entries(half, log_dir)
    files_before = sorted(os.path.relpath(os.path.join(d, f), log_dir)
                          for d, _, fs in os.walk(log_dir) for f in fs if f.endswith(".json"))
    iolog.append_entries(io, log_dir)
    got = iolog.read_entries(spark, log_dir)
    assert got.count() == io.dropDuplicates().count()
    files_after = {os.path.relpath(os.path.join(d, f), log_dir)
                   for d, _, fs in os.walk(log_dir) for f in fs if f.endswith(".json")}
    # Earlier files are kept as they were.
    assert set(files_before) <= files_after


def test_no_parameter_text_stops_the_job(spark):
    # Made-up texts that name half a character, or a number of 5,000 digits.
    texts = ['{"blending": "\\ud800"}', '{"tile_size": ' + "9" * 5000 + "}", '{"tile_size": 1e400}', '{"tile_size": 64}']
    rows = spark.createDataFrame([(t,) for t in texts], "params string").select(resolve_column(F.col("params")).alias("p")).collect()
    assert [(r.p.tile_size, r.p.problem) for r in rows] == [(512, "blending"), (512, None), (512, None), (64, None)]


def test_overdue_jobs_fail_until_a_late_event_arrives(spark, scratch):
    at = lambda hour, minute=0: datetime(2024, 5, 1, hour, minute, tzinfo=timezone.utc)
    parts = [[("a", 0, at(1), "PENDING"), ("a", 1, at(6), "STARTED"), ("b", 0, at(7), "STARTED")],
             [("c", 0, at(8, 1), "SUCCESS"), ("a", 1, at(6), "STARTED")],
             [("a", 2, at(7, 59), "SUCCESS"), ("b", 1, at(9, 30), "RETRY"), ("b", 2, at(9, 31), "STARTED")]]
    seen = []
    os.makedirs(f"{scratch}/in")
    for i, rows in enumerate(parts):
        names = ["job_id", "seq", "ts", "state", "error"]
        types = pa.schema(zip(names, [pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.string(), pa.string()]))
        pq.write_table(pa.Table.from_pylist([dict(zip(names, (*r, None))) for r in rows], types), f"{scratch}/in/job_events{i}.parquet")
        runs = {(r.job_id, r.seq): r.outcome for r in streams.enforce_time_limit(spark, f"{scratch}/in", f"{scratch}/out").collect()}
        status = {r.job_id: (r.status, r.error) for r in streams.read_limited_status(spark, f"{scratch}/out").collect()}
        seen.append((runs, status["a"], {r.job_id for r in spark.read.parquet(f"{scratch}/out/overdue").collect()}))
    assert seen == [({("a", 1): "running", ("b", 0): "running"}, ("processing", None), set()),
                    ({("a", 1): "timed_out", ("b", 0): "running"}, ("failed", "time limit of 7200 s exceeded"), {"a"}),
                    ({("a", 1): "ended", ("b", 0): "timed_out", ("b", 2): "running"}, ("completed", None), set())]
