"""Writing and copying individual files from inside Spark tasks.

Files go through ``pyarrow.fs``, which reaches local disks, HDFS and object
stores by URI. Every write reports one status row (path, size, duration,
success, error) so the storage access log can be appended from the same job.
Writes are keyed by path and deterministic, so a retried task rewrites the
same bytes.
"""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("user", T.StringType()),
])


def _fs(uri: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri)


def put_bytes(uri: str, content: bytes) -> None:
    """Write ``content`` to ``uri``, creating parent folders."""
    f, path = _fs(uri)
    parent = path.rsplit("/", 1)[0]
    if parent:
        f.create_dir(parent, recursive=True)
    with f.open_output_stream(path) as out:
        out.write(content)


def file_size(uri: str) -> int | None:
    """Length of a stored file; None if there is none."""
    f, path = _fs(uri)
    return f.get_file_info(path).size


def copy_file(source: str, target: str, chunk: int = 8 << 20) -> None:
    """Copy a file of any size in pieces, creating parent folders."""
    f, path = _fs(source)
    g, to = _fs(target)
    g.create_dir(to.rsplit("/", 1)[0], recursive=True)
    with f.open_input_stream(path) as src, g.open_output_stream(to) as out:
        while piece := src.read(chunk):
            out.write(piece)


def write_files(df: DataFrame, path_col: str = "path", content_col: str = "content",
                user: str = "spark", confirm: bool = False) -> DataFrame:
    """Write one file per row; returns one access-log entry per file. With ``confirm``,
    a write counts as done only if the file then has its full length.

    Lazy like any DataFrame: the files are written when the result is
    computed (for example when it is appended to the access log).
    """
    src = df.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"))

    def run(it):
        for pdf in it:
            rows = []
            for p, c in zip(pdf["path"], pdf["content"]):
                t0 = time.time()
                err = None
                try:
                    put_bytes(p, bytes(c))
                    if confirm and (length := file_size(p)) != len(c):
                        raise OSError(f"{length} of {len(c)} bytes written")
                except Exception as e:  # a failed write becomes a status row
                    err = f"{type(e).__name__}: {e}"
                rows.append({"timestamp": pd.Timestamp.now(tz="UTC"), "operation": "write",
                             "path": p, "size_bytes": None if c is None else len(c),
                             "duration_ms": (time.time() - t0) * 1000.0,
                             "success": err is None, "error": err, "user": user})
            yield pd.DataFrame(rows, columns=[f.name for f in STATUS_SCHEMA.fields])

    return src.mapInPandas(run, STATUS_SCHEMA)
