"""Plan shapes: SQL-expressible jobs stay in the JVM, the area search
broadcasts its small side, filters reach the scan."""

import contextlib
import io

import pytest

from scenery.operators import rasters as R
from scenery.plans import jobs, rasters

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [jobs.job_status, jobs.job_report, jobs.tile_counts,
                                 jobs.io_daily_summary,
                                 rasters.tile_grid_clamped,
                                 rasters.tile_grid_ragged, rasters.blend_weights,
                                 rasters.check_tiles, rasters.scene_inventory])
def test_sql_jobs_have_no_python_stage(spark, folder, job):
    p = plan(job(spark, folder))
    assert not any(n in p for n in PYTHON_NODES), p


def test_crop_window_reaches_the_scan(spark, folder):
    text = plan(rasters.crop(spark, folder, x0=64, y0=0, w=64, h=64))
    assert "LessThan(x,128)" in text and "LessThan(y,64)" in text


def test_side_by_side(spark):
    # Made-up rasters: two 2x1 single-band scenes.
    left = spark.createDataFrame([("s", 0, 0, 0, 1), ("s", 0, 0, 1, 2)], R.SAMPLE_SCHEMA)
    right = spark.createDataFrame([("s", 0, 0, 0, 7), ("s", 0, 0, 1, 8)], R.SAMPLE_SCHEMA)
    got = sorted((r.x, r.v) for r in R.side_by_side(left, right).collect())
    assert got == [(0, 1), (1, 2), (2, 7), (3, 8)]
