"""Resolution of upload-job parameters from free-form JSON text."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Built-in defaults of an upload job.
DEFAULTS = {"tile_size": 512, "overlap": 32, "blending": "gaussian", "use_mock": False}
BLENDINGS = ("gaussian", "average")

PARAMS_TYPE = T.StructType([
    T.StructField("tile_size", T.IntegerType()),
    T.StructField("overlap", T.IntegerType()),
    T.StructField("blending", T.StringType()),
    T.StructField("use_mock", T.BooleanType()),
    T.StructField("problem", T.StringType()),
])


def _int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def _number(digits: str):
    """A whole number; one too long for any setting counts as absent."""
    return int(digits) if len(digits) < 20 else None


def _reject(name: str):
    """``NaN`` and ``Infinity`` are not JSON."""
    raise ValueError(name)


def resolve(text, config=None) -> dict:
    """Resolve one job's parameters.

    Null, empty or blank text means ``{}``; text that is not one JSON object
    gives problem ``unparseable`` and no parameters. A repeated key's last
    occurrence wins; a value of the wrong JSON type, or null, counts as absent
    and falls back to ``config`` then the built-in default. ``blending`` is
    lower-cased and ``none`` means ``average``. ``use_mock`` comes from the
    job only.
    """
    base = dict(DEFAULTS)
    for k in ("tile_size", "overlap", "blending"):
        if config and config.get(k) is not None:
            base[k] = config[k]
    t = (text or "").strip()
    if t:
        try:
            obj = json.loads(t, object_pairs_hook=dict, parse_int=_number, parse_constant=_reject)
        except (ValueError, RecursionError):
            obj = None
        if not isinstance(obj, dict):
            return {"tile_size": None, "overlap": None, "blending": None, "use_mock": None,
                    "problem": "unparseable"}
    else:
        obj = {}
    tile = _int(obj.get("tile_size"))
    overlap = _int(obj.get("overlap"))
    blending = obj.get("blending")
    use_mock = obj.get("use_mock")
    tile = base["tile_size"] if tile is None else tile
    overlap = base["overlap"] if overlap is None else overlap
    blending = (blending if isinstance(blending, str) else base["blending"]).lower()
    # JSON can name half a character, which no text column can hold.
    blending = blending.encode("utf-8", "replace").decode()
    if blending == "none":
        blending = "average"
    use_mock = use_mock if isinstance(use_mock, bool) else False
    if blending not in BLENDINGS:
        problem = "blending"
    elif not (tile > 0 and 0 <= overlap < tile):
        problem = "overlap"
    else:
        problem = None
    return {"tile_size": tile, "overlap": overlap, "blending": blending, "use_mock": use_mock,
            "problem": problem}


def resolve_column(params: Column, config=None) -> Column:
    """Arrow-batched resolution of a column of JSON texts to a struct."""
    @F.pandas_udf(PARAMS_TYPE)
    def _resolve(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([resolve(t, config) for t in texts],
                            columns=[f.name for f in PARAMS_TYPE.fields])

    return _resolve(params)
