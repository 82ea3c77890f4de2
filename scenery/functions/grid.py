"""Tile grids as column expressions.

Two grids cover a scene of ``W x H`` pixels:

* **clamped**: square tiles of side ``t = min(tile_size, W, H)``. On an axis of
  length ``L`` the starts are ``0, step, 2*step, ...`` up to ``L - t`` plus
  ``L - t`` itself (the last tile is pulled back to end at the edge), with
  ``step = t - overlap``. If ``t >= L`` the only start is 0. A scene whose
  tile would not exceed the overlap on an axis that needs stepping has no
  valid grid.
* **ragged**: starts are the multiples of ``step = tile_size - overlap`` below
  ``L``; a tile's side is ``min(tile_size, L - start)``.

Tiles are numbered row-major: ``tile_index = row * columns + column``.
Tile size and overlap may be numbers or column names (per-job parameters).
Everything here is arithmetic on integer columns, so grids are computed
inside whole-stage code generation and never materialised per scene.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _e(s: str) -> Column:
    return F.expr(s)


def clamped_side(W: str, H: str, tile) -> Column:
    """``t = min(tile_size, W, H)``; ``tile`` is a number or a column name."""
    return F.expr(f"least({tile}, {W}, {H})")


def clamped_valid(L: str, t: str, overlap: int) -> str:
    return f"({t} >= {L} OR {t} - {overlap} > 0)"


def clamped_count(L: str, t: str, overlap: int) -> Column:
    step = f"({t} - {overlap})"
    return _e(
        f"CASE WHEN {t} >= {L} THEN 1 ELSE ({L} - {t}) div {step} + 1 + "
        f"CASE WHEN ({L} - {t}) % {step} <> 0 THEN 1 ELSE 0 END END")


def clamped_start(i: str, L: str, t: str, overlap: int) -> Column:
    step = f"({t} - {overlap})"
    return _e(
        f"CASE WHEN {t} >= {L} THEN 0 WHEN {i} <= ({L} - {t}) div {step} "
        f"THEN {i} * {step} ELSE {L} - {t} END")


def clamped_covering(a: str, b: str, L: str, t: str, overlap: int) -> Column:
    """Indices of clamped tiles on one axis that meet pixels ``a..b``."""
    a, b = f"({a})", f"({b})"
    step = f"({t} - {overlap})"
    k = f"(({L} - {t}) div {step})"
    lo = f"greatest(0, cast(ceil(({a} - {t} + 1) / {step}) as int))"
    hi = f"least({k}, {b} div {step})"
    regular = f"filter(sequence({lo}, greatest({lo}, {hi})), i -> i <= {hi})"
    extra = (f"CASE WHEN ({L} - {t}) % {step} <> 0 AND {L} - {t} <= {b} "
             f"THEN array({k} + 1) ELSE array() END")
    return _e(f"CASE WHEN {t} >= {L} THEN array(0) ELSE concat({regular}, {extra}) END")


def ragged_count(L: str, tile, overlap) -> Column:
    step = f"({tile} - {overlap})"
    return _e(f"(cast({L} as bigint) + {step} - 1) div {step}")


def ragged_start(i: str, tile, overlap) -> Column:
    return _e(f"{i} * ({tile} - {overlap})")


def ragged_side(i: str, L: str, tile, overlap) -> Column:
    return _e(f"least({tile}, {L} - {i} * ({tile} - {overlap}))")


def ragged_covering(a: str, b: str, L: str, tile, overlap) -> Column:
    """Indices of ragged tiles on one axis that meet pixels ``a..b``."""
    a, b = f"({a})", f"({b})"
    step = f"({tile} - {overlap})"
    n = f"cast((cast({L} as bigint) + {step} - 1) div {step} as int)"
    lo = f"greatest(0, cast(ceil(({a} - {tile} + 1) / {step}) as int))"
    hi = f"least({n} - 1, cast({b} div {step} as int))"
    return _e(f"filter(sequence({lo}, greatest({lo}, {hi})), i -> i <= {hi})")


def check_grid(grid: str, tile_size, overlap) -> None:
    """Validate literal grid parameters (column-valued ones are checked per row)."""
    if grid not in ("clamped", "ragged"):
        raise ValueError(f"unknown grid {grid!r}; use 'clamped' or 'ragged'")
    if not isinstance(tile_size, int) or not isinstance(overlap, int):
        return
    if tile_size <= 0 or overlap < 0 or (grid == "ragged" and overlap >= tile_size):
        raise ValueError("overlap must satisfy 0 <= overlap < tile_size")
