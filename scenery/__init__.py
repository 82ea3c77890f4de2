"""scenery: tiled satellite-imagery processing as Spark DataFrame jobs.

Scenes are stored as packed pixel blocks; every step (validation, tiling,
enhancement, blending, scoring, catalog search and job bookkeeping) is a
DataFrame operator, so many scenes are processed at once across a cluster.
"""

__all__ = ["session"]
