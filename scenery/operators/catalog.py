"""Radar product catalog: listing, footprints, area-of-interest search,
sampling, staging and band rendering."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenery.functions import geometry as Geo
from scenery.functions import manifest as M
from scenery.functions import png

# Areas and footprints meet through an equi-join on coarse grid cells. What lies
# beyond the limit counts to the outermost cells.
GRID_CELL_DEG = 5.0
GRID_LIMIT = 360.0


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def check_range(start, end):
    s, e = _date(start), _date(end)
    if s > e:
        raise ValueError(f"reversed date range: {s} > {e}")
    return s, e


def parsed_keys(manifests: DataFrame) -> DataFrame:
    """Manifest rows with the fields of their key (null where it has no valid layout)."""
    p = M.key_parts(F.col("key"))
    return manifests.select(
        "*", p["ok"].alias("key_ok"), p["product"].alias("product"),
        p["acq_date"].alias("acq_date"), p["mode"].alias("mode"), p["pol"].alias("pol"),
        p["product_name"].alias("product_name"), p["prefix"].alias("prefix"),
        p["unpadded"].alias("unpadded"))


def scan_catalog(manifests: DataFrame, start, end, product="GRD", mode="EW", pol="DH") -> DataFrame:
    """Products whose key is exactly ``PRODUCT/YYYY/M/D/MODE/POL/NAME/manifest.safe``
    for the given values, unpadded, with the date in range."""
    s, e = check_range(start, end)
    k = parsed_keys(manifests.where(F.col("key").startswith(f"{product}/")))
    k = k.where(F.col("key_ok") & F.col("unpadded") & (F.col("product") == product)
                & (F.col("mode") == mode) & (F.col("pol") == pol)
                & F.col("acq_date").between(F.lit(s), F.lit(e)))
    return k.select("product_name", "prefix", "product", "acq_date", "mode", "pol",
                    F.col("content").alias("manifest"))


def day_prefixes(spark, start, end, product="GRD", mode="EW", pol="DH") -> DataFrame:
    """One listing prefix per calendar day of an inclusive range."""
    s, e = check_range(start, end)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("interval 1 day")))
                                 .alias("day"))
    prefix = F.format_string(f"{product}/%d/%d/%d/{mode}/{pol}/", F.year("day"), F.month("day"),
                             F.dayofmonth("day"))
    return days.select("day", prefix.alias("prefix"))


def catalog_prefixes(manifests: DataFrame, start, end, product="GRD", mode="EW", pol="DH") -> DataFrame:
    spark = manifests.sparkSession
    days = day_prefixes(spark, start, end, product, mode, pol)
    found = (manifests.select(F.regexp_extract("key", r"^(.*/)[^/]+/manifest\.safe$", 1).alias("prefix"))
             .where(F.col("prefix") != "").groupBy("prefix").agg(F.count(F.lit(1)).alias("n")))
    return days.join(found, "prefix", "left").select(
        "day", "prefix", F.coalesce("n", F.lit(0)).cast("long").alias("n_products"))


def footprints(manifests: DataFrame) -> DataFrame:
    """Footprint of every manifest: status, ring and bounds."""
    fp = manifests.select("key", M.product_name_of(F.col("key")).alias("product_name"),
                          M.footprint_column(F.col("content")).alias("fp"))
    ring = F.col("fp.ring")
    return fp.select(
        "key", "product_name", F.col("fp.status").alias("status"), ring.alias("ring"),
        Geo.bounds(ring, 0, "min").alias("min_a"), Geo.bounds(ring, 0, "max").alias("max_a"),
        Geo.bounds(ring, 1, "min").alias("min_b"), Geo.bounds(ring, 1, "max").alias("max_b"))


def usable_aois(aois: DataFrame) -> DataFrame:
    """AOIs with a ring of at least three distinct points, closed rings opened."""
    a = aois.where(Geo.usable_ring(F.col("ring")))
    ring = Geo.open_ring(F.col("ring"))
    return a.select("name", ring.alias("aoi_ring"),
                    Geo.bounds(ring, 0, "min").alias("a_min_a"), Geo.bounds(ring, 0, "max").alias("a_max_a"),
                    Geo.bounds(ring, 1, "min").alias("a_min_b"), Geo.bounds(ring, 1, "max").alias("a_max_b"))


def _box_overlap():
    return ((F.col("min_a") <= F.col("a_max_a")) & (F.col("a_min_a") <= F.col("max_a"))
            & (F.col("min_b") <= F.col("a_max_b")) & (F.col("a_min_b") <= F.col("max_b")))


def _cells(lo_a, hi_a, lo_b, hi_b, cell):
    at = lambda c: F.floor(F.greatest(F.lit(-GRID_LIMIT), F.least(F.lit(GRID_LIMIT), F.col(c))) / cell).cast("long")
    return F.explode(F.sequence(at(lo_a), at(hi_a))), F.explode(F.sequence(at(lo_b), at(hi_b)))


def aoi_pairs(fps: DataFrame, aois: DataFrame, semi: bool = False) -> DataFrame:
    """Pairs of (footprint, AOI) that meet; with ``semi`` only the footprints
    that meet at least one AOI.

    Both sides are spread over coarse grid cells and joined on the cell; a
    bounding-box test runs before the exact ring test.
    """
    ok = fps.where(F.col("status") == "ok")
    a = usable_aois(aois)
    exact = Geo.rings_meet("ring", "aoi_ring")
    ca, cb = _cells("min_a", "max_a", "min_b", "max_b", GRID_CELL_DEG)
    fc = ok.withColumn("ca", ca).withColumn("cb", cb)
    aa, ab = _cells("a_min_a", "a_max_a", "a_min_b", "a_max_b", GRID_CELL_DEG)
    ac = a.withColumn("ca", aa).withColumn("cb", ab)
    pairs = fc.join(ac, ["ca", "cb"]).where(_box_overlap() & exact).drop("ca", "cb")
    pairs = pairs.dropDuplicates(["key", "name"])
    if semi:
        return pairs.select(*ok.columns).dropDuplicates(["key"])
    return pairs


def filter_by_aoi(manifests: DataFrame, aois: DataFrame) -> DataFrame:
    return aoi_pairs(footprints(manifests), aois, semi=True).select("key", "product_name")


def aoi_coverage(manifests: DataFrame, aois: DataFrame) -> DataFrame:
    pairs = aoi_pairs(footprints(manifests), aois)
    p = M.key_parts(F.col("key"))
    return pairs.select("name", "key", "product_name",
                        F.when(p["ok"], p["acq_date"]).alias("acq_date"))


def daily_counts(manifests: DataFrame) -> DataFrame:
    k = parsed_keys(manifests.select("key")).where("key_ok")
    return k.groupBy("acq_date", "product", "mode", "pol").agg(
        F.count(F.lit(1)).alias("n_products"))


def candidates(manifests: DataFrame, start, end, product="GRD", mode="EW", pol="DH") -> DataFrame:
    """Products of the range for one product, mode and polarisation, each with
    ``n_day``, the number of such products on its day."""
    c = scan_catalog(manifests, start, end, product, mode, pol).drop("manifest")
    per_day = c.groupBy("acq_date").agg(F.count(F.lit(1)).alias("n_day"))
    return c.join(per_day, "acq_date")


def uniform(seed, name: str):
    """A uniform number in (0, 1) from ``md5(seed:name)`` (repeatable anywhere).

    ``seed`` is a value or a column."""
    s = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    h = F.conv(F.substring(F.md5(F.concat(s, F.lit(":"), F.col(name))), 1, 13), 16, 10)
    return (h.cast("double") + 0.5) / float(1 << 52)


def sample_key(seed, name="product_name", weight_inv="n_day"):
    """Efraimidis-Spirakis key for weight ``1 / n_day``: the smallest keys form a
    weighted sample without replacement."""
    return -F.log(uniform(seed, name)) * F.col(weight_inv)


def sample_scenes(manifests: DataFrame, start, end, product="GRD", mode="EW", pol="DH",
                  max_scenes: int = 1000, seed: int = 0) -> DataFrame:
    """Up to ``max_scenes`` products, each day equally likely, then a product
    within the day. A top-k over the sampling key: only ``max_scenes`` rows
    per partition reach the final merge."""
    c = candidates(manifests, start, end, product, mode, pol)
    return (c.withColumn("k", sample_key(seed)).orderBy("k", "product_name").limit(max_scenes)
            .select("product_name", "acq_date", F.col("n_day").cast("long")))


def object_products(objects: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Objects joined to the product prefixes their keys start with.

    Every object contributes each of its folder prefixes, so "starts with"
    becomes an equi-join and no prefix list is broadcast.
    """
    parts = F.split(F.col("key"), "/")
    pre = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                      lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    o = objects.select("key", "size", "last_modified", F.explode(pre).alias("prefix"))
    return o.join(prefixes, "prefix")


def manifest_prefixes(manifests: DataFrame) -> DataFrame:
    """Product prefixes: manifest keys without ``manifest.safe``."""
    return manifests.where(F.col("key").endswith("manifest.safe")).select(
        F.regexp_replace("key", r"manifest\.safe$", "").alias("prefix")).distinct()


def staging_volume(manifests: DataFrame, objects: DataFrame) -> DataFrame:
    pre = manifest_prefixes(manifests)
    o = object_products(objects, pre)
    rel = F.expr("substring(key, length(prefix) + 1)")
    per = o.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("size").alias("total_bytes"),
        F.max(rel.startswith("measurement/") & F.col("key").endswith(".tiff")
              & (F.col("size") > 0)).alias("has_measurement"))
    return pre.join(per, "prefix", "left").select(
        "prefix", F.coalesce("n_objects", F.lit(0)).cast("long").alias("n_objects"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce("has_measurement", F.lit(False)).alias("has_measurement"))


def stretch(a):
    """Amplitude to 8-bit grey: 0 is black, 1000 white, null 0."""
    return F.when(a.isNull(), 0).otherwise(
        F.floor(255 * F.least(F.greatest(a / 1000.0, F.lit(0.0)), F.lit(1.0)) + 0.5)).cast("int")


def band_grids(amplitudes: DataFrame, band: str = "Amplitude_HH") -> DataFrame:
    """One row per product holding exactly one well-formed grid of ``band``."""
    rows = amplitudes.where((F.col("band_name") == band)
                            & (F.size("samples") == F.col("height") * F.col("width")))
    once = rows.groupBy("product_name").agg(F.count(F.lit(1)).alias("n")).where("n = 1")
    return rows.join(once.select("product_name"), "product_name", "left_semi")


def stretch_amplitude(amplitudes: DataFrame, band: str = "Amplitude_HH") -> DataFrame:
    g = band_grids(amplitudes, band)
    s = g.select("product_name", "width", F.posexplode("samples").alias("i", "a"))
    return s.select("product_name", (F.col("i") / F.col("width")).cast("int").alias("y"),
                    (F.col("i") % F.col("width")).cast("int").alias("x"),
                    stretch(F.col("a")).alias("v"))


RENDER_SCHEMA = "product_name string, name string, width int, height int, content binary"


def render_png(grids: DataFrame, band: str) -> DataFrame:
    """Encode each band grid as an 8-bit grey PNG named ``<product>_<band>.png``.

    The stretch runs as a column expression; only the encoding is Python,
    one grid per row, inside ``mapInPandas``.
    """
    pix = grids.select("product_name", "width", "height",
                       F.transform("samples", lambda a: stretch(a)).alias("pixels"))

    def run(it):
        for pdf in it:
            rows = []
            for r in pdf.itertuples(index=False):
                a = np.asarray(r.pixels, dtype=np.uint8).reshape(int(r.height), int(r.width), 1)
                rows.append({"product_name": r.product_name,
                             "name": f"{r.product_name}_{band}.png", "width": int(r.width),
                             "height": int(r.height), "content": png.encode(a)})
            yield pd.DataFrame(rows, columns=["product_name", "name", "width", "height", "content"])

    return pix.mapInPandas(run, RENDER_SCHEMA)


def skip_processed(candidates: DataFrame, rendered: DataFrame, staged: DataFrame,
                   band: str = "Amplitude_HH") -> DataFrame:
    """Drop candidates already rendered for ``band``; flag the staged ones.

    ``candidates``: ``product_name, key``; ``rendered``: ``product_name,
    band_name``; ``staged``: ``product_name``. Anti and semi joins on the
    product name, so the history tables are never collected.
    """
    done = rendered.where(F.col("band_name") == band).select("product_name").distinct()
    have = staged.select("product_name").distinct().withColumn("_staged", F.lit(True))
    left = candidates.join(done, "product_name", "left_anti")
    return left.join(have, "product_name", "left").select(
        "product_name", "key", F.col("_staged").isNull().alias("needs_fetch"))
