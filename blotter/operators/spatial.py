"""Hotspots on the complaint map: dense grid cells grouped into connected areas, and k-means
centroids of the points per borough.

Connected groups need iteration, which one declarative query cannot express, so each borough's
dense cells are grouped in one pandas call. That group is small by construction: a dense cell
holds at least 0.5% of its borough's points, so a borough has at most 200 dense cells.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import profile as P
from blotter.operators.lookup import stored

# Python workers receive this module's functions by value, so they run whether or not the
# package is installed where the workers start.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell is dense when n * DENSE_FACTOR >= its borough's total (n at least 0.5% of it).
DENSE_FACTOR = 200

HOTSPOT_SCHEMA = ("borough string, lat_cell bigint, lon_cell bigint, n bigint, "
                  "hotspot_lat_cell bigint, hotspot_lon_cell bigint, hotspot_n bigint")


def dense_cells(grid: DataFrame, factor: int = DENSE_FACTOR) -> DataFrame:
    """Grid cells holding at least 1/factor of their borough's points in the grid."""
    totals = grid.groupBy("borough").agg(F.sum("n").alias("_total"))
    # One row per borough present: a bounded broadcast (boroughs are a short list).
    return (grid.join(F.broadcast(totals), "borough")
            .where(F.col("n") * factor >= F.col("_total")).drop("_total"))


def _group_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Union-find over one borough's dense cells; cells touch when both offsets are at most 1."""
    keys = list(zip(cells["lat_cell"].tolist(), cells["lon_cell"].tolist()))
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for a, b in keys:
        for da in (-1, 0, 1):
            for db in (-1, 0, 1):
                other = (a + da, b + db)
                if other in parent:
                    ra, rb = find((a, b)), find(other)
                    if ra != rb:
                        lo, hi = (ra, rb) if ra < rb else (rb, ra)
                        parent[hi] = lo
    roots = [find(k) for k in keys]
    out = cells.copy()
    out["hotspot_lat_cell"] = [r[0] for r in roots]
    out["hotspot_lon_cell"] = [r[1] for r in roots]
    out["hotspot_n"] = out.groupby(["hotspot_lat_cell", "hotspot_lon_cell"])["n"].transform("sum")
    return out[["borough", "lat_cell", "lon_cell", "n", "hotspot_lat_cell", "hotspot_lon_cell",
                "hotspot_n"]]


def hotspot_cells(grid: DataFrame, factor: int = DENSE_FACTOR) -> DataFrame:
    """Each dense cell with its hotspot: the smallest (lat_cell, lon_cell) of its connected group
    and the group's total count."""
    return (dense_cells(grid, factor).groupBy("borough")
            .applyInPandas(_group_cells, HOTSPOT_SCHEMA))


def hotspot_clusters(typed: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """k-means centroids of cleaned complaint points per borough, with the points each holds.

    One distributed k-means fit per borough (the boroughs are the five fixed names), on the
    latitude and longitude of every cleaned point.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = typed.select("borough", "latitude", "longitude")
    # k-means passes over its input many times: store the points once so the passes read them
    # back instead of recomputing the cleaning plan.
    points = stored(points)
    assembler = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features")
    parts = []
    for borough in P.BOROUGH_VALUES:
        subset = assembler.transform(points.where(F.col("borough") == borough))
        if subset.isEmpty():
            continue
        model = KMeans(k=k, seed=seed, maxIter=max_iter).fit(subset)
        sizes = model.transform(subset).groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
        centers = model.clusterCenters()
        spark = typed.sparkSession
        centre_rows = spark.createDataFrame(
            [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)],
            "prediction int, center_latitude double, center_longitude double")
        parts.append(centre_rows.join(sizes, "prediction", "left").select(
            F.lit(borough).alias("borough"), F.col("prediction").alias("cluster"),
            "center_latitude", "center_longitude", F.coalesce(F.col("n"), F.lit(0)).alias("n")))
    if not parts:
        return typed.sparkSession.createDataFrame(
            [], "borough string, cluster int, center_latitude double, center_longitude double, n bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
