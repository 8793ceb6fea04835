"""Complaints that lie close to others: near repeats of an offense, and map cells with their surroundings.

Near repeats are found over squares and periods small enough that any two complaints in one of
them are near each other. Where such a cell holds two complaints, all of its complaints have a
neighbour and none is compared, so a crowded street corner costs no more than a count. Only a
complaint alone in its cell looks around. It is copied to the few larger blocks within its reach, where a
crowded one meets at most one lone complaint from each cell in and around its block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import blank
from blotter.operators.lookup import written

NEAR_DAYS = 14
NEAR_FEET = 660


def _reach(position: Column, reach: float, side: float) -> Column:
    """Numbers of the cells of length ``side`` that lie within ``reach`` of ``position``."""
    return F.explode(F.sequence(F.floor((position - reach) / side), F.floor((position + reach) / side)))


def _in_blocks(points: DataFrame, days: int, feet: float, within_reach: bool = False) -> DataFrame:
    """Points with the block that they lie in, or once for each block ``within_reach``.

    Blocks are twice as long as the reach to either side, so about eight are within it.
    """
    sides = {"east": ("x_coord", feet, 2 * feet), "north": ("y_coord", feet, 2 * feet), "period": ("day", days, 2 * (days + 1))}
    rows = points.select("offense_code", "cmplnt_num", "day", "x_coord", "y_coord")
    for name, (position, reach, side) in sides.items():
        rows = rows.withColumn(name, _reach(F.col(position), reach, side) if within_reach else F.floor(F.col(position) / side))
    return rows


def near_repeats(typed: DataFrame, days: int = NEAR_DAYS, feet: float = NEAR_FEET) -> DataFrame:
    """``offense_code, cmplnt_num`` of every complaint with another of its offense within ``days`` and ``feet``.

    A complaint is one non-blank key; its rows may lie apart, and each of them counts.
    """
    # A little less than feet / sqrt(2), so that even opposite corners of a square are near.
    side, period = feet / 1.4143, days + 1
    cell = ["offense_code", "east", "north", "period"]
    day = F.unix_date("report_date")
    points = written(
        typed.where(~blank(F.col("cmplnt_num")))
        .select("offense_code", "cmplnt_num", day.alias("day"), "x_coord", "y_coord").distinct()
        .withColumn("east", F.floor(F.col("x_coord") / side)).withColumn("north", F.floor(F.col("y_coord") / side))
        .withColumn("period", F.floor(F.col("day") / period)))
    cells = written(points.groupBy(*cell).agg(F.min("cmplnt_num").alias("first"), F.max("cmplnt_num").alias("last"))
                    .select(*cell, (F.col("first") != F.col("last")).alias("crowded")))
    crowded = points.join(cells.where("crowded"), cell, "left_semi").select("offense_code", "cmplnt_num")

    alone = points.join(cells.where("not crowded"), cell, "left_semi")
    one, other = _in_blocks(alone, days, feet, within_reach=True).alias("one"), _in_blocks(points, days, feet).alias("other")
    same_block = [F.col(f"one.{c}") == F.col(f"other.{c}") for c in cell]
    apart = sum((F.pow(F.col(f"one.{c}") - F.col(f"other.{c}"), 2) for c in ("x_coord", "y_coord")), F.lit(0.0))
    found = one.join(other, [*same_block, F.col("one.cmplnt_num") != F.col("other.cmplnt_num"),
                             F.abs(F.col("one.day") - F.col("other.day")) <= days, apart <= feet * feet], "left_semi")
    return crowded.unionByName(found.select("offense_code", "cmplnt_num")).distinct()


def near_repeat_rate(typed: DataFrame, days: int = NEAR_DAYS, feet: float = NEAR_FEET) -> DataFrame:
    """Per offense, its complaints, those that are near repeats and their share."""
    every = typed.where(~blank(F.col("cmplnt_num"))).select("offense_code", "cmplnt_num").distinct()
    counted = (every.withColumn("near", F.lit(0)).unionByName(near_repeats(typed, days, feet).withColumn("near", F.lit(1)))
               .groupBy("offense_code").agg(F.count_if(F.col("near") == 0).alias("n"), F.sum("near").alias("near_repeats")))
    return counted.withColumn("share", F.col("near_repeats") / F.col("n"))


def significant_cells(grid: DataFrame) -> DataFrame:
    """How far each map cell and the cells around it stand out, per offense.

    ``grid`` has ``offense_code, lat_cell, lon_cell, n``; the area is all cells in it. ``z`` compares the
    offense's complaints in a cell's neighbourhood with what its mean over the area would give, in
    standard deviations; null where nothing varies. A map has few cells, however many complaints.
    """
    place = ["lat_cell", "lon_cell"]

    def around(cells: DataFrame) -> DataFrame:
        """Each cell's row once for every cell that it touches, itself included."""
        steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
        return (cells.withColumn("step", F.explode(steps))
                .withColumns({"lat_cell": F.col("lat_cell") + F.col("step.a"), "lon_cell": F.col("lon_cell") + F.col("step.b")})
                .drop("step"))

    grid = written(grid)
    area = grid.select(*place).distinct()
    cells = F.lit(area.count())
    neighbours = area.join(around(area).groupBy(*place).agg(F.count("*").alias("k")), place)
    spread = grid.groupBy("offense_code").agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    near = (around(grid).groupBy("offense_code", *place).agg(F.sum("n").alias("neighbourhood_n"))
            .join(neighbours, place).join(grid, ["offense_code", *place], "left")
            .join(spread, "offense_code").withColumn("cells", cells))
    mean = F.col("total") / F.col("cells")
    deviation = F.sqrt(F.col("squares") / F.col("cells") - mean * mean)
    expected = F.sqrt(F.try_divide(F.col("cells") * F.col("k") - F.col("k") * F.col("k"), F.col("cells") - 1))
    # An offense with equal counts everywhere varies by nothing, whatever rounding leaves.
    varies = F.col("squares") * F.col("cells") != F.col("total") * F.col("total")
    z = F.when(varies, F.round(F.try_divide(F.col("neighbourhood_n") - F.col("k") * mean, deviation * expected), 6))
    return near.select("offense_code", *place, F.coalesce("n", F.lit(0)).alias("n"), "neighbourhood_n", z.alias("z"))
