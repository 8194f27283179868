"""Exact nearest-neighbour search over payments.

Each payment is a point ``[amount, payment code, location code]``, scaled to
zero mean and unit population deviation per feature.  For every row the job
finds its k nearest rows by Euclidean distance: the row itself first, then by
distance rounded to 9 places, then by smaller ``line_no``.

No pair of the full input is ever formed.  Rows are first collapsed to
distinct points (a code cell and an amount), each keeping only its k
smallest line numbers: no row beyond them can be among anyone's k nearest.
The rest is ranked by cell and amount.  Within one cell a point's nearest
rows stand next to it, so 2k ranks on either side hold the k best, however
dense the amounts are.  Where the k-th of them is nearer than the next
cell, the answer is final.  Only points with few rows around them look into
other cells, again at 2k ranks on either side of their amount.

Ties are by distance rounded to 9 places.  If the last rank looked at still
ties with the k-th row, the point looks eight times as far, so the work grows
only where more than k different amounts lie at the same rounded distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.functions.codes import LOCATIONS, PAYMENT_METHODS, code_of
from shopflow.operators.components import connected_components
from shopflow.storage import stored

N_NEIGHBORS = 5
RADIUS = 1.0
ROUND_DIGITS = 9
# Gaps between cells within this margin of a distance may tie with it after rounding.
_MARGIN = 2e-9
# Ranks in one sorted block of a cell.
BLOCK_ROWS = 100_000


def feature_vector(payments: DataFrame) -> DataFrame:
    """``line_no, transaction_id, features``: amount, payment code and location code (-1 if unknown).

    Rows without a usable amount (null or NaN) are left out.
    """
    amount = F.col("amount")
    usable = amount.isNotNull() & ~F.isnan(amount)
    return payments.where(usable).select(
        "line_no",
        "transaction_id",
        F.array(
            amount.cast("double"),
            code_of(PAYMENT_METHODS, F.col("payment_method")),
            code_of(LOCATIONS, F.col("location")),
        ).alias("features"),
    )


@dataclass(frozen=True)
class Moments:
    """Per-feature mean and population deviation (a zero deviation read as 1)."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]


def moments(features: DataFrame, width: int = 3) -> Moments:
    """The mean and population deviation of each feature position over all rows, in one aggregate."""
    x = [F.col("features")[j] for j in range(width)]
    row = features.agg(*[F.avg(c) for c in x], *[F.stddev_pop(c) for c in x]).first()
    return Moments(tuple(m or 0.0 for m in row[:width]), tuple(d or 1.0 for d in row[width:]))


def _scaled(stats: Moments) -> list[Column]:
    return [(F.col("features")[j] - F.lit(m)) / F.lit(s) for j, (m, s) in enumerate(zip(stats.means, stats.deviations))]


def standard_scale(features: DataFrame) -> DataFrame:
    """``line_no, scaled``: each feature as ``(x - mean) / population deviation`` over all rows."""
    return features.select("line_no", F.array(*_scaled(moments(features))).alias("scaled"))


def _cell_pairs(spark: SparkSession, stats: Moments) -> DataFrame:
    """Every pair of code cells with their distance ``gap`` in scaled code space.

    Cells come from the fixed code dictionaries (-1 and 3 payment codes, -1
    and 9 location codes), so the table has 1,600 rows whatever the input.
    """
    sd_p, sd_l = stats.deviations[1], stats.deviations[2]
    cells = [(float(p), float(c)) for p in range(-1, len(PAYMENT_METHODS)) for c in range(-1, len(LOCATIONS))]
    rows = [(*x, *y, math.hypot((x[0] - y[0]) / sd_p, (x[1] - y[1]) / sd_l)) for x in cells for y in cells]
    return spark.createDataFrame(rows, "pk double, lk double, tpk double, tlk double, gap double")


def first_members(rows: DataFrame, k: int) -> DataFrame:
    """Of each distinct point ``(pk, lk, a)`` the k rows with the smallest line_no; the first one ``leads``.

    Spark applies the limit on the row number before the shuffle too, so a
    point shared by a third of all rows ships only k rows per task.
    """
    w = Window.partitionBy("pk", "lk", "a").orderBy("line_no")
    top = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return top.select("pk", "lk", "a", "line_no", "transaction_id", (F.col("_rn") == 1).alias("leads"))


def _ranked(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``members`` with their rank ``pos`` by cell, amount and line_no, and the low end and first rank of each sorted part.

    Every part is sorted by itself; one row per part then passes the counts
    on, so no task holds more than its own part.
    """
    key = ["pk", "lk", "a", "line_no"]
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    in_order = members.repartitionByRange(*key).sortWithinPartitions(*key)
    rows = stored(in_order.select("*", F.spark_partition_id().alias("part"), in_part.alias("at")), "ranked-payments")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.min(F.struct("pk", "lk", "a")).alias("low"), F.count(F.lit(1)).alias("n"))
    parts = parts.select("low", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).checkpoint()
    ranked = rows.join(parts.select("part", "start"), "part").withColumn("pos", F.col("start") + F.col("at"))
    return ranked.drop("start", "at"), parts


def _within_cells(ranked: DataFrame, k: int) -> DataFrame:
    """Per distinct point its k best rows of its own cell: ``near``, their number ``n`` and the k-th distance ``reach``.

    ``edge`` is the distance of the nearest row behind which others were not
    looked at.  Ranks are cut into blocks, and rows close to a border are
    copied over it, so each point finds 2k rows on either side in its block.
    """
    def block(shift: int) -> Column:
        return F.floor((F.col("pos") + F.lit(shift)) / F.lit(BLOCK_ROWS))

    copies = ranked.withColumn("block", F.explode(F.array_distinct(F.array(block(0), block(1 - 2 * k), block(2 * k)))))
    w = Window.partitionBy("block", "pk", "lk").orderBy("pos").rowsBetween(-2 * k, 2 * k - 1)
    around = copies.withColumn("around", F.collect_list(F.struct("a", "line_no", "transaction_id", "pos")).over(w))
    points = around.where(F.col("leads") & (F.col("block") == block(0)))

    def entry(x: Column) -> Column:
        d = F.abs(F.col("a") - x["a"])
        return F.struct(F.round(d, ROUND_DIGITS).alias("dr"), x["line_no"].alias("line_no"),
                        x["transaction_id"].alias("transaction_id"), d.alias("d"))

    def end(i: int, shift: int) -> Column:
        x = F.element_at("around", i)
        return F.when(x["pos"] == F.col("pos") + F.lit(shift), F.round(F.abs(F.col("a") - x["a"]), ROUND_DIGITS))

    found = points.select("pk", "lk", "a", F.least(end(1, -2 * k), end(-1, 2 * k - 1)).alias("edge"),
                          F.slice(F.sort_array(F.transform("around", entry)), 1, k).alias("near"))
    return found.withColumn("reach", F.try_element_at("near", F.lit(k))["dr"])


def _places_in_other_cells(points: DataFrame, ranked: DataFrame, parts: DataFrame, stats: Moments) -> DataFrame:
    """For each point and each cell within its ``reach``: the rank ``at`` of that cell's first row not below the point's amount.

    Points are sorted in among the rows of the part that their amount falls
    into.  The list of parts has one entry per shuffle partition.
    """
    near = F.col("reach").isNull() | (F.col("gap") * (1 - _MARGIN) <= F.col("reach") + _MARGIN)
    wanted = points.join(F.broadcast(_cell_pairs(points.sparkSession, stats)), ["pk", "lk"]).where(near)
    ends = parts.agg(F.sort_array(F.collect_list(F.struct("low", "part", "start")))).scalar()
    me = F.struct(F.col("tpk").alias("pk"), F.col("tlk").alias("lk"), F.col("a"))
    home = F.coalesce(F.try_element_at(F.filter("ends", lambda x: x["low"] < me), F.lit(-1)), F.element_at("ends", 1))
    wanted = wanted.withColumn("ends", ends).withColumn("home", home)
    columns = ["part", "tpk", "tlk", "a", "pk", "lk", "start", "pos"]
    wanted = wanted.select("*", "home.part", "home.start", F.lit(None).cast("long").alias("pos")).select(columns)
    none = F.lit(None)
    rows = ranked.select("part", F.col("pk").alias("tpk"), F.col("lk").alias("tlk"), "a", none.cast("double").alias("pk"),
                         none.cast("double").alias("lk"), none.cast("long").alias("start"), "pos")
    # Nulls sort first, so a point stands before the rows of its own amount.
    w = Window.partitionBy("part").orderBy("tpk", "tlk", "a", "pos").rowsBetween(Window.unboundedPreceding, 0)
    at = F.coalesce(F.last("pos", ignorenulls=True).over(w) + 1, F.col("start"))
    return wanted.unionByName(rows).withColumn("at", at).where("pos is null").select("pk", "lk", "a", "tpk", "tlk", "at")


def _across_cells(places: DataFrame, ranked: DataFrame, stats: Moments, k: int, depth: int) -> DataFrame:
    """Per point its k best rows among ``depth`` ranks on either side of each of its places; columns as within cells."""
    rows = ranked.select("pos", F.col("pk").alias("tpk"), F.col("lk").alias("tlk"), F.col("a").alias("ta"), "line_no", "transaction_id")
    looked = places.withColumn("pos", F.explode(F.sequence(F.col("at") - depth, F.col("at") + (depth - 1))))
    da = F.col("a") - F.col("ta")
    dp = (F.col("pk") - F.col("tpk")) / F.lit(stats.deviations[1])
    dc = (F.col("lk") - F.col("tlk")) / F.lit(stats.deviations[2])
    found = looked.join(rows, ["pos", "tpk", "tlk"]).withColumn("d", F.sqrt(da * da + dp * dp + dc * dc))
    found = found.withColumn("dr", F.round("d", ROUND_DIGITS))
    last = F.col("pos").isin(F.col("at") - depth, F.col("at") + (depth - 1))
    point = Window.partitionBy("pk", "lk", "a")
    best = found.withColumn("edge", F.min(F.when(last, F.col("dr"))).over(point))
    best = best.withColumn("_rn", F.row_number().over(point.orderBy("dr", "line_no"))).where(F.col("_rn") <= k)
    near = best.groupBy("pk", "lk", "a").agg(
        F.first("edge").alias("edge"), F.sort_array(F.collect_list(F.struct("dr", "line_no", "transaction_id", "d"))).alias("near"))
    return near.withColumn("reach", F.try_element_at("near", F.lit(k))["dr"])


def _point_neighbours(rows: DataFrame, stats: Moments, k: int) -> DataFrame:
    """Per distinct point ``(pk, lk, a)``: its k best rows ``near`` (self not yet excluded)."""
    ranked, parts = _ranked(first_members(rows, k))
    own = stored(_within_cells(ranked, k), "near-within-cells")
    # Behind an edge farther than the k-th row nothing can be better, nor tie.
    seen = F.col("edge").isNull() | (F.col("edge") > F.col("reach"))
    next_cell = min(1 / stats.deviations[1], 1 / stats.deviations[2]) * (1 - _MARGIN) - _MARGIN
    alone = F.coalesce(seen & (F.col("reach") < next_cell), F.lit(False))
    out = own.where(alone).select("pk", "lk", "a", "near")
    pending = own.where(~alone)
    if pending.isEmpty():
        return out
    places = stored(_places_in_other_cells(pending.select("pk", "lk", "a", "reach"), ranked, parts, stats), "near-places")
    depth, open_places = 2 * k, places
    while True:
        found = stored(_across_cells(open_places, ranked, stats, k, depth), "near-across-cells")
        whole = F.coalesce(seen, F.lit(False))
        out = out.unionByName(found.where(whole).select("pk", "lk", "a", "near"))
        ties = found.where(~whole)
        if ties.isEmpty():
            return out
        open_places = places.join(ties.select("pk", "lk", "a"), ["pk", "lk", "a"], "left_semi")
        depth *= 8


def neighbour_lists(features: DataFrame, k: int = N_NEIGHBORS) -> DataFrame:
    """Per row: ``line_no, transaction_id, features, neighbours`` (k structs, nearest first).

    The input is materialised once (a narrow checkpoint), so the moments, the
    points and the final join all read it instead of recomputing it.
    """
    features = features.select("line_no", "transaction_id", "features").checkpoint()
    stats = moments(features)
    rows = features.select(
        "line_no", "transaction_id", "features",
        F.col("features")[1].alias("pk"), F.col("features")[2].alias("lk"), _scaled(stats)[0].alias("a"),
    )
    near = _point_neighbours(rows.drop("features"), stats, k)
    joined = rows.join(near, ["pk", "lk", "a"])
    me = F.struct(F.lit(0.0).alias("dr"), F.col("line_no"), F.col("transaction_id"), F.lit(0.0).alias("d"))
    others = F.filter(F.col("near"), lambda x: x["line_no"] != F.col("line_no"))
    nb = F.concat(F.array(me), F.slice(others, 1, k - 1))
    return joined.select("line_no", "transaction_id", "features", nb.alias("neighbours"))


def knn_self_join(features: DataFrame, k: int = N_NEIGHBORS) -> DataFrame:
    """``line_no, rank, neighbor_line_no, neighbor_id, distance`` for the k nearest of every row."""
    lists = neighbour_lists(features, k)
    exploded = lists.select("line_no", F.posexplode("neighbours").alias("pos", "n"))
    return exploded.select(
        "line_no",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("n.line_no").alias("neighbor_line_no"),
        F.col("n.transaction_id").alias("neighbor_id"),
        F.col("n.d").alias("distance"),
    )


def similar_groups(features: DataFrame, k: int = N_NEIGHBORS, radius: float = RADIUS,
                   with_place: bool = False) -> DataFrame:
    """Groups of similar transactions: rows whose nearest other row lies strictly within ``radius``.

    One row per qualifying transaction id; for a repeated id the qualifying
    line with the highest ``line_no`` wins.  ``similar_transactions`` and
    ``distances`` list all k neighbours nearest first; ``features`` are the
    unscaled features.  With ``with_place``, ``place`` is the first
    qualifying line of the id (the order a keyed record keeps).
    """
    lists = neighbour_lists(features, k)
    second = F.try_element_at(F.col("neighbours"), F.lit(2))
    qualifying = lists.where(second["d"] < F.lit(radius)).select(
        "line_no",
        "transaction_id",
        F.struct(
            F.transform("neighbours", lambda x: x["transaction_id"]).alias("similar_transactions"),
            F.col("features"),
            F.transform("neighbours", lambda x: x["d"]).alias("distances"),
        ).alias("g"),
    )
    groups = qualifying.groupBy("transaction_id").agg(
        F.max_by("g", "line_no").alias("g"), F.min("line_no").alias("place")
    )
    cols = ["transaction_id", "g.similar_transactions", "g.features", "g.distances"]
    return groups.select(*cols, "place") if with_place else groups.select(*cols)


def similar_groups_head(groups_with_place: DataFrame, n: int = 3, digits: int = 3) -> DataFrame:
    """The first ``n`` groups in input order, with member count and rounded distances."""
    head = groups_with_place.orderBy("place").limit(n)
    w = Window.orderBy("place")
    return head.select(
        F.row_number().over(w).cast("int").alias("position"),
        "transaction_id",
        F.size("similar_transactions").cast("int").alias("member_count"),
        F.transform("distances", lambda d: F.round(d, digits)).alias("distances"),
    )


def similarity_summary(searched: DataFrame, groups: DataFrame) -> DataFrame:
    """One row: transactions that entered the search and groups found."""
    return searched.agg(F.count(F.lit(1)).alias("transactions")).select(
        "transactions", groups.agg(F.count(F.lit(1))).scalar().alias("groups")
    )


def similar_clusters(features: DataFrame, k: int = N_NEIGHBORS, radius: float = RADIUS) -> DataFrame:
    """Rows linked by near neighbours, directly or through others: ``line_no, transaction_id, cluster_id, cluster_size``.

    Two rows are linked if one lists the other among its k nearest at less than
    ``radius``.  A cluster is named by its smallest line_no.  Rows without a link
    give none; groups of neighbours overlap, clusters never do.
    """
    near = knn_self_join(features, k).where((F.col("distance") < radius) & (F.col("line_no") != F.col("neighbor_line_no")))
    clusters = stored(connected_components(near.select(F.col("line_no").alias("a"), F.col("neighbor_line_no").alias("b"))), "clusters")
    sizes = clusters.groupBy("component_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    named = clusters.join(sizes, "component_id").select(F.col("node").alias("line_no"), F.col("component_id").alias("cluster_id"), "cluster_size")
    return features.select("line_no", "transaction_id").join(named, "line_no").select("line_no", "transaction_id", "cluster_id", "cluster_size")
