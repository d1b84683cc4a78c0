"""Clustering of song feature points: seeded k-means and head-linkage agglomeration.

Points are rows ``(task, track_id, x, y)``; ``y`` is null for one-value tasks.
All tasks are clustered together, each within its own ``task`` value.

k-means keeps its k centroids per task on the driver (at most ``k`` rows per
task per round) and broadcasts them as a table, so a round is one map-side
combined aggregation over the cached points and nothing else. Coordinates are
summed exactly, so the means do not depend on how rows are partitioned.

Agglomeration follows the head-linkage rule: distinct points in order start as
single clusters, a cluster's head is its first point, and the adjacent pair
whose heads are closest (leftmost on ties) is merged, the left head surviving,
until ``k`` clusters remain. Instead of merging one pair at a time, a scan in
order finds at which distance each point would be merged away; the ``k`` that
last longest are the final heads (:func:`final_heads`).
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotune.operators.ordering import ordered_with_previous
from aerotune.session import ensure_checkpoint_dir


# ---------------------------------------------------------------------------
# k-means


def _distance(x, y, cx, cy):
    return F.when(y.isNull(), F.abs(x - cx)).otherwise(
        F.sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)))


def seed_centroids(points: DataFrame, k: int, seed: int) -> dict[str, list[tuple]]:
    """``k`` distinct points per task, drawn by hashing each point with ``seed``.

    The per-task top-k is planned as a group limit before the shuffle, so only
    ``k`` rows per task and partition move. Returns ``{task: [(id, x, y)]}``.
    """
    distinct = points.select("task", "x", "y").distinct()
    draw = F.xxhash64(F.lit(seed), F.col("x"), F.col("y"))
    w = Window.partitionBy("task").orderBy(draw, "x", "y")
    rows = (distinct.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= k).withColumn("_i", F.col("_rn") - 1).collect())
    out: dict[str, list[tuple]] = {}
    for r in sorted(rows, key=lambda r: (r["task"], r["_i"])):
        out.setdefault(r["task"], []).append((int(r["_i"]), r["x"], r["y"]))
    return out


def _centroid_table(spark, centroids: dict[str, list[tuple]]) -> DataFrame:
    """One row per task: ``c<i>_id, c<i>_x, c<i>_y`` for its centroids in id order."""
    slots = max(len(c) for c in centroids.values())
    rows = []
    for task, cents in centroids.items():
        row = [task]
        ordered = sorted(cents)
        for i in range(slots):
            if i < len(ordered):
                cid, cx, cy = ordered[i]
                row += [int(cid), float(cx), None if cy is None else float(cy)]
            else:
                row += [None, None, None]
        rows.append(tuple(row))
    schema = "task string, " + ", ".join(f"c{i}_id int, c{i}_x double, c{i}_y double"
                                         for i in range(slots))
    return spark.createDataFrame(rows, schema)


def assign_nearest(points: DataFrame, centroids: dict[str, list[tuple]]) -> DataFrame:
    """Adds ``cluster_id``, ``centroid_x``, ``centroid_y`` and ``distance``: nearest centroid,
    the higher id winning ties.

    The centroids travel as data -- a broadcast table with one row per task
    -- rather than as literals, so every round runs the same generated code
    and nothing is recompiled; the comparison over at most ``k`` centroids
    is unrolled into plain expressions. No shuffle of the points.
    """
    if not centroids:  # no valid points at all
        return (points.withColumn("cluster_id", F.lit(None).cast("int"))
                .withColumn("distance", F.lit(None).cast("double"))
                .withColumn("centroid_x", F.lit(None).cast("double"))
                .withColumn("centroid_y", F.lit(None).cast("double")))
    table = _centroid_table(points.sparkSession, centroids)
    slots = (len(table.columns) - 1) // 3
    x, y = F.col("x"), F.col("y")
    inf = F.lit(float("inf"))
    best_id = F.col("c0_id")
    best_d = F.coalesce(_distance(x, y, F.col("c0_x"), F.col("c0_y")), inf)
    for i in range(1, slots):
        d = F.coalesce(_distance(x, y, F.col(f"c{i}_x"), F.col(f"c{i}_y")), inf)
        better = F.col(f"c{i}_id").isNotNull() & (d <= best_d)  # ids ascend: ties go to the higher
        best_id = F.when(better, F.col(f"c{i}_id")).otherwise(best_id)
        best_d = F.when(better, d).otherwise(best_d)
    joined = points.join(F.broadcast(table), "task").withColumn("cluster_id", best_id.cast("int"))
    pick_x = pick_y = None
    for i in range(slots):
        on = F.col("cluster_id") == F.col(f"c{i}_id")
        pick_x = F.when(on, F.col(f"c{i}_x")) if pick_x is None else pick_x.when(on, F.col(f"c{i}_x"))
        pick_y = F.when(on, F.col(f"c{i}_y")) if pick_y is None else pick_y.when(on, F.col(f"c{i}_y"))
    out = (joined.withColumn("distance", best_d)
           .withColumn("centroid_x", pick_x).withColumn("centroid_y", pick_y))
    return out.drop(*[c for c in table.columns if c != "task"])


_STEP = 27  # powers of two that one range of magnitudes spans


def _scaled(column: str) -> tuple[Column, Column]:
    """A double as ``(range, value)``: the value times a power of two, as a decimal between 1 and 2^27.

    Decimals of one range add up exactly, whatever the order of rows. The power is
    applied in two halves, since the whole of it may not fit a double.
    """
    x = F.col(column)
    size = F.when(x == 0, 0).otherwise(F.floor(F.log2(F.abs(x)) / _STEP)).cast("int")
    half = F.floor(size / 2) * -_STEP
    value = x * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), -_STEP * size - half)
    return size, value.cast("decimal(28,17)")


def update_centroids(assigned: DataFrame) -> dict[str, list[tuple]]:
    """Member means per cluster, correctly rounded; empty clusters vanish.

    Any finite doubles are summed exactly, so neither their order nor their size
    matters. Collects a row per cluster and range of magnitudes, of which doubles
    have fewer than 80.
    """
    (x_range, x), (y_range, y) = _scaled("x"), _scaled("y")
    rows = (assigned.select("task", "cluster_id", x_range.alias("xr"), x.alias("xv"), y_range.alias("yr"),
                            y.alias("yv"))
            .groupBy("task", "cluster_id", "xr", "yr")
            .agg(F.sum("xv").alias("sx"), F.sum("yv").alias("sy"), F.count(F.lit(1)).alias("n")).collect())
    sums: dict[tuple, list] = {}
    for r in rows:
        total = sums.setdefault((r["task"], r["cluster_id"]), [0, Fraction(0), None])
        total[0] += r["n"]
        total[1] += Fraction(r["sx"]) * Fraction(2) ** (_STEP * r["xr"])
        if r["yr"] is not None:
            total[2] = (total[2] or 0) + Fraction(r["sy"]) * Fraction(2) ** (_STEP * r["yr"])
    out: dict[str, list[tuple]] = {}
    for (task, cluster), (n, sx, sy) in sorted(sums.items()):
        out.setdefault(task, []).append((int(cluster), float(sx / n), None if sy is None else float(sy / n)))
    return out


def kmeans(points: DataFrame, k: int = 3, rounds: int = 10, seed: int = 42,
           init: dict[str, list[tuple]] | None = None) -> tuple[DataFrame, dict[str, list[tuple]]]:
    """Exactly ``rounds`` rounds of assign-and-update, then a final assignment.

    Returns the assigned points and the final centroids ``{task: [(id, x, y)]}``.
    """
    cached = points.persist()
    centroids = init if init is not None else seed_centroids(cached, k, seed)
    for _ in range(rounds):
        centroids = update_centroids(assign_nearest(cached, centroids))
    cached.unpersist()
    return assign_nearest(points, centroids), centroids


def centroid_summary(assigned: DataFrame) -> DataFrame:
    """Per (task, cluster_id): centroid, size and within-cluster sum of squared distances."""
    return (assigned.groupBy("task", "cluster_id")
            .agg(F.first("centroid_x").alias("centroid_x"), F.first("centroid_y").alias("centroid_y"),
                 F.count(F.lit(1)).alias("size"),
                 F.sum(F.col("distance") * F.col("distance")).alias("cost")))


# ---------------------------------------------------------------------------
# Head-linkage agglomeration


class HeadStack:
    """Merge levels of points visited in order.

    A point's cluster is merged into the one before it at a level: the distance
    of their heads, and the position of the point whose turn it is then. The
    first point is never merged. The stack holds the heads that may still stand
    when a later point is merged: each has a higher level than those after it.
    The next point is compared with the nearest head first and passes it over
    if that head is merged away earlier.

    With ``cut``, the given heads are only the nearest ones. Should a point look
    beyond them, ``short`` is set and the levels found are not to be used.
    """

    def __init__(self, heads: list[tuple], cut: bool = False) -> None:
        self.heads = list(heads)  # (x, y, distance, turn, position)
        self.cut, self.short = cut, False

    def visit(self, x: float, y: float | None, position: int) -> tuple:
        """Adds a point; returns it with its level as ``(x, y, distance, turn, position)``."""
        level = (math.inf, position)
        passed = (-1.0, -1)
        for hx, hy, distance, turn, _ in reversed(self.heads):
            dx = x - hx
            own = abs(dx) if y is None else math.sqrt(dx * dx + (y - hy) * (y - hy))
            candidate = max((own, position), passed)
            if candidate < (distance, turn):
                level = candidate
                break
            passed = (distance, turn)
        else:
            self.short |= self.cut
        while self.heads and self.heads[-1][2:4] <= level:
            self.heads.pop()
        head = (x, y, *level, position)
        self.heads.append(head)
        return head


_HEAD = "struct<x:double,y:double,distance:double,turn:bigint,position:bigint>"


_SCANNED = f"task string, block bigint, own array<{_HEAD}>, cut boolean, top array<{_HEAD}>, short boolean"


def _scan_blocks(k: int, most: int):
    """Visits each block's points after its incoming heads; returns its own last heads and highest levels.

    A batch may hold many blocks. Only one of them at a time is turned into Python numbers.
    """
    heads_type = pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64()), ("distance", pa.float64()),
                                     ("turn", pa.int64()), ("position", pa.int64())]))
    schema = pa.schema([("task", pa.string()), ("block", pa.int64()), ("own", heads_type), ("cut", pa.bool_()),
                        ("top", heads_type), ("short", pa.bool_())])
    names = heads_type.value_type.names

    def scan(row: pa.RecordBatch) -> dict:
        task, block, heads, cut = (row.column(c)[0].as_py() for c in ("task", "block", "heads", "cut"))
        stack = HeadStack([tuple(h[c] for c in names) for h in heads], cut)
        points = row.column("points").flatten()
        positions, xs, ys = (points.field(c).to_pylist() for c in ("position", "x", "y"))
        top: list[tuple] = []
        for position, x, y in zip(positions, xs, ys):
            head = stack.visit(x, None if y is None or math.isnan(y) else y, position)
            if len(top) < k:
                heapq.heappush(top, (head[2:], head))
            elif head[2:] > top[0][0]:
                heapq.heapreplace(top, (head[2:], head))
        own = [h for h in stack.heads if h[4] >= positions[0]]
        return {"task": task, "block": block, "own": [dict(zip(names, h)) for h in own[-most:]],
                "cut": len(own) > most, "top": [dict(zip(names, h)) for _, h in top], "short": stack.short}

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist([scan(batch.slice(i, 1))], schema=schema)
    return run


HEADS_PASSED = 64


def final_heads(distinct: DataFrame, k: int, block: int, most: int = HEADS_PASSED) -> dict[str, list[tuple]]:
    """The ``k`` surviving heads ``(x, y)`` per task, in order, of distinct points ``(task, x, y, _norm)``.

    The points are cut into ordered blocks that are scanned side by side. A
    scan needs the heads that earlier blocks leave standing. At first each
    block assumes just the point before it; after a round the driver works out
    from the blocks' own heads what each should have been given, and blocks
    that were given something else are scanned again.

    Any number of heads may stand, but a point rarely looks past the nearest few.
    Each block therefore hands on and receives at most its last ``most`` heads, so
    the driver holds a fixed number of rows per block. If some point does look
    further back, the scan is repeated with eight times as many.
    """
    ensure_checkpoint_dir(distinct.sparkSession)
    seq = ordered_with_previous(distinct, ["task"], ["_norm", "x", "y"], ["x", "y"])
    blocks = (seq.groupBy("task", F.floor(F.col("position") / block).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("position", "x", "y"))).alias("points"),
                   F.min_by(F.struct(F.col("prev_x").alias("x"), F.col("prev_y").alias("y")), "position")
                   .alias("previous")).checkpoint())
    starts = blocks.select("task", "block", "previous").orderBy("task", "block").collect()
    first = {(r["task"], r["block"]): ([(r["previous"]["x"], r["previous"]["y"], math.inf, 0, r["block"] * block - 1)]
                                       if r["block"] else [], False) for r in starts}
    found = None
    while found is None:
        found = _scan_until_settled(blocks, first, k, most)
        most *= 8
    best: dict[str, list[tuple]] = {}
    for (task, _), top in found.items():
        best.setdefault(task, []).extend(top)
    return {task: [h[:2] for h in sorted(heapq.nlargest(k, tops, key=lambda h: h[2:]), key=lambda h: h[4])]
            for task, tops in best.items()}


def _scan_until_settled(blocks: DataFrame, first: dict[tuple, tuple], k: int, most: int) -> dict | None:
    """Each block's highest heads once all blocks were given the right ones; None if ``most`` heads are too few."""
    given, pending = dict(first), dict(first)
    found: dict[tuple, tuple] = {}
    while pending:
        asked = blocks.sparkSession.createDataFrame([(t, b, h, cut) for (t, b), (h, cut) in pending.items()],
                                                    f"task string, block bigint, heads array<{_HEAD}>, cut boolean")
        scanned = blocks.join(F.broadcast(asked), ["task", "block"]).select("task", "block", "points", "heads", "cut")
        for r in scanned.mapInArrow(_scan_blocks(k, most), _SCANNED).collect():
            found[r["task"], r["block"]] = ([tuple(h) for h in r["own"]], r["cut"], [tuple(h) for h in r["top"]],
                                            r["short"])
        pending, standing, cut = {}, [], False
        for key in given:  # in order of task and block
            standing, cut = (standing, cut) if key[1] else ([], False)
            if key[1] and (standing, cut) != given[key]:
                pending[key] = given[key] = standing, cut
            own, own_cut, top, _ = found[key]
            highest = max(h[2:4] for h in top)
            standing = [h for h in standing if h[2:4] > highest]
            cut = cut or own_cut or len(standing) + len(own) > most
            standing = own if own_cut else (standing + own)[-most:]
    return None if any(short for *_, short in found.values()) else {key: top for key, (_, _, top, _) in found.items()}


def agglomerate(points: DataFrame, k: int = 3, block: int = 100_000) -> DataFrame:
    """Head-linkage clusters ``cluster_id`` (0..k-1 in order) for every point row.

    Equal points share a cluster. Any number of points is clustered exactly;
    ``block`` is how many of them one scan holds.
    """
    norm = F.when(F.col("y").isNull(), F.col("x")).otherwise(
        F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y")))
    heads = final_heads(points.select("task", "x", "y").distinct().withColumn("_norm", norm), k, block)
    # A point belongs to the last head at or before it; the heads are k rows a task.
    table = (points.sparkSession.createDataFrame([(t, h) for t, h in heads.items()],
                                                 "task string, heads array<struct<x:double,y:double>>")
             .select("task", F.transform("heads", lambda h: F.struct(
                 F.when(h["y"].isNull(), h["x"]).otherwise(F.sqrt(h["x"] * h["x"] + h["y"] * h["y"])).alias("n"),
                 h["x"].alias("x"), h["y"].alias("y"))).alias("_heads")))
    own = F.struct(norm.alias("n"), F.col("x").alias("x"), F.col("y").alias("y"))
    return (points.join(F.broadcast(table), "task")
            .withColumn("cluster_id", (F.size(F.filter("_heads", lambda h: h <= own)) - 1).cast("int"))
            .drop("_heads"))


# ---------------------------------------------------------------------------
# Describing and comparing clusterings


def label_clusters(assigned: DataFrame, labels: dict[str, list[str]]) -> DataFrame:
    """Per (task, cluster_id): size, centre, range and a name by ascending centre.

    Centre is the mean value, or the norm of the mean point in two dimensions;
    low and high are the extreme values (or point norms).
    """
    two = F.col("y").isNotNull()
    value = F.when(two, F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y"))).otherwise(F.col("x"))
    summary = (assigned.withColumn("_v", value)
               .groupBy("task", "cluster_id")
               .agg(F.count(F.lit(1)).alias("size"), F.avg("x").alias("_mx"),
                    F.avg("y").alias("_my"), F.min("_v").alias("low"), F.max("_v").alias("high")))
    centre = F.when(F.col("_my").isNull(), F.col("_mx")).otherwise(
        F.sqrt(F.col("_mx") * F.col("_mx") + F.col("_my") * F.col("_my")))
    names = F.create_map(*[x for task, names_ in labels.items()
                           for x in (F.lit(task), F.array(*[F.lit(n) for n in names_]))])
    rank = F.row_number().over(Window.partitionBy("task").orderBy("centre", "cluster_id"))
    return (summary.withColumn("centre", centre)
            .withColumn("label", F.get(F.element_at(names, F.col("task")), rank - 1))
            .select("task", "cluster_id", "label", "size", "centre", "low", "high"))


def adjusted_rand(a: DataFrame, b: DataFrame, by: list[str], on: list[str]) -> DataFrame:
    """Adjusted Rand index per ``by`` group between labelings ``a`` and ``b`` (column ``cluster_id``).

    Works from the contingency table (one row per label pair), so only
    counts are shuffled.
    """
    pairs = (a.select(*by, *on, F.col("cluster_id").alias("_a"))
             .join(b.select(*by, *on, F.col("cluster_id").alias("_b")), [*by, *on]))
    cells = pairs.groupBy(*by, "_a", "_b").agg(F.count(F.lit(1)).alias("n"))

    def comb(c):
        c = c.cast("double")
        return c * (c - 1) / 2.0

    sum_ij = cells.groupBy(*by).agg(F.sum(comb(F.col("n"))).alias("sij"), F.sum("n").alias("points"))
    sum_a = (cells.groupBy(*by, "_a").agg(F.sum("n").alias("m"))
             .groupBy(*by).agg(F.sum(comb(F.col("m"))).alias("sa")))
    sum_b = (cells.groupBy(*by, "_b").agg(F.sum("n").alias("m"))
             .groupBy(*by).agg(F.sum(comb(F.col("m"))).alias("sb")))
    s = sum_ij.join(sum_a, by).join(sum_b, by)
    expected = F.try_divide(F.col("sa") * F.col("sb"), comb(F.col("points")))
    denom = 0.5 * (F.col("sa") + F.col("sb")) - expected
    ari = F.when(denom != 0, (F.col("sij") - expected) / denom)
    return s.select(*by, F.col("points").cast("bigint").alias("points"), ari.alias("ari"))


def cramers_v(classes: DataFrame, pairs: list[tuple[str, str]], id_col: str = "track_id") -> DataFrame:
    """Cramér's V between class columns of ``classes`` (one row per song, one column per task).

    Each song expands into one row per pair it has both classes for, and one
    aggregation counts every pair's cells. With row and column totals R and C,
    ``chi2 = n * sum(O^2 / (R * C)) - n``, which needs only the observed cells.
    """
    structs = [F.when(F.col(p).isNotNull() & F.col(t).isNotNull(),
                      F.struct(F.lit(p).alias("predictor"), F.lit(t).alias("target"),
                               F.col(p).alias("_r"), F.col(t).alias("_c")))
               for p, t in pairs]
    cells = (classes.select(F.inline(F.filter(F.array(*structs), lambda s: s.isNotNull())))
             .groupBy("predictor", "target", "_r", "_c").agg(F.count(F.lit(1)).alias("o")))
    key = ["predictor", "target"]
    rows = cells.groupBy(*key, "_r").agg(F.sum("o").alias("rt"))
    cols = cells.groupBy(*key, "_c").agg(F.sum("o").alias("ct"))
    joined = cells.join(rows, [*key, "_r"]).join(cols, [*key, "_c"])
    agg = joined.groupBy(*key).agg(
        F.sum("o").alias("n"), F.countDistinct("_r").alias("r"), F.countDistinct("_c").alias("c"),
        F.sum(F.col("o").cast("double") * F.col("o") / (F.col("rt").cast("double") * F.col("ct"))).alias("s"))
    chi2 = F.col("n") * F.col("s") - F.col("n")
    v = F.when(F.least("r", "c") >= 2, F.sqrt(F.greatest(chi2, F.lit(0.0))
                                              / (F.col("n") * (F.least("r", "c") - 1))))
    return agg.select(*key, F.col("n").cast("bigint").alias("songs"), v.alias("cramers_v"))
