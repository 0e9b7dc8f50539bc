"""Nearest-centre assignment and k-means (Lloyd's algorithm) over a table of vectors.

Centres are a handful of vectors (k of them, or k per group), so they live in the driver and
enter each plan as literals: the distance to every centre is unrolled into scalar
arithmetic and the nearest one is ``least(struct(dist2, cid), ...)``, which breaks ties
towards the lowest ``cid``. Points are never shuffled to meet the centres, and each k-means
round is one pass over the cached points with a partial aggregate of k rows per task; only
those k rows come back to the driver. Centres are checked to fit a bounded number of
literal values per pass; beyond it they are split into batches, each batch one pass, and
the per-batch winners are merged per point.

Every round's centres are saved under a state folder, so a restarted run resumes from the
last saved round and ends with the same centres.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.functions import vectors as vx
from tessera.runtime import broadcast_if_small, row_count_at_most, saved

# Largest number of centre coordinates written into one plan pass as literals.
MAX_LITERAL_VALUES = 65_536
# Largest number of centre coordinates unrolled into scalar arithmetic in one expression;
# beyond it each centre's distance is one array lambda, which keeps the generated code small.
MAX_UNROLLED_VALUES = 256
# Largest number of centres (over all groups) a job accepts into the driver.
MAX_CENTERS = 1_000_000
# Largest number of groups whose centres are broadcast to their points; more are shuffled.
GROUP_ROWS = 50_000

Center = tuple[int, list[float]]


def collect_centers(centers: DataFrame, dim: int, cid: str = "cid", center: str = "center") -> list[Center]:
    """Centres as ``[(cid, vector)]`` sorted by cid, after a bounded row-count check.

    Every centre must have at least ``dim`` finite coordinates; extra ones are ignored.
    """
    if row_count_at_most(centers, MAX_CENTERS) is None:
        raise ValueError(f"more than {MAX_CENTERS} centres; k-means centres must stay small")
    rows = centers.select(F.col(cid).cast("bigint").alias("cid"), vx.truncate(center, dim).alias("c")).collect()
    out = []
    for r in rows:
        c = list(r["c"])
        if len(c) < dim or any(x is None or not math.isfinite(x) for x in c):
            raise ValueError(f"centre {r['cid']} is shorter than {dim} or not finite")
        out.append((int(r["cid"]), c))
    return sorted(out)


def _centers_array(centers: Sequence[Center], dim: int) -> Column:
    """The centres as one literal ``array<struct<cid, c>>``; the optimizer folds it into a
    single constant that generated code references instead of inlining."""
    return F.array(
        *[
            F.struct(F.lit(cid).cast("bigint").alias("cid"), F.array(*[F.lit(float(x)) for x in c[:dim]]).alias("c"))
            for cid, c in centers
        ]
    )


def _nearest_in_array(v: str, arr: Column) -> Column:
    """Nearest centre of an ``array<struct<cid, c>>`` column: struct(dist2, cid), ties to the
    lowest cid. Array lambdas keep the generated code the same size for any k and dim."""
    def dist(c):
        terms = F.zip_with(c["c"], F.col(v), lambda a, b: (a - b) * (a - b))
        return F.aggregate(terms, F.lit(0.0), lambda s, t: s + t)

    return F.array_min(F.transform(arr, lambda c: F.struct(dist(c).alias("dist2"), c["cid"].alias("cid"))))


def _nearest_literal(v: str, centers: Sequence[Center], dim: int) -> Column:
    if len(centers) * dim > MAX_UNROLLED_VALUES:
        return _nearest_in_array(v, _centers_array(centers, dim))
    cands = [
        f"named_struct('dist2', {vx.squared_distance_to_sql(v, c, dim)}, 'cid', CAST({int(cid)} AS BIGINT))"
        for cid, c in centers
    ]
    return F.expr(cands[0] if len(cands) == 1 else "least(" + ", ".join(cands) + ")")


def _distance_to(v: str, c: Sequence[float], dim: int, unrolled: bool) -> Column:
    if unrolled:
        return F.expr(vx.squared_distance_to_sql(v, c, dim))
    terms = F.zip_with(F.array(*[F.lit(float(x)) for x in c[:dim]]), F.col(v), lambda a, b: (a - b) * (a - b))
    return F.aggregate(terms, F.lit(0.0), lambda s, t: s + t)


def _batches(centers: Sequence[Center], dim: int) -> list[list[Center]]:
    size = max(1, MAX_LITERAL_VALUES // dim)
    return [list(centers[i : i + size]) for i in range(0, len(centers), size)]


def assign_nearest(points: DataFrame, centers: Sequence[Center], dim: int, *, v: str = "v", id_col: str = "point_id") -> DataFrame:
    """Adds ``cid`` and ``dist2`` of the nearest centre (ties to the lowest cid)."""
    if not centers:
        raise ValueError("no centres")
    batches = _batches(sorted(centers), dim)
    if len(batches) == 1:
        a = _nearest_literal(v, batches[0], dim)
        return points.withColumn("_a", a).select("*", "_a.cid", "_a.dist2").drop("_a")
    parts = None
    for b in batches:
        p = points.select(id_col, _nearest_literal(v, b, dim).alias("_a"))
        parts = p if parts is None else parts.unionByName(p)
    best = parts.groupBy(id_col).agg(F.min("_a").alias("_a"))
    return points.join(best, id_col).select("*", "_a.cid", "_a.dist2").drop("_a")


def assign_nearest_in_group(
    points: DataFrame, centers: dict[Hashable, Sequence[Center]], dim: int, group: str, *, v: str = "v"
) -> DataFrame:
    """Adds ``cid`` and ``dist2`` of the nearest of the centres of each point's own group."""
    a = _group_expr(group, centers, dim, v)
    return points.withColumn("_a", a).select("*", "_a.cid", "_a.dist2").drop("_a")


def distances_to_centers(points: DataFrame, centers: Sequence[Center], dim: int, *, v: str = "v") -> DataFrame:
    """One row per point and centre: the point's columns without ``v``, ``cid`` and ``dist2``."""
    keep = [c for c in points.columns if c != v]
    rows = []
    for batch in _batches(sorted(centers), dim):
        arr = F.array(
            *[
                F.struct(
                    F.lit(cid).cast("bigint").alias("cid"),
                    _distance_to(v, c, dim, len(batch) * dim <= MAX_UNROLLED_VALUES).alias("dist2"),
                )
                for cid, c in batch
            ]
        )
        part = points.select(*keep, F.explode(arr).alias("_d")).select(*keep, "_d.cid", "_d.dist2")
        rows.append(part)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


@dataclass
class KMeansRun:
    """Outcome of a k-means run for every group (the single group of a plain run is None)."""

    centers: dict[Hashable, list[Center]]
    counts: dict[Hashable, dict[int, int]]
    rounds: dict[Hashable, int]
    previous: dict[Hashable, list[Center]]
    history: list[dict] = field(default_factory=list)
    state_dir: str | None = None


def _group_expr(group: str | None, centers: dict, dim: int, v: str) -> Column:
    """Nearest centre of each point among its own group's centres.

    The groups' centre arrays form one literal map keyed by group (plus one array for the null
    group), so the expression has the same small size for any number of groups.
    """
    if group is None:
        return _nearest_literal(v, centers[None], dim)
    named = [(g, cs) for g, cs in centers.items() if g is not None]
    arr = None
    if named:
        keys = F.array(*[F.lit(g) for g, _ in named])
        vals = F.array(*[_centers_array(cs, dim) for _, cs in named])
        arr = F.try_element_at(F.map_from_arrays(keys, vals), F.col(group))
    if None in centers:
        null_arr = _centers_array(centers[None], dim)
        arr = F.when(F.col(group).isNull(), null_arr) if arr is None else F.when(F.col(group).isNull(), null_arr).otherwise(arr)
    return _nearest_in_array(v, arr)


def _sqdist(a: Sequence[float], b: Sequence[float]) -> float:
    total = 0.0
    for x, y in zip(a, b):
        d = y - x
        total = total + d * d
    return total


def _state_schema() -> str:
    return (
        "grp string, cid bigint, center array<double>, n bigint, round int, "
        "cost double, shift double, n_changed bigint, done boolean"
    )


def _load_state(spark: SparkSession, state_dir: str | None) -> list | None:
    if not state_dir:
        return None
    try:
        return spark.read.schema(_state_schema() + ", r int").parquet(state_dir).collect()
    except AnalysisException:
        return None


def kmeans(
    points: DataFrame,
    seeds: Sequence[Center] | dict[Hashable, Sequence[Center]],
    dim: int,
    *,
    max_iter: int = 20,
    tol: float = 1e-9,
    group: str | None = None,
    state_dir: str | None = None,
    track_changes: bool = False,
    persist: bool = True,
    v: str = "v",
) -> KMeansRun:
    """Lloyd's k-means from given seeds, independently per ``group`` value when given.

    Each round assigns every point to its nearest centre (ties to the lowest cid), then moves
    every centre with n > 0 points to their coordinate sum times 1/n; empty centres stay. A
    group stops after ``max_iter`` rounds or after a round where no centre moved more than
    ``tol`` in squared distance. ``points`` must hold finite ``dim``-wide vectors in ``v``.
    With ``state_dir``, each round's centres are written there and a rerun resumes from them.
    With ``track_changes``, each round also counts points whose centre changed. ``persist`` keeps
    the points between rounds; leave it out for points that come cheaply from kept ones.
    """
    vx.check_dim(dim)
    spark = points.sparkSession
    start = dict(seeds) if isinstance(seeds, dict) else {None: list(seeds)}
    if group is None and set(start) != {None}:
        raise ValueError("grouped seeds need a group column")
    centers = {g: sorted((int(c), list(x)[:dim]) for c, x in cs) for g, cs in start.items()}
    previous = {g: list(cs) for g, cs in centers.items()}
    counts: dict = {g: {c: 0 for c, _ in cs} for g, cs in centers.items()}
    rounds = {g: 0 for g in centers}
    done = {g: False for g in centers}
    history: list[dict] = []

    saved = _load_state(spark, state_dir)
    if saved:
        key_of = {str(g) if g is not None else None: g for g in centers}
        by_round: dict[int, list] = {}
        for r in saved:
            by_round.setdefault(r["r"], []).append(r)
        for r in sorted(by_round):
            rows = by_round[r]
            for g in centers:
                grp_rows = [x for x in rows if key_of.get(x["grp"], x["grp"]) == g]
                if not grp_rows:
                    continue
                if r > 0:
                    previous[g] = centers[g]
                    rounds[g] = r
                centers[g] = sorted((int(x["cid"]), list(x["center"])) for x in grp_rows)
                if r > 0:
                    counts[g] = {int(x["cid"]): int(x["n"]) for x in grp_rows}
                    done[g] = bool(grp_rows[0]["done"])
            if r > 0 and group is None:
                first = rows[0]
                history.append(
                    {"round": r, "cost": first["cost"], "shift": first["shift"], "n_changed": first["n_changed"]}
                )
    elif state_dir:
        _save_round(spark, state_dir, 0, centers, counts, None, 0.0, 0.0, 0, done)

    cached = points.persist(StorageLevel.MEMORY_AND_DISK) if persist else points
    try:
        start_round = max(rounds.values()) if rounds else 0
        for r in range(start_round + 1, max_iter + 1):
            active = [g for g in centers if not done[g]]
            if not active:
                break
            cur = {g: centers[g] for g in active}
            assigned = cached
            if group is not None and len(active) < len(centers):
                vals = [g for g in active if g is not None]
                keep = F.col(group).isin(*vals) if vals else F.lit(False)
                if None in active:
                    keep = keep | F.col(group).isNull()
                assigned = assigned.filter(keep)
            a = _group_expr(group, cur, dim, v)
            cols = [a.alias("_a")]
            if track_changes and r > 1:
                cols.append((_group_expr(group, {g: previous[g] for g in active}, dim, v)["cid"]).alias("_prev"))
            step = assigned.select(*([group] if group else []), v, *cols)
            changed = (
                F.count_if(F.col("_prev") != F.col("_a.cid")) if track_changes and r > 1 else F.count(F.lit(1))
            )
            sums = [F.sum(x).alias(f"_s{i}") for i, x in enumerate(vx.elements(v, dim))]
            stats = (
                step.groupBy(*([group] if group else []), F.col("_a.cid").alias("cid"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("_a.dist2").alias("cost"), changed.alias("changed"), *sums)
                .collect()
            )
            by_group: dict = {g: {} for g in active}
            for row in stats:
                g = row[group] if group else None
                by_group[g][int(row["cid"])] = row
            cost_all, shift_all, changed_all = 0.0, 0.0, 0
            for g in active:
                new, shift = [], 0.0
                n_of = {}
                for cid, old in centers[g]:
                    row = by_group[g].get(cid)
                    n = int(row["n"]) if row else 0
                    n_of[cid] = n
                    if n > 0:
                        inv = 1.0 / n
                        c = [row[f"_s{i}"] * inv for i in range(dim)]
                    else:
                        c = list(old)
                    shift = max(shift, _sqdist(old, c))
                    new.append((cid, c))
                    if row:
                        cost_all += row["cost"]
                        changed_all += int(row["changed"])
                previous[g] = centers[g]
                centers[g] = new
                counts[g] = n_of
                rounds[g] = r
                done[g] = shift <= tol
                shift_all = max(shift_all, shift)
            if group is None:
                history.append({"round": r, "cost": cost_all, "shift": shift_all, "n_changed": changed_all})
            if state_dir:
                _save_round(
                    spark, state_dir, r, {g: centers[g] for g in active}, counts, None, cost_all, shift_all, changed_all, done
                )
    finally:
        if persist:
            cached.unpersist()
    return KMeansRun(centers, counts, rounds, previous, history, state_dir)


def kmeans_by_group(
    points: DataFrame, seeds: Sequence[Center], dim: int, group: str, *, max_iter: int = 20, tol: float = 1e-9, v: str = "v"
) -> DataFrame:
    """(group, cid, n, center, rounds): k-means within each group of points, all from the same seeds.

    Rounds and their end are those of :func:`kmeans`; null is a group of its own. Centres stay in a
    table with one row a group, which each round joins to the points, so any number of groups can be
    clustered at once. Groups that have settled leave their points out of further rounds.
    """
    vx.check_dim(dim)
    first = F.transform(_centers_array(sorted(seeds), dim), lambda c: F.struct(c["cid"].alias("cid"), c["c"].alias("c"), F.lit(0).cast("long").alias("n")))
    cached = points.select(F.col(group).alias("grp"), v).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        state = cached.select("grp").distinct().select("grp", first.alias("centers"), F.lit(0).alias("rounds"), F.lit(False).alias("done"))
        state = saved(state, "group-centres")
        for r in range(1, max_iter + 1):
            moving = state.filter("not done")
            if moving.isEmpty():
                break
            own = broadcast_if_small(moving.select(F.col("grp").alias("own"), "centers"), GROUP_ROWS)
            nearest = cached.join(own, F.col("grp").eqNullSafe(F.col("own"))).select("grp", v, _nearest_in_array(v, F.col("centers"))["cid"].alias("cid"))
            sums = nearest.groupBy("grp", "cid").agg(F.count(F.lit(1)).alias("n"), *[F.sum(x).alias(f"_s{i}") for i, x in enumerate(vx.elements(v, dim))])
            mean = F.array(*[F.col(f"_s{i}") * (F.lit(1.0) / F.col("n")) for i in range(dim)])
            new = sums.groupBy(F.col("grp").alias("own")).agg(F.map_from_entries(F.collect_list(F.struct("cid", F.struct(mean.alias("c"), "n")))).alias("new"))
            both = moving.join(new, F.col("grp").eqNullSafe(F.col("own")))

            def moved(c: Column) -> Column:
                to = F.try_element_at("new", c["cid"])
                return F.struct(c["cid"].alias("cid"), F.coalesce(to["c"], c["c"]).alias("c"), F.coalesce(to["n"], F.lit(0)).alias("n"))

            both = both.select("grp", F.col("centers").alias("old"), F.transform("centers", moved).alias("centers"))
            shift = F.array_max(F.zip_with("old", "centers", lambda a, b: vx.squared_distance(a["c"], b["c"], dim)))
            both = both.select("grp", "centers", F.lit(r).alias("rounds"), (shift <= tol).alias("done"))
            state = saved(state.filter("done").unionByName(both), "group-centres")
        return state.select(F.col("grp").alias(group), "rounds", F.explode("centers").alias("_c")).select(
            group, "_c.cid", "_c.n", F.col("_c.c").alias("center"), "rounds"
        )
    finally:
        cached.unpersist()


def _save_round(spark, state_dir, r, centers, counts, _unused, cost, shift, n_changed, done) -> None:
    rows = []
    for g, cs in centers.items():
        for cid, c in cs:
            rows.append(
                (None if g is None else str(g), cid, [float(x) for x in c], counts.get(g, {}).get(cid, 0), r,
                 float(cost), float(shift), int(n_changed), bool(done.get(g, False)))
            )
    spark.createDataFrame(rows, _state_schema()).coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/r={r}")


def kmeans_plus_plus_seeds(points: DataFrame, k: int, dim: int, *, seed: int = 42, v: str = "v", id_col: str = "point_id") -> list[Center]:
    """k starting centres picked from the points by distance-weighted random draws (k-means++).

    The first centre is drawn uniformly, each next one with probability proportional to the
    squared distance to the nearest centre drawn so far. A weighted draw of one row is a
    top-1 of ``log(u) / w`` (Efraimidis and Spirakis, 2006), a partial aggregate per task, so
    each pick is one pass over the cached points.
    """
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        chosen: list[Center] = []
        for i in range(k):
            # drawn by id, so that neither partitioning nor row order changes the result
            u = (F.pmod(F.xxhash64(id_col, F.lit(seed + i)), F.lit(1 << 53)) + 0.5) / float(1 << 53)
            if not chosen:
                key = u
            else:
                d = _nearest_literal(v, chosen, dim)["dist2"]
                key = F.when(d > 0, F.log(u) / d)
            pick = (
                cached.select(id_col, v, key.alias("_key"))
                .filter(F.col("_key").isNotNull())
                .agg(F.max_by(F.struct(id_col, v), "_key").alias("p"))
                .collect()
            )
            if not pick or pick[0]["p"] is None:
                break
            chosen.append((i, list(pick[0]["p"][v])))
        return chosen
    finally:
        cached.unpersist()
