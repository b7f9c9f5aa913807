"""Exact spatial joins on the sphere: pairs within a radius, radius counts, nearest match.

Candidates come from an equi-join on 3-D grid cubes (see ``unit_xyz``): the query side
is listed in its 27 neighbouring cubes, the candidate side in its own cube, and an exact
haversine filter keeps the true pairs. The join is a hash join on integer keys, so it
scales with the number of nearby pairs instead of the product of both inputs.

Nearest matches at any distance are searched through nested cubes that hold candidates, by
bounds on how near and how far their points can be. That is exact, and one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosnap.functions.geo import (
    EARTH_RADIUS_M,
    chord_bound,
    distance_m,
    neighbour_offsets,
    unit_xyz,
)
from geosnap.sources.tables import materialize

CELLS = ["_cx", "_cy", "_cz"]


def _side(side_m: float) -> F.Column:
    # A hair of slack keeps floating-point error from pushing a pair two cubes apart.
    return F.lit(float(side_m) * (1.0 + 1e-9) + 1e-6)


def with_cell(df: DataFrame, point: str, side_m: float, prefix: str = "_k") -> DataFrame:
    """Add each point's 3-D position (``{prefix}x`` ..) and the cube that holds it."""
    x, y, z = unit_xyz(F.col(point))
    df = df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})
    side = _side(side_m)
    return df.withColumns(
        {c: F.floor(F.col(f"{prefix}{a}") / side).cast("long") for c, a in zip(CELLS, "xyz")}
    )


def with_neighbour_cells(df: DataFrame, point: str, side_m: float, prefix: str = "_q") -> DataFrame:
    """List each point once per cube in its 3 x 3 x 3 neighbourhood, with its 3-D position."""
    x, y, z = unit_xyz(F.col(point))
    df = df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})
    side = _side(side_m)
    base = {f"_b{a}": F.floor(F.col(f"{prefix}{a}") / side).cast("long") for a in "xyz"}
    return (
        df.withColumns(base)
        .withColumn("_nb", F.explode(neighbour_offsets()))
        .withColumns(
            {
                "_cx": F.col("_bx") + F.col("_nb.dx"),
                "_cy": F.col("_by") + F.col("_nb.dy"),
                "_cz": F.col("_bz") + F.col("_nb.dz"),
            }
        )
        .drop("_bx", "_by", "_bz", "_nb")
    )


def pairs_within(
    queries: DataFrame,
    candidates: DataFrame,
    q_point: str,
    c_point: str,
    radius_m: float,
    match_cols: Sequence[str] = (),
    distance_col: str = "_d",
) -> DataFrame:
    """Every (query, candidate) pair at most ``radius_m`` apart, with its distance.

    Both sides must share only ``match_cols`` (equal values required). NULL points pair
    with nothing. Each pair appears exactly once. Joined pairs are first screened on the
    squared chord between their 3-D positions, which is cheap and keeps every true
    pair, and the haversine distance is computed once for the survivors.
    """
    q = with_neighbour_cells(queries.where(F.col(q_point).isNotNull()), q_point, radius_m, "_q")
    c = with_cell(candidates.where(F.col(c_point).isNotNull()), c_point, radius_m, "_k")
    joined = q.join(c, list(match_cols) + CELLS, "inner")
    dx, dy, dz = (F.col(f"_q{a}") - F.col(f"_k{a}") for a in "xyz")
    near = joined.where(dx * dx + dy * dy + dz * dz <= F.lit(chord_bound(radius_m)))
    near = near.drop(*CELLS, "_qx", "_qy", "_qz", "_kx", "_ky", "_kz")
    d = distance_m(F.col(q_point), F.col(c_point), EARTH_RADIUS_M)
    return near.withColumn(distance_col, d).where(F.col(distance_col) <= radius_m)


# Width of a self-join's tiles in radii, so that few points lie near a border, and in metres at least.
TILE_RADII, TILE_M = 12, 10.0


def with_near_tiles(points: DataFrame, point: str, radius_m: float) -> DataFrame:
    """List each point in its own tile and in those within ``radius_m`` of it, which are few.

    ``_tile`` numbers the tile, and ``_own`` is 1 in the point's own one. NULL points are left out.
    """
    side = F.lit(max(TILE_RADII * float(radius_m), TILE_M))
    reach = F.lit(float(radius_m) * (1.0 + 1e-9) + 1e-3)
    xyz = dict(zip("xyz", unit_xyz(F.col(point))))
    tiles = points.where(F.col(point).isNotNull())
    for a, at in xyz.items():
        steps = F.sequence(F.floor((at - reach) / side), F.floor((at + reach) / side))
        tiles = tiles.withColumn(f"_t{a}", F.explode(steps))
    x, y, z = (F.col(f"_t{a}") + F.lit(2**20) for a in "xyz")
    own = [F.floor(at / side) == F.col(f"_t{a}") for a, at in xyz.items()]
    return tiles.select(
        *points.columns,
        (x * F.lit(2**42) + y * F.lit(2**21) + z).alias("_tile"),
        (own[0] & own[1] & own[2]).cast("int").alias("_own"),
    )


def close_pairs(points: DataFrame, point: str, radius_m: float, by: Sequence[str] = ()) -> DataFrame:
    """Every ordered pair of rows at most ``radius_m`` apart and equal in ``by``; each row meets itself.

    The second row's columns have the prefix ``_o_``. Rows are dealt out once, by ``by`` and
    tile. A pair is found in its first row's own ``_tile``, so sums by ``by``, ``_tile`` and
    that row need no other exchange.
    """
    by = list(by)
    rest = [c for c in points.columns if c not in by]
    dealt = _with_xyz(with_near_tiles(points, point, radius_m).repartition(*by, "_tile"), point, "_k")
    other = dealt.select(*by, "_tile", *[F.col(c).alias(f"_o_{c}") for c in dealt.columns if c not in (*by, "_tile")])
    apart = _squares(*[F.col(f"_k{a}") - F.col(f"_o__k{a}") for a in "xyz"])
    # Naming both sides' flags keeps the sides alike, so that one exchange serves both.
    first_at_home = F.col("_own") * 2 + F.col("_o__own") >= 2
    met = dealt.join(other, [*by, "_tile"]).where(first_at_home & (apart <= F.lit(chord_bound(radius_m))))
    met = met.where(distance_m(F.col(point), F.col(f"_o_{point}")) <= radius_m)
    return met.select(*by, "_tile", *rest, *[f"_o_{c}" for c in rest])


def distance_pairs(
    left: DataFrame, right: DataFrame, left_point: str, right_point: str, distance_col: str = "distance_m"
) -> DataFrame:
    """All pairs of two inputs with their distance; NULL points give a NULL distance.

    The output is the full product, so use this only when every pair is wanted.
    """
    pairs = left.crossJoin(right)
    return pairs.withColumn(distance_col, distance_m(F.col(left_point), F.col(right_point)))


# Bits by which the cubes of the nearest search shrink from level to level, and the side of the
# finest. The coarsest are 512 km wide, so the whole globe has fewer than two thousand.
LEVEL_BITS = (8, 4, 0)
FINEST_M = 2000.0


def _cube_ids(prefix: str) -> dict[str, Column]:
    """One number for the cube of each level that holds a 3-D position."""
    steps = [F.floor(F.col(f"{prefix}{a}") / F.lit(FINEST_M)).cast("long") + F.lit(4096) for a in "xyz"]
    return {
        f"_i{level}": F.shiftright(steps[0], bits) * F.lit(2**26) + F.shiftright(steps[1], bits) * F.lit(2**13) + F.shiftright(steps[2], bits)
        for level, bits in enumerate(LEVEL_BITS)
    }


def _with_xyz(df: DataFrame, point: str, prefix: str) -> DataFrame:
    return df.withColumns({f"{prefix}{a}": c for a, c in zip("xyz", unit_xyz(F.col(point)))})


def _squares(*terms: Column) -> Column:
    return terms[0] * terms[0] + terms[1] * terms[1] + terms[2] * terms[2]


def _closest(found: DataFrame, groups: Sequence[str], near: Column, far: Column) -> DataFrame:
    """Drop what is certainly farther from a group than something else that it has found."""
    bounds = found.withColumns({"_near": near, "_far": far})
    bounds = bounds.withColumn("_least", F.min("_far").over(Window.partitionBy(*groups)))
    # The slack covers rounding; what passes is measured exactly later.
    return bounds.where(F.col("_near") <= F.col("_least") * (1 + 1e-9) + 1e-3).drop("_near", "_far", "_least")


def nearest_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    q_point: str,
    c_point: str,
    groups: Sequence[str],
    match_cols: Sequence[str] = (),
    distance_col: str = "_d",
) -> DataFrame:
    """Pairs among which are each query group's nearest candidate and all that tie with it.

    Queries equal in ``groups`` belong together; ``match_cols`` must be equal on both sides
    and be among the groups. Candidates may lie anywhere on the globe. The search goes through
    nested cubes that hold candidates. In each level a group keeps only cubes that may hold
    something nearer than a point already known in another, so it meets few points in the
    end, however many there are. Null points pair with nothing.
    """
    m = list(match_cols)
    c = _with_xyz(candidates.where(F.col(c_point).isNotNull()), c_point, "_k").withColumns(_cube_ids("_k"))
    ids = [f"_i{level}" for level in range(len(LEVEL_BITS))]
    found = _with_xyz(queries.where(F.col(q_point).isNotNull()), q_point, "_q")
    for level in range(len(LEVEL_BITS)):
        keys = m + ids[max(0, level - 1) : level + 1]
        box = [f(f"_k{a}").alias(f"_{n}{a}") for a in "xyz" for n, f in (("lo", F.min), ("hi", F.max))]
        boxes = c.groupBy(*keys).agg(*box, F.min(F.struct("_kx", "_ky", "_kz")).alias("_some"))
        on = m + ids[level - 1 : level] if level else m
        # Without anything to match, all groups look at all of the few coarsest cubes.
        found = (found.join(boxes, on) if on else found.crossJoin(boxes)).drop(*ids[: max(0, level)])
        outside = [F.greatest(F.col(f"_lo{a}") - F.col(f"_q{a}"), F.col(f"_q{a}") - F.col(f"_hi{a}"), F.lit(0.0)) for a in "xyz"]
        some = [F.col(f"_some._k{a}") - F.col(f"_q{a}") for a in "xyz"]
        found = _closest(found, groups, _squares(*outside), _squares(*some))
        found = found.drop("_some", *[f"_{n}{a}" for a in "xyz" for n in ("lo", "hi")])
    pairs = found.join(c.drop(*ids[:-1]), m + ids[-1:]).drop(ids[-1])
    apart = _squares(*[F.col(f"_q{a}") - F.col(f"_k{a}") for a in "xyz"])
    pairs = _closest(pairs, groups, apart, apart).drop(*[f"_{p}{a}" for p in "qk" for a in "xyz"])
    return pairs.withColumn(distance_col, distance_m(F.col(q_point), F.col(c_point)))


# Side in metres of the cubes by which places look up taxis, and how sure a place's reach makes
# it to hold a taxi: the chance that a snapshot has none there is about exp(-SURE).
CUBE_M, SURE = 500.0, 12.0


def _cube(prefix: str) -> Column:
    """One number for the cube of side ``CUBE_M`` that holds a 3-D position."""
    x, y, z = (F.floor(F.col(f"{prefix}{a}") / F.lit(CUBE_M)).cast("long") + F.lit(2**15) for a in "xyz")
    return x * F.lit(2**32) + y * F.lit(2**16) + z


def _cubes_in_reach(spots: DataFrame, taxis: DataFrame, snapshot: Sequence[str], radius_m: float) -> DataFrame:
    """The ``_cube``s in which each spot of a site looks for taxis: all that touch its site's reach.

    The reach, whose square is ``_r2``, is ``radius_m`` or as much more as it takes to find a
    taxi in nearly every snapshot. This depends on where taxis have been, not on how many.
    """
    corners = [f(f"_k{a}").alias(f"_{n}{a}") for a in "xyz" for n, f in (("lo", F.min), ("hi", F.max))]
    snapshots = F.approx_count_distinct(F.struct(*snapshot))
    seen = taxis.groupBy("_cube").agg(snapshots.alias("_seen"), *corners)
    share = F.least(F.col("_seen") / taxis.agg(snapshots).scalar(), F.lit(0.999))
    cubes = materialize(seen.withColumn("_sure", -F.log(1 - share)), "cubes")

    least, pairs = chord_bound(radius_m), spots.crossJoin(cubes)
    far = _squares(*[F.greatest(F.col(f"_q{a}") - F.col(f"_lo{a}"), F.col(f"_hi{a}") - F.col(f"_q{a}")) for a in "xyz"])
    # Reaches grow in steps that double the square.
    step = F.greatest(F.ceil(F.log2(far / F.lit(least))), F.lit(0)).cast("int").alias("_step")
    sums = pairs.groupBy("_site", "_pp", step).agg(F.sum("_sure").alias("_sure"))
    so_far = F.sum("_sure").over(Window.partitionBy("_site", "_pp").orderBy("_step"))
    enough = sums.withColumn("_so_far", so_far).where(F.col("_so_far") >= SURE)
    reach = enough.groupBy("_site", "_pp").agg(F.min("_step").alias("_step")).groupBy("_site").agg(F.max("_step").alias("_step"))
    r2 = F.lit(least) * F.pow(F.lit(2.0), F.coalesce("_step", F.lit(0)))
    outside = [F.greatest(F.col(f"_lo{a}") - F.col(f"_q{a}"), F.col(f"_q{a}") - F.col(f"_hi{a}"), F.lit(0.0)) for a in "xyz"]
    reached = spots.join(reach, "_site", "left").withColumn("_r2", r2).crossJoin(cubes).where(_squares(*outside) <= F.col("_r2"))
    return materialize(reached.select(*spots.columns, "_r2", "_cube"), "reach")


def location_counts(
    places: DataFrame,
    positions: DataFrame,
    group_cols: Sequence[str],
    radii: Sequence[float] = (100.0, 500.0, 1000.0),
    place_point: str = "location_coords",
    taxi_point: str = "taxi_coords",
    snapshot_col: str = "timestamp_sgt",
    match_cols: Sequence[str] = (),
    times_col: str | None = None,
) -> DataFrame:
    """Per snapshot and place group: pairs within each radius, nearest distance, total.

    Semantics follow a cross join of place rows with the snapshot's position rows,
    grouped by ``group_cols`` (NULLs equal): ``_n{i}`` counts pairs within ``radii[i]``,
    ``_dmin`` is the least pair distance (not capped at the radii), ``_total`` counts
    pairs with a non-NULL taxi point, and ``_point`` is a point of the group. Every
    snapshot with a non-NULL time gets a row for every group.

    The work avoids that product. Places with the same points share one site, and each site
    knows the few cubes in which it looks for taxis, so positions meet the sites where they
    are stored and are summed there; only sums are shuffled. Sites whose reach holds no taxi
    in a snapshot go on to the nearest search. ``match_cols`` restrict pairs to places and
    positions with equal values there (for example a register version). ``times_col`` says how
    many equal positions a row stands for, one without it.
    """
    radii = sorted({float(r) for r in radii})
    if not radii or radii[0] <= 0:
        raise ValueError("radii must be positive")
    m = list(match_cols)
    group_cols = list(group_cols)
    s = snapshot_col

    # A group's distinct points with their multiplicity make its site.
    pts = places.groupBy(*m, *group_cols, F.col(place_point).alias("_pp")).agg(F.count(F.lit(1)).alias("_m"))
    groups = pts.groupBy(*m, *group_cols).agg(
        F.sum("_m").alias("_rows"),
        F.min("_pp").alias("_point"),
        F.array_sort(F.collect_list(F.struct("_pp", "_m"))).alias("_spots"),
    )
    groups = materialize(groups, "places")
    sites = materialize(groups.select("_spots").distinct().withColumn("_site", F.monotonically_increasing_id()), "sites")
    groups = groups.join(sites, "_spots").drop("_spots")
    spots = sites.select("_site", F.explode("_spots").alias("_s")).select("_site", "_s.*").where("_pp.lon + _pp.lat is not null")
    spots = _with_xyz(spots, "_pp", "_q")

    times = F.col(times_col) if times_col else F.lit(1)
    stored = positions.where(F.col(s).isNotNull()).select(*m, s, F.col(taxi_point).alias("_tp"), times.alias("_w"))
    stored = materialize(stored, "positions")
    # NULL points count here, so that snapshots whose points are all NULL have rows too.
    totals = stored.groupBy(*m, s).agg(F.sum(F.when(F.col("_tp").isNotNull(), F.col("_w")).otherwise(0)).alias("_nonnull"))
    taxis = _with_xyz(stored.where("_tp.lon + _tp.lat is not null"), "_tp", "_k").withColumn("_cube", _cube("_k"))

    met = taxis.join(_cubes_in_reach(spots, taxis, [*m, s], radii[-1]), "_cube")
    met = met.where(_squares(*[F.col(f"_q{a}") - F.col(f"_k{a}") for a in "xyz"]) <= F.col("_r2"))
    near = met.withColumn("_d", distance_m(F.col("_pp"), F.col("_tp"))).groupBy(*m, s, "_site").agg(
        *[
            F.sum(F.when(F.col("_d") <= r, F.col("_w") * F.col("_m")).otherwise(0)).alias(f"_n{i}")
            for i, r in enumerate(radii)
        ],
        F.min("_d").alias("_dnear"),
    )
    # Each snapshot with each site is the result; what comes later only adds columns.
    keys = groups.select(*m, "_site").distinct()
    base = totals.join(keys, m) if m else totals.crossJoin(keys)
    counted = materialize(base.join(near, m + [s, "_site"], "left"), "near-counts")

    alone = counted.where(F.col("_dnear").isNull() & (F.col("_nonnull") > 0)).select(*m, s, "_site")
    # Sites without any point never find a taxi.
    alone = materialize(alone.join(spots.select("_site").distinct(), "_site", "left_semi"), "alone")
    others = taxis.join(alone.select(*m, s).distinct(), m + [s], "left_semi").select(*m, s, "_tp").distinct()
    far = nearest_pairs(
        alone.join(spots.select("_site", "_pp"), "_site"),
        materialize(others, "far-taxis"),
        "_pp",
        "_tp",
        groups=m + [s, "_site"],
        match_cols=m + [s],
    )
    far = materialize(far.groupBy(*m, s, "_site").agg(F.min("_d").alias("_dfar")), "far")

    out = counted.join(far, m + [s, "_site"], "left").join(groups, m + ["_site"])
    cols = {f"_n{i}": F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("long") for i in range(len(radii))}
    cols["_dmin"] = F.coalesce(F.col("_dnear"), F.col("_dfar"))
    cols["_total"] = (F.col("_rows") * F.col("_nonnull")).cast("long")
    return out.withColumns(cols).drop("_dnear", "_dfar", "_site", "_rows", "_nonnull")


def top1(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each partition under ``order``; Catalyst plans it as a group limit."""
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
