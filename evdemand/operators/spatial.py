"""Neighbour graph and neighbour demand features.

Pairs within the radius are found with a grid join instead of a cross join:
each station maps to a point on a sphere of Earth's radius, and space is cut
into cubes whose side is the radius. A chord is never longer than its arc, so
two stations within the radius lie in the same or adjacent cubes. One side
is expanded to its 27 surrounding cubes, the other keeps its own, and an
equi-join on the cube id plus the exact haversine filter yields every pair
exactly once, whatever the location (poles and the antimeridian included).
Candidate pairs stay within a constant factor of the true pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evdemand.functions.columns import EARTH_RADIUS_KM, epoch_micros, from_epoch_micros, haversine_km, round_half_away

PAIR_COLUMNS = [
    "focal_station_id",
    "neighbor_station_id",
    "neighbor_capacity_kw",
    "neighbor_connectors",
    "distance_km",
    "neighbor_rank",
]

SPATIAL_FEATURES = [
    "nearby_avg_utilization",
    "nearby_weighted_avg_utilization",
    "nearby_station_count",
    "nearby_available_capacity_kw",
    "nearby_max_utilization",
    "cluster_saturation_pct",
    "nearest_neighbor_km",
    "isolation_score",
]

# Values a station slot takes when no neighbour reported in that slot.
SPATIAL_DEFAULTS = {
    "nearby_avg_utilization": 0.0,
    "nearby_weighted_avg_utilization": 0.0,
    "nearby_station_count": 0,
    "nearby_available_capacity_kw": 0.0,
    "nearby_max_utilization": 0.0,
    "cluster_saturation_pct": 0.0,
    "nearest_neighbor_km": 999.9,
    "isolation_score": 1.0,
}

# Columns that name a cube of the grid.
CELL = ["cx", "cy", "cz"]


def _cells(stations: DataFrame, radius_km: float) -> DataFrame:
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    r = F.lit(EARTH_RADIUS_KM)
    side = F.lit(float(radius_km))
    return stations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id",
        "latitude",
        "longitude",
        "max_capacity_kw",
        "total_connectors",
        F.floor(r * F.cos(lat) * F.cos(lon) / side).alias("cx"),
        F.floor(r * F.cos(lat) * F.sin(lon) / side).alias("cy"),
        F.floor(r * F.sin(lat) / side).alias("cz"),
    )


def _surrounding_cells(cells: DataFrame) -> DataFrame:
    """Each row once for its own cell and once for each of the 26 around it; ``is_own`` tells them apart."""
    offsets = F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
            for dx, dy, dz in itertools.product((-1, 0, 1), repeat=3)
        ]
    )
    return cells.withColumn("_o", F.explode(offsets)).select(
        *[c for c in cells.columns if c not in CELL],
        (F.col("cx") + F.col("_o.dx")).alias("cx"),
        (F.col("cy") + F.col("_o.dy")).alias("cy"),
        (F.col("cz") + F.col("_o.dz")).alias("cz"),
        ((F.col("_o.dx") == 0) & (F.col("_o.dy") == 0) & (F.col("_o.dz") == 0)).alias("is_own"),
    )


def candidate_pairs(stations: DataFrame, radius_km: float = 3.0) -> DataFrame:
    """Ordered pairs of different stations with their unrounded distance,
    restricted to the radius."""
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    cells = _cells(stations, radius_km)
    focal = _surrounding_cells(cells.select(
        F.col("station_id").alias("focal_station_id"),
        F.col("latitude").alias("_lat1"),
        F.col("longitude").alias("_lon1"),
        *CELL,
    )).drop("is_own")
    neighbour = cells.select(
        F.col("station_id").alias("neighbor_station_id"),
        F.col("latitude").alias("_lat2"),
        F.col("longitude").alias("_lon2"),
        F.col("max_capacity_kw").alias("neighbor_capacity_kw"),
        F.col("total_connectors").alias("neighbor_connectors"),
        "cx",
        "cy",
        "cz",
    )
    # Stations are small and their pairs many: dealt by size, one task would compare them all.
    tasks = 4 * stations.sparkSession.sparkContext.defaultParallelism
    joined = focal.repartition(tasks, *CELL).join(neighbour.repartition(tasks, *CELL), CELL, "inner").filter(
        F.col("focal_station_id") != F.col("neighbor_station_id")
    )
    dist = haversine_km(F.col("_lat1"), F.col("_lon1"), F.col("_lat2"), F.col("_lon2"))
    return joined.select(
        "focal_station_id",
        "neighbor_station_id",
        "neighbor_capacity_kw",
        "neighbor_connectors",
        dist.alias("_distance"),
    ).filter(F.col("_distance") <= F.lit(float(radius_km)))


def station_pairs(stations: DataFrame, radius_km: float = 3.0) -> DataFrame:
    """Every ordered pair within ``radius_km``, distance rounded to 3 places and
    neighbours ranked by unrounded distance (ties by neighbour id)."""
    pairs = candidate_pairs(stations, radius_km)
    w = Window.partitionBy("focal_station_id").orderBy("_distance", "neighbor_station_id")
    return pairs.select(
        "focal_station_id",
        "neighbor_station_id",
        "neighbor_capacity_kw",
        F.col("neighbor_connectors").cast("int").alias("neighbor_connectors"),
        round_half_away("_distance", 3).alias("distance_km"),
        F.row_number().over(w).cast("int").alias("neighbor_rank"),
    )


def neighbor_aggregates(util: DataFrame, pairs: DataFrame, saturation_threshold: float = 80.0) -> DataFrame:
    """Aggregates over the neighbours of each focal station that reported in a slot.

    Neighbour slot rows are fanned out along the edges and aggregated by
    (focal, slot) with a partial aggregate, so the shuffle carries one
    partial row per (focal, slot) and map task rather than one per edge.
    """
    nb = util.select(
        F.col("station_id").alias("neighbor_station_id"),
        "timestamp_15min",
        F.col("utilization_pct").alias("_u"),
        F.col("available_connectors").alias("_free"),
    )
    edges = pairs.select(
        "focal_station_id",
        "neighbor_station_id",
        F.col("neighbor_capacity_kw").alias("_cap"),
        F.col("distance_km").alias("_d"),
    )
    fan = nb.join(edges, "neighbor_station_id", "inner")
    w = F.lit(1.0) / (F.col("_d") + F.lit(0.1))
    return fan.groupBy(F.col("focal_station_id").alias("station_id"), "timestamp_15min").agg(
        F.avg("_u").alias("nearby_avg_utilization"),
        F.sum(F.col("_u") * w).alias("_uw"),
        F.sum(w).alias("_w"),
        F.count(F.lit(1)).alias("nearby_station_count"),
        F.sum(F.col("_free") * F.col("_cap") * (F.lit(1.0) - F.col("_u") / F.lit(100.0))).alias(
            "nearby_available_capacity_kw"
        ),
        F.max("_u").alias("nearby_max_utilization"),
        F.count_if(F.col("_u") >= F.lit(float(saturation_threshold))).alias("_hot"),
        F.min("_d").alias("nearest_neighbor_km"),
    )


#: Distances that are held at once while a slot's stations are compared (8 MB).
_BLOCK = 1_000_000

_LOADS_NEARBY = (
    "station_id string, _slot long, own_utilization_pct double, own_power_kw double, nearby_avg_utilization double, "
    "_uw double, _w double, nearby_station_count long, nearby_available_capacity_kw double, "
    "nearby_max_utilization double, _hot long, nearest_neighbor_km double"
)


def _loads_nearby(rows: pd.DataFrame, radius_km: float, saturation_threshold: float) -> pd.DataFrame:
    """For each of a cell's own rows, the same aggregates as in ``neighbor_aggregates`` over the rows of its slot.

    Rows come sorted by slot, and within it by falling utilization, so the first neighbour has the highest.
    """
    rows = rows.sort_values(["_slot", "_u"], ascending=[True, False], na_position="last", ignore_index=True)
    slots, place = rows["_slot"].to_numpy(), rows[["_x", "_y", "_z"]].to_numpy()
    station, own = pd.factorize(rows["station_id"])[0], np.flatnonzero(rows["is_own"])
    u, spare = rows["_u"].to_numpy(), rows["_spare"].to_numpy()
    known, told = ~np.isnan(u), ~np.isnan(spare)
    values = np.column_stack([np.ones(len(u)), known, np.where(known, u, 0), told, np.where(told, spare, 0),
                              known & (u >= saturation_threshold)]).astype(float)
    out = np.full((len(own), 9), np.nan)
    at = 0
    while at < len(own):
        lo, hi = np.searchsorted(slots, slots[own[at]], "left"), np.searchsorted(slots, slots[own[at]], "right")
        end = min(np.searchsorted(own, hi), at + max(1, _BLOCK // (hi - lo)))
        focal, v = own[at:end], values[lo:hi]
        chord = np.sqrt(sum((place[focal, None, i] - place[None, lo:hi, i]) ** 2 for i in range(3)))
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_KM), 1))
        near = (km <= radius_km) & (station[focal, None] != station[None, lo:hi])
        km = np.floor(km * 1000 + 0.5) / 1000
        weights = near / (km + 0.1)
        n, n_known, total, n_told, free, hot = (near.astype(float) @ v).T
        highest = np.where(n_known > 0, u[lo + near.argmax(axis=1)], np.nan)
        with np.errstate(invalid="ignore", divide="ignore"):
            out[at:end] = np.column_stack([
                total / n_known, np.where(n_known > 0, weights @ v[:, 2], np.nan), weights.sum(axis=1), n,
                np.where(n_told > 0, free, np.nan), highest, hot, np.where(near, km, np.inf).min(axis=1), n > 0])
        at = end
    found = out[:, 8] > 0
    mine, out = rows.iloc[own[found]], out[found]
    return pd.DataFrame({
        "station_id": mine["station_id"].to_numpy(), "_slot": mine["_slot"].to_numpy(), "own_utilization_pct": mine["_u"].to_numpy(),
        "own_power_kw": mine["_power"].to_numpy(), "nearby_avg_utilization": out[:, 0], "_uw": out[:, 1], "_w": out[:, 2],
        "nearby_station_count": out[:, 3].astype("int64"), "nearby_available_capacity_kw": out[:, 4],
        "nearby_max_utilization": out[:, 5], "_hot": out[:, 6].astype("int64"), "nearest_neighbor_km": out[:, 7]})


def loads_by_place(util: DataFrame, stations: DataFrame, radius_km: float, saturation_threshold: float = 80.0) -> DataFrame:
    """Each station slot with the aggregates over its neighbours, found by place instead of from a table of pairs.

    Where stations stand close, pairs grow with the square of their number, and so would a shuffle along them. Here a
    station's day of slots only goes, as one row, to the occupied cells around it. Each cell compares its own slots with
    those, day by day.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    lat, lon, r = F.radians("latitude"), F.radians("longitude"), F.lit(EARTH_RADIUS_KM)
    cells = _cells(stations, radius_km)
    places = cells.select(
        "station_id", F.col("max_capacity_kw").alias("_cap"), *CELL, (r * F.cos(lat) * F.cos(lon)).alias("_x"),
        (r * F.cos(lat) * F.sin(lon)).alias("_y"), (r * F.sin(lat)).alias("_z"))
    reached = _surrounding_cells(places).join(cells.select(*CELL).distinct(), CELL, "left_semi")
    station_days = util.where("timestamp_15min is not null").groupBy("station_id", F.to_date("timestamp_15min").alias("_day")).agg(
        F.collect_list(F.struct(
            epoch_micros("timestamp_15min").alias("slot"), F.col("utilization_pct").alias("u"),
            F.col("available_connectors").alias("free"), F.col("total_power_kw").alias("power"))).alias("_s"))
    sent = station_days.join(reached, "station_id").select(
        *CELL, "_day", F.when(F.col("is_own"), F.col("station_id")).alias("station_id"), "is_own", "_x", "_y", "_z", "_cap",
        F.col("_s.slot").alias("_slot"), F.col("_s.u").alias("_u"), F.col("_s.free").alias("_free"),
        F.when(F.col("is_own"), F.col("_s.power")).otherwise(F.array().cast("array<double>")).alias("_power"))
    place = [*CELL, "_day", "station_id", "is_own", "_x", "_y", "_z"]
    rows = sent.repartition(*CELL, "_day").select(*place, "_cap", F.inline(F.arrays_zip("_slot", "_u", "_free", "_power"))).select(
        *place, "_slot", "_u", (F.col("_free") * F.col("_cap") * (F.lit(1.0) - F.col("_u") / F.lit(100.0))).alias("_spare"), "_power")
    found = rows.groupBy(*CELL, "_day").applyInPandas(
        lambda group: _loads_nearby(group, radius_km, saturation_threshold), _LOADS_NEARBY)
    return found.withColumn("timestamp_15min", from_epoch_micros(F.col("_slot")))


def spatial_demand_features(util: DataFrame, pairs: DataFrame | None = None, saturation_threshold: float = 80.0,
                            stations: DataFrame | None = None, radius_km: float = 3.0) -> DataFrame:
    """Per focal station slot with at least one reporting neighbour: mean,
    inverse-distance weighted mean, count, spare capacity and maximum of the
    neighbours' utilization, cluster saturation, nearest distance and an
    isolation index.

    Neighbours are those that ``pairs`` lists or, given the register of
    ``stations``, all within the radius; only the latter suits dense networks."""
    if stations is not None:
        agg = loads_by_place(util, stations, radius_km, saturation_threshold)
    else:
        own = util.select(
            "station_id",
            "timestamp_15min",
            F.col("utilization_pct").alias("own_utilization_pct"),
            F.col("total_power_kw").alias("own_power_kw"),
        )
        agg = own.join(neighbor_aggregates(util, pairs, saturation_threshold), ["station_id", "timestamp_15min"], "inner")
    n = F.col("nearby_station_count")
    return agg.select(
        "station_id",
        "timestamp_15min",
        "own_utilization_pct",
        "own_power_kw",
        "nearby_avg_utilization",
        F.try_divide(F.col("_uw"), F.nullif(F.col("_w"), F.lit(0.0))).alias(
            "nearby_weighted_avg_utilization"
        ),
        n.cast("long").alias("nearby_station_count"),
        "nearby_available_capacity_kw",
        "nearby_max_utilization",
        (F.col("_hot").cast("double") / n.cast("double")).alias("cluster_saturation_pct"),
        "nearest_neighbor_km",
        (
            F.lit(1.0)
            / (F.lit(1.0) + F.try_divide(n.cast("double"), F.nullif(F.col("nearest_neighbor_km"), F.lit(0.0))))
        ).alias("isolation_score"),
    )


def fill_spatial_defaults(df: DataFrame) -> DataFrame:
    """Replace missing or null neighbour features by their defaults."""
    cols = []
    for c in df.columns:
        if c in SPATIAL_DEFAULTS:
            default = SPATIAL_DEFAULTS[c]
            typ = "long" if c == "nearby_station_count" else "double"
            cols.append(F.coalesce(F.col(c), F.lit(default).cast(typ)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


_SPILLOVER_COUNTS = ["saturated_slots", "saturated_rises", "other_slots", "other_rises"]
_SPILLOVER = "focal_station_id string, neighbor_station_id string, distance_km double, " + ", ".join(
    f"{c} long" for c in _SPILLOVER_COUNTS)

#: Stations on either side of a block of pairs that is counted at once.
_SIDE = 512


def _km_between(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Great-circle distance of every row of ``a`` to every row of ``b``."""
    lat1, lon1 = (a[c].to_numpy()[:, None] for c in ("latitude", "longitude"))
    lat2, lon2 = (b[c].to_numpy()[None, :] for c in ("latitude", "longitude"))
    h = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(
        np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def _slot_table(lists: pd.Series, slots: np.ndarray, values: pd.Series | None = None) -> np.ndarray:
    """A row for each list of slots and a column for each of ``slots``: how often the list has it, or the sum of its values."""
    every = np.concatenate([np.empty(0, "int64"), *lists])
    row = np.repeat(np.arange(len(lists)), lists.map(len))
    at = np.minimum(np.searchsorted(slots, every), len(slots) - 1)
    kept = slots[at] == every
    weights = None if values is None else np.concatenate([np.empty(0), *values])[kept]
    return np.bincount(row[kept] * len(slots) + at[kept], weights, len(lists) * len(slots)).reshape(len(lists), -1)


def _spillover_nearby(rows: pd.DataFrame, radius_km: float) -> Iterator[pd.DataFrame]:
    """Counts of a cell's own saturated stations with each neighbour, block by block as products of slot tables."""
    focals, nears = rows[rows["is_own"] & (rows["saturated"].map(len) > 0)], rows[rows["_rated"] > 0]
    for i in range(0, len(focals), _SIDE):
        focal = focals.iloc[i:i + _SIDE]
        slots = np.unique(np.concatenate([*focal["saturated"], *focal["other"]]))
        own = [_slot_table(focal[c], slots).astype("float32") for c in ("saturated", "other")]
        for j in range(0, len(nears), _SIDE):
            near = nears.iloc[j:j + _SIDE]
            km = _km_between(focal, near)
            f, n = np.nonzero((km <= radius_km) & (focal["station_id"].to_numpy()[:, None] != near["station_id"].to_numpy()))
            rises, unknown = ((_slot_table(near[c], slots) > 0).astype("float32").T for c in ("rises", "unknown"))
            times = focal["_listed"].to_numpy()[f] * near["_rated"].to_numpy()[n]
            counts = [c for o in own for c in (o.sum(axis=1)[f] - (o @ unknown)[f, n], (o @ rises)[f, n])]
            yield pd.DataFrame({
                "focal_station_id": focal["station_id"].to_numpy()[f], "neighbor_station_id": near["station_id"].to_numpy()[n],
                "distance_km": np.floor(km[f, n] * 1000 + 0.5) / 1000,
                **{name: c.astype("int64") * times for name, c in zip(_SPILLOVER_COUNTS, counts)}})


def _listed_places(stations: DataFrame, radius_km: float) -> DataFrame:
    """Each station's place, how often the register lists it there, and how often with a capacity: pairs count as often."""
    return _cells(stations, radius_km).where("station_id is not null").groupBy("station_id", "latitude", "longitude", *CELL).agg(
        F.count("*").alias("_listed"), F.count_if(F.col("max_capacity_kw") != 0).alias("_rated"))


def _spillover_by_place(own: DataFrame, loads: DataFrame, stations: DataFrame, radius_km: float) -> DataFrame:
    """The totals of ``neighbor_spillover`` for all stations within the radius, found by place.

    A station's slots go as one row to the occupied cells around it, so the shuffle grows with the stations and their
    slots, not with their pairs.
    """
    def slots_where(condition: Column) -> Column:
        return F.collect_list(F.when(condition, epoch_micros("_slot")))

    known = own.groupBy(F.col("focal_station_id").alias("station_id")).agg(
        slots_where(F.col("_saturated")).alias("saturated"), slots_where(~F.col("_saturated")).alias("other"))
    rise = F.col("_loads.next") > F.col("_loads.now")
    changes = loads.groupBy(F.col("neighbor_station_id").alias("station_id")).agg(
        slots_where(rise).alias("rises"), slots_where(rise.isNull()).alias("unknown"))
    places = _listed_places(stations, radius_km)
    none = F.array().cast("array<bigint>")
    series = places.join(known, "station_id", "left").join(changes, "station_id", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("saturated", "other", "rises", "unknown")})
    busy = places.join(known.where(F.size("saturated") > 0), "station_id", "left_semi").select(*CELL).distinct()
    sent = _surrounding_cells(series).join(busy, CELL, "left_semi").withColumns(
        {c: F.when(F.col("is_own"), F.col(c)).otherwise(none) for c in ("saturated", "other")})

    def count(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _spillover_nearby(pd.concat(groups, ignore_index=True), radius_km)

    found = sent.groupBy(*CELL).applyInPandas(count, _SPILLOVER)
    if places.groupBy("station_id").count().where("count > 1").isEmpty():
        return found  # pairs can be far more than their stations, so they aren't shuffled without need
    return found.groupBy("focal_station_id", "neighbor_station_id", "distance_km").agg(
        *[F.sum(c).alias(c) for c in _SPILLOVER_COUNTS])


def _level_sums_nearby(rows: pd.DataFrame, radius_km: float) -> Iterator[pd.DataFrame]:
    """The sums of ``level_sums_by_place`` for a cell's own stations, as products of distance weights and slot tables."""
    focals, nears = rows[rows["is_own"]], rows[rows["known"].map(len) + rows["unknown"].map(len) > 0]
    slots = np.unique(np.concatenate([np.empty(0, "int64"), *nears["known"], *nears["unknown"]]))
    for i in range(0, len(focals) if len(slots) else 0, _SIDE):
        focal = focals.iloc[i:i + _SIDE]
        total, reported, unknown, unknown_weight = np.zeros((4, len(focal), len(slots)))
        for j in range(0, len(nears), _SIDE):
            near = nears.iloc[j:j + _SIDE]
            km = _km_between(focal, near)
            times = ((km <= radius_km) & (focal["station_id"].to_numpy()[:, None] != near["station_id"].to_numpy())) * np.outer(
                focal["_listed"], near["_listed"]).astype(float)
            weights = times / (np.floor(km * 1000 + 0.5) / 1000 + 0.1)
            missing = _slot_table(near["unknown"], slots).astype(float)
            total += weights @ _slot_table(near["known"], slots, near["levels"])
            reported += times @ _slot_table(near["known"], slots)
            if missing.any():
                unknown += times @ missing
                unknown_weight += weights @ missing
        f, at = np.nonzero(reported + unknown)
        yield pd.DataFrame({
            "station_id": focal["station_id"].to_numpy()[f], "_slot": slots[at], "_sum": total[f, at],
            "_unknown": unknown[f, at].astype("int64"), "_unknown_weight": unknown_weight[f, at]})


def level_sums_by_place(util: DataFrame, stations: DataFrame, radius_km: float = 3.0) -> DataFrame:
    """Per station and slot, the neighbours' utilization weighted by distance and summed, with the number and the
    weight of those whose utilization is unknown. Slots in which no neighbour reported are left out.

    Like the spillover of all stations, a station's slots go as one row to the occupied cells around it.
    """
    slot, level = epoch_micros("timestamp_15min"), F.col("utilization_pct")
    series = util.groupBy("station_id").agg(
        F.collect_list(F.when(level.isNotNull(), F.struct(slot.alias("slot"), level.alias("level")))).alias("_k"),
        F.collect_list(F.when(level.isNull(), slot)).alias("unknown")).select(
        "station_id", F.col("_k.slot").alias("known"), F.col("_k.level").alias("levels"), "unknown")
    places = _listed_places(stations, radius_km)
    rows = places.join(series, "station_id", "left").withColumns(
        {c: F.coalesce(c, F.array().cast(f"array<{t}>")) for c, t in (("known", "bigint"), ("levels", "double"), ("unknown", "bigint"))})
    sent = _surrounding_cells(rows).join(places.select(*CELL).distinct(), CELL, "left_semi").where("is_own or size(known) + size(unknown) > 0")

    def add_up(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _level_sums_nearby(pd.concat(groups, ignore_index=True), radius_km)

    found = sent.groupBy(*CELL).applyInPandas(add_up, "station_id string, _slot long, _sum double, _unknown long, _unknown_weight double")
    return found.groupBy("station_id", from_epoch_micros(F.col("_slot")).alias("timestamp_15min")).agg(
        *[F.sum(c).alias(c) for c in ("_sum", "_unknown", "_unknown_weight")])


def neighbor_spillover(util: DataFrame, pairs: DataFrame | None = None, saturation_threshold: float = 80.0,
                       stations: DataFrame | None = None, radius_km: float = 3.0) -> DataFrame:
    """How often a neighbour's load rises in the slot after its focal station was saturated, and after other slots.

    A slot without a row is idle and counts as 0; a slot whose load is unknown is
    not counted, nor is the newest slot, which has no next one yet. Only pairs
    with a saturated slot are listed.

    Pairs are those that ``pairs`` lists or, given the register of ``stations``,
    all within the radius; only the latter suits dense networks.
    """
    slot, load = F.col("timestamp_15min"), F.col("utilization_pct")
    newest = util.agg(F.max(slot)).first()[0]
    own = util.where(load.isNotNull() & (slot < F.lit(newest))).select(
        F.col("station_id").alias("focal_station_id"), slot.alias("_slot"), (load >= saturation_threshold).alias("_saturated"))

    # Each row tells its slot's load, and the next load of the slot before it.
    now = F.struct(slot.alias("_slot"), F.lit(True).alias("is_now"))
    following = F.struct((slot - F.expr("INTERVAL 15 MINUTES")).alias("_slot"), F.lit(False).alias("is_now"))
    told = util.select(F.col("station_id").alias("neighbor_station_id"), load.alias("_load"),
                       F.explode(F.array(now, following)).alias("_t")).select("*", "_t.*")

    def load_when(is_now: Column) -> Column:
        return F.when(F.bool_or(is_now), F.max(F.when(is_now, F.col("_load")))).otherwise(0.0)

    loads = told.groupBy("neighbor_station_id", "_slot").agg(
        F.struct(load_when(F.col("is_now")).alias("now"), load_when(~F.col("is_now")).alias("next")).alias("_loads"))
    if stations is not None:
        totals = _spillover_by_place(own, loads, stations, radius_km)
    else:  # only slots of stations that were saturated are joined
        busy = own.where("_saturated").select("focal_station_id").distinct()
        links = pairs.where("neighbor_capacity_kw <> 0").select("focal_station_id", "neighbor_station_id", "distance_km")
        focal = own.join(links.join(busy, "focal_station_id", "left_semi"), "focal_station_id")
        both = focal.join(loads, ["neighbor_station_id", "_slot"], "left")
        rises = F.when(F.col("_loads").isNull(), False).otherwise(F.col("_loads.next") > F.col("_loads.now"))
        counted = both.withColumn("_rises", rises).where("_rises is not null")
        saturated = F.col("_saturated")
        totals = counted.groupBy("focal_station_id", "neighbor_station_id", "distance_km").agg(
            F.count_if(saturated).alias("saturated_slots"), F.count_if(saturated & F.col("_rises")).alias("saturated_rises"),
            F.count_if(~saturated).alias("other_slots"), F.count_if(~saturated & F.col("_rises")).alias("other_rises"))
    return totals.where("saturated_slots > 0").withColumns({
        "saturated_rise_rate": F.try_divide("saturated_rises", "saturated_slots"),
        "other_rise_rate": F.try_divide("other_rises", "other_slots")})
