"""Station usage, energy cost, clusters and history against plain Python versions, on made-up events."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from helpers import station, stations_df

from evdemand.operators import clusters, energy, history, spatial, usage
from evdemand.plans.warehouse import Warehouse

START, MINUTE, SLOT = dt.datetime(2026, 7, 4, 20), dt.timedelta(minutes=1), dt.timedelta(minutes=15)
EVENTS = ("station_id string, session_id string, event_type string, event_timestamp timestamp_ntz, "
          "energy_kwh_cumulative double, power_kw double")


def made_up_events():
    """Sessions of minutes to days, silent ones, ones without start or end, shared instants and events of no session."""
    rng, rows = random.Random(11), []
    for k in range(160):
        at, name = START + rng.randrange(4000) * MINUTE + dt.timedelta(microseconds=rng.randrange(3) * 333_333), f"s{k % 150}"
        place, length = rng.choice("AAAB?"), rng.choice([1, 20, 45, 90, 300, 2900])
        beats = [at + m * MINUTE for m in range(5, length, rng.choice([5, 15, 16, 400]))]
        events = [(at, "SESSION_START"), *((b, "HEARTBEAT") for b in beats), (at + length * MINUTE, "SESSION_END")]
        for n, (when, kind) in enumerate(events[rng.random() < 0.1:len(events) - (rng.random() < 0.1)]):
            rows.append((place, name, kind, when, rng.choice([None, n * 1.5, n * 1.4]), rng.choice([None, 7.0, rng.uniform(0, 50)])))
    rows += [("A", None, "HEARTBEAT", START + 77 * MINUTE, 1.0, 1.0), ("A", "s1", "session_end", START, 1.0, 1.0)]
    return list({(r[0], r[1], r[2], r[3]): r for r in rows}.values())


@pytest.fixture(scope="module")
def rows():
    return made_up_events()


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, EVENTS).persist()


@pytest.fixture(scope="module")
def register(spark):
    return stations_df(spark, [station("A", conn=3), station("B", conn=None, zone="Z2")])


def test_energy_cost_takes_the_latest_price_within_an_hour(spark, events, register, rows):
    rng = random.Random(3)
    prices = {(z, START + m * MINUTE): rng.choice([None, 0.1, 0.2, -0.05]) for z in ("Z1", "Z2")
              for m in range(-30, 7000, 25) if rng.random() < 0.5}
    table = spark.createDataFrame([(*k, v) for k, v in prices.items()],
                                  "zone_id string, pricing_timestamp timestamp_ntz, price_per_kwh_usd double")
    spans = defaultdict(list)
    for place, name, kind, when, value, _ in rows:
        if name and kind in energy.EVENT_ORDER:
            spans[name, place].append((when, energy.EVENT_ORDER.index(kind), value))
    sessions = {k: (min(v)[0], max(v)[0] - 10 * MINUTE) for k, v in spans.items()}
    facts = spark.createDataFrame([(*k, *v, 1.0) for k, v in sessions.items()], "session_id string, station_id string, "
                                  "session_start timestamp_ntz, session_end timestamp_ntz, estimated_revenue double")
    got = {(r.session_id, r.station_id): r for r in energy.session_energy_cost(events, facts, register, table).collect()}
    assert set(got) == set(sessions)
    for (name, place), (start, stop) in sessions.items():
        since, before, total, unpriced, cost = start, 0.0, 0.0, 0.0, 0.0
        for when, _, value in sorted(x for x in spans[name, place] if x[2] is not None and start <= x[0] <= stop):
            zone, step = {"A": "Z1", "B": "Z2"}.get(place), value - before
            usable = [t for z, t in prices if z == zone and since - 60 * MINUTE <= t <= since]
            price = prices[zone, max(usable)] if usable else None
            total, since, before = total + step, when, value
            unpriced, cost = (unpriced + step, cost) if price is None else (unpriced, cost + step * price)
        r = got[name, place]
        assert [r.energy_kwh, r.unpriced_kwh, r.energy_cost] == pytest.approx([total, unpriced, cost], abs=1e-9)


def test_usage_of_any_days_comes_from_daily_summaries(events, register, rows):
    summaries = usage.daily_usage(events).persist()
    assert summaries.count() == summaries.select("station_id", "day").distinct().count()
    groups = defaultdict(list)
    for place, name, kind, when, _, power in rows:
        if name and kind in ("SESSION_START", "HEARTBEAT"):
            monday = when.date() - dt.timedelta(days=when.weekday())
            groups[{"A": "Z1", "B": "Z2"}.get(place), monday].append((name, power))
    got = {(r.utility_zone, r.week_start): r for r in usage.zone_weeks(summaries, register).collect()}
    assert set(got) == set(groups)
    for key, own in groups.items():
        names, power = {n for n, _ in own}, sorted(p for _, p in own if p is not None)
        assert got[key].events == len(own) and abs(got[key].sessions_estimate - len(names)) <= max(1, 0.03 * len(names))
        for q, value in ((0.5, got[key].power_p50), (0.9, got[key].power_p90)):
            ranks = [k for k, p in enumerate(power, 1) if p == value]
            assert min(abs(k - q * len(power)) for k in ranks) <= max(1, 0.02 * len(power))


def test_clusters_equal_a_plain_search(spark):
    rng = random.Random(8)
    # A long chain of near stations, a dense spot, a pair and loners.
    places = {f"c{(7 * k) % 60:02}": (42 + 0.012 * k, -71.0) for k in range(60)}
    places |= {f"d{k}": (45 + rng.uniform(0, 0.04), -71 + rng.uniform(0, 0.04)) for k in range(25)}
    places |= {"x": (50, 0), "y": (50, 0), "z": (-80, 170)}
    register = stations_df(spark, [station(s, lat=float(a), lon=float(b)) for s, (a, b) in places.items()])
    near = defaultdict(dict)
    for r in spatial.candidate_pairs(register, 3.0).collect():
        near[r.focal_station_id][r.neighbor_station_id] = r._distance
    cores = {s for s in places if len(near[s]) >= 4}
    home = {}
    for s in sorted(cores):
        reached = [s] if s not in home else []
        while reached:
            here = reached.pop()
            home[here] = s
            reached += [n for n in near[here] if n in cores and n not in home]
    for s in set(places) - cores:
        options = [(d, n) for n, d in near[s].items() if n in cores]
        home[s] = home[min(options)[1]] if options else None
    members = Warehouse(spark).overwrite("members", clusters.cluster_members(register, Warehouse(spark).overwrite))
    assert {r.station_id: (r.is_core, r.cluster_id) for r in members.collect()} == {s: (s in cores, home[s]) for s in places}
    assert len({c for c in home.values() if c}) >= 2 and max(map(list(home.values()).count, cores)) >= 58

    util = {(s, START + k * SLOT): rng.choice([None, 79.9, 80.0, 95.0]) for s in places for k in range(6) if rng.random() < 0.8}
    table = spark.createDataFrame([(*k, v) for k, v in util.items()], "station_id string, timestamp_15min timestamp_ntz, utilization_pct double")
    for r in clusters.cluster_saturation(members, table).collect():
        if r.cluster_id is None:
            assert (r.cluster_stations, r.peak_saturation, r.peak_at) == (None, None, None)
            continue
        own = [s for s in places if home[s] == r.cluster_id]
        shares = [(-sum((util.get((s, START + k * SLOT)) or 0) >= 80 for s in own) / len(own), START + k * SLOT) for k in range(6)]
        assert (r.cluster_stations, -r.peak_saturation, r.peak_at) == (len(own), *min(shares))


def test_history_keeps_every_version(spark):
    days = [dt.date(2026, 1, 1), dt.date(2026, 7, 5), dt.date(2026, 7, 7)]
    capacities = [{"same": 1.0, "grows": 1.0, "leaves": 1.0, "returns": 1.0, "null": None},
                  {"same": 1.0, "grows": 2.0, "leaves": 1.0, "null": None, "new": 5.0},
                  {"same": 1.0, "grows": 2.0, "returns": 1.0, "null": 3.0, "new": 5.0}]
    registers = [stations_df(spark, [station(s, cap=c) for s, c in day.items()]) for day in capacities]
    store, keys = Warehouse(spark), ["station_id", "valid_from"]
    stored = store.overwrite("history", history.first_versions(registers[0], days[0]), "valid_from")
    for day, register in [*zip(days[1:], registers[1:], strict=True), (days[2], registers[2])]:  # the last one twice
        stored = store.merge("history", history.register_changes(stored, register, "station_id", day), keys, "valid_from")
    a, b, c, end = *days, history.FOREVER
    assert {(r.station_id, r.valid_from, r.valid_to, r.max_capacity_kw) for r in stored.collect()} == {
        ("same", a, end, 1.0), ("grows", a, b, 1.0), ("grows", b, end, 2.0), ("leaves", a, c, 1.0), ("returns", a, b, 1.0),
        ("returns", c, end, 1.0), ("null", a, c, None), ("null", c, end, 3.0), ("new", b, end, 5.0)}
    assert stored.where("is_current <> (valid_to = DATE'9999-12-31')").isEmpty()
    with pytest.raises(ValueError):
        history.register_changes(stored, registers[1], "station_id", days[1])
    starts = [("grows", dt.datetime(2026, 7, 4, 23, 59)), ("grows", dt.datetime(2026, 7, 5)), ("returns", dt.datetime(2026, 7, 6))]
    sessions = spark.createDataFrame(starts, "station_id string, session_start timestamp_ntz")
    counts = {(r.station_id, r.valid_from): r.sessions for r in history.version_sessions(stored, sessions).collect()}
    assert {k: n for k, n in counts.items() if n} == {("grows", a): 1, ("grows", b): 1} and len(counts) == 9


def test_medians_of_nothing_are_null(spark, register):
    silent = spark.createDataFrame([("A", "s", "HEARTBEAT", START, None, None)], EVENTS)
    row = usage.zone_weeks(usage.daily_usage(silent), register).first()
    assert (row.events, row.sessions_estimate, row.power_p50, row.power_p90) == (1, 1, None, None)
