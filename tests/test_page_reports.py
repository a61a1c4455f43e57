"""Page reports against plain calculations over the same rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hopboard.operators import overlaps
from hopboard.operators.overlaps import overlapping_groups
from hopboard.operators.paths import visit_paths
from hopboard.plans import page_reports
from hopboard.sources.tables import USER_FEED, VIEW_FEED, page_views, read_table
from tests.compare import sf_dir

FOLDERS = ["sf0.001", "odd"]
TEN, MINUTE = dt.timedelta(seconds=10), dt.timedelta(seconds=60)


def views_once(spark, data):
    return list({(r["partition"], r["offset"]): r for r in page_views(spark, data).collect()}.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_are_view_times_of_nearly_the_right_rank(spark, folder):
    groups = defaultdict(list)
    for r in views_once(spark, sf_dir(folder)):
        if r.viewtime is not None:
            groups[r.view_ts.date(), r.pageid].append(r.viewtime)
    found = {(r.day, r.pageid): r for r in page_reports.viewtime_quantiles(spark, sf_dir(folder)).collect()}
    assert found.keys() == groups.keys()
    for key, times in groups.items():
        r, times = found[key], np.array(times)
        assert r.views == len(times) and r.p50 in times and r.p95 in times and r.p50 <= r.p95
        assert (times <= r.p50).mean() >= 0.48 and (times >= r.p50).mean() >= 0.48
        assert (times <= r.p95).mean() >= 0.93 and (times >= r.p95).mean() >= 0.03


@pytest.mark.parametrize("folder", FOLDERS)
def test_surges_equal_a_search_over_every_cut(spark, folder):
    rows = page_views(spark, sf_dir(folder)).collect()
    hours = [int(r.view_ts.replace(tzinfo=dt.timezone.utc).timestamp() // 3600) for r in rows]
    first, count = min(hours), max(hours) - min(hours) + 1
    series = defaultdict(lambda: np.zeros(count))
    for r in views_once(spark, sf_dir(folder)):
        if r.pageid is not None:
            series[r.pageid][int(r.view_ts.replace(tzinfo=dt.timezone.utc).timestamp() // 3600) - first] += r.viewtime or 0
    found = {r.pageid: r for r in page_reports.page_surges(spark, sf_dir(folder)).collect()}
    changing = {p: np.log1p(np.maximum(s, 0)) for p, s in series.items() if len(set(np.maximum(s, 0))) > 1}
    assert found.keys() == changing.keys()
    for page, values in changing.items():
        apart = [values[:k].var() * k + values[k:].var() * (count - k) for k in range(1, count)]
        cut = 1 + next(i for i, a in enumerate(apart) if a <= min(apart) * (1 + 1e-9) + 1e-12)
        r = found[page]
        assert r.changed_at == dt.datetime(1970, 1, 1) + dt.timedelta(hours=first + cut)
        assert (r.level_before, r.level_after) == pytest.approx((values[:cut].mean(), values[cut:].mean()), abs=1e-9)
        assert r.clarity == pytest.approx(1 - min(apart) / (values.var() * count), abs=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_influence_solves_its_equations(spark, folder):
    users = defaultdict(list)
    for r in views_once(spark, sf_dir(folder)):
        if r.userid is not None:
            users[r.userid].append((r.view_ts, r["partition"], r["offset"], r.pageid))
    steps, pages = Counter(), {v[3] for of in users.values() for v in of if v[3] is not None}
    for of in users.values():
        of.sort(key=lambda v: v[:3])
        for a, b in zip(of, of[1:]):
            if b[0] - a[0] <= dt.timedelta(minutes=30) and None not in (a[3], b[3]) and a[3] != b[3]:
                steps[a[3], b[3]] += 1
    index = {p: i for i, p in enumerate(sorted(pages))}
    matrix = np.zeros((len(index), len(index)))
    for (a, b), n in steps.items():
        matrix[index[b], index[a]] = n
    leaving = matrix.sum(axis=0)
    matrix = np.where(leaving > 0, matrix / np.maximum(leaving, 1), 1 / len(index))
    exact = np.linalg.solve(np.eye(len(index)) - 0.85 * matrix, np.full(len(index), 0.15 / len(index)))
    found = {r.pageid: r.influence for r in page_reports.page_influence(spark, sf_dir(folder)).collect()}
    assert found.keys() == index.keys() and math.isclose(sum(found.values()), 1, rel_tol=1e-6)
    assert all(abs(found[p] - exact[i]) <= 1e-3 * exact[i] for p, i in index.items())


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.01"])
def test_overlaps_are_those_of_the_audiences(spark, folder):
    audiences = defaultdict(set)
    for r in page_views(spark, sf_dir(folder)).select("pageid", "userid").distinct().collect():
        if None not in tuple(r):
            audiences[r.pageid].add(r.userid)
    exact = {}
    for a in audiences:
        for b in audiences:
            shared = len(audiences[a] & audiences[b]) if a < b else 0
            if 5 * shared >= len(audiences[a] | audiences[b]):
                exact[a, b] = shared, shared / len(audiences[a] | audiences[b])
    rows = page_reports.audience_overlap(spark, sf_dir(folder)).collect()
    found = {(r.page_a, r.page_b): (r.shared_viewers, r.overlap) for r in rows}
    assert found.keys() == exact.keys() and len(rows) == len(exact) > 0
    assert all(found[k] == pytest.approx(exact[k]) for k in exact)


def test_large_audiences_meet_by_their_samples(spark):
    sets = {"a": range(30_000), "b": range(20_000, 50_000), "c": range(28_000, 60_000), "d": range(3), "e": range(2, 5)}
    members = spark.createDataFrame([(g, i) for g, of in sets.items() for i in of], "page string, viewer long")
    found = {(r.a, r.b): r.overlap for r in overlapping_groups(members, "page", "viewer", 0.2).collect()}
    exact = {("a", "b"): 0.2, ("b", "c"): 22 / 40, ("d", "e"): 0.2}
    assert found.keys() | {("a", "b")} == exact.keys()  # one on the edge may fall on either side
    assert all(abs(found[k] - exact[k]) < 0.03 for k in found)


def test_pairs_are_measured_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_GROUPS", 2)
    sets = {f"page {i}": set(range(i, 3 * i + 9)) for i in range(11)}
    members = spark.createDataFrame([(g, i) for g, of in sets.items() for i in of], "page string, viewer long")
    rows = overlapping_groups(members, "page", "viewer", 0.2).collect()
    exact = {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets
             if a < b and len(sets[a] & sets[b]) >= 0.2 * len(sets[a] | sets[b])}
    assert {(r.a, r.b): r.shared for r in rows} == exact and len(rows) == len(exact)


def plain_paths(visits, least):
    """Frequent paths, grown page by page from those already frequent."""
    def contains(visit, path):
        rest = iter(visit)
        return all(page in rest for page in path)

    pages = [p for p, n in Counter(p for v in visits for p in set(v)).items() if n >= least]
    found, todo = {}, [((p,), [v for v in visits if p in v]) for p in pages]
    while todo:
        path, holding = todo.pop()
        for page in pages:
            longer = [v for v in holding if contains(v, (*path, page))]
            if len(longer) >= least:
                found[(*path, page)] = len(longer)
                todo.append(((*path, page), longer))
    return found


def test_paths_are_all_that_enough_visits_contain(spark):
    users = defaultdict(list)
    for r in views_once(spark, sf_dir("sf0.001")):
        if r.userid is not None:
            users[r.userid].append((r.view_ts, r["partition"], r["offset"], r.pageid))
    visits = []
    for of in users.values():
        of.sort(key=lambda v: v[:3])
        for before, view in zip([None, *of], of):
            if before is None or view[0] - before[0] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1] += [view[3]] if view[3] is not None else []
    rows = page_reports.visit_paths(spark, sf_dir("sf0.001")).collect()
    found = {tuple(r.path): r.visits for r in rows}
    assert found == plain_paths(visits, math.ceil(len(visits) / 100)) and len(rows) == len(found) > 0


def test_endless_visits_count_for_every_path(spark):
    start = dt.datetime(2026, 3, 1)
    endless = [("crawler", start + dt.timedelta(minutes=20 * i), "abc"[i % 3]) for i in range(60)]
    short = [(f"u{n}", start + dt.timedelta(minutes=i), page) for n in range(9) for i, page in enumerate("abcab"[:2 + n % 4])]
    rows = [(u, t, p, 0, i, 1) for i, (u, t, p) in enumerate(endless + short)]
    views = spark.createDataFrame(rows, "userid string, view_ts timestamp, pageid string, partition int, offset long, viewtime long")
    visits = [[p for u, _, p in endless + short if u == user] for user in {u for u, *_ in endless + short}]
    for longest in (2, 16):  # a short limit must grow by itself
        found = {tuple(r.path): r.visits for r in visit_paths(views, 0.3, longest).collect()}
        assert found == plain_paths(visits, 3)
    assert visit_paths(views.limit(0)).isEmpty()


def plain_boards(views, users, known):
    """Every window's board from the records that ``known`` lets in, pair by pair."""
    of_user, sums, viewers = defaultdict(list), defaultdict(list), defaultdict(set)
    for u in users:
        of_user[u.userid].append(u)
    for v in views:
        start = v.view_ts.replace(microsecond=0) - dt.timedelta(seconds=v.view_ts.second % 10)
        for i in range(6):
            end = start - i * TEN + MINUTE
            if known(v, end):
                near = [u.gender for u in of_user[v.userid] if v.userid is not None and known(u, end)
                        and abs(u.user_ts - v.view_ts) <= dt.timedelta(seconds=20)]
                for gender in near or [None]:
                    sums[end, gender, v.pageid].append(v.viewtime)
                    viewers[end, gender, v.pageid] |= {v.userid} - {None}
    boards = defaultdict(list)
    for (end, gender, page), times in sums.items():
        times = [t for t in times if t is not None]
        boards[end, gender].append((sum(times) if times else None, page))
    out = {}
    for (end, gender), rows in boards.items():
        order = sorted({s for s, _ in rows}, key=lambda s: -math.inf if s is None else s, reverse=True)
        out |= {(end, gender, page): (order.index(s) + 1, s, len(viewers[end, gender, page]))
                for s, page in rows if order.index(s) < 10}
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_corrections_turn_the_first_boards_into_the_last(spark, folder):
    views, users = (read_table(spark, sf_dir(folder), t) for t in (VIEW_FEED, USER_FEED))
    rows = views.collect(), users.collect()
    old = plain_boards(*rows, lambda r, end: r.arrived_at < end + dt.timedelta(seconds=30))
    new = plain_boards(*rows, lambda r, end: True)
    corrections, boards = page_reports.corrected_boards(views, users)
    nothing = (None, None, None)
    assert {tuple(r[:3]): (tuple(r[3:6]), tuple(r[6:])) for r in corrections.collect()} == {
        k: (old.get(k, nothing), new.get(k, nothing)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {(r.window_end, r.gender, r.pageid): (r["rank"], r.viewtime_sum, r.users_count) for r in boards.collect()} == new
