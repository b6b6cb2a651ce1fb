"""A brute-force, single-process restatement of the queries in plain Python, for tests.

It reads the same Parquet tables with pyarrow, parses every file with the standard ``json``
module and computes each answer with loops and dictionaries. It shares no code with the library,
so agreement between the two is evidence that both follow the stated rules.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

ENDPOINTS = ("matches", "standings", "teams", "scorers", "metadata")
KEY_RE = re.compile(r"^\d{4}-\d{2}-\d{2}_\d{2}-\d{2}$")
INT_RE = re.compile(r"^\s*[+-]?\d+\s*$")


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def route(path: str):
    segs = path.split("/")
    if len(segs) < 3:
        return None
    toks = segs[2].split("_")
    if toks[0] == "wc":
        endpoint = toks[1] if len(toks) > 1 else None
    else:
        endpoint = toks[0]
    return segs[0], segs[1], endpoint


def _reject_constant(name):
    raise ValueError(name)


def parse(content: str):
    """(ok, value) for a text that must be exactly one JSON value."""
    try:
        return True, json.loads(content, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def current_copies(feed: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in feed:
        p = r["path"]
        if p not in best or (r["landed_at"], r["content"]) > (best[p]["landed_at"], best[p]["content"]):
            best[p] = r
    return best


def documents(feed: list[dict]) -> list[dict]:
    out = []
    for path, r in current_copies(feed).items():
        rt = route(path)
        if rt is None or rt[2] not in ENDPOINTS:
            continue
        ok, obj = parse(r["content"])
        if not ok:
            continue
        out.append(dict(path=path, competition_code=rt[0], snap_shot_date=rt[1], endpoint=rt[2], raw=r["content"],
                        landed_at=r["landed_at"], obj=obj))
    return out


# ---------------------------------------------------------------- JSON leaf reading


def get(obj, *keys):
    for k in keys:
        if not isinstance(obj, dict) or k not in obj:
            return None
        obj = obj[k]
    return obj


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return repr(v)


def integer(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, str) and INT_RE.match(v):
        n = int(v)
        return n if -(2**31) <= n < 2**31 else None
    return None


def arr(v):
    return v if isinstance(v, list) else []


def add(a, b):
    return None if a is None or b is None else a + b


# ---------------------------------------------------------------- models


def by_endpoint(docs, endpoint):
    return [d for d in docs if d["endpoint"] == endpoint]


def latest_docs(docs, endpoint):
    best = {}
    for d in by_endpoint(docs, endpoint):
        c = d["competition_code"]
        best[c] = max(best.get(c, ""), d["snap_shot_date"])
    return [d for d in by_endpoint(docs, endpoint) if d["snap_shot_date"] == best[d["competition_code"]]]


def pinned_docs(docs, pins, endpoint):
    pinned = {p["competition_code"]: p["pinned_snapshot"] for p in pins}
    return [d for d in by_endpoint(docs, endpoint) if pinned.get(d["competition_code"]) == d["snap_shot_date"]]


def dim_teams(docs, pins):
    groups = defaultdict(list)
    for d in pinned_docs(docs, pins, "standings"):
        for g in arr(get(d["obj"], "standings")):
            for r in arr(get(g, "table")):
                groups[(d["competition_code"], text(get(r, "team", "id")))].append(text(get(g, "group")))
    out = []
    for d in pinned_docs(docs, pins, "teams"):
        for t in arr(get(d["obj"], "teams")):
            tid = text(get(t, "id"))
            if tid is None:
                continue
            for g in groups.get((d["competition_code"], tid), []):
                out.append((d["competition_code"], tid, text(get(t, "name")), text(get(t, "tla")), text(get(t, "crest")),
                            text(get(t, "coach", "name")), text(get(t, "coach", "nationality")), g))
    return out


def squad(doc):
    for t in arr(get(doc["obj"], "teams")):
        for p in arr(get(t, "squad")):
            yield (text(get(p, "id")), text(get(p, "name")), text(get(p, "position")), text(get(p, "dateOfBirth")), text(get(t, "id")))


def dim_players(docs, pins):
    return [(d["competition_code"], *row) for d in pinned_docs(docs, pins, "teams") for row in squad(d)]


def latest_per_day(rows, snap_index):
    best = {}
    for r in rows:
        k = (r[0], r[snap_index].split("_")[0])
        best[k] = max(best.get(k, ""), r[snap_index])
    return [r for r in rows if best[(r[0], r[snap_index].split("_")[0])] == r[snap_index]]


def fct_standings(docs):
    rows = []
    for d in by_endpoint(docs, "standings"):
        for g in arr(get(d["obj"], "standings")):
            for r in arr(get(g, "table")):
                rows.append((d["competition_code"], d["snap_shot_date"], text(get(r, "team", "id")),
                             integer(get(r, "position")), integer(get(r, "points")), integer(get(r, "goalsFor")),
                             integer(get(r, "goalsAgainst")), integer(get(r, "goalDifference")), integer(get(r, "playedGames"))))
    return latest_per_day(rows, 1)


def fct_scorers(docs):
    rows = []
    for d in by_endpoint(docs, "scorers"):
        for s in arr(get(d["obj"], "scorers")):
            a = integer(get(s, "assists"))
            p = integer(get(s, "penalties"))
            rows.append((d["competition_code"], d["snap_shot_date"], text(get(s, "player", "id")), text(get(s, "player", "name")),
                         text(get(s, "team", "id")), integer(get(s, "goals")), 0 if a is None else a, 0 if p is None else p))
    return latest_per_day(rows, 1)


def match_elements(docs):
    return [(d["competition_code"], m) for d in latest_docs(docs, "matches") for m in arr(get(d["obj"], "matches"))]


def field_score(m, side, fallback):
    reg = integer(get(m, "score", "regularTime", side))
    extra = integer(get(m, "score", "extraTime", side))
    played = None if reg is None else reg + (0 if extra is None else extra)
    if fallback and played is None:
        return integer(get(m, "score", "fullTime", side))
    return played


def fct_matches(docs):
    return [
        (c, integer(get(m, "id")), text(get(m, "stage")), integer(get(m, "homeTeam", "id")), integer(get(m, "awayTeam", "id")),
         field_score(m, "home", True), field_score(m, "away", True))
        for c, m in match_elements(docs)
        if text(get(m, "status")) == "FINISHED"
    ]


def winner_of(m):
    w = text(get(m, "score", "winner"))
    if w == "HOME_TEAM":
        return integer(get(m, "homeTeam", "id"))
    if w == "AWAY_TEAM":
        return integer(get(m, "awayTeam", "id"))
    return None


def fct_knockout(docs):
    out = []
    for c, m in match_elements(docs):
        stage = text(get(m, "stage"))
        if stage is None or stage == "GROUP_STAGE":
            continue
        out.append((c, integer(get(m, "id")), stage, text(get(m, "score", "duration")), integer(get(m, "homeTeam", "id")),
                    integer(get(m, "awayTeam", "id")), field_score(m, "home", False), field_score(m, "away", False),
                    integer(get(m, "score", "penalties", "home")), integer(get(m, "score", "penalties", "away")), winner_of(m)))
    return out


def fct_match_referees(docs):
    return [
        (c, integer(get(m, "id")), integer(get(r, "id")), text(get(r, "name")))
        for c, m in match_elements(docs)
        if text(get(m, "status")) == "FINISHED"
        for r in arr(get(m, "referees"))
    ]


# ---------------------------------------------------------------- queries


def _latest_rows(rows, snap_index):
    best = {}
    for r in rows:
        best[r[0]] = max(best.get(r[0], ""), r[snap_index])
    return [r for r in rows if r[snap_index] == best[r[0]]]


def penalty_leaders(scorers):
    latest = _latest_rows(scorers, 1)
    m = {}
    for r in latest:
        m[r[0]] = max(m.get(r[0], r[7]), r[7])
    return [(r[0], r[3], r[7]) for r in latest if r[7] == m[r[0]]]


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


def worst_team(standings, teams):
    latest = _latest_rows(standings, 1)
    names = defaultdict(list)
    for t in teams:
        names[(t[0], t[1])].append(t[2])
    best = {}
    for r in latest:
        for n in names.get((r[0], r[2]), []):
            key = (_nulls_last(r[4]), _nulls_last(r[7]), (n is None, n or ""))
            if r[0] not in best or key < best[r[0]][0]:
                best[r[0]] = (key, (r[0], n, r[4], r[7]))
    return [v[1] for v in best.values()]


def _team_totals(matches, credit):
    totals = {}
    for c, mid, stage, h, a, hs, as_ in matches:
        for team, value in credit(h, a, hs, as_):
            k = (c, team)
            if value is None:
                totals.setdefault(k, None)
            else:
                totals[k] = (totals.get(k) or 0) + value
    return totals


def _leaders(totals, teams):
    m = {}
    for (c, _), v in totals.items():
        if v is not None:
            m[c] = max(m.get(c, v), v)
    out = []
    for t in teams:
        for (c, team), v in totals.items():
            if c == t[0] and team is not None and str(team) == t[1] and v is not None and v == m.get(c):
                out.append((c, t[2], v))
    return out


def top_scoring_teams(matches, teams):
    return _leaders(_team_totals(matches, lambda h, a, hs, as_: [(h, hs), (a, as_)]), teams)


def most_clean_sheets(matches, teams):
    counts = {}
    for c, mid, stage, h, a, hs, as_ in matches:
        if as_ == 0:
            counts[(c, h)] = counts.get((c, h), 0) + 1
        if hs == 0:
            counts[(c, a)] = counts.get((c, a), 0) + 1
    return _leaders(counts, teams)


def _named(matches, teams):
    names = defaultdict(list)
    for t in teams:
        names[(t[0], t[1])].append(t[2])
    for row in matches:
        c, mid, stage, h, a, hs, as_ = row
        for hn in names.get((c, None if h is None else str(h)), []):
            for an in names.get((c, None if a is None else str(a)), []):
                yield row, hn, an


def _record(matches, teams, value):
    best = {}
    for (c, mid, stage, h, a, hs, as_), hn, an in _named(matches, teams):
        v = value(hs, as_)
        key = (v is not None, -(v or 0), mid, hn or "", an or "")
        if c not in best or key < best[c][0]:
            best[c] = (key, (c, hn, an, hs, as_, v))
    return [v[1] for v in best.values()]


def highest_scoring_match(matches, teams):
    return _record(matches, teams, add)


def biggest_margin(matches, teams):
    return _record(matches, teams, lambda x, y: None if x is None or y is None else abs(x - y))


def referee_goal_average(referees, matches, min_matches=2):
    totals = defaultdict(list)
    for c, mid, stage, h, a, hs, as_ in matches:
        totals[(c, mid)].append(add(hs, as_))
    groups = defaultdict(list)
    for c, mid, rid, rname in referees:
        for t in totals.get((c, mid), []):
            groups[(c, rname)].append(t)
    best = {}
    for (c, name), ts in groups.items():
        if len(ts) < min_matches:
            continue
        vals = [t for t in ts if t is not None]
        avg = sum(vals) / len(vals) if vals else None
        key = (avg is not None, -(avg or 0), name or "")
        if c not in best or key < best[c][0]:
            best[c] = (key, (c, name, len(ts), avg))
    return [v[1] for v in best.values()]


def scoring_kpis(scorers):
    latest = _latest_rows(scorers, 1)
    out = []
    for c in sorted({r[0] for r in latest}):
        rows = [r for r in latest if r[0] == c]
        top = min(rows, key=lambda r: (r[5] is None, -(r[5] or 0), r[3] is None, r[3] or ""))
        goals = [r[5] for r in rows if r[5] is not None]
        out.append((c, top[3], top[5], sum(goals) if goals else None, len({r[3] for r in rows if r[3] is not None})))
    return out


def team_match_records(matches):
    rec = {}
    for c, mid, stage, h, a, hs, as_ in matches:
        if None in (h, a, hs, as_):
            continue
        for team, f, g in ((h, hs, as_), (a, as_, hs)):
            r = rec.setdefault((c, team), [0, 0, 0, 0, 0, 0])
            r[0] += 1
            r[1] += f > g
            r[2] += f == g
            r[3] += f < g
            r[4] += f
            r[5] += g
    return [(c, t, *v) for (c, t), v in rec.items()]


def latest_match_state(docs):
    best = {}
    for d in by_endpoint(docs, "matches"):
        for m in arr(get(d["obj"], "matches")):
            mid = integer(get(m, "id"))
            if mid is None:
                continue
            k = (d["competition_code"], mid)
            if k not in best or d["snap_shot_date"] > best[k][0]:
                best[k] = (d["snap_shot_date"], m)
    return [
        (c, mid, snap, text(get(m, "status")), text(get(m, "stage")), integer(get(m, "homeTeam", "id")),
         integer(get(m, "awayTeam", "id")), integer(get(m, "score", "fullTime", "home")),
         integer(get(m, "score", "fullTime", "away")), text(get(m, "score", "winner")))
        for (c, mid), (snap, m) in best.items()
    ]


def bracket_slots(knockout):
    stages = ["LAST_32", "LAST_16", "QUARTER_FINALS", "SEMI_FINALS", "FINAL"]
    names = ["Round of 32", "Round of 16", "Quarter-finals", "Semi-finals", "Final"]
    out = []
    for c in sorted({r[0] for r in knockout}):
        seen = {}
        for r in knockout:
            if r[0] == c and r[1] is not None and r[2] in stages and r[1] not in seen:
                seen[r[1]] = r
        by_round = [sorted((r for r in seen.values() if r[2] == s), key=lambda r: r[1]) for s in stages]
        prev = [(r[1], r[10]) for r in by_round[0]]
        rounds = [prev]
        for i in range(1, 5):
            used, slots = set(), []
            for s in range(len(prev) // 2):
                winners = {prev[2 * s][1], prev[2 * s + 1][1]} - {None}
                pick = next((r for r in by_round[i] if r[1] not in used and (r[4] in winners or r[5] in winners)), None)
                if pick is None:
                    slots.append((None, None))
                else:
                    used.add(pick[1])
                    slots.append((pick[1], pick[10]))
            rounds.append(slots)
            prev = slots
        for i, slots in enumerate(rounds):
            for s, (mid, _) in enumerate(slots):
                out.append((c, i, names[i], s, mid))
    return out


def list_snapshots(feed):
    return sorted({route(r["path"])[:2] for r in feed if route(r["path"]) is not None})


def quarantine(feed):
    out = []
    for path, r in current_copies(feed).items():
        rt = route(path)
        if rt is None:
            reason = "bad_path"
        elif rt[2] not in ENDPOINTS:
            reason = "unknown_endpoint"
        elif r["content"].strip(" \t\r\n") == "":
            reason = "empty"
        elif not parse(r["content"])[0]:
            reason = "invalid_json"
        else:
            continue
        out.append((path, r["landed_at"], reason))
    return out


def key_time(key: str) -> dt.datetime:
    return dt.datetime.strptime(key, "%Y-%m-%d_%H-%M").replace(tzinfo=dt.timezone.utc)


def late_files(feed, threshold=60):
    first = {}
    for r in feed:
        rt = route(r["path"])
        if rt is None or not KEY_RE.match(rt[1]):
            continue
        try:
            key_time(rt[1])
        except ValueError:
            continue
        p = r["path"]
        first[p] = min(first.get(p, r["landed_at"]), r["landed_at"])
    start = {}
    for p, f in first.items():
        folder = route(p)[:2]
        start[folder] = min(start.get(folder, f), f)
    out = []
    for p, f in first.items():
        c, s, _ = route(p)
        late = (f - key_time(s)) // dt.timedelta(minutes=1)
        after = (f - start[(c, s)]) > dt.timedelta(minutes=threshold)
        if late > threshold or after:
            out.append((p, c, s, f, late, after))
    return out


# ---------------------------------------------------------------- more queries


def _listings(docs):
    """(competition, match id) -> {snapshot: first element listing it}."""
    out = defaultdict(dict)
    for d in by_endpoint(docs, "matches"):
        for m in arr(get(d["obj"], "matches")):
            mid = integer(get(m, "id"))
            if mid is None:
                continue
            out[(d["competition_code"], mid)].setdefault(d["snap_shot_date"], m)
    return out


def match_changes(docs):
    out = []
    for (c, mid), by_snap in _listings(docs).items():
        prev = None
        for snap in sorted(by_snap):
            m = by_snap[snap]
            cur = (text(get(m, "status")), integer(get(m, "score", "fullTime", "home")), integer(get(m, "score", "fullTime", "away")))
            if prev is None or cur != prev[1]:
                out.append((c, mid, snap, None if prev is None else prev[0], cur[0], None if prev is None else prev[1][0], cur[1], cur[2]))
            prev = (snap, cur)
    return out


def result_latency(docs):
    out = []
    for (c, mid), by_snap in _listings(docs).items():
        finished = {}
        for d in by_endpoint(docs, "matches"):
            if d["competition_code"] != c:
                continue
            for m in arr(get(d["obj"], "matches")):
                if integer(get(m, "id")) == mid and text(get(m, "status")) == "FINISHED":
                    finished.setdefault(d["snap_shot_date"], m)
        if not finished:
            continue
        snap = min(finished)
        raw = text(get(finished[snap], "utcDate"))
        kickoff = dt.datetime.fromisoformat(raw.replace("Z", "+00:00")) if raw else None
        latency = None if kickoff is None else (key_time(snap) - kickoff) // dt.timedelta(minutes=1)
        out.append((c, mid, kickoff, snap, latency))
    return out


def _by_player(scorers):
    groups = defaultdict(list)
    for r in scorers:
        groups[(r[0], r[2])].append(r)
    return {k: sorted(v, key=lambda r: r[1]) for k, v in groups.items()}


def _lt(a, b):
    return a is not None and b is not None and a < b


def tally_revisions(scorers):
    out = []
    for (c, pid), rows in _by_player(scorers).items():
        for prev, cur in zip(rows, rows[1:]):
            if _lt(cur[5], prev[5]) or _lt(cur[6], prev[6]) or _lt(cur[7], prev[7]):
                out.append((c, pid, cur[3], cur[1], prev[1], cur[5], prev[5], cur[6], prev[6], cur[7], prev[7]))
    return out


def daily_goal_deltas(scorers):
    out = []
    for (c, pid), rows in _by_player(scorers).items():
        for i, r in enumerate(rows):
            delta = r[5] if i == 0 else (None if r[5] is None or rows[i - 1][5] is None else r[5] - rows[i - 1][5])
            out.append((c, pid, r[1], r[5], delta))
    return out


def head_to_head(matches):
    pairs = {}
    for c, mid, stage, h, a, hs, as_ in matches:
        if None in (h, a, hs, as_) or h == a:
            continue
        ta, tb = min(h, a), max(h, a)
        ga, gb = (hs, as_) if h == ta else (as_, hs)
        p = pairs.setdefault((ta, tb), [0, 0, 0, 0, 0, 0, set()])
        p[0] += 1
        p[1] += ga > gb
        p[2] += ga < gb
        p[3] += ga == gb
        p[4] += ga
        p[5] += gb
        p[6].add(c)
    return [(a, b, *v[:6], len(v[6])) for (a, b), v in pairs.items()]


def computed_group_tables(docs):
    rec = {}
    for c, m in match_elements(docs):
        if text(get(m, "stage")) != "GROUP_STAGE" or text(get(m, "status")) != "FINISHED":
            continue
        g = text(get(m, "group"))
        h, a = integer(get(m, "homeTeam", "id")), integer(get(m, "awayTeam", "id"))
        hs, as_ = field_score(m, "home", True), field_score(m, "away", True)
        if g is None or None in (h, a, hs, as_):
            continue
        for team, f, x in ((h, hs, as_), (a, as_, hs)):
            r = rec.setdefault((c, g, team), [0, 0, 0, 0, 0, 0])
            r[0] += 1
            r[1] += f > x
            r[2] += f == x
            r[3] += f < x
            r[4] += f
            r[5] += x
    return [(c, g, t, *v, v[4] - v[5], 3 * v[1] + v[2]) for (c, g, t), v in rec.items()]


def standings_reconciliation(standings, computed):
    feed = defaultdict(list)
    for r in _latest_rows(standings, 1):
        feed[(r[0], r[2])].append((r[8], r[4], r[5], r[6]))
    calc = defaultdict(list)
    for c, g, t, played, won, drawn, lost, gf, ga, gd, pts in computed:
        calc[(c, str(t))].append((played, pts, gf, ga))
    out = []
    for key in set(feed) | set(calc):
        for f in feed.get(key, [None]):
            for k in calc.get(key, [None]):
                if f is None or k is None or f != k:
                    out.append((*key, *(f or (None,) * 4), *(k or (None,) * 4)))
    return out


def referee_workload(referees):
    per = defaultdict(lambda: (set(), set()))
    for c, mid, rid, name in referees:
        if rid is None:
            continue
        per[rid][0].add((c, mid))
        per[rid][1].add(c)
    return [(rid, len(m), len(cs)) for rid, (m, cs) in per.items()]


def _sum_or_none(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def player_career_totals(scorers):
    groups = defaultdict(list)
    for r in _latest_rows(scorers, 1):
        groups[r[2]].append(r)
    out = []
    for pid, rows in groups.items():
        names = [r[3] for r in rows if r[3] is not None]
        out.append((pid, min(names) if names else None, len({r[0] for r in rows}), _sum_or_none(r[5] for r in rows),
                    _sum_or_none(r[6] for r in rows), _sum_or_none(r[7] for r in rows)))
    return out


def cross_competition_top_scorers(career, k=100):
    scored = [r for r in career if r[3] is not None]
    out = []
    for r in scored:
        rank = 1 + sum(1 for o in scored if o[3] > r[3])
        if rank <= k:
            out.append((r[0], r[1], r[3], rank))
    return out


def snapshot_inventory(feed, docs):
    folders = defaultdict(lambda: [set(), None, None])
    for r in feed:
        rt = route(r["path"])
        if rt is None:
            continue
        f = folders[rt[:2]]
        f[0].add(r["path"])
        f[1] = r["landed_at"] if f[1] is None else min(f[1], r["landed_at"])
        f[2] = r["landed_at"] if f[2] is None else max(f[2], r["landed_at"])
    per_doc = defaultdict(list)
    for d in docs:
        per_doc[(d["competition_code"], d["snap_shot_date"])].append(d["endpoint"])
    return [(c, s, len(p), len(per_doc.get((c, s), [])), set(per_doc.get((c, s), [])) == set(ENDPOINTS), lo, hi)
            for (c, s), (p, lo, hi) in folders.items()]


def latest_snapshots(docs):
    best = {}
    for d in docs:
        k = (d["competition_code"], "stg_" + d["endpoint"])
        best[k] = max(best.get(k, ""), d["snap_shot_date"])
    return [(c, t, s) for (c, t), s in best.items()]


def pinned_snapshot_gaps(docs, pins):
    out = []
    for p in pins:
        have = {d["endpoint"] for d in docs if d["competition_code"] == p["competition_code"] and d["snap_shot_date"] == p["pinned_snapshot"]}
        t, s = "teams" in have, "standings" in have
        if not (t and s):
            out.append((p["competition_code"], p["pinned_snapshot"], t, s))
    return out


def squad_additions_after_pin(docs, pins):
    out = []
    for p in pins:
        c = p["competition_code"]
        teams = [d for d in by_endpoint(docs, "teams") if d["competition_code"] == c]
        if not teams:
            continue
        latest_key = max(d["snap_shot_date"] for d in teams)
        pinned = {(row[4], row[0]) for d in teams if d["snap_shot_date"] == p["pinned_snapshot"] for row in squad(d)}
        names = defaultdict(list)
        for d in teams:
            if d["snap_shot_date"] == latest_key:
                for pid, name, _, _, tid in squad(d):
                    if (tid, pid) not in pinned:
                        names[(tid, pid)].append(name)
        for (tid, pid), ns in names.items():
            given = [n for n in ns if n is not None]
            out.append((c, tid, pid, min(given) if given else None))
    return out


def incremental_load(docs, staged):
    done = {(r["competition_code"], r["snap_shot_date"], r["endpoint"]) for r in staged}
    return [("stg_" + d["endpoint"], d["competition_code"], d["snap_shot_date"], d["path"]) for d in docs
            if (d["competition_code"], d["snap_shot_date"], "stg_" + d["endpoint"]) not in done]


def age(dob, as_of):
    try:
        born = dt.date.fromisoformat(dob) if dob else None
    except ValueError:
        born = None
    if born is None:
        return None
    return as_of.year - born.year - ((as_of.month, as_of.day) < (born.month, born.day))


def oldest_scorer(scorers, players, pins):
    as_of = {p["competition_code"]: p["as_of"] for p in pins}
    scoring = {(r[0], r[2]) for r in _latest_rows(scorers, 1) if r[5] is not None and r[5] > 0}
    best = {}
    for c, pid, name, pos, dob, tid in players:
        if (c, pid) in scoring:
            key = (dob is None, dob or "", name is None, name or "")
            if c not in best or key < best[c][0]:
                best[c] = (key, (name, dob))
    return [(c, n, d, age(d, as_of[c]) if c in as_of else None) for c, (_, (n, d)) in best.items() if c in as_of]


def squad_age_extremes(players, teams, pins):
    as_of = {p["competition_code"]: p["as_of"] for p in pins}
    names = defaultdict(list)
    for t in teams:
        names[(t[0], t[1])].append(t[2])
    ages = defaultdict(list)
    for c, pid, name, pos, dob, tid in players:
        if c not in as_of:
            continue
        for tn in names.get((c, tid), []):
            ages[(c, tn)].append(age(dob, as_of[c]))
    means = defaultdict(list)
    for (c, tn), xs in ages.items():
        vals = [x for x in xs if x is not None]
        means[c].append((tn, sum(vals) / len(vals) if vals else None))
    out = []
    for c, rows in means.items():
        oldest = min(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0] is None, r[0] or ""))
        youngest = min(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0] is None, r[0] or ""))
        out += [(c, oldest[0], oldest[1], "oldest"), (c, youngest[0], youngest[1], "youngest")]
    return out


def assist_kpis(scorers):
    latest = _latest_rows(scorers, 1)
    out = []
    for c in {r[0] for r in latest}:
        rows = [r for r in latest if r[0] == c]
        top = min(rows, key=lambda r: (-r[6], r[3] is None, r[3] or ""))
        out.append((c, top[3], top[6], sum(r[6] for r in rows), sum(1 for r in rows if r[6] > 0)))
    return out


def goals_race(scorers, k=5):
    series = [(r[0], key_time(r[1]).replace(tzinfo=None), r[3], r[5]) for r in scorers]
    out = []
    for c in {r[0] for r in series}:
        peaks = {}
        for _, _, name, goals in (r for r in series if r[0] == c):
            if name is None:
                continue
            if goals is not None:
                peaks[name] = max(peaks.get(name) if peaks.get(name) is not None else goals, goals)
            else:
                peaks.setdefault(name, None)
        order = sorted(peaks, key=lambda n: (peaks[n] is None, -(peaks[n] or 0), n))[:k]
        rank = {n: i + 1 for i, n in enumerate(order)}
        out += [(c, ts, name, goals, rank[name]) for cc, ts, name, goals in series if cc == c and name in rank]
    return out


def standings_series(standings, teams):
    names = defaultdict(list)
    for t in teams:
        names[(t[0], t[1])].append((t[2], t[7]))
    return [(r[0], key_time(r[1]).replace(tzinfo=None), r[3], r[4], r[5], r[7], tn, gn)
            for r in standings for tn, gn in names.get((r[0], r[2]), [])]


def group_current_table(series):
    best = {}
    for r in series:
        if r[7] is not None:
            best[(r[0], r[7])] = max(best.get((r[0], r[7]), r[1]), r[1])
    return [(r[0], r[7], r[6], r[3], r[4], r[5], r[2]) for r in series if r[7] is not None and r[1] == best[(r[0], r[7])]]


def knockout_results(knockout, teams):
    codes = defaultdict(list)
    for t in teams:
        codes[(t[0], t[1])].append(t[3])
    out = []
    for c, mid, stage, dur, h, a, hs, as_, hp, ap, w in knockout:
        for ht in codes.get((c, None if h is None else str(h)), [None]):
            for at in codes.get((c, None if a is None else str(a)), [None]):
                side = "home" if w is not None and w == h else ("away" if w is not None and w == a else None)
                out.append((c, mid, stage, dur, h, a, w, ht, at, hs, as_, hp, ap, side))
    return out


def payload_type_anomalies(docs):
    checks = [
        ("matches", "matches", None, ["id", "homeTeam.id", "awayTeam.id"] + [f"score.{p}.{s}" for p in ("fullTime", "regularTime", "extraTime", "penalties") for s in ("home", "away")]),
        ("matches", "matches", "referees", ["id"]),
        ("standings", "standings", "table", ["position", "points", "goalsFor", "goalsAgainst", "goalDifference", "playedGames", "team.id"]),
        ("teams", "teams", None, ["id"]),
        ("teams", "teams", "squad", ["id"]),
        ("scorers", "scorers", None, ["player.id", "team.id", "goals", "assists", "penalties"]),
    ]
    out = []
    for endpoint, top, nested, leaves in checks:
        for d in by_endpoint(docs, endpoint):
            for e in arr(get(d["obj"], top)):
                inner = arr(get(e, nested)) if nested else [e]
                prefix = f"{top}.{nested}" if nested else top
                for x in inner:
                    for leaf in leaves:
                        v = get(x, *leaf.split("."))
                        if v is None or (isinstance(v, int) and not isinstance(v, bool)):
                            continue
                        out.append((d["path"], f"{prefix}.{leaf}", json.dumps(v, separators=(",", ":"), ensure_ascii=False)))
    return out


def goals_series(scorers):
    return [(r[0], key_time(r[1]).replace(tzinfo=None), r[3], r[5]) for r in scorers]


def assists_race(scorers, k=5):
    series = [(r[0], key_time(r[1]).replace(tzinfo=None), r[3], r[6]) for r in scorers]
    out = []
    for c in {r[0] for r in series}:
        peaks = {}
        for _, _, name, value in (r for r in series if r[0] == c):
            if name is not None:
                peaks[name] = max(peaks.get(name, value), value)
        order = sorted(peaks, key=lambda n: (-peaks[n], n))[:k]
        rank = {n: i + 1 for i, n in enumerate(order)}
        out += [(c, ts, name, value, rank[name]) for cc, ts, name, value in series if cc == c and name in rank]
    return out


def group_team_order(current):
    out = []
    groups = defaultdict(list)
    for r in current:
        groups[(r[0], r[1])].append(r)
    for (c, g), rows in groups.items():
        def ranks(key):
            ordered = sorted(range(len(rows)), key=key)
            return {i: n + 1 for n, i in enumerate(ordered)}
        def name(i):
            return (rows[i][2] is None, rows[i][2] or "")

        pos = ranks(lambda i: (rows[i][6] is None, rows[i][6] or 0, name(i)))
        gf = ranks(lambda i: (rows[i][4] is None, -(rows[i][4] or 0), name(i)))
        gd = ranks(lambda i: (rows[i][5] is None, -(rows[i][5] or 0), name(i)))
        out += [(c, g, rows[i][2], pos[i], gf[i], gd[i]) for i in range(len(rows))]
    return out


STAGES = ["LAST_32", "LAST_16", "QUARTER_FINALS", "SEMI_FINALS", "FINAL"]


def knockout_progression(knockout):
    best, champ = {}, set()
    for c, mid, stage, dur, h, a, hs, as_, hp, ap, w in knockout:
        if stage not in STAGES:
            continue
        r = STAGES.index(stage)
        for t in (h, a):
            if t is not None:
                best[(c, t)] = max(best.get((c, t), r), r)
        if stage == "FINAL" and w is not None:
            champ.add((c, w))
    return [(c, t, STAGES[r], (c, t) in champ) for (c, t), r in best.items()]


def _null_first(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def bracket_outcomes(slots, results):
    first = {}
    for r in results:
        key = (r[0], r[1])
        fields = (r[7], r[8], r[9], r[10], r[13], r[3], r[11], r[12])
        if key not in first or _null_first(fields) < _null_first(first[key]):
            first[key] = fields
    out = []
    for c, rnd, _, slot, mid in slots:
        row = first.get((c, mid)) if mid is not None else None
        for side, other, code_i, score_i in (("home", "away", 0, 2), ("away", "home", 1, 3)):
            if mid is None or row is None:
                out.append((c, rnd, slot, side, "TBD", None, "eliminated", None))
                continue
            code, winner, duration = row[code_i], row[4], row[5]
            state = "winner" if winner == side else ("eliminated" if winner == other or code is None else "neutral")
            note = None
            if winner == side:
                if duration == "EXTRA_TIME":
                    note = "(OT)"
                elif duration == "PENALTY_SHOOTOUT" and row[6] is not None and row[7] is not None:
                    note = f"(pens {row[6]}-{row[7]})"
            out.append((c, rnd, slot, side, code if code is not None else "TBD", row[score_i], state, note))
    return out


def fact_summary(scorers, standings, teams, players, matches, referees, pins):
    out = []
    pens = defaultdict(list)
    for c, name, p in penalty_leaders(scorers):
        pens[c].append((name, p))
    for c, rows in pens.items():
        m = max(p for _, p in rows)
        names = ", ".join(sorted(n for n, _ in rows if n is not None))
        if m == 1:
            out.append((c, "Penalty Leaders", f"{len(rows)} players", "1 penalty each"))
        else:
            out.append((c, "Penalty Merchant", names, f"{m} penalties"))
    for c, name, pts, gd in worst_team(standings, teams):
        if None not in (name, pts, gd):
            out.append((c, "Worst Team", name, f"{pts} pts, {gd} GD"))

    def tied(rows, fact, unit):
        per = defaultdict(list)
        for c, name, v in rows:
            per[c].append((name, v))
        for c, items in per.items():
            v = max(x for _, x in items)
            out.append((c, fact, ", ".join(sorted(n for n, _ in items if n is not None)), f"{v} {unit}"))

    tied(top_scoring_teams(matches, teams), "Most Goals", "goals")
    for c, name, dob, age_ in oldest_scorer(scorers, players, pins):
        if name is not None and age_ is not None:
            out.append((c, "Oldest Scorer", name, f"{age_} years old"))
    for c, name, avg, kind in squad_age_extremes(players, teams, pins):
        if name is not None and avg is not None:
            out.append((c, "Oldest Squad" if kind == "oldest" else "Youngest Squad", name, f"{avg:.1f} avg age"))
    for fact, rows, unit in (("Highest-Scoring Match", highest_scoring_match(matches, teams), "goals"),
                             ("Biggest Margin", biggest_margin(matches, teams), "goal margin")):
        for c, hn, an, hs, as_, v in rows:
            if None not in (hn, an, hs, as_, v):
                out.append((c, fact, f"{hn} {hs}-{as_} {an}", f"{v} {unit}"))
    tied(most_clean_sheets(matches, teams), "Most Clean Sheets", "clean sheets")
    for c, name, n, avg in referee_goal_average(referees, matches):
        if name is not None and avg is not None:
            out.append((c, "Goals Follow This Ref", name, f"{avg:.1f} avg over {n} games"))
    return out


def standings_movement(standings):
    groups = defaultdict(list)
    once = {}
    for r in sorted(standings, key=lambda r: (r[3] is None, r[3] or 0, r[4] is None, r[4] or 0)):
        once.setdefault((r[0], r[2], r[1]), r)
    for r in once.values():
        groups[(r[0], r[2])].append(r)
    out = []
    for (c, t), rows in groups.items():
        rows.sort(key=lambda r: r[1])
        for prev, cur in zip(rows, rows[1:]):
            out.append((c, t, cur[1], prev[1], cur[3], prev[3],
                        None if cur[3] is None or prev[3] is None else prev[3] - cur[3],
                        None if cur[4] is None or prev[4] is None else cur[4] - prev[4]))
    return out


def referee_assignment_lead(docs):
    first = {}
    for d in by_endpoint(docs, "matches"):
        for pos, m in enumerate(arr(get(d["obj"], "matches"))):
            mid = integer(get(m, "id"))
            if mid is None:
                continue
            for r in arr(get(m, "referees")):
                rid = integer(get(r, "id"))
                if rid is None:
                    continue
                key = (d["competition_code"], mid, rid)
                cand = (d["snap_shot_date"], pos, text(get(m, "utcDate")))
                if key not in first or (cand[0], cand[1]) < (first[key][0], first[key][1]):
                    first[key] = cand
    out = []
    for (c, mid, rid), (snap, _, utc) in first.items():
        kickoff = dt.datetime.fromisoformat(utc.replace("Z", "+00:00")) if utc else None
        lead = None if kickoff is None else (kickoff - key_time(snap)) // dt.timedelta(minutes=1)
        out.append((c, mid, rid, snap, kickoff, lead))
    return out


def _kickoff(v):
    try:
        return dt.datetime.fromisoformat(v.replace("Z", "+00:00")) if isinstance(v, str) else None
    except ValueError:
        return None


def group_form_table(docs, length=5):
    rows = []
    for d in by_endpoint(docs, "standings"):
        for g in arr(get(d["obj"], "standings")):
            group = text(get(g, "group"))
            if group is None:
                continue
            for r in arr(get(g, "table")):
                rows.append((d["competition_code"], group, d["snap_shot_date"], integer(get(r, "position")),
                             integer(get(r, "team", "id")), text(get(r, "team", "name")), integer(get(r, "playedGames")),
                             text(get(r, "form"))))
    newest = {}
    for r in rows:
        newest[r[:2]] = max(newest.get(r[:2], ""), r[2])
    results = defaultdict(list)
    for c, m in match_elements(docs):
        if text(get(m, "stage")) != "GROUP_STAGE" or text(get(m, "status")) != "FINISHED":
            continue
        h, a = integer(get(m, "homeTeam", "id")), integer(get(m, "awayTeam", "id"))
        hs, as_ = field_score(m, "home", True), field_score(m, "away", True)
        if None in (h, a, hs, as_):
            continue
        when, mid = _kickoff(get(m, "utcDate")), integer(get(m, "id"))
        for team, f, x in ((h, hs, as_), (a, as_, hs)):
            results[(c, team)].append((when, mid, "W" if f > x else "L" if f < x else "D"))
    form = {}
    for k, rs in results.items():
        # Newest kick-off first, unknown kick-offs last, then the greater match id, then the result.
        rs.sort(key=lambda r: (r[0] is None, -(r[0].timestamp() if r[0] else 0), r[1] is None, -(r[1] or 0), r[2]))
        form[k] = ",".join(r[2] for r in rs[:length])
    out = []
    for r in rows:
        if r[2] == newest[r[:2]]:
            computed = form.get((r[0], r[4]))
            out.append((*r, computed, r[7] == computed))
    return out


def scorer_team_changes(scorers):
    days = defaultdict(lambda: [set(), []])
    for c, snap, pid, name, tid, *_ in scorers:
        if pid is None:
            continue
        day = days[(c, pid, snap)]
        if tid is not None:
            day[0].add(tid)
        if name is not None:
            day[1].append(name)
    by_player = defaultdict(list)
    for (c, pid, snap), (tids, names) in days.items():
        by_player[(c, pid)].append((snap, ",".join(sorted(tids)) or None, max(names) if names else None))
    out = []
    for (c, pid), rows in by_player.items():
        rows.sort()
        last = None
        for snap, team, name in rows:
            if team is None:
                continue
            if last is not None and team != last[1]:
                out.append((c, pid, name, snap, last[0], last[1], team))
            last = (snap, team)
    return out
