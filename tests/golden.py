"""A small hand-made tournament written as landed feed files, with odd rows.

All names, ids and values are made up for the tests. The competition 'GT' is pinned at
2026-06-18_14-14 with reference date 2026-06-18. Besides the clean files the feed holds an exact
repeated row, a re-upload with changed content, a cut-short newer matches file, an empty file,
a file of an unknown endpoint, a path with too few segments, a goal tally written as a string and
a null standings array.
"""

from __future__ import annotations

import datetime as dt
import json

PIN = "2026-06-18_14-14"
AS_OF = dt.date(2026, 6, 18)

TEAMS = [
    # id, name, tla, squad [(id, name, birth date)]
    (1, "Aland", "ALA", [(10, "Ana", "2000-02-29")]),
    (2, "Borun", "BOR", [(20, "Bo", "1990-06-19")]),
    (3, "Cesta", "CES", [(30, "Cy", None)]),
    (4, "Dovia", "DOV", []),
    (5, "Elmar", "ELM", [(50, "Eli", "1980-01-01")]),
]

TABLES = {
    # group: [(team id, position, points, goals for, goals against)]
    "Group A": [(1, 1, 3, 3, 0), (2, 2, 0, 0, 3)],
    "Group B": [(3, 1, 1, 0, 0), (4, 2, 1, 0, 0)],
}


def team(tid):
    name = {t[0]: t for t in TEAMS}.get(tid)
    if name is None:
        return {"id": None, "name": None, "shortName": None, "tla": None, "crest": None}
    return {"id": tid, "name": name[1], "shortName": name[1], "tla": name[2], "crest": f"https://crests.example.invalid/{tid}.svg"}


def match(mid, stage, status, home, away, winner, duration, full, regular=None, extra=None, pens=None, referee=None, group=None):
    score = {"winner": winner, "duration": duration,
             "fullTime": {"home": full[0], "away": full[1]} if full else {"home": None, "away": None},
             "halfTime": {"home": None, "away": None}}
    if regular is not None:
        score["regularTime"] = {"home": regular[0], "away": regular[1]}
    if extra is not None:
        score["extraTime"] = {"home": extra[0], "away": extra[1]}
    if pens is not None:
        score["penalties"] = {"home": pens[0], "away": pens[1]}
    return {
        "id": mid, "utcDate": "2026-06-15T13:00:00Z", "status": status, "matchday": 1, "stage": stage, "group": group,
        "homeTeam": team(home), "awayTeam": team(away), "score": score,
        "referees": [] if referee is None else [{"id": 900 + len(referee), "name": referee, "type": "REFEREE", "nationality": "X"}],
    }


LATEST_MATCHES = [
    match(1, "GROUP_STAGE", "FINISHED", 1, 2, "HOME_TEAM", "REGULAR", (3, 0), referee="Rin", group="Group A"),
    match(2, "GROUP_STAGE", "FINISHED", 3, 4, "DRAW", "REGULAR", (0, 0), referee="Rin", group="Group B"),
    match(3, "LAST_32", "FINISHED", 1, 4, "AWAY_TEAM", "PENALTY_SHOOTOUT", (5, 6), regular=(2, 2), extra=(0, 0), pens=(3, 4), referee="Sol"),
    match(4, "LAST_32", "FINISHED", 3, 2, "HOME_TEAM", "REGULAR", (1, 0), referee="Sol"),
    match(5, "LAST_16", "TIMED", 4, 3, None, "REGULAR", None),
]


def teams_doc():
    return {"count": len(TEAMS), "teams": [
        {**team(tid), "coach": {"id": 700 + tid, "name": f"Coach {name}", "dateOfBirth": None, "nationality": "X"},
         "squad": [{"id": pid, "name": pname, "position": "Offence", "dateOfBirth": dob, "nationality": "X"} for pid, pname, dob in squad]}
        for tid, name, _, squad in TEAMS]}


def standings_doc():
    return {"standings": [
        {"stage": "GROUP_STAGE", "type": "TOTAL", "group": g, "table": [
            {"position": pos, "team": team(tid), "playedGames": 1, "form": None, "won": 0, "draw": 0, "lost": 0,
             "points": pts, "goalsFor": gf, "goalsAgainst": ga, "goalDifference": gf - ga}
            for tid, pos, pts, gf, ga in rows]}
        for g, rows in TABLES.items()]}


def scorer(pid, name, tid, goals, assists, pens):
    return {"player": {"id": pid, "name": name}, "team": {"id": tid, "name": team(tid)["name"]},
            "goals": goals, "assists": assists, "penalties": pens}


SCORERS = {
    "2026-06-18_09-00": [scorer(10, "Ana", 1, 1, None, None)],
    # The goal tally written as a JSON string, as the feed sometimes does.
    PIN: [scorer(10, "Ana", 1, "3", None, 1), scorer(20, "Bo", 2, 1, 1, None)],
    "2026-06-19_09-00": [scorer(10, "Ana", 1, 1, None, 1), scorer(20, "Bo", 2, 2, 1, 1)],
    "2026-06-19_21-00": [],
}


def landed(key, minutes=5):
    t = dt.datetime.strptime(key, "%Y-%m-%d_%H-%M").replace(tzinfo=dt.timezone.utc)
    return t + dt.timedelta(minutes=minutes)


def file_row(key, endpoint, doc, minutes=5, comp="GT", text=None):
    name = "wc_metadata" if endpoint == "metadata" else endpoint
    return {"path": f"{comp}/{key}/{name}_{key}.json", "landed_at": landed(key, minutes),
            "content": text if text is not None else json.dumps(doc, indent=2)}


def feed_rows() -> list[dict]:
    rows = []
    older = [dict(m, status="TIMED", score={**m["score"], "winner": None}) for m in LATEST_MATCHES]
    rows.append(file_row("2026-06-17_09-00", "matches", {"matches": older}))
    rows.append(file_row("2026-06-19_21-00", "matches", {"matches": LATEST_MATCHES}))
    # A newer matches file cut short in transfer: not a document, so the earlier one stays latest.
    text = json.dumps({"matches": LATEST_MATCHES}, indent=2)
    rows.append(file_row("2026-06-20_09-00", "matches", None, text=text[: len(text) // 2]))
    rows.append(file_row(PIN, "teams", teams_doc()))
    rows.append(file_row(PIN, "standings", standings_doc()))
    rows.append(file_row("2026-06-19_09-00", "standings", {"standings": None}))
    rows.append(file_row(PIN, "metadata", {"id": 77, "code": "GT"}))
    for key, scorers in SCORERS.items():
        rows.append(file_row(key, "scorers", {"count": len(scorers), "scorers": scorers}))
    # An exact repeat of one row, and a later re-upload of the 09-00 scorers with a changed tally.
    rows.append(dict(rows[-1]))
    rows.append(file_row("2026-06-18_09-00", "scorers", {"scorers": [scorer(10, "Ana", 1, 2, None, None)]}, minutes=90))
    rows.append(file_row(PIN, "odds", {"msg": "not staged"}))
    rows.append(file_row("2026-06-18_10-00", "teams", None, text="   \n"))
    rows.append({"path": "GT/stray.json", "landed_at": landed(PIN), "content": "{}"})
    return rows


def pins_rows() -> list[dict]:
    return [{"competition_code": "GT", "competition_id": 77, "pinned_snapshot": PIN, "as_of": AS_OF}]


FEED_SCHEMA = "path string, landed_at timestamp, content string"
PINS_SCHEMA = "competition_code string, competition_id bigint, pinned_snapshot string, as_of date"
STAGED_SCHEMA = (
    "staged_id bigint, competition_code string, snap_shot_date string, endpoint string, source_path string, loaded_at timestamp"
)


def write_tables(spark, folder: str, feed=None, pins=None, staged=None) -> str:
    """Write the feed tables as Parquet files named as the jobs expect; returns ``folder``."""
    spark.createDataFrame(feed if feed is not None else feed_rows(), FEED_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/feed_files.parquet")
    spark.createDataFrame(pins if pins is not None else pins_rows(), PINS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/competition_pins.parquet")
    spark.createDataFrame(staged or [], STAGED_SCHEMA).coalesce(1).write.parquet(f"{folder}/staged_keys.parquet")
    return folder
