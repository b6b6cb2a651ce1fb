"""Checks of the feed against itself on a hand-made feed: recomputed form and re-credited scorers.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

import pytest

from snapmart import jobs
from tests import golden
from tests.helpers import rows_of, same_rows


def side(tid):
    return {"id": tid, "name": f"T{tid}", "shortName": f"T{tid}", "tla": f"T{tid:02d}", "crest": None}


def group_match(mid, day, home, away, full, status="FINISHED", stage="GROUP_STAGE", group="Group A"):
    return {
        "id": mid, "utcDate": f"2026-06-{day:02d}T16:00:00Z", "status": status, "stage": stage, "group": group,
        "homeTeam": side(home), "awayTeam": side(away),
        "score": {"winner": None, "duration": "REGULAR", "fullTime": {"home": full[0], "away": full[1]}},
        "referees": [],
    }


MATCHES = [
    group_match(11, 11, 1, 2, (2, 0)),
    group_match(12, 15, 3, 1, (1, 1)),
    group_match(13, 19, 2, 3, (0, 1)),
    group_match(14, 20, 1, 3, (None, None), status="TIMED"),
    # Finished without a score: no result to count.
    group_match(15, 21, 1, 2, (None, None)),
    group_match(16, 22, 1, 2, (0, 3), stage="LAST_32", group=None),
    # Six matches between teams 4 and 5: the form keeps the newest five.
    *[group_match(20 + d, 10 + d, 4, 5, (1, 0) if d % 2 else (0, 1), group="Group B") for d in range(1, 7)],
]


def table_row(pos, tid, form, played=3):
    return {"position": pos, "team": side(tid), "playedGames": played, "form": form, "won": 0, "draw": 0, "lost": 0,
            "points": 0, "goalsFor": 0, "goalsAgainst": 0, "goalDifference": 0}


OLDER = {"standings": [
    {"group": "Group A", "table": [table_row(1, 1, "W", 1)]},
    {"group": "Group C", "table": [table_row(1, 7, None, 0)]},
]}
NEWER = {"standings": [
    {"group": "Group A", "table": [table_row(1, 1, "D,W"), table_row(2, 3, None), table_row(3, 2, "L")]},
    {"group": "Group B", "table": [table_row(1, 4, "L,W,L,W,L", 6), table_row(2, 5, "W,L,W,L,W", 6), table_row(3, 6, None, 0)]},
    {"group": None, "table": [table_row(1, 8, "W")]},
]}


def scorers_doc(*entries):
    return {"scorers": [{"player": {"id": pid, "name": name}, "team": {"id": tid}, "goals": 1} for pid, name, tid in entries]}


SCORERS = {
    "2026-06-18_09-00": scorers_doc((10, "Ana", 1), (20, "Bo", 2), (30, "Cy", None)),
    # An earlier poll of the 19th: the day's last poll is the one kept.
    "2026-06-19_08-00": scorers_doc((10, "Ana", 9)),
    "2026-06-19_09-00": scorers_doc((10, "Ana", 5), (20, "Bo", 2), (30, "Cy", 3)),
    # Ana without a team, Bo listed twice for two teams.
    "2026-06-20_09-00": scorers_doc((10, "Ana", None), (20, "Bo", 2), (20, "Bo", 4), (30, "Cy", 3)),
    "2026-06-21_09-00": scorers_doc((10, "Ana", 1), (30, "Cy", 4)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        golden.file_row("2026-06-22_09-00", "matches", {"matches": MATCHES}),
        golden.file_row("2026-06-19_09-00", "standings", OLDER),
        golden.file_row("2026-06-20_09-00", "standings", NEWER),
    ]
    rows += [golden.file_row(key, "scorers", doc) for key, doc in SCORERS.items()]
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("checks")), feed=rows)


def test_group_form_table(spark, folder):
    newer, older = "2026-06-20_09-00", "2026-06-19_09-00"
    assert rows_of(jobs.group_form_table(spark, folder)) == same_rows([
        ("GT", "Group A", newer, 1, 1, "T1", 3, "D,W", "D,W", True),
        ("GT", "Group A", newer, 2, 3, "T3", 3, None, "W,D", False),
        ("GT", "Group A", newer, 3, 2, "T2", 3, "L", "L,L", False),
        ("GT", "Group B", newer, 1, 4, "T4", 6, "L,W,L,W,L", "L,W,L,W,L", True),
        ("GT", "Group B", newer, 2, 5, "T5", 6, "W,L,W,L,W", "W,L,W,L,W", True),
        ("GT", "Group B", newer, 3, 6, "T6", 0, None, None, True),
        ("GT", "Group C", older, 1, 7, "T7", 0, None, None, True),
    ])


def test_scorer_team_changes(spark, folder):
    assert rows_of(jobs.scorer_team_changes(spark, folder)) == same_rows([
        ("GT", "10", "Ana", "2026-06-19_09-00", "2026-06-18_09-00", "1", "5"),
        ("GT", "20", "Bo", "2026-06-20_09-00", "2026-06-19_09-00", "2", "2,4"),
        ("GT", "10", "Ana", "2026-06-21_09-00", "2026-06-19_09-00", "5", "1"),
        ("GT", "30", "Cy", "2026-06-21_09-00", "2026-06-20_09-00", "3", "4"),
    ])
