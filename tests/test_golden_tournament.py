"""Golden answers on the hand-made tournament, worked out by hand from the rules each job states."""

from __future__ import annotations

import datetime as dt

import pytest

from snapmart import jobs
from tests import golden
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def q(spark, folder, name, *cols):
    df = getattr(jobs, name)(spark, folder)
    return rows_of(df.select(*cols) if cols else df)


def test_documents_and_quarantine(spark, folder):
    docs = q(spark, folder, "scan_raw_json", "path")
    assert len(docs) == 10
    assert ("GT/2026-06-20_09-00/matches_2026-06-20_09-00.json",) not in docs
    reasons = {r[0].split("/")[-1]: r[2] for r in q(spark, folder, "quarantine_invalid_files")}
    assert reasons == {
        "stray.json": "bad_path",
        f"odds_{golden.PIN}.json": "unknown_endpoint",
        "teams_2026-06-18_10-00.json": "empty",
        "matches_2026-06-20_09-00.json": "invalid_json",
    }


def test_routing(spark, folder):
    routes = {r[0].split("/")[-1]: (r[1], r[2]) for r in q(spark, folder, "route_endpoint")}
    assert routes[f"wc_metadata_{golden.PIN}.json"] == ("stg_metadata", True)
    assert routes[f"odds_{golden.PIN}.json"] == ("stg_odds", False)
    assert "stray.json" not in routes


def test_dimensions(spark, folder):
    teams = q(spark, folder, "dim_teams", "team_id", "team_name", "group_name")
    assert teams == [("1", "Aland", "Group A"), ("2", "Borun", "Group A"), ("3", "Cesta", "Group B"), ("4", "Dovia", "Group B")]
    players = q(spark, folder, "dim_players", "player_id", "player_name", "date_of_birth", "team_id")
    assert players == [("10", "Ana", "2000-02-29", "1"), ("20", "Bo", "1990-06-19", "2"),
                       ("30", "Cy", None, "3"), ("50", "Eli", "1980-01-01", "5")]


def test_scorers_keep_each_days_last_non_empty_snapshot(spark, folder):
    rows = q(spark, folder, "fct_scorers", "snapshot_date", "player_name", "goals", "assists", "penalties")
    assert rows == [
        (golden.PIN, "Ana", 3, 0, 1),
        (golden.PIN, "Bo", 1, 1, 0),
        ("2026-06-19_09-00", "Ana", 1, 0, 1),
        ("2026-06-19_09-00", "Bo", 2, 1, 1),
    ]


def test_standings_skip_a_null_array(spark, folder):
    days = {r[0] for r in q(spark, folder, "fct_standings", "snapshot_date")}
    assert days == {golden.PIN}


def test_match_facts(spark, folder):
    assert q(spark, folder, "fct_matches", "match_id", "home_score", "away_score") == [(1, 3, 0), (2, 0, 0), (3, 2, 2), (4, 1, 0)]
    knockout = q(spark, folder, "fct_knockout", "match_id", "home_score", "away_score", "home_penalties", "away_penalties", "winner_id")
    assert knockout == [(3, 2, 2, 3, 4, 4), (4, None, None, None, None, 3), (5, None, None, None, None, None)]
    assert len(q(spark, folder, "fct_match_referees")) == 4


def test_leaders(spark, folder):
    assert q(spark, folder, "penalty_leaders", "player_name", "penalties") == [("Ana", 1), ("Bo", 1)]
    assert q(spark, folder, "worst_team", "team_name", "points", "goal_difference") == [("Borun", 0, -3)]
    assert q(spark, folder, "top_scoring_teams", "team_name", "goals_for") == [("Aland", 5)]
    assert q(spark, folder, "oldest_scorer", "player_name", "date_of_birth", "age") == [("Bo", "1990-06-19", 35)]
    assert q(spark, folder, "squad_age_extremes", "kind", "team_name", "avg_age") == [("oldest", "Cesta", None), ("youngest", "Aland", 26.0)]
    assert q(spark, folder, "highest_scoring_match", "home_name", "away_name", "total_goals") == [("Aland", "Dovia", 4)]
    assert q(spark, folder, "biggest_margin", "home_name", "away_name", "margin") == [("Aland", "Borun", 3)]
    assert q(spark, folder, "most_clean_sheets", "team_name", "clean_sheets") == [("Cesta", 2)]
    assert q(spark, folder, "referee_goal_average", "referee_name", "matches", "avg_goals") == [("Sol", 2, 2.5)]


def test_headline_figures_and_races(spark, folder):
    assert q(spark, folder, "scoring_kpis", "top_player", "top_goals", "total_goals", "players") == [("Bo", 2, 3, 2)]
    assert q(spark, folder, "assist_kpis", "top_player", "top_assists", "total_assists", "players") == [("Bo", 1, 1, 1)]
    race = {(r[0], r[1]) for r in q(spark, folder, "goals_race", "player_name", "rank")}
    # Ana peaked at 3 before being revised down, so she ranks first although Bo leads now.
    assert race == {("Ana", 1), ("Bo", 2)}


def test_knockout_and_bracket(spark, folder):
    results = q(spark, folder, "knockout_results", "match_id", "home_tla", "away_tla", "winner")
    assert results == [(3, "ALA", "DOV", "away"), (4, "CES", "BOR", "home"), (5, "DOV", "CES", None)]
    slots = q(spark, folder, "bracket_slots", "round_no", "slot", "match_id")
    assert slots == [(0, 0, 3), (0, 1, 4), (1, 0, 5)]
    outcomes = {(r[0], r[1], r[2]): r[3:] for r in q(spark, folder, "bracket_outcomes", "round_no", "slot", "side", "label", "score", "state", "note")}
    assert outcomes[(0, 0, "away")] == ("DOV", 2, "winner", "(pens 3-4)")
    assert outcomes[(0, 0, "home")] == ("ALA", 2, "eliminated", None)
    assert outcomes[(1, 0, "home")] == ("DOV", None, "neutral", None)
    assert q(spark, folder, "bracket_consistency") == []


def test_fact_summary(spark, folder):
    facts = {r[1]: (r[2], r[3]) for r in q(spark, folder, "fact_summary")}
    assert facts["Penalty Leaders"] == ("2 players", "1 penalty each")
    assert facts["Worst Team"] == ("Borun", "0 pts, -3 GD")
    assert facts["Most Goals"] == ("Aland", "5 goals")
    assert facts["Oldest Scorer"] == ("Bo", "35 years old")
    assert facts["Youngest Squad"] == ("Aland", "26.0 avg age")
    assert "Oldest Squad" not in facts  # its mean age is null
    assert facts["Highest-Scoring Match"] == ("Aland 2-2 Dovia", "4 goals")
    assert facts["Biggest Margin"] == ("Aland 3-0 Borun", "3 goal margin")
    assert facts["Most Clean Sheets"] == ("Cesta", "2 clean sheets")
    assert facts["Goals Follow This Ref"] == ("Sol", "2.5 avg over 2 games")


def test_history(spark, folder):
    state = {r[0]: r[1:] for r in q(spark, folder, "latest_match_state", "match_id", "last_seen_snapshot", "status")}
    assert state[3] == ("2026-06-19_21-00", "FINISHED")
    changes = q(spark, folder, "match_changes", "match_id", "snap_shot_date", "previous_status", "status")
    assert (3, "2026-06-19_21-00", "TIMED", "FINISHED") in changes
    assert (5, "2026-06-17_09-00", None, "TIMED") in changes
    assert all(c[0] != 5 or c[1] == "2026-06-17_09-00" for c in changes)  # match 5 never changed
    revisions = q(spark, folder, "tally_revisions", "player_name", "snapshot_date", "goals", "previous_goals")
    assert revisions == [("Ana", "2026-06-19_09-00", 1, 3)]
    deltas = {(r[0], r[1]): r[2] for r in q(spark, folder, "daily_goal_deltas", "player_id", "snapshot_date", "goals_delta")}
    assert deltas == {("10", golden.PIN): 3, ("10", "2026-06-19_09-00"): -2, ("20", golden.PIN): 1, ("20", "2026-06-19_09-00"): 1}
    latency = {r[0]: r[1] for r in q(spark, folder, "result_latency", "match_id", "latency_minutes")}
    kickoff = dt.datetime(2026, 6, 15, 13, 0)
    assert latency[1] == int((dt.datetime(2026, 6, 19, 21, 0) - kickoff).total_seconds() // 60)


def test_records(spark, folder):
    records = {r[0]: r[1:] for r in q(spark, folder, "team_match_records", "team_id", "played", "won", "drawn", "lost")}
    assert records[1] == (2, 1, 1, 0)  # the shoot-out counts as a draw
    groups = {(r[0], r[1]): r[2:] for r in q(spark, folder, "computed_group_tables", "group_name", "team_id", "points", "goal_difference")}
    assert groups[("Group A", 1)] == (3, 3)
    assert groups[("Group B", 4)] == (1, 0)
    assert q(spark, folder, "standings_reconciliation") == []
    progression = {r[0]: r[1:] for r in q(spark, folder, "knockout_progression", "team_id", "furthest_stage", "champion")}
    assert progression == {1: ("LAST_32", False), 2: ("LAST_32", False), 3: ("LAST_16", False), 4: ("LAST_16", False)}


def test_lake_health(spark, folder):
    gaps = q(spark, folder, "pinned_snapshot_gaps")
    assert gaps == []
    latest = {r[0]: r[1] for r in q(spark, folder, "latest_snapshots", "table_name", "latest_snapshot")}
    assert latest["stg_matches"] == "2026-06-19_21-00"
    assert latest["stg_scorers"] == "2026-06-19_21-00"
    dup = {r[0].split("/")[-1]: r[1:4] for r in q(spark, folder, "duplicate_files", "path", "n_rows", "n_copies", "content_changed")}
    assert dup == {"scorers_2026-06-19_21-00.json": (2, 1, False), "scorers_2026-06-18_09-00.json": (2, 2, True)}
    anomalies = q(spark, folder, "payload_type_anomalies", "field", "value")
    assert anomalies == [("scorers.goals", '"3"')]
    inventory = {r[0]: r[1:] for r in q(spark, folder, "snapshot_inventory", "snap_shot_date", "n_paths", "n_documents", "complete")}
    assert inventory[golden.PIN] == (5, 4, False)
