"""Every covered query agrees with the brute-force restatement on whole test tables.

The odd folder holds nulls, repeated rows and repeated keys; sf0.01 holds truncated files,
integers written as strings and several competitions.
"""

from __future__ import annotations

import pytest

from snapmart import jobs
from tests import brute
from tests.helpers import data_root, rows_of, same_rows

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    folder = f"{data_root()}/{request.param}"
    feed = brute.read(folder, "feed_files")
    pins = brute.read(folder, "competition_pins")
    docs = brute.documents(feed)
    return {
        "folder": folder,
        "feed": feed,
        "pins": pins,
        "docs": docs,
        "teams": brute.dim_teams(docs, pins),
        "players": brute.dim_players(docs, pins),
        "standings": brute.fct_standings(docs),
        "scorers": brute.fct_scorers(docs),
        "matches": brute.fct_matches(docs),
        "knockout": brute.fct_knockout(docs),
        "referees": brute.fct_match_referees(docs),
    }


def _check(spark, tables, name, expected):
    got = rows_of(getattr(jobs, name)(spark, tables["folder"]))
    assert got == same_rows(expected)


def test_documents(spark, tables):
    expected = [(d["path"], d["competition_code"], d["snap_shot_date"], d["endpoint"], d["raw"]) for d in tables["docs"]]
    _check(spark, tables, "scan_raw_json", expected)


def test_quarantine(spark, tables):
    _check(spark, tables, "quarantine_invalid_files", brute.quarantine(tables["feed"]))


def test_list_snapshots(spark, tables):
    _check(spark, tables, "list_snapshots", brute.list_snapshots(tables["feed"]))


@pytest.mark.parametrize(
    "name,key",
    [
        ("dim_teams", "teams"),
        ("dim_players", "players"),
        ("fct_standings", "standings"),
        ("fct_scorers", "scorers"),
        ("fct_matches", "matches"),
        ("fct_knockout", "knockout"),
        ("fct_match_referees", "referees"),
    ],
)
def test_models(spark, tables, name, key):
    _check(spark, tables, name, tables[key])


def test_penalty_leaders(spark, tables):
    _check(spark, tables, "penalty_leaders", brute.penalty_leaders(tables["scorers"]))


def test_worst_team(spark, tables):
    _check(spark, tables, "worst_team", brute.worst_team(tables["standings"], tables["teams"]))


def test_top_scoring_teams(spark, tables):
    _check(spark, tables, "top_scoring_teams", brute.top_scoring_teams(tables["matches"], tables["teams"]))


def test_most_clean_sheets(spark, tables):
    _check(spark, tables, "most_clean_sheets", brute.most_clean_sheets(tables["matches"], tables["teams"]))


def test_highest_scoring_match(spark, tables):
    _check(spark, tables, "highest_scoring_match", brute.highest_scoring_match(tables["matches"], tables["teams"]))


def test_biggest_margin(spark, tables):
    _check(spark, tables, "biggest_margin", brute.biggest_margin(tables["matches"], tables["teams"]))


def test_referee_goal_average(spark, tables):
    _check(spark, tables, "referee_goal_average", brute.referee_goal_average(tables["referees"], tables["matches"]))


def test_scoring_kpis(spark, tables):
    _check(spark, tables, "scoring_kpis", brute.scoring_kpis(tables["scorers"]))


def test_team_match_records(spark, tables):
    _check(spark, tables, "team_match_records", brute.team_match_records(tables["matches"]))


def test_latest_match_state(spark, tables):
    _check(spark, tables, "latest_match_state", brute.latest_match_state(tables["docs"]))


def test_bracket_slots(spark, tables):
    _check(spark, tables, "bracket_slots", brute.bracket_slots(tables["knockout"]))


def test_late_files(spark, tables):
    _check(spark, tables, "late_files", brute.late_files(tables["feed"]))


def test_match_changes(spark, tables):
    _check(spark, tables, "match_changes", brute.match_changes(tables["docs"]))


def test_result_latency(spark, tables):
    _check(spark, tables, "result_latency", brute.result_latency(tables["docs"]))


def test_tally_revisions(spark, tables):
    _check(spark, tables, "tally_revisions", brute.tally_revisions(tables["scorers"]))


def test_daily_goal_deltas(spark, tables):
    _check(spark, tables, "daily_goal_deltas", brute.daily_goal_deltas(tables["scorers"]))


def test_head_to_head(spark, tables):
    _check(spark, tables, "head_to_head", brute.head_to_head(tables["matches"]))


def test_computed_group_tables(spark, tables):
    _check(spark, tables, "computed_group_tables", brute.computed_group_tables(tables["docs"]))


def test_standings_reconciliation(spark, tables):
    computed = brute.computed_group_tables(tables["docs"])
    _check(spark, tables, "standings_reconciliation", brute.standings_reconciliation(tables["standings"], computed))


def test_referee_workload(spark, tables):
    _check(spark, tables, "referee_workload", brute.referee_workload(tables["referees"]))


def test_player_career_totals(spark, tables):
    _check(spark, tables, "player_career_totals", brute.player_career_totals(tables["scorers"]))


def test_cross_competition_top_scorers(spark, tables):
    career = brute.player_career_totals(tables["scorers"])
    _check(spark, tables, "cross_competition_top_scorers", brute.cross_competition_top_scorers(career))


def test_snapshot_inventory(spark, tables):
    _check(spark, tables, "snapshot_inventory", brute.snapshot_inventory(tables["feed"], tables["docs"]))


def test_latest_snapshots(spark, tables):
    _check(spark, tables, "latest_snapshots", brute.latest_snapshots(tables["docs"]))


def test_pinned_snapshot_gaps(spark, tables):
    _check(spark, tables, "pinned_snapshot_gaps", brute.pinned_snapshot_gaps(tables["docs"], tables["pins"]))


def test_squad_additions_after_pin(spark, tables):
    _check(spark, tables, "squad_additions_after_pin", brute.squad_additions_after_pin(tables["docs"], tables["pins"]))


def test_incremental_load(spark, tables):
    staged = brute.read(tables["folder"], "staged_keys")
    _check(spark, tables, "incremental_load", brute.incremental_load(tables["docs"], staged))


def test_oldest_scorer(spark, tables):
    _check(spark, tables, "oldest_scorer", brute.oldest_scorer(tables["scorers"], tables["players"], tables["pins"]))


def test_squad_age_extremes(spark, tables):
    _check(spark, tables, "squad_age_extremes", brute.squad_age_extremes(tables["players"], tables["teams"], tables["pins"]))


def test_assist_kpis(spark, tables):
    _check(spark, tables, "assist_kpis", brute.assist_kpis(tables["scorers"]))


def test_goals_race(spark, tables):
    _check(spark, tables, "goals_race", brute.goals_race(tables["scorers"]))


def test_standings_series_and_group_table(spark, tables):
    series = brute.standings_series(tables["standings"], tables["teams"])
    _check(spark, tables, "standings_series", series)
    _check(spark, tables, "group_current_table", brute.group_current_table(series))


def test_knockout_results(spark, tables):
    _check(spark, tables, "knockout_results", brute.knockout_results(tables["knockout"], tables["teams"]))


def test_payload_type_anomalies(spark, tables):
    _check(spark, tables, "payload_type_anomalies", brute.payload_type_anomalies(tables["docs"]))


def test_matches_as_of(spark, tables):
    import datetime as dt

    cutoff = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)
    earlier = brute.documents([r for r in tables["feed"] if r["landed_at"] < cutoff])
    _check(spark, tables, "matches_as_of", brute.fct_matches(earlier))


def test_approximate_sketches_stay_within_their_bounds(spark, tables):
    exact = {}
    for d in brute.by_endpoint(tables["docs"], "scorers"):
        for s in brute.arr(brute.get(d["obj"], "scorers")):
            pid = brute.text(brute.get(s, "player", "id"))
            if pid is not None:
                exact.setdefault(d["competition_code"], set()).add(pid)
    got = dict(rows_of(jobs.approx_distinct_scorers(spark, tables["folder"])))
    assert set(got) == set(exact)
    assert all(abs(got[c] - len(ids)) <= 0.05 * len(ids) for c, ids in exact.items())

    totals = {}
    for c, mid, stage, h, a, hs, as_ in tables["matches"]:
        if hs is not None and as_ is not None:
            totals.setdefault(c, []).append(hs + as_)
    for c, n, median, p90 in rows_of(jobs.approx_goal_quantiles(spark, tables["folder"])):
        values = sorted(totals[c])
        assert n == len(values)
        for q, got_value in ((0.5, median), (0.9, p90)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_goals_series(spark, tables):
    _check(spark, tables, "goals_series", brute.goals_series(tables["scorers"]))


def test_assists_race(spark, tables):
    _check(spark, tables, "assists_race", brute.assists_race(tables["scorers"]))


def test_group_lists_series_and_order(spark, tables):
    series = brute.standings_series(tables["standings"], tables["teams"])
    _check(spark, tables, "group_list", sorted({(r[0], r[7]) for r in series if r[7] is not None}))
    _check(spark, tables, "group_series", [(r[0], r[1], r[6], r[2]) for r in series if r[7] == "Group A"])
    _check(spark, tables, "group_team_order", brute.group_team_order(brute.group_current_table(series)))


def test_knockout_progression(spark, tables):
    _check(spark, tables, "knockout_progression", brute.knockout_progression(tables["knockout"]))


def test_bracket_outcomes(spark, tables):
    slots = brute.bracket_slots(tables["knockout"])
    results = brute.knockout_results(tables["knockout"], tables["teams"])
    _check(spark, tables, "bracket_outcomes", brute.bracket_outcomes(slots, results))


def test_fact_summary(spark, tables):
    expected = brute.fact_summary(tables["scorers"], tables["standings"], tables["teams"], tables["players"],
                                  tables["matches"], tables["referees"], tables["pins"])
    _check(spark, tables, "fact_summary", expected)


def test_standings_movement(spark, tables):
    _check(spark, tables, "standings_movement", brute.standings_movement(tables["standings"]))


def test_referee_assignment_lead(spark, tables):
    _check(spark, tables, "referee_assignment_lead", brute.referee_assignment_lead(tables["docs"]))


def test_group_form_table(spark, tables):
    _check(spark, tables, "group_form_table", brute.group_form_table(tables["docs"]))


def test_scorer_team_changes(spark, tables):
    _check(spark, tables, "scorer_team_changes", brute.scorer_team_changes(tables["scorers"]))
