"""Team strengths against exact solutions; squad spans, field catalogue and change archive against the documents."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from snapmart import jobs
from snapmart.plans.catalog import field_counts, payload_catalog
from snapmart.plans.model_checks import check_models
from snapmart.plans.models import MODEL_NAMES
from snapmart.plans.ratings import team_strengths
from tests import brute
from tests.helpers import data_root, rows_of, same_rows

MATCHES = "competition_code string, match_id int, stage string, home_id int, away_id int, home_score int, away_score int"


def exact_strengths(matches: list[tuple]) -> dict[int, tuple]:
    """Strengths by Newton's method on the dense equations."""
    matches = [m for m in matches if None not in m and m[0] != m[1]]
    teams = sorted({t for m in matches for t in m[:2]})
    place = {team: i for i, team in enumerate(teams)}
    met, points = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    for home, away, ours, theirs in matches:
        h, a = place[home], place[away]
        met[h, a] += 1
        met[a, h] += 1
        won = (ours > theirs) + (ours == theirs) / 2
        points[h] += won
        points[a] += 1 - won
    x = np.zeros(len(teams))
    for _ in range(200):
        s = np.exp(x)
        ours = s[:, None] / (s[:, None] + s)
        weight = met * ours * (1 - ours)
        slope = np.diag(2 * s / (1 + s) ** 2 + weight.sum(1)) - weight
        x += np.clip(np.linalg.solve(slope, points + 1 - 2 * s / (1 + s) - (met * ours).sum(1)), -2, 2)
    return {team: (int(met[i].sum()), points[i], np.exp(x[i])) for team, i in place.items()}


def check_strengths(found, matches) -> None:
    exact = exact_strengths(matches)
    found = {r.team_id: r for r in found.collect()}
    assert found.keys() == exact.keys()
    for team, (n, points, strength) in exact.items():
        assert (found[team].matches, found[team].points) == (n, points)
        assert found[team].strength == pytest.approx(strength, rel=1e-3)


def test_strengths_along_a_chain_and_in_separate_groups(spark):
    # Each team of the chain always beats the next; two others meet only each other; the rest do not count.
    matches = [(team, team + 1, 2, 0) for team in range(25) for _ in range(8)] + [(100, 101, 1, 1), (101, 100, 0, 3)]
    odd = [(1, 1, 2, 0), (None, 1, 2, 0), (1, 2, None, 0)]
    df = spark.createDataFrame([("A", 1, "FINAL", *m) for m in matches + odd], MATCHES)
    check_strengths(team_strengths(df), matches)


def test_strengths_of_a_table(spark):
    folder = f"{data_root()}/odd"
    matches = brute.fct_matches(brute.documents(brute.read(folder, "feed_files")))
    check_strengths(jobs.team_strengths(spark, folder), [m[3:7] for m in matches])


def test_strengths_without_matches(spark):
    assert team_strengths(spark.createDataFrame([], MATCHES)).collect() == []


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def lake(request):
    folder = f"{data_root()}/{request.param}"
    return folder, brute.documents(brute.read(folder, "feed_files"))


def walked(value, field: str, out: Counter) -> Counter:
    kinds = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
    children = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
    for key, child in children:
        name = field + key if key == "[]" and isinstance(value, list) else f"{field}.{key}" if field else key
        out[name, kinds[type(child)]] += 1
        walked(child, name, out)
    return out


def test_catalog_matches_a_recursive_count(spark, lake):
    folder, docs = lake
    found: dict[tuple, list] = defaultdict(list)
    for doc in docs:
        for (field, kind), count in walked(json.loads(doc["raw"]), "", Counter()).items():
            found[doc["endpoint"], field, kind].append((count, doc["snap_shot_date"]))
    expected = [
        (*key, sum(n for n, _ in seen), len(seen), min(k for _, k in seen), max(k for _, k in seen)) for key, seen in found.items()
    ]
    assert rows_of(jobs.payload_catalog(spark, folder)) == same_rows(expected)


def test_fields_of_odd_documents(spark):
    assert field_counts('{"a": 1, "a": [[], {"b": null}]}') == {("a", "array"): 1, ("a[]", "array"): 1, ("a[]", "object"): 1, ("a[].b", "null"): 1}
    assert field_counts("[true, 2]") == {("[]", "boolean"): 1, ("[]", "number"): 1}
    assert field_counts('"text"') == field_counts("{}") == field_counts("9" * 5000) == {}
    deep = "[" * 400 + "]" * 400
    docs = spark.createDataFrame([("teams", "2026", deep), ("teams", "2027", "[]")], "endpoint string, snap_shot_date string, raw string")
    assert payload_catalog(docs).count() == 399


def test_spans_give_back_every_squad(spark, lake):
    folder, docs = lake
    spans = defaultdict(list)
    for row in jobs.squad_history(spark, folder).collect():
        spans[row.competition_code].append(tuple(row)[1:])
    for code, own in spans.items():
        starts = {(team, player, start) for team, player, *_, start, _ in own}
        assert len(starts) == len(own)
        for team, player, *state, start, end in own:
            # A span that ends where an equal one begins should have been one span.
            assert (team, player, *state, end) not in {(t, p, *s, b) for t, p, *s, b, _ in own if end}
    seen = 0
    for doc in docs:
        if doc["endpoint"] != "teams":
            continue
        squad: dict = {}
        for team in brute.arr(brute.get(doc["obj"], "teams")):
            for player in brute.arr(brute.get(team, "squad")):
                pair = brute.text(brute.get(team, "id")), brute.text(brute.get(player, "id"))
                if None not in pair:
                    squad.setdefault(pair, tuple(brute.text(brute.get(player, name)) for name in ("name", "position", "dateOfBirth")))
        if squad:
            key = doc["snap_shot_date"]
            valid = {(t, p): tuple(s) for t, p, *s, start, end in spans[doc["competition_code"]] if start <= key and (end is None or key < end)}
            assert valid == squad
            seen += 1
    assert seen


def test_archived_changes_give_back_every_document(spark, lake, tmp_path):
    folder, docs = lake
    archive = f"{tmp_path}/changes"
    first = rows_of(jobs.archive_changes(spark, folder, archive))
    streams = defaultdict(list)
    for doc in docs:
        streams[doc["competition_code"], doc["endpoint"]].append((doc["snap_shot_date"], doc["path"], doc["raw"]))
    expected = []
    for (code, endpoint), stream in streams.items():
        runs: list[list] = []
        for key, path, raw in sorted(stream):
            if not runs or runs[-1][-1] != raw:
                runs.append([path, code, endpoint, key, key, 0, raw])
            runs[-1][4], runs[-1][5] = key, runs[-1][5] + 1
        expected += runs
    assert first == same_rows(expected)
    assert rows_of(jobs.archive_changes(spark, folder, archive)) == first


def test_planted_faults_are_counted(spark):
    """Faults planted in made-up models, two competitions apart."""
    columns = {
        "dim_teams": ("team_id string", [("A", "1"), ("A", "1"), ("A", "2"), ("A", None)]),
        "dim_players": ("player_id string, team_id string", [("A", "7", "1"), ("A", "8", "9"), ("A", "9", None)]),
        "fct_standings": ("snapshot_date string, team_id string", [("A", "d", "1"), ("A", "d", "1"), ("A", "e", "1"), ("A", "e", None), ("A", "e", None)]),
        "fct_scorers": ("snapshot_date string, player_id string, team_id string", [("A", "d", "7", "1"), ("A", "d", "6", "1"), ("B", "d", "7", "1")]),
        "fct_matches": ("match_id int, home_id int, away_id int", [("A", 5, 1, 2), ("A", 6, 3, 3)]),
        "fct_knockout": ("match_id int, home_id int, away_id int", [("A", 5, None, None)]),
        "fct_match_referees": ("match_id int, referee_id int", [("A", 5, 1), ("A", 5, 1), ("A", 5, 1), ("A", 4, None)]),
    }
    assert columns.keys() == set(MODEL_NAMES)
    models = {name: spark.createDataFrame(rows, f"competition_code string, {schema}") for name, (schema, rows) in columns.items()}
    assert rows_of(check_models(models)) == same_rows([
        ("A", "dim_teams", "unique", "team_id", 1), ("A", "dim_teams", "not_null", "team_id", 1),
        ("A", "dim_players", "reference", "team_id", 1),
        ("A", "fct_standings", "unique", "snapshot_date+team_id", 1), ("A", "fct_standings", "not_null", "team_id", 2),
        ("A", "fct_scorers", "reference", "player_id", 1),
        ("B", "fct_scorers", "reference", "player_id", 1), ("B", "fct_scorers", "reference", "team_id", 1),
        ("A", "fct_matches", "reference", "home_id", 1), ("A", "fct_matches", "reference", "away_id", 1),
        ("A", "fct_match_referees", "unique", "match_id+referee_id", 1), ("A", "fct_match_referees", "not_null", "referee_id", 1),
        ("A", "fct_match_referees", "reference", "match_id", 1),
    ])
