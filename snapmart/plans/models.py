"""The star schema: two dimensions frozen at a pinned snapshot and five facts.

Every model reads documents (see ``snapmart.sources.feed.documents``) and works per competition.
Payload leaves are read as text and cast, so integers written as JSON strings still count.

- dim_teams, dim_players: the competition's pinned teams (and standings) document.
- fct_standings, fct_scorers: each day's last snapshot that has rows.
- fct_matches, fct_knockout, fct_match_referees: the competition's newest matches document,
  even when its array is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.expressions import (
    json_int,
    on_field_score,
    varray,
    vint,
    vtext,
    winner_id,
)
from snapmart.operators.snapshots import keep_latest, keep_latest_per_day, keep_pinned
from snapmart.sources.feed import endpoint_path_pattern

BY = ["competition_code"]

MODEL_NAMES = (
    "dim_teams",
    "dim_players",
    "fct_standings",
    "fct_scorers",
    "fct_matches",
    "fct_knockout",
    "fct_match_referees",
)


def of_endpoint(docs: DataFrame, *endpoints: str) -> DataFrame:
    """Documents of the given endpoints, selected by a path pattern that pushes down compactly."""
    return docs.where(F.col("path").rlike(endpoint_path_pattern(endpoints)))


def elements(docs: DataFrame, array_path: str, alias: str = "e", keep=("competition_code", "snap_shot_date")) -> DataFrame:
    """One row per element of a document's array; a missing, null or non-array value gives none."""
    return docs.select(*keep, F.explode(varray("doc", array_path)).alias(alias))


# ---------------------------------------------------------------- dimensions


def team_elements(teams_docs: DataFrame) -> DataFrame:
    return elements(teams_docs, "$.teams", "t")


def standings_rows(standings_docs: DataFrame) -> DataFrame:
    """One row per row of any standings[].table[], with its entry's group."""
    entries = elements(standings_docs, "$.standings", "g")
    return entries.select(
        "competition_code",
        "snap_shot_date",
        vtext("g", "$.group").alias("group_name"),
        F.explode(varray("g", "$.table")).alias("r"),
    )


def dim_teams(docs: DataFrame, pins: DataFrame) -> DataFrame:
    """Teams with coach and group at the pinned snapshot; teams in no standings table are dropped.

    A team listed in two tables appears twice. A competition lacking either pinned document has no rows.
    """
    pinned = keep_pinned(of_endpoint(docs, "teams", "standings"), pins, BY)
    teams = team_elements(of_endpoint(pinned, "teams")).select(
        "competition_code",
        vtext("t", "$.id").alias("team_id"),
        vtext("t", "$.name").alias("team_name"),
        vtext("t", "$.tla").alias("team_tla"),
        vtext("t", "$.crest").alias("team_crest"),
        vtext("t", "$.coach.name").alias("coach_name"),
        vtext("t", "$.coach.nationality").alias("coach_nationality"),
    )
    groups = standings_rows(of_endpoint(pinned, "standings")).select(
        "competition_code", vtext("r", "$.team.id").alias("team_id"), "group_name"
    )
    return teams.join(groups, ["competition_code", "team_id"], "inner").select(
        "competition_code",
        "team_id",
        "team_name",
        "team_tla",
        "team_crest",
        "coach_name",
        "coach_nationality",
        "group_name",
    )


def squad_members(teams_docs: DataFrame) -> DataFrame:
    """One row per element of teams[].squad[], with the enclosing team's id."""
    teams = team_elements(teams_docs).select(
        "competition_code", "snap_shot_date", vtext("t", "$.id").alias("team_id"), F.explode(varray("t", "$.squad")).alias("p")
    )
    return teams.select(
        "competition_code",
        "snap_shot_date",
        vtext("p", "$.id").alias("player_id"),
        vtext("p", "$.name").alias("player_name"),
        vtext("p", "$.position").alias("position"),
        vtext("p", "$.dateOfBirth").alias("date_of_birth"),
        "team_id",
    )


def dim_players(docs: DataFrame, pins: DataFrame) -> DataFrame:
    """Squad members with their team at the pinned snapshot; later additions are absent."""
    pinned = keep_pinned(of_endpoint(docs, "teams"), pins, BY)
    return squad_members(pinned).drop("snap_shot_date")


# ---------------------------------------------------------------- daily facts


def standings_candidates(docs: DataFrame) -> DataFrame:
    rows = standings_rows(of_endpoint(docs, "standings"))
    return rows.select(
        "competition_code",
        F.col("snap_shot_date").alias("snapshot_date"),
        vtext("r", "$.team.id").alias("team_id"),
        vint("r", "$.position").alias("position"),
        vint("r", "$.points").alias("points"),
        vint("r", "$.goalsFor").alias("goals_for"),
        vint("r", "$.goalsAgainst").alias("goals_against"),
        vint("r", "$.goalDifference").alias("goal_difference"),
        vint("r", "$.playedGames").alias("played"),
    )


def fct_standings(docs: DataFrame) -> DataFrame:
    """Group-table rows per team from each day's last snapshot that has any, per competition."""
    return keep_latest_per_day(standings_candidates(docs), BY, "snapshot_date")


def scorer_candidates(docs: DataFrame) -> DataFrame:
    rows = elements(of_endpoint(docs, "scorers"), "$.scorers", "s")
    return rows.select(
        "competition_code",
        F.col("snap_shot_date").alias("snapshot_date"),
        vtext("s", "$.player.id").alias("player_id"),
        vtext("s", "$.player.name").alias("player_name"),
        vtext("s", "$.team.id").alias("team_id"),
        vint("s", "$.goals").alias("goals"),
        F.coalesce(vint("s", "$.assists"), F.lit(0)).alias("assists"),
        F.coalesce(vint("s", "$.penalties"), F.lit(0)).alias("penalties"),
    )


def fct_scorers(docs: DataFrame) -> DataFrame:
    """Player tallies from each day's last non-empty scorers snapshot, per competition.

    Null assists and penalties read as 0; null goals stay null. Tallies are kept as given.
    """
    return keep_latest_per_day(scorer_candidates(docs), BY, "snapshot_date")


# ---------------------------------------------------------------- match facts


def latest_match_elements(docs: DataFrame) -> DataFrame:
    """Elements of each competition's newest matches document, as (competition_code, m).

    The newest document wins even if its array is empty, which then yields nothing.
    """
    # Only the parsed document travels with the pick; the raw text is not needed here.
    latest = keep_latest(of_endpoint(docs, "matches").select("competition_code", "snap_shot_date", "doc"), BY)
    return elements(latest, "$.matches", "m", keep=("competition_code",))


def match_fields(m: str = "m") -> dict:
    """Column expressions of one match element, by output name."""
    score = F.try_variant_get(F.col(m), "$.score", "variant")
    home_id = vint(m, "$.homeTeam.id")
    away_id = vint(m, "$.awayTeam.id")
    return {
        "match_id": vint(m, "$.id"),
        "status": vtext(m, "$.status"),
        "stage": vtext(m, "$.stage"),
        "group": vtext(m, "$.group"),
        "utc_date": vtext(m, "$.utcDate"),
        "home_id": home_id,
        "away_id": away_id,
        "home_tla": vtext(m, "$.homeTeam.tla"),
        "away_tla": vtext(m, "$.awayTeam.tla"),
        "winner": vtext(m, "$.score.winner"),
        "duration": vtext(m, "$.score.duration"),
        "full_home": vint(m, "$.score.fullTime.home"),
        "full_away": vint(m, "$.score.fullTime.away"),
        "field_home": on_field_score(score, "home", fallback=True),
        "field_away": on_field_score(score, "away", fallback=True),
        "played_home": on_field_score(score, "home", fallback=False),
        "played_away": on_field_score(score, "away", fallback=False),
        "home_penalties": vint(m, "$.score.penalties.home"),
        "away_penalties": vint(m, "$.score.penalties.away"),
        "winner_id": winner_id(vtext(m, "$.score.winner"), home_id, away_id),
    }


def fct_matches_from(match_elements: DataFrame) -> DataFrame:
    f = match_fields()
    return match_elements.where(f["status"] == "FINISHED").select(
        "competition_code",
        f["match_id"].alias("match_id"),
        f["stage"].alias("stage"),
        f["home_id"].alias("home_id"),
        f["away_id"].alias("away_id"),
        f["field_home"].alias("home_score"),
        f["field_away"].alias("away_score"),
    )


def fct_matches(docs: DataFrame) -> DataFrame:
    """Finished matches of every stage with on-field scores (regular plus extra time, else full time)."""
    return fct_matches_from(latest_match_elements(docs))


def fct_knockout_from(match_elements: DataFrame) -> DataFrame:
    f = match_fields()
    return match_elements.where(f["stage"] != "GROUP_STAGE").select(
        "competition_code",
        f["match_id"].alias("match_id"),
        f["stage"].alias("stage"),
        f["duration"].alias("duration"),
        f["home_id"].alias("home_id"),
        f["away_id"].alias("away_id"),
        f["played_home"].alias("home_score"),
        f["played_away"].alias("away_score"),
        f["home_penalties"].alias("home_penalties"),
        f["away_penalties"].alias("away_penalties"),
        f["winner_id"].alias("winner_id"),
    )


def fct_knockout(docs: DataFrame) -> DataFrame:
    """Non-group matches in any status: regular plus extra time scores (no full-time fall-back),
    shoot-out scores and winner. A NULL stage is dropped, as it fails the inequality."""
    return fct_knockout_from(latest_match_elements(docs))


def fct_match_referees_from(match_elements: DataFrame) -> DataFrame:
    f = match_fields()
    finished = match_elements.where(f["status"] == "FINISHED").select(
        "competition_code", f["match_id"].alias("match_id"), F.explode(varray("m", "$.referees")).alias("r")
    )
    return finished.select(
        "competition_code",
        "match_id",
        vint("r", "$.id").alias("referee_id"),
        vtext("r", "$.name").alias("referee_name"),
    )


def fct_match_referees(docs: DataFrame) -> DataFrame:
    """One row per listed official of each finished match, whatever the official's type."""
    return fct_match_referees_from(latest_match_elements(docs))


def build_models(docs: DataFrame, pins: DataFrame, matches: DataFrame | None = None) -> dict[str, DataFrame]:
    """All seven models from one documents frame; the three match facts share one unnesting.

    ``matches`` is the latest match elements when the caller has already computed (and
    checkpointed) them, so writing the three match facts does not repeat the pick.
    """
    if matches is None:
        matches = latest_match_elements(docs)
    return {
        "dim_teams": dim_teams(docs, pins),
        "dim_players": dim_players(docs, pins),
        "fct_standings": fct_standings(docs),
        "fct_scorers": fct_scorers(docs),
        "fct_matches": fct_matches_from(matches),
        "fct_knockout": fct_knockout_from(matches),
        "fct_match_referees": fct_match_referees_from(matches),
    }


__all__ = [
    "MODEL_NAMES",
    "build_models",
    "dim_players",
    "dim_teams",
    "fct_knockout",
    "fct_match_referees",
    "fct_matches",
    "fct_scorers",
    "fct_standings",
    "json_int",
]


# ---------------------------------------------------------------- the models stated in SQL
#
# The same rules written as DuckDB SQL over the landed-files and pins tables, as an independent
# check of the DataFrame code above: a different JSON parser and a different engine. MODELS_SQL
# defines every model as a named CTE, so checks of later queries can build on them.

MODELS_SQL = """
WITH current_copies AS (
    SELECT path, arg_max(content, landed_at) AS content FROM feed_files GROUP BY path
), routed AS (
    SELECT path, content, string_split(path, '/') AS segs FROM current_copies
), documents AS (
    SELECT path, segs[1] AS competition_code, segs[2] AS snap_shot_date,
           CASE WHEN string_split(segs[3], '_')[1] = 'wc' THEN string_split(segs[3], '_')[2]
                ELSE string_split(segs[3], '_')[1] END AS endpoint,
           content AS raw
    FROM routed
    WHERE len(segs) >= 3 AND json_valid(content)
), latest_matches AS (
    SELECT d.competition_code, d.raw
    FROM documents d
    JOIN (SELECT competition_code, max(snap_shot_date) AS snap_shot_date
          FROM documents WHERE endpoint = 'matches' GROUP BY competition_code) l
      USING (competition_code, snap_shot_date)
    WHERE d.endpoint = 'matches'
), match_elements AS (
    SELECT competition_code, unnest(json_extract(raw, '$.matches[*]')) AS m FROM latest_matches
), pinned AS (
    SELECT d.* FROM documents d
    JOIN competition_pins p ON d.competition_code = p.competition_code AND d.snap_shot_date = p.pinned_snapshot
), fct_matches AS (
    SELECT competition_code,
           TRY_CAST(m->>'$.id' AS INTEGER) AS match_id,
           m->>'$.stage' AS stage,
           TRY_CAST(m->>'$.homeTeam.id' AS INTEGER) AS home_id,
           TRY_CAST(m->>'$.awayTeam.id' AS INTEGER) AS away_id,
           coalesce(TRY_CAST(m->>'$.score.regularTime.home' AS INTEGER)
                      + coalesce(TRY_CAST(m->>'$.score.extraTime.home' AS INTEGER), 0),
                    TRY_CAST(m->>'$.score.fullTime.home' AS INTEGER)) AS home_score,
           coalesce(TRY_CAST(m->>'$.score.regularTime.away' AS INTEGER)
                      + coalesce(TRY_CAST(m->>'$.score.extraTime.away' AS INTEGER), 0),
                    TRY_CAST(m->>'$.score.fullTime.away' AS INTEGER)) AS away_score
    FROM match_elements
    WHERE m->>'$.status' = 'FINISHED'
), fct_knockout AS (
    SELECT competition_code,
           TRY_CAST(m->>'$.id' AS INTEGER) AS match_id,
           m->>'$.stage' AS stage,
           m->>'$.score.duration' AS duration,
           TRY_CAST(m->>'$.homeTeam.id' AS INTEGER) AS home_id,
           TRY_CAST(m->>'$.awayTeam.id' AS INTEGER) AS away_id,
           TRY_CAST(m->>'$.score.regularTime.home' AS INTEGER)
             + coalesce(TRY_CAST(m->>'$.score.extraTime.home' AS INTEGER), 0) AS home_score,
           TRY_CAST(m->>'$.score.regularTime.away' AS INTEGER)
             + coalesce(TRY_CAST(m->>'$.score.extraTime.away' AS INTEGER), 0) AS away_score,
           TRY_CAST(m->>'$.score.penalties.home' AS INTEGER) AS home_penalties,
           TRY_CAST(m->>'$.score.penalties.away' AS INTEGER) AS away_penalties,
           CASE m->>'$.score.winner'
                WHEN 'HOME_TEAM' THEN TRY_CAST(m->>'$.homeTeam.id' AS INTEGER)
                WHEN 'AWAY_TEAM' THEN TRY_CAST(m->>'$.awayTeam.id' AS INTEGER) END AS winner_id
    FROM match_elements
    WHERE m->>'$.stage' <> 'GROUP_STAGE'
), match_officials AS (
    SELECT competition_code, TRY_CAST(m->>'$.id' AS INTEGER) AS match_id,
           unnest(json_extract(m, '$.referees[*]')) AS r
    FROM match_elements WHERE m->>'$.status' = 'FINISHED'
), fct_match_referees AS (
    SELECT competition_code, match_id, TRY_CAST(r->>'$.id' AS INTEGER) AS referee_id, r->>'$.name' AS referee_name
    FROM match_officials
), scorer_elements AS (
    SELECT competition_code, snap_shot_date AS snapshot_date, unnest(json_extract(raw, '$.scorers[*]')) AS s
    FROM documents WHERE endpoint = 'scorers'
), scorer_candidates AS (
    SELECT competition_code, snapshot_date,
           s->>'$.player.id' AS player_id, s->>'$.player.name' AS player_name, s->>'$.team.id' AS team_id,
           TRY_CAST(s->>'$.goals' AS INTEGER) AS goals,
           coalesce(TRY_CAST(s->>'$.assists' AS INTEGER), 0) AS assists,
           coalesce(TRY_CAST(s->>'$.penalties' AS INTEGER), 0) AS penalties
    FROM scorer_elements
), fct_scorers AS (
    SELECT c.* FROM scorer_candidates c
    JOIN (SELECT competition_code, max(snapshot_date) AS snapshot_date
          FROM scorer_candidates GROUP BY competition_code, split_part(snapshot_date, '_', 1)) l
      USING (competition_code, snapshot_date)
), standings_entries AS (
    SELECT competition_code, snap_shot_date AS snapshot_date, unnest(json_extract(raw, '$.standings[*]')) AS g
    FROM documents WHERE endpoint = 'standings'
), standings_table_rows AS (
    SELECT competition_code, snapshot_date, unnest(json_extract(g, '$.table[*]')) AS r FROM standings_entries
), standings_candidates AS (
    SELECT competition_code, snapshot_date, r->>'$.team.id' AS team_id,
           TRY_CAST(r->>'$.position' AS INTEGER) AS position,
           TRY_CAST(r->>'$.points' AS INTEGER) AS points,
           TRY_CAST(r->>'$.goalsFor' AS INTEGER) AS goals_for,
           TRY_CAST(r->>'$.goalsAgainst' AS INTEGER) AS goals_against,
           TRY_CAST(r->>'$.goalDifference' AS INTEGER) AS goal_difference,
           TRY_CAST(r->>'$.playedGames' AS INTEGER) AS played
    FROM standings_table_rows
), fct_standings AS (
    SELECT c.* FROM standings_candidates c
    JOIN (SELECT competition_code, max(snapshot_date) AS snapshot_date
          FROM standings_candidates GROUP BY competition_code, split_part(snapshot_date, '_', 1)) l
      USING (competition_code, snapshot_date)
), pinned_teams AS (
    SELECT competition_code, unnest(json_extract(raw, '$.teams[*]')) AS t FROM pinned WHERE endpoint = 'teams'
), pinned_entries AS (
    SELECT competition_code, unnest(json_extract(raw, '$.standings[*]')) AS g FROM pinned WHERE endpoint = 'standings'
), pinned_table_rows AS (
    SELECT competition_code, g->>'$.group' AS group_name, unnest(json_extract(g, '$.table[*]')) AS r FROM pinned_entries
), dim_teams AS (
    SELECT t.competition_code, t->>'$.id' AS team_id, t->>'$.name' AS team_name, t->>'$.tla' AS team_tla,
           t->>'$.crest' AS team_crest, t->>'$.coach.name' AS coach_name,
           t->>'$.coach.nationality' AS coach_nationality, r.group_name
    FROM pinned_teams t JOIN pinned_table_rows r
      ON t.competition_code = r.competition_code AND t->>'$.id' = r->>'$.team.id'
), squad_members AS (
    SELECT competition_code, t->>'$.id' AS team_id, unnest(json_extract(t, '$.squad[*]')) AS p FROM pinned_teams
), dim_players AS (
    SELECT competition_code, p->>'$.id' AS player_id, p->>'$.name' AS player_name, p->>'$.position' AS position,
           p->>'$.dateOfBirth' AS date_of_birth, team_id
    FROM squad_members
)
"""

FCT_MATCHES_SQL = MODELS_SQL + "SELECT * FROM fct_matches"
FCT_KNOCKOUT_SQL = MODELS_SQL + "SELECT * FROM fct_knockout"
FCT_MATCH_REFEREES_SQL = MODELS_SQL + "SELECT * FROM fct_match_referees"
FCT_SCORERS_SQL = MODELS_SQL + "SELECT * FROM fct_scorers"
FCT_STANDINGS_SQL = MODELS_SQL + "SELECT * FROM fct_standings"
DIM_TEAMS_SQL = MODELS_SQL + "SELECT * FROM dim_teams"
DIM_PLAYERS_SQL = MODELS_SQL + "SELECT * FROM dim_players"
