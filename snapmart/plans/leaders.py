"""Leaderboards, records and series over the star schema, per competition.

Each function takes model DataFrames and returns a lazy DataFrame. Best rows per competition are
aggregates (see ``snapmart.operators.ranking``), so a competition with a third of the rows never
lands in one task. Sort orders follow SQL rules where the result depends on them: an ascending
pick puts nulls last and a descending pick puts nulls first, with explicit tie-breaks so that the
answer never depends on the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.expressions import age_years, snapshot_time, winning_side
from snapmart.operators.ranking import Key, top_k_names, top_one, top_with_ties
from snapmart.operators.reshape import unpivot_sides
from snapmart.operators.snapshots import keep_latest

BY = ["competition_code"]


def with_team_names(matches: DataFrame, dim_teams: DataFrame, how: str = "inner") -> DataFrame:
    """Join the team dimension twice, as home and as away; int ids compare as decimal text.

    Adds home_name, home_tla, away_name and away_tla. The dimension is one pinned document's
    teams per competition, small enough for Spark to broadcast when its measured size allows.
    """
    out = matches
    for role in ("home", "away"):
        side = dim_teams.select(
            "competition_code",
            F.col("team_id").alias("_team_key"),
            F.col("team_name").alias(f"{role}_name"),
            F.col("team_tla").alias(f"{role}_tla"),
        )
        out = out.withColumn("_team_key", F.col(f"{role}_id").cast("string"))
        out = out.join(side, ["competition_code", "_team_key"], how).drop("_team_key")
    return out


# ---------------------------------------------------------------- series


def goals_series(fct_scorers: DataFrame) -> DataFrame:
    """Goals per player over time; the snapshot key is read as a time (a malformed key fails)."""
    return fct_scorers.select(
        "competition_code", snapshot_time(F.col("snapshot_date")).alias("snapshot_date"), "player_name", "goals"
    )


def assists_series(fct_scorers: DataFrame) -> DataFrame:
    """Assists per player over time."""
    return fct_scorers.select(
        "competition_code", snapshot_time(F.col("snapshot_date")).alias("snapshot_date"), "player_name", "assists"
    )


def standings_series(fct_standings: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Standings over time with team and group names; teams absent from the dimension are dropped."""
    teams = dim_teams.select("competition_code", "team_id", "team_name", "group_name")
    return fct_standings.join(teams, ["competition_code", "team_id"], "inner").select(
        "competition_code",
        snapshot_time(F.col("snapshot_date")).alias("snapshot_date"),
        "position",
        "points",
        "goals_for",
        "goal_difference",
        "team_name",
        "group_name",
    )


def team_history(fct_standings: DataFrame, dim_teams: DataFrame, pattern: str = "ar") -> DataFrame:
    """Standings history of teams whose name contains ``pattern`` (case-sensitive, exact code points)."""
    teams = dim_teams.where(F.col("team_name").contains(pattern)).select("competition_code", "team_id", "team_name")
    return fct_standings.join(teams, ["competition_code", "team_id"], "inner").select(
        "competition_code", "team_name", "snapshot_date", "points", "played", "position"
    )


# ---------------------------------------------------------------- leaders


def latest_scorers(fct_scorers: DataFrame) -> DataFrame:
    return keep_latest(fct_scorers, BY, "snapshot_date")


def penalty_leaders(fct_scorers: DataFrame) -> DataFrame:
    """Every latest-snapshot row tied for most penalties; all of them when the maximum is 0."""
    return top_with_ties(latest_scorers(fct_scorers), BY, "penalties").select(
        "competition_code", "player_name", "penalties"
    )


def worst_team(fct_standings: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Fewest points, then lowest goal difference (nulls last), then smallest name, at the latest standings."""
    latest = keep_latest(fct_standings, BY, "snapshot_date")
    paired = latest.join(dim_teams.select("competition_code", "team_id", "team_name"), ["competition_code", "team_id"])
    return top_one(
        paired,
        BY,
        [Key("points"), Key("goal_difference"), Key("team_name")],
        ["team_name", "points", "goal_difference"],
    )


def team_goals(fct_matches: DataFrame) -> DataFrame:
    """Goals credited per (competition, team): home score to home id, away score to away id."""
    sides = unpivot_sides(fct_matches)
    return sides.groupBy("competition_code", "team_id").agg(F.sum("scored").alias("goals_for"))


def _leaders_with_names(totals: DataFrame, metric: str, dim_teams: DataFrame) -> DataFrame:
    leaders = top_with_ties(totals, BY, metric).withColumn("_team_key", F.col("team_id").cast("string")).drop("team_id")
    teams = dim_teams.select("competition_code", F.col("team_id").alias("_team_key"), "team_name")
    return leaders.join(teams, ["competition_code", "_team_key"]).select("competition_code", "team_name", metric)


def top_scoring_teams(fct_matches: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Teams tied for most goals scored; the maximum is over all teams, named or not."""
    return _leaders_with_names(team_goals(fct_matches), "goals_for", dim_teams)


def clean_sheet_counts(fct_matches: DataFrame) -> DataFrame:
    sides = unpivot_sides(fct_matches).where(F.col("conceded") == 0)
    return sides.groupBy("competition_code", "team_id").agg(F.count(F.lit(1)).alias("clean_sheets"))


def most_clean_sheets(fct_matches: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Teams tied for most matches without conceding; a 0-0 counts for both sides."""
    return _leaders_with_names(clean_sheet_counts(fct_matches), "clean_sheets", dim_teams)


def oldest_scorer(fct_scorers: DataFrame, dim_players: DataFrame, pins: DataFrame) -> DataFrame:
    """Earliest-born player with a goal in the latest scorers snapshot, with age at ``as_of``."""
    scorers = latest_scorers(fct_scorers).where(F.col("goals") > 0).select("competition_code", "player_id").distinct()
    paired = scorers.join(dim_players.select("competition_code", "player_id", "player_name", "date_of_birth"),
                          ["competition_code", "player_id"])
    best = top_one(paired, BY, [Key("date_of_birth"), Key("player_name")], ["player_name", "date_of_birth"])
    return best.join(pins.select("competition_code", "as_of"), BY).select(
        "competition_code", "player_name", "date_of_birth", age_years(F.col("date_of_birth"), F.col("as_of")).alias("age")
    )


def squad_ages(dim_players: DataFrame, dim_teams: DataFrame, pins: DataFrame) -> DataFrame:
    """Mean whole-year age per (competition, team name); namesake teams merge."""
    players = dim_players.join(dim_teams.select("competition_code", "team_id", "team_name"), ["competition_code", "team_id"])
    aged = players.join(pins.select("competition_code", "as_of"), BY).withColumn(
        "age", age_years(F.col("date_of_birth"), F.col("as_of"))
    )
    return aged.groupBy("competition_code", "team_name").agg(F.avg("age").alias("avg_age"))


def squad_age_extremes(dim_players: DataFrame, dim_teams: DataFrame, pins: DataFrame) -> DataFrame:
    """The oldest and youngest squads by mean age; a null mean counts as oldest and youngest-last."""
    ages = squad_ages(dim_players, dim_teams, pins)
    cols = ["team_name", "avg_age"]
    oldest = top_one(ages, BY, [Key("avg_age", descending=True, nulls_first=True), Key("team_name")], cols)
    youngest = top_one(ages, BY, [Key("avg_age"), Key("team_name")], cols)
    return oldest.withColumn("kind", F.lit("oldest")).unionByName(youngest.withColumn("kind", F.lit("youngest")))


def _named_match_record(fct_matches: DataFrame, dim_teams: DataFrame, metric: str, value) -> DataFrame:
    named = with_team_names(fct_matches, dim_teams).withColumn(metric, value)
    keys = [Key(metric, descending=True, nulls_first=True), Key("match_id"), Key("home_name"), Key("away_name")]
    return top_one(named, BY, keys, ["home_name", "away_name", "home_score", "away_score", metric])


def highest_scoring_match(fct_matches: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """The named match with the most goals; a null total counts as greatest."""
    return _named_match_record(fct_matches, dim_teams, "total_goals", F.col("home_score") + F.col("away_score"))


def biggest_margin(fct_matches: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """The named match with the largest absolute score difference; a null margin counts as greatest."""
    return _named_match_record(fct_matches, dim_teams, "margin", F.abs(F.col("home_score") - F.col("away_score")))


def referee_goal_average(fct_match_referees: DataFrame, fct_matches: DataFrame, min_matches: int = 2) -> DataFrame:
    """The official (by name) with the highest mean goals per match, given ``min_matches`` matches.

    The count includes matches with a null score; the mean skips them.
    """
    scores = fct_matches.select("competition_code", "match_id", (F.col("home_score") + F.col("away_score")).alias("total"))
    pairs = fct_match_referees.join(scores, ["competition_code", "match_id"])
    per_name = (
        pairs.groupBy("competition_code", "referee_name")
        .agg(F.count(F.lit(1)).alias("matches"), F.avg("total").alias("avg_goals"))
        .where(F.col("matches") >= min_matches)
    )
    return top_one(
        per_name,
        BY,
        [Key("avg_goals", descending=True, nulls_first=True), Key("referee_name")],
        ["referee_name", "matches", "avg_goals"],
    )


def knockout_results(fct_knockout: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Knockout matches with team codes and winning side, keeping undecided teams."""
    named = with_team_names(fct_knockout, dim_teams, how="left")
    return named.select(
        "competition_code",
        "match_id",
        "stage",
        "duration",
        "home_id",
        "away_id",
        "winner_id",
        "home_tla",
        "away_tla",
        "home_score",
        "away_score",
        "home_penalties",
        "away_penalties",
        winning_side(F.col("winner_id"), F.col("home_id"), F.col("away_id")).alias("winner"),
    )


# ---------------------------------------------------------------- headline figures


def scoring_kpis(goals: DataFrame) -> DataFrame:
    """Top scorer (most goals, nulls last, then smallest name), total goals and distinct names,
    in the latest scorers snapshot."""
    latest = keep_latest(goals, BY, "snapshot_date")
    top_key = F.struct(
        F.col("goals").isNull().alias("n0"),
        (-F.col("goals").cast("long")).alias("k0"),
        F.col("player_name").isNull().alias("n1"),
        F.col("player_name").alias("k1"),
        F.struct(F.col("player_name"), F.col("goals")).alias("row"),
    )
    return latest.groupBy(*BY).agg(
        F.min(top_key).alias("top"),
        F.sum("goals").alias("total_goals"),
        F.count_distinct("player_name").alias("players"),
    ).select(
        "competition_code",
        F.col("top.row.player_name").alias("top_player"),
        F.col("top.row.goals").alias("top_goals"),
        F.col("total_goals").cast("long").alias("total_goals"),
        "players",
    )


def assist_kpis(assists: DataFrame) -> DataFrame:
    """Top assister, total assists and rows with an assist, in the latest scorers snapshot."""
    latest = keep_latest(assists, BY, "snapshot_date")
    top_key = F.struct(
        F.col("assists").isNull().alias("n0"),
        (-F.col("assists").cast("long")).alias("k0"),
        F.col("player_name").isNull().alias("n1"),
        F.col("player_name").alias("k1"),
        F.struct(F.col("player_name"), F.col("assists")).alias("row"),
    )
    return latest.groupBy(*BY).agg(
        F.min(top_key).alias("top"),
        F.sum("assists").alias("total_assists"),
        F.count_if(F.col("assists") > 0).alias("players"),
    ).select(
        "competition_code",
        F.col("top.row.player_name").alias("top_player"),
        F.col("top.row.assists").alias("top_assists"),
        F.col("total_assists").cast("long").alias("total_assists"),
        "players",
    )


def race(series: DataFrame, metric: str, k: int = 5) -> DataFrame:
    """Full history of the ``k`` names with the highest peak ``metric``, with their rank."""
    ranked = top_k_names(series, BY, "player_name", metric, k)
    return series.join(ranked, ["competition_code", "player_name"]).select(
        "competition_code", "snapshot_date", "player_name", metric, F.col("rank").cast("int").alias("rank")
    )


# ---------------------------------------------------------------- group tables


def group_list(standings: DataFrame) -> DataFrame:
    return standings.where(F.col("group_name").isNotNull()).select("competition_code", "group_name").distinct()


GROUP_METRICS = ("position", "goals_for", "goal_difference")


def group_series(standings: DataFrame, group: str = "Group A", metric: str = "position") -> DataFrame:
    if metric not in GROUP_METRICS:
        raise ValueError(f"unknown standings metric {metric!r}; choose one of {', '.join(GROUP_METRICS)}")
    return standings.where(F.col("group_name") == group).select(
        "competition_code", "snapshot_date", "team_name", F.col(metric).alias("value")
    )


def group_current_table(standings: DataFrame) -> DataFrame:
    """Each group's teams at that group's own latest snapshot."""
    named = standings.where(F.col("group_name").isNotNull())
    latest = keep_latest(named, ["competition_code", "group_name"], "snapshot_date")
    return latest.select("competition_code", "group_name", "team_name", "points", "goals_for", "goal_difference", "position")


def group_team_order(current: DataFrame) -> DataFrame:
    """Rank each group's teams by position, goals for and goal difference; nulls last, ties by name.

    A group holds a handful of teams, so these windows are small whatever the competition size.
    """
    from pyspark.sql import Window

    part = Window.partitionBy("competition_code", "group_name")
    name = F.col("team_name").asc_nulls_last()
    return current.select(
        "competition_code",
        "group_name",
        "team_name",
        F.row_number().over(part.orderBy(F.col("position").asc_nulls_last(), name)).alias("position_rank"),
        F.row_number().over(part.orderBy(F.col("goals_for").desc_nulls_last(), name)).alias("goals_for_rank"),
        F.row_number().over(part.orderBy(F.col("goal_difference").desc_nulls_last(), name)).alias("goal_difference_rank"),
    )


# ---------------------------------------------------------------- the leaders stated in SQL
#
# DuckDB statements of the same answers, built on the model CTEs, as checks of the code above.

_LATEST_SCORERS = """, latest_scorers AS (
    SELECT * FROM fct_scorers s
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_scorers t WHERE t.competition_code = s.competition_code)
), latest_standings AS (
    SELECT * FROM fct_standings s
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_standings t WHERE t.competition_code = s.competition_code)
), named_matches AS (
    SELECT m.*, h.team_name AS home_name, a.team_name AS away_name
    FROM fct_matches m
    JOIN dim_teams h ON h.competition_code = m.competition_code AND h.team_id = CAST(m.home_id AS VARCHAR)
    JOIN dim_teams a ON a.competition_code = m.competition_code AND a.team_id = CAST(m.away_id AS VARCHAR)
)
"""


def _leaders_sql(models_sql: str) -> dict[str, str]:
    base = models_sql + _LATEST_SCORERS
    return {
        "penalty_leaders": base + """
SELECT competition_code, player_name, penalties FROM latest_scorers l
WHERE penalties = (SELECT max(penalties) FROM latest_scorers m WHERE m.competition_code = l.competition_code)
""",
        "worst_team": base + """
SELECT competition_code, team_name, points, goal_difference
FROM latest_standings JOIN dim_teams USING (competition_code, team_id)
QUALIFY row_number() OVER (PARTITION BY competition_code
    ORDER BY points ASC NULLS LAST, goal_difference ASC NULLS LAST, team_name ASC NULLS LAST) = 1
""",
        "top_scoring_teams": base + """
, credits AS (
    SELECT competition_code, home_id AS team_id, home_score AS goals FROM fct_matches
    UNION ALL SELECT competition_code, away_id, away_score FROM fct_matches
), totals AS (
    SELECT competition_code, team_id, CAST(sum(goals) AS BIGINT) AS goals_for FROM credits GROUP BY ALL
), best AS (SELECT competition_code, max(goals_for) AS m FROM totals GROUP BY ALL)
SELECT t.competition_code, d.team_name, t.goals_for
FROM totals t
JOIN best b ON b.competition_code = t.competition_code AND t.goals_for = b.m
JOIN dim_teams d ON d.competition_code = t.competition_code AND d.team_id = CAST(t.team_id AS VARCHAR)
""",
        "most_clean_sheets": base + """
, sheets AS (
    SELECT competition_code, home_id AS team_id FROM fct_matches WHERE away_score = 0
    UNION ALL SELECT competition_code, away_id FROM fct_matches WHERE home_score = 0
), counts AS (SELECT competition_code, team_id, count(*) AS clean_sheets FROM sheets GROUP BY ALL),
best AS (SELECT competition_code, max(clean_sheets) AS m FROM counts GROUP BY ALL)
SELECT c.competition_code, d.team_name, c.clean_sheets
FROM counts c
JOIN best b ON b.competition_code = c.competition_code AND c.clean_sheets = b.m
JOIN dim_teams d ON d.competition_code = c.competition_code AND d.team_id = CAST(c.team_id AS VARCHAR)
""",
        "highest_scoring_match": base + """
SELECT competition_code, home_name, away_name, home_score, away_score, home_score + away_score AS total_goals
FROM named_matches
QUALIFY row_number() OVER (PARTITION BY competition_code
    ORDER BY home_score + away_score DESC NULLS FIRST, match_id ASC NULLS LAST,
             home_name ASC NULLS LAST, away_name ASC NULLS LAST) = 1
""",
        "biggest_margin": base + """
SELECT competition_code, home_name, away_name, home_score, away_score, abs(home_score - away_score) AS margin
FROM named_matches
QUALIFY row_number() OVER (PARTITION BY competition_code
    ORDER BY abs(home_score - away_score) DESC NULLS FIRST, match_id ASC NULLS LAST,
             home_name ASC NULLS LAST, away_name ASC NULLS LAST) = 1
""",
        "referee_goal_average": base + """
, pairs AS (
    SELECT r.competition_code, r.referee_name, m.home_score + m.away_score AS total
    FROM fct_match_referees r JOIN fct_matches m USING (competition_code, match_id)
), per_name AS (
    SELECT competition_code, referee_name, count(*) AS matches, avg(total) AS avg_goals
    FROM pairs GROUP BY ALL HAVING count(*) >= 2
)
SELECT * FROM per_name
QUALIFY row_number() OVER (PARTITION BY competition_code ORDER BY avg_goals DESC NULLS FIRST, referee_name ASC NULLS LAST) = 1
""",
        "scoring_kpis": base + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY competition_code ORDER BY goals DESC NULLS LAST, player_name ASC NULLS LAST) AS rn
    FROM latest_scorers
)
SELECT competition_code,
       max(CASE WHEN rn = 1 THEN player_name END) AS top_player,
       max(CASE WHEN rn = 1 THEN goals END) AS top_goals,
       CAST(sum(goals) AS BIGINT) AS total_goals,
       count(DISTINCT player_name) AS players
FROM ranked GROUP BY competition_code
""",
        "assist_kpis": base + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY competition_code ORDER BY assists DESC NULLS LAST, player_name ASC NULLS LAST) AS rn
    FROM latest_scorers
)
SELECT competition_code,
       max(CASE WHEN rn = 1 THEN player_name END) AS top_player,
       max(CASE WHEN rn = 1 THEN assists END) AS top_assists,
       CAST(sum(assists) AS BIGINT) AS total_assists,
       count(*) FILTER (WHERE assists > 0) AS players
FROM ranked GROUP BY competition_code
""",
        "knockout_results": base + """
SELECT k.competition_code, k.match_id, k.stage, k.duration, k.home_id, k.away_id, k.winner_id,
       h.team_tla AS home_tla, a.team_tla AS away_tla, k.home_score, k.away_score, k.home_penalties, k.away_penalties,
       CASE WHEN k.winner_id = k.home_id THEN 'home' WHEN k.winner_id = k.away_id THEN 'away' END AS winner
FROM fct_knockout k
LEFT JOIN dim_teams h ON h.competition_code = k.competition_code AND h.team_id = CAST(k.home_id AS VARCHAR)
LEFT JOIN dim_teams a ON a.competition_code = k.competition_code AND a.team_id = CAST(k.away_id AS VARCHAR)
""",
        "team_history": base + """
SELECT s.competition_code, d.team_name, s.snapshot_date, s.points, s.played, s.position
FROM fct_standings s JOIN dim_teams d USING (competition_code, team_id)
WHERE contains(d.team_name, 'ar')
""",
    }
