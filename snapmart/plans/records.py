"""Records across matches and competitions: team records, head to head, recomputed group tables,
reconciliation with the feed, officials' workload, career totals and cheap sketches.

All of these are grouped aggregates with map-side combining; the only global ordering (the
cross-competition top scorers) ranks over the distinct goal tallies, a table bounded by the range of
tallies rather than by the number of players.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.expressions import vint, vtext
from snapmart.operators.reshape import unpivot_sides
from snapmart.operators.snapshots import keep_latest
from snapmart.plans.models import match_fields, of_endpoint, standings_rows

BY = ["competition_code"]


def _record_aggs():
    return [
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("scored") > F.col("conceded")).alias("won"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("drawn"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("lost"),
        F.sum("scored").cast("long").alias("goals_for"),
        F.sum("conceded").cast("long").alias("goals_against"),
    ]


def _complete(matches: DataFrame) -> DataFrame:
    return matches.where(
        F.col("home_id").isNotNull() & F.col("away_id").isNotNull() & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    )


def team_match_records(fct_matches: DataFrame) -> DataFrame:
    """Win, draw and loss record by on-field score (a shoot-out is a draw), with goals, per team."""
    sides = unpivot_sides(_complete(fct_matches))
    return sides.groupBy("competition_code", "team_id").agg(*_record_aggs())


def head_to_head(fct_matches: DataFrame) -> DataFrame:
    """Results between every pair of teams that met, across competitions; home or away does not matter."""
    m = _complete(fct_matches).where(F.col("home_id") != F.col("away_id"))
    a_home = F.col("home_id") < F.col("away_id")
    pairs = m.select(
        "competition_code",
        F.least("home_id", "away_id").alias("team_a"),
        F.greatest("home_id", "away_id").alias("team_b"),
        F.when(a_home, F.col("home_score")).otherwise(F.col("away_score")).alias("a_goals"),
        F.when(a_home, F.col("away_score")).otherwise(F.col("home_score")).alias("b_goals"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("a_goals") > F.col("b_goals")).alias("team_a_wins"),
        F.count_if(F.col("a_goals") < F.col("b_goals")).alias("team_b_wins"),
        F.count_if(F.col("a_goals") == F.col("b_goals")).alias("draws"),
        F.sum("a_goals").cast("long").alias("team_a_goals"),
        F.sum("b_goals").cast("long").alias("team_b_goals"),
        F.count_distinct("competition_code").alias("competitions"),
    )


def computed_group_tables(latest_match_elements: DataFrame) -> DataFrame:
    """Group tables recomputed from finished group matches of the newest matches document, 3 points a win."""
    f = match_fields()
    group_matches = latest_match_elements.where(
        (f["stage"] == "GROUP_STAGE") & (f["status"] == "FINISHED") & f["group"].isNotNull()
    ).select(
        "competition_code",
        f["group"].alias("group_name"),
        f["match_id"].alias("match_id"),
        f["home_id"].alias("home_id"),
        f["away_id"].alias("away_id"),
        f["field_home"].alias("home_score"),
        f["field_away"].alias("away_score"),
    )
    sides = unpivot_sides(_complete(group_matches), keep=("competition_code", "group_name", "match_id"))
    table = sides.groupBy("competition_code", "group_name", "team_id").agg(*_record_aggs())
    return table.select(
        "competition_code",
        "group_name",
        "team_id",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        (F.col("won") * 3 + F.col("drawn")).alias("points"),
    )


def standings_reconciliation(fct_standings: DataFrame, computed: DataFrame) -> DataFrame:
    """Teams whose latest feed standings disagree with tables recomputed from results, or are missing on one side."""
    feed = keep_latest(fct_standings, BY, "snapshot_date").select(
        "competition_code",
        "team_id",
        F.col("played").alias("feed_played"),
        F.col("points").alias("feed_points"),
        F.col("goals_for").alias("feed_goals_for"),
        F.col("goals_against").alias("feed_goals_against"),
        F.lit(True).alias("_feed"),
    )
    calc = computed.select(
        "competition_code",
        F.col("team_id").cast("string").alias("team_id"),
        F.col("played").alias("computed_played"),
        F.col("points").alias("computed_points"),
        F.col("goals_for").alias("computed_goals_for"),
        F.col("goals_against").alias("computed_goals_against"),
        F.lit(True).alias("_calc"),
    )
    both = feed.join(calc, ["competition_code", "team_id"], "full_outer")
    differs = (
        F.col("_feed").isNull()
        | F.col("_calc").isNull()
        | ~F.col("feed_played").cast("long").eqNullSafe(F.col("computed_played"))
        | ~F.col("feed_points").cast("long").eqNullSafe(F.col("computed_points"))
        | ~F.col("feed_goals_for").cast("long").eqNullSafe(F.col("computed_goals_for"))
        | ~F.col("feed_goals_against").cast("long").eqNullSafe(F.col("computed_goals_against"))
    )
    return both.where(differs).select(
        "competition_code",
        "team_id",
        "feed_played",
        "feed_points",
        "feed_goals_for",
        "feed_goals_against",
        "computed_played",
        "computed_points",
        "computed_goals_for",
        "computed_goals_against",
    )


# Number of results a standings row's form shows, newest first, comma separated ("D,W,W").
FORM_LENGTH = 5


def standings_form_rows(docs: DataFrame) -> DataFrame:
    """Every row of every standings table with the feed's own ``form`` text."""
    return standings_rows(of_endpoint(docs, "standings")).select(
        "competition_code",
        F.col("snap_shot_date").alias("snapshot_date"),
        "group_name",
        vint("r", "$.position").alias("position"),
        vint("r", "$.team.id").alias("team_id"),
        vtext("r", "$.team.name").alias("team_name"),
        vint("r", "$.playedGames").alias("played"),
        vtext("r", "$.form").alias("feed_form"),
    )


def recent_form(latest_match_elements: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Each team's last ``length`` group-stage results by on-field score, newest first, as "W,D,L".

    From finished group matches of the newest matches document that carry both teams and scores.
    Kick-off time orders the results, then match id, then the result. The window is keyed by (competition, team),
    so a partition holds one team's group matches.
    """
    f = match_fields()
    group_matches = latest_match_elements.where((f["stage"] == "GROUP_STAGE") & (f["status"] == "FINISHED")).select(
        "competition_code",
        f["match_id"].alias("match_id"),
        f["utc_date"].try_cast("timestamp").alias("kickoff"),
        f["home_id"].alias("home_id"),
        f["away_id"].alias("away_id"),
        f["field_home"].alias("home_score"),
        f["field_away"].alias("away_score"),
    )
    sides = unpivot_sides(_complete(group_matches), keep=("competition_code", "match_id", "kickoff"))
    result = (
        F.when(F.col("scored") > F.col("conceded"), "W").when(F.col("scored") < F.col("conceded"), "L").otherwise("D")
    )
    # The result breaks ties, so a match listed twice with different scores still orders one way.
    newest = Window.partitionBy("competition_code", "team_id").orderBy(
        F.col("kickoff").desc_nulls_last(), F.col("match_id").desc(), F.col("result")
    )
    results = sides.select("competition_code", "team_id", "kickoff", "match_id", result.alias("result"))
    recent = results.select("competition_code", "team_id", "result", F.row_number().over(newest).alias("n"))
    return (
        recent.where(F.col("n") <= length)
        .groupBy("competition_code", "team_id")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", "result"))), lambda x: x["result"]), ",")
             .alias("computed_form"))
    )


def group_form_table(form_rows: DataFrame, latest_match_elements: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Each group's newest table with the feed's form beside the form recomputed from results.

    The table is the group's own newest standings snapshot. ``computed_form`` is null for a team
    with no complete finished group match; ``form_agrees`` compares the two texts, two nulls
    agreeing. The feed and the matches are polled separately, so a disagreement can also mean the
    two newest documents are from different polls.
    """
    named = form_rows.where(F.col("group_name").isNotNull())
    current = keep_latest(named, ["competition_code", "group_name"], "snapshot_date")
    both = current.join(recent_form(latest_match_elements, length), ["competition_code", "team_id"], "left")
    return both.select(
        "competition_code",
        "group_name",
        "snapshot_date",
        "position",
        "team_id",
        "team_name",
        "played",
        "feed_form",
        "computed_form",
        F.col("feed_form").eqNullSafe(F.col("computed_form")).alias("form_agrees"),
    )


def referee_workload(fct_match_referees: DataFrame) -> DataFrame:
    """Finished matches and competitions per official id; namesakes stay apart."""
    refs = fct_match_referees.where(F.col("referee_id").isNotNull())
    return refs.groupBy("referee_id").agg(
        F.count_distinct("competition_code", "match_id").alias("matches"),
        F.count_distinct("competition_code").alias("competitions"),
    )


def player_career_totals(fct_scorers: DataFrame) -> DataFrame:
    """Each player's tallies summed over every competition's latest scorers snapshot."""
    latest = keep_latest(fct_scorers, BY, "snapshot_date")
    return latest.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"),
        F.count_distinct("competition_code").alias("competitions"),
        F.sum("goals").cast("long").alias("goals"),
        F.sum("assists").cast("long").alias("assists"),
        F.sum("penalties").cast("long").alias("penalties"),
    )


def cross_competition_top_scorers(career: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` top scorers over all competitions, every player tied at the cut kept.

    rank = 1 + the number of players with strictly more goals. Ranks are computed over the distinct
    goal tallies (a table as large as the range of tallies), then joined back to the players.
    """
    scored = career.where(F.col("goals").isNotNull())
    tallies = scored.groupBy("goals").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.col("goals").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = tallies.select("goals", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return (
        scored.join(F.broadcast(ranks.where(F.col("rank") <= k)), "goals")
        .select("player_id", "player_name", "goals", "rank")
    )


def approx_distinct_scorers(docs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct player ids ever listed in each competition's scorers documents (HyperLogLog++)."""
    rows = of_endpoint(docs, "scorers").select(
        "competition_code", F.explode(F.try_variant_get("doc", "$.scorers", "array<variant>")).alias("s")
    )
    ids = rows.select("competition_code", vtext("s", "$.player.id").alias("player_id")).where(F.col("player_id").isNotNull())
    return ids.groupBy("competition_code").agg(F.approx_count_distinct("player_id", relative_sd).alias("n_scorers"))


def approx_goal_quantiles(fct_matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of goals per finished match, with the exact match count.

    ``percentile_approx`` keeps a bounded sketch per competition; its rank error is at most n/accuracy.
    """
    totals = fct_matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).select(
        "competition_code", (F.col("home_score") + F.col("away_score")).alias("goals")
    )
    return totals.groupBy("competition_code").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.percentile_approx("goals", 0.5, accuracy).cast("int").alias("median_goals"),
        F.percentile_approx("goals", 0.9, accuracy).cast("int").alias("p90_goals"),
    )


# ---------------------------------------------------------------- the records stated in SQL
#
# DuckDB statements of the same answers, built on the model CTEs, as checks of the code above.

_COMPLETE = "home_id IS NOT NULL AND away_id IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL"


def _records_sql(models_sql: str) -> dict[str, str]:
    return {
        "team_match_records": models_sql + f"""
, sides AS (
    SELECT competition_code, home_id AS team_id, home_score AS f, away_score AS a FROM fct_matches WHERE {_COMPLETE}
    UNION ALL
    SELECT competition_code, away_id, away_score, home_score FROM fct_matches WHERE {_COMPLETE}
)
SELECT competition_code, team_id, count(*) AS played,
       count(*) FILTER (WHERE f > a) AS won, count(*) FILTER (WHERE f = a) AS drawn, count(*) FILTER (WHERE f < a) AS lost,
       CAST(sum(f) AS BIGINT) AS goals_for, CAST(sum(a) AS BIGINT) AS goals_against
FROM sides GROUP BY ALL
""",
        "head_to_head": models_sql + f"""
, pairs AS (
    SELECT competition_code, least(home_id, away_id) AS team_a, greatest(home_id, away_id) AS team_b,
           CASE WHEN home_id < away_id THEN home_score ELSE away_score END AS ga,
           CASE WHEN home_id < away_id THEN away_score ELSE home_score END AS gb
    FROM fct_matches WHERE {_COMPLETE} AND home_id <> away_id
)
SELECT team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE ga > gb) AS team_a_wins, count(*) FILTER (WHERE ga < gb) AS team_b_wins,
       count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(sum(ga) AS BIGINT) AS team_a_goals, CAST(sum(gb) AS BIGINT) AS team_b_goals,
       count(DISTINCT competition_code) AS competitions
FROM pairs GROUP BY ALL
""",
        "referee_workload": models_sql + """
, worked AS (SELECT DISTINCT referee_id, competition_code, match_id FROM fct_match_referees WHERE referee_id IS NOT NULL)
SELECT referee_id, count(*) AS matches, count(DISTINCT competition_code) AS competitions FROM worked GROUP BY ALL
""",
        "player_career_totals": models_sql + """
, latest AS (
    SELECT * FROM fct_scorers s
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_scorers t WHERE t.competition_code = s.competition_code)
)
SELECT player_id, min(player_name) AS player_name, count(DISTINCT competition_code) AS competitions,
       CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(assists) AS BIGINT) AS assists, CAST(sum(penalties) AS BIGINT) AS penalties
FROM latest GROUP BY player_id
""",
    }
