"""Display text for the headline facts, and every page answer of the dashboard in one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.expressions import one_decimal, plain_int
from snapmart.operators.ranking import joined_names

BY = ["competition_code"]


def _fact(df: DataFrame, fact: str, subject: Column, detail: Column) -> DataFrame:
    return df.select("competition_code", F.lit(fact).alias("fact"), subject.alias("subject"), detail.alias("detail"))


def _score_line() -> Column:
    return F.concat_ws(
        " ",
        F.col("home_name"),
        F.concat(plain_int(F.col("home_score")), F.lit("-"), plain_int(F.col("away_score"))),
        F.col("away_name"),
    )


def _all_present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def fact_summary(answers: dict[str, DataFrame]) -> DataFrame:
    """Ten headline facts per competition as (competition_code, fact, subject, detail).

    ``answers`` holds the leader and record queries by name. A fact whose source has no row or
    lacks a needed value is left out. Tied names are joined in binary order with ', '.
    """
    pens = answers["penalty_leaders"]
    pen_stats = pens.groupBy(*BY).agg(F.max("penalties").alias("m"), F.count(F.lit(1)).alias("n"))
    pen_names = joined_names(pens, BY, "player_name").join(pen_stats, BY)
    penalty = pen_names.where(F.col("m").isNotNull()).select(
        "competition_code",
        F.when(F.col("m") == 1, F.lit("Penalty Leaders")).otherwise(F.lit("Penalty Merchant")).alias("fact"),
        F.when(F.col("m") == 1, F.concat(plain_int(F.col("n")), F.lit(" players"))).otherwise(F.col("names")).alias("subject"),
        F.when(F.col("m") == 1, F.lit("1 penalty each")).otherwise(F.concat(plain_int(F.col("m")), F.lit(" penalties"))).alias("detail"),
    )

    worst = answers["worst_team"].where(_all_present("team_name", "points", "goal_difference"))
    worst = _fact(
        worst,
        "Worst Team",
        F.col("team_name"),
        F.concat(plain_int(F.col("points")), F.lit(" pts, "), plain_int(F.col("goal_difference")), F.lit(" GD")),
    )

    top = answers["top_scoring_teams"]
    goals = joined_names(top, BY, "team_name").join(top.groupBy(*BY).agg(F.max("goals_for").alias("g")), BY)
    goals = _fact(goals.where(_all_present("g")), "Most Goals", F.col("names"), F.concat(plain_int(F.col("g")), F.lit(" goals")))

    oldest = answers["oldest_scorer"].where(_all_present("player_name", "age"))
    oldest = _fact(oldest, "Oldest Scorer", F.col("player_name"), F.concat(plain_int(F.col("age")), F.lit(" years old")))

    ages = answers["squad_age_extremes"].where(_all_present("team_name", "avg_age"))
    squads = ages.select(
        "competition_code",
        F.when(F.col("kind") == "oldest", F.lit("Oldest Squad")).otherwise(F.lit("Youngest Squad")).alias("fact"),
        F.col("team_name").alias("subject"),
        F.concat(one_decimal(F.col("avg_age")), F.lit(" avg age")).alias("detail"),
    )

    high = answers["highest_scoring_match"].where(_all_present("home_name", "away_name", "home_score", "away_score", "total_goals"))
    high = _fact(high, "Highest-Scoring Match", _score_line(), F.concat(plain_int(F.col("total_goals")), F.lit(" goals")))

    margin = answers["biggest_margin"].where(_all_present("home_name", "away_name", "home_score", "away_score", "margin"))
    margin = _fact(margin, "Biggest Margin", _score_line(), F.concat(plain_int(F.col("margin")), F.lit(" goal margin")))

    clean = answers["most_clean_sheets"]
    sheets = joined_names(clean, BY, "team_name").join(clean.groupBy(*BY).agg(F.max("clean_sheets").alias("c")), BY)
    sheets = _fact(
        sheets.where(_all_present("c")), "Most Clean Sheets", F.col("names"), F.concat(plain_int(F.col("c")), F.lit(" clean sheets"))
    )

    ref = answers["referee_goal_average"].where(_all_present("referee_name", "avg_goals", "matches"))
    ref = _fact(
        ref,
        "Goals Follow This Ref",
        F.col("referee_name"),
        F.concat(one_decimal(F.col("avg_goals")), F.lit(" avg over "), plain_int(F.col("matches")), F.lit(" games")),
    )

    out = penalty
    for part in (worst, goals, oldest, squads, high, margin, sheets, ref):
        out = out.unionByName(part)
    return out.where(F.col("subject").isNotNull() & F.col("detail").isNotNull())


def page_answers(answers: dict[str, DataFrame]) -> DataFrame:
    """Every page answer as rows (competition_code, answer, row) with the row as compact JSON.

    One long table lets a page fetch all of a competition's answers with one filtered read.
    """
    parts = []
    for name, df in answers.items():
        others = [c for c in df.columns if c != "competition_code"]
        parts.append(df.select("competition_code", F.lit(name).alias("answer"), F.to_json(F.struct(*others)).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
