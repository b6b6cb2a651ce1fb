"""The daily run: load new files, rebuild the models, and answer the page's queries from them.

Everything lies under one root and is read from there. ``files`` keeps each landed file once it has
been looked at, with the reason if it is no document, so no file is read or parsed twice. The
models, the answers and the list of invalid files are tables replaced in full. ``state`` is written
last and says what they were made from; a run that finds nothing new leaves all of them alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.expressions import STAGED_ENDPOINTS
from snapmart.plans import leaders
from snapmart.plans.models import MODEL_NAMES, build_models, latest_match_elements
from snapmart.session import saved
from snapmart.sources.feed import invalid_reason, parsed, with_route
from snapmart.sources.lake import committed_places, folder_exists, materialize_table, read_table

FILES_SCHEMA = (
    "path string, competition_code string, snap_shot_date string, landed_at timestamp, raw string, reason string, endpoint string"
)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """All files looked at so far; ``reason`` is null for documents."""
    if not folder_exists(spark, f"{root}/files"):
        return spark.createDataFrame([], FILES_SCHEMA)
    return spark.read.schema(FILES_SCHEMA).parquet(f"{root}/files")


def load_new_files(spark: SparkSession, feed: DataFrame, root: str) -> None:
    """Add the current copies that were not looked at yet.

    New copies are picked by path and landing time; only their texts are read. A row stands for itself, so
    a run that stops half way has lost nothing: the next one picks the rest.
    """
    copies = feed.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    seen = landed_files(spark, root).select("path", "landed_at")
    new = saved(copies.join(seen, ["path", "landed_at"], "left_anti"), "new-files")
    if new.isEmpty():
        return
    texts = feed.join(new, ["path", "landed_at"], "left_semi").dropDuplicates(["path"])
    rows = with_route(texts).select(
        "path", "competition_code", "snap_shot_date", "landed_at", F.col("content").alias("raw"), invalid_reason().alias("reason"),
        F.when(F.col("endpoint").isin(list(STAGED_ENDPOINTS)), F.col("endpoint")).otherwise("other").alias("endpoint"),
    )
    rows.write.mode("append").partitionBy("endpoint").parquet(f"{root}/files")


def current_files(spark: SparkSession, root: str) -> DataFrame:
    """The latest copy of each file; few paths land twice, and only those are compared."""
    files = landed_files(spark, root)
    again = files.groupBy("path").agg(F.max("landed_at").alias("last"), F.count("*").alias("copies")).where("copies > 1")
    older = files.join(again, "path").where("landed_at < last").select("path", "landed_at").distinct()
    return files.join(older, ["path", "landed_at"], "left_anti")


def page_answers(models: dict[str, DataFrame], pins: DataFrame) -> dict[str, DataFrame]:
    """The page's queries over stored models."""
    teams, players, standings, scorers, matches, knockout, referees = (models[name] for name in (
        "dim_teams", "dim_players", "fct_standings", "fct_scorers", "fct_matches", "fct_knockout", "fct_match_referees"
    ))
    return {
        "goals_series": leaders.goals_series(scorers),
        "assists_series": leaders.assists_series(scorers),
        "standings_series": leaders.standings_series(standings, teams),
        "penalty_leaders": leaders.penalty_leaders(scorers),
        "worst_team": leaders.worst_team(standings, teams),
        "top_scoring_teams": leaders.top_scoring_teams(matches, teams),
        "oldest_scorer": leaders.oldest_scorer(scorers, players, pins),
        "squad_age_extremes": leaders.squad_age_extremes(players, teams, pins),
        "highest_scoring_match": leaders.highest_scoring_match(matches, teams),
        "biggest_margin": leaders.biggest_margin(matches, teams),
        "most_clean_sheets": leaders.most_clean_sheets(matches, teams),
        "referee_goal_average": leaders.referee_goal_average(referees, matches),
        "knockout_results": leaders.knockout_results(knockout, teams),
    }


def _state(files: DataFrame, pins: DataFrame) -> DataFrame:
    """What models and answers are made from, in one row: sums of hashes, in which order does not count."""
    of_files = files.select(F.count("*").alias("files"), F.sum(F.xxhash64("path", "landed_at").cast("decimal(20)")).alias("files_hash"))
    of_pins = pins.select(
        F.count("*").alias("pins"),
        F.sum(F.xxhash64("competition_code", "pinned_snapshot", "as_of").cast("decimal(20)")).alias("pins_hash"),
    )
    return of_files.crossJoin(of_pins)  # one row each


ANSWERS = (
    "goals_series", "assists_series", "standings_series", "penalty_leaders", "worst_team", "top_scoring_teams", "oldest_scorer",
    "squad_age_extremes", "highest_scoring_match", "biggest_margin", "most_clean_sheets", "referee_goal_average", "knockout_results",
)


def publish_answers(spark: SparkSession, feed: DataFrame, pins: DataFrame, root: str) -> DataFrame:
    """Bring models and answers under ``root`` up to date; returns the rows stored per answer and competition."""
    load_new_files(spark, feed, root)
    made_from = _state(landed_files(spark, root).select("path", "landed_at"), pins)
    state = made_from.first()
    published = read_table(spark, f"{root}/state").first() if committed_places(spark, f"{root}/state") else None
    if state != published:
        files = current_files(spark, root)
        invalid = files.where("reason is not null").select("path", "landed_at", "reason")
        materialize_table(spark, invalid, f"{root}/invalid_files")
        docs = parsed(files.where("reason is null"))
        matches = saved(latest_match_elements(docs), "latest-matches")
        built = build_models(docs, pins, matches)
        models = {name: materialize_table(spark, built[name], f"{root}/models/{name}") for name in MODEL_NAMES}
        for name, answer in page_answers(models, pins).items():
            materialize_table(spark, answer, f"{root}/answers/{name}")
        materialize_table(spark, spark.createDataFrame([state], made_from.schema), f"{root}/state")
    counts = [
        read_table(spark, f"{root}/answers/{name}").groupBy("competition_code").agg(F.count("*").alias("n_rows"))
        .select(F.lit(name).alias("answer"), "competition_code", "n_rows")
        for name in ANSWERS
    ]
    return reduce(DataFrame.unionAll, counts)
