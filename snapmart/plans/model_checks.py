"""Tests of the model tables: repeated keys, missing keys, and references that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = {
    "dim_teams": ["team_id"],
    "dim_players": ["player_id"],
    "fct_standings": ["snapshot_date", "team_id"],
    "fct_scorers": ["snapshot_date", "player_id"],
    "fct_matches": ["match_id"],
    "fct_knockout": ["match_id"],
    "fct_match_referees": ["match_id", "referee_id"],
}

# Referring table and column, and the table and column referred to.
REFERENCES = [
    ("dim_players", "team_id", "dim_teams", "team_id"),
    ("fct_standings", "team_id", "dim_teams", "team_id"),
    ("fct_scorers", "team_id", "dim_teams", "team_id"),
    ("fct_matches", "home_id", "dim_teams", "team_id"),
    ("fct_matches", "away_id", "dim_teams", "team_id"),
    ("fct_knockout", "home_id", "dim_teams", "team_id"),
    ("fct_knockout", "away_id", "dim_teams", "team_id"),
    ("fct_scorers", "player_id", "dim_players", "player_id"),
    ("fct_match_referees", "match_id", "fct_matches", "match_id"),
]


def _failed(failures: DataFrame, table: str, test: str, column: str) -> DataFrame:
    return failures.select(
        "competition_code", F.lit(table).alias("table_name"), F.lit(test).alias("test"), F.lit(column).alias("column_name"), "failures"
    )


def check_models(models: dict[str, DataFrame]) -> DataFrame:
    """Failed tests per competition, each with the number of its failures; passed ones give no row.

    ``unique`` counts keys without nulls that several rows hold, ``not_null`` rows without a key column,
    and ``reference`` rows whose value, compared as text, is missing from the table it refers to.
    """
    failed = []
    for table, keys in KEYS.items():
        complete = models[table].dropna(subset=keys).groupBy("competition_code", *keys).count().where("count > 1")
        repeated = complete.groupBy("competition_code").agg(F.count("*").alias("failures"))
        failed.append(_failed(repeated, table, "unique", "+".join(keys)))
        nulls = models[table].groupBy("competition_code").agg(*[F.count_if(F.isnull(key)).alias(key) for key in keys])
        failed += [_failed(nulls.withColumn("failures", F.col(key)).where("failures > 0"), table, "not_null", key) for key in keys]
    for table, column, target, target_column in REFERENCES:
        value = F.col(column).cast("string")
        # Counted per value first, so that a value with many rows is compared once.
        values = models[table].where(value.isNotNull()).groupBy("competition_code", value.alias("value")).count()
        known = models[target].select("competition_code", F.col(target_column).cast("string").alias("value"))
        missing = values.join(known, ["competition_code", "value"], "left_anti")
        failed.append(_failed(missing.groupBy("competition_code").agg(F.sum("count").alias("failures")), table, "reference", column))
    return reduce(DataFrame.unionAll, failed)
