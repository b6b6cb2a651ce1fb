"""Reshaping matches into per-team rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_sides(matches: DataFrame, keep: tuple[str, ...] = ("competition_code", "match_id")) -> DataFrame:
    """Two rows per match, home then away: (keep..., side, team_id, opponent_id, scored, conceded).

    One scan of the matches; the two rows come from an inline of a two-element array.
    """
    home = F.struct(
        F.lit("home").alias("side"),
        F.col("home_id").alias("team_id"),
        F.col("away_id").alias("opponent_id"),
        F.col("home_score").alias("scored"),
        F.col("away_score").alias("conceded"),
    )
    away = F.struct(
        F.lit("away").alias("side"),
        F.col("away_id").alias("team_id"),
        F.col("home_id").alias("opponent_id"),
        F.col("away_score").alias("scored"),
        F.col("home_score").alias("conceded"),
    )
    return matches.select(*keep, F.inline(F.array(home, away)))
