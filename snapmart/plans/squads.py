"""Squads over time: who was listed where, from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.expressions import varray, vtext

PAIR = ["competition_code", "team_id", "player_id"]
STATE = ["player_name", "position", "date_of_birth"]


def squad_listings(teams_docs: DataFrame) -> DataFrame:
    """Every team and player listed in a teams document, with the player's details.

    Where a document lists a pair twice, its first listing counts. Null ids are skipped.
    """
    teams = teams_docs.select("competition_code", "snap_shot_date", F.posexplode(varray("doc", "$.teams")).alias("team_at", "t"))
    players = teams.select(
        "competition_code", "snap_shot_date", "team_at", vtext("t", "$.id").alias("team_id"),
        F.posexplode(varray("t", "$.squad")).alias("player_at", "p"),
    ).select(
        "competition_code", "snap_shot_date", "team_id", vtext("p", "$.id").alias("player_id"), "team_at", "player_at",
        vtext("p", "$.name").alias("player_name"), vtext("p", "$.position").alias("position"),
        vtext("p", "$.dateOfBirth").alias("date_of_birth"),
    )
    return (
        players.where("team_id is not null and player_id is not null")
        .groupBy(*PAIR, "snap_shot_date")
        .agg(F.min_by(F.struct(*STATE), F.struct("team_at", "player_at")).alias("state"))
    )


def squad_history(teams_docs: DataFrame) -> DataFrame:
    """Validity spans of every squad member's details, over the teams documents that list any member.

    A span covers consecutive documents that list the pair alike. It is valid from its first document
    until the next one after it, which has no end if there is none. So the spans valid at a document's
    key are exactly the squads it lists.
    """
    has_members = F.exists(varray("doc", "$.teams"), lambda t: F.size(varray(t, "$.squad")) > 0)
    in_order = Window.partitionBy("competition_code").orderBy("snap_shot_date")
    # One narrow row per document.
    keys = teams_docs.where(has_members).select("competition_code", "snap_shot_date").distinct().select(
        "competition_code", "snap_shot_date",
        F.row_number().over(in_order).alias("number"), F.lead("snap_shot_date").over(in_order).alias("next_key"),
    )
    listings = squad_listings(teams_docs).join(keys, ["competition_code", "snap_shot_date"])
    of_pair = Window.partitionBy(*PAIR).orderBy("number")
    goes_on = (F.lag("number").over(of_pair) == F.col("number") - 1) & F.lag("state").over(of_pair).eqNullSafe(F.col("state"))
    spans = (
        listings.withColumn("begins", F.when(goes_on, 0).otherwise(1))
        .withColumn("span", F.sum("begins").over(of_pair))
        .groupBy(*PAIR, "span")
        .agg(F.first("state").alias("state"), F.min("snap_shot_date").alias("valid_from"), F.max_by("next_key", "number").alias("valid_to"))
    )
    return spans.select(*PAIR, *[f"state.{name}" for name in STATE], "valid_from", "valid_to")
