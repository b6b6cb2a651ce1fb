"""Knockout brackets rebuilt from an unordered match table, many competitions at once.

The bracket is an implicit binary tree: round 0 holds the first-round matches in match id order,
and slot ``s`` of round ``r`` is fed by slots ``2s`` and ``2s+1`` of round ``r-1``. Matches carry no
tree position, so each later slot takes, in slot order, the lowest unused match of its round in
which either team is a feeder's winner. That pick is greedy and sequential, so a join on
``min(match_id)`` would let two slots claim one match.

Each competition's knockout matches (one document's worth, a few dozen) are gathered into sorted
arrays, and every round is one ``aggregate`` fold over its slots with the used match ids as the
accumulator. Competitions are folded in parallel; nothing reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bracket rounds in order: the stage each round reads and the round's display name.
ROUNDS = (
    ("LAST_32", "Round of 32"),
    ("LAST_16", "Round of 16"),
    ("QUARTER_FINALS", "Quarter-finals"),
    ("SEMI_FINALS", "Semi-finals"),
    ("FINAL", "Final"),
)

SLOT_TYPE = "array<struct<match_id:int,winner_id:int>>"


def _one_per_match(knockout: DataFrame, by: list[str]) -> DataFrame:
    """Each match id once (the smallest of any repeated listings), with its round number."""
    stage_round = F.lit(None).cast("int")
    for i, (stage, _) in reversed(list(enumerate(ROUNDS))):
        stage_round = F.when(F.col("stage") == stage, F.lit(i)).otherwise(stage_round)
    picked = (
        knockout.where(F.col("match_id").isNotNull())
        .withColumn("round_no", stage_round)
        .where(F.col("round_no").isNotNull())
        .groupBy(*by, "match_id")
        .agg(F.min(F.struct("round_no", "home_id", "away_id", "winner_id")).alias("x"))
    )
    return picked.select(*by, "match_id", "x.round_no", "x.home_id", "x.away_id", "x.winner_id")


def _next_round(prev: Column, cands: Column) -> Column:
    """Fill ``floor(size(prev) / 2)`` slots from ``cands`` (sorted by match id), greedily."""
    n = F.floor(F.size(prev) / 2).cast("int")
    slots = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    init = F.struct(
        F.array().cast("array<int>").alias("used"),
        F.array().cast(SLOT_TYPE).alias("slots"),
    )

    def place(acc, s):
        w1 = F.get(prev, s * 2)["winner_id"]
        w2 = F.get(prev, s * 2 + 1)["winner_id"]
        open_ = F.filter(
            cands,
            lambda c: ~F.array_contains(acc["used"], c["match_id"])
            & ((c["home_id"] == w1) | (c["home_id"] == w2) | (c["away_id"] == w1) | (c["away_id"] == w2)),
        )
        pick = F.get(open_, 0)
        used = F.when(pick.isNull(), acc["used"]).otherwise(F.array_append(acc["used"], pick["match_id"]))
        slot = F.struct(pick["match_id"].alias("match_id"), pick["winner_id"].alias("winner_id"))
        return F.struct(used.alias("used"), F.array_append(acc["slots"], slot).alias("slots"))

    return F.aggregate(slots, init, place, lambda acc: acc["slots"])


def bracket_slots(knockout: DataFrame, by: list[str] | tuple[str, ...] = ("competition_code",)) -> DataFrame:
    """One row per bracket slot: (by..., round_no, round_name, slot, match_id); blank slots have null ids.

    A competition without first-round matches has no rows.
    """
    by = list(by)
    matches = _one_per_match(knockout, by)
    entry = F.struct("match_id", "home_id", "away_id", "winner_id")
    per_round = matches.groupBy(*by).agg(
        *[F.array_sort(F.collect_list(F.when(F.col("round_no") == i, entry))).alias(f"c{i}") for i in range(len(ROUNDS))]
    )
    rounds = per_round.select(
        *by,
        *[F.col(f"c{i}") for i in range(len(ROUNDS))],
        F.transform("c0", lambda x: F.struct(x["match_id"].alias("match_id"), x["winner_id"].alias("winner_id"))).alias("r0"),
    )
    # One projection per round keeps each fold's expression tree small.
    for i in range(1, len(ROUNDS)):
        rounds = rounds.withColumn(f"r{i}", _next_round(F.col(f"r{i - 1}"), F.col(f"c{i}")))
    laid_out = F.array(
        *[
            F.struct(F.lit(i).alias("round_no"), F.lit(name).alias("round_name"), F.col(f"r{i}").alias("slots"))
            for i, (_, name) in enumerate(ROUNDS)
        ]
    )
    per_round_rows = rounds.select(*by, F.inline(laid_out))
    return per_round_rows.select(
        *by, "round_no", "round_name", F.posexplode("slots").alias("slot", "s")
    ).select(*by, F.col("round_no").cast("int"), "round_name", F.col("slot").cast("int"), F.col("s.match_id").alias("match_id"))


def bracket_outcomes(slots: DataFrame, results: DataFrame, by: list[str] | tuple[str, ...] = ("competition_code",)) -> DataFrame:
    """Two rows per slot, home and away: label (team code or 'TBD'), score, state and the winner's note."""
    by = list(by)
    first = results.groupBy(*by, "match_id").agg(
        F.min(
            F.struct(
                "home_tla", "away_tla", "home_score", "away_score", "winner", "duration", "home_penalties", "away_penalties"
            )
        ).alias("k")
    )
    joined = slots.join(first, [*by, "match_id"], "left")
    k = F.col("k")

    def side_row(side: str, other: str) -> Column:
        code = k[f"{side}_tla"]
        won = k["winner"] == side
        state = F.when(won, "winner").when((k["winner"] == other) | code.isNull(), "eliminated").otherwise("neutral")
        pens = F.concat(
            F.lit("(pens "), k["home_penalties"].cast("string"), F.lit("-"), k["away_penalties"].cast("string"), F.lit(")")
        )
        note = F.when(
            won,
            F.when(k["duration"] == "EXTRA_TIME", F.lit("(OT)")).when(
                (k["duration"] == "PENALTY_SHOOTOUT") & k["home_penalties"].isNotNull() & k["away_penalties"].isNotNull(),
                pens,
            ),
        )
        blank = F.col("match_id").isNull()
        return F.struct(
            F.lit(side).alias("side"),
            F.when(blank, "TBD").otherwise(F.coalesce(code, F.lit("TBD"))).alias("label"),
            F.when(blank, F.lit(None).cast("int")).otherwise(k[f"{side}_score"]).alias("score"),
            F.when(blank, "eliminated").otherwise(F.coalesce(state, F.lit("neutral"))).alias("state"),
            F.when(blank, F.lit(None).cast("string")).otherwise(note).alias("note"),
        )

    return joined.select(*by, "round_no", "slot", F.inline(F.array(side_row("home", "away"), side_row("away", "home"))))


def bracket_consistency(slots: DataFrame, knockout: DataFrame, by: list[str] | tuple[str, ...] = ("competition_code",)) -> DataFrame:
    """Feeder slots whose winner does not play in the match of the slot they feed."""
    by = list(by)
    match = _one_per_match(knockout, by).select(*by, "match_id", "home_id", "away_id", "winner_id")
    fed = slots.where((F.col("round_no") >= 1) & F.col("match_id").isNotNull()).join(
        match.select(*by, "match_id", "home_id", "away_id"), [*by, "match_id"]
    )
    feeders = (
        slots.where(F.col("match_id").isNotNull())
        .join(match.select(*by, "match_id", "winner_id"), [*by, "match_id"])
        .where(F.col("winner_id").isNotNull())
        .select(
            *by,
            (F.col("round_no") + 1).alias("round_no"),
            F.floor(F.col("slot") / 2).cast("int").alias("slot"),
            F.col("slot").alias("feeder_slot"),
            F.col("winner_id").alias("feeder_winner_id"),
        )
    )
    w = F.col("feeder_winner_id")
    return (
        fed.join(feeders, [*by, "round_no", "slot"])
        .where(~(w.eqNullSafe(F.col("home_id")) | w.eqNullSafe(F.col("away_id"))))
        .select(*by, "round_no", "slot", "feeder_slot", "feeder_winner_id")
    )


def knockout_progression(knockout: DataFrame, by: list[str] | tuple[str, ...] = ("competition_code",)) -> DataFrame:
    """The furthest bracket round each team reached, and whether it won the final."""
    by = list(by)
    stage_round = F.lit(None).cast("int")
    for i, (stage, _) in reversed(list(enumerate(ROUNDS))):
        stage_round = F.when(F.col("stage") == stage, F.lit(i)).otherwise(stage_round)
    rows = knockout.withColumn("round_no", stage_round).where(F.col("round_no").isNotNull())
    final = F.lit(len(ROUNDS) - 1)
    sides = rows.select(
        *by,
        "round_no",
        F.inline(
            F.array(
                F.struct(F.col("home_id").alias("team_id"), ((F.col("round_no") == final) & (F.col("winner_id") == F.col("home_id"))).alias("won_final")),
                F.struct(F.col("away_id").alias("team_id"), ((F.col("round_no") == final) & (F.col("winner_id") == F.col("away_id"))).alias("won_final")),
            )
        ),
    ).where(F.col("team_id").isNotNull())
    stage_name = F.element_at(F.array(*[F.lit(s) for s, _ in ROUNDS]), F.col("furthest") + 1)
    return (
        sides.groupBy(*by, "team_id")
        .agg(F.max("round_no").alias("furthest"), F.bool_or(F.coalesce(F.col("won_final"), F.lit(False))).alias("champion"))
        .select(*by, "team_id", stage_name.alias("furthest_stage"), "champion")
    )
