"""Team strengths on one scale, from the results of all competitions together.

A team of strength s beats one of strength r with chance s / (s + r). The strengths that fit the
results best solve one equation per team: its expected points equal those it won. Newton's method
solves them on the logarithms of the strengths. Each of its steps is a system of linear equations
over the graph of matches, solved by conjugate gradients: one join of the pairings with the teams per
iteration, and only sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.session import saved

# Bound on the relative error of every strength. The check is on the equations, so slow progress
# does not pass for an answer.
TOLERANCE = 5e-4
# A linear system is solved until its error, in squares, has fallen this much; the next one is better anyway.
LINEAR_DROP = 1e-2
# The largest change of a logarithm in one step, which keeps early steps from overshooting.
LONGEST_STEP = 3.0


def results(fct_matches: DataFrame) -> DataFrame:
    """Each finished match from both sides: ``team_id``, ``opponent`` and ``points``, of 1 for a win and 0.5 for a draw."""
    played = fct_matches.where("home_id != away_id and home_score is not null and away_score is not null")
    home = F.when(F.col("home_score") > F.col("away_score"), 1.0).when(F.col("home_score") < F.col("away_score"), 0.0).otherwise(0.5)
    sides = F.array(
        F.struct(F.col("home_id").alias("team_id"), F.col("away_id").alias("opponent"), home.alias("points")),
        F.struct(F.col("away_id").alias("team_id"), F.col("home_id").alias("opponent"), (1 - home).alias("points")),
    )
    return played.select(F.inline(sides))


def _with_opponents(teams: DataFrame, pairs: DataFrame, **sums: Column) -> DataFrame:
    """Add to each team sums over its pairings, of columns of the team and, as ``other``, its opponent."""
    others = teams.select(F.col("team_id").alias("opponent"), F.struct("s", "p").alias("other"))
    own = pairs.join(teams.select("team_id", "s"), "team_id").join(others, "opponent")
    return teams.join(own.groupBy("team_id").agg(*[F.sum(F.col("n") * value).alias(name) for name, value in sums.items()]), "team_id")


def team_strengths(fct_matches: DataFrame) -> DataFrame:
    """Matches, points and strength of every team, over all competitions.

    Besides its matches each team is taken to have won and lost once against a team of strength 1,
    which keeps unbeaten teams finite and puts teams that never met on one scale.
    """
    pairs = saved(
        results(fct_matches).groupBy("team_id", "opponent").agg(F.count("*").alias("n"), F.sum("points").alias("points")), "pairings"
    )
    teams = pairs.groupBy("team_id").agg(F.sum("n").alias("matches"), F.sum("points").alias("points"))
    teams = saved(teams.withColumns({"s": F.lit(1.0), "p": F.lit(0.0)}), "strengths")
    s, other = F.col("s"), F.col("other.s")
    weight = s * other / ((s + other) * (s + other))
    while True:
        # Gradient r and diagonal of the system; ``own`` is the part of it that no opponent shares in.
        system = saved(
            _with_opponents(teams, pairs, expected=s / (s + other), shared=weight)
            .withColumn("own", 2 * s / ((s + 1) * (s + 1)))
            .withColumn("r", F.col("points") + 1 - 2 * s / (s + 1) - F.col("expected"))
            .withColumn("diagonal", F.col("own") + F.col("shared"))
            .withColumns({"z": F.lit(0.0), "p": F.col("r") / F.col("diagonal")}),
            "strengths",
        )
        # The system is diagonally dominant by ``own``, which bounds the error of the solution.
        error, size = system.select(F.max(F.abs("r") / F.col("own")), F.sum(F.col("r") * F.col("r") / F.col("diagonal"))).first()
        if error is None or error < TOLERANCE:
            return teams.select("team_id", "matches", "points", F.col("s").alias("strength"))
        target = size * LINEAR_DROP
        while size > target:
            step = saved(
                _with_opponents(system, pairs, pull=weight * F.col("other.p")).withColumn(
                    "h", F.col("diagonal") * F.col("p") - F.col("pull")
                ).drop("pull"),
                "strengths",
            )
            ph, rh, hh = step.select(
                F.sum(F.col("p") * F.col("h")), F.sum(F.col("r") * F.col("h") / F.col("diagonal")), F.sum(F.col("h") * F.col("h") / F.col("diagonal"))
            ).first()
            along = size / ph
            left = max(size - 2 * along * rh + along * along * hh, 0.0)
            r = F.col("r") - along * F.col("h")
            system = step.withColumns(
                {"z": F.col("z") + along * F.col("p"), "r": r, "p": r / F.col("diagonal") + left / size * F.col("p")}
            ).drop("h")
            size = left
        change = F.greatest(F.least("z", F.lit(LONGEST_STEP)), F.lit(-LONGEST_STEP))
        teams = saved(system.select("team_id", "matches", "points", (s * F.exp(change)).alias("s"), F.lit(0.0).alias("p")), "strengths")
