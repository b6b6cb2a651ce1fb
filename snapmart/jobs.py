"""Runnable jobs: each takes a session and the folder holding the feed tables and returns a DataFrame.

The folder holds ``feed_files``, ``staged_keys`` and ``competition_pins`` as Parquet. Every job
reads only the endpoints it needs, so the path filter runs before the one shuffle that picks
current copies. Jobs that write (the lake, staging and warehouse jobs) write under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.expressions import STAGED_ENDPOINTS
from snapmart.operators import bracket
from snapmart.plans import (
    catalog,
    dashboard,
    history,
    leaders,
    model_checks,
    models,
    publishing,
    quality,
    ratings,
    records,
    squads,
)
from snapmart.session import configure, fresh_folder, saved, work_root
from snapmart.sources import feed as feed_source
from snapmart.sources import lake


class Warehouse:
    """Documents and models of one feed folder, built lazily and only for the endpoints asked for."""

    def __init__(self, spark: SparkSession, data_dir: str, endpoints: Iterable[str] = STAGED_ENDPOINTS,
                 feed: DataFrame | None = None):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.endpoints = tuple(endpoints)
        self.feed = feed if feed is not None else feed_source.read_feed(spark, data_dir)

    @cached_property
    def pins(self) -> DataFrame:
        return feed_source.read_pins(self.spark, self.data_dir)

    @cached_property
    def docs(self) -> DataFrame:
        return feed_source.documents(self.spark, self.feed, self.endpoints)

    @cached_property
    def pinned_docs(self) -> DataFrame:
        """Teams and standings documents of each competition's pinned snapshot only.

        The pins table has one row per competition; the folder filter runs on the raw rows, so
        only pinned files are deduplicated and parsed.
        """
        folders = self.pins.select("competition_code", F.col("pinned_snapshot").alias("snap_shot_date"))
        wanted = [e for e in ("teams", "standings") if e in self.endpoints]
        return feed_source.documents(self.spark, self.feed, wanted, folders=folders)

    @cached_property
    def match_elements(self) -> DataFrame:
        return models.latest_match_elements(self.docs)

    @cached_property
    def dim_teams(self) -> DataFrame:
        return models.dim_teams(self.pinned_docs, self.pins)

    @cached_property
    def dim_players(self) -> DataFrame:
        return models.dim_players(self.pinned_docs, self.pins)

    @cached_property
    def fct_standings(self) -> DataFrame:
        return models.fct_standings(self.docs)

    @cached_property
    def fct_scorers(self) -> DataFrame:
        return models.fct_scorers(self.docs)

    @cached_property
    def fct_matches(self) -> DataFrame:
        return models.fct_matches_from(self.match_elements)

    @cached_property
    def fct_knockout(self) -> DataFrame:
        return models.fct_knockout_from(self.match_elements)

    @cached_property
    def fct_match_referees(self) -> DataFrame:
        return models.fct_match_referees_from(self.match_elements)

    @cached_property
    def standings(self) -> DataFrame:
        return leaders.standings_series(self.fct_standings, self.dim_teams)

    @cached_property
    def knockout_results(self) -> DataFrame:
        return leaders.knockout_results(self.fct_knockout, self.dim_teams)

    @cached_property
    def bracket(self) -> DataFrame:
        return bracket.bracket_slots(self.fct_knockout)


def _wh(spark, data_dir, *endpoints) -> Warehouse:
    return Warehouse(spark, data_dir, endpoints or STAGED_ENDPOINTS)


# ---------------------------------------------------------------- sources and lake


def scan_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.scan_raw_json(configure(spark), feed_source.read_feed(spark, data_dir))


def route_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.route_endpoint(feed_source.read_feed(spark, data_dir))


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.list_snapshots(feed_source.read_feed(spark, data_dir))


def quarantine_invalid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list of files that cannot be staged, written to a table and read back."""
    return saved(feed_source.quarantine_invalid_files(configure(spark), feed_source.read_feed(spark, data_dir)), "quarantine")


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return lake.land_snapshots(spark, wh.docs, fresh_folder(spark, "lake"))


def append_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return lake.append_staging(spark, wh.docs, fresh_folder(spark, "staging"))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    ledger = feed_source.read_staged_keys(spark, data_dir)
    return lake.incremental_load(spark, wh.docs, fresh_folder(spark, "staging"), ledger)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "matches")
    return lake.materialize_table(spark, wh.fct_matches, fresh_folder(spark, "warehouse") + "/fct_matches")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return lake.refresh_warehouse(
        spark,
        feed_source.read_feed(spark, data_dir),
        feed_source.read_pins(spark, data_dir),
        feed_source.read_staged_keys(spark, data_dir),
        fresh_folder(spark, "refresh"),
    )


def reconcile_staging(spark: SparkSession, data_dir: str, staging: str | None = None) -> DataFrame:
    """The actions that brought staging, at ``staging`` or a new folder, in line with the lake."""
    wh = _wh(spark, data_dir)
    ledger = feed_source.read_staged_keys(spark, data_dir)
    docs = feed_source.documents(spark, wh.feed, with_doc=False)
    return lake.reconcile_staging(spark, docs, staging or fresh_folder(spark, "staging"), ledger)


def archive_changes(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Each run of equal documents once, archived at ``archive`` or in a new folder."""
    return lake.archive_changes(spark, scan_raw_json(spark, data_dir), archive or fresh_folder(spark, "changes"))


def publish_answers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The daily run for a feed folder. Without ``root``, its tables lie under the work root, one place per feed folder."""
    configure(spark)
    root = root or f"{work_root(spark)}/published/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    return publishing.publish_answers(
        spark, feed_source.read_feed(spark, data_dir), feed_source.read_pins(spark, data_dir), root
    )


# ---------------------------------------------------------------- models


def check_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed key and reference tests of the seven models; each model is computed once."""
    wh = _wh(spark, data_dir)
    return model_checks.check_models({name: saved(getattr(wh, name), f"checked/{name}") for name in models.MODEL_NAMES})


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "teams", "standings").dim_teams


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "teams").dim_players


def fct_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "standings").fct_standings


def fct_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "scorers").fct_scorers


def fct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "matches").fct_matches


def fct_knockout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "matches").fct_knockout


def fct_match_referees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "matches").fct_match_referees


# ---------------------------------------------------------------- lake health


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_snapshots(_wh(spark, data_dir).docs)


def pinned_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "teams", "standings")
    return quality.pinned_snapshot_gaps(wh.pinned_docs, wh.pins)


def squad_additions_after_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "teams")
    return quality.squad_additions_after_pin(wh.docs, wh.pins)


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.snapshot_inventory(wh.feed, wh.docs)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_files(feed_source.read_feed(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str, threshold_minutes: int = 60) -> DataFrame:
    return quality.late_files(feed_source.read_feed(spark, data_dir), threshold_minutes)


def payload_type_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.payload_type_anomalies(_wh(spark, data_dir, "matches", "standings", "teams", "scorers").docs)


def payload_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.payload_catalog(scan_raw_json(spark, data_dir))


# ---------------------------------------------------------------- history


def squad_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return squads.squad_history(_wh(spark, data_dir, "teams").docs)


def latest_match_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_match_state(_wh(spark, data_dir, "matches").docs)


def match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.match_changes(_wh(spark, data_dir, "matches").docs)


def result_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.result_latency(_wh(spark, data_dir, "matches").docs)


def tally_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.tally_revisions(_wh(spark, data_dir, "scorers").fct_scorers)


def daily_goal_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_goal_deltas(_wh(spark, data_dir, "scorers").fct_scorers)


def standings_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.standings_movement(_wh(spark, data_dir, "standings").fct_standings)


def referee_assignment_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.referee_assignment_lead(_wh(spark, data_dir, "matches").docs)


def scorer_team_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.scorer_team_changes(_wh(spark, data_dir, "scorers").fct_scorers)


def group_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "matches", "standings")
    return records.group_form_table(records.standings_form_rows(wh.docs), wh.match_elements)


DEFAULT_CUTOFF = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)


def matches_as_of(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """fct_matches as it stood at ``cutoff``: only files landed before it are considered."""
    landed = feed_source.read_feed(spark, data_dir).where(F.col("landed_at") < F.lit(cutoff))
    return Warehouse(spark, data_dir, ("matches",), feed=landed).fct_matches


# ---------------------------------------------------------------- records


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.team_strengths(_wh(spark, data_dir, "matches").fct_matches)


def team_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.team_match_records(_wh(spark, data_dir, "matches").fct_matches)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.head_to_head(_wh(spark, data_dir, "matches").fct_matches)


def computed_group_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.computed_group_tables(_wh(spark, data_dir, "matches").match_elements)


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "matches", "standings")
    return records.standings_reconciliation(wh.fct_standings, records.computed_group_tables(wh.match_elements))


def referee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.referee_workload(_wh(spark, data_dir, "matches").fct_match_referees)


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.player_career_totals(_wh(spark, data_dir, "scorers").fct_scorers)


def cross_competition_top_scorers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    career = records.player_career_totals(_wh(spark, data_dir, "scorers").fct_scorers)
    return records.cross_competition_top_scorers(career, k)


def approx_distinct_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.approx_distinct_scorers(_wh(spark, data_dir, "scorers").docs)


def approx_goal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.approx_goal_quantiles(_wh(spark, data_dir, "matches").fct_matches)


# ---------------------------------------------------------------- leaders and series


def goals_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.goals_series(_wh(spark, data_dir, "scorers").fct_scorers)


def assists_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.assists_series(_wh(spark, data_dir, "scorers").fct_scorers)


def standings_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "teams", "standings").standings


def penalty_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.penalty_leaders(_wh(spark, data_dir, "scorers").fct_scorers)


def worst_team(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "teams", "standings")
    return leaders.worst_team(wh.fct_standings, wh.dim_teams)


def top_scoring_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "matches", "teams", "standings")
    return leaders.top_scoring_teams(wh.fct_matches, wh.dim_teams)


def oldest_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "scorers", "teams")
    return leaders.oldest_scorer(wh.fct_scorers, wh.dim_players, wh.pins)


def squad_age_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "teams", "standings")
    return leaders.squad_age_extremes(wh.dim_players, wh.dim_teams, wh.pins)


def highest_scoring_match(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "matches", "teams", "standings")
    return leaders.highest_scoring_match(wh.fct_matches, wh.dim_teams)


def biggest_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "matches", "teams", "standings")
    return leaders.biggest_margin(wh.fct_matches, wh.dim_teams)


def most_clean_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "matches", "teams", "standings")
    return leaders.most_clean_sheets(wh.fct_matches, wh.dim_teams)


def referee_goal_average(spark: SparkSession, data_dir: str, min_matches: int = 2) -> DataFrame:
    wh = _wh(spark, data_dir, "matches")
    return leaders.referee_goal_average(wh.fct_match_referees, wh.fct_matches, min_matches)


def knockout_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "matches", "teams", "standings").knockout_results


def team_history(spark: SparkSession, data_dir: str, pattern: str = "ar") -> DataFrame:
    wh = _wh(spark, data_dir, "teams", "standings")
    return leaders.team_history(wh.fct_standings, wh.dim_teams, pattern)


def scoring_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.scoring_kpis(leaders.goals_series(_wh(spark, data_dir, "scorers").fct_scorers))


def assist_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.assist_kpis(leaders.assists_series(_wh(spark, data_dir, "scorers").fct_scorers))


def goals_race(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return leaders.race(leaders.goals_series(_wh(spark, data_dir, "scorers").fct_scorers), "goals", k)


def assists_race(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return leaders.race(leaders.assists_series(_wh(spark, data_dir, "scorers").fct_scorers), "assists", k)


def group_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.group_list(_wh(spark, data_dir, "teams", "standings").standings)


def group_series(spark: SparkSession, data_dir: str, group: str = "Group A", metric: str = "position") -> DataFrame:
    return leaders.group_series(_wh(spark, data_dir, "teams", "standings").standings, group, metric)


def group_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.group_current_table(_wh(spark, data_dir, "teams", "standings").standings)


def group_team_order(spark: SparkSession, data_dir: str) -> DataFrame:
    current = leaders.group_current_table(_wh(spark, data_dir, "teams", "standings").standings)
    return leaders.group_team_order(current)


# ---------------------------------------------------------------- bracket


def bracket_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir, "matches").bracket


def bracket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "matches", "teams", "standings")
    return bracket.bracket_outcomes(wh.bracket, wh.knockout_results)


def bracket_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir, "matches")
    return bracket.bracket_consistency(wh.bracket, wh.fct_knockout)


def knockout_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return bracket.knockout_progression(_wh(spark, data_dir, "matches").fct_knockout)


# ---------------------------------------------------------------- dashboard


def fact_answers(wh: Warehouse) -> dict[str, DataFrame]:
    return {
        "penalty_leaders": leaders.penalty_leaders(wh.fct_scorers),
        "worst_team": leaders.worst_team(wh.fct_standings, wh.dim_teams),
        "top_scoring_teams": leaders.top_scoring_teams(wh.fct_matches, wh.dim_teams),
        "oldest_scorer": leaders.oldest_scorer(wh.fct_scorers, wh.dim_players, wh.pins),
        "squad_age_extremes": leaders.squad_age_extremes(wh.dim_players, wh.dim_teams, wh.pins),
        "highest_scoring_match": leaders.highest_scoring_match(wh.fct_matches, wh.dim_teams),
        "biggest_margin": leaders.biggest_margin(wh.fct_matches, wh.dim_teams),
        "most_clean_sheets": leaders.most_clean_sheets(wh.fct_matches, wh.dim_teams),
        "referee_goal_average": leaders.referee_goal_average(wh.fct_match_referees, wh.fct_matches),
    }


def shared(wh: Warehouse) -> Warehouse:
    """Parse the documents once for a job with many answers: checkpoint them to the shared folder,
    then the models built from them.

    The checkpoints also cut the lineage, so a lost executor recomputes from a checkpoint and not
    from the lake.
    """
    work_root(wh.spark)
    # The answers read the parsed value only; leaving the raw text out halves what is written.
    wh.docs = wh.docs.drop("raw").checkpoint(eager=True)
    # Each model feeds several answers; as checkpoints they are small leaves, which also keeps
    # the plans of the answers small.
    for name in ("match_elements", "dim_teams", "dim_players", "fct_standings", "fct_scorers"):
        setattr(wh, name, getattr(wh, name).checkpoint(eager=True))
    return wh


def fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.fact_summary(fact_answers(shared(_wh(spark, data_dir))))


def serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page answer for every competition in one run, as (competition_code, answer, row JSON).

    The documents are parsed once and checkpointed to the shared folder, so the dozen answers
    that read them do not each re-read and re-parse the lake.
    """
    wh = shared(_wh(spark, data_dir))
    goals = leaders.goals_series(wh.fct_scorers)
    assists = leaders.assists_series(wh.fct_scorers)
    current = leaders.group_current_table(wh.standings)
    answers = {
        "scoring_kpis": leaders.scoring_kpis(goals),
        "assist_kpis": leaders.assist_kpis(assists),
        "goals_race": leaders.race(goals, "goals"),
        "assists_race": leaders.race(assists, "assists"),
        "fact_summary": dashboard.fact_summary(fact_answers(wh)),
        "group_list": leaders.group_list(wh.standings),
        "group_current_table": current,
        "group_team_order": leaders.group_team_order(current),
        "standings_series": wh.standings,
        "knockout_results": wh.knockout_results,
        "bracket_slots": wh.bracket,
        "bracket_outcomes": bracket.bracket_outcomes(wh.bracket, wh.knockout_results),
    }
    return dashboard.page_answers(answers)
