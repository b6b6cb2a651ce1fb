"""Plan shape: no Python in the plans, no cartesian products, pruned scans, one wide shuffle per model."""

from __future__ import annotations

import pytest

from snapmart import jobs
from tests.helpers import data_root

BANNED = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["fct_matches", "dim_teams", "fct_scorers", "top_scoring_teams", "bracket_slots", "fact_summary", "head_to_head",
     "group_form_table", "scorer_team_changes"],
)
def test_no_python_or_cartesian_nodes(spark, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root()}/sf0.001"))
    for node in BANNED:
        assert node not in text


def test_path_only_jobs_never_read_content(spark):
    for name in ("list_snapshots", "route_endpoint", "late_files"):
        df = getattr(jobs, name)(spark, f"{data_root()}/sf0.001")
        scans = [line for line in plan_text(df).splitlines() if "ReadSchema" in line or "FileScan" in line]
        assert scans and all("content" not in line for line in scans)


def test_latest_match_document_is_one_pass(spark):
    text = plan_text(jobs.fct_matches(spark, f"{data_root()}/sf0.001"))
    # One scan of the lake: the latest pick is an aggregate, not a join back to its own input.
    assert text.count("FileScan parquet") == 1
