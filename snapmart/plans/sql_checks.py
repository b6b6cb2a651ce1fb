"""Every DuckDB statement of a query's result, by query name, gathered from beside each query's code."""

from __future__ import annotations

from snapmart.plans import leaders, models, quality, records
from snapmart.sources import feed


def statements() -> dict[str, str]:
    out = {
        "list_snapshots": feed.LIST_SNAPSHOTS_SQL,
        "route_endpoint": feed.ROUTE_ENDPOINT_SQL,
        "duplicate_files": quality.DUPLICATE_FILES_SQL,
        "late_files": quality.LATE_FILES_SQL,
        "fct_matches": models.FCT_MATCHES_SQL,
        "fct_knockout": models.FCT_KNOCKOUT_SQL,
        "fct_match_referees": models.FCT_MATCH_REFEREES_SQL,
        "fct_scorers": models.FCT_SCORERS_SQL,
        "fct_standings": models.FCT_STANDINGS_SQL,
        "dim_teams": models.DIM_TEAMS_SQL,
        "dim_players": models.DIM_PLAYERS_SQL,
    }
    out.update(leaders._leaders_sql(models.MODELS_SQL))
    out.update(records._records_sql(models.MODELS_SQL))
    return out
