"""snapmart: a Spark warehouse for football competition feeds polled as JSON snapshots.

The feed exposes only current state, so every poll is kept as a snapshot and history is derived
from the snapshots. The library validates landed files, flattens them into a star schema under
three snapshot policies (pinned, latest, latest per day), and computes leaderboards, records,
trend series and knockout brackets for many competitions in one job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
