"""Leaders without names, and teams listed twice in a standings table; all rows are made up."""

from __future__ import annotations

from snapmart.operators.ranking import joined_names
from tests.helpers import rows_of


def test_names_that_are_all_missing_join_to_null(spark):
    df = spark.createDataFrame([("A", None), ("A", None), ("B", "y"), ("B", None), ("B", "x"), ("C", "")], "c string, name string")
    assert rows_of(joined_names(df, ["c"], "name")) == [("A", None), ("B", "x, y"), ("C", "")]
