"""Bracket placement on hand-built knockout tables: conflicts, blanks, odd rounds, many competitions."""

from __future__ import annotations

from snapmart.operators.bracket import bracket_slots
from tests import brute
from tests.helpers import rows_of

SCHEMA = (
    "competition_code string, match_id int, stage string, duration string, home_id int, away_id int, "
    "home_score int, away_score int, home_penalties int, away_penalties int, winner_id int"
)


def ko(comp, mid, stage, home, away, winner):
    return (comp, mid, stage, "REGULAR", home, away, None, None, None, None, winner)


def slots(spark, rows):
    return rows_of(bracket_slots(spark.createDataFrame(rows, SCHEMA)).select("competition_code", "round_no", "slot", "match_id"))


def test_two_slots_claiming_one_match(spark):
    rows = [
        ko("X", 101, "LAST_32", 1, 2, 1),
        ko("X", 102, "LAST_32", 3, 4, 3),
        ko("X", 103, "LAST_32", 5, 6, 6),
        ko("X", 104, "LAST_32", 7, 8, 8),
        # Match 201 has a winner from each half, so both second-round slots could claim it; the first does.
        ko("X", 201, "LAST_16", 1, 8, 1),
        ko("X", 202, "LAST_16", 6, 3, 6),
        ko("X", 900, "THIRD_PLACE", 3, 8, 3),
    ]
    got = slots(spark, rows)
    assert got == [
        ("X", 0, 0, 101), ("X", 0, 1, 102), ("X", 0, 2, 103), ("X", 0, 3, 104),
        ("X", 1, 0, 201), ("X", 1, 1, 202),
        ("X", 2, 0, None),
    ]


def test_blank_slot_feeds_no_winner_and_odd_round(spark):
    rows = [
        ko("Y", 11, "LAST_32", 1, 2, None),  # undecided: feeds no winner
        ko("Y", 12, "LAST_32", 3, 4, 4),
        ko("Y", 13, "LAST_32", 5, 6, 5),
        ko("Y", 21, "LAST_16", 4, 9, 4),
    ]
    got = slots(spark, rows)
    # Three first-round slots give one second-round slot, fed by slots 0 and 1.
    assert got == [("Y", 0, 0, 11), ("Y", 0, 1, 12), ("Y", 0, 2, 13), ("Y", 1, 0, 21)]


def test_no_first_round_gives_no_rows(spark):
    assert slots(spark, [ko("Z", 1, "LAST_16", 1, 2, 1)]) == []


def test_ids_out_of_tree_order_and_many_competitions_match_brute_force(spark):
    rows = []
    for t in range(6):
        # A full 31-match bracket whose match ids run against slot order after the first round.
        m = (7 * t + 3) % 32
        k = 0
        for r, n in enumerate((16, 8, 4, 2, 1)):
            w = 2 ** r
            stage = ["LAST_32", "LAST_16", "QUARTER_FINALS", "SEMI_FINALS", "FINAL"][r]
            for i in range(n):
                s = i if r == 0 else n - 1 - i
                home, away, winner = 2 * s * w + m % w, (2 * s + 1) * w + m % w, 2 * s * w + m % (2 * w)
                rows.append(ko(f"T{t}", 1000 * t + k, stage, home, away, winner))
                k += 1
    expected = [(c, r, s, mid) for c, r, _, s, mid in brute.bracket_slots(rows)]
    got = slots(spark, rows)
    assert got == sorted(expected, key=repr)
    assert len(got) == 6 * 31 and all(mid is not None for *_, mid in got)
