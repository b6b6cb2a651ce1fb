"""Large groups of near copies around the threshold, compared with checking every pair."""

from __future__ import annotations

import random

import pytest

from snapmart.llm.near_duplicates import near_duplicate_groups


def near_copies(copies: int, most_edits: int, seed: int) -> list[tuple[int, list[str]]]:
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for number in range(copies):
        words = list(base)
        for edit in range(rng.randint(0, most_edits)):
            # Some edits occur in several copies, most in one.
            words[rng.randrange(len(words))] = f"e{rng.randrange(3)}" if rng.random() < 0.2 else f"n{number}-{edit}"
        if rng.random() < 0.1:
            words = words[: rng.randint(60, 150)]
        rows.append((number, words))
    return rows


@pytest.mark.parametrize(("width", "percent", "most_edits", "least_edits"), [(3, 85, 12, 0), (5, 80, 9, 0), (3, 85, 14, 5)])
def test_groups_match_all_pairs(spark, width, percent, most_edits, least_edits):
    rows = [row for row in near_copies(250, most_edits, width + most_edits) if sum(w[0] != "w" for w in row[1]) >= least_edits]
    sets = [{tuple(words[i : i + width]) for i in range(len(words) - width + 1)} for _, words in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest: dict[int, int] = {}
    for (number, _), g in zip(rows, group):
        smallest.setdefault(g, number)
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in rows], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, width, percent).collect()}
    assert len(smallest) > 5
    assert found == {number: smallest[g] for (number, _), g in zip(rows, group)}
