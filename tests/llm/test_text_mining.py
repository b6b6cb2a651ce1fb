"""Periodic runs, byte-pair encoding and phrase mining against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from snapmart.llm.byte_pairs import BytePairs, decoded, encoded, sufficient_lookahead
from snapmart.llm.collocations import ROW_KEYS, _counted_keys, _word_keys, collocations, frequent_phrases
from snapmart.llm.periodic_runs import periodic_runs, run_summary, runs_of_texts
from snapmart.llm.queries import tokenizer_file

# Made-up rows: nulls, white space only, repeated rows, and a column that operators use themselves.
SCHEMA = "doc_id string, text string, lang string, runs int, phrase string"


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Runs by trying every period, the smallest first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_match_trying_every_period():
    rng = random.Random(1)
    for _ in range(100):
        texts = []
        for _ in range(rng.randrange(1, 6)):
            words: list[bytes] = []
            while len(words) < rng.randrange(200):
                signs = rng.choice([1, 2, 3, 5])
                phrase = [bytes([97 + rng.randrange(signs)]) for _ in range(rng.randrange(1, 30))]
                words += phrase * rng.choice([1, 1, 2, 4, 5, 9])
            texts.append(words)
        assert [list(map(tuple, own.tolist())) for own in runs_of_texts(texts)] == list(map(plain_runs, texts))


def test_runs_of_one_very_long_text():
    words = [b"a"] * 50_000 + [b"b"] + [b"a"] * 50_000
    assert runs_of_texts([words])[0].tolist() == [[0, 50_000, 1], [50_001, 50_000, 1]]


def test_periodic_runs_of_odd_rows(spark):
    rows = [(None, None, None, 1, "x"), ("a", " \t\n", "en", 1, "x")] + [("b", "so it\tgoes " + "on and " * 4 + "on", "en", 1, "x")] * 2
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "runs", "collapsed"]
    expected = [(None, [], ""), ("a", [], "")] + [("b", [(3, 9, 2)], "so it goes on and")] * 2
    assert sorted(((r.doc_id, list(map(tuple, r.runs)), r.collapsed) for r in found.collect()), key=repr) == sorted(expected, key=repr)
    summary = {r.doc_id: r for r in run_summary(found).collect()}
    assert summary["b"][1:6] == (1, 3, 9, 2, 4500) and summary["a"][1:6] == (0, None, None, None, None)
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def pairs():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return BytePairs(file.read())


def in_chunks(pairs: BytePairs, text: str, size: int) -> list[int]:
    chunks = (text[i : i + size] for i in range(0, len(text), size))
    return np.frombuffer(b"".join(pairs.encode(chunks)), "<u4").tolist()


def test_streams_encode_like_whole_texts(pairs, tokenizer):
    rng = random.Random(2)
    signs = ["a", "e", "th", "ing", " ", "  ", "\n", "\t", "'s", "'re", "'", "12", "é", "日", "😀", "!", "-", "<|endoftext|>", "<|endof"]
    for _ in range(300):
        text = "".join(rng.choices(rng.sample(signs, rng.choice([3, 8, len(signs)])), k=rng.randrange(300)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert in_chunks(pairs, text, rng.choice([1, 5, 17, 1000])) == ids, text
        assert "".join(pairs.decode(np.array(ids, "<u4"))) == text


def test_endless_words_are_encoded_while_they_go_on(pairs, tokenizer):
    rng = random.Random(3)
    for letters in ("a", "ab", "=", "étude", "abcdefghijklmnopqrstuvwxyz日"):
        word = "".join(rng.choices(letters, k=8_000))
        emitted = list(pairs.encode(word[i : i + 500] for i in range(0, len(word), 500)))
        assert np.frombuffer(b"".join(emitted), "<u4").tolist() == tokenizer.encode(word).ids
        assert sum(map(bool, emitted)) > 5


def test_lookahead_follows_chains_of_merges():
    assert sufficient_lookahead([(b"a", b"b")]) == 2
    # A later "c" takes the "b" of "ab", so "xa" may or may not have become one token before it.
    assert sufficient_lookahead([(b"b", b"c"), (b"a", b"b"), (b"x", b"a")]) == 4


def test_any_token_ids_decode_like_the_tokenizer(pairs, tokenizer):
    rng = random.Random(4)
    for _ in range(100):
        ids = [rng.randrange(50257) for _ in range(50)]
        assert "".join(pairs.decode(np.array(ids, "<u4"))) == tokenizer.decode(ids, skip_special_tokens=False)


def test_encoding_odd_rows(spark, tokenizer):
    texts = [None, "", " ", "Hello  world", "Hello  world", "x" * 100_000]
    docs = spark.createDataFrame([(None if t is None else "a", t, "en", 1, "x") for t in texts], SCHEMA)
    back = decoded(encoded(docs, tokenizer_file("byte_bpe_50k.json")), tokenizer_file("byte_bpe_50k.json"))
    expected = [(None if t is None else "a", len(tokenizer.encode(t or "").ids), t or "") for t in texts]
    assert sorted(((r.doc_id, r.n_tokens, r.text) for r in back.collect()), key=repr) == sorted(expected, key=repr)
    assert encoded(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).collect() == []


def plain_counts(rows) -> dict[str, Counter]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, language in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[language or "und"].update(
                " ".join(words[i : i + length]) for length in range(1, 5) for i in range(len(words) - length + 1)
            )
    return counts


def plain_collocations(rows, least: int, top: int) -> list[tuple]:
    out = []
    for language, counts in plain_counts(rows).items():
        frequent = {p: a for p, a in counts.items() if " " in p and a >= least}
        scored = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * b >= 80 * a for longer, b in frequent.items()):
                continue
            words = phrase.split(" ")
            cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), left, right))
        total = sum(count for phrase, count in counts.items() if " " not in phrase)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((language, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def test_collocations_match_a_plain_count(spark):
    rng = random.Random(6)
    words = ["The", "the", "cat", "sat", "on", "mat", "été", "x.y", "no,", "end.\n", "a\tb"]
    rows = [("a", " ".join(rng.choices(words, weights=range(12, 1, -1), k=rng.randrange(60))), rng.choice(["en", "fr", None]), 1, "x") for _ in range(150)]
    rows += [("b", "once in a blue moon", "en", 1, "x")] * 40 + [("c", None, "en", 1, "x"), ("d", "", None, 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, collocations(docs, min_count=12, top=20).collect()))
    assert found == plain_collocations([row[1:3] for row in rows], 12, 20)
    assert {row[2] for row in found if row[0] == "en"} >= {"once in a blue", "in a blue moon"}
    assert collocations(docs.limit(0)).collect() == []


def test_phrases_that_become_frequent_late_are_counted_in_all_shards(spark):
    rows = [("a", f"rare pair here {number}", "en", 1, "x") for number in range(31)]
    counts = {r.phrase: r["count"] for r in frequent_phrases(spark.createDataFrame(rows, SCHEMA), min_count=31).collect()}
    assert counts == {"": 124, "rare": 31, "pair": 31, "here": 31, "rare pair": 31, "pair here": 31, "rare pair here": 31}


def test_scans_count_keys_made_once_from_the_texts(spark):
    # Made-up texts: short sentences, one far longer than a row of keys, and the same words in two languages.
    rows = [("one two. one two", "en")] * 400 + [("one two", "fr"), ("", "fr"), ("long " * 3 * ROW_KEYS, "fr")]
    keys = _word_keys(spark.createDataFrame(rows, "text string, lang string").coalesce(1))
    stored_rows = [np.frombuffer(row.keys, np.uint64) for row in keys.collect()]
    assert all(row[-1] == 0 for row in stored_rows) and len(stored_rows) > 3
    everything = np.full((2, 4096), 255, np.uint8)
    counts = Counter()
    for row in _counted_keys(keys, True, everything).collect():
        counts[row.length, row.key] += row.found
    long = 3 * ROW_KEYS
    expected = [(1, 800), (1, 800), (2, 800), (1, 1), (1, 1), (2, 1), *((length, long + 1 - length) for length in range(1, 5))]
    assert sorted((length, found) for (length, _), found in counts.items()) == sorted(expected)
