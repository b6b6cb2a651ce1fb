"""Token counts that follow edits without encoding whole documents again.

A byte-level tokenizer first splits a text into pre-tokens, which it encodes one by one. Each
document keeps a segment tree over runs of pre-tokens, whose nodes sum characters and tokens. An edit
re-encodes the runs it touches and those whose split could see it, and updates the sums above them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the tokenizer splits a text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RUN = 16  # pre-tokens to a leaf
KNOWN_PIECES = 500_000  # pre-tokens whose counts a task remembers
LOOK_AHEAD = 2  # characters after a pre-token that its match can depend on

TREES = "doc_id long, text string, chars array<int>, tokens array<int>"


class Counter:
    """Splits and encodes with one vocabulary of (base 64, rank) lines."""

    def __init__(self, ranks: str):
        import regex
        import tiktoken

        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("counter", pat_str=PRE_TOKEN, mergeable_ranks=vocabulary, special_tokens={})
        self.pattern = regex.compile(PRE_TOKEN)

        self.known: dict[str, int] = {}

    def count(self, text: str, start: int, ends: list[int]) -> int:
        """Tokens of the pre-tokens that begin at ``start`` and end at ``ends``."""
        total = 0
        for end in ends:
            piece = text[start:end]
            tokens = self.known.get(piece)
            if tokens is None:
                tokens = len(self.encoding.encode_ordinary(piece))
                if len(self.known) < KNOWN_PIECES:
                    self.known[piece] = tokens
            total += tokens
            start = end
        return total

    def tree(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Sums of characters and tokens; node 1 is the root, the leaves fill the second half."""
        ends = [match.end() for match in self.pattern.finditer(text)]
        runs = [ends[i : i + RUN] for i in range(0, len(ends), RUN)]
        size = 1 << (max(len(runs), 1) - 1).bit_length()
        chars, tokens = np.zeros(2 * size, np.int32), np.zeros(2 * size, np.int32)
        start = 0
        for leaf, run in enumerate(runs, size):
            chars[leaf], tokens[leaf] = run[-1] - start, self.count(text, start, run)
            start = run[-1]
        for node in range(size - 1, 0, -1):
            chars[node], tokens[node] = (sums[2 * node] + sums[2 * node + 1] for sums in (chars, tokens))
        return chars, tokens

    def edit(self, text: str, chars: np.ndarray, tokens: np.ndarray, start: int, end: int, new: str) -> tuple[str, int]:
        """Replace ``text[start:end]``; updates the sums and returns the text and the characters encoded."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        size = len(chars) // 2
        first, begin = self._leaf_at(chars, max(0, start - LOOK_AHEAD))
        edited = text[:start] + new + text[end:]
        shift = len(edited) - len(text)
        # Leaf ends after the edit, at which the new split may meet the old one again.
        last, old_end = first, begin + int(chars[size + first])
        position = begin
        while True:
            while last < size - 1 and (old_end < end or old_end + shift < position):
                last += 1
                old_end += int(chars[size + last])
            if last == size - 1 or old_end == len(text):
                stop = len(edited)
                last = size - 1
                break
            if old_end + shift == position and old_end >= end:
                stop = position
                break
            position = self.pattern.match(edited, position).end()
        self._fill(edited, chars, tokens, first, last, begin, stop)
        return edited, stop - begin

    @staticmethod
    def _leaf_at(chars: np.ndarray, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it begins."""
        node, begin, size = 1, 0, len(chars) // 2
        while node < size:
            node *= 2
            if position >= begin + chars[node] and chars[node + 1]:
                begin += int(chars[node])
                node += 1
        return node - size, begin

    def _fill(self, text, chars, tokens, first: int, last: int, begin: int, stop: int) -> None:
        """Deal the pre-tokens of ``text[begin:stop]`` evenly to the leaves, and renew the sums above."""
        size = len(chars) // 2
        ends, position = [], begin
        while position < stop:
            position = self.pattern.match(text, position).end()
            ends.append(position)
        leaves = last - first + 1
        share = max(RUN, -(-len(ends) // leaves))
        at = begin
        for leaf in range(leaves):
            part = ends[leaf * share : (leaf + 1) * share]
            to = part[-1] if part else at
            node = size + first + leaf
            chars[node], tokens[node] = to - at, self.count(text, at, part)
            at = to
        low, high = (size + first) // 2, (size + last) // 2
        while low:
            for node in range(low, high + 1):
                chars[node], tokens[node] = (sums[2 * node] + sums[2 * node + 1] for sums in (chars, tokens))
            low, high = low // 2, high // 2


def count_trees(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The segment trees of documents: ``doc_id``, ``text``, ``chars``, ``tokens``.

    ``tokens[1]`` is the document's token count. A null text counts as empty and has no tokens.
    """
    with open(ranks_file, encoding="ascii") as file:
        ranks = file.read()

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter(ranks)
        for batch in batches:
            trees = [counter.tree(text) for text in batch["text"]]
            yield batch.astype({"doc_id": "Int64"}).assign(chars=[t[0] for t in trees], tokens=[t[1] for t in trees])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(build, TREES)


def apply_edits(trees: DataFrame, edits: DataFrame, ranks_file: str) -> DataFrame:
    """Apply edits to documents and their trees.

    ``edits`` has ``doc_id``, ``number``, ``start``, ``end`` and ``replacement``: in the order of
    their numbers, ``text[start:end]`` is replaced. Positions beyond a text count as its end, a null
    replacement as empty. Returns the trees with ``tokens_before`` and ``encoded_chars``, the
    characters that had to be encoded again. Documents without edits stay as they are; edits of unknown
    or null ids have no effect; rows that repeat an id are all edited.
    """
    with open(ranks_file, encoding="ascii") as file:
        ranks = file.read()
    edit = F.struct("number", "start", "end", F.coalesce("replacement", F.lit("")).alias("replacement"))
    grouped = edits.groupBy("doc_id").agg(F.sort_array(F.collect_list(edit)).alias("edits"))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter(ranks)
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                text, chars, tokens, encoded = row.text, np.array(row.chars), np.array(row.tokens), 0
                for change in row.edits if row.edits is not None else ():
                    text, size = counter.edit(text, chars, tokens, change["start"], change["end"], change["replacement"])
                    encoded += size
                rows.append((None if pd.isna(row.doc_id) else int(row.doc_id), text, chars, tokens, row.tokens[1], encoded))
            names = ["doc_id", "text", "chars", "tokens", "tokens_before", "encoded_chars"]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return trees.join(grouped, "doc_id", "left").mapInPandas(apply, TREES + ", tokens_before long, encoded_chars long")
