"""Packing tokenized documents into training sequences by best-fit decreasing.

Documents longer than a sequence are first cut into full windows. What is left is packed longest
first, each piece into the open sequence with the least room that still holds it; a segment tree
over the remaining capacities finds that sequence. Pieces are dealt at random into groups, each
packed in its own task, so that no task holds more than its share and little room is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.storage import file_text, per_process, stored
from snapmart.llm.words import words_of

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Pieces that one task packs, about. A group this large leaves under 1% of its room unused.
GROUP_PIECES = 5_000
# Bounds on the words whose token ids a process remembers, about 200 MB.
KNOWN_WORDS = 1_000_000
LONGEST_KNOWN_WORD = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokens(dict):
    """Token ids of words, as bytes of little-endian 32-bit numbers; frequent words are encoded once.

    For tokenizers that drop white space, ignore case, and join neither what white space separates nor
    a letter with the full stop or comma after it. Special tokens, spelled ``<|name|>``, keep their case.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if "<|" in text:
            ids = self._encoded(text)
        elif text[-1] in ".," and text[-2:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif word.isascii() and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = self._encoded(text)
        if len(word) <= LONGEST_KNOWN_WORD:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, words_of(text)))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, window: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Cut each document's token ids, followed by the end id, into full windows and a rest.

    Null texts count as empty. With ``with_ids`` the pieces carry their ``ids``. The tokenizer must be
    one that ``WordTokens`` suits.
    """
    tokens_of = per_process(docs.sparkSession, WordTokens, file_text(tokenizer_file))
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = tokens_of()
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        names = [column.split()[0] for column in schema.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in batch.itertuples(index=False):
                ids = np.frombuffer(tokens.of_text(text) + end, "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    row = (None if pd.isna(doc_id) else int(doc_id), start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                    rows.append(row + (piece.astype(np.int32),) if with_ids else row)
                if len(rows) > 5000:
                    yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of each piece; lengths are between 1 and ``capacity``."""
    size = 1 << capacity.bit_length()
    # Leaf r counts open sequences with room r; an inner node sums its two children.
    tree = [0] * (2 * size)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]

    def change(room: int, by: int) -> None:
        node = room + size
        while node:
            tree[node] += by
            node >>= 1

    def tightest(length: int) -> int | None:
        """The smallest room of at least ``length`` that an open sequence has."""
        node = length + size
        if tree[node]:
            return length
        while node > 1:
            if node % 2 == 0 and tree[node + 1]:
                node += 1
                while node < size:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - size
            node >>= 1
        return None

    sequences = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    count = 0
    for at in np.argsort(-lengths, kind="stable"):
        length = int(lengths[at])
        room = tightest(length)
        if room is None:
            sequence, room = count, capacity
            count += 1
        else:
            sequence = open_with[room].pop()
            change(room, -1)
        sequences[at], offsets[at] = sequence, capacity - room
        if room > length:
            open_with[room - length].append(sequence)
            change(room - length, 1)
    return sequences, offsets


def packed(docs: DataFrame, tokenizer_file: str, window: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens.

    Takes ``doc_id`` and ``text``. Returns a row per piece: ``doc_id``, its ``start`` among the
    document's tokens, ``length``, ``ids_crc32``, the document's ``doc_tokens``, and its place,
    ``sequence_id`` and ``offset``. Null and empty texts hold the end id alone. Repeated rows and
    null ids are packed like any others. An empty table gives no sequence.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_file, window, with_ids), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
        sequences, offsets = best_fit_decreasing(group["length"].to_numpy(), window)
        return group.assign(sequence_id=group["_group"] * 2**32 + sequences, offset=offsets).drop(columns="_group")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("_group").applyInPandas(pack, schema)
