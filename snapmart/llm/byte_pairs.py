"""Byte-pair encoding of text streams with bounded lookahead, and decoding back to text.

Merges apply in the order of the merge list, so text further on can change a token only through a
chain of ever later merges, each reaching one token further back. The longest such chain, in bytes,
is computed from the list: tokens that end that far before the end of what was read are final. The
encoder thus emits tokens while it reads, and holds no more than that even within one endless word.
"""

from __future__ import annotations

import codecs
import heapq
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from snapmart.llm.storage import file_text, per_process

# How byte-level vocabularies split text before merging: contractions, then letters, digits and
# other signs, each with a space before them, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WIDE_SPACE = regex.compile(r"\s ")
# The pattern looks at most this many characters ahead within a contraction.
CONTRACTION = 3

# Characters read at a time, and the bounds on pieces of text whose tokens are remembered.
CHUNK = 1 << 16
KNOWN_PIECES = 1_000_000
LONGEST_KNOWN_PIECE = 64
SHORT_WORD = 48  # bytes


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a vocabulary file stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are written as the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


def pieces_of(text: str) -> list[str]:
    """Cut a text between words, though not between all of them."""
    if not text or WIDE_SPACE.search(text):
        return WORDS.findall(text)
    # A space after anything but white space always begins a word.
    first, *others = text.split(" ")
    return [first] * bool(first) + [" " + piece for piece in others]


def packed_ids(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian 32-bit numbers."""
    return np.array(ids, "<u4").tobytes()


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes that must follow a token before no continuation of the text can change it.

    ``merges`` are in order of application. A merge of ``left`` and ``right`` carries a change from
    somewhere in ``right``, or from where an earlier merge carried it to: the start of a token that
    ``right`` begins with and that this earlier merge had on its left.
    """
    carried: dict[bytes, int] = defaultdict(int)  # by the token on the left of the merge
    longest = 0
    begins: dict[bytes, bytes] = {}  # the left part each token was merged from
    for left, right in merges:
        reach, token = len(right), right
        while token is not None:
            reach = max(reach, carried[token])
            token = begins.get(token)
        reach += len(left)
        carried[left] = max(carried[left], reach)
        begins.setdefault(left + right, left)
        longest = max(longest, reach)
    return longest


class BytePairs(dict):
    """A byte-level vocabulary; as a dictionary, the token ids of words met before."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model, signs = tokenizer["model"], byte_of_sign()
        spelled = {token: bytes(map(signs.__getitem__, token)) for token in model["vocab"]}
        self.bytes = {number: spelled[token] for token, number in model["vocab"].items()}
        ids = {token: number for number, token in self.bytes.items()}
        merges = [tuple(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        merges = [(spelled[left], spelled[right]) for left, right in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.id_of_byte = [ids[bytes([byte])] for byte in range(256)]
        # Two token ids make the number of the merge that joins them, in order of application.
        self.ranks = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)}
        self.joined = [ids[left + right] for left, right in merges]
        self.special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.bytes |= {number: text.encode() for text, number in self.special.items()}

    def _merged_short(self, data: bytes) -> list[int]:
        """``merged`` for a word so short that looking through all pairs beats keeping them in order."""
        rank_of, last = self.ranks.get, len(self.joined)
        parts = [self.id_of_byte[byte] for byte in data]
        ranks = [rank_of(pair, last) for pair in zip(parts, parts[1:])]
        while ranks and (first := min(ranks)) != last:
            at = ranks.index(first)
            parts[at] = whole = self.joined[first]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], whole), last)
            if at < len(ranks):
                ranks[at] = rank_of((whole, parts[at + 1]), last)
        return parts

    def merged(self, data: bytes) -> list[int]:
        """The token ids of one word: the earliest merge on the list first, from the left."""
        if len(data) <= SHORT_WORD:
            return self._merged_short(data)
        parts: list[int | None] = [self.id_of_byte[byte] for byte in data]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = [(rank, i) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if parts[i] is None or j == len(parts) or self.ranks.get((parts[i], parts[j])) != rank:
                continue  # Another merge took one of the two.
            parts[i], parts[j] = self.joined[rank], None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(parts):
                    rank = self.ranks.get((parts[left], parts[after[left]]))
                    if rank is not None:
                        heapq.heappush(waiting, (rank, left))
        return [part for part in parts if part is not None]

    def __missing__(self, piece: str) -> bytes:
        words = WORDS.findall(piece)
        ids = b"".join(map(self.__getitem__, words)) if len(words) > 1 else packed_ids(self.merged(piece.encode()))
        if len(piece) <= LONGEST_KNOWN_PIECE:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def _stable(self, word: str) -> tuple[bytes, str]:
        """The final token ids of a word that may go on, and the rest of its text."""
        data = word.encode()
        ids = self.merged(data)
        done = cut = at = 0
        for count, number in enumerate(ids, 1):
            at += len(self.bytes[number])
            if len(data) - at < self.lookahead:
                break
            if data[at] & 0xC0 != 0x80:  # Not within a character.
                done, cut = count, at
        return packed_ids(ids[:done]), data[cut:].decode()

    def _ordinary(self, text: str, ended: bool) -> tuple[list[bytes], str]:
        """Ids of text without special tokens, and the rest that more text could change."""
        pieces, end = pieces_of(text), len(text)
        if not ended and pieces:
            pieces[-1:] = WORDS.findall(pieces[-1])
        while not ended and pieces and (end == len(text) or end - len(pieces[-1]) + CONTRACTION > len(text)):
            end -= len(pieces.pop())
        out, rest = list(map(self.__getitem__, pieces)), text[end:]
        if len(rest) > 2 * self.lookahead:
            ids, rest = self._stable(rest)
            out.append(ids)
        return out, rest

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Token ids of a text that arrives in chunks, as soon as they are final."""
        text, held = "", max(map(len, self.special), default=1) - 1
        for chunk in chain(chunks, [None]):
            ended = chunk is None
            text += chunk or ""
            at = 0
            for match in self.special_pattern.finditer(text):
                yield b"".join(self._ordinary(text[at : match.start()], ended=True)[0])
                yield packed_ids([self.special[match.group()]])
                at = match.end()
            # A special token may have begun near the end.
            end = len(text) if ended else max(at, len(text) - held)
            ids, rest = self._ordinary(text[at:end], ended)
            yield b"".join(ids)
            text = rest + text[end:]

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of token ids; a character split between tokens is held until it is whole.

        Bytes that are no UTF-8 become U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), CHUNK):
            yield decoder.decode(b"".join(map(self.bytes.__getitem__, ids[start : start + CHUNK].tolist())))
        yield decoder.decode(b"", final=True)


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text with a byte-level vocabulary, without adding special tokens.

    Takes ``doc_id`` (any type) and ``text``; other columns are ignored. Returns a row per row,
    repeated ones too: ``doc_id``, ``n_tokens`` and ``ids``, the token ids as little-endian unsigned
    32-bit numbers. Special tokens spelled in a text get their own id. Null and empty texts have no
    tokens. An empty table gives no row.
    """
    pairs = per_process(docs.sparkSession, BytePairs, file_text(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for value in batch.column(1):
                text = value.as_py() or ""
                ids.append(b"".join(pairs().encode(text[i : i + CHUNK] for i in range(0, len(text), CHUNK))))
            counts = pa.array([len(own) // 4 for own in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, n_tokens long, ids binary")


def decoded(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to rows (``doc_id``, ``n_tokens``, ``ids``) as ``encoded`` returns them.

    Null ``ids`` decode to an empty text.
    """
    pairs = per_process(tokens.sparkSession, BytePairs, file_text(tokenizer_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["".join(pairs().decode(np.frombuffer(value.as_py() or b"", "<u4"))) for value in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    tokens = tokens.select("doc_id", "n_tokens", "ids")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decode, f"{schema}, text string")
