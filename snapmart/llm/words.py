"""Words and word windows of a text, as numpy arrays, for use inside tasks."""

from __future__ import annotations

import hashlib

import numpy as np

# The white space between words; ``bytes.split`` splits on the same six characters.
SPACES = " \t\n\v\f\r"

# Bounds on what a process remembers about words, so that its memory stays bounded on any text.
KNOWN_WORDS = 500_000
LONGEST_KNOWN_WORD = 64

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """Runs of characters other than ASCII white space, in UTF-8; A-Z lower-cased on request."""
    data = (text or "").encode("utf-8", "replace")
    return (data.translate(_LOWER) if lower else data).split()


class _WordHashes(dict):
    """Hashes of the words met so far in this process; emptied when it holds too many."""

    def __missing__(self, word: bytes) -> bytes:
        value = hashlib.blake2b(word, digest_size=8).digest()
        if len(word) <= LONGEST_KNOWN_WORD:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = value
        return value


_HASHES = _WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine."""
    return np.frombuffer(b"".join(map(_HASHES.__getitem__, words)), "<u8")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` words; of the whole sequence where it is shorter."""
    hashes = word_hashes(words)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count])
    return out
