"""Format-preserving pseudonyms for card and phone numbers, dates, e-mail names and IPv4 addresses.

A keyed Feistel network permutes the values of each format among themselves. Equal values get equal
pseudonyms in every document, different values different ones, and the text keeps its shape: card
numbers keep a valid check digit, dates stay real dates, separators stay where they were.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

ROUNDS = 8
KINDS = ("card", "phone", "date", "email", "ip")

# Phone numbers come before cards, which would take in a number that follows them.
FORMATS = re.compile(
    r"(?P<email>(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]{0,63}@(?=[A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z]))"
    r"|(?P<date>(?<![\w-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![\w-]))"
    r"|(?P<ip>(?<!\w)(?<!\w\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9]))"
    r"|(?P<phone>(?<!\w)(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w))"
    r"|(?P<card>(?<![\w+])[0-9](?:[ -]?[0-9]){12,18}(?!\w))"
)
# A card number without its last group of digits.
SHORTER_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}(?=[ -])")
FIRST_DAY = dt.date(1900, 1, 1).toordinal()
DAYS = dt.date(2100, 1, 1).toordinal() - FIRST_DAY
NAME_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789"


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``; each kind has its own."""
    left_size = math.isqrt(size - 1) + 1
    right_size = -(-size // left_size)

    def mask(number: int, half: int) -> int:
        data = f"{kind}:{size}:{number}:{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=key).digest())

    while True:
        left, right = divmod(value, right_size)
        for number in range(0, ROUNDS, 2):
            left = (left + mask(number, right)) % left_size
            right = (right + mask(number + 1, left)) % right_size
        value = left * right_size + right
        # The two halves cover slightly more than the range; walking on leads back into it.
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The Luhn check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refilled(shape: str, characters: str) -> str:
    """``shape`` with its letters and digits replaced in turn."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in shape)


def pseudonym(kind: str, found: str, key: bytes) -> str | None:
    """The replacement for a value, or null where it is not a valid one of its kind."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        body = str(permuted(int(digits[:-1]), 10 ** (len(digits) - 1), key, kind)).zfill(len(digits) - 1)
        return _refilled(found, body + check_digit(body))
    if kind == "phone":
        number = str(permuted(int(digits[-10:]), 10**10, key, kind)).zfill(10)
        return _refilled(found, digits[:-10] + number)
    if kind == "date":
        try:
            day = dt.date.fromisoformat(found).toordinal() - FIRST_DAY
        except ValueError:
            return None
        return dt.date.fromordinal(FIRST_DAY + permuted(day, DAYS, key, kind)).isoformat()
    if kind == "ip":
        octets = [int(octet) for octet in found.split(".")]
        if max(octets) > 255:
            return None
        return ".".join(map(str, permuted(int.from_bytes(octets), 2**32, key, kind).to_bytes(4)))
    name = re.sub("[^a-z0-9]", "", found.lower())
    base = len(NAME_CHARACTERS)
    number = 0
    for character in name:
        number = number * base + NAME_CHARACTERS.index(character)
    number = permuted(number, base ** len(name), key, kind)
    new = []
    for _ in name:
        number, place = divmod(number, base)
        new.append(NAME_CHARACTERS[place])
    return _refilled(found, "".join(new))


def replaced_values(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """``text`` with pseudonyms for its values, and how many of each kind it had.

    A card number can be followed by other digits, such as its expiry date. Where the longest run has
    no valid check digit, shorter ones that end at a separator are tried, then those that start later.
    """
    counts = dict.fromkeys(KINDS, 0)
    parts = []
    done = at = 0
    while match := FORMATS.search(text, at):
        kind, found = match.lastgroup, match[0]
        value = pseudonym(kind, found, key)
        while value is None and kind == "card" and (shorter := SHORTER_CARD.match(found)):
            found = shorter[0]
            value = pseudonym(kind, found, key)
        at = match.start() + 1 if kind == "card" else match.end()
        if value is not None:
            counts[kind] += 1
            parts += text[done : match.start()], value
            done = at = match.start() + len(found)
    return "".join([*parts, text[done:]]), counts


def pseudonymized(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal numbers, dates, e-mail names and IPv4 addresses in ``text``.

    Takes ``doc_id`` and ``text``; returns them with ``n_card``, ``n_phone``, ``n_date``, ``n_email``
    and ``n_ip``, the values replaced. ``key`` has 1 to 64 secret bytes; whoever holds it can undo
    the replacement. Numbers without a valid check digit, impossible dates and addresses stay as they are. A
    null text stays null. Repeated rows give repeated results.
    """
    if not 1 <= len(key) <= 64:
        raise ValueError("The key must have 1 to 64 bytes")

    def replaced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in batch.itertuples(index=False):
                new, counts = replaced_values(text or "", key)
                rows.append((None if pd.isna(doc_id) else int(doc_id), new if text else text, *counts.values()))
            names = ["doc_id", "text", *(f"n_{kind}" for kind in KINDS)]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, text string, " + ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInPandas(replaced, schema)
