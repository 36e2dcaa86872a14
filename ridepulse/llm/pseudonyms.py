"""Personal data replaced by pseudonyms of the same format.

Card, bank account, phone and social security numbers, IP addresses, dates and
mail names are validated, read as a number below the count of valid values of
their format, and moved by a keyed permutation (a Feistel network) to another
such number. A value therefore gets the same pseudonym in every document and in
every notation, two values never share one, the result is as valid as the
original, and whoever holds the key can go back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.texts import values

_ROUNDS = 8


class Permutation:
    """A keyed permutation of the numbers below ``size``, one for each ``tweak``."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._key, self._tweak, self.size = hashlib.sha256(key).digest(), tweak.encode(), size
        self._left = math.isqrt(max(size - 1, 0)) + 1
        self._right = -(-size // self._left)

    def _noise(self, step: int, half: int) -> int:
        data = b"%s|%d|%d|%d" % (self._tweak, self.size, step, half)
        return int.from_bytes(hashlib.blake2b(data, key=self._key, digest_size=16).digest(), "big")

    def _walk(self, x: int, steps: range, sign: int) -> int:
        while True:  # the two halves span a few numbers too many; step on until back inside
            a, b = divmod(x, self._right)
            for step in steps:
                if step % 2:
                    b = (b + sign * self._noise(step, a)) % self._right
                else:
                    a = (a + sign * self._noise(step, b)) % self._left
            x = a * self._right + b
            if x < self.size:
                return x

    def forward(self, x: int) -> int:
        return self._walk(x, range(_ROUNDS), 1)

    def back(self, x: int) -> int:
        return self._walk(x, range(_ROUNDS - 1, -1, -1), -1)


def _check_digit(digits: str) -> str:
    """The digit that makes a card number pass its checksum."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _fill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), pattern)


Move = Callable[[str, int, int], int]


def _is_card(number: str) -> bool:
    digits = re.sub(r"\D", "", number)
    return digits[0] != "0" and _check_digit(digits[:-1]) == digits[-1]


def _card(card: str, move: Move) -> str:
    digits = re.sub(r"\D", "", card)
    free = len(digits) - 2  # the first digit names the network and stays
    body = digits[0] + str(move(f"card{digits[0]}", int(digits[1:-1]), 10**free)).zfill(free)
    return _fill(card, body + _check_digit(body))


#: Digits in each group of a card number as it is usually written; other groupings come after these.
_CARD_GROUPS = {(n,) for n in range(13, 20)} | {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4)}
_CARD_LENGTH = 2 * 19  # with separators, at most


def _card_readings(run: str) -> list[tuple[int, int]]:
    """Parts of a run of digit groups that are as long as a card number, the likeliest first.

    Less than the whole run counts only with three digits or more in each group; else tables of small numbers
    would be full of cards.
    """
    groups = [m.span() for m in re.finditer(r"\d+", run)]
    sizes, found = [end - start for start, end in groups], []
    for i in range(len(groups)):
        digits = 0
        for j in range(i, len(groups)):
            digits += sizes[j]
            if digits > 19:
                break
            if digits >= 13 and (min(sizes[i : j + 1]) >= 3 or j - i == len(groups) - 1):
                found.append((tuple(sizes[i : j + 1]) not in _CARD_GROUPS, -digits, groups[i][0], groups[j][1]))
    return [(start, end) for *_, start, end in sorted(found)]


def _cards(run: str, move: Move, undo: bool) -> list[tuple[int, int, str]]:
    """(start, end, pseudonym) of the card numbers in a run of digit groups, which may hold other numbers too."""

    def valid(start: int, end: int) -> bool:
        number = "".join(now[start:end])
        return _is_card(number) and (end - start == len(now) or not re.match(r"(19|20)\d\d[ -]", number))

    now, taken, places, refused = list(run), bytearray(len(run)), [], []
    for start, end in _card_readings(run):
        if not any(taken[start:end]):
            if valid(start, end):
                places.append((start, end))
                taken[start:end] = b"\1" * (end - start)
            else:
                refused.append((start, end))
    refused.sort()
    for start, end in sorted(places, reverse=undo):
        near = refused[bisect_left(refused, (start - _CARD_LENGTH,)) : bisect_left(refused, (end,))]
        near = [(a, b) for a, b in near if b > start]
        while True:  # what was refused must stay so, or the way back would take it for the card; else move on
            now[start:end] = _card("".join(now[start:end]), move)
            if valid(start, end) and not any(valid(a, b) for a, b in near):
                break
    return [(start, end, "".join(now[start:end])) for start, end in places]


def _phone(match: re.Match, move: Move) -> str | None:
    """Assigned area and exchange codes start at 200. Numbers with such codes and all others are moved among themselves."""
    digits = re.sub(r"\D", "", match["number"])
    area, office, line = int(digits[:3]), int(digits[3:6]), int(digits[6:])
    if area >= 200 and office >= 200:
        codes, line = divmod(move("phone", ((area - 200) * 800 + office - 200) * 10**4 + line, 800 * 800 * 10**4), 10**4)
        area, office = codes // 800 + 200, codes % 800 + 200
    else:  # first the areas below 200, then the exchanges below 200 of other areas
        codes = area * 1000 + office if area < 200 else 200 * 1000 + (area - 200) * 200 + office
        codes, line = divmod(move("phone-unassigned", codes * 10**4 + line, (200 * 1000 + 800 * 200) * 10**4), 10**4)
        area, office = divmod(codes, 1000)
        if area >= 200:
            area, office = (codes - 200 * 1000) // 200 + 200, codes % 200
    start = match.start("number") - match.start()
    return match[0][:start] + _fill(match["number"], f"{area:03}{office:03}{line:04}")


def _address(match: re.Match, move: Move) -> str | None:
    parts = match[0].split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    return ".".join(map(str, move("address", int.from_bytes(map(int, parts), "big"), 1 << 32).to_bytes(4, "big")))


def _kind_of_day(day: int, month: int) -> tuple[int, bool]:
    """Whether a day and a month have one digit or two, and whether the day could be a month."""
    return (day > 9) + (day > 12), month > 9


@cache
def _days() -> dict[tuple[int, bool], list[int]]:
    """Days from 1900 to 2099 by their kind, in order."""
    found: dict[tuple[int, bool], list[int]] = {}
    for number in range(dt.date(1900, 1, 1).toordinal(), dt.date(2100, 1, 1).toordinal()):
        date = dt.date.fromordinal(number)
        found.setdefault(_kind_of_day(date.day, date.month), []).append(number)
    return found


def _date(match: re.Match, move: Move) -> str | None:
    """Dates with the year last are read day first, or month first where only that gives a date.

    Days move among those of their kind. So a date has one pseudonym in all notations, and that is read in the same order.
    """
    parts = re.findall(r"\d+", match[0])
    for order in ("ymd",) if match["year"] else ("dmy", "mdy"):
        year, month, day = (int(parts[order.index(c)]) for c in "ymd")
        try:
            number = dt.date(year, month, day).toordinal()
        except ValueError:
            continue
        kind = _kind_of_day(day, month)
        days = _days()[kind]
        if not days[0] <= number <= days[-1]:
            return None
        new = dt.date.fromordinal(days[move(f"date{kind}", bisect_left(days, number), len(days))])
        values = {"y": new.year, "m": new.month, "d": new.day}
        return _fill(match[0], "".join(str(values[c]).zfill(len(part)) for c, part in zip(order, parts)))
    return None


def _shuffled(signs: str, tweak: str, move: Move, letters: int = 26, fixed: Callable[[int], bool] = lambda i: False) -> str:
    """Other signs of the same shape: letters for letters, digits for digits, the rest unchanged.

    Upper and lower case count as equal and stay where they are. ``fixed`` tells the places of digits that can't be 0.
    """
    shape, number, size = [], 0, 1
    for i, c in enumerate(signs.lower()):
        first, count = ("a", letters) if "a" <= c <= "z" else (c, 1)
        if "0" <= c <= "9":
            first, count = ("1", 9) if fixed(i) else ("0", 10)
        shape.append((first, count))
        number, size = number * count + ord(c) - ord(first), size * count
    number, new = move(tweak + "".join(first for first, _ in shape), number, size), []
    for old, (first, count) in zip(reversed(signs), reversed(shape)):
        number, place = divmod(number, count)
        sign = chr(ord(first) + place)
        new.append(sign.upper() if "A" <= old <= "Z" else sign if count > 1 else old)
    return "".join(reversed(new))


def _long_address(match: re.Match, move: Move) -> str | None:
    """An IPv6 address. Groups of zeros stay, as do the letters' places, so that each notation keeps its form."""
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return None
    if not re.search(r"\d", match[0]):
        return None  # more likely names in a program
    new, places, starts = list(match[0]), [], set()
    for group in re.finditer(r"(?<![0-9A-Fa-f])0*([0-9A-Fa-f]+)", match[0]):
        if group[1] != "0":
            starts.add(len(places))
            places += range(*group.span(1))
    for i, sign in zip(places, _shuffled("".join(match[0][i] for i in places), "long", move, 6, starts.__contains__)):
        new[i] = sign
    return "".join(new)


def _social(match: re.Match, move: Move) -> str | None:
    """A social security number of the USA: areas 000, 666 and from 900, group 00 and serial 0000 aren't given out."""
    area, group, serial = map(int, match[0].split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(move("social", number, 898 * 99 * 9999), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


#: Country codes of two digits; 1 and 7 have one digit, all others three.
_TWO_DIGIT_CODES = {20, 27, 30, 31, 32, 33, 34, 36, 39, 40, 41, 43, 44, 45, 46, 47, 48, 49, 51, 52, 53, 54, 55, 56, 57, 58} | {
    60, 61, 62, 63, 64, 65, 66, 81, 82, 84, 86, 90, 91, 92, 93, 94, 95, 98,
}


def _foreign_phone(match: re.Match, move: Move) -> str | None:
    """A number with its country code, which stays. Groups beyond 15 digits are no part of it."""
    number = match[0]
    while len(digits := re.sub(r"\D", "", number)) > 15:
        if not (shorter := re.match(r"(.*\d\)?)[ .-]", number)):
            return None
        number = shorter[1]
    if len(digits) < 9:
        return None
    code = 1 if digits[0] == "7" else 2 if int(digits[:2]) in _TWO_DIGIT_CODES else 3
    free = len(digits) - code
    new = str(move(f"phone{digits[:code]}", int(digits[code:]), 10**free)).zfill(free)
    return _fill(number, digits[:code] + new) + match[0][len(number) :]


#: Length of bank account numbers by country.
_ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21, "CR": 22,
    "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22,
    "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30,
    "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31,
    "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24,
    "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}


def _account_check(country: str, account: str) -> str:
    """The two digits that make a bank account number pass its checksum."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _account(match: re.Match, move: Move) -> str | None:
    signs = match[0].replace(" ", "")
    country, check, account = signs[:2], signs[2:4], signs[4:]
    if check != _account_check(country, account):
        return None
    account = _shuffled(account, f"account{country}", move)
    new = iter(country + _account_check(country, account) + account)
    return "".join(c if c == " " else next(new) for c in match[0])


def _mail(match: re.Match, move: Move) -> str | None:
    """The domain stays."""
    return _shuffled(match["name"], "mail", move) + match[0][len(match["name"]) :]


_FORMATS: dict[str, tuple[str, Callable[[re.Match, Move], str | None]]] = {
    "mail": (r"(?P<name>[A-Za-z0-9._%+-]+)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    "date": (r"(?<![\d.])(?:(?P<year>\d{4})(?P<mark>[-/])\d\d?(?P=mark)\d\d?|\d\d?(?P<dot>[./-])\d\d?(?P=dot)\d{4})(?!\d|\.\d)", _date),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "long_address": (r"(?<![\w:.])(?=[0-9A-Fa-f]*:)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])", _long_address),
    "phone": (
        r"(?<![\d+])(?:\+?1[ .-]?)?(?P<number>\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
        r"|(?:(?<=\+1 )|(?<!\d )(?<!\d))\d{3} \d{3} \d{4}(?! \d)|(?<=\+1)\d{10})(?!\d)", _phone
    ),
    "foreign_phone": (r"(?<![\w+])\+(?=[2-9])\d++(?:[ .-]\(?\d++\)?){0,6}+", _foreign_phone),
    "social": (r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)", _social),
    "account": (
        r"(?<!\w)(?=[A-Z]{2}\d\d)(?:" + "|".join(rf"{c}\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for c, n in _ACCOUNT_LENGTHS.items()) + r")(?!\w)", _account
    ),
}
_PATTERNS = {kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in _FORMATS.items()}
#: A sign that every value of a kind holds.
_SIGNS = {"mail": "@", "long_address": ":", "foreign_phone": "+", "social": "-", "address": "."}
_CARD_RUN = re.compile(r"(?<![\dA-Za-z])\d(?:[ -]?\d){12,}(?![\dA-Za-z])", re.ASCII)


class Pseudonymizer:
    """Replaces personal data in texts under a key."""

    def __init__(self, key: bytes, undo: bool = False):
        self._key, self._undo = key, undo
        self._permutations: dict[tuple[str, int], Permutation] = {}

    def _move(self, tweak: str, value: int, size: int) -> int:
        known = self._permutations
        if (tweak, size) not in known:
            if len(known) > 10_000:  # one for each shape of a mail name
                known.clear()
            known[tweak, size] = Permutation(self._key, tweak, size)
        return known[tweak, size].back(value) if self._undo else known[tweak, size].forward(value)

    def replace(self, text: str) -> tuple[str, list[tuple[int, int, str]]]:
        """The text with pseudonyms, and (start, end, kind) of each in the new text."""
        found = []
        if re.search(r"[0-9@]", text):
            for kind, (_, replaced) in _FORMATS.items():
                if _SIGNS.get(kind, "") in text:
                    for match in _PATTERNS[kind].finditer(text):
                        if (new := replaced(match, self._move)) is not None:
                            found.append((match.start(), match.end(), kind, new))
            rest, at = [], 0
            for start, end, *_ in sorted(found):  # a date or an address beside a card is no part of it
                if end > at:
                    rest += [text[at:start], "\n" * (end - max(at, start))]
                    at = end
            for match in _CARD_RUN.finditer("".join([*rest, text[at:]])):
                at = match.start()
                cards = _cards(match[0], self._move, self._undo)
                found += [(at + start, at + end, "card", new) for start, end, new in cards]
        parts, spans, at, size = [], [], 0, 0
        for start, end, kind, new in sorted(found, key=lambda x: (x[0], -x[1])):
            if start < at:  # part of a longer one
                continue
            size += start - at
            parts += [text[at:start], new]
            spans.append((size, size + len(new), kind))
            at, size = end, size + len(new)
        return "".join([*parts, text[at:]]), spans


_RESULT = "struct<text: string, spans: array<struct<start: int, end: int, kind: string>>>"


def pseudonymize(docs: DataFrame, key: bytes, text: str = "text", undo: bool = False) -> DataFrame:
    """``docs`` with personal data in the text replaced, and ``pseudonyms``: their places in the new text.

    With ``undo`` and the same key, the original text returns. Null texts stay null. A column
    named ``pseudonyms`` is replaced.
    """

    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Pseudonymizer(key, undo)
        span = pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
        kind = pa.struct({"text": pa.string(), "spans": pa.list_(span)})
        for batch in batches:
            rows = []
            for content in values(batch):
                new, spans = (None, []) if content is None else own.replace(content)
                rows.append({"text": new, "spans": [{"start": a, "end": b, "kind": k} for a, b, k in spans]})
            yield pa.array(rows, kind)

    made = docs.withColumn("_made", F.arrow_udf(replace, _RESULT)(F.col(text)))
    return made.withColumn(text, F.col("_made.text")).withColumn("pseudonyms", F.col("_made.spans")).drop("_made")
