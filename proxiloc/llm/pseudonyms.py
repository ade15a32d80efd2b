"""Format-preserving pseudonyms for personal values in texts, by a keyed Feistel permutation.

Numbers and dates are first validated (check digits, ranges, calendar), then permuted with a key among all
valid values of their format: a card number becomes another with a right check digit, a date another date.
Equal values get equal pseudonyms in every document, so they stay linked, whatever separators they use.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
#: Characters of a value that are permuted together; longer ones follow block by block.
BLOCK_CHARS = 256
#: The dates that are recognised, and permuted among themselves.
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

PATTERN = re.compile(
    r"""
    (?P<secret>(?<!\w)(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s{0,3}[:=]\s{0,3}(?:(?P<quote>["'])(?P<quoted>[^"'\r\n]{8,})(?P=quote)|["']?(?P<value>[^\s"'<>,;]{8,})))
  | (?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[a-zA-Z]{2,}(?![\w-]))
  | (?P<iban>(?<!\w)[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))
  | (?P<date>(?<![\w./-])(?:\d{4}-\d\d-\d\d(?!\d|-\d)|\d{1,2}(?P<mark>[./])\d{1,2}(?P=mark)\d{4}(?!\w|[./]\d)))
  | (?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
  | (?P<phone>(?<![\w+])(?:(?:\+1[ .-]?)?\(\d{3}\)[ ]?\d{3}[ .-]?\d{4}|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}|\+(?!1)\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}
      | (?<!\d[.-])(?:1[ .-])?[2-9]\d\d[ .-]\d{3}[ .-]\d{4}
      | (?<!\d[ .-])0[1-9](?:[ .-]\d\d){4}(?![ .-]\d\d(?!\d))
      | (?<!\d[.-])(?:0[1-9]\d{0,3}(?:[ .-]|[ ]?/[ ]?)|\(0[1-9]\d{0,3}\)[ ]?)(?:\d{5,8}|\d{3,4}[ .-]\d{3,4}|\d{3}(?:[ .-]\d\d){2})
    )(?!\w|[.-]\d))
  | (?P<card>(?<!\w)(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w))
    """,
    re.VERBOSE | re.IGNORECASE,
)
#: Ten digits of a North American number with an area code and exchange that can be in use.
AMERICAN = re.compile(r"[2-9](?!11)[0-8]\d[2-9]\d{6}")
#: What follows the leading 0 of a national number.
AFTER_ZERO = re.compile(r"[1-9]")
KINDS = ("secret", "email", "iban", "ip", "date", "ssn", "phone", "card")
#: Every pattern needs one of these characters or words, so a text without any is passed on as it is.
HINT = re.compile(r"[0-9@]|token|secret|passw|key", re.IGNORECASE)


class Permutation:
    """A keyed permutation of the numbers below any given size."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def __call__(self, value: int, size: int, kind: str) -> int:
        """``value``'s place in the permutation of 0 to ``size - 1`` that belongs to ``kind``.

        The number is split into two digits of about equal base, which are added in turn to a keyed hash of
        the other, drawn with 128 bits more than the digit has, so that no part of a long number stays. Results
        beyond ``size`` are permuted again until one is below it.
        """
        one = math.isqrt(max(size - 1, 0)) + 1
        bases = (one, -(-size // one))
        while True:
            left, right = divmod(value, bases[1])
            for turn in range(ROUNDS):
                base = bases[turn % 2]
                drawn = hashlib.shake_256(self.key + f"{kind}:{size:x}:{turn}:{right:x}".encode()).digest(base.bit_length() // 8 + 17)
                left, right = right, (left + int.from_bytes(drawn, "big")) % base
            value = left * bases[1] + right
            if value < size:
                return value


@lru_cache(maxsize=65536)
def alike_characters(x: str) -> str:
    """The characters that may stand for ``x``: of its kind (small letter, digit and so on) and part of Unicode."""
    kind = unicodedata.category(x)
    if kind[0] not in "LN":
        return x
    first = ord(x) // 128 * 128
    return "".join(c for c in map(chr, range(first, first + 128)) if unicodedata.category(c) == kind)


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    doubled = (sum(divmod(2 * int(x), 10)) if i % 2 == 0 else int(x) for i, x in enumerate(reversed(digits)))
    return str(-sum(doubled) % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of a bank account number."""
    return f"{98 - int(''.join(str(int(x, 36)) for x in account + country + '00')) % 97:02d}"


def _refilled(text: str, digits: str, wanted: str = string.digits) -> str:
    """``text`` with its characters of ``wanted`` replaced in order by ``digits``."""
    new = iter(digits)
    return "".join(next(new) if x in wanted else x for x in text)


class Pseudonyms:
    """Finds personal values in texts and replaces them."""

    def __init__(self, key: bytes):
        self.permuted = Permutation(key)

    def number(self, digits: str, kind: str) -> str:
        return str(self.permuted(int(digits), 10 ** len(digits), kind)).zfill(len(digits)) if digits else ""

    def alike(self, digits: str, kind: str, form: re.Pattern) -> str:
        """Permutes the numbers that match ``form`` among themselves, and the others among themselves."""
        new = self.number(digits, kind)
        while bool(form.match(new)) != bool(form.match(digits)):
            new = self.number(new, kind)
        return new

    def letters(self, text: str, kind: str) -> str:
        """Permutes letters and digits among those alike (see :func:`alike_characters`); others stay in place.

        Each block of a long text is permuted by what came out of the one before.
        """
        out = [""]
        for start in range(0, len(text), BLOCK_CHARS):
            block = text[start : start + BLOCK_CHARS]
            classes = [alike_characters(x) for x in block]
            size, value = 1, 0
            for x, c in zip(block, classes, strict=True):
                size, value = size * len(c), value * len(c) + c.index(x)
            value, new = self.permuted(value, size, f"{kind} {out[-1]}" if start else kind), []
            for c in reversed(classes):
                value, place = divmod(value, len(c))
                new.append(c[place])
            out.append("".join(reversed(new)))
        return "".join(out)

    def replace(self, kind: str, text: str) -> str | None:
        """The pseudonym of a value of ``kind``, or None if the value isn't valid."""
        digits = "".join(x for x in text if x in string.digits)
        if kind == "email":
            name, _, host = text.rpartition("@")
            return f"{self.letters(name, 'email ' + host.lower())}@{host}"
        if kind == "card":
            valid = luhn_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1
            new = digits[0] + self.number(digits[1:-1], f"card {digits[0]}")
            return _refilled(text, new + luhn_digit(new)) if valid else None
        if kind == "iban":
            plain = text.replace(" ", "").upper()
            if not 15 <= len(plain) <= 34 or iban_digits(plain[:2], plain[4:]) != plain[2:4]:
                return None
            account = self.letters(plain[4:], f"iban {plain[:2]}")
            return _refilled(text, plain[:2] + iban_digits(plain[:2], account) + account, string.ascii_letters + string.digits)
        if kind == "ip":
            parts = [int(x) for x in text.split(".")]
            if max(parts) > 255:
                return None
            new = self.permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip").to_bytes(4, "big")
            return ".".join(map(str, new))
        if kind == "ssn":
            if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000":
                return None
            # Areas 1 to 899 without 666, groups 1 to 99 and serial numbers 1 to 9999 are in use.
            area = int(digits[:3])
            value = ((area - 1 - (area > 666)) * 99 + int(digits[3:5]) - 1) * 9999 + int(digits[5:]) - 1
            value, serial = divmod(self.permuted(value, 898 * 99 * 9999, "ssn"), 9999)
            area, group = divmod(value, 99)
            return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"
        if kind == "phone":
            if not 7 <= len(digits) <= 15:
                return None
            if text[0] != "+" and digits[0] == "0":
                return _refilled(text, "0" + self.alike(digits[1:], "phone 0", AFTER_ZERO)) if 9 <= len(digits) <= 12 else None
            if text[0] != "+" or text[1] == "1":
                # Only a plain number needs a valid area code to be told from other numbers.
                valid = text[0] in "+(" or AMERICAN.match(digits[-10:])
                return _refilled(text, digits[:-10] + self.alike(digits[-10:], "phone 1", AMERICAN)) if valid else None
            country = re.match(r"\+(\d{1,3})[ .(-]", text)
            start = country[1] if country else ""
            return _refilled(text, start + self.number(digits[len(start) :], f"phone {start}"))
        return self.date(text)

    def date(self, text: str) -> str | None:
        """Another date in the same notation. With points or strokes the day comes first if both orders are valid."""
        parts = re.split(r"[-./]", text)
        orders = (("%Y", "%m", "%d"),) if "-" in text else (("%d", "%m", "%Y"), ("%m", "%d", "%Y"))
        for order in orders:
            try:
                day = dt.date(**{{"%Y": "year", "%m": "month", "%d": "day"}[o]: int(x) for o, x in zip(order, parts, strict=True)}).toordinal()
            except ValueError:
                continue
            if FIRST_DAY <= day <= LAST_DAY:
                new = dt.date.fromordinal(FIRST_DAY + self.permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
                return re.search(r"[-./]", text)[0].join(new.strftime(o).zfill(4 if o == "%Y" else 2) for o in order)
        return None

    def rewrite(self, text: str | None) -> tuple[str | None, list[dict]]:
        """The text with pseudonyms, and the kind and place of each value replaced, by characters of the original."""
        if not text or not HINT.search(text):
            return text, []
        out, found, end = [], [], 0
        for match in PATTERN.finditer(text):
            kind = next(x for x in KINDS if match[x])
            part = ("quoted" if match["quoted"] else "value") if kind == "secret" else kind
            start, stop = match.span(part)
            new = self.letters(match[part], "secret") if kind == "secret" else self.replace(kind, match[kind])
            if new is not None:
                out += [text[end:start], new]
                found.append({"kind": kind, "start": start, "length": stop - start})
                end = stop
        return "".join([*out, text[end:]]), found


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """``documents`` with pseudonyms in column text, and column ``replaced``: an array of (kind, start, length).

    Recognised are e-mail addresses, card and bank account numbers, IP addresses, phone and social security
    numbers, dates, and values assigned to words like token or password. Numbers that fail validation stay.
    Null and empty texts stay as they are. A column named replaced gives way to the new one.
    """
    documents = documents.drop("replaced")
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonyms = Pseudonyms(key)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                pairs = [pseudonyms.rewrite(x.as_py()) for x in batch.column("text")]
                texts, found = pa.array([x for x, _ in pairs], pa.string()), pa.array([x for _, x in pairs], kinds)
                columns = [texts if name == "text" else batch.column(name) for name in batch.schema.names]
                yield pa.record_batch([*columns, found], [*batch.schema.names, "replaced"])

    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in documents.schema)
    return documents.mapInArrow(rewritten, f"{schema}, replaced array<struct<kind: string, start: int, length: int>>")
