"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A value is permuted within its own format by a keyed Feistel network: a card
number becomes another number with a valid check digit, a date another date.
Equal values get equal pseudonyms in every document, so links between documents
stay, and only the holder of the key can undo them.

Numbers are validated first (check digits, ranges, the calendar), which leaves
other numbers alone.  The domain of an e-mail address is kept.  Phone numbers are
found with a country code in any grouping, in groups of 3, 3 and 4 digits, and as
ten plain digits that start with a possible area code; the country code is kept.
Where a country's numbers differ in length, short groups of digits right after a
number count as part of it.

Defined cases: null and empty texts are returned as they are; of overlapping
candidates the leftmost valid one is replaced, in the order of ``FORMATS``;
repeated rows get equal results; an empty table gives an empty result; columns
named like the added ones are replaced.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.corpus import read_table

ROUNDS = 8
PERMUTED = 128
KEY_SETTING = "spark.ratewise.pseudonymKey"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)
# One more digit of a phone number, and international numbers by the usual length after the country code, else any length.
DIGIT = r"(?:(?:\x20?\(|\)\x20?|[\x20./-])?\d)"
# In numbers of open length no other group follows one of six digits, unless the country code is in it.
OPEN_DIGIT = r"(?:(?:\x20?\(|\)\x20?|[./-]|(?:(?<!\d{6})|(?<=\+\d{6}))\x20)?\d)"
TRUNK = r"(?:\x20?\(0\))?"
INTERNATIONAL = (
    rf"\+(?:(?:[17]|30|44|5[24]|8[26]|9[0-2]){TRUNK}{DIGIT}{{10}}|(?:27|3[134]|4[0168]|6[016]){TRUNK}{DIGIT}{{9}}|4[57]{DIGIT}{{8}}"
    rf"|49{TRUNK}{OPEN_DIGIT}{{7,11}}|[2-9]\d{TRUNK}{OPEN_DIGIT}{{7,13}})")
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:\x20?\(0\))?")
# Ten digits that start with a possible area code.
PLAIN_PHONE = r"[2-9](?!11|9)\d{9}"
FORMATS = re.compile(
    r"(?<![A-Za-z0-9._%+-])[._%+-]*(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?<![\w.+-])(?:(?P<iban>[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3})"
    r"|(?P<date>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})"
    r"|(?P<social>\d{3}-\d\d-\d{4})"
    r"|(?P<card>\d(?:[\x20-]?\d){12,18})"
    r"|(?P<phone>(?:\+\d{1,3}[\x20.-]?)?(?:\(\d{3}\)\x20?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4}"
    rf"|{INTERNATIONAL}|{PLAIN_PHONE}))(?![\w-]|\.\d)")
HINT = r"@|[0-9][0-9()./\x20-]{5,}[0-9]|[A-Z]{2}[0-9]{2}"


def permute(value: int, size: int, key: bytes, label: str) -> int:
    """A keyed permutation of 0 .. size - 1.

    The value is split into two digits of a mixed base, each in turn shifted by
    a keyed hash of the other; results outside the range are permuted again.
    """
    left_size = max(1, math.isqrt(size))
    right_size = -(-size // left_size)
    while True:
        left, right = divmod(value, right_size)
        for turn in range(ROUNDS):
            other = right if turn % 2 == 0 else left
            digest = hashlib.blake2b(f"{label}:{size}:{turn}:{other}".encode(), key=key, digest_size=32).digest()
            if turn % 2 == 0:
                left = (left + int.from_bytes(digest, "big")) % left_size
            else:
                right = (right + int.from_bytes(digest, "big")) % right_size
        value = left * right_size + right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, label: str) -> str:
    """Permute all digits and ASCII letters of a string, keeping the kind and case of each.

    Strings of more than ``PERMUTED`` characters are permuted piece by piece.
    """
    if len(text) > PERMUTED:
        return "".join(permute_characters(text[at : at + PERMUTED], key, f"{label}:{at}") for at in range(0, len(text), PERMUTED))
    value, size, kinds = 0, 1, []
    for c in text:
        base = 10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 1
        kinds.append((c, base))
        value = value * base + (int(c) if base == 10 else ord(c.lower()) - 97 if base == 26 else 0)
        size *= base
    value, out = permute(value, size, key, label), []
    for c, base in reversed(kinds):
        value, digit = divmod(value, base)
        new = c if base == 1 else str(digit) if base == 10 else chr(97 + digit)
        out.append(new.upper() if c.isupper() else new)
    return "".join(reversed(out))


def permute_phone(digits: str, key: bytes) -> str:
    """Permute a phone number; plain ten-digit numbers stay recognisable in every notation."""
    odd, new = re.fullmatch(PLAIN_PHONE, digits) is None, digits
    while True:
        new = permute_characters(new, key, "phone")
        if (re.fullmatch(PLAIN_PHONE, new) is None) == odd:
            return new


def check_digit(digits: str) -> str:
    """The Luhn digit that completes a number."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def refill(pattern: str, digits: str) -> str:
    """Put digits in the places of the pattern's digits."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in pattern)


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """Pseudonym of a value, or None if it isn't valid."""
    digits = re.sub(r"\D", "", text)
    if kind == "email":
        name, domain = text.split("@", 1)
        return f"{permute_characters(name, key, kind)}@{domain}"
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        body = permute_characters(digits[:-1], key, kind)
        return refill(text, body + check_digit(body))
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind)
        return ".".join(map(str, value.to_bytes(4, "big")))
    if kind == "date":
        order = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[5]}%Y"
        try:
            day = dt.datetime.strptime(text, order).date()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        days = permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, kind)
        return (FIRST_DAY + dt.timedelta(days=days)).strftime(order)
    if kind == "iban":
        packed = text.replace(" ", "")
        if _iban_rest(packed[4:] + packed[:4]) != 1:
            return None
        body = permute_characters(packed[4:], key, kind)
        new = iter(f"{packed[:2]}{98 - _iban_rest(body + packed[:2] + '00'):02d}{body}")
        return "".join(c if c == " " else next(new) for c in text)
    if kind == "social" and (digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000"):
        return None
    if kind == "phone":
        country = COUNTRY.match(text)
        kept = len(re.sub(r"\D", "", country[0])) if country else 0
        return refill(text, digits[:kept] + permute_phone(digits[kept:], key))
    return refill(text, permute_characters(digits, key, kind))


def replace_values(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with pseudonyms, and the kind and place (in the old text) of each replaced value."""
    parts, found, at, look = [], [], 0, 0
    while match := FORMATS.search(text, look):
        kind, (start, end) = match.lastgroup, match.span(match.lastgroup)
        new = pseudonym(kind, match[kind], key)
        if new is None:
            # What failed as one format may hold another further on.
            look = start + 1
            while look < end and text[look].isalnum():
                look += 1
            continue
        parts += [text[at:start], new]
        found.append({"kind": kind, "start": start, "end": end})
        at = look = end
    return "".join([*parts, text[at:]]), found


def add_pseudonyms(docs: DataFrame, key: bytes, text: str = "text", found: str = "replaced") -> DataFrame:
    """Replace personal values in ``text`` and list them in ``found``."""
    kind = T.StructType([T.StructField("text", T.StringType()), T.StructField("found", T.ArrayType(T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])
    arrow = pa.struct([("text", pa.string()), ("found", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        rows = [None if t is None else replace_values(t, key) for t in texts.to_pylist()]
        return pa.array([None if r is None else {"text": r[0], "found": r[1]} for r in rows], arrow)

    # Texts without anything like a number or an address stay out of Python.
    marked = docs.withColumn("_new", run(F.when(F.col(text).rlike(HINT), F.col(text))))
    return marked.withColumn(text, F.coalesce("_new.text", F.col(text))).withColumn(
        found, F.coalesce("_new.found", F.array().cast(kind["found"].dataType))).drop("_new")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal values replaced.

    The key comes from the session setting ``spark.ratewise.pseudonymKey``.
    Without it a fixed key is used, which keeps links but protects nothing.
    """
    key = spark.conf.get(KEY_SETTING, "no secret").encode()[:64]
    return add_pseudonyms(read_table(spark, folder).select("doc_id", "text"), key)
