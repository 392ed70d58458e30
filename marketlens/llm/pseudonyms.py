"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Payment cards, phone and social security numbers, IPv4 addresses and dates are
permuted by a keyed Feistel network within the values their format allows: a
card stays a valid card, a date a real date. The permutation depends on the key
and the kind of value alone, so equal values get equal pseudonyms in every
document and different values stay different. E-mail addresses, which are no
numbers, get a keyed name of fixed form.

Candidates that fail their check (a wrong card checksum, the 31st of June) are
left as they are, and so are dates before 1900 or after August 2099. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 10
_FIRST_DAY = "1900-01-01"
_DAYS = 270  # squared: dates up to August 2099
_SSN_AREAS = 898

_EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_IPV4 = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
_DATE = r"(?<![\w./-])(?:\d{4}-\d\d?-\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?!\w|[./-]\d)"
_SSN = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
_PHONE = (r"(?<!\w)\+\d(?:[ .()-]{0,2}\d){7,14}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)"
          r"|(?<![\w.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\w|[.-]\d)")
_CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w|[.-]\d)"
_ANY = "|".join((_EMAIL, _IPV4, _DATE, _SSN, _PHONE, _CARD))


def _keyed(key: str, kind: str, *parts: Column) -> Column:
    """60 bits that depend on the key, the kind of value and the parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *(p.cast("string") for p in parts)).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(value: Column, high: Column | int, low: Column | int, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``high * low - 1``."""
    high, low = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (high, low))

    def step(halves: Column, turn: Column) -> Column:
        a, b = halves["a"], halves["b"]
        left = F.struct(((a + _keyed(key, kind, turn, b) % high) % high).alias("a"), b.alias("b"))
        right = F.struct(a.alias("a"), ((b + _keyed(key, kind, turn, a) % low) % low).alias("b"))
        return F.when(turn % 2 == 0, left).otherwise(right)

    start = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, low).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, step, lambda x: x["a"] * low + x["b"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The checksum of a card number; 0 for a valid one."""
    def value(i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + value(i)) % 10


def _written_like(found: Column, digits: Column) -> Column:
    """``digits`` in place of those of ``found``, with its other characters kept."""
    def character(i: Column) -> Column:
        own = F.substr(found, i, F.lit(1))
        place = F.length(_digits(F.substr(found, F.lit(1), i)))
        return F.when(own.rlike("[0-9]"), F.substr(digits, place, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), character), "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Up to 18 digits, as many as before."""
    n = F.length(digits)
    low = F.floor(n / 2)
    power = lambda k: F.rpad(F.lit("1"), (k + 1).cast("int"), F.lit("0")).cast("long")
    moved = permute(digits.cast("long"), power(n - low), power(low), key, kind)
    return F.lpad(moved.cast("string"), n.cast("int"), F.lit("0"))


def _card(found: Column, key: str) -> Column:
    digits = _digits(found)
    body = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - _luhn(F.concat(body, F.lit("0")))) % 10
    return F.when(_luhn(digits) == 0, _written_like(found, F.concat(body, check.cast("string"))))


def _ssn(found: Column, key: str) -> Column:
    """Areas go from 001 to 899 without 666, groups from 01 and serials from 0001."""
    issued = ~found.rlike(r"^(?:000|666|9)|-00-|-0000$")
    area, group, serial = (F.substring(found, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    at = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1
    moved = permute(at, _SSN_AREAS * 99, 9999, key, "ssn")
    rest = F.floor(moved / 9999).cast("long")
    area = F.floor(rest / 99).cast("long") + 1
    parts = (area + (area >= 666).cast("long"), 3), (rest % 99 + 1, 2), (moved % 9999 + 1, 4)
    return F.when(issued, F.concat_ws("-", *[F.lpad(part.cast("string"), n, "0") for part, n in parts]))


def _phone(found: Column, key: str) -> Column:
    """The last ten digits move; a country code before them stays."""
    digits = _digits(found)
    kept = F.greatest(F.length(digits) - 10, F.lit(0))
    own = F.substr(digits, kept + 1, F.length(digits))
    return _written_like(found, F.concat(F.substr(digits, F.lit(1), kept), _permuted_digits(own, key, "phone")))


def _ipv4(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    moved = permute(F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p), 1 << 16, 1 << 16, key, "ipv4")
    written = F.array_join(F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda s: F.expr("1L") * F.floor(moved / F.pow(F.lit(2.0), s)).cast("long") % 256), ".")
    return F.when(F.forall(parts, lambda p: p <= 255), written)


def _date(found: Column, key: str) -> Column:
    """Month first in dates with slashes, unless only day first makes a date.

    A date with a one-digit day or month gets one without leading zeros.
    """
    formats = ("yyyy-M-d", "d.M.yyyy", "M/d/yyyy", "d/M/yyyy")
    short = found.rlike(r"(?<!\d)\d(?!\d)")

    def moved(day: Column, form: str) -> Column:
        at = F.datediff(day, F.lit(_FIRST_DAY).cast("date")).cast("long")
        new = F.date_add(F.lit(_FIRST_DAY).cast("date"), permute(at, _DAYS, _DAYS, key, "date").cast("int"))
        return F.when(at.between(0, _DAYS * _DAYS - 1), F.call_function("date_format", new, F.when(short, form).otherwise(form.replace("d", "dd").replace("M", "MM"))))

    return F.coalesce(*(moved(F.try_to_timestamp(found, F.lit(f)).cast("date"), f) for f in formats))


def _email(found: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.lpad(F.lower(F.hex(_keyed(key, "email", F.lower(found)))), 15, "0"), F.lit("@example.com"))


_KINDS: tuple[tuple[str, Callable[[Column, str], Column]], ...] = (
    ("@", _email), (r"^\d{1,3}(?:\.\d{1,3}){3}$", _ipv4), (r"^(?:\d{4}-\d\d?-\d\d?|\d\d?([./])\d\d?\1\d{4})$", _date),
    (r"^\d{3}-\d\d-\d{4}$", _ssn), (r"^[+(]|^(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}$", _phone), ("", _card))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal values in the text column; all rows and other columns stay as they are.

    NULL and empty texts stay too. The key is part of the query plan: keep
    plans and event logs as safe as the key.
    """
    text = F.col(text_col).cast("string")

    def pseudonym(found: Column) -> Column:
        kinds = reduce(lambda chain, kind: chain.when(found.rlike(kind[0]), kind[1](found, key)), _KINDS[1:],
                       F.when(found.rlike(_KINDS[0][0]), _KINDS[0][1](found, key)))
        return F.coalesce(kinds, found)

    between = F.split(text, _ANY, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)), pseudonym)
    joined = F.array_join(F.zip_with(between, found, lambda b, f: F.concat(b, F.coalesce(f, F.lit("")))), "")
    # most texts hold nothing personal and are looked through once
    return docs.withColumn(text_col, F.when(text.rlike(_ANY), joined).otherwise(text))
