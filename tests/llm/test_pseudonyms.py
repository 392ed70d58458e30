"""Pseudonyms keep the format, link equal values and leave everything else alone.

All numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import re
from datetime import datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketlens.llm import pseudonyms, queries


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def moved(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonyms.pseudonymize(docs, key).orderBy("doc_id").collect()]


@pytest.mark.parametrize("high, low", [(10, 10), (10, 1), (27, 27)])
def test_permutation(spark, high, low):
    values = spark.range(high * low).select(pseudonyms.permute(F.col("id"), high, low, "k", "x"))
    assert sorted(r[0] for r in values.collect()) == list(range(high * low))


def test_formats(spark):
    found = {
        "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}", "378282246310005": r"\d{15}", "4929348385146306": None,
        "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}", "(212) 555-0187": r"\(\d{3}\) \d{3}-\d{4}", "+49 170 5550123": r"\+\d\d \d{3} \d{7}",
        "144.137.247.239": r"\d+\.\d+\.\d+\.\d+", "123-45-6789": r"\d{3}-\d\d-\d{4}",
        "2021-03-04": r"\d{4}-\d\d-\d\d", "31.12.1999": r"\d\d\.\d\d\.\d{4}", "25/12/2001": r"\d\d/\d\d/\d{4}",
        "5.3.1999": r"[1-9]\d?\.[1-9]\d?\.\d{4}", "7/4/1976": r"[1-9]\d?/[1-9]\d?/\d{4}", "2003-7-14": r"\d{4}-[1-9]\d?-[1-9]\d?",
        "212 555 0187": r"\d{3} \d{3} \d{4}", "1-212-555-0187": r"1-\d{3}-\d{3}-\d{4}", "1 212 555 0187": r"1 \d{3} \d{3} \d{4}",
        "jo.do@mail.example.org": r"user-[0-9a-f]{15}@example\.com",
    }
    got = moved(spark, [f"a {v}, b {v}! ({v})" for v in found])
    for (value, shape), text in zip(found.items(), got, strict=True):
        if shape is None:
            assert (luhn(value), value in text) in ((True, False), (False, True))
            continue
        match = re.fullmatch(rf"a ({shape}), b \1! \(\1\)", text)
        assert match and match[1] != value, text
        if "1111" in value or value.startswith("378"):
            assert luhn(match[1])
        if value == "144.137.247.239":
            assert all(int(p) < 256 for p in match[1].split("."))
        if value == "31.12.1999":
            datetime.strptime(match[1], "%d.%m.%Y")
    assert moved(spark, ["a 144.137.247.239"], "other") != [got[6][:len("a ")] + got[6][2:].split(",")[0]]


def test_left_alone(spark):
    texts = ["4111111111111112", "2021-02-30", "300.1.1.1", "version 1.2.3.4.5", "000-12-3456", "CC BY-NC 4.0", "", None,
             "908038b7daaf91e730d2f64001000000", "w" * 200_000, "1 2 3 4 5", "12345678901234567890123"]
    assert moved(spark, texts) == texts


def test_corpus(spark, sf_dir):
    before = {r.doc_id: r for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    after = {r.doc_id: r for r in queries.pseudonymized_documents(spark, sf_dir).collect()}
    assert before.keys() == after.keys()
    assert spark.read.parquet(f"{sf_dir}/documents.parquet").columns == queries.pseudonymized_documents(spark, sf_dir).columns
    private = re.compile(r"\+1 \(\d{3}\) \d{3}-\d{4}|[\w.]+@[\w.]+\w|(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w.])|(?<!\w)\d{16}(?!\w)")
    changed = 0
    for i, row in before.items():
        values = [v for v in private.findall(row.text or "") if len(v) != 16 or luhn(v)]
        assert not any(v in after[i].text for v in values)
        assert bool(values) == (row.text != after[i].text)
        changed += bool(values)
    assert 0 < changed < len(before) / 4


def plain_permutation(value: int, high: int, low: int, key: str, kind: str) -> int:
    """Ten turns in plain Python that change one half of a number by a keyed digest of the other."""
    a, b = divmod(value, low)
    for turn in range(1, 11):
        digest = int(sha256(f"{key}|{kind}|{turn}|{a if turn % 2 else b}".encode()).hexdigest()[:15], 16)
        a, b = (a, (b + digest) % low) if turn % 2 else ((a + digest) % high, b)
    return a * low + b


def test_social_security_numbers_stay_valid(spark):
    areas = [n for n in range(1, 900) if n != 666]
    valid = ["001-01-0001", "899-99-9999", "665-50-0001", "667-01-9999"]
    valid += [f"{areas[i * 37 % 898]:03}-{i % 99 + 1:02}-{i * 7919 % 9999 + 1:04}" for i in range(400)]
    got = moved(spark, valid)
    for before, after in zip(valid, got, strict=True):
        area, group, serial = map(int, before.split("-"))
        at = plain_permutation((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, 898 * 99, 9999, "k", "ssn")
        assert after == f"{areas[at // 9999 // 99]:03}-{at // 9999 % 99 + 1:02}-{at % 9999 + 1:04}"
    assert len(set(got)) == len(set(valid))
    never_issued = ["000-12-3456", "666-12-3456", "912-12-3456", "123-00-4567", "123-45-0000"]
    assert moved(spark, never_issued) == never_issued
