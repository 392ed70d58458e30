"""Bought together, complaints and repeat purchases, against direct counts and what really happened."""

from __future__ import annotations

import datetime as dt
import itertools
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketlens.jobs import analytics, models
from marketlens.jobs.context import Marketplace
from marketlens.plans import insights


def test_affinity_with_a_customer_of_every_category(spark):
    random_sets = [{i % 30, (i * 7) % 30, (i * i) % 30} for i in range(40)]
    sets = [set(range(30)), {3}, *random_sets]  # made-up baskets
    orders = spark.createDataFrame([(f"o{c}", f"c{c}", True) for c in range(len(sets))] + [("x", "c1", False), ("o0", "c0", True)],
                                   "order_id string, customer_id string, is_delivered boolean")
    customers = spark.createDataFrame([(f"c{c}", f"u{c}") for c in range(len(sets))], "customer_id string, customer_unique_id string")
    items = spark.createDataFrame([(f"o{c}", f"p{k}") for c, own in enumerate(sets) for k in own for _ in range(2)] + [("o1", "unknown"), ("x", "p5")],
                                  "order_id string, product_id string")
    products = spark.createDataFrame([(f"p{k}", f"k{k}") for k in range(30)], "product_id string, category string")
    got = {(r.category, r.other_category): tuple(r)[2:] for r in insights.category_affinity(orders, customers, items, products).collect()}
    single = Counter(f"k{k}" for own in sets for k in own)
    both = Counter(pair for own in sets for pair in itertools.permutations([f"k{k}" for k in own], 2))
    assert set(got) == set(both)
    for (a, b), (customers_a, n, share, lift) in got.items():
        assert (customers_a, n, share) == (single[a], both[a, b], both[a, b] / single[a])
        assert abs(lift - share / (single[b] / len(sets))) < 1e-12
        assert lift == got[b, a][3]


def plain_words(text: str | None) -> set[str]:
    found, word = [], ""
    for c in (text or "") + " ":
        kind = unicodedata.category(c)
        if kind[0] == "L" or kind == "Nd" or (word and kind[0] == "M"):
            word += c
        else:
            found.append(word)
            word = ""
    return {w.lower() for w in found if w}


def test_terms_equal_a_direct_count(spark):
    # made-up reviews: accents, combining marks, emoji, hyphens, apostrophes, other digits
    texts = [
        ("Péssimo!", "não chegou — NÃO CHEGOU 😡😡", True), (None, "café bom", False), ("ótimo", "d'água pão-de-ló ²x ٣٤ ́solto", False),
        (None, None, True), ("  ", "😀", True), ("chegou", "chegou\nchegou", False), ("漢字 Ⅳ", "péssimo a_b " * 500, True)]
    reviews = spark.createDataFrame(texts, "review_comment_title string, review_comment_message string, is_negative boolean")
    out = insights.complaint_terms(reviews)
    held, negative, worded = Counter(), Counter(), []
    for title, message, bad in texts:
        own = plain_words(title) | plain_words(message)
        worded += [bad] if own else []
        held.update(own)
        negative.update(own if bad else ())
    got = {r.term: r for r in out.collect()}
    assert {t: (r.reviews, r.negative_reviews) for t, r in got.items()} == {t: (n, negative[t]) for t, n in held.items()}
    share = sum(worded) / len(worded)
    assert all(abs(r.lift - r.negative_share / share) < 1e-12 for r in got.values())
    assert all(r.lift is None for r in insights.complaint_terms(reviews.where("not is_negative")).collect())
    assert insights.complaint_terms(reviews.limit(0)).count() == 0


def test_terms_of_the_table_need_no_python_workers(spark, sf_dir):
    out = analytics.review_complaint_terms(spark, sf_dir)
    rows = out.collect()
    held = Counter()
    for r in Marketplace(spark, sf_dir).reviews.collect():
        held.update(plain_words(r.review_comment_title) | plain_words(r.review_comment_message))
    assert {r.term: r.reviews for r in rows} == held
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_repeat_purchases_are_foretold(spark, sf_dir):
    as_of = dt.date(2018, 4, 20)
    facts = Marketplace(spark, sf_dir).facts.where("customer_unique_id is not null").select("customer_unique_id", "order_id", "order_date").collect()
    scores = {r.customer_unique_id: r.repeat_probability for r in models.repeat_purchase_model(spark, sf_dir).collect()}
    assert set(scores) == {r.customer_unique_id for r in facts if r.order_date <= as_of}
    assert all(0 <= p <= 1 for p in scores.values())
    again = {r.customer_unique_id for r in facts if as_of < r.order_date <= as_of + dt.timedelta(days=180)} & set(scores)
    yes, no = [scores[c] for c in again], [p for c, p in scores.items() if c not in again]
    below = sum((p > q) + (p == q) / 2 for p in yes for q in no)
    assert len(again) >= 50 and below / (len(yes) * len(no)) >= 0.75


def test_later_rows_change_no_score(spark, sf_dir):
    facts = Marketplace(spark, sf_dir).facts.select("customer_unique_id", "order_id", "order_date", "order_status", "review_score")
    as_of = dt.date(2018, 1, 31)
    later = facts.where(F.col("order_date") <= F.lit(as_of)).withColumns(
        {"order_date": F.lit(as_of + dt.timedelta(days=1)), "order_id": F.concat("order_id", F.lit("-later"))})
    changed = facts.withColumns({"order_status": F.lit("canceled"), "review_score": F.lit(1)}).union(later)
    one, other = ({r[0]: round(r[1], 9) for r in insights.repeat_purchase_scores(f, as_of, 180).collect()} for f in (facts, changed))
    assert one == other


def test_scores_without_a_past(spark):
    rows = [("a", "o1", dt.date(2020, 1, 1)), ("b", "o2", dt.date(2020, 1, 1)), ("b", "o3", dt.date(2020, 1, 2)), ("b", "o3", dt.date(2020, 1, 2))]
    facts = spark.createDataFrame(rows, "customer_unique_id string, order_id string, order_date date")
    scores = defaultdict(float, insights.repeat_purchase_scores(facts, dt.date(2020, 1, 5), 180).collect())
    assert scores == {"a": 0.0, "b": 0.5}
    assert insights.repeat_purchase_scores(facts, dt.date(2019, 1, 5), 180).count() == 0
