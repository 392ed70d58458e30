"""Payment parts and city spellings, on small made-up rows worked out by hand."""

from __future__ import annotations

from marketlens.plans.cities import canonical_cities
from marketlens.plans.statements import split_payments


def parts(spark, items, payments):
    lines = spark.createDataFrame(items, "order_id string, seller_id string, item_total double")
    paid = spark.createDataFrame(payments, "order_id string, total_payment_value double")
    return {(r.order_id, r.seller_id): (r.gross_revenue, r.paid_value) for r in split_payments(lines, paid).collect()}


def test_parts_add_up_to_the_payment(spark):
    got = parts(
        spark,
        [("even", "a", 10.0), ("even", "b", 10.0), ("even", "c", 5.0), ("even", "c", 5.0), ("none", "a", 3.0),
         ("free", "a", None), ("free", "b", -1.0), ("back", "a", 1.0), ("back", "b", 2.0), ("one", "z", 7.0), ("odd", "a", 1.0), ("odd", "b", 2.0)],
        [("even", 10.0), ("free", 0.05), ("back", -0.1), ("one", 99.99), ("gift", 4.2), ("odd", 1.0), ("void", None)])
    assert got == {
        ("even", "a"): (10.0, 3.34), ("even", "b"): (10.0, 3.33), ("even", "c"): (10.0, 3.33),
        ("none", "a"): (3.0, None), ("free", "a"): (None, 0.03), ("free", "b"): (-1.0, 0.02),
        # -3.33 and -6.67 cents round down to -4 and -7; the cent over goes to the fraction of 0.67
        ("back", "a"): (1.0, -0.03), ("back", "b"): (2.0, -0.07),
        ("one", "z"): (7.0, 99.99), ("gift", None): (None, 4.2), ("void", None): (None, None),
        ("odd", "a"): (1.0, 0.33), ("odd", "b"): (2.0, 0.67)}


def test_spellings_of_one_city_meet(spark):
    first = spark.createDataFrame(
        [("são joão", "ka")] * 3 + [("SAO  JOAO / KA", "KA"), ("São João", "KA"), ("sao joao", None), ("sao-joao", "KA"),
         (None, "KA"), (" / KA", "KA"), ("", "KA"), ("b", "XX"), ("B ", "XX")], "city string, state string")
    second = spark.createDataFrame([("sao joao", "KA")] * 3, "city string, state string")
    got = {(r.raw_city, r.state): (r.city, r.row_count) for r in canonical_cities([first, second]).collect()}
    # "Sao Joao" and "São João" are each on four rows; the smaller one in binary order wins
    assert got == {
        ("são joão", "KA"): ("Sao Joao", 3), ("SAO  JOAO / KA", "KA"): ("Sao Joao", 1), ("São João", "KA"): ("Sao Joao", 1),
        ("sao joao", "KA"): ("Sao Joao", 3), ("sao joao", None): ("Sao Joao", 1), ("sao-joao", "KA"): ("Sao-Joao", 1),
        ("b", "XX"): ("B", 1), ("B ", "XX"): ("B", 1)}
