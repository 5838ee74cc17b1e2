"""Profiles of one person, against comparing every pair.  All people are made up."""

import itertools
import random

from basketry.plans.identity import duplicate_profiles

SCHEMA = "customer_id bigint, full_name string, email string, address struct<city: string, postcode: string>"


def near(a, b):
    """At most one character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(rows):
    plain = lambda t: " ".join(t.lower().split()) or None if t is not None else None
    person = {r[0]: r[0] for r in rows}
    same = lambda x, y: x is not None and x == y
    home = lambda r: (plain(r[3][0]), plain(r[3][1])) if r[3] and plain(r[3][0]) and plain(r[3][1]) else None
    for a, b in itertools.combinations(rows, 2):
        if plain(a[1]) and plain(b[1]) and near(plain(a[1]), plain(b[1])) and (same(plain(a[2]), plain(b[2])) or same(home(a), home(b))):
            low, high = sorted((person[a[0]], person[b[0]]))
            person = {k: low if v == high else v for k, v in person.items()}
    return person


def found(spark, rows):
    return {r.customer_id: r.person_id for r in duplicate_profiles(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(5)
    names = [None, "", " ", "a", "b", "ab", "Ann", "an n", "Anna", " ANNA ", "Anne", "Hanna", "Hanne", "nan", "Ana", "Øyvind", "øyvinn", "aab", "aba", "baa"]
    some = lambda *values: draw.choice([None, *values])
    rows = [(i, draw.choice(names), some("x@example.com", " X@example.com", "y@example.com", ""),
             some(("Town", "1"), ("town ", "1"), ("Town", None), ("Other", "1"), ("", "2"))) for i in range(120)]
    people = expected(rows)
    assert found(spark, rows) == people and 5 < len(set(people.values())) < 110


def test_chains_and_an_address_of_very_many(spark):
    office = ("Town", "1")
    crowd = [(i, f"worker {i * 7919:08d}xx{i * 104729:09d}", "office@example.com", office) for i in range(3000)]
    chain = [(10000 + i, "a" * i + "b" * (12 - i), None, office) for i in range(13)]
    people = found(spark, crowd + chain)
    assert {people[10000 + i] for i in range(13)} == {10000} and all(people[i] == i for i in range(3000))


def test_no_profiles(spark):
    assert duplicate_profiles(spark.createDataFrame([], SCHEMA)).count() == 0
