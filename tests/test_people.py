"""Customers matched to people, against a comparison of all pairs.  All names are made up."""

import datetime as dt
import random

from larkspur.operators.components import linked_groups
from larkspur.plans.people import match_customers


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _groups(members, links):
    root = {m: m for m in members}
    for _ in members:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_long_chains_and_stars_become_groups(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1, 30)] + [(500, 400), (400, 500), (3, 3)]
    got = {r.member: r.smallest for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _groups({m for link in links for m in link}, links)
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    days = [dt.date(1980, 1, 1), dt.date(1990, 2, 2), None]
    people, births = [], []
    for i in range(160):
        first, last = rng.choice(["Ana", "Anna", "Jo", "Zoë", "Maximilian", " ", None]), rng.choice(["Li", "Lee", "O  Neil", "Oneil", "Schmidt", "Schmitt"])
        if rng.random() < 0.4:
            at = rng.randrange(len(last))
            last = last[:at] + rng.choice(["", "x", "q é"]) + last[at + rng.choice([0, 1]) :]
        people.append((i, f"C{i}", first, last))
        births.append((f"C{i}", rng.choice(days)))
    people += [(None, "C1", "Ana", "Li"), people[3]]
    births += [births[5], ("C9", days[0]), ("C9", days[1])]

    def name(first, last):
        parts = [" ".join((part or "").lower().split()) for part in (first, last)]
        return " ".join(parts) if all(parts) else None

    names = {i: name(first, last) for i, _, first, last in people if i is not None}
    born = {i: {day for key, day in births if key == f"C{i}" and day} for i in names}
    links = [(a, b) for a in names for b in names if a < b and names[a] and names[b] and born[a] & born[b] and _edits(names[a], names[b]) <= 2]
    root = _groups(names, links)
    customers = spark.createDataFrame(people, "cst_id long, cst_key string, cst_firstname string, cst_lastname string")
    got = match_customers(customers, spark.createDataFrame(births, "cid string, bdate date")).collect()
    assert sorted(map(tuple, got)) == sorted((i, root[i], list(root.values()).count(root[i])) for i in names)
