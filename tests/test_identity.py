"""People found by their email addresses, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from keyfold.plans import identity_jobs

from test_plans import exchanges, plan


def close(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) - len(a) == 1
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) < 2 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]


def people(rows) -> dict[str, tuple[str, int]]:
    lower = {c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    by_address, person = {}, {user: user for user, _ in rows}
    for user, email in rows:
        address = "".join(lower.get(c, c) for c in (email or "").strip(" "))
        if address:
            by_address.setdefault(address, set()).add(user)

    def root(user):
        while person[user] != user:
            user = person[user]
        return user

    def join(users):
        first = min(map(root, users))
        for user in users:
            person[root(user)] = first

    found = sorted(by_address)
    for i, a in enumerate(found):
        join(by_address[a])
        for b in found[:i]:
            if abs(len(a) - len(b)) < 2 and close(a, b):
                join(by_address[a] | by_address[b])
    roots = {user: root(user) for user in person}
    return {user: (r, list(roots.values()).count(r)) for user, r in roots.items()}


def test_people_of_made_up_addresses(spark):
    rng = random.Random(6)
    rows = [(f"u{i:03d}", "".join(rng.choices("abcd\u00e9\U0001F600", k=rng.randrange(1, 8)))) for i in range(150)]
    rows += [("u900", None), ("u901", "  "), ("u902", " ABCD "), ("u902", "x"), ("u903", "xy"), ("u903", "xy"), ("u904", None)]
    got = identity_jobs.person_of_each_user(spark.createDataFrame(rows, "user_id string, email string").repartition(3)).collect()
    assert {r.user_id: (r.person_id, r.n_users) for r in got} == people(rows) and len(got) == len({user for user, _ in rows})


@pytest.mark.parametrize("dataset", ["sf0001", "odd_root"])
def test_people_of_the_table(spark, request, dataset):
    emails = spark.read.parquet(f"{request.getfixturevalue(dataset)}/user_emails.parquet")
    got = {r.user_id: (r.person_id, r.n_users) for r in identity_jobs.person_of_each_user(emails).collect()}
    assert got == people([(r.user_id, r.email) for r in emails.collect()])


def test_texts_of_addresses_are_shuffled_and_sorted_once_and_not_gathered(spark):
    rows = [("abcd",), ("abdc",), ("abcx",), ("abc",), ("ab",), ("zz",), ("z",), ("y",), ("\u00e9",), ("qwert",), ("wqetr",)]
    links = identity_jobs.close_addresses(spark.createDataFrame(rows, "address string"))
    planned = plan(links)
    found = {frozenset(x) for x in links.collect()}
    assert all(close(*x) for x in found)
    assert {x for pair in found for x in pair} == {"abcd", "abdc", "abcx", "abc", "ab", "zz", "z", "y", "\u00e9"}
    assert "collect_set" not in planned and exchanges(planned) == 1 and planned.count("Sort [") == 1
