"""Accounts linked by shared contacts, and the groups that chains of links form."""

import random

from campusdw.operators.components import smallest_connected
from campusdw.plans.accounts import linked_groups


def test_groups_equal_those_merged_one_link_at_a_time(spark):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1100)]
    links += [(2000, i) for i in range(2001, 2200)] + [(5, 5), (7000, 7000)]
    group = {node: node for link in links for node in link}
    for one, other in links:
        low, high = sorted((group[one], group[other]))
        group = {node: low if root == high else root for node, root in group.items()}
    linked = {node for one, other in links if one != other for node in (one, other)}
    found = smallest_connected(spark.createDataFrame(links, "node long, to long")).collect()
    assert sorted((r.node, r.root) for r in found) == sorted((node, group[node]) for node in linked)
    assert smallest_connected(spark.createDataFrame([], "node long, to long")).count() == 0


def test_contacts_link_accounts_over_sites_and_days(spark):
    # Phones, addresses and numbers are made up for the test.
    rows = [(9, "webA", "+86 13812345678", None, " "), (4, "webB", "138-1234-5678", " Ann@Example.test", None),
            (4, "webB", None, None, "777"), (7, "webA", None, "ann@example.TEST ", None), (2, "webC", "1", "", "777 "),
            (2, "webA", "12345", "", None), (3, "webA", "12345", "", " "), (4, "webA", None, "É@x", None), (5, "webA", None, "é@x", None)]
    members = spark.createDataFrame(rows * 2, "uid long, dn string, phone string, email string, qq string")
    found = {tuple(row) for row in linked_groups(members).collect()}
    assert found == {(uid, site, 2, "webC", 4) for uid, site in [(9, "webA"), (4, "webB"), (7, "webA"), (2, "webC")]}
