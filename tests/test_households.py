"""Households against a plain union-find."""

import re

import pytest

from tableprep.operators.households import households
from tableprep.plans.contacts import contact_households


def _expected(rows):
    parent = {}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for id, phone in rows:
        parent.setdefault(id, id)
        digits = re.sub("[^0-9]", "", phone or "")
        if len(digits) >= 10:
            a, b = root(id), root(seen.setdefault(digits[-10:], id))
            parent[max(a, b)] = min(a, b)
    members = [root(x) for x in parent]
    return sorted((x, root(x), members.count(root(x))) for x in parent)


def _got(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_contacts(spark, data_root, part):
    rows = [(r.id, r.phone_number) for r in spark.read.parquet(f"{data_root}/{part}/contacts.parquet").collect()]
    assert _got(contact_households(spark, f"{data_root}/{part}")) == _expected(rows)


def test_long_chain_and_crowded_phone(spark):
    # Made-up numbers: ids 1 to 200 form a chain, in mixed order, and 3000 ids share one phone.
    chain = [(i * 37 % 200 + 1, f"55501{(i * 37 % 200 + k):05d}") for i in range(200) for k in (0, 1)]
    crowd = [(10_000 + i, "+1 (555) 999-0000") for i in range(3000)]
    rows = [*chain, *crowd, (5, None), (-7, "123"), (-7, ""), (-8, "\u0661" * 12)]
    assert _got(households(spark.createDataFrame(rows, "id long, phone_number string"))) == _expected(rows)


def test_no_contacts(spark):
    assert _got(households(spark.createDataFrame([], "id long, phone_number string"))) == []
