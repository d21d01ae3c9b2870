"""Operators equal plain-Python brute force on random small inputs with NULLs and repeats."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sellerkpi.operators import cogs, keywords, tokens

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
ID = st.one_of(st.none(), st.integers(1, 5))

token_rows = st.lists(st.tuples(
    st.integers(1, 30), ID, st.sampled_from(["t", None]),
    st.sampled_from(["EU", "NA", "FE", " EU", "eu", None]), st.sampled_from([True, False, None])),
    max_size=25)


@SETTINGS
@given(rows=token_rows)
def test_status_counts_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "token_id bigint, client_id bigint, auth_token string, "
                                     "region string, status boolean")
    got = {r["status"]: tuple(r)[1:] for r in tokens.status_counts(df).collect()}
    for status in (True, False):
        mine = [r for r in rows if r[4] is status]
        if not mine:
            assert got[status] == (None,) * 8
            continue
        pairs = {(r[1], r[3]) for r in mine}
        want = (
            sum(r[2] is not None for r in mine),
            sum(r[3] == "EU" for r in mine), sum(r[3] == "NA" for r in mine),
            sum(r[3] == "FE" for r in mine),
            sum(c is not None for c, _ in pairs),
            sum(g == "EU" for _, g in pairs), sum(g == "NA" for _, g in pairs),
            sum(g == "FE" for _, g in pairs),
        )
        assert got[status] == want


products = st.lists(st.tuples(st.integers(1, 12), ID), max_size=12,
                    unique_by=lambda r: r[0])
phrases = st.lists(st.tuples(st.integers(1, 15), st.one_of(st.none(), st.integers(1, 6))),
                   max_size=30)


@SETTINGS
@given(prods=products, kws=phrases)
def test_keywords_per_client_brute_force(spark, prods, kws):
    p = spark.createDataFrame(prods, "product_id bigint, client_id bigint")
    k = spark.createDataFrame(kws, "product_id bigint, phrase_id bigint")
    got = {r["client_id"]: r["keywords"] for r in keywords.keywords_per_client(p, k).collect()}
    owner = dict(prods)
    want = {client: set() for _, client in prods}
    for product, phrase in kws:
        if product in owner and phrase is not None:
            want[owner[product]].add(phrase)
    assert got == {c: len(s) for c, s in want.items()}
    avg = keywords.avg_keyword(p, k).first()[0]
    if want:
        assert avg == pytest.approx(sum(len(s) for s in want.values()) / len(want))
    else:
        assert avg is None


listing_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(1, 8)), st.sampled_from([0.0, 2.0, None]),
    st.sampled_from([0.0, 1.0, None]), st.sampled_from([True, False, None])), max_size=30)
token_map = st.lists(st.tuples(st.integers(1, 8), ID), max_size=10)
sub_rows = st.lists(st.tuples(ID, st.sampled_from(["Gold", "Free", "freemium", None])),
                    max_size=8)
sale_rows = st.lists(st.tuples(ID, st.sampled_from([1, 2]), st.sampled_from([1.0, 0.0, None])),
                     min_size=1, max_size=10)


@SETTINGS
@given(lst=listing_rows, tok=token_map, subs=sub_rows, sales=sale_rows)
def test_cogs_adoption_brute_force(spark, lst, tok, subs, sales):
    l_df = spark.createDataFrame(
        [(t, "A", pc, sc, a) for t, pc, sc, a in lst],
        "token_id bigint, asin string, product_cost double, shipping_cost double, "
        "is_active boolean")
    t_df = spark.createDataFrame(tok, "token_id bigint, client_id bigint")
    s_df = spark.createDataFrame(subs, "client_id bigint, plan_id string")
    m_df = spark.createDataFrame(
        [(c, dt.date(2024, m, 1), g) for c, m, g in sales],
        "client_id bigint, purchase_month date, gross_sales double")
    got = cogs.cogs_adoption(l_df, t_df, m_df, s_df).first()[0]

    latest = max(m for _, m, _ in sales)
    sellers = {c for c, m, g in sales if m == latest and g is not None and g > 0}
    paid = {c for c, p in subs if p is not None and "Free" not in p}
    clients = {c for c in sellers & paid if c is not None}
    good_tokens = {t for t, c in tok if c in clients}
    rows = [r for r in lst if r[3] is True and r[0] in good_tokens]

    def cost(pc, sc):
        return 0.0 if pc is None or sc is None else pc + sc

    if not rows:
        assert got is None
    else:
        assert got == pytest.approx(sum(cost(r[1], r[2]) > 0 for r in rows) / len(rows))


def test_profile_counts_by_client_brute_force(spark):
    from sellerkpi.operators.adoption import client_counts
    # Made-up rows with a NULL client on every side.
    subs = [(1, "Gold"), (1, "Gold"), (None, "Gold"), (2, "Free"), (3, None)]
    accts = [(1, True), (1, True), (2, True), (None, True), (3, False)]
    notes = [(1, 0, 0, 0), (1, None, 0, 0), (None, 1, 0, 0)]
    got = {r["client_id"]: tuple(r)[2:] for r in client_counts(
        spark.createDataFrame(subs, "client_id bigint, plan_id string"),
        spark.createDataFrame(accts, "client_id bigint, profits_started boolean"),
        spark.createDataFrame(notes, "client_id bigint, daily int, weekly int, monthly int"),
    ).collect()}
    assert got[1] == (2, 2, 2, 1)
    assert got[None] == (1, 0, 1, 1)
    assert got[2] == (0, 1, 0, 0)
    # Client 3 has only an unpaid (NULL) plan and an account that has not started.
    assert set(got) == {1, 2, None}
