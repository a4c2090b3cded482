"""The tagged-key equi-join equals the literal match predicates, and never plans a nested loop."""

import contextlib
import datetime as dt
import io
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardrecon.operators.matching import match_pairs
from cardrecon.plans.matched import credit_period_pairs

PAYOUT_DDL = "settlement_id long, kind string, sale_date date, amount_minor long, unique_no string, auth_code string"
SALE_DDL = "sale_id long, kind string, sale_date date, amount_minor long, unique_no string, auth_code string"
VALID = re.compile(r"^[0-9]*[1-9][0-9]*$")


def _t(x):
    return None if x is None else x.strip(" ")


def _strip(x):
    t = _t(x)
    if t is None:
        return None
    s = t.lstrip("0")
    return s or None


def brute_force(payouts, sales, mode):
    """Evaluate the match predicate literally on every (payout, sale) pair."""
    out = Counter()
    for p in payouts:
        sid, pkind, pdate, pamt, pu, pa = p
        u = _t(pu)
        valid = u is not None and VALID.match(u) is not None
        matches = []
        for s in sales:
            s_id, skind, sdate, samt, su, sa = s
            if {"LCN": "CCN", "LDN": "CDN"}.get(pkind) != skind:
                continue
            U = valid and _strip(pu) is not None and _strip(pu) == _strip(su)
            A = u is not None and not valid and _t(pa) is not None and _t(pa) == _t(sa)
            G = pdate is not None and pdate == sdate and (pkind == "LCN" or (pamt is not None and pamt == samt))
            ok = {"fallback_guarded": U or (A and G), "all_guarded": (U or A) and G, "unguarded": U or A}[mode]
            if ok:
                matches.append(s_id)
        for m in matches or [None]:
            out[(sid, m)] += 1
    return out


uniques = st.sampled_from([None, "", "000", "0001", "1", " 001 ", "00000000000000000000000002", "2", "POS1", "X"])
auths = st.sampled_from([None, "", "000001", "000002", "1", " 000001"])
days = st.sampled_from([None, dt.date(2025, 11, 1), dt.date(2025, 11, 2)])
amounts = st.sampled_from([None, 100, 200])
payout_rows = st.lists(st.tuples(st.sampled_from(["LCN", "LDN", "XXX"]), days, amounts, uniques, auths), max_size=12)
sale_rows = st.lists(st.tuples(st.sampled_from(["CCN", "CDN"]), days, amounts, uniques, auths), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payout_rows, sale_rows, st.sampled_from(["fallback_guarded", "all_guarded", "unguarded"]))
def test_equi_join_equals_literal_predicate(spark, ps, ss, mode):
    payouts = [(i % 5, *r) for i, r in enumerate(ps)]
    sales = [(i % 7, *r) for i, r in enumerate(ss)]
    p = spark.createDataFrame(payouts, PAYOUT_DDL)
    s = spark.createDataFrame(sales, SALE_DDL)
    got = Counter(tuple(r) for r in match_pairs(p, s, mode).collect())
    assert got == brute_force(payouts, sales, mode)


def test_hand_cases(spark):
    d1, d2 = dt.date(2025, 11, 1), dt.date(2025, 11, 2)
    sales = spark.createDataFrame([(1, "CCN", d1, 100, "000123", "000777"), (2, "CCN", d1, 100, "0", "000888"),
                                   (3, "CCN", d1, 100, None, "000999")], SALE_DDL)
    payouts = spark.createDataFrame([
        (10, "LCN", d2, 100, "123", "x"),        # same valid unique number, another date
        (11, "LCN", d2, 100, "00000", "000888"),  # all zeros, same auth code, another date
        (12, "LCN", d1, 100, None, "000999"),     # no unique number, same auth code and date
    ], PAYOUT_DDL)

    def pairs(mode):
        return {(r.settlement_id, r.sale_id) for r in match_pairs(payouts, sales, mode).collect()}

    assert pairs("fallback_guarded") == {(10, 1), (11, None), (12, None)}
    assert pairs("all_guarded") == {(10, None), (11, None), (12, None)}
    assert pairs("unguarded") == {(10, 1), (11, 2), (12, None)}


def test_no_nested_loop_join(spark):
    d = dt.date(2025, 11, 1)
    p = spark.createDataFrame([(1, "LCN", d, 1, "1", "1")], PAYOUT_DDL)
    s = spark.createDataFrame([(1, "CCN", d, 1, "1", "1")], SALE_DDL)
    for mode in ("fallback_guarded", "all_guarded", "unguarded"):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            match_pairs(p, s, mode).explain()
        plan = buf.getvalue()
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_a_very_common_auth_code_keeps_every_pair(spark):
    day = dt.date(2025, 11, 5)
    sale = "sale_id long, kind string, unique_no string, auth_code string, sale_date date, amount_minor long"
    sales = spark.createDataFrame([(k, "CCN", None, "000001", day, k) for k in range(300)] * 2 + [(900, "CCN", "0077", "5", day, 1)], sale)
    lines = [(1, "000", "000001"), (1, "000", "000001"), (2, "77", "000001"), (3, "text", "8"), (4, None, "000001"), (5, "text", None)]
    payouts = spark.createDataFrame([(i, "LCN", u, a, day, day, 1) for i, u, a in lines],
                                    "settlement_id long, kind string, unique_no string, auth_code string, sale_date date, pay_date date, amount_minor long")
    got = Counter(tuple(r) for r in credit_period_pairs(payouts, sales, day, day).collect())
    assert got == Counter({**{(1, k): 4 for k in range(300)}, (2, 900): 1, (3, None): 1, (4, None): 1, (5, None): 1})
