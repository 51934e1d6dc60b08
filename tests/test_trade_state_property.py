"""The per-trade state on random joined panels equals a plain-Python reading of the rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from buyoutcf.operators.trades import trade_states

SCHEMA = (
    "PrimeKey_pbo bigint, trade_period bigint, Management string, Path_Reperf string, "
    "path_pif string, path_liq string, redelivery_elig_flag int"
)

row = st.tuples(
    st.integers(1, 3),  # trade
    st.one_of(st.none(), st.integers(0, 5)),  # period, sometimes missing
    st.sampled_from([None, "EBO"]),  # matched a redelivery record or not
    st.sampled_from(["Cure", "Mod", "N/A"]),
    st.sampled_from([None, "PIF", "N/A"]),
    st.sampled_from([None, "FC", "SSDIL", "N/A"]),
    st.sampled_from([None, 0, 1]),
)


def _expected(rows):
    out = {}
    for trade in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == trade]
        matched = [r[1] for r in mine if r[2] is not None and r[1] is not None]
        first = min(matched) if matched else None
        kept = [r for r in mine if r[1] is None or first is None or r[1] <= first]
        reperf = [r[3] for r in kept if r[2] is not None]
        if "Cure" in reperf:
            path = "Cure"
        elif "Mod" in reperf:
            path = "Mod"
        elif any(r[4] == "PIF" for r in kept):
            path = "PIF"
        elif any(r[5] == "FC" for r in kept):
            path = "FC"
        elif any(r[5] == "SSDIL" for r in kept):
            path = "SSDIL"
        else:
            path = "PENDING"
        periods = [r[1] for r in kept if r[1] is not None]
        eligible = [r[1] for r in kept if r[1] is not None and r[6] == 1]
        out[trade] = (
            first,
            any(r[2] is not None for r in kept),
            path,
            max(periods) if periods else None,
            min(eligible) if eligible else None,
        )
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(row, min_size=1, max_size=14))
def test_trade_state_matches_rules(spark, rows):
    # Path_Reperf only exists on matched rows
    rows = [r[:3] + ((r[3] if r[2] is not None else None),) + r[4:] for r in rows]
    got = trade_states(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {
        r.PrimeKey_pbo: (
            r.first_redelivery_period, r.has_redelivery, r.path_final, r.terminal_period, r.pending_eligible_period
        )
        for r in got
    } == _expected(rows)
