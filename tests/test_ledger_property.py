"""The vectorised ledger replay equals posting rows one by one, for random
ledgers split into random Arrow-sized batches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.operators.ledger import replay_partition

rows = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]),
                          st.one_of(st.none(), st.integers(-5_000, 5_000)),
                          st.sampled_from(["Success", "Success", "Success", "Pending", "Failed"])),
                min_size=1, max_size=400)


def one_by_one(data, opening, floor):
    out, current, balance = [], None, 0
    for cust, delta, status in data:
        if cust != current:
            current, balance = cust, opening[cust]
        if status == "Success" and delta is not None:
            if balance + delta < floor[cust]:
                status = "Failed"
            else:
                balance += delta
        out.append((status, balance))
    return out


@settings(max_examples=150, deadline=None)
@given(rows, st.integers(1, 50), st.integers(-2_000, 2_000))
def test_vectorised_equals_one_by_one(data, batch, base):
    data = sorted(data, key=lambda r: r[0])
    opening = {"A": base, "B": base + 700, "C": 0}
    floor = {"A": 0, "B": 500, "C": -1_000}
    pdf = pd.DataFrame({
        "transaction_id": [str(i) for i in range(len(data))],
        "customer_id": [r[0] for r in data],
        "status": [r[2] for r in data],
        "delta": [np.nan if r[1] is None else float(r[1]) for r in data],
        "opening": [opening[r[0]] for r in data],
        "floor": [floor[r[0]] for r in data],
    })
    batches = [pdf.iloc[i:i + batch] for i in range(0, len(pdf), batch)]
    got = pd.concat(list(replay_partition(iter(batches))))
    assert list(zip(got["status"], got["balance_cents"])) == one_by_one(data, opening, floor)
