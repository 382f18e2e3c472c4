"""Client groups, settings histories and response times on small hand-made rows."""

from __future__ import annotations

import datetime

from tidewater.plans import clients


def test_client_groups_follow_chains(spark):
    rows = [(i, f"c{i}@x.example", None) for i in range(1, 41)]  # made-up clients, chained by phones below
    rows += [(100 + i, f" C{i}@X.example ", f"555-000-{i + 1:04d}") for i in range(1, 41)]
    rows += [(200 + i, "", f"(555) 000 {i:04d}") for i in range(1, 41)]
    rows += [(300 + i, f"c{i}@x.example", f"555000{i:04d}") for i in range(1, 41)]
    rows += [(900, None, None), (901, "", "12"), (902, " ", "12")]
    got = {r["id"]: (r["master_id"], r["group_size"]) for r in
           clients.client_master_ids_frame(spark.createDataFrame(rows, "id long, email string, phone string")).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == (i, 1) for i in (900, 901, 902))
    assert {v for k, v in got.items() if k < 900} == {(1, 160)}
