"""Endpoint discovery, field audit and packing on planted pages, or against direct Python versions of the same rules."""

from __future__ import annotations

import json
import re

import pytest

from tidewater.plans import audits

# A made-up page for the test, with every endpoint form, '&amp;', newlines and hidden fields.
PLANTED = """<html>
<head><meta name="csrf-token" content="abc"><meta property="og:title" content="x">
<meta name="session_ref" content="eyJhbGciOi.eyJzdWIiOi.c2lnbmF0dXJl"></head>
<body><a href="/v2/bookings/list?page=1&amp;on_page=10">list</a>
<script>fetch("/api/v2/clients?id=1", {method: 'post'}); fetch('/v2/bookings/list?page=1&on_page=10');
var x = new XMLHttpRequest(); x.open("put", "https://h.example/v2/Invoices/7");
axios.delete('/v2/promotions/9'); $.post('/v2/services/create'); $.ajax({type: "PATCH", url: '/v2/x/y'});
$.get({url: "/v2/z"}); GET   "/V2/upper/case"
</script>
<form method="post" action="/v2/forms/send"><input type="hidden" name="user_id" value="123e4567-e89b-12d3-a456-426614174000">
<input type="HIDDEN" name="plain" value="ok"><input type="text" name="token" value="visible">
<input type='hidden' name='card' value='%s'></form>
<section>one</section><section class="a">two two</section>
</body></html>""" % ("7" * 64)

LIST = "/v2/bookings/list?page=1&on_page=10"
# What the planted page holds: form, where the reference begins, method, path.
REFERENCES = [
    (1, '<a href="/v2/bookings', "GET", LIST),
    (1, '<form method="post"', "POST", "/v2/forms/send"),
    (2, 'fetch("/api', "POST", "/v2/clients?id=1"),
    (2, "fetch('/v2", "GET", LIST),
    (3, '.open("put"', "PUT", "/v2/Invoices/7"),
    (4, "axios.delete", "DELETE", "/v2/promotions/9"),
    (5, "$.post", "POST", "/v2/services/create"),
    (5, "$.ajax", "PATCH", "/v2/x/y"),
    (5, "$.get", "GET", "/v2/z"),
    (6, "GET   ", "GET", "/V2/upper/case"),
]


@pytest.fixture
def planted(spark):
    return spark.createDataFrame([(1, PLANTED), (2, "no endpoints\nhere")], "page_id long, html string")


def best_fit(sizes, capacity):
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    bins, room = {}, []
    for i in order:
        fits = [(r, b) for b, r in enumerate(room) if r >= sizes[i]]
        if fits:
            r, b = min(fits)
            room[b] -= sizes[i]
        else:
            room.append(capacity - sizes[i])
            b = len(room) - 1
        bins[i] = b + 1
    return [bins[i] for i in range(len(sizes))]


def json_paths(doc, path="profile"):
    out = []
    items = doc.items() if isinstance(doc, dict) else enumerate(doc) if isinstance(doc, list) else []
    for k, v in items:
        p = f"{path}.{k}"
        out.append((str(k), p))
        out += json_paths(v, p)
    return out


def test_json_key_audit_matches_direct_walk(spark, data_root):
    patrons = spark.read.parquet(f"{data_root}/sf0.01/patrons.parquet")
    expected = set()
    for r in patrons.select("id", "profile_json").collect():
        try:
            doc = json.loads(r["profile_json"]) if r["profile_json"] is not None else None
        except ValueError:
            doc = None
        if doc is None:
            continue
        expected |= {(r["id"], p) for k, p in json_paths(doc) if "token" in k.lower()}
    got = {tuple(r) for r in audits.json_key_audit_frame(spark, patrons).collect()}
    assert got == expected


def test_json_key_audit_walks_deep_documents(spark):
    # A made-up profile nested 150 levels deep, with a token key at the bottom.
    doc = "1"
    for i in range(150):
        doc = '{"k%d": %s}' % (i, doc)
    doc = doc.replace('"k0"', '"api_token"')
    patrons = spark.createDataFrame([(1, doc), (2, None), (3, "{not json")], "id long, profile_json string")
    got = audits.json_key_audit_frame(spark, patrons).collect()
    assert len(got) == 1 and got[0]["path"].endswith(".api_token") and got[0]["path"].count(".") == 150
