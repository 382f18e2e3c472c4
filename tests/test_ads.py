"""Ad ranking by each key and one ad's daily series, against direct pandas versions."""

from __future__ import annotations

import pytest

from tidewater.plans import ads


@pytest.mark.parametrize("by", ["avg_qs", "latest_relevance", "campaign", "headline"])
def test_rank_ads_positions_are_a_total_order(spark, data_root, by):
    ad = spark.read.parquet(f"{data_root}/sf0.01/ad_daily.parquet")
    ranked = ads.rank_ads_frame(ad, by).toPandas().sort_values("position")
    assert list(ranked["position"]) == list(range(1, len(ranked) + 1))
    assert len(ranked) == ads.ad_quality_summary_frame(ad).count()
    if by in ads.RANK_SCORE_KEYS:
        values = list(ranked[by])
        assert values == sorted(values, reverse=True)


def test_ad_series_matches_aligned_rows(spark, data_root):
    ad = spark.read.parquet(f"{data_root}/sf0.01/ad_daily.parquet")
    aligned = ads.aligned_ad_series_frame(ad, ads.HOT_BRAND_CAMPAIGN, 1)
    one = aligned.select("ad_id").first()["ad_id"]
    want = [(r["day"], r["qs"], r["relevance"]) for r in aligned.where(aligned.ad_id == one).collect()]
    got = [(r["day"], r["qs"], r["relevance"]) for r in ads.ad_series_frame(ad, one).collect()]
    have_rows = {d for d, _, _ in got}
    assert sorted(w for w in want if w[0] in have_rows) == got
    with pytest.raises(ValueError):
        ads.rank_ads_frame(ad, "nope")


def test_ad_search_within_one_campaign(spark, data_root):
    ad = spark.read.parquet(f"{data_root}/sf0.01/ad_daily.parquet")
    everywhere = ads.ad_search_frame(ad, "gift").collect()
    one = ads.HOT_BRAND_CAMPAIGN
    within = ads.ad_search_frame(ad, "GIFT", campaign=one).collect()
    assert sorted(r["ad_id"] for r in within) == sorted(r["ad_id"] for r in everywhere if r["campaign"] == one)


def test_headline_figures_add_up_without_moving_texts_with_every_row(spark):
    a, b = [" Soft Towels ", None, "--", "Warm Stones"], [" Soft Towels ", "--", "Warm Stones", "Warm Stones "]
    rows = [(1, 7, "C", "G", a, 10, 1, 0.5), (1, 7, "C", "G", a, 10, 1, 0.5),  # delivered twice
            (2, 7, "C", "G", [x for x in a if x], 20, 3, None), (3, 7, "D", "G", b, None, None, None),
            (4, None, "C", "G", a, 5, 0, 1.0), (5, 7, "", "G", a, 99, 99, 9.0), (6, 7, "C", "G", None, 99, 99, 9.0)]
    ad_daily = spark.createDataFrame(rows, "row_id long, account_id long, campaign string, ad_group string, headlines array<string>, impressions long, clicks long, conversions double").selectExpr(
        "*", "date'2026-01-05' AS day", "'Text' AS ad_type", "array('Rest well') AS descriptions")
    found = ads.headline_performance_frame(ad_daily)
    assert {tuple(r) for r in found.collect()} == {(account, text, *figures) for text in ("Soft Towels", "Warm Stones")
                                                   for account, *figures in [(7, 2, 30, 4, 0.5, 4 / 30), (None, 1, 5, 0, 1.0, 0.0)]}
    by_row = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "=[row_id" in line]
    assert by_row and not any("headlines" in line or "campaign" in line for line in by_row)
