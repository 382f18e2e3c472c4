"""Campaign name variants against a direct pandas grouping."""

from __future__ import annotations

from tidewater.plans import quality


def test_campaign_name_variants_match_pandas(spark, data_root):
    ad = spark.read.parquet(f"{data_root}/sf0.01/ad_daily.parquet").select("account_id", "campaign")
    pdf = ad.toPandas()
    pdf["normalized"] = pdf["campaign"].str.strip(" ").str.lower()
    expected = {}
    for (acct, norm), g in pdf.groupby(["account_id", "normalized"]):
        counts = g["campaign"].value_counts()
        if len(counts) > 1:
            names = sorted(counts.index)
            expected[(acct, norm)] = (names, [int(counts[n]) for n in names])
    got = {(r["account_id"], r["normalized"]): (list(r["campaigns"]), list(r["rows"]))
           for r in quality.campaign_name_variants(spark, f"{data_root}/sf0.01").collect()}
    assert got == expected
    assert got, "the test tables hold campaigns with trailing blanks"


def test_odd_rows(spark):
    # Made-up rows: one campaign stored three ways, one stored once.
    df = spark.createDataFrame([(1, "Spa"), (1, "Spa  "), (1, "SPA"), (1, "Spa"), (1, "Other"), (2, "Spa")],
                               "account_id long, campaign string")
    got = [tuple(r) for r in quality.campaign_name_variants_frame(df).collect()]
    assert got == [(1, "spa", 3, ["SPA", "Spa", "Spa  "], [1, 2, 1])]
