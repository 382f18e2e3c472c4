"""Text helpers shared by the ad, booking and page jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relevance words of the ad report and their scores.
RELEVANCE_SCORES = {"Below average": 1, "Average": 2, "Above average": 3}

# A leading decimal number, as a number parser reads the start of a text.
LEADING_NUMBER = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def or_empty(x) -> Column:
    return F.coalesce(_c(x), F.lit(""))


def ad_id(campaign="campaign", ad_group="ad_group", ad_type="ad_type",
          headlines="headlines", descriptions="descriptions") -> Column:
    """Ad identity: campaign, group, type, first headline and first description joined by ' > '.

    Each part is taken as stored, with NULL or an absent list element as ''.
    """
    return F.concat_ws(
        " > ", or_empty(campaign), or_empty(ad_group), or_empty(ad_type),
        or_empty(F.try_element_at(_c(headlines), F.lit(1))),
        or_empty(F.try_element_at(_c(descriptions), F.lit(1))))


def valid_ad_row() -> Column:
    """Report rows that name a campaign, an ad group and a day."""
    return ((F.col("campaign") != "") & (F.col("ad_group") != "") & F.col("day").isNotNull()
            & F.col("campaign").isNotNull() & F.col("ad_group").isNotNull())


def leading_number(x) -> Column:
    """The leading decimal number of a text as a double; NULL when there is none."""
    s = F.regexp_extract(_c(x), LEADING_NUMBER, 1)
    return F.when(s != "", s.try_cast("double"))


def relevance_score(x) -> Column:
    """1, 2, 3 for Below average, Average, Above average; NULL otherwise."""
    c = _c(x)
    expr = None
    for word, score in RELEVANCE_SCORES.items():
        expr = F.when(c == word, F.lit(score)) if expr is None else expr.when(c == word, F.lit(score))
    return expr


def creative_parts(x) -> Column:
    """List elements that carry text: no NULL, no '' and nothing that trims to '--'."""
    return F.filter(_c(x), lambda e: e.isNotNull() & (e != "") & (F.trim(e) != "--"))
