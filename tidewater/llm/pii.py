"""Personal data in texts, found by patterns and weighed by labelers that nobody has to supervise.

Everything here is built from DataFrame functions. The patterns mark candidate
spans; format, gazetteer and context labelers vote on each; expectation
maximisation learns from the counts of vote combinations how far each labeler
can be trusted; and a classifier fitted on the resulting chances decides which
of the weaker candidates are personal data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.staging import computed_once
from tidewater.sources.tables import read_table

#: Patterns of the strict kinds, which are personal data whenever their checks hold. Possessive
#: repeats and the look behind keep long runs of one character from being searched again and again.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Patterns of candidates that need the labelers' word.
WEAK = {
    "secret": r"(?<![A-Za-z0-9_])[A-Za-z_]{3,}+ ?[=:] ?[\"']?[A-Za-z0-9_/+-]{12,}+[\"']?",
    "number": r"(?<![+0-9A-Za-z.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z-])",
}

#: Gazetteers: words that name a credential, and words that stand before a telephone number.
SECRET_WORDS = ("token", "password", "passwd", "secret", "api_key", "apikey", "access_key", "auth", "pwd", "key")
PHONE_WORDS = ("phone", "tel", "call", "mobile", "fax", "cell", "contact")

CONTEXT_CHARS = 30
LABELERS = ("format", "gazetteer", "context")
#: Spans that a labeler's starting reliability counts for.
PRIOR_SPANS = 20.0
SHAPES = ("kind", "digits", "length")
SPAN = "array<struct<kind:string,start:bigint,end:bigint,text:string,before:string>>"


def _luhn(digits: Column) -> Column:
    """Whether digits pass the Luhn check: every second one from the right counts double, less nine above nine."""
    places = F.filter(F.split(F.reverse(digits), ""), lambda x: x != "")
    doubled = F.transform(places, lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise((2 * x.cast("int")) % 9 + F.when(x == "9", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    """The checks that a match of a strict kind has to pass."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= F.when(F.ltrim(p, F.lit("0")) <= "255", 3).otherwise(2))
    if kind == "card":
        return F.length(digits).between(13, 19) & _luhn(F.when(F.length(digits).between(13, 19), digits).otherwise("0"))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    raise ValueError(f"no check for {kind}")


def _checked(kind: str, spans: Column) -> Column:
    return spans if kind == "email" else F.filter(spans, lambda x: _valid(kind, x["text"]))


def _matches(kind: str, pattern: str, source: str) -> Column:
    """All matches of a pattern, left to right, with their places in code points.

    The pieces between matches and the matches alternate, so running lengths give the places.
    """
    pieces, found = F.col(f"{source}.pieces"), F.col(f"{source}.found")
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["piece"])
        end = start + F.length(x["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["match"].alias("text"),
                        F.lower(F.right(x["piece"], F.lit(CONTEXT_CHARS))).alias("before"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(pieces, 1, F.size(found)), found, lambda p, m: F.struct(p.alias("piece"), m.alias("match")))
    return F.aggregate(pairs, state, add, lambda acc: acc["spans"])


def with_candidates(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, the text, and for each kind the array of its matches; strict kinds are checked already."""
    patterns = STRICT | WEAK
    text, columns = F.col("text"), [*keep, "text"] if "text" not in keep else keep
    nothing = F.struct(F.array().cast("array<string>").alias("pieces"), F.array().cast("array<string>").alias("found"))
    # Most texts lack a character that every match needs; they are spared the patterns.
    needs = {"email": text.contains("@"), "phone": text.contains("+"), "secret": text.contains("=") | text.contains(":")}
    marked = computed_once(docs, columns, {"_digit": text.rlike("[0-9]")})
    cut = computed_once(marked, columns, {
        f"_{kind}": F.when(needs.get(kind, F.lit(True)) & (F.col("_digit") | F.lit(kind in ("email", "secret"))),
                           F.struct(F.split(text, p, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("found"))).otherwise(nothing)
        for kind, p in patterns.items()})
    spans = {kind: F.when(F.size(f"_{kind}.found") > 0, _matches(kind, p, f"_{kind}")).otherwise(F.array().cast(SPAN))
             for kind, p in patterns.items()}
    strict = {k: _checked(k, s) for k, s in spans.items() if k in STRICT}
    weak = {k: s for k, s in spans.items() if k in WEAK}
    return computed_once(cut, columns, {f"_{k}": s for k, s in (strict | weak).items()})


def _any_word(text: Column, words: Sequence[str]) -> Column:
    return text.rlike("(?<![a-z])(?:" + "|".join(words) + ")(?![a-z])")


def votes(span: Column) -> Column:
    """One digit per labeler: 2 for personal data, 1 against, 0 for no opinion.

    The format labeler looks at the mix of letters and digits, the gazetteer
    labeler for words known to name such data, the context labeler at what
    stands before the span.
    """
    text, before, kind = F.lower(span["text"]), span["before"], span["kind"]
    digits = F.length(F.regexp_replace(text, "[^0-9]", ""))
    strict = kind.isin(*STRICT)
    form = F.when(strict, 2).when(kind == "secret", F.when(digits >= 4, 2).otherwise(1)).otherwise(F.when(digits.between(9, 12), 2).otherwise(1))
    words = (F.when(kind == "secret", F.when(_any_word(text, SECRET_WORDS), 2).otherwise(1))
             .when(kind == "email", F.when(text.rlike(r"\.(?:com|org|net|edu|gov|info|io|[a-z]{2})$"), 2).otherwise(0)).otherwise(0))
    near = (F.when(kind.isin("phone", "number"), F.when(_any_word(before, PHONE_WORDS), 2).otherwise(F.when(kind == "phone", 0).otherwise(1)))
            .when(before.rlike("[a-z0-9]$"), 1).when(before.rlike(r"(?:^|[\s(\"'<:=])$"), 2).otherwise(0))
    return F.concat(*[x.cast("string") for x in (form, words, near)])


def shape(span: Column) -> Column:
    """What the classifier sees of a span: its kind, its share of digits in fifths, and its length in steps of eight."""
    size = F.length(span["text"])
    share = F.floor(5 * F.length(F.regexp_replace(span["text"], "[^0-9]", "")) / size)
    return F.array(span["kind"], share.cast("string"), F.least(F.floor(size / 8), F.lit(6)).cast("string"))


def estimate(counts: Sequence[Row], rounds: int = 50) -> dict[tuple[str, str], float]:
    """For each kind and vote combination, the chance that such a span is personal data.

    ``counts`` has one row per combination (``kind``, ``votes``, ``n``), so its
    ``counts`` has one row per combination (``kind``, ``votes``, ``n``), so its
    size depends on the number of labelers only. Spans of strict kinds passed
    their checks and count as certain. For the others, expectation maximisation
    starts from the shares of votes and alternates between the chances of spans
    and the reliabilities of labelers given those chances; each labeler starts
    as one that is right in four of five votes.
    """
    chance = {(r.kind, r.votes): 1.0 if r.kind in STRICT else (1 + r.votes.count("2")) / (5 - r.votes.count("0")) for r in counts}
    for _ in range(rounds):
        total = {True: 1.0, False: 1.0}
        seen = {(labeler, vote, truth): PRIOR_SPANS * (0.8 if (vote == "2") == truth else 0.2)
                for labeler in range(len(LABELERS)) for vote in "12" for truth in (True, False)}
        for r in counts:
            for truth in (True, False):
                weight = r.n * (chance[r.kind, r.votes] if truth else 1 - chance[r.kind, r.votes])
                total[truth] += weight if r.kind in WEAK else 0
                for labeler, vote in enumerate(r.votes):
                    if vote != "0":
                        seen[labeler, vote, truth] += weight
        for r in counts:
            if r.kind in WEAK:
                odds = math.log(total[True] / total[False])
                for labeler, vote in enumerate(r.votes):
                    if vote != "0":
                        right, wrong = (seen[labeler, vote, t] / (seen[labeler, "1", t] + seen[labeler, "2", t]) for t in (True, False))
                        odds += math.log(right / wrong)
                chance[r.kind, r.votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def fit(docs: DataFrame) -> dict[tuple[int, str], float]:
    """Weights of the span classifier, learned from the candidates of ``docs``.

    The chances that :func:`estimate` gives to spans are its soft labels; each
    value of :func:`shape` gets the logarithm of its odds among them. Only the
    counts of vote and shape combinations leave Spark, at most a few thousand.
    """
    candidates = with_candidates(docs.select("text"), ["text"])
    spans = candidates.select(F.explode(F.concat(*[F.col(f"_{k}") for k in STRICT | WEAK])).alias("span"))
    counts = (spans.select(F.col("span.kind").alias("kind"), votes(F.col("span")).alias("votes"), shape(F.col("span")).alias("shape"))
              .groupBy("kind", "votes", "shape").agg(F.count("*").alias("n")).collect())
    by_votes: dict[tuple[str, str], int] = {}
    for r in counts:
        by_votes[r.kind, r.votes] = by_votes.get((r.kind, r.votes), 0) + r.n
    chance = estimate([Row(kind=k, votes=v, n=n) for (k, v), n in by_votes.items()])
    sure = sum(r.n * chance[r.kind, r.votes] for r in counts)
    rate = (sure + 0.5) / (sum(r.n for r in counts) + 1)
    yes: dict[tuple[int, str], float] = {}
    no: dict[tuple[int, str], float] = {}
    for r in counts:
        for key in [*enumerate(r["shape"]), *((len(SHAPES) + i, v) for i, v in enumerate(r.votes))]:
            # A value starts with one span of the usual odds, so rare values say little.
            yes[key] = yes.get(key, rate) + r.n * chance[r.kind, r.votes]
            no[key] = no.get(key, 1 - rate) + r.n * (1 - chance[r.kind, r.votes])
    base = math.log(rate / (1 - rate))
    return {(-1, ""): base} | {key: math.log(yes[key] / no[key]) - base for key in yes}


def _odds(span: Column, weights: dict[tuple[int, str], float]) -> Column:
    total = F.lit(weights.get((-1, ""), 0.0))
    seen = [shape(span)[i] for i in range(len(SHAPES))] + [F.substring(votes(span), i + 1, 1) for i in range(len(LABELERS))]
    for i, column in enumerate(seen):
        choice = F.lit(0.0)
        for value, weight in ((v, w) for (k, v), w in weights.items() if k == i):
            choice = F.when(column == value, weight).otherwise(choice)
        total = total + choice
    return total


def with_spans(docs: DataFrame, keep: Sequence[str], weights: dict[tuple[int, str], float]) -> DataFrame:
    """``keep`` columns and the arrays ``_email``, ``_ip``, ``_card``, ``_phone`` and ``_added`` of found spans.

    ``_added`` holds the weaker candidates that the classifier accepts and that touch no strict span.
    """
    found = with_candidates(docs, keep)
    strict = F.concat(*[F.col(f"_{k}") for k in STRICT])
    weak = F.concat(*[F.col(f"_{k}") for k in WEAK])
    alone = F.filter(weak, lambda x: ~F.exists(strict, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))
    return found.withColumn("_added", F.when(F.size(weak) > 0, F.filter(alone, lambda x: _odds(x, weights) > 0)).otherwise(F.array().cast(SPAN)))


def _written(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): counts of the strict kinds, a digest of their spans, and all spans.

    ``spans`` lists ``kind:start:end`` in code points, strict kinds first, end
    exclusive. Null and empty texts have none.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = with_spans(docs, ["doc_id", "text"], fit(docs))
    base = F.concat(*[F.col(f"_{k}") for k in STRICT])
    return found.select("doc_id", *[F.size(f"_{k}").cast("long").alias(f"n_{k}") for k in STRICT],
                        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.concat(base, F.col("_added"))).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span replaced by its kind in angle brackets; ``n_chars`` follows the text.

    All rows and columns are kept. Where spans of two kinds overlap, the one that begins first covers both.
    """
    inside = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = with_spans(inside, ["row", "text"], fit(inside))
    spans = F.array_sort(F.transform(F.concat(*[F.col(f"_{k}") for k in STRICT], F.col("_added")),
                                     lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(acc: Column, x: Column) -> Column:
        text = F.substring(F.col("text"), (acc["at"] + 1).cast("int"), F.greatest(x["start"] - acc["at"], F.lit(0)).cast("int"))
        fresh = x["start"] >= acc["at"]
        return F.struct(F.greatest(acc["at"], x["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["parts"], F.array(text, F.concat(F.lit("<"), x["kind"], F.lit(">"))))).otherwise(acc["parts"]).alias("parts"))

    masked = F.aggregate(spans, start, cut, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(F.col("text"), (acc["at"] + 1).cast("int"), F.length("text"))))
    found = computed_once(found.withColumn("_n", F.size(spans)), ["row"], {"masked": F.when(F.col("_n") > 0, masked).otherwise(F.col("row.text"))})
    columns = [F.col("masked").alias(c) if c == "text" else F.when(F.col("masked") != F.col("row.text"), F.length("masked").cast("long"))
               .otherwise(F.col(f"row.`{c}`")).alias(c) if c == "n_chars" else F.col(f"row.`{c}`") for c in docs.columns]
    return found.select(*columns)


def corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
