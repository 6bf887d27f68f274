"""Personal data in texts: labelers vote on candidate spans, and a classifier learns from the votes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.text import stored

KINDS = ["email", "ip", "card", "phone"]
# Each pattern starts where a longer match could not: long runs without a match take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser forms, which only count if the votes and the classifier say so.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
# Cheap conditions without which a text holds no match.
NEEDS = {"email": "@", "phone": "+", "ip": ".", "card": ""}
# Top-level domains, and first digits of payment cards and of North American area codes.
GAZETTEER = {
    "email": r"(?i)\b(com|org|net|edu|gov|info|io|co|de|fr|es|uk|eu|it|nl|ch|at)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]|2[3-5][0-9])",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(\+|\(?[2-9])",
}
# Words just before a span that speak for its kind, and words that speak against personal data.
CLUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|address)\W*$",
    "ip": r"(?i)\b(ip|address|host|server|from)\W*$",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|payment)\W*$",
    "phone": r"(?i)\b(phone|tel|telephone|call|mobile|fax|cell)\W*$",
}
DOUBTS = r"(?i)\b(version|isbn|order|invoice|part|serial|no|id)\W*$"
CONTEXT = 24


def _spans(docs: DataFrame, kind: str, pattern: str, strict: bool) -> DataFrame:
    """All leftmost matches of a pattern: ``(doc_id, kind, start, end, span, before, strict)``.

    The text between matches gives their places: each starts where the pieces and matches before it end.
    """
    needed = NEEDS[kind] if strict else ""
    texts = docs.where(F.col("text").contains(needed)) if needed else docs.where(F.col("text").rlike("[0-9]" if kind != "email" else r"[(\[] ?at ?[)\]]"))
    pieces = F.transform(F.split("text", pattern, -1), lambda p: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(CONTEXT)).alias("before")))
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    found = texts.select("doc_id", F.posexplode(F.arrays_zip(matches.alias("span"), pieces.alias("piece"))).alias("n", "at"))
    found = found.where("at.span is not null").select("doc_id", "n", "at.span", "at.piece.*").distinct()
    so_far = Window.partitionBy("doc_id").orderBy("n")
    end = F.sum(F.col("gap") + F.length("span")).over(so_far)
    return found.select(
        "doc_id", F.lit(kind).alias("kind"), (end - F.length("span")).alias("start"), end.alias("end"), "span", "before", F.lit(strict).alias("strict")
    )


def _valid(kind: Column, span: Column) -> Column:
    """Whether a match of a kind's own pattern keeps that kind's rule."""
    digits = F.regexp_replace(span, "[^0-9]", "")
    size = F.length(digits)
    # every second digit from the right counts double, less 9 above 9
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.expr("0") + d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    luhn = F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0))) % 10 == 0
    parts = F.transform(F.split(span, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    bytes_ = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", bytes_)
        .when(kind == "card", size.between(14, 19) & F.when(size.between(14, 19), luhn).otherwise(False))
        .otherwise(size.between(10, 15))
    )


def _by_kind(table: dict[str, str], value: Column) -> Column:
    """Whether a value matches the pattern that ``table`` has for the row's kind."""
    out = F.lit(False)
    for kind, pattern in table.items():
        out = F.when(F.col("kind") == kind, value.rlike(pattern)).otherwise(out)
    return out


def _reliabilities(patterns: list, rounds: int = 50) -> dict[tuple, float]:
    """Probability that a span is personal data, for each pattern of votes, by expectation-maximisation.

    ``patterns`` has rows (votes, count); a vote is 1, 0 or NULL for none. Labelers err independently;
    how often each is right on true and on false spans is learned from where they agree.
    """
    share, right = 0.5, [[0.8, 0.2] for _ in range(3)]
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        for votes, _ in patterns:
            odds = math.log(share / (1 - share))
            for (true, false), vote in zip(right, votes):
                if vote is not None:
                    odds += math.log(true / false) if vote else math.log((1 - true) / (1 - false))
            belief[votes] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
        total = sum(n for _, n in patterns)
        true_total = sum(belief[v] * n for v, n in patterns)
        share = min(max((true_total + 1) / (total + 2), 0.01), 0.99)
        for k in range(3):
            voted = [(v, n) for v, n in patterns if v[k] is not None]
            for side, weigh in enumerate((lambda v: belief[v], lambda v: 1 - belief[v])):
                yes = sum(weigh(v) * n for v, n in voted if v[k])
                # two imagined spans each keep a labeler from being believed blindly
                right[k][side] = (yes + (1.6 if side == 0 else 0.4)) / (sum(weigh(v) * n for v, n in voted) + 2)
    return belief


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data in every text: ``(doc_id, kind, start, end, span, strict, probability)``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Kinds are email, ip, card and phone.
    ``start`` and ``end`` count code points, ``end`` exclusive. ``strict`` spans match their kind's own pattern and
    rule (a payment card's check digit, say) and are always returned. Looser forms, like
    ``name (at) host.org`` or a phone number without country code, are returned if the classifier finds them more
    likely personal than not, and never overlap a strict span. NULL and empty texts have no spans;
    repeated rows count once.

    Three labelers vote on every candidate: its pattern, a gazetteer of domains, networks and number
    prefixes, and the words before it. Expectation-maximisation estimates from the votes how reliable
    each is. The beliefs train a naive Bayes classifier on the form of a span and its context.
    """
    docs = docs.select("doc_id", "text")
    found = [_spans(docs, kind, pattern, True) for kind, pattern in PATTERNS.items()]
    found += [_spans(docs, kind, pattern, False) for kind, pattern in LOOSE.items()]
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    clue = _by_kind(CLUES, F.col("before"))
    spans = spans.withColumn("valid", _valid(F.col("kind"), F.col("span"))).select(
        "*",
        (F.col("strict") & F.col("valid")).alias("by_pattern"),
        _by_kind(GAZETTEER, F.col("span")).alias("by_gazetteer"),
        F.when(clue, True).when(F.col("before").rlike(DOUBTS), False).alias("by_context"),
        # digits and letters as classes, runs of letters as one
        F.regexp_replace(F.regexp_replace("span", "[0-9]", "9"), r"\p{L}+", "a").alias("form"),
    )
    # lone digits and such are no candidates at all
    spans = stored(spans.where((F.col("kind") != "card") | (F.length("span") >= 14)), "candidate-spans")
    votes = ["by_pattern", "by_gazetteer", "by_context"]
    patterns = [(tuple(r[:3]), r[3]) for r in spans.groupBy(*votes).count().collect()]
    beliefs = [(*votes_, belief) for votes_, belief in _reliabilities(patterns).items()]
    table = spans.sparkSession.createDataFrame(beliefs, "p boolean, g boolean, c boolean, belief double")
    same = F.col("by_pattern").eqNullSafe(F.col("p")) & F.col("by_gazetteer").eqNullSafe(F.col("g")) & F.col("by_context").eqNullSafe(F.col("c"))
    believed = spans.join(F.broadcast(table), same).drop("p", "g", "c")

    # naive Bayes: forms fall into hashed cells, so the model has a fixed size
    features = {"form": F.pmod(F.xxhash64("kind", "form"), F.lit(4096)), "context": F.when(F.col("by_context").isNull(), 2).otherwise(F.col("by_context").cast("int"))}
    model = believed.select("belief", *[c.cast("long").alias(n) for n, c in features.items()])
    scored = believed.withColumns({f"{n}_cell": c.cast("long") for n, c in features.items()})
    sums = model.agg(F.sum("belief"), F.count("*")).first()
    yes, no = (sums[0] or 0) + 1, (sums[1] or 0) - (sums[0] or 0) + 1
    odds = F.lit(math.log(yes / no))
    for name in features:
        cells = model.groupBy(F.col(name).alias(f"{name}_cell")).agg(
            F.log((F.sum("belief") + 0.5) / (F.count("*") - F.sum("belief") + 0.5) * (no / yes)).alias(f"{name}_odds")
        )
        scored = scored.join(F.broadcast(cells), f"{name}_cell")
        odds = odds + F.col(f"{name}_odds")
    scored = scored.withColumn("probability", 1 / (1 + F.exp(-odds)))
    sure = scored.where("strict and valid")
    taken = sure.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("taken"))
    loose = scored.where("not strict and probability > 0.5").join(taken, "doc_id", "left")
    free = F.col("taken").isNull() | ~F.exists("taken", lambda t: (t["start"] < F.col("end")) & (t["end"] > F.col("start")))
    columns = ["doc_id", "kind", "start", "end", "span", "strict", "probability"]
    return sure.select(columns).unionByName(loose.where(free).select(columns))
