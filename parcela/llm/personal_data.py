"""Personal data found by weak supervision, with built-in Spark functions only.

Strict patterns give spans that always stay.  Looser patterns give further
candidates.  Four labelers vote on every candidate: its format, lists of known
codes, clue words before it, and its variety of characters.  Expectation
maximisation over the counts of vote patterns estimates how reliable each
labeler is, without labelled text.  The expected labels then train a naive
Bayes classifier on features of the spans, which decides on the candidates
that no strict pattern covers.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.llm.store import stored

#: Strict kinds in the order of the output. Lookbehinds and possessive quantifiers only spare the
#: regular expressions useless starts and deep recursion; they match the same spans as without.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Looser candidates: kind, pattern, and text that every match holds, if there is one.
LOOSE = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:[(\[]dot[)\]]|\.)\x20?[A-Za-z0-9-]++)++", "at"),
    ("phone", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])", "-"),
    ("id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-"),
    ("secret", r"(?<=[\"'])[A-Za-z0-9_/+=-]{16,}(?=[\"'])", None),
)
KINDS = ("email", "ip", "card", "phone", "id", "secret")

#: The end of each kind's value or its start, as publicly assigned or in common use.
KNOWN = {
    "email": r"(?i)\.(com|org|net|edu|gov|io|info|de|fr|es|it|nl|uk|eu|ch|at|cz|pl)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|2[4-5][0-9]\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+?\(?(1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    "id": r"^(?!000|666|9)",
    "secret": r"^(sk-|ghp_|AKIA|xox|eyJ)",
}
CLUES = r"(?i)(mail|contact|write|phone|tel|call|mobile|fax|card|visa|social|ssn|passport|token|key|secret|passw|pwd|login|server|host)"
CONTEXT_CHARS = 24
LABELERS = ("format", "known", "clue", "varied")


def _running(items: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Each item combined with all items before it, as a running sum does, for any associative ``add``.

    Every step looks twice as far back, so n items take about log2(n) passes
    and no list is copied item by item."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(items), F.lit(1)))).cast("int"))

    def look_back(items: Column, step: Column) -> Column:
        back = F.pow(F.lit(2), step).cast("int")
        return F.transform(items, lambda item, at: F.when(at >= back, add(F.get(items, at - back), item)).otherwise(item))

    return F.aggregate(steps, items, look_back)


def _spans(text: Column, kind: str, pattern: str, hint: str | None) -> Column:
    """All leftmost matches of a pattern: kind, start and end in code points, value, and the text just before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    empty = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string,before:string>>)")
    ahead = lambda end, value, before: F.struct(end.alias("end"), value.alias("value"), before.alias("before"))
    near = lambda gap: F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS)
    steps = F.zip_with(gaps, found, lambda gap, value: ahead(F.length(gap) + F.length(value), value, near(gap)))
    placed = _running(steps, lambda last, step: ahead(last["end"] + step["end"], step["value"], step["before"]))
    spans = F.transform(
        placed,
        lambda s: F.struct(
            F.lit(kind).alias("kind"), (s["end"] - F.length(s["value"])).alias("start"), s["end"], s["value"], s["before"]
        ),
    )
    return spans if hint is None else F.when(F.contains(text, F.lit(hint)), spans).otherwise(empty)


def _apart(spans: Column, others: Column) -> Column:
    """The spans that touch none of the others, by their end.

    All are lined up, spans by their end and others by their start.  A span is
    touched if one of the others before it reaches beyond the span's start."""
    lined = lambda at, reach, span: F.struct(at.alias("at"), reach.alias("reach"), span.alias("span"))
    nothing = F.lit(None).cast("struct<kind:string,start:int,end:int,value:string,before:string>")
    queue = F.array_sort(
        F.concat(
            F.transform(spans, lambda s: lined(s["end"], F.lit(0), s)),
            F.transform(others, lambda o: lined(o["start"], o["end"], nothing)),
        )
    )
    reached = _running(queue, lambda last, item: lined(item["at"], F.greatest(last["reach"], item["reach"]), item["span"]))
    free = F.filter(reached, lambda r: r["span"].isNotNull() & (r["reach"] <= r["span"]["start"]))
    return F.when(F.size(spans) > 0, F.transform(free, lambda r: r["span"])).otherwise(spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def weigh(at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(at % 2 == 1, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weigh), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _small_parts(value: Column) -> Column:
    short = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(short(p)) <= 3) & (F.lpad(short(p), 3, "0") <= "255"))


def strict_spans(text: Column) -> Column:
    """Spans of the four strict kinds, by kind and start; matches that fail their check are dropped."""
    count = lambda span: F.length(_digits(span["value"]))
    return F.concat(
        _spans(text, "email", EMAIL, "@"),
        F.filter(_spans(text, "ip", IP, "."), lambda s: _small_parts(s["value"])),
        F.filter(
            F.filter(_spans(text, "card", CARD, None), lambda s: count(s).between(16, 19)),
            lambda s: _passes_luhn(s["value"]),
        ),
        F.filter(_spans(text, "phone", PHONE, "+"), lambda s: count(s).between(8, 15)),
    )


def _features(span: Column, strict: bool) -> Column:
    """The labelers' votes and the classifier's features of a span, all with few values."""
    value, kind = span["value"], span["kind"]
    known = F.lit(False)
    for name, pattern in KNOWN.items():
        known = known | ((kind == name) & value.rlike(pattern))
    variety = F.size(F.array_distinct(F.split(value, "")))
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    formed = F.lit(True) if strict else F.when(kind == "secret", mixed).otherwise(variety > 3)
    return F.struct(
        kind.alias("kind"),
        formed.alias("format"),
        known.alias("known"),
        span["before"].rlike(CLUES).alias("clue"),
        (variety >= 5).alias("varied"),
        F.least(F.floor(F.length(value) / 8), F.lit(4)).cast("int").alias("length"),
        F.round(F.length(_digits(value)) / F.length(value) * 3).cast("int").alias("digits"),
        span["before"].rlike("[:=(\"']\\s*$").alias("marked"),
    )


#: What the classifier looks at.
FEATURES = ("kind", "clue", "varied", "length", "digits", "marked")


@dataclass
class SpanModel:
    """Labeler reliabilities, and the classifier's weight for each value of each feature."""

    reliability: dict[tuple[str, str], tuple[float, float]] = field(default_factory=dict)
    bias: float = 0.0
    weights: dict[tuple[str, object], float] = field(default_factory=dict)

    def accepts(self, features: Column) -> Column:
        score = F.lit(self.bias)
        for name in FEATURES:
            cases = [(v, w) for (n, v), w in self.weights.items() if n == name]
            weight = F.lit(0.0)
            for value, w in cases:
                weight = F.when(features[name] == F.lit(value), F.lit(w)).otherwise(weight)
            score = score + weight
        return score > 0


def fit_span_model(counts: list[dict], rounds: int = 50) -> SpanModel:
    """Estimate reliabilities and train the classifier from counts of equal votes and features.

    ``counts`` has at most a few thousand rows however many spans there are.
    Each kind has its own reliabilities, which start from the belief that a
    labeler finds 8 of 10 real spans and 3 of 10 others.  Without
    candidates the model accepts nothing.
    """
    if not counts:
        return SpanModel(bias=-1.0)
    total = sum(c["n"] for c in counts)
    model, belief = SpanModel(), [0.5] * len(counts)
    for kind in sorted({c["kind"] for c in counts}):
        own = [k for k, c in enumerate(counts) if c["kind"] == kind]
        n = sum(counts[k]["n"] for k in own)
        prior, right, wrong = 0.5, dict.fromkeys(LABELERS, 0.8), dict.fromkeys(LABELERS, 0.3)
        for _ in range(rounds):
            for k in own:
                odds = math.log(prior / (1 - prior))
                for name in LABELERS:
                    yes, no = right[name], wrong[name]
                    odds += math.log(yes / no) if counts[k][name] else math.log((1 - yes) / (1 - no))
                belief[k] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
            real = sum(belief[k] * counts[k]["n"] for k in own)
            prior = (real + 1) / (n + 2)
            for name in LABELERS:
                votes = [k for k in own if counts[k][name]]
                right[name] = (sum(belief[k] * counts[k]["n"] for k in votes) + 8) / (real + 10)
                wrong[name] = (sum((1 - belief[k]) * counts[k]["n"] for k in votes) + 3) / (n - real + 10)
        model.reliability |= {(kind, name): (right[name], wrong[name]) for name in LABELERS}
    real = sum(b * c["n"] for b, c in zip(belief, counts))
    model.bias = math.log((real + 1) / (total - real + 1))
    for name in FEATURES:
        values = {c[name] for c in counts}
        for value in values:
            yes = sum(b * c["n"] for b, c in zip(belief, counts) if c[name] == value)
            no = sum((1 - b) * c["n"] for b, c in zip(belief, counts) if c[name] == value)
            share = (yes + 1) / (real + len(values)), (no + 1) / (total - real + len(values))
            model.weights[name, value] = math.log(share[0] / share[1])
    return model


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, base and added: arrays of spans (kind, start, end, value, before) for every row.

    ``base`` holds the strict spans, ``added`` those candidates that the
    trained classifier accepts and that touch no strict span.  Positions are
    code points, the end not included.  NULL and empty texts have no spans.
    Repeated rows are searched alike; other columns are ignored.
    """
    read = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    loose = F.concat(*(_spans(F.col("text"), kind, pattern, hint) for kind, pattern, hint in LOOSE))
    found = read.select("key", strict_spans(F.col("text")).alias("base"), loose.alias("loose"))
    # Computed once: the votes are counted over all spans before any is judged.
    found = stored(found)
    found = found.withColumn("loose", _apart(F.col("loose"), F.col("base")))
    votes = F.concat(
        F.transform("base", lambda s: _features(s, True)), F.transform("loose", lambda s: _features(s, False))
    )
    counts = found.select(F.inline(votes)).groupBy("kind", *LABELERS, "length", "digits", "marked").agg(F.count("*").alias("n"))
    model = fit_span_model([row.asDict() for row in counts.collect()])
    spans = found.select("key", "base", F.filter("loose", lambda s: model.accepts(_features(s, False))).alias("added"))
    return spans.withColumnRenamed("key", key)


def span_list(spans: Column) -> Column:
    """kind:start:end of spans, by kind in the order of ``KINDS`` and start, joined by commas."""
    order = F.array(*(F.lit(k) for k in KINDS))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("k"), s["start"], s["end"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
