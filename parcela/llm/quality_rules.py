"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one integer whose bit r says that rule r failed, so policies can change and
be compared later without another look at the texts.  Which words insult, and
how surely, is learnt from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.llm.store import stored
from parcela.llm.words import Texts, mix, slices, windows

#: Labelled documents to learn insults from, about; with more labels, a sample by the hash of their keys.
LABELLED = 50_000
#: An insult's log odds to stand in a toxic document rather than a clean one, at the low end of their 95% range:
#: the least that counts, and what counts as a whole word.
ODDS, SURE = 1.5, 3.0
#: Insults kept, the surest first.
INSULTS = 20_000

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_upper",
    "n_letterless",
    "insult_weight",
)

#: Rule name and the condition under which a document fails it. ``insult_weight`` is in thousandths of a word.
#: A rule's place is its bit: append, never reorder.
RULES = (
    ("too_short", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_lines >= 4 and 2 * n_dup_lines > n_lines"),
    ("shouting", "n_upper > 20 and 2 * n_upper > n_letters"),
    ("letterless_words", "100 * n_letterless > 35 * n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("insults", "insult_weight > 5 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named and versioned choice of rules; a document that fails one of them is rejected."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {rule: 1 << k for k, (rule, _) in enumerate(RULES)}
        return sum(bits[rule] for rule in self.rules)


BASE = Policy("base", 1, ("too_short", "repeated_phrases"))
STANDARD = Policy("standard", 2, tuple(rule for rule, _ in RULES))

_SYMBOL, _LETTER, _UPPER = (np.zeros(256, bool) for _ in range(3))
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER[65:91] = True


def _between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return sums[ends] - sums[starts]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs again, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    before[order[1:][same]] = True
    return again, before


def _names(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash, in lower case, and text of every run of letters."""
    starts, ends = texts.runs(_LETTER[texts.data])
    return texts.hashes(texts.sums(lower=True), starts, ends), texts.owners(starts)


def insult_weights(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> dict[int, int]:
    """Hashes of words that mark toxic documents, and their weights up to 1000, learnt from ``labels`` (key, toxic).

    A word counts once for each document.  Without labels of both kinds
    there are no insults.
    """
    marks = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull()).groupBy(key).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    share = min(1.0, LABELLED / max(marks.count(), 1))
    marks = marks.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, owners = _names(Texts(batch["text"]))
            toxic = batch["toxic"].to_numpy()
            pairs = np.unique(np.rec.fromarrays([owners, hashes], names="owner,word"))
            # One row without a word for each document gives their number.
            word = pa.concat_arrays([pa.array(np.ascontiguousarray(pairs["word"]).view(np.int64)), pa.nulls(len(toxic), pa.int64())])
            yield pa.RecordBatch.from_arrays([word, pa.array(np.concatenate((toxic[pairs["owner"]], toxic)))], names=["word", "toxic"])

    read = docs.select(key, F.col(text).cast("binary").alias("text")).join(F.broadcast(marks), key).select("text", "toxic")
    counts = read.mapInArrow(words, "word long, toxic int").groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    counts = stored(counts)
    total = counts.where("word is null").first()
    if not total or not total.bad or not total.good:
        return {}
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(bad / (total.bad + 1) / (good / (total.good + 1))) - 1.96 * F.sqrt(1 / bad + 1 / good)
    found = counts.where("word is not null").select("word", odds.alias("odds")).where(F.col("odds") >= ODDS)
    rows = found.orderBy(F.desc("odds"), "word").limit(INSULTS).collect()
    return {row.word: round(1000 * min(row.odds / SURE, 1)) for row in rows}


def _measure(texts: Texts, insults: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    count = lambda owners: np.bincount(owners, minlength=texts.count)
    data, sums = texts.data, texts.sums()
    starts, ends = texts.words()
    owners = texts.owners(starts)
    found, first = windows(texts.hashes(sums, starts, ends), owners, 3)
    again, _ = _repeats(found ^ mix(owners[first].astype(np.uint64)))
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[first[again] + k] = True

    line_starts, line_ends = texts.runs(data != 10)
    line_owners = texts.owners(line_starts)
    wordy = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_owners = line_starts[wordy], line_ends[wordy], line_owners[wordy]
    _, before = _repeats(texts.hashes(sums, line_starts, line_ends) ^ mix(line_owners.astype(np.uint64)))

    letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
    names, name_owners = _names(texts)
    place = np.minimum(np.searchsorted(insults, names), len(insults) - 1)
    weight = np.where(insults[place] == names, weights[place], 0)
    inside = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=inside[1:])
    return {
        "n_words": count(owners),
        "word_chars": np.bincount(owners, _between(inside, starts, ends), texts.count),
        "n_symbols": texts.totals(_SYMBOL[data]),
        "n_dup_lines": count(line_owners[before]),
        "n_repeat_words": count(owners[covered]),
        "n_lines": count(line_owners),
        "n_letters": texts.totals(_LETTER[data]),
        "n_upper": texts.totals(_UPPER[data]),
        "n_letterless": count(owners[_between(letters, starts, ends) == 0]),
        "insult_weight": np.bincount(name_owners, weight, texts.count),
    }


def rule_ledger(
    docs: DataFrame, keep: list[str], text: str = "text", ledger: str = "ledger", insults: dict[int, int] | None = None
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and a struct ``ledger``: every measurement, and ``failed``, a bit per rule.

    Words are runs of bytes other than ASCII white space over the whole text;
    words and lines are compared as written.  ``n_repeat_words`` counts each
    word once that lies in a three-word window found twice or more in its
    text.  A NULL, empty or blank text measures 0 everywhere and fails
    "too_short".  Rows stay as they are: repeated rows are measured alike.
    ``ledger`` must not be among ``keep``.  ``insults`` come from
    ``insult_weights``; without them no document fails "insults".
    """
    if ledger in keep:
        raise ValueError(f"the column {ledger} exists; name another one for the ledger")
    source = "__measured_text"
    fields = [docs.schema[c] for c in keep]
    schema = T.StructType([*fields, *(T.StructField(f"__{m}", T.LongType()) for m in MEASURES)])

    # Never empty, so that a search always has a place to return.
    known = np.array(list((insults or {0: 0}).items()), np.int64)
    hashes = np.ascontiguousarray(known[:, 0]).view(np.uint64)
    order = np.argsort(hashes)
    hashes, weights = hashes[order], known[order, 1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=source):
            found = _measure(Texts(batch[source]), hashes, weights)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), *(pa.array(found[m].astype(np.int64)) for m in MEASURES)],
                names=[*keep, *(f"__{m}" for m in MEASURES)],
            )

    read = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(text).cast("binary").alias(source))
    measured = read.mapInArrow(measure, schema)
    values = F.struct(*(F.col(f"__{m}").alias(m) for m in MEASURES))
    out = measured.select(*(F.col(f"`{c}`") for c in keep), values.alias(ledger))
    failed = F.lit(0).cast("long")
    for k, (_, condition) in enumerate(RULES):
        for m in MEASURES:
            condition = _qualify(condition, m, ledger)
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    return out.withColumn(ledger, F.col(ledger).withField("failed", failed))


def _qualify(condition: str, measure: str, ledger: str) -> str:
    return " ".join(f"`{ledger}`.{word}" if word == measure else word for word in condition.split(" "))


def passes(policy: Policy, failed: str = "ledger.failed"):
    """Whether a ledger row passes a policy."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policies: list[Policy], failed: str = "ledger.failed") -> DataFrame:
    """policy, version, rule, rejected, only_here: what each rule rejects, and what the policy would keep without it.

    One pass over the ledger's bits; the texts are not read.  An empty ledger
    gives a row of zeros for each rule.
    """
    bits = {rule: 1 << k for k, (rule, _) in enumerate(RULES)}
    cases = [(p, rule) for p in policies for rule in p.rules]
    held = [F.col(failed).bitwiseAND(F.lit(p.mask)) for p, _ in cases]
    counts = ledger.agg(
        *(F.count_if(h.bitwiseAND(F.lit(bits[rule])) != 0).alias(f"r{k}") for k, (h, (_, rule)) in enumerate(zip(held, cases))),
        *(F.count_if(h == bits[rule]).alias(f"o{k}") for k, (h, (_, rule)) in enumerate(zip(held, cases))),
    )
    rows = [
        F.struct(
            F.lit(p.name).alias("policy"),
            F.lit(p.version).alias("version"),
            F.lit(rule).alias("rule"),
            F.col(f"r{k}").alias("rejected"),
            F.col(f"o{k}").alias("only_here"),
        )
        for k, (p, rule) in enumerate(cases)
    ]
    return counts.select(F.inline(F.array(*rows)))


def keep_clean(docs: DataFrame, policy: Policy = STANDARD, insults: dict[int, int] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes a policy, columns unchanged."""
    return rule_ledger(docs, docs.columns, ledger="__ledger", insults=insults).where(passes(policy, "__ledger.failed")).drop("__ledger")
