"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcela.llm import language_model, personal_data, suffix_blocks
from parcela.llm.chat_format import chat_digests, prefix_examples, read_back
from parcela.llm.decontamination import contaminated, drop_contaminated
from parcela.llm.language_model import score_texts
from parcela.llm.line_dedup import drop_repeated_lines, within_one_word
from parcela.llm.ngram_join import keep_one_of_similar, similar_groups
from parcela.llm.personal_data import personal_spans
from parcela.llm.quality_rules import STANDARD, ablations, insult_weights, keep_clean, passes, rule_ledger
from parcela.llm.sharding import shard_documents
from parcela.llm.source_mixing import mix_sources
from parcela.llm.suffix_blocks import remove_repeats, repeated_starts

SCHEMA = "doc_id long, text string, source string, hash string, id int, label string"


def _texts():
    """Invented prose with near and exact copies, shared lines, and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = ["\n".join(prose(rng.randint(9, 30)) for _ in range(rng.randint(2, 6))) for _ in range(40)]
    for k in range(12):
        copy = texts[k % 3].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[5], texts[5] + "\n" + texts[6], prose(2000), "word", "word", "", "  \n ", None, "é" * 300, "é" * 300]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", i, None) for i, t in _texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text):
    return [w.encode().lower() for w in _words(text)]


def test_repeated_starts_brute_force():
    rng = np.random.default_rng(2)
    for size in (8, 13, 50):
        data = rng.integers(97, 99, 700).astype(np.uint8)
        data[400:500] = data[100:200]
        starts = np.arange(len(data) - size + 1)
        count = collections.Counter(data[i : i + size].tobytes() for i in starts)
        assert repeated_starts(data, starts, size).tolist() == [count[data[i : i + size].tobytes()] > 1 for i in starts]


def test_repeated_passages(docs, empty):
    texts = {i: (t or "").encode() for i, t in _texts()}
    count = collections.Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for row in remove_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = set()
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
    assert remove_repeats(empty).count() == 0


def test_repeated_passages_around_a_common_line(spark, monkeypatch):
    """Texts that share a line too short to be repeated, some of them with its surroundings; the line's bucket is too large to sort."""
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line = prose(150)
    texts = [prose(180) + line + prose(180) for _ in range(60)]
    texts += [prose(40) + t[130:390] + prose(90) for t in texts[:5]]
    count = collections.Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = {}
    for k, t in enumerate(texts):
        gone = {j for i in range(len(t) - 199) if count[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        expected[k] = "".join(c for j, c in enumerate(t) if j not in gone).encode()
    largest = []
    sort = suffix_blocks._sort_blocks

    def watched(segments, size):
        largest.append(segments.groupBy("bucket").agg(F.sum(F.length("text")).alias("n")).agg(F.max("n")).first()[0] or 0)
        return sort(segments, size)

    monkeypatch.setattr(suffix_blocks, "_sort_blocks", watched)
    monkeypatch.setattr(suffix_blocks, "BUCKET_BYTES", 4000)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(rows).collect()} == expected
    assert largest[0] <= 4000


def test_too_much_to_sort_is_refused(monkeypatch):
    monkeypatch.setattr(suffix_blocks, "RANKS", 100)
    with pytest.raises(ValueError):
        repeated_starts(np.zeros(300, np.uint8), np.arange(100))


def test_similar_groups(docs, empty):
    sets = {}
    for i, text in _texts():
        w = _lower(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = keep_one_of_similar(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert similar_groups(empty).count() == 0


def test_line_dedup(docs, empty):
    earlier, expected = [], {}
    for i, text in _texts():
        kept = []
        for line in (text or "").split("\n"):
            w = [x.encode() for x in _words(line)]
            same = any(w == e or (len(w) >= 8 and len(e) >= 8 and within_one_word(w, e)) for e in earlier)
            if w:
                earlier.append(w)
            if not w or not same:
                kept.append(line)
        expected[i] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == expected
    assert drop_repeated_lines(empty).count() == 0


def test_language_model(docs, empty):
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    count = collections.Counter(w for i, t in _texts() if not held(i) for w in [*_lower(t), None])
    total, distinct = sum(count.values()), len(count)
    rows = score_texts(docs).collect()
    texts = dict(_texts())
    for r in rows:
        tokens = [*_lower(texts[r.doc_id]), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(tokens), sum(count[w] > 0 for w in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert score_texts(empty).count() == 0


def test_quality_ledger(docs, empty):
    ledger = rule_ledger(docs, ["doc_id"])
    texts = dict(_texts())
    for r in ledger.collect():
        w = _words(texts[r.doc_id])
        assert (r.ledger.n_words, r.ledger.word_chars) == (len(w), sum(map(len, w)))
    rejected = ledger.where(~passes(STANDARD)).count()
    assert keep_clean(docs).count() == docs.count() - rejected and keep_clean(docs).columns == docs.columns
    counts = {r.rule: r for r in ablations(ledger, [STANDARD]).collect()}
    assert counts["too_short"].rejected >= counts["too_short"].only_here and max(r.rejected for r in counts.values()) <= rejected
    assert {r.rejected for r in ablations(rule_ledger(empty, ["doc_id"]), [STANDARD]).collect()} == {0}


def test_insults_are_learnt_and_weighed(spark, empty):
    # Made-up texts; "blarg" stands for an insult that no fixed list would hold.
    rng = random.Random(8)
    prose = lambda n: [f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}{rng.choice('klmnprst')}" + rng.choice("aeiouklmn") for _ in range(n)]
    mixed = lambda n, words: " ".join(rng.sample(w := prose(n) + words, len(w)))
    rows = [(k, mixed(100, ["Blarg"] * 3 if k % 4 == 0 else [])) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    rows += [(900, mixed(5000, ["blarg", "trash", "stupid"])), (901, mixed(100, ["blarg"] * 3)), (902, mixed(100, ["trash"]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in keep_clean(table, insults=insult_weights(table, labels)).collect()}
    assert kept == {k for k in range(200) if k % 4} | {900, 902}
    assert insult_weights(empty, labels) == insult_weights(table, labels.limit(0)) == {}


def test_chat_round_trip(spark):
    # Invented turns; some hold the template's own control strings.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>"), (1, 1, "assistant", "<|\\im_end|> \\<|"), (1, 2, "assistant", None), (1, 3, "user", "<"),
             (2, 0, None, "alone"), (None, 5, "assistant", ""), (None, 5, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = prefix_examples(table)
    whole = examples.where("conv_id = 1").orderBy(F.desc("target")).select(read_back(F.col("formatted"))).first()[0]
    assert [(t.role, t.text) for t in whole] == [(r, t or "") for c, _, r, t in turns if c == 1]
    digests = {r.conv_id: r for r in chat_digests(examples).collect()}
    assert digests[1].loss_chars == len(turns[1][3]) and digests[1].n_examples == 3 and digests[None].n_turns == 2
    assert prefix_examples(table.limit(0)).count() == 0


def test_decontamination_finds_reordered_passages(spark, docs, empty):
    item = " ".join(f"w{k}" for k in range(30))
    parts = item.split(" ")
    added = [(900, "x y " + " ".join(parts[15:]) + " z " + " ".join(parts[:15]).upper(), "s", "h", 1, "l"), (901, " ".join(parts[:9]), "s", "h", 1, "l")]
    both = docs.unionByName(spark.createDataFrame(added, SCHEMA))
    tests = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in contaminated(both, tests).collect()] == [(900, 1, 2, 1.0)]
    assert drop_contaminated(both, tests).count() == both.count() - 1
    assert contaminated(empty, tests).count() == 0


def test_language_model_learns_words_outside_the_most_frequent(spark, monkeypatch):
    # Each of ten frequent words is followed by thirty words of its own.
    monkeypatch.setattr(language_model, "OUTPUTS", 100)
    rng = random.Random(6)
    pair = lambda: (lambda k: f"lead{k} w{k}x{rng.randrange(30)}")(rng.randrange(10))
    rows = spark.createDataFrame([(k, " ".join(pair() for _ in range(100))) for k in range(400)], "doc_id long, text string")
    held = [r for r in score_texts(rows).collect() if r.held_out]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    # Knowing the word before saves one decimal digit for half of the tokens.
    assert 0.45 < gain


def test_probabilities_within_the_rest_follow_the_counts():
    rng = np.random.default_rng(1)
    vectors, weight = rng.normal(0, 1, (6, 3)), np.array([500, 400, 300, 200, 100, 50])
    real = np.exp(vectors @ rng.normal(0, 0.7, (3, 40)))
    chances = real / real.sum(1, keepdims=True)
    contexts = np.repeat(np.arange(6), 100 * weight)
    words = np.concatenate([rng.choice(40, 100 * n, p=p) for n, p in zip(weight, chances)])
    words, taught = np.unique(words, return_inverse=True)[1], np.ones(len(words), np.int64)
    _, scores, mass = language_model.score_rest(words, contexts, taught, vectors, 100 * weight, float(len(words)))
    table = {(c, w): math.exp(s) / mass[c] for c, w, s in zip(contexts, words, scores)}
    assert all(abs(sum(p for (d, _), p in table.items() if d == c) - 1) < 0.01 for c in range(6))
    # Almost all that the contexts tell about the words is learnt.
    share = np.bincount(words) / len(words)
    told = lambda chance: np.mean([math.log(chance(c, w) / share[w]) for c, w in zip(contexts, words)])
    assert told(lambda c, w: table[c, w]) > 0.95 * told(lambda c, w: chances[c, w]) > 0


def test_mixing_reaches_target_shares(spark, empty):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("12345678").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0)], "source string, weight double")
    mixed = mix_sources(rows, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 10000) < 500 for n in counts.values()) and len(counts) == 2
    copies = collections.Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    assert abs(copies[5] - 2000 * math.exp(-5) * 5**5 / 120) < 80
    assert mix_sources(empty).count() == 0


@pytest.mark.parametrize("limit", [1 << 30, 3000, 400])
def test_shards_fit_their_limit(spark, docs, empty, limit):
    # One key with many rows has to be split as well.
    same = spark.range(50).select(F.lit(None).cast("long").alias("doc_id"), F.lit("x" * 100).alias("text"), *(F.lit(None).alias(c) for c in ("source", "hash", "id", "label")))
    table = docs.unionByName(same)
    sharded = shard_documents(table, limit)
    sizes = sharded.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in sizes) == table.count() and all((r.bytes or 0) <= limit or r.n == 1 for r in sizes)
    assert shard_documents(empty, limit).count() == 0


def test_mixing_repeats_a_tiny_source_very_often(spark):
    texts = [(k, "x" * 1000, "large") for k in range(100)] + [(100, "ab", "tiny"), (101, "cd", "tiny")]
    rows = spark.createDataFrame(texts, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("large", 0.0), ("tiny", 1.0)], "source string, weight double")
    # 100,004 bytes of output from 4 bytes, twenty times over.
    counts = [r["count"] for r in mix_sources(rows, weights, epochs=20.0).groupBy("doc_id").count().collect()]
    rate = 20 * 100_004 / 4
    assert len(counts) == 2 and counts[0] != counts[1] and all(abs(n - rate) < 5 * math.sqrt(rate) for n in counts)


def test_personal_spans_of_a_long_log(spark):
    # Made-up addresses and numbers, and one very long word.
    lines = [f"10.0.{k // 250}.{k % 250} 212-555-{k % 10000:04d} user{k}@example.org" for k in range(20_000)]
    text = "é" + "\n".join(lines) + " at " + "a" * 300_000
    got = personal_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    expected = [("email", m.start(), m.end()) for m in re.finditer(r"user\d+@example\.org", text)]
    expected += [("ip", m.start(), m.end()) for m in re.finditer(r"10\.0\.\d+\.\d+", text)]
    assert [(s.kind, s.start, s.end) for s in got.base] == expected


def test_candidates_that_touch_strict_spans_are_left_out(spark):
    rng = random.Random(8)
    span = lambda: (lambda a: ("k", a, a + rng.randint(1, 6), "v", "b"))(rng.randint(0, 60))
    kind = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
    rows = [([span() for _ in range(rng.randint(0, 9))], [span() for _ in range(rng.randint(0, 9))]) for _ in range(200)]
    table = spark.createDataFrame(rows, f"a {kind}, b {kind}")
    for r in table.select("a", "b", personal_data._apart(F.col("a"), F.col("b")).alias("free")).collect():
        assert sorted(r.free) == sorted(c for c in r.a if not any(b.start < c.end and c.start < b.end for b in r.b))


def test_personal_spans(spark, empty):
    # Invented addresses and numbers.
    text = "é mail a.b@c.example.org, 10.0.0.256 1.2.3.4 card 4111 1111-1111 1111 call +1 (555) 010-9999."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "1" * 30000)], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.value, text[s.start : s.end]) for s in r.base] for r in personal_spans(rows).collect()}
    assert got == {1: [("email",) + ("a.b@c.example.org",) * 2, ("ip",) + ("1.2.3.4",) * 2, ("card",) + ("4111 1111-1111 1111",) * 2,
                       ("phone",) + ("+1 (555) 010-9999",) * 2], 2: [], 3: []}
    assert personal_spans(empty).count() == 0


def test_secrets_under_quoted_keys(spark):
    # Invented credentials.
    rng = random.Random(3)
    secrets = ["ghp_" + "".join(rng.choice("abcdefghijkmnpqrstuvwxyz23456789") for _ in range(36)) for _ in range(8)]
    forms = ('{"token": "%s"}', "password: '%s'", 'key = "%s"', "{'secret': '%s'}")
    texts = [forms[k % 4] % s for k, s in enumerate(secrets)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.value) for s in r.added] for r in personal_spans(rows).collect()}
    assert got == {k: [("secret", s)] for k, s in enumerate(secrets)}
