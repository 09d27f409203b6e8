"""Repeated word runs, target resampling and exact duplicates against brute-force versions, on small made-up texts."""

import collections
import hashlib
import math
import random
import re
import zlib
from fractions import Fraction

import numpy as np
import pytest

from parcela.llm.exact_dedup import drop_exact_copies, exact_copies
from parcela.llm.queries import run_digests
from parcela.llm.target_resampling import bucket_counts, resample
from parcela.llm.word_runs import lyndon_lengths, repeated_runs

SCHEMA = "doc_id long, text string, kept string, `a.b` int, Group_Size int, id int, n int, score double"


def _texts():
    """Words that loop in places, copies that differ in white space, and odd rows."""
    rng = random.Random(7)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = [rng.choice(["a", "b", "C", "é", "x-1"]) for _ in range(rng.randint(1, 6))]
            words += (part * 9)[: rng.randint(1, 8 * len(part))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += [" ".join(str(k) for k in range(300)) + " z" * 500, texts[0].replace(" ", "\n"), texts[0], texts[0] + " ", "", None, " ", "\x0b\x0c", "One"]
    return list(enumerate(texts)) + [(None, "b " * 30), (None, None), (5, texts[5]), (5, "other")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, 2, 3, 4, None) for i, t in _texts()], SCHEMA).repartition(5).cache()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _runs(words):
    found = set()
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            end = i + p
            long = end - start >= max(6, 4 * p)
            if long and not any(words[start : end - q] == words[start + q : end] for q in range(1, p)):
                found.add((start, end - start, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths():
    rng = random.Random(1)
    for _ in range(300):
        letters = np.unique([rng.randint(1, 3) for _ in range(rng.randint(1, 20))], return_inverse=True)[1] + 1
        s = letters.tolist()
        expected = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]
        assert lyndon_lengths(np.array([0, *s, 0])).tolist() == [0, *expected, 0]


def test_repeated_runs(docs):
    expected = collections.Counter()
    for i, text in _texts():
        words = _words(text)
        runs = _runs(words)
        strongest = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected[i, len(words), tuple(runs), strongest, " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = repeated_runs(docs)
    rows = [(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.strongest and tuple(r.strongest), r.collapsed) for r in found.collect()]
    assert collections.Counter(rows) == expected and sum(len(r[2]) for r in rows) > 100
    texts, left = dict(_texts()), {row[0]: row[4] for row in rows}
    for r in run_digests(found.where("doc_id != 5")).collect():
        runs = _runs(_words(texts[r.doc_id]))
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(left[r.doc_id].encode()).hexdigest()
        assert r.exponent_milli == (1000 * r.length // r.period if runs else None)
    assert repeated_runs(docs.limit(0)).count() == 0


def _features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)], len(words)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, docs, longest):
    target = ["a b a b é", None, "", "x-1 ONE"]
    buckets, seed = 50, 3
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    s = collections.Counter(bucket(f) for _, t in _texts() for f in _features(t, longest)[0])
    t = collections.Counter(bucket(f) for text in target for f in _features(text, longest)[0])
    ratio = lambda b: (t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))
    gains = [math.floor(1000 * math.log(ratio(b))) for b in range(buckets)]
    rows = []
    for i, text in _texts():
        features, n_words = _features(text, longest)
        weight = sum(gains[bucket(f)] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in rows if r[4] >= 8), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = able[: 30 * len(able) // 100]
    expected = collections.Counter((*r[:4], drawn.index(r) + 1 if r in drawn else None) for r in rows)

    wanted = spark.createDataFrame([(x,) for x in target], "text string")
    found = resample(docs, wanted, percent=30, min_words=8, longest=longest, buckets=buckets, seed=seed)
    assert collections.Counter(map(tuple, found.collect())) == expected and len(drawn) > 10
    assert resample(docs.limit(0), wanted).count() == 0
    assert bucket_counts(docs, longest, buckets).count() == len(s)


def test_exact_copies(spark, docs):
    groups = collections.defaultdict(list)
    for i, text in _texts():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = collections.Counter()
    for same in groups.values():
        first = min((i for i in same if i is not None), default=None)
        expected.update((i, first, len(same), i == first) for i in same)
    found = exact_copies(docs)
    assert found.columns == ["doc_id", "text", "a.b", "id", "n", "score", "keep_id", "group_size", "kept"]
    assert collections.Counter(map(tuple, found.select("doc_id", "keep_id", "group_size", "kept").collect())) == expected
    stay = drop_exact_copies(docs)
    assert stay.columns == docs.columns and stay.count() == sum(n for row, n in expected.items() if row[3])
    assert exact_copies(docs.limit(0)).count() == 0


def test_exact_copies_tell_texts_with_equal_beginnings_apart(spark):
    # A large group of copies, and texts of one length that differ only at their end.
    rows = spark.range(3000).selectExpr(
        "id AS doc_id", "concat(repeat('same beginning ', 40), IF(id % 3 = 0, '     ', lpad(cast(id AS string), 5, '0'))) AS text"
    )
    sizes = {r.group_size: r["count"] for r in exact_copies(rows).groupBy("group_size").count().collect()}
    assert sizes == {1000: 1000, 1: 2000}
