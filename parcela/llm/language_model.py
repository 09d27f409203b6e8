"""Scores of texts under a log-bilinear neural language model.

Word counts come from all training texts.  The model predicts the next word
from classes of the two words before it: its score is the product of a context
vector, which is the sum of one vector per place, and the word's vector.  Both
are trained in numpy with noise-contrastive estimation.  First come the context
vectors and those of the most frequent words, from counts of (context, word) of
a fixed size.  With the context vectors given, every further word is a problem
of its own, so tasks that hold all occurrences of their words train these side
by side: the vocabulary grows with the corpus.  Matrix products over all
contexts normalise the probabilities, first those of the frequent words and of
the rest as a whole, then those within the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.exchange import PIECES, bucket_count, hashes_of, owners_of, pack, rows_to_batch
from parcela.llm.store import stored
from parcela.llm.words import Texts, slices

#: Words trained together with the contexts, words that make a context class of their own, and classes of all other words.
OUTPUTS, CONTEXT_WORDS, ENDINGS, FAR_ENDINGS = 2047, 40, 23, 15
NEAR, FAR = CONTEXT_WORDS + ENDINGS + 1, FAR_ENDINGS + 1
#: Words among which the most frequent ones are looked for.
COMMON_WORDS = 1 << 16
#: Words seen less often than this keep the same share in every context; words trained at once, and steps.
LEAST_SEEN, TOGETHER, WORD_STEPS = 10, 1024, 10
DIMENSIONS, STEPS, RATE, NOISE, PRIOR = 24, 300, 0.05, 10, 10
END = np.uint64(0x656E640000000000)

_PIECES = pa.schema([("bucket", pa.int32()), ("batch", pa.int64()), ("hashes", pa.binary()), ("owners", pa.binary()), ("head", pa.binary())])
_COUNTS = pa.schema([("word", pa.int64()), ("count", pa.int64()), ("tokens", pa.int64()), ("words", pa.int64())])
_SCORED = pa.schema([*_PIECES, ("scores", pa.binary()), ("mass", pa.list_(pa.float64()))])
_HEAD = np.dtype([("id", "i8"), ("null", "?"), ("held", "?"), ("tokens", "i8"), ("known", "i8"), ("base", "f8"), ("score", "f8")])


class _Tokens:
    """The tokens of a batch: every text's words in lower case and one end each."""

    def __init__(self, column: pa.Array):
        texts = Texts(column)
        starts, ends = texts.words()
        owners = texts.owners(starts)
        count = len(starts) + texts.count
        self.owners = np.sort(np.concatenate((owners, np.arange(texts.count))), kind="stable")
        self.stops = np.cumsum(np.bincount(owners, minlength=texts.count) + 1) - 1
        words = np.ones(count, bool)
        words[self.stops] = False
        self.hashes = np.full(count, END)
        # The low bits are left out as the exchange leaves them out.
        self.hashes[words] = texts.hashes(texts.sums(lower=True), starts, ends)
        last = texts.data[ends - 1].astype(np.int64)
        self.endings = np.zeros(count, np.int64)
        self.endings[words] = 31 * last + texts.data[np.maximum(starts, ends - 2)]
        self.count = texts.count

    def contexts(self, near_words: np.ndarray) -> np.ndarray:
        """The context class of every token; ``near_words`` are sorted hashes."""
        place, found = _find(near_words, self.hashes)
        near = np.where(found, place, CONTEXT_WORDS + self.endings % ENDINGS)
        far = self.endings % FAR_ENDINGS
        one, two = np.full(len(near), NEAR - 1), np.full(len(near), FAR - 1)
        one[1:], two[2:] = near[:-1], far[:-2]
        first = np.concatenate(([0], self.stops[:-1] + 1))
        one[first] = NEAR - 1
        two[first] = two[np.minimum(first + 1, self.stops)] = FAR - 1
        return one * FAR + two


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
    return place, (table[place] == values if len(table) else np.zeros(len(values), bool))


def count_words(docs: DataFrame) -> DataFrame:
    """word, count of the commonest words, and per bucket (word NULL) its tokens and distinct words."""
    buckets = bucket_count(docs.sparkSession)
    top = -(-COMMON_WORDS // buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, counts = np.unique(_Tokens(batch["text"]).hashes, return_counts=True)
            yield rows_to_batch([(*row, None) for row in pack(0, words, counts, buckets)], _PIECES)

    def count(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([hashes_of(p) for p in table["hashes"].to_pylist()])
        words, place = np.unique(hashes, return_inverse=True)
        counts = np.bincount(place, np.concatenate([owners_of(p) for p in table["owners"].to_pylist()]), len(words)).astype(np.int64)
        often = np.argsort(-counts, kind="stable")[:top]
        named = (words[often] | np.uint64(table["bucket"][0].as_py() & 0xFFFF)).view(np.int64).tolist()
        rows = [(None, None, int(counts.sum()), len(words)), *((w, c, None, None) for w, c in zip(named, counts[often].tolist()))]
        return pa.Table.from_batches([rows_to_batch(rows, _COUNTS)])

    return docs.mapInArrow(send, f"{PIECES}, head binary").groupBy("bucket").applyInArrow(
        count, "word long, count long, tokens long, words long"
    )


def _short(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Hashes as ``count_words`` names them."""
    return (hashes & np.uint64(0xFFFFFFFFFFFF0000)) | (hashes % np.uint64(buckets) & np.uint64(0xFFFF))


def count_contexts(docs: DataFrame, outputs: np.ndarray, near: np.ndarray, buckets: int) -> np.ndarray:
    """How often each output class follows each context, over all texts; the last output is the rest."""
    width = FAR * (len(outputs) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(NEAR * width, np.int64)
        for batch in slices(batches):
            tokens = _Tokens(batch["text"])
            tokens.hashes = _short(tokens.hashes, buckets)
            place, found = _find(outputs, tokens.hashes)
            cell = tokens.contexts(near) * (len(outputs) + 1) + np.where(found, place, len(outputs))
            total += np.bincount(cell, minlength=len(total))
        blocks = total.reshape(NEAR, width)
        yield pa.RecordBatch.from_arrays([pa.array(range(NEAR), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["block", "counts"])

    schema = "block int, counts binary"
    parts = docs.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    out = np.zeros((NEAR, width), np.int64)
    for row in parts:
        out[row["block"]] += np.frombuffer(row["counts"], np.int64)
    return out.reshape(NEAR * FAR, -1)


def train(counts: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of every output in every context, and the contexts' vectors, from their joint counts.

    Noise-contrastive estimation tells seen words from NOISE draws of the
    unigram distribution; as all counts are at hand, each step uses the
    expectation over draws.
    """
    contexts, outputs = counts.shape
    total = max(counts.sum(), 1)
    unigram = (counts.sum(0) + 0.5) / (total + 0.5 * outputs)
    weight = counts.sum(1, keepdims=True) / total
    seen = counts / total
    rng = np.random.default_rng(seed)
    near, far = np.divmod(np.arange(contexts), FAR)
    parts = [rng.normal(0, 0.1, (n, DIMENSIONS)) for n in (NEAR, FAR, outputs)] + [np.log(unigram)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parts]
    noise = NOISE * unigram
    for step in range(1, STEPS + 1):
        one, two, words, bias = parts
        context = one[near] + two[far]
        real = 1 / (1 + np.exp(np.clip(np.log(noise) - context @ words.T - bias, -30, 30)))
        slope = seen * (1 - real) - weight * noise * real
        back = slope @ words
        gradients = [np.zeros_like(one), np.zeros_like(two), slope.T @ context, slope.sum(0)]
        np.add.at(gradients[0], near, back)
        np.add.at(gradients[1], far, back)
        for p, g, m, middle in zip(parts, gradients, moments, (0, 0, 0, np.log(unigram))):
            # A normal prior, which weighs less the more text there is.
            g = g - PRIOR / total * (p - middle)
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            p += RATE * (1 - step / (STEPS + 1)) * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    one, two, words, bias = parts
    context = one[near] + two[far]
    scores = context @ words.T + bias
    top = scores.max(1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))) / np.log(10), context


def train_words(seen: np.ndarray, contexts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Scores (words x contexts) of words whose counts in each context are ``seen``, for given context vectors.

    ``weight`` counts all tokens after each context.  The scores are natural
    logarithms of probabilities, up to a factor that normalises each context.
    Steps follow the curvature of the noise-contrastive objective at the words'
    overall shares, and change no score by more than one.
    """
    share = weight / max(weight.sum(), 1)
    middle = contexts - share @ contexts
    features = np.concatenate((middle, np.ones((len(middle), 1))), 1)
    values, basis = np.linalg.eigh((features * share[:, None]).T @ features)
    features = (features @ basis).astype(np.float32)
    total = seen.sum(1, keepdims=True)
    noise = (NOISE * total * share).astype(np.float32)
    curve = total * np.maximum(values, 0) * NOISE / (NOISE + 1) + PRIOR
    start = np.log(total / max(weight.sum(), 1)).astype(np.float32)
    vectors, change = np.zeros((len(seen), features.shape[1]), np.float32), np.zeros(seen.shape, np.float32)
    for _ in range(WORD_STEPS):
        real = 1 / (1 + NOISE * np.exp(-change))
        step = (((seen - (seen + noise) * real) @ features - PRIOR * vectors) / curve).astype(np.float32)
        moved = step @ features.T
        size = 1 / np.maximum(np.abs(moved).max(1, keepdims=True), 1)
        vectors += size * step
        change += size * moved
    return start + change


def score_rest(words: np.ndarray, contexts: np.ndarray, taught: np.ndarray, vectors: np.ndarray, weight: np.ndarray,
               whole: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count and score of every occurrence of some words, and what the words' probabilities sum to in each context.

    ``words`` are numbers from 0; ``whole`` is what the overall shares of all words are counted in."""
    counts = np.bincount(words, taught).astype(np.int64) if len(words) else np.zeros(0, np.int64)
    scores = np.log((counts + 0.5) / whole).astype(np.float32)[words]
    often = np.flatnonzero(counts >= LEAST_SEEN)
    # Words that only stand in texts held out have no part in the sum.
    mass = np.full(len(weight), (counts[(counts > 0) & (counts < LEAST_SEEN)] + 0.5).sum() / whole)
    order = np.argsort(words, kind="stable")
    begin = np.concatenate(([0], np.cumsum(np.bincount(words, minlength=len(counts)))))
    for at in range(0, len(often), TOGETHER):
        own = often[at : at + TOGETHER]
        places = np.concatenate([order[begin[w] : begin[w + 1]] for w in own])
        cell = np.repeat(np.arange(len(own)), begin[own + 1] - begin[own]) * len(weight) + contexts[places]
        seen = np.bincount(cell, taught[places], len(own) * len(weight)).reshape(len(own), -1)
        found = train_words(seen.astype(np.float32), vectors, weight)
        mass += np.exp(found.astype(np.float64)).sum(0)
        scores[places] = found.ravel()[cell]
    return counts[words], scores, mass


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, held_out, n_tokens, n_known, train_tokens, base_score and score of every row.

    Texts whose key, as text, has a CRC-32 of 1 modulo 5 are held out; all
    others are learnt from, those with a NULL key among them.  Tokens are runs
    of bytes other than ASCII white space, A-Z in lower case, and one end per
    text.  ``base_score`` is the log10 probability under word counts plus a
    half, ``score`` under the model.  NULL and empty texts consist of their
    end.  ``key`` is a whole number; rows are scored one by one, repeated or
    not.  Other columns are ignored.
    """
    session = docs.sparkSession
    buckets = bucket_count(session)
    held = F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 1, F.lit(False))
    read = docs.select(F.col(key).cast("long").alias("id"), held.alias("held"), F.col(text).cast("binary").alias("text"))
    taught = read.where(~F.col("held")).select("text")
    counted = stored(count_words(taught))
    totals = counted.agg(F.sum("tokens"), F.sum("words")).first()
    tokens, distinct = (int(n or 0) for n in totals)
    # Without NULLs, so that pandas keeps the hashes as whole numbers.
    counts = counted.where(F.col("word").isNotNull()).select("word", "count").toPandas()
    counts = counts.sort_values(["count", "word"], ascending=[False, True])
    words, often = counts["word"].to_numpy(np.int64).view(np.uint64), counts["count"].to_numpy(np.int64)
    outputs, near = np.sort(words[:OUTPUTS]), np.sort(words[:CONTEXT_WORDS])
    joint = count_contexts(taught, outputs, near, buckets)
    table, vectors = train(joint)
    table, weight = table.astype(np.float32), joint.sum(1)
    output_logs = np.append(np.log10(often[:OUTPUTS][np.argsort(words[:OUTPUTS])] + 0.5), 0.0)
    whole = tokens + 0.5 * (distinct + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            batch_id += 1
            found = _Tokens(batch["text"])
            full, found.hashes = found.hashes, _short(found.hashes, buckets)
            output, known = _find(outputs, found.hashes)
            output = np.where(known, output, len(outputs))
            context = found.contexts(near)
            logs, score = output_logs[output], table[context, output]
            head = np.zeros(found.count, _HEAD)
            head["id"] = batch["id"].fill_null(0).to_numpy()
            head["null"] = batch["id"].is_null().to_numpy(zero_copy_only=False)
            head["held"] = batch["held"].to_numpy(zero_copy_only=False)
            total = lambda w: np.bincount(found.owners, w, found.count)
            head["tokens"], head["known"], head["base"], head["score"] = total(None), total(known), total(logs), total(score)
            rare = ~known
            taught = ~head["held"][found.owners[rare]]
            rows = [(batch_id % buckets, batch_id, b"", b"\2", head.tobytes())]
            owners = 2 * (found.owners[rare] * len(weight) + context[rare]) + taught
            rows += [(*r, None) for r in pack(batch_id, full[rare], owners, buckets)]
            yield rows_to_batch(rows, _PIECES)

    def count(table: pa.Table) -> pa.Table:
        pieces = [hashes_of(p) for p in table["hashes"].to_pylist()]
        owners = [owners_of(p) for p in table["owners"].to_pylist()]
        _, place = np.unique(np.concatenate(pieces), return_inverse=True)
        every = np.concatenate(owners)
        counts, scores, mass = score_rest(place, (every >> 1) % len(weight), every & 1, vectors, weight, whole)
        counts, cuts = counts.astype(np.uint32), np.cumsum([0, *map(len, pieces)])
        rows = [
            (0, batch, counts[a:b].tobytes(), (own >> 1).astype(np.uint32).tobytes(), head, scores[a:b].tobytes(), None)
            for batch, a, b, own, head in zip(table["batch"].to_pylist(), cuts, cuts[1:], owners, table["head"].to_pylist())
        ]
        rows.append((None, None, None, None, None, None, mass.tolist()))
        return pa.Table.from_batches([rows_to_batch(rows, _SCORED)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weight))
        for batch in batches:
            total += batch["mass"].flatten().to_numpy().reshape(-1, len(weight)).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["mass"])

    def gather(table: pa.Table) -> pa.Table:
        head = np.frombuffer(next(h for h in table["head"].to_pylist() if h is not None), _HEAD).copy()
        counts = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint32)
        scores = np.frombuffer(b"".join(table["scores"].to_pylist()), np.float32)
        owners, contexts = np.divmod(np.frombuffer(b"".join(table["owners"].to_pylist()), np.uint32), len(weight))
        logs = np.log10(counts + 0.5)
        head["known"] += np.bincount(owners, counts > 0, len(head)).astype(np.int64)
        head["base"] += np.bincount(owners, logs, len(head)) - head["tokens"] * np.log10(whole)
        head["score"] += np.bincount(owners, scores / np.log(10) - rest[contexts], len(head))
        columns = [pa.array(head["id"], mask=head["null"]), *(pa.array(head[c]) for c in ("held", "tokens", "known", "base", "score"))]
        return pa.table(columns, names=["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    pieces = read.mapInArrow(send, f"{PIECES}, head binary")
    counted = stored(
        pieces.groupBy("bucket").applyInArrow(count, f"{PIECES}, head binary, scores binary, mass array<double>")
    )
    # Any word that was never seen shares half a count.
    parts = counted.where(F.col("mass").isNotNull()).select("mass").coalesce(32).mapInArrow(add, "mass array<double>")
    rest = np.log10(sum((np.array(row["mass"]) for row in parts.collect()), np.full(len(weight), 0.5 / whole)))
    scored = counted.where(F.col("batch").isNotNull()).drop("mass").groupBy("batch").applyInArrow(
        gather, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("id").alias(key), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
