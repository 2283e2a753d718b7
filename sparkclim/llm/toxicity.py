"""Toxicity scores by a bidirectional gated recurrent network with attention pooling.

The network reads words, each by its own vector, if enough training texts hold
it, and by those of its character n-grams, so unseen forms of a known insult
still count. It is small enough to be trained in numpy on the driver.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclim.llm.samples import labelled_sample
from sparkclim.llm.texts import lower_words, map_batches

CHARACTER_BUCKETS = 1 << 16
#: Lengths of character n-grams, in bytes.
GRAMS = (3, 5, 7)
#: Fills the space between words; never part of UTF-8.
GAP = 0xFF
#: Words that fewer training texts hold have no vector of their own, nor have n-grams of words in so few.
LEAST_TEXTS = 5
WIDTH = 6
HIDDEN = 8
WINDOW = 32
STRIDE = 16
WINDOWS_AT_ONCE = 1024
#: Gate input at which a gate is shut, whatever the state adds.
SHUT = 100
WORDS_AT_ONCE = 16_384


def character_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams from each byte of each word on, its ends marked, and where each word's start."""
    data = np.frombuffer(b"".join(b"^" + w + b"$" + bytes([GAP]) * GRAMS[-1] for w in words), np.uint8).astype(np.uint32)
    inside, grams, hashed = np.flatnonzero(data != GAP), [], np.zeros(len(data), np.uint32)
    for n in range(GRAMS[-1]):
        hashed = hashed * np.uint32(0x01000193) + np.concatenate([data[n:], np.zeros(n, np.uint32)])
        if n + 1 in GRAMS:
            grams.append((hashed[inside] * np.uint32(0x9E3779B1)) >> np.uint32(16))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return np.stack(grams, axis=1).reshape(-1), (np.cumsum(lengths) - lengths) * len(GRAMS)


def windows(length: int) -> list[int]:
    """Starts of overlapping windows that cover ``length`` words; one for an empty text."""
    return [*range(0, max(1, length - WINDOW + STRIDE), STRIDE)]


def window_matrix(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts as rows of word numbers, -1 beyond the end, and the text of each."""
    owner = np.repeat(np.arange(len(texts)), [len(windows(len(t))) for t in texts])
    rows = np.full((len(owner), WINDOW), -1)
    for row, (text, start) in zip(rows, ((t, s) for t in texts for s in windows(len(t)))):
        part = text[start:start + WINDOW]
        row[:len(part)] = part
    return rows, owner


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def sum_rows(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``values`` that share a place, for ``n`` places."""
    return np.stack([np.bincount(at, column, minlength=n) for column in values.T], axis=1).astype(values.dtype)


class Network:
    """Parameters with the forward and backward pass."""

    def __init__(self, seed: int = 0, kind: type = np.float32, vocabulary: list[bytes] = ()):
        rng = np.random.default_rng(seed)
        self.numbers = {w: i for i, w in enumerate(vocabulary, 1)}

        def normal(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(kind)

        self.p = {
            "word": normal(len(vocabulary) + 1, WIDTH, scale=0.1),
            "character": normal(CHARACTER_BUCKETS, WIDTH, scale=0.1),
            "input": normal(2, 2 * WIDTH, 3 * HIDDEN, scale=0.3),
            "bias": np.zeros((2, 3 * HIDDEN), kind),
            "recurrent": normal(2, HIDDEN, 3 * HIDDEN, scale=0.3),
            "attention": normal(2 * HIDDEN, HIDDEN, scale=0.3),
            "query": normal(HIDDEN, scale=0.3),
            "output": normal(2 * HIDDEN, scale=0.3),
            "shift": np.zeros(1, kind),
        }

    def features(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each word, 0 if it has none, and its character n-grams."""
        return np.fromiter((self.numbers.get(w, 0) for w in words), np.int64, len(words)), *character_features(words)

    def embed(self, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """Input vector of each word: its own and the sum of its character n-grams', over the root of their number."""
        buckets, grams, starts = features
        ends = np.append(starts[1:], len(grams))
        out = np.empty((len(buckets), 2 * WIDTH), self.p["word"].dtype)
        out[:, :WIDTH] = self.p["word"][buckets]
        for at in range(0, len(buckets), WORDS_AT_ONCE):
            first, last = starts[at:at + WORDS_AT_ONCE], ends[at:at + WORDS_AT_ONCE]
            sums = np.add.reduceat(self.p["character"][grams[first[0]:last[-1]]], first - first[0])
            out[at:at + WORDS_AT_ONCE, WIDTH:] = sums / np.sqrt(last - first)[:, None]
        return out

    def forward(self, projected: np.ndarray, rows: np.ndarray, keep: bool = False):
        """Logit of each window. ``projected`` holds each word's gate inputs in both directions."""
        p, n = self.p, len(rows)
        states = np.zeros((2, WINDOW, n, HIDDEN), projected.dtype)
        gates: list[list] = [[None] * WINDOW, [None] * WINDOW]
        for way in (0, 1):
            h = np.zeros((n, HIDDEN), projected.dtype)
            for t in range(WINDOW) if way == 0 else reversed(range(WINDOW)):
                x, u = projected[rows[:, t], way], h @ p["recurrent"][way]
                zr = sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                c = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
                if keep:
                    gates[way][t] = (h, z, r, c, u[:, 2 * HIDDEN:])
                h = c + z * (h - c)
                states[way, t] = h
        joined = np.concatenate([states[0], states[1]], axis=2)
        hidden = np.tanh(joined @ p["attention"])
        weight = np.where(rows.T >= 0, hidden @ p["query"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * joined).sum(axis=0)
        logits = pooled @ p["output"] + p["shift"]
        return (logits, (gates, joined, hidden, weight, pooled)) if keep else logits

    def gradient(self, features, embedded: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean logistic loss over windows and its gradient for every parameter."""
        p = self.p
        projected = self.project(embedded)
        logits, (gates, joined, hidden, weight, pooled) = self.forward(projected, rows, keep=True)
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        d_logit = (sigmoid(logits) - labels) / len(labels)
        g = {"output": pooled.T @ d_logit, "shift": np.array([d_logit.sum()])}
        d_pooled = d_logit[:, None] * p["output"]
        d_weight = (joined * d_pooled).sum(axis=2)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["query"] = np.einsum("tn,tnh->h", d_score, hidden)
        d_hidden = d_score[:, :, None] * p["query"] * (1 - hidden**2)
        g["attention"] = np.einsum("tni,tnh->ih", joined, d_hidden)
        d_joined = weight[:, :, None] * d_pooled + d_hidden @ p["attention"].T
        d_projected = np.zeros_like(projected)
        g["recurrent"] = np.zeros_like(p["recurrent"])
        for way in (0, 1):
            d_h = np.zeros((len(rows), HIDDEN), projected.dtype)
            d_inputs = np.zeros((WINDOW, len(rows), 3 * HIDDEN), projected.dtype)
            for t in reversed(range(WINDOW)) if way == 0 else range(WINDOW):
                h, z, r, c, u = gates[way][t]
                d_h = d_h + d_joined[t, :, way * HIDDEN:(way + 1) * HIDDEN]
                d_c = d_h * (1 - z) * (1 - c**2)
                d_gates = np.concatenate([d_h * (h - c) * z * (1 - z), d_c * u * r * (1 - r)], axis=1)
                d_inputs[t] = np.concatenate([d_gates, d_c], axis=1)
                d_u = np.concatenate([d_gates, d_c * r], axis=1)
                g["recurrent"][way] += h.T @ d_u
                d_h = d_h * z + d_u @ p["recurrent"][way].T
            d_projected[:, way] = sum_rows(d_inputs.reshape(-1, 3 * HIDDEN), rows.T.reshape(-1) % len(projected), len(projected))
        d_projected = d_projected[:-1]
        g["bias"] = d_projected.sum(axis=0)
        g["input"] = np.einsum("vi,vwg->wig", embedded, d_projected)
        d_embedded = np.einsum("vwg,wig->vi", d_projected, p["input"])
        buckets, grams, starts = features
        sizes = np.diff(np.append(starts, len(grams)))
        g["word"] = sum_rows(d_embedded[:, :WIDTH], buckets, len(self.p["word"]))
        g["character"] = sum_rows(np.repeat(d_embedded[:, WIDTH:] / np.sqrt(sizes)[:, None], sizes, axis=0), grams, CHARACTER_BUCKETS)
        return loss, g

    def project(self, embedded: np.ndarray) -> np.ndarray:
        """Gate inputs of each word and, last, of a missing one, which shuts the gate that lets a state change."""
        gates = np.einsum("vi,wig->vwg", embedded, self.p["input"]) + self.p["bias"]
        missing = np.zeros((1, 2, 3 * HIDDEN), gates.dtype)
        missing[:, :, :HIDDEN] = SHUT
        return np.concatenate([gates, missing])

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """Probability that each text is toxic: that of its most toxic window."""
        words = list(set(chain.from_iterable(texts)))
        place = {w: i for i, w in enumerate(words)}
        projected = self.project(self.embed(self.features(words)) if words else np.zeros((0, 2 * WIDTH), np.float32))
        rows, owner = window_matrix([np.fromiter(map(place.__getitem__, t), np.int64, len(t)) for t in texts])
        best = np.full(len(texts), -np.inf)
        for at in range(0, len(rows), WINDOWS_AT_ONCE):
            np.maximum.at(best, owner[at:at + WINDOWS_AT_ONCE], self.forward(projected, rows[at:at + WINDOWS_AT_ONCE]))
        return sigmoid(best.astype(np.float64))


def lean(at: np.ndarray, clean: np.ndarray, toxic: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How much more often each of ``n`` features stands in toxic texts (log ratio of smoothed rates), and whether it is common.

    ``at`` has the features of words that ``clean`` and ``toxic`` texts hold.
    """
    clean, toxic = np.bincount(at, clean, n), np.bincount(at, toxic, n)
    common = clean + toxic >= LEAST_TEXTS
    ratio = np.log((toxic + 2) / (toxic.sum() + 2)) - np.log((clean + 2) / (clean.sum() + 2))
    return np.where(common, ratio, 0), common


def train(texts: list[str], labels: list[int], updates: int = 400, batch: int = 128, rate: float = 0.01, seed: int = 0) -> Network:
    """Train on labelled texts: a text is toxic if its most toxic window is.

    Vectors of words and n-grams start from how much more often these stand in
    toxic texts. Every round picks the window of each text that scores highest,
    and random others of clean texts, and fits these by Adam, until there have
    been about ``updates`` batches. Windows are scored anew after 1, 2, 4, ... rounds.
    """
    rng, labels = np.random.default_rng(seed), np.array(labels, np.float32)
    tokens = [lower_words(t) for t in texts]
    holding = [Counter(chain.from_iterable(set(t) for t, y in zip(tokens, labels) if y == label)) for label in (0, 1)]
    words = sorted(holding[0] | holding[1])
    clean, toxic = (np.array([h[w] for w in words], np.int64) for h in holding)
    network = Network(seed, vocabulary=[w for w, n in zip(words, clean + toxic) if n >= LEAST_TEXTS])
    if not words:
        return network
    place = {w: i for i, w in enumerate(words)}
    rows, owner = window_matrix([np.array([place[w] for w in t], np.int64) for t in tokens])
    features = network.features(words)
    sizes = np.diff(np.append(features[2], len(features[1])))

    def grams_of(used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spans = sizes[used]
        starts = np.cumsum(spans) - spans
        return features[1][np.arange(spans.sum()) + np.repeat(features[2][used] - starts, spans)], starts

    told, common = {}, {}
    told["word"], common["word"] = lean(features[0], clean, toxic, len(network.p["word"]))
    told["character"], common["character"] = lean(features[1], np.repeat(clean, sizes), np.repeat(toxic, sizes), CHARACTER_BUCKETS)
    told["word"][0], common["word"][0] = 0, False
    for k in told:
        network.p[k][:, 0] = told[k]
        network.p[k] *= common[k][:, None]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    firsts, step = np.searchsorted(owner, np.arange(len(texts))), 0
    embedded = network.embed(features)
    strength = np.append(embedded[:, 0] + embedded[:, WIDTH], 0)
    logits = np.sort(strength[rows], axis=1)[:, -3:].sum(axis=1)
    for turn in range(max(3, min(30, round(updates * batch / (1.5 * len(texts)))))):
        if turn and not turn & (turn - 1):
            projected = network.project(network.embed(features))
            logits = np.concatenate([network.forward(projected, rows[at:at + WINDOWS_AT_ONCE]) for at in range(0, len(rows), WINDOWS_AT_ONCE)])
        order = np.lexsort((-logits, owner))
        chosen = np.concatenate([order[firsts], rng.permutation(np.flatnonzero(labels[owner] == 0))[: len(texts) // 2]])
        chosen = rng.permutation(chosen)
        for at in range(0, len(chosen), batch):
            picked = rows[chosen[at:at + batch]]
            used = np.unique(picked[picked >= 0])
            if not len(used):
                continue
            local = np.where(picked >= 0, np.searchsorted(used, picked), -1)
            own = features[0][used], *grams_of(used)
            _, gradient = network.gradient(own, network.embed(own), local, labels[owner[chosen[at:at + batch]]])
            step += 1
            for k, value in network.p.items():
                mean, square = moments[k]
                change = gradient[k] * common[k][:, None] if k in common else gradient[k]
                mean += 0.1 * (change - mean)
                square += 0.001 * (change**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic") -> Network:
    """Train on about ``per_label`` labelled documents of each class.

    Documents without a text or label teach nothing. Without any labelled
    document the network stays as it starts and scores near one half.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    chosen = F.broadcast(labelled_sample(known, "label", per_label, "id"))  # ``per_label`` bounds its size
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = sorted(texts.join(chosen, "id").select("id", "text", "label").toLocalIterator())
    return train([r.text for r in rows], [r.label for r in rows])


def score(docs: DataFrame, network: Network, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to the rows of ``docs``, without their text.

    Whole texts are read, in windows of ``WINDOW`` words that overlap by half.
    A null or empty text has one empty window. Repeated rows and other columns
    are kept; a column ``score`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)
    kept = docs.drop("score")
    columns = [c for c in kept.columns if c != text_column]

    def scored(batch: pa.RecordBatch) -> dict:
        texts = [lower_words(t) for t in batch.column(text_column).to_pylist()]
        return {c: batch.column(c) for c in columns} | {"score": sent.value.score(texts)}

    return map_batches(kept, scored, ", ".join([*([kept.select(*columns).schema.toDDL()] if columns else []), "score double"]), text_column)
