"""Language identification: nearest of several centroids per language in n-gram space."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclim.llm.samples import labelled_sample
from sparkclim.llm.texts import map_batches

BUCKETS_LOG2 = 13
BUCKETS = 1 << BUCKETS_LOG2
BLOCK = 1 << 20  # characters counted at a time; n-grams don't cross blocks
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams of one to three letters, words marked by a space; None without a letter."""
    counts, found = np.zeros(BUCKETS), False
    for at in range(0, len(text or ""), BLOCK):
        codes = np.frombuffer(f" {text[at:at + BLOCK].lower()} ".encode("utf-32-le"), np.uint32)
        codes = np.where(_letters()[codes], codes, np.uint32(32))
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        if len(codes) > 1:
            found, hashed = True, np.zeros(len(codes), np.uint32)
            for n in range(3):
                hashed = hashed[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n)
                counts += np.bincount((hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS_LOG2), minlength=BUCKETS)
    return counts if found else None


@dataclass
class Centroids:
    """A fitted classifier: unit centroids, their languages and how far their texts lie at most."""

    weights: np.ndarray
    centres: np.ndarray
    languages: list[str]
    reach: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.weights)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid and cosine to it."""
        cosines = self.vectors(counts) @ self.centres.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0.0, 1.0)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 15, seed: int = 0) -> np.ndarray:
    """Unit centres of spherical k-means; fewer where the vectors are fewer."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:clusters]]
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = unit(np.array([vectors[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit(docs: DataFrame, clusters: int = 4, per_language: int = 1000, id_column: str = "doc_id",
        text_column: str = "text", language_column: str = "lang") -> Centroids:
    """Fit centroids from documents with a language.

    n-gram weights are inverse document frequencies over all of ``docs``.
    Centroids come from about ``per_language`` documents of each language, whose
    vectors meet in one task for each language; only centroids reach the driver.
    Texts without letters and rows without a language teach nothing; with no
    usable row at all, the classifier knows no language.
    """
    docs = docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    )

    def frequencies(batch: pa.RecordBatch) -> dict:
        found = [c for c in map(ngram_counts, batch.column("text").to_pylist()) if c is not None]
        seen = np.sum([c > 0 for c in found], axis=0) if found else np.zeros(BUCKETS)
        return {"bucket": np.arange(-1, BUCKETS), "n": np.concatenate([[len(found)], seen]).astype(np.int64)}

    counted = map_batches(docs, frequencies, "bucket int, n long", "text").groupBy("bucket").agg(F.sum("n")).collect()
    n = np.zeros(BUCKETS + 1)
    for bucket, count in counted:
        n[bucket + 1] = count
    weights = np.log((1 + n[0]) / (1 + n[1:])) + 1

    def profiles(batch: pa.RecordBatch) -> dict:
        found = [None if (c := ngram_counts(t)) is None else unit(np.log1p(c) * weights).astype(np.float32).tobytes() for t in batch.column("text").to_pylist()]
        return {"id": batch.column("id"), "lang": batch.column("lang"), "vector": found}

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array([np.frombuffer(v, np.float32) for v in rows.sort_values(["id", "vector"]).vector])
        centres = cluster(vectors, clusters)
        cosines = vectors @ centres.T
        own = cosines.argmax(axis=1)
        farthest = np.array([1 - cosines[own == c, c].min(initial=1.0) for c in range(len(centres))])
        return pd.DataFrame({"lang": rows.lang.iloc[0], "at": range(len(centres)), "centre": [c.astype(np.float32).tobytes() for c in centres], "reach": (1 + farthest) / 2})

    sample = labelled_sample(docs, "lang", per_language, "id")
    vectors = map_batches(sample, profiles, f"id {docs.schema['id'].dataType.simpleString()}, lang string, vector binary", "text").where("vector is not null")
    fitted = vectors.groupBy("lang").applyInPandas(centroids, "lang string, at int, centre binary, reach double").collect()
    fitted.sort(key=lambda r: (r.lang, r.at))
    centres = np.array([np.frombuffer(r.centre, np.float32) for r in fitted]).reshape(-1, BUCKETS)
    return Centroids(weights, centres, [r.lang for r in fitted], np.array([r.reach for r in fitted]))


def identify(docs: DataFrame, model: Centroids, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected`` to the rows of ``docs``.

    A null text or one without letters is ``und`` with score 0. Other texts get
    the language of the nearest centroid. Those whose distance lies over
    halfway between the farthest text that the centroid was fitted on and the
    greatest distance there is are rejected too: they share next to nothing
    with any language known. Repeated rows and other columns are kept; columns
    that already have a result's name are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score", "rejected")
    columns = kept.columns

    def identified(batch: pa.RecordBatch) -> dict:
        known, texts = sent.value, batch.column(text_column).to_pylist()
        languages, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), [True] * len(texts)
        if known.languages:
            for i, text in enumerate(texts):
                if (counts := ngram_counts(text)) is not None:
                    best, cosine = known.nearest(counts[None])
                    languages[i], scores[i] = known.languages[best[0]], cosine[0]
                    rejected[i] = bool(1 - cosine[0] > known.reach[best[0]])
        return {name: batch.column(name) for name in columns} | {"lang_pred": languages, "score": scores, "rejected": rejected}

    return map_batches(kept, identified, kept.schema.toDDL() + ", lang_pred string, score double, rejected boolean", text_column)
