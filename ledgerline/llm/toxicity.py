"""Toxicity scores from a small convolutional network over hashed words, trained in numpy."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import in_pieces, utf8
from ledgerline.session import stored

BUCKETS = 1 << 15
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Words over which each filter's maximum is taken; a text has as many maxima as stretches.
STRETCH = 32
#: Word starts, in bytes, that are hashed besides the whole word, so that unseen forms of a word count.
STARTS = (3, 5, 7)
#: Everything but letters, digits and non-ASCII characters ends a word; A to Z are lower-cased.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())
#: Stretches scored at a time, which bounds the memory a long text needs.
BLOCK = 1024


def word_buckets(words: list[bytes]) -> np.ndarray:
    """Hash buckets of each word and of its starts; bucket 0 belongs to the padding."""
    parts = [words, *([b"^" + word[:n] for word in words] for n in STARTS)]
    codes = [np.fromiter(map(crc32, part), np.int64, len(words)) for part in parts]
    return np.stack(codes, axis=1) % (BUCKETS - 1) + 1


def as_stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the distinct words, each text's words as rows of them, and stretches per text.

    Texts are padded to whole stretches and end in padding as wide as the
    widest filter reaches, so that no filter sees two texts.
    """
    rows: defaultdict[bytes, int] = defaultdict(count().__next__, {})
    rows[b""]
    places, counts = [], []
    for text in texts:
        words = text.translate(WORD_BYTES).split()
        size = -(-(len(words) + WIDTHS[-1] - 1) // STRETCH)
        row = np.zeros(size * STRETCH, np.int32)
        row[:len(words)] = np.fromiter(map(rows.__getitem__, words), np.int32, len(words))
        places.append(row)
        counts.append(size)
    buckets = word_buckets(list(rows))
    buckets[0] = 0
    return buckets, np.concatenate(places) if places else np.empty(0, np.int32), np.array(counts, np.int64)


@dataclass
class ToxicityModel:
    """Weights of the network; ``thresholds`` holds the calibrated one of each language."""

    embedding: np.ndarray
    kernels: list[np.ndarray]
    offsets: np.ndarray
    top: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, buckets: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Response of each filter at each word, as stretches by words by filters."""
        steps = np.concatenate([step for kernel in self.kernels for step in kernel], axis=1)
        known = (self.embedding[buckets].sum(axis=1) @ steps).astype(np.float32)
        reach = np.append(words, np.zeros(WIDTHS[-1] - 1, np.int32))
        response, column = np.empty((len(words), len(self.offsets)), np.float32), 0
        for number, width in enumerate(WIDTHS):
            own = response[:, number * FILTERS:(number + 1) * FILTERS]
            own[:] = self.offsets[number * FILTERS:(number + 1) * FILTERS]
            for i in range(width):
                own += known[:, column:column + FILTERS][reach[i:i + len(words)]]
                column += FILTERS
        return response.reshape(-1, STRETCH, len(self.offsets))

    def pooled(self, maxima: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Per text: each filter's maximum over all stretches, then the mean of its maxima."""
        starts = np.cumsum(counts) - counts
        return np.hstack([np.maximum.reduceat(maxima, starts), np.add.reduceat(maxima, starts) / counts[:, None]])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of being toxic for each whole text; without words it is that of no response."""
        if not texts:
            return np.empty(0)
        buckets, words, counts = as_stretches(texts)
        step, overlap = BLOCK * STRETCH, STRETCH
        maxima = np.concatenate([self.responses(buckets, words[i:i + step + overlap])[:BLOCK].max(axis=1)
                                 for i in range(0, len(words), step)])
        maxima = np.maximum(maxima, 0)
        return 1 / (1 + np.exp(-np.clip(self.pooled(maxima, counts) @ self.top + self.bias, -50, 50)))


def _first_guess(texts: list[bytes], toxic: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Small random weights, but for one filter that starts from each bucket's share of toxic texts."""
    seen = np.zeros((2, BUCKETS))
    for text, label in zip(texts, toxic):
        words = list(set(text.translate(WORD_BYTES).split()))
        seen[int(label), np.unique(word_buckets(words))] += 1
    base = toxic.sum() + 1, len(toxic) - toxic.sum() + 1
    odds = np.log((seen[1] + 0.5) / base[0]) - np.log((seen[0] + 0.5) / base[1])
    odds *= np.minimum(1, seen.sum(axis=0) / 5)
    embedding = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS))
    embedding[:, 0] = np.clip(odds, -1, 4) / (1 + len(STARTS))
    embedding[0] = 0
    kernels = [rng.normal(0, 0.3, (width, DIMENSIONS, FILTERS)) for width in WIDTHS]
    kernels[0][0, :, 0] = np.eye(DIMENSIONS)[0]
    top = np.full(2 * FILTERS * len(WIDTHS), 0.01)
    top[[0, FILTERS * len(WIDTHS)]] = 1
    return ToxicityModel(embedding, kernels, np.zeros(FILTERS * len(WIDTHS)), top, -3.0)


def summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the vectors in ``values`` by their row number."""
    rows, values = rows.ravel(), values.reshape(-1, values.shape[-1])
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1)


def train(texts: list[bytes], toxic: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02,
          seed: int = 7) -> ToxicityModel:
    """Fit the network to labelled texts by Adagrad; only the words behind a maximum are updated."""
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, float)
    model = _first_guess(texts, toxic, rng)
    weights = [model.embedding, *model.kernels, model.offsets, model.top, np.array([model.bias])]
    squares = [np.full(w.shape, 0.1) for w in weights]

    def update(number: int, gradient: np.ndarray, rows=slice(None)) -> None:
        squares[number][rows] += gradient ** 2
        weights[number][rows] -= rate * gradient / np.sqrt(squares[number][rows])

    prepared = [as_stretches([text]) for text in texts]
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            picked = order[start:start + batch]
            shift = np.cumsum([0, *(len(prepared[i][0]) for i in picked)])
            buckets = np.concatenate([prepared[i][0] for i in picked])
            words = np.concatenate([prepared[i][1] + s for i, s in zip(picked, shift)])
            counts = np.concatenate([prepared[i][2] for i in picked])
            response = model.responses(buckets, words)
            where = response.argmax(axis=1)
            maxima = np.maximum(np.take_along_axis(response, where[:, None], 1)[:, 0], 0)
            pooled = model.pooled(maxima, counts)
            error = 1 / (1 + np.exp(-np.clip(pooled @ model.top + weights[-1][0], -50, 50))) - toxic[picked]
            error /= len(picked)

            texts_of = np.repeat(np.arange(len(picked)), counts)
            filters = len(model.offsets)
            back = error[:, None] * model.top
            highest = maxima == pooled[texts_of, :filters]
            slope = (back[texts_of, :filters] * highest + (back[:, filters:] / counts[:, None])[texts_of]) * (maxima > 0)
            reach = np.append(words, np.zeros(WIDTHS[-1] - 1, np.int32))
            vectors = model.embedding[buckets].sum(axis=1)
            change = np.zeros_like(vectors)
            for number, kernel in enumerate(model.kernels):
                own = slice(number * FILTERS, (number + 1) * FILTERS)
                places = where[:, own] + np.arange(len(where))[:, None] * STRETCH
                gradient = np.zeros_like(kernel)
                for i, step in enumerate(kernel):
                    word = reach[places + i]
                    gradient[i] = np.einsum("sfd,sf->df", vectors[word], slope[:, own])
                    change += summed(word, slope[:, own, None] * step.T, len(change))
                update(1 + number, gradient)
            update(len(weights) - 3, slope.sum(axis=0))
            update(len(weights) - 2, pooled.T @ error + 1e-4 * model.top)
            update(len(weights) - 1, np.array([error.sum()]))
            moved = np.flatnonzero(np.abs(change).sum(axis=1))
            touched, place = np.unique(buckets[moved], return_inverse=True)
            each = np.repeat(change[moved], buckets.shape[1], axis=0)
            update(0, summed(place, each, len(touched)), touched)
            model.embedding[0] = 0
    model.bias = float(weights[-1][0])
    return model


def best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the fewest errors, closest to one half among equals."""
    order = np.sort(scores)
    cuts = np.unique([0.5, *((order[1:] + order[:-1]) / 2)])
    missed = np.searchsorted(np.sort(scores[toxic]), cuts)
    alarms = (~toxic).sum() - np.searchsorted(np.sort(scores[~toxic]), cuts)
    return float(min(zip(missed + alarms, np.abs(cuts - 0.5), cuts))[2])


def calibrate(model: ToxicityModel, texts: list[bytes], toxic: np.ndarray) -> None:
    """Shift the scores so that one half is the best threshold overall."""
    scores = np.concatenate([model.scores([text]) for text in texts])
    overall = np.clip(best_threshold(scores, toxic), 0.01, 0.99)
    model.bias -= float(np.log(overall / (1 - overall)))


def language_thresholds(scored: DataFrame, least: int = 30, bins: int = 1000) -> dict[str, float]:
    """The best threshold of each language, from all rows with ``lang``, ``toxic`` and ``score``.

    Rows are counted by language, label and range of scores. Languages with
    fewer than ``least`` toxic or clean rows have none: it would turn on any odd one.
    """
    toxic = F.col("toxic").cast("long")
    cells = scored.where("lang IS NOT NULL").groupBy("lang", F.floor(F.col("score") * bins).cast("int").alias("bin")).agg(
        F.sum(toxic).alias("toxic"), F.sum(1 - toxic).alias("clean"))
    enough = F.least(F.sum("toxic"), F.sum("clean")) >= least
    sums = cells.groupBy("lang").agg(F.collect_list(F.struct("bin", "toxic", "clean")).alias("cells"), enough.alias("enough"))
    thresholds = {}
    for lang, own in sums.where("enough").select("lang", "cells").collect():
        counts = np.zeros((bins + 2, 2), np.int64)
        for cell in own:
            counts[cell.bin + 1] = cell.toxic, cell.clean
        errors = np.cumsum(counts[:-1, 0]) + counts[:, 1].sum() - np.cumsum(counts[:-1, 1])
        cuts = np.arange(bins + 1) / bins
        thresholds[lang] = float(min(zip(errors, np.abs(cuts - 0.5), cuts))[2])
    return thresholds


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 6000, id_col: str = "doc_id",
                 text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic") -> ToxicityModel:
    """Train on at most about ``max_texts`` labelled texts, and set thresholds by all the others.

    The sample is taken by a hash of id and text, and repeated rows count once
    in it, so documents with one id stay within the bound. A quarter of it
    centres the scores; then every labelled row that the network was not
    trained on is scored, and each language gets its own threshold. With
    fewer than two labels of either kind nothing can be learnt and every text
    gets the same low score.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(id_col).agg((F.max(label_col) == 1).alias("toxic"))
    rows = docs.select(id_col, F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    share = max_texts / max(rows.join(known, id_col).count(), max_texts)
    rows = rows.withColumn("place", F.xxhash64(F.lit("toxicity"), id_col, "text"))
    sampled = F.pmod("place", F.lit(1_000_000)) < share * 1_000_000
    fitted = sampled & (F.pmod(F.shiftright("place", 32), F.lit(4)) != 0)
    sample = rows.where(sampled).join(known, id_col).select("text", "lang", "toxic", "place", fitted.alias("fitted"))
    sample = stored(sample.distinct(), "toxicity")
    sample = sorted(map(tuple, sample.select("place", "text", "toxic", "fitted").collect()), key=lambda row: row[0])
    parts = [[row for row in sample if row[3] == own] for own in (True, False)]
    (texts, toxic), (rest, marks) = [([(row[1] or "").encode() for row in part], np.array([row[2] for row in part], bool))
                                     for part in parts]
    model = train(texts, toxic)
    if 0 < marks.sum() < len(marks):
        calibrate(model, rest, marks)
        # Scored before the labels are joined, so that scores are shuffled and not texts.
        scored = rows.where(~fitted).select(id_col, "lang", toxicity_score(model, F.col("text")).alias("score"))
        model.thresholds = language_thresholds(scored.join(known, id_col))
    return model


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of each whole text, 0 to 1."""
    @F.arrow_udf("double")
    def score_all(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.scores(piece) for piece in in_pieces(utf8(texts))]))
    return score_all(text)


def is_toxic(model: ToxicityModel, score: Column, lang: Column) -> Column:
    """True where the score reaches the threshold of the text's language, or one half without one."""
    known = [x for pair in model.thresholds.items() for x in map(F.lit, pair)]
    threshold = F.create_map(*known)[lang] if known else F.lit(None).cast("double")
    return score >= F.coalesce(threshold, F.lit(0.5))


def remove_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents below their language's threshold, with all their columns."""
    return docs.where(~is_toxic(model, toxicity_score(model, F.col(text_col)), F.col(lang_col)))
