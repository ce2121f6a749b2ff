"""Language of a text: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import in_pieces, utf8
from ledgerline.session import stored

UNDETERMINED = "und"
LONGEST_GRAM = 5
#: A word or n-gram is known from this many occurrences on.
LEAST_SEEN = 3
#: Signs such as ½ and ², which regular expressions take for letters.
NUMBER_SIGNS = "".join(c for c in map(chr, range(0x3000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
WORDS = re.compile(rf"[^\W\d_{NUMBER_SIGNS}]+")


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word; its edges count as characters from two on."""
    padded = f"<{word}>" if size > 1 else word
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language, and the rows of each known word and n-gram in them.

    Frequencies are relative to their mean over the languages. Row 0 is all
    zero and stands for what is not known at all.
    """

    languages: list[str]
    frequencies: np.ndarray
    words: dict[str, int]
    grams: dict[int, dict[str, int]]

    def rows_of(self, word: str) -> list[int]:
        """The rows that judge a word, by their mean: its own, or those of its longest known n-grams.

        For an unseen word the lengths are tried from long to short, and the
        first with a known n-gram decides.
        """
        known = self.words.get(word)
        if known is not None:
            return [known]
        for size, table in self.grams.items():
            found = [table[gram] for gram in grams(word, size) if gram in table]
            if found:
                return found
        return [0]

    def evidence(self, words: Iterable[str]) -> np.ndarray:
        """Each word's relative log frequency in each language."""
        rows = [self.rows_of(word) for word in words]
        if not rows:
            return np.zeros((0, len(self.languages)), np.float32)
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        flat = np.fromiter(chain.from_iterable(rows), np.int64, counts.sum())
        return np.add.reduceat(self.frequencies[flat], np.cumsum(counts) - counts) / counts[:, None]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each whole text; ``und`` and 0 without a letter."""
        rows: defaultdict[str, int] = defaultdict(count().__next__)
        sums = np.full((len(texts), len(self.languages)), np.nan)
        places = [np.fromiter(map(rows.__getitem__, WORDS.findall(text.lower())), np.int64) for text in texts]
        table = self.evidence(rows)
        for i, place in enumerate(places):
            if len(place) and len(self.languages):
                sums[i] = table[place].sum(axis=0)
        found = ~np.isnan(sums).any(axis=1) & bool(self.languages)
        best = np.where(found, np.nan_to_num(sums).argmax(axis=1) if self.languages else 0, 0)
        spread = np.exp(sums - sums.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1)
        return ([self.languages[i] if known else UNDETERMINED for i, known in zip(best, found)],
                np.where(found, 1 / np.where(found, spread, 1), 0.0))


def _log_frequencies(counts: list[Counter]) -> tuple[list[str], np.ndarray]:
    """Known entries, and their smoothed log frequency by language less the mean over languages."""
    seen = sum(counts, Counter())
    entries = [entry for entry, times in seen.items() if times >= LEAST_SEEN]
    table = np.array([[own[entry] for own in counts] for entry in entries], float).reshape(-1, len(counts))
    totals = np.array([own.total() for own in counts], float)
    logs = np.log((table + 0.1) / (totals + 0.1 * max(len(seen), 1)))
    return entries, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


def train_language_model(texts: list[tuple[str, str]]) -> LanguageModel:
    """Count words and n-grams of (language, text) pairs."""
    words: dict[str, Counter] = {language: Counter() for language in sorted({lang for lang, _ in texts})}
    for language, text in texts:
        words[language].update(WORDS.findall((text or "").lower()))
    if not words:
        return LanguageModel([], np.zeros((1, 0), np.float32), {}, {})
    kinds, blocks, start = [], [np.zeros((1, len(words)), np.float32)], 1
    for size in (None, *range(LONGEST_GRAM, 0, -1)):
        counts = list(words.values())
        if size:
            counts = [Counter(gram for word in own for gram in grams(word, size)) for own in counts]
        entries, block = _log_frequencies(counts)
        kinds.append(dict(zip(entries, range(start, start + len(entries)))))
        blocks.append(block)
        start += len(entries)
    return LanguageModel(list(words), np.concatenate(blocks), kinds[0], dict(zip(range(LONGEST_GRAM, 0, -1), kinds[1:])))


def fit_language_model(docs: DataFrame, max_texts: int = 1500, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``max_texts`` texts of each language, taken by a hash of id and text.

    Repeated rows count once there, so rows with one id or none stay within
    the bound. Rows without a language are ignored; without any labelled row the model
    knows no language and answers ``und``.
    """
    rows = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
        F.xxhash64(F.lit("language"), id_col, text_col).alias("order"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("texts"))
    share = F.pmod("order", F.lit(1_000_000)) * F.col("texts") < 1_000_000 * max_texts
    # One row a language: broadcast, so that texts are filtered where they are read.
    sample = stored(rows.join(F.broadcast(sizes), "lang").where(share).select("lang", "text", "order").distinct(), "language_id")
    return train_language_model([tuple(row) for row in sample.select("lang", "text").collect()])


def detected_language(model: LanguageModel, text: Column) -> Column:
    """Language and score of each whole text, as a struct."""
    @F.arrow_udf("struct<lang:string, score:double>")
    def detect(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for piece in in_pieces(utf8(texts), 8 << 20):  # large pieces, as every distinct word is judged once in each
            names, certain = model.predict([text.decode("utf8", "replace") for text in piece])
            languages += names
            scores.append(certain)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.concatenate(scores))],
                                          ["lang", "score"])
    return detect(text)
