"""Document quality by weak supervision: rules vote, their accuracies are estimated, a posterior decides."""

from __future__ import annotations

import re
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import utf8
from ledgerline.session import stored

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
MIN_WORDS = 50
#: A word of letters alone, with one mark of punctuation after it at most.
PLAIN_WORD = re.compile(rb"(?<!\S)[A-Za-z\x80-\xff'-]+[.,;:!?]?(?!\S)")
SENTENCE_END = re.compile(rb"[a-z\x80-\xff][.!?](?!\S)")

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_distinct_words", "n_upper", "n_lower", "n_plain_words", "n_sentence_ends"]


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found at least twice in the text."""
    n = len(words)
    if n <= size:
        return 0
    first_seen: dict[bytes, int] = {}
    ids = np.fromiter(map(first_seen.setdefault, words, count()), np.int64, n)
    windows = ids[:n - size + 1]
    for i in range(1, size):
        windows = np.unique(windows * n + ids[i:n - size + 1 + i], return_inverse=True)[1]
    repeated = np.bincount(windows)[windows] > 1
    hit = np.zeros(n, bool)
    for i in range(size):
        hit[i:i + len(repeated)] |= repeated
    return int(hit.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The counts that the rules look at, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words), len(b"".join(words).decode("utf8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines), len(lines) - len(set(lines)), repeated_window_words(words), len(set(words)),
        len(text) - len(text.translate(None, UPPER)), len(text) - len(text.translate(None, LOWER)),
        len(PLAIN_WORD.findall(text)), len(SENTENCE_END.findall(text)))


def text_measures(text: Column) -> Column:
    """``measure`` of a text column, as a struct of longs."""
    @F.arrow_udf(f"struct<{', '.join(f'{name}:long' for name in MEASURES)}>")
    def measure_all(texts: pa.Array) -> pa.Array:
        table = np.array([measure(raw) for raw in utf8(texts)], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in table.T], MEASURES)
    return measure_all(text)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(bad: Column, good: Column | None = None) -> Column:
    """-1 for bad, else 1 for good, else 0 to abstain."""
    return F.when(bad, -1).when(F.lit(False) if good is None else good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row that has the columns of ``MEASURES``.

    Rules that look for one defect abstain where they do not find it; only
    signs of running prose vote for good quality.
    """
    enough = F.col("n_words") >= MIN_WORDS
    plain, ends = _share("n_plain_words", "n_words"), _share("n_sentence_ends", "n_words")
    word_length = _share("word_chars", "n_words")
    return {
        "symbols": _vote(_share("n_symbols", "n_words") > 0.1),
        "capitals": _vote(F.col("n_upper") > F.col("n_lower")),
        "repeated_lines": _vote(_share("n_dup_lines", "n_lines") > 0.5),
        "repeated_windows": _vote(_share("n_repeat_words", "n_words") > 0.3),
        "word_length": _vote((word_length < 2) | (word_length > 15)),
        "vocabulary": _vote(F.col("n_distinct_words") < F.sqrt("n_words"),
                            enough & (F.col("n_distinct_words") > 3 * F.sqrt("n_words"))),
        "plain_words": _vote(plain < 0.7, plain > 0.9),
        "sentences": _vote(enough & (ends < 0.004), enough & ends.between(0.01, 0.3)),
    }


def estimate_posteriors(patterns: np.ndarray, weights: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of good quality for each pattern of votes, by expectation-maximisation.

    ``patterns`` has a row per pattern and a column per rule; ``weights`` says
    how many documents voted so. Rules are taken as independent given the
    quality; each has its own chance of every vote for good and for bad
    documents, smoothed by one made-up document in which it tends to be right.
    Starts from the balance of votes.
    """
    balance = patterns.sum(axis=1) / np.maximum(np.abs(patterns).sum(axis=1), 1)
    good = 1 / (1 + np.exp(-4 * balance))
    if not len(good):
        return good
    votes = np.stack([patterns == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    leaning = np.array([0.1, 0.3, 0.6])
    for _ in range(rounds):
        log_odds = np.log((good @ weights + 1) / ((1 - good) @ weights + 1))
        tables = []
        for share, prior in ((good, leaning), (1 - good, leaning[::-1])):
            counts = np.einsum("p,prv->rv", share * weights, votes) + prior
            tables.append(np.log(counts / counts.sum(axis=1, keepdims=True)))
        score = log_odds + np.einsum("prv,rv->p", votes, tables[0] - tables[1])
        new = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def quality_posterior(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, votes and quality of each document, one row per input row.

    ``quality`` is the posterior probability of good quality, 0 to 1.
    Accuracies come from all documents: they are counted by their pattern of
    votes, of which there are at most three to the power of the number of
    rules, and the estimation runs on these counts. Null and empty texts
    have zero counts and are judged by the votes that follow from them.
    """
    votes = rule_votes()
    rows = docs.select(F.col(id_col), text_measures(F.col(text_col)).alias("measures")).select(id_col, "measures.*")
    pattern = F.lit(0)
    for vote in votes.values():
        pattern = pattern * 3 + vote + 1
    rows = stored(rows.select("*", F.struct(*[v.alias(k) for k, v in votes.items()]).alias("votes"),
                              pattern.alias("pattern")), "quality_votes")
    counted = rows.groupBy("pattern").count().orderBy("pattern").collect()
    codes = np.array([row["pattern"] for row in counted], np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(votes))[::-1] % 3 - 1
    good = estimate_posteriors(patterns, np.array([row["count"] for row in counted], float))
    posterior = rows.sparkSession.createDataFrame(list(zip(codes.tolist(), good.tolist())), "pattern int, quality double")
    return rows.join(F.broadcast(posterior), "pattern").drop("pattern")


def base_failed() -> Column:
    """True for texts under ``MIN_WORDS`` words, or with over half their words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
