"""Quality measures against a plain count, and the estimated posterior on votes of known quality."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from ledgerline.llm import quality_votes

PROSE = ("The river rose after three days of rain, and by evening the lower fields were under water. "
         "Nobody in the village had seen it climb so fast.\nFamilies carried what they could to the school on the hill. "
         "Some brought chickens, others a radio or a box of letters.\nWhen morning came the bridge was gone. "
         "A boat from the next town brought bread, blankets and news that the dam had held.")


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_measures_and_verdicts(documents):
    texts = [None, "", "a b c", "a b c a b c", "x x x x", PROSE, PROSE.upper(), "é ö   ü\n\n \na\na", PROSE + "\n" + PROSE,
             " | ".join(PROSE.split()), " ".join(w + "###" for w in PROSE.split()), "Der " * 300, "b\r\nb\r\nb", "word " * 20_000]
    rows = {r.doc_id: r for r in quality_votes.quality_posterior(documents(texts + [PROSE] * 30)).collect()}
    assert len(rows) == len(texts) + 30
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text)
        assert 0 <= r.quality <= 1
    assert rows[5].quality > 0.9
    assert max(rows[i].quality for i in (9, 10, 11)) < 0.5
    assert quality_votes.quality_posterior(documents(["a"]).limit(0)).count() == 0


def test_accuracies_are_learnt_from_agreement():
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.7
    accuracy = np.array([0.95, 0.9, 0.85, 0.8, 0.55])
    right = rng.random((len(good), 5)) < accuracy
    votes = np.where(right == good[:, None], 1, -1) * (rng.random((len(good), 5)) < 0.8)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior = quality_votes.estimate_posteriors(patterns, counts.astype(float))[which]
    decided = (posterior >= 0.5) == good
    assert decided.mean() > 0.93
    assert decided.mean() >= ((votes.sum(axis=1) > 0) == good).mean()
    sure = posterior > 0.95
    assert abs(good[sure].mean() - posterior[sure].mean()) < 0.03
