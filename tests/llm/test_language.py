"""Language scores against all segmentations, on words made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tunestar.llm import language


def cuts(word, prob):
    """Probability of a word, and how often each piece is used, from all its segmentations."""
    total, used = 0.0, dict.fromkeys(prob, 0.0)

    def go(at, p, taken):
        nonlocal total
        if at == len(word):
            total += p
            for piece in taken:
                used[piece] += p
        for piece in prob:
            if word.startswith(piece, at):
                go(at + len(piece), p * prob[piece], [*taken, piece])
    go(0, 1.0, [])
    return total, {piece: n / total for piece, n in used.items()}


def test_sums_all_segmentations_of_long_words():
    prob = {"a": 0.2, "b": 0.3, "c": 0.1, "abcab": 0.2, "ca": 0.15, "bcabcabcab": 0.05}
    tree = language.Pieces(sorted(prob))
    vector = np.array([1e-9, *(prob[p] for p in sorted(prob))])
    words = ["abc" * 13 + "a", "b", "cab", "ccc"]
    lattice = language.Lattice(words, tree)
    want = [cuts(w, prob) for w in words]
    assert lattice.log_probability(vector[:, None])[:, 0] == pytest.approx([math.log(p) for p, _ in want])
    used = lattice.expected(vector, np.array([1.0, 2, 3, 4]))
    assert used[1:] == pytest.approx([sum(n * u[p] for n, (_, u) in zip([1, 2, 3, 4], want)) for p in sorted(prob)])


def test_very_long_words_and_texts_without_letters():
    rng = random.Random(1)
    counts = {k: Counter("".join(rng.choices(letters, k=6)) for _ in range(50)) for k, letters in {"aa": "abcd", "bb": "cdef"}.items()}
    model = language.fit(counts, [*"abcdef", "ab", "ef"])
    pred, score = model.predict(["abcd" * 5000, "fedc" * 5000, "½ ² ① 12 _", "", None, "漢字" * 300])
    assert pred[:5] == ["aa", "bb", "und", "und", "und"] and np.isfinite(score).all() and pred[5] in counts


def test_every_labelled_text_teaches(spark):
    rows = [("ab abc", "xx")] * 900 + [("ba", "yy"), ("cc b", "yy")] * 3 + [(None, "yy"), ("ab", None), ("12", "zz")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    pieces = ["a", "ab", "b", "c"]
    model = language.train(docs, pieces)
    want = language.fit({"xx": Counter({"ab": 900, "abc": 900}), "yy": Counter(["ba", "cc", "b"] * 3)}, pieces)
    assert model.languages == want.languages and model.prob == pytest.approx(want.prob)
    once = language.train(docs.union(spark.createDataFrame([(-1, "ccccccccc", "yy")], docs.schema)), pieces)
    assert once.prob[1, 4] > model.prob[1, 4] + 0.1


def test_usual_probability_is_the_median_of_all_texts(spark):
    model = language.fit({"xx": Counter({"ab": 9, "a": 1}), "yy": Counter({"cd": 5})}, list("abcd"))
    texts = ["a", "b", "ab ab a", "aab", "12", None] * 200 + ["cxd"]
    best, each = model.closest(texts)
    found = language.usual(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    assert found == pytest.approx([np.median(each[best == k]) for k in (0, 1)], abs=1e-3)


def test_words_of_earlier_texts_are_not_worked_out_again(monkeypatch):
    model = language.fit({"xx": Counter({"ab": 9, "a": 1}), "yy": Counter({"cd": 5})}, list("abcd"))
    worked_out, lattice = [], language.Lattice
    monkeypatch.setattr(language, "Lattice", lambda words, pieces: worked_out.extend(words) or lattice(words, pieces))
    first, second = ["ab cd", "AB, é1ab", None], ["cd dd", "", "ab"]
    found = [model.totals(first), model.totals(second)]
    assert worked_out == ["ab", "cd", "é", "dd"]
    for most in (0, 3):  # forgetting words changes nothing
        other = language.Model(model.languages, model.pieces, model.prob, language.Words(most))
        for texts, want in zip([first, second], found):
            assert all((a == b).all() for a, b in zip(other.totals(texts), want))
