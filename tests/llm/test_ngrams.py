"""Language-model scores on small texts made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm import ngrams


def test_a_word_depends_on_the_two_before_it(spark):
    texts = ["x a p", "y a q"] * 100 + ["x a p", "x a q"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in ngrams.score_texts(docs, F.col("doc_id") < 200).collect()}
    assert found[200] > found[201] + 0.5


@pytest.mark.parametrize("history", [("x", "a"), ("q", "a"), ("zz", "a"), ("a", "zz"), ("zz", "zz")])
def test_chances_of_all_next_words_add_up_to_one(history):
    """Also after words, and pairs of words, that training never had."""
    texts = [t.split() + ["$"] for t in ["x a p", "y a q", "a a x p", "q"] * 5]
    grams = [Counter(tuple(t[i:i + k]) for t in texts for i in range(len(t) - k + 1)) for k in (1, 2, 3)]
    followed = [Counter(), *({g[:-1]: 0 for g in n} for n in grams[1:])]
    for k in (1, 2):
        for gram, n in grams[k].items():
            followed[k][gram[:-1]] += n
    words, tokens = sorted(grams[0]) + [("unknown",)], grams[0].total()
    context = np.array([[tokens], [followed[1].get(history[1:], 0)], [followed[2].get(history, 0)]], float)
    seen = np.array([[grams[k][history[2 - k:] + w] for w in words] for k in range(3)], float)
    prob = np.divide(seen, context, out=np.zeros_like(seen), where=context > 0)
    bins = np.array([[ngrams.STEPS * k + 3, *([4] * (k + 1) + [-1] * (2 - k))] for k in range(3)])
    for mix in (ngrams.even_mixture(3), ngrams.learn(bins, np.array([5.0, 3, 9]), 0.1)):
        bucket = ngrams.context_bucket(np.repeat(context, len(words), 1))
        chance = (np.vstack([prob, np.full(len(words), 1 / len(words))]).T * mix[bucket]).sum(1)
        assert chance.sum() == pytest.approx(1)
