"""Thresholds of the toxicity scores."""

import numpy as np

from tunestar.llm import toxicity


def test_thresholds_come_from_texts_outside_the_sample(spark, monkeypatch):
    seen = {}

    def noted(languages, guess, z, labels, rows, weight):
        seen["share"] = [(rows * weight)[labels == k].sum() for k in (0, 1)]
        seen["rows"] = rows.sum()
        return np.zeros(languages)
    monkeypatch.setattr(toxicity, "thresholds", noted)
    # Made-up texts; one in ten is labelled toxic.
    rows = [(i, f"word{i % 7} plain" + " vile" * (i % 10 == 0), "xx", int(i % 10 == 0)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"), per_class=30)
    assert seen["rows"] > 900 and np.allclose(seen["share"], [900, 100])
