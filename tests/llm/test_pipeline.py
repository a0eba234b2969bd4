"""Stages of the corpus pipeline on small texts made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_secrets_are_masked_in_every_row(spark):
    # Made-up credentials.
    rows = [(None, "one token=abcdefghijkl1 end", None, "a"), (None, "other token=abcdefghijkl2", None, "a"),
            (7, "token=abcdefghijkl3 tail", None, "a"), (7, "a clean text that repeats an id", None, "b")]
    kept = corpus_pipeline.mask_secrets(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r["text"] for r in kept.collect()) == [
        "[secret] tail", "a clean text that repeats an id", "one [secret] end", "other [secret]"]


def test_texts_in_unlearned_languages_go(spark):
    rng = random.Random(3)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    known = [(i, text("abcde" if i % 2 else "mnopq"), "xx" if i % 2 else "yy", "a") for i in range(200)]
    other = [(200, text("rstuvwxyz"), None, "a"), (201, "привет как дела " * 5, None, "a"), (202, "12 34", None, "a"), (203, None, None, "a")]
    docs = spark.createDataFrame(known + other, SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == set(range(200))
    unlabelled = corpus_pipeline.keep_languages(spark, docs.where("lang is null"), "")
    assert {r["doc_id"] for r in unlabelled.collect()} == {200, 201}


def test_one_row_of_each_group_stays(spark):
    one, two = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(5, one, None, "late"), (3, one, None, "first"), (3, one, None, "first"), (None, one, None, "none"),
            (None, two, None, "other"), (None, two + " end", None, "other"), (3, "an own text under a repeated id", None, "own")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r["source"] for r in kept.collect()) == ["first", "other", "own"]
