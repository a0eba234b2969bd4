"""Groups of equal texts against a plain grouping of small texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from tunestar.llm import exact_texts, queries

SCHEMA = "doc_id long, text string, bare string, print long, id string"  # with names that clash
BLANK = str.maketrans("", "", " \t\n\x0b\x0c\r")


def wanted(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").translate(BLANK), []).append((-len(text or ""), i is None, i or 0, i))
    for i, text, *_ in rows:
        bare = (text or "").translate(BLANK)
        yield (i, min(groups[bare])[3], len(groups[bare]), hashlib.sha256(bare.encode()).hexdigest())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é\n\t", k=rng.randint(0, 6))) for _ in range(300)]
    texts += [None, "", " \x0b", "\x00", "a b", "x" * 100_000, "x " * 100_000, "😀 a", "😀a "]
    some = [(i, t, "own", 7, "clash") for i, t in enumerate(texts)]
    return some + some[:5] + [(None, "ab", None, None, None), (None, "only here", None, None, None), (3, "another text", None, None, None)]


@pytest.mark.parametrize("print_bits", [64, 3])
def test_equals_a_plain_grouping_also_when_fingerprints_clash(spark, rows, print_bits):
    found = exact_texts.exact_copies(spark.createDataFrame(rows, SCHEMA), print_bits=print_bits).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(wanted(rows), key=repr)


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    parts = [np.r_[rng.integers(0, 2**64, 500, np.uint64), np.arange(50, dtype=np.uint64), np.full(k * 10, 2**64 - 1, np.uint64)] for k in range(4)]
    filters = [exact_texts.Filter.of(p, 9) for p in parts]
    import pandas as pd
    merged = exact_texts.Filter.merged(pd.DataFrame([f.row() for f in filters]), 9)
    prints, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged.prints() == prints).all() and (merged.counts == counts).all()
    cut = dict(merged.slices(4))
    assert sorted(cut) == [0, 1, 2, 3] and (np.concatenate([cut[k].prints() for k in range(4)]) == prints).all()


def test_query_columns_and_empty_table(spark, rows, tmp_path):
    whole = [r for r in rows if r[0] is not None]
    spark.createDataFrame(whole, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.exact_groups(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == sorted(wanted(whole))
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert exact_texts.exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []
