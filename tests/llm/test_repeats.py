"""Removal of repeated passages, step by step without Spark, on texts made up for the tests."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tunestar.llm import repeats


def kept_by_scan(texts):
    """Each text without the windows that an earlier one has, from a scan of all windows."""
    first, out = {}, {}
    for i, t in sorted(texts.items()):
        gone = [False] * len(t)
        for k in range(len(t) - repeats.DEPTH + 1):
            if first.setdefault(t[k:k + repeats.DEPTH], i) < i:
                gone[k:k + repeats.DEPTH] = [True] * repeats.DEPTH
        out[i] = bytes(b for b, g in zip(t, gone) if not g)
    return out


def kept_by_steps(texts, parts=3, size=1500):
    rows = pd.DataFrame({"id": list(texts), "text": [t.decode() for t in texts.values()]})
    blocks = pd.concat(repeats.pack(iter([rows]), size), ignore_index=True)
    asked = pd.concat(repeats.ask(iter([blocks]), parts))
    common = pd.concat([repeats.shared(g) for _, g in asked.groupby("bucket")])
    sent = pd.concat([repeats.send(b, common[common["block"] == i], parts) for i, b in blocks.groupby("block")])
    found = pd.concat([repeats.sort_bucket(g) for _, g in sent.groupby("bucket")])
    done = pd.concat([repeats.cut(b, found[found["block"] == i]) for i, b in blocks.groupby("block")])
    return dict(zip(done["id"], done["kept"]))


@pytest.fixture
def texts():
    rng = random.Random(2)
    base = ["".join(rng.choices("ab cd", k=rng.choice([20, 90, 400]))) for _ in range(12)]
    mixed = [rng.choice(base)[:rng.randint(40, 200)] + rng.choice(base)[-rng.randint(40, 200):] for _ in range(20)]
    twice = [base[-1] + "x" + base[-1], "ab" * 200, "ab" * 150 + "c" + "ab" * 40]
    some = base + mixed + base[:4] + twice + twice
    return dict(zip(rng.sample(range(1000), len(some)), [t.encode() for t in some]))


def test_steps_equal_a_scan(texts):
    assert kept_by_steps(texts) == kept_by_scan(texts)


def test_bytes_decide_where_all_hashes_clash(texts, monkeypatch):
    monkeypatch.setattr(repeats, "mixed", lambda x: np.zeros_like(x))
    monkeypatch.setattr(repeats, "ODD", np.uint64(0))
    assert kept_by_steps(texts) == kept_by_scan(texts)


def test_windows_sorted_in_parts_equal_a_scan(texts, monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS", 50)
    assert kept_by_steps(texts) == kept_by_scan(texts)


def test_memory_of_a_large_bucket_is_bounded():
    runs, size = 150_000, 76
    text = np.random.default_rng(4).integers(97, 123, runs * size, np.uint8).tobytes()
    tracemalloc.start()
    found = repeats.repeated(text, np.full(runs, size), np.arange(runs, dtype=np.uint64) // 2, np.arange(runs))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not len(found[0]) and peak < 200e6
