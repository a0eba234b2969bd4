"""Importance resampling against a plain computation on small texts made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tunestar.llm import resampling

SCHEMA = "doc_id long, text string, runs string, score string, id string"  # with names that clash
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def wanted(rows, target, longest, percent, least, buckets, seed):
    def runs(text):
        words = WORDS.findall(lowered(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    own = [(i, *runs(t)) for i, t, *_ in rows]
    s, t = Counter(b for _, _, r in own for b in r), Counter(b for (text,) in target for b in runs(text)[1])
    big, small = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * big / ((s[b] + 1) * small))) for b in range(buckets)]
    scored = []
    for i, n, r in own:
        weight = sum(gain[b] for b in r) // len(r) if r else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    drawn = sorted((r for r in scored if r[4] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1], r[2]))
    left = Counter(drawn[percent * len(drawn) // 100:])
    ranks = {}
    for place, r in enumerate(drawn[:percent * len(drawn) // 100], 1):
        ranks.setdefault(r, []).append(place)
    return sorted([(*r[:4], p) for r, places in ranks.items() for p in places]
                  + [(*r[:4], None) for r in left.elements()] + [(*r[:4], None) for r in scored if r[4] < least], key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = ["".join(rng.choices("abÉé1", k=rng.randint(1, 3))) for _ in range(60)]
    texts = [rng.choice([" ", ", ", "_\n"]).join(rng.choices(words, k=rng.choice([0, 3, 30]))) for _ in range(200)]
    texts += [None, "", "...", "ÄÖ K İ ½", "long " * 50_000, "\x00a\x7fb"]
    some = [(i, t, "own", "clash", "x") for i, t in enumerate(texts)]
    return some + some[:10] + [(None, "word " * 9, None, None, None), (5, "other words " * 8, None, None, None)]


@pytest.mark.parametrize("longest,percent", [(1, 10), (3, 50), (1, 100), (1, 0)])
def test_equals_a_plain_computation(spark, rows, longest, percent):
    target = [("ab 1a b",), (None,), ("é é é ab",)]
    found = resampling.resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(target, "text string"), percent=percent,
                                least_words=5, longest=longest, buckets=97, seed=3)
    assert sorted(map(tuple, found.collect()), key=repr) == wanted(rows, target, longest, percent, 5, 97, 3)


def test_empty_tables(spark, rows):
    nothing, target = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")
    assert resampling.resample(nothing, target).collect() == []
    assert resampling.resample(spark.createDataFrame(rows, SCHEMA), target).count() == len(rows)
