"""Corpus operators against brute force on small texts made up for the tests."""

import math
import os
import random
from contextlib import redirect_stdout
from io import StringIO

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tunestar.llm import bpe, language, licenses, near_texts, near_vectors, ngrams, passages, repeats, secrets, toxicity
from tunestar.llm.common import alnum_words, blank_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 40, 200]))) for _ in range(40)]
    near = [base[i] + " changed" for i in range(10)] + base[:5]
    joined = [base[i][:150] + " own words " + base[i + 1][-150:] for i in range(8)]
    odd = ["", " ", None, "one", "a" * 3000, "ÄÖ " * 900, "\x00\n\t", "aaa " * 200]
    return dict(enumerate(base + near + joined + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx" if i % 2 else None, f"s{i % 5}", None, "clash") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def groups(texts):
    """The smallest id that each text reaches by links, from all pairs."""
    sets = {i: set(s.tolist()) for i, s in zip(texts, near_texts.shingle_sets(list(texts.values())))}
    group = {i: i for i in texts}
    links = [(a, b) for a in texts for b in texts if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = min(group[a], group[b])
    return group


def test_near_texts_equal_all_pairs(docs, texts):
    assert {r[0]: r[2] for r in near_texts.near_duplicates(docs).collect()} == groups(texts)


def test_near_texts_that_share_one_long_passage(spark):
    """Made-up texts with a common passage: alike, but only those with equal own words link."""
    passage, own = [f"p{i}" for i in range(100)], [[f"d{k}w{i}" for i in range(22)] for k in range(120)]
    texts = {k: " ".join(passage + own[k]) for k in range(120)}
    texts |= {200 + k: " ".join(passage + own[k][:18] + ["x", str(k)]) for k in range(0, 120, 4)}
    want = groups(texts)
    assert 1 < len(set(want.values())) < len(texts)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r[0]: r[2] for r in near_texts.near_duplicates(rows).collect()} == want


def test_repeats_equal_a_scan_of_all_windows(docs, texts):
    first, want = {}, {}
    for i, t in texts.items():
        raw = (t or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - repeats.DEPTH + 1):
            if first.setdefault(raw[k:k + repeats.DEPTH], i) < i:
                gone[k:k + repeats.DEPTH] = [True] * repeats.DEPTH
        want[i] = bytes(b for b, g in zip(raw, gone) if not g)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()} == want


def test_base_scores_and_normal_probabilities(docs, texts):
    from pyspark.sql import functions as F
    rows = {r["doc_id"]: r for r in ngrams.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: [*blank_words(t), None] for i, t in texts.items()}
    train = [w for i, ws in tokens.items() if i % 3 for w in ws]
    n, v = len(train), len(set(train))
    for i, ws in tokens.items():
        base = sum(math.log10((train.count(w) + 0.5) / (n + 0.5 * (v + 1))) for w in ws)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["train_tokens"] == n
        assert rows[i]["n_tokens"] == len(ws) and rows[i]["score"] <= 0


def test_passages_equal_a_plain_search(spark, docs, texts):
    items = [(1, texts[3]), (2, "one"), (None, texts[4]), (3, ""), (4, None)]
    found = passages.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), slice_chars=200).collect()
    for r in found:
        words, hit, ids = alnum_words(texts[r["doc_id"]]), set(), set()
        for item, text in items:
            own = alnum_words(text)
            size = min(10, len(own))
            for k in range(len(own) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == own[k:k + size]:
                        hit |= set(range(at, at + size))
                        ids |= {str(item)} if item else set()
        assert sum(s["end"] - s["start"] for s in r["spans"]) == len(hit) and set(r["items"]) == ids


def test_bpe_equals_the_tokenizers_library(texts):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as f:
        own, library = bpe.Bpe(f.read()), Tokenizer.from_file(path)
    some = [t or "" for t in texts.values()] + ["It's ΟΔΟΣ 漢字 x²", "a<|endoftext|>B", "\x1c 😀👍🏽  İ"]
    for ids, want in zip(own.encode(some), library.encode_batch(some, add_special_tokens=False)):
        assert ids.tolist() == want.ids and own.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def test_tokens_and_their_text_come_from_one_python_process(spark):
    docs = spark.createDataFrame([(1, "Two words"), (2, None), (3, "")], "doc_id long, text string")
    own = bpe.load(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    found = bpe.encode_documents(docs, own)
    want = own.encode(["Two words"])[0]
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [
        (1, len(want), want.tobytes(), own.decode(want)), (2, 0, b"", ""), (3, 0, b"", "")]
    with redirect_stdout(StringIO()) as plan:
        found.explain("simple")
    assert plan.getvalue().count("ArrowEvalPython") == 1


def test_vectors_link_within_a_label_only(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [1.0, 0.0], 2), (4, [0.0, 0.0], 1), (5, None, 1), (6, [1.0, None], 1),
            (7, [1.0, 0.0], None), (8, [2.0, 0.0], 1), (9, [1.0, 0.0], 1), (10, [float("nan"), 1.0], 1)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {1: (3, 1), 2: (3, 1), 8: (3, 1), 9: (3, 1), **{i: (0, i) for i in (3, 4, 5, 6, 7, 10)}}


@pytest.mark.parametrize("kind,one,two", [("string", "news", "code"), ("long", 2 ** 40, 2 ** 40 + 1)])
def test_labels_of_any_type(spark, kind, one, two):
    rows = [(1, [1.0, 0.0], one), (2, [1.0, 0.1], one), (3, [1.0, 0.0], two), (4, [1.0, 0.05], two)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<float>, label {kind}")).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3)}


def test_licenses_and_secrets(spark):
    # Made-up credentials.
    rows = [(1, "Released under the MIT License.", "a"), (2, "GNU Lesser General Public License, version 3", "a"), (3, None, None),
            (4, "é token = 'abcdefghijkl1'", "a"), (5, 'PASSWORD="shared-example-1"', "a"), (6, 'x password="shared-example-1"', "b"),
            (7, "password=shared-example-1", "c"), (8, "token=short", "c"),
            (9, "see https://" + "u" * 90 + ":" + "p" * 400 + "@host", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert [d["label"] for d in found[1]["detections"]] == ["mit"] and found[1]["phrases"][0]["start"] == 3
    assert [d["label"] for d in found[2]["detections"]] == ["lgpl-3.0"] and found[2]["phrases"][0]["label"] == "gpl"
    assert found[3]["n_words"] == 0 and not found[3]["detections"]
    spans = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs).collect()}
    assert [(s["start"], s["end"], s["live"]) for s in spans[4]] == [(2, 24, True)]
    assert [spans[i][0]["live"] for i in (5, 6, 7)] == [False] * 3 and not spans[8] and not spans[3]
    assert [(s["kind"], s["start"], s["end"]) for s in spans[9]] == [("url", 4, 504)]


def license_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[d["label"] for d in r["detections"]] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]


def test_short_license_notices(spark):
    notices = {"(c) 2020 Someone. All rights reserved.": "proprietary", "Confidential and proprietary": "proprietary",
               "CC BY-SA 4.0": "cc-by-sa", "CC0 1.0": "cc0-1.0", "under the GNU GPL v3": "gpl", "a BSD 2-clause project": "bsd-2-clause",
               "released to the public\ndomain": "public-domain",
               "Creative-Commons Attribution": "cc-by", "Altered source versions must be plainly marked as such": "zlib"}
    assert license_labels(spark, notices) == [[label] if label else [] for label in notices.values()]


def test_spdx_lines(spark):
    lines = {"MIT": ["mit"], "MIT-0": ["mit-0"], "Apache-2.0": ["apache-2.0"], "GPL-3.0-only": ["gpl-3.0"], "GPL-2.0+": ["gpl-2.0"],
             "LGPL-2.1": ["lgpl-2.1"], "MPL-2.0": ["mpl-2.0"], "ISC": ["isc"], "BSD-3-Clause": ["bsd-3-clause"], "CC-BY-SA-4.0": ["cc-by-sa"],
             "(MIT OR Apache-2.0) AND ISC": ["mit", "apache-2.0", "isc"],
             "GPL-2.0-or-later WITH Classpath-exception-2.0 OR EPL-2.0": ["gpl-2.0", "epl-2.0"], "CC-BY-3.0-DE OR CC-BY-SA-4.0 OR MIT": ["cc-by", "cc-by-sa", "mit"], "Unheard-1.0": []}
    assert license_labels(spark, [f"/* SPDX-License-Identifier: {x} */ int main() and isc" for x in lines]) == list(lines.values())


def test_language_and_toxicity_learn():
    rng = random.Random(1)
    langs = {"aa": "abcd", "bb": "cdef"}
    rows = [(" ".join("".join(rng.choices(langs[k], k=5)) for _ in range(20)), k) for k in langs for _ in range(60)]
    from collections import Counter
    counts = {k: Counter(w for t, lang in rows[::2] if lang == k for w in language.parts(t)) for k in langs}
    model = language.fit(counts, list("abcdef") + ["ab", "cd", "ef"])
    pred, _ = model.predict([t for t, _ in rows[1::2]] + ["", "12"])
    assert pred == [k for _, k in rows[1::2]] + ["und", "und"]
    bad = [t + " vile" * (i % 3 == 0) for i, (t, _) in enumerate(rows)]
    judge = toxicity.fit(bad[:90], [int("vile" in t) for t in bad[:90]], [k for _, k in rows[:90]])
    assert ((judge.score(bad[90:]) >= toxicity.THRESHOLD) == ["vile" in t for t in bad[90:]]).mean() > 0.9


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id long, text string")
    from pyspark.sql import functions as F
    for found in (near_texts.near_duplicates(nothing), repeats.remove_repeats(nothing), ngrams.score_texts(nothing, F.lit(True)),
                  passages.find_passages(nothing, items), licenses.scan_licenses(nothing), secrets.find_secrets(nothing)):
        assert found.collect() == []


def test_pipeline_stages_keep_the_columns(spark, docs, data_dir):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, f"{data_dir}/sf0.001")
        assert kept.columns == docs.columns, name
    assert 0 < kept.count() < docs.count()
