"""Spelling variants and hard negatives against searches of all pairs."""

import collections
import random
import re

import numpy as np
from pyspark.sql import functions as F

from regioncast.llm.hard_negatives import hard_negatives
from regioncast.llm.spelling_variants import spelling_variants


def _near(a, b):
    """Whether two different words differ by one inserted, deleted or replaced character."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_are_those_of_all_pairs(spark):
    rng = random.Random(3)
    # Made-up words over few letters, so that many are near; runs of equal letters can lose any of them.
    words = {"".join(rng.choice("abÀ") for _ in range(rng.randint(4, 8))) for _ in range(160)} | {"aaaaaa", "aaaaaaa", "Straße"}
    texts = [f"{word}, " * rng.choice([1, 5, 6, 30, 31, 200, 1100]) for word in sorted(words)]
    rows = [(i, text, 1, "x") for i, text in enumerate([*texts, None, "", "x1 \n", texts[0]])]
    found = spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, n long, word string")).collect()

    counts = collections.Counter()
    for _, text, *_ in rows:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {a: [b for b in counts if _near(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b), default=a) for a in counts}
    form = {a: b if counts[b] >= 5 * counts[a] else None for a, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {a: (form[a], root(a), n, len(near[a]), counts.get(form[a])) for a, n in counts.items()}
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == want
    assert any(f and form[f] for f in form.values())
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def _mined(rows, scale=256):
    """The hard negatives of each anchor, by a full sort for every anchor."""
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            row = (label, [int(np.floor(scale * x)) for x in vector])
            usable[vec_id] = min(usable.get(vec_id, row), row)
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        score = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in usable.items() if i != anchor}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if usable[i][0] == label][:5]:
            p = score[positive]
            fits = [i for i in ranked if usable[i][0] != label and 30 * p <= 100 * score[i] <= 90 * p]
            out += [(anchor, positive, k + 1, i, p, score[i]) for k, i in enumerate(fits[:10])]
    return sorted(out)


def test_hard_negatives_are_those_of_a_full_sort(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0.1, 0.2, 8).round(3).tolist(), int(rng.integers(3)), 1) for i in range(400)]
    # A third of all rows are equal, others repeat an id, are shorter or can't take part.
    rows += [(1000 + i, [0.2] * 8, i % 3, 1) for i in range(200)]
    rows += [(10, [0.5] * 8, 0, 1), (20, [0.1], 1, 1), (21, [], 1, 1), (30, None, 1, 1), (31, [0.1] * 8, None, 1), (None, [0.1] * 8, 1, 1)]
    rows += [(40, [float("nan")] * 8, 1, 1), (2000, [float("inf")] * 8, 1, 1), (2010, [None] * 8, 1, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, cell long").repartition(5)
    is_anchor = F.col("vec_id") % 10 == 0
    assert sorted(map(tuple, hard_negatives(vectors, is_anchor).collect())) == _mined(rows)
    assert hard_negatives(vectors.limit(0), is_anchor).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0
