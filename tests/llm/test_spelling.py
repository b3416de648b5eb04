"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from eventlens.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def by_hand(texts, min_length=5, min_count=3, ratio=2):
    runs = (re.sub("[A-Z]+", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in Counter(runs).items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    roots = ["".join(rng.choices("abeéÿÀ÷zst", k=rng.randint(4, 12))) for _ in range(60)] + ["aaaaaa", "x" * 3000, "ab" * 40]
    words = []
    for root in roots:
        words += [root] * rng.choice([2, 3, 9, 40])
        for _ in range(12):
            w, at = root, rng.randrange(len(root))
            for _ in range(rng.choice([1, 1, 2])):
                w = rng.choice([w[:at] + w[at + 1 :], w[:at] + rng.choice("abéz") + w[at:], w[:at] + rng.choice("abéz") + w[at + 1 :]])
            words += [w] * rng.choice([1, 3, 4, 8])
    rng.shuffle(words)
    made = [" ".join(words[i : i + 30]).replace("a", "A", 3) for i in range(0, len(words), 30)]
    return [None, "", "1 2 ©", "abcde-ABCDE_abcde abcdé ЖABCDÉ abcdÉ", *made]


def test_variants_match_comparison_of_all(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = [tuple(r) for r in spelling.variants(docs.repartition(4)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_hand(texts)
    assert any(root not in (word, form) for word, form, root, *_ in found)  # chains of forms occur
    assert spelling.variants(docs.limit(0)).count() == 0


def test_short_words_and_other_limits(spark):
    texts = ["a b ab abc a", "b a bb É é"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {tuple(r) for r in spelling.variants(docs, min_length=1, min_count=1, ratio=1.5).collect()}
    assert found == by_hand(texts, 1, 1, 1.5)
    with pytest.raises(ValueError):
        spelling.variants(docs, ratio=1)
