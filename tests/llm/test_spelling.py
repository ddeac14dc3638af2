"""Close words and their usual forms against comparing all pairs."""

import random
from collections import Counter

import pytest
from corpora import documents, odd_documents
from salesmart.llm import spelling
from salesmart.llm.spelling import spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_comparison(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    rows = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return rows


@pytest.mark.parametrize("indexed", [8_000, 7])
def test_variants_equal_comparison(spark, monkeypatch, indexed):
    """Once in few indexes, once with beginnings and endings split over many."""
    monkeypatch.setattr(spelling, "INDEXED_WORDS", indexed)
    rng = random.Random(8)
    counts = Counter()
    for _ in range(40):
        word = "".join(rng.choices("aabcdéÿ", k=rng.randrange(7, 13)))
        count = 900
        for _ in range(12):
            counts[word] += max(1, count)
            count //= rng.choice([1, 3, 12])
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "b", word[i] * 2, word[i] + "c"]) + word[i + 1 :]
    counts["x" * 3000] = counts["x" * 3001] = 2
    texts = {}
    for i, (word, n) in enumerate(counts.items()):
        texts[i] = " ".join([word.replace("a", "A")] * n)
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"])
             for r in spelling_variants(documents(spark, texts)).collect()}
    assert found == by_comparison(counts)
    assert any(root not in (word, form) for word, (form, root, *_) in found.items())


def test_odd_and_empty_tables(spark):
    assert spelling_variants(documents(spark, {1: None, 2: "short words"})).collect() == []
    assert spelling_variants(documents(spark, {})).collect() == []
    found = {r["word"]: r["n"] for r in spelling_variants(odd_documents(spark)).collect()}
    assert found["harbour"] == 3
