"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

from paddock.llm import spelling


def test_one_edit():
    words = ["abc", "abd", "ab", "bc", "ac", "abcd", "xabc", "acb", "abcde", "aabc", "abbc", ""]

    def neighbours(w):
        letters = set("".join(words))
        cut = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        return ({a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters}) - {w}

    for a in words:
        assert {b for b in words if spelling.one_edit_apart(a, b)} == neighbours(a) & set(words)


def test_variants_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abeiklnorsté") for _ in range(rng.randint(6, 9))) for _ in range(120)]
    # Made-up misspellings of the stems, so that chains of forms occur.
    words = {}
    for stem in stems:
        words[stem] = 600
        for n in (100, 30, 6, 5):
            at = rng.randrange(len(stem))
            stem = stem[:at] + rng.choice(["", "e", "xy"[n % 2]]) + stem[at + rng.randint(0, 1) :]
            words.setdefault(stem, n)
    words |= {"tables": 5, "tabled": 5, "tablet": 5, "rarely": 4, "Straßen": 7, "z" * 3000: 5, "z" * 2999: 25}
    texts = [" ".join([w] * n) for w, n in words.items()] + [None, "", "12 × 34", "TABLES Tables"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")

    counts = Counter(w for t in texts if t for w in spelling._WORD.findall(spelling.lower_ascii(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-counts[v], v) for v in counts if spelling.one_edit_apart(w, v)) for w in counts}
    forms = {w: near[w][0][1] for w in counts if near[w] and -near[w][0][0] >= 5 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    want = {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert any(root(w) != forms[w] for w in forms)
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == want
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", 20)
    monkeypatch.setattr(spelling, "SMALL_NODE", 40)
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(got) == len(want) and set(got) == want
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
