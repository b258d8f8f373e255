"""Spelling variants: words one letter away from a far more frequent word.

The vocabulary is arranged as a trie of letter counts. The letters fall into groups, and the
levels of the trie are a word's successive counts per group. One inserted, deleted or replaced
letter changes these counts by at most one surplus and one deficit, so a depth-first search with
that budget visits every word that can be near; the words at its leaves are then compared.

The upper part of the trie, the nodes with many words below them, is known to all tasks. It
sends every word to the subtrees that its search reaches, and each subtree is searched in one
group. Subtrees hold a bounded number of words, so the groups do not grow with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import written

#: Letter groups: code point modulo this number.
GROUPS = 16
#: A trie node with more words below it is split between tasks.
SUBTREE_WORDS = 4000
#: A node is searched pair by pair once words times searches fall to this.
SMALL_NODE = 20_000
#: Distinct words counted in memory before they are passed on.
COUNTED_WORDS = 300_000

#: Runs of Latin letters, A-Z already in lower case.
_WORD = re.compile("[a-zÀ-ÿ]+")


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and nothing else changed."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each run of Latin letters occurs over all texts: word, n."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for frame in frames:
            for t in frame["text"]:
                if t:
                    counts.update(_WORD.findall(lower_ascii(t)))
                if len(counts) > COUNTED_WORDS:
                    yield pd.DataFrame({"word": counts.keys(), "n": counts.values()})
                    counts = Counter()
        yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    found = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(word: str) -> tuple[int, ...]:
    """The word's number of letters in each group."""
    counts = [0] * GROUPS
    for letter in word:
        counts[ord(letter) % GROUPS] += 1
    return tuple(counts)


def _subtree(counts: tuple[int, ...], split: set[tuple[int, ...]]) -> tuple[int, ...]:
    depth = 0
    while counts[:depth] in split:
        depth += 1
    return counts[:depth]


def _reached(counts: tuple[int, ...], split: set[tuple[int, ...]]) -> Iterator[tuple[int, ...]]:
    """The subtrees that a search for these counts reaches with one surplus and one deficit to spend."""
    stack = [((), 1, 1)]
    while stack:
        node, surplus, deficit = stack.pop()
        if node not in split:
            yield node
            continue
        own = counts[len(node)]
        stack.append(((*node, own), surplus, deficit))
        if surplus:
            stack.append(((*node, own + 1), 0, deficit))
        if deficit and own:
            stack.append(((*node, own - 1), surplus, 0))


def near_counts(table: np.ndarray, searches: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``table``, sorted, and of ``searches`` that differ by at most one surplus and one deficit.

    All searches descend the trie together; a node keeps those that can still afford it.
    """
    start = np.zeros(len(searches), np.int64)
    stack = [(0, 0, len(table), np.arange(len(searches)), start, start)]
    while stack:
        level, low, high, rows, surplus, deficit = stack.pop()
        if level == table.shape[1] or (high - low) * len(rows) <= SMALL_NODE:
            change = table[None, low:high, level:] - searches[rows, None, level:]
            more = surplus[:, None] + np.maximum(change, 0).sum(2)
            less = deficit[:, None] + np.maximum(-change, 0).sum(2)
            found, at = np.nonzero((more <= 1) & (less <= 1))
            yield low + at, rows[found]
            continue
        values, firsts = np.unique(table[low:high, level], return_index=True)
        for value, a, b in zip(values, low + firsts, [*(low + firsts[1:]), high]):
            change = value - searches[rows, level]
            more, less = surplus + np.maximum(change, 0), deficit + np.maximum(-change, 0)
            kept = (more <= 1) & (less <= 1)
            if kept.any():
                stack.append((level + 1, a, b, rows[kept], more[kept], less[kept]))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that are one edit apart, in both directions: word, near, near_n.

    ``words`` is a written table of distinct words and their n.
    """

    def nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = Counter(c[:d] for c in map(letter_counts, frame["word"]) for d in range(GROUPS))
            yield pd.DataFrame({"node": [list(node) for node in found], "n": list(found.values())})

    sizes = words.select("word").mapInPandas(nodes, "node array<int>, n long").groupBy("node").agg(F.sum("n").alias("n"))
    # One node per SUBTREE_WORDS words and level at most.
    split = {tuple(r.node) for r in sizes.filter(F.col("n") > SUBTREE_WORDS).select("node").collect()}

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for word, n in zip(frame["word"], frame["n"]):
                counts = letter_counts(word)
                rows.append((",".join(map(str, _subtree(counts, split))), word, n))
                rows += [(",".join(map(str, node)), word, None) for node in _reached(counts, split)]
            yield pd.DataFrame(rows, columns=["subtree", "word", "n"]).astype({"n": "Int64"})

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        held = frame["n"].notna()
        leaves = sorted((letter_counts(w), w, n) for w, n in zip(frame["word"][held], frame["n"][held]))
        asking = frame["word"][~held].tolist()
        pairs = []
        if leaves and asking:
            table, searches = np.array([c for c, _, _ in leaves]), np.array([letter_counts(w) for w in asking])
            for at, rows in near_counts(table, searches):
                for i, j in zip(at.tolist(), rows.tolist()):
                    _, near, n = leaves[i]
                    if one_edit_apart(asking[j], near):
                        pairs.append((asking[j], near, n))
        return pd.DataFrame(pairs, columns=["word", "near", "near_n"])

    sent = words.select("word", "n").mapInPandas(send, "subtree string, word string, n long")
    return sent.groupBy("subtree").applyInPandas(search, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the corpus with the usual form that it is a variant of, if any.

    Words are runs of Latin letters, A-Z lower-cased, with at least ``min_letters`` letters and
    ``min_count`` occurrences. A word's form is its most frequent near word (of equals the first
    in code-point order), if that is at least ``ratio`` times as frequent, else null. Columns:
    word, form, root (the last form in the chain of forms, or the word itself), n, n_near, form_n.
    Null and empty texts hold no words, and repeated rows count each time. Words of any length are allowed.
    """
    words = written(word_counts(docs, text).filter((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    found = words.join(near, "word", "left")
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = written(
        found.select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    # Each step doubles the length of the chains followed; a chain's counts grow by the ratio, so it is short.
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "roots")
        if roots.filter("beyond IS NOT NULL").isEmpty():
            break
        roots = roots.drop("beyond")
    return forms.join(roots.drop("beyond"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
