"""Near-duplicate groups against all-pairs comparison."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import ngram_join
from paddock.llm.ngram_join import near_duplicate_groups, one_per_group, shingle_counts
from paddock.llm.tables import connected_components


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    sets, root = [(i, shingles(t)) for i, t in rows], {i: i for i, _ in rows}
    for (a, x), (b, y) in itertools.combinations(sets, 2):
        if x and y and 100 * len(x & y) >= 80 * len(x | y):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    return sorted((i, len(s), root[i]) for i, s in sets)


def test_groups_equal_brute_force(documents, sentence):
    rows = [(i, sentence(i)) for i in range(12)]
    # A chain of edits: neighbours are near, its ends are not.
    words = sentence(50, 120).split()
    for k in range(15):
        words[k * 8] = f"changed{k}"
        rows.append((100 + k, " ".join(words)))
    rows += [(200, sentence(3)), (201, sentence(3).upper()), (202, "two words"), (203, "Two  words"), (204, None), (205, ""), (206, " \n")]
    rows += [(207, "a " * 40), (208, "a " * 50), (209, sentence(9, 20_000)), (210, sentence(9, 19_000))]
    got = sorted(map(tuple, near_duplicate_groups(documents(rows)).collect()))
    assert got == brute_force(rows)
    kept = {r.doc_id for r in one_per_group(documents(rows)).collect()}
    assert kept == {c for _, _, c in got}


def test_links_stay_few_in_a_large_group(documents, sentence, monkeypatch):
    seen = []
    monkeypatch.setattr(ngram_join, "connected_components", lambda links: seen.append(links.count()) or connected_components(links))
    rows, words = [], sentence(4, 110).split()
    for i in range(500):
        # Made-up edits of one text: those with one edit are near each other, those with two are near a few.
        copy = list(words)
        for k in range(1 + i % 2):
            copy[(i * (7 + 13 * k) + k * 50) % 110] = f"edit{i}x{k}"
        rows.append((i, " ".join(copy)))
    got = sorted(map(tuple, near_duplicate_groups(documents(rows)).collect()))
    assert got == brute_force(rows)
    assert sum(seen) < 10 * len(rows)


@pytest.mark.parametrize("rows", [[], [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")]])
def test_empty_and_repeated(documents, rows):
    got = near_duplicate_groups(documents(rows)).collect()
    assert len(got) == len(rows)
    assert {r.component_id for r in got} <= {None, 1}


def test_shingle_counts_add_up_over_tasks(spark):
    # Made-up texts, dealt over several tasks.
    texts = [("a b c",), ("b c a b c",), (None,), ("",), ("a b",)] * 7
    counts = shingle_counts(spark.createDataFrame(texts, "text string").repartition(5), "text", 2, 4096)
    assert sorted(counts[counts > 0].tolist()) == [7, 21, 21]


def test_counts_of_a_task_take_less_than_a_byte_each():
    counts = np.arange(1024, dtype=np.int32) % 3
    counts[5] = 2**31 - 1
    packed = ngram_join._packed(counts)
    assert len(packed) < len(counts)
    assert ngram_join._unpacked(pa.scalar(packed)).tolist() == counts.tolist()
