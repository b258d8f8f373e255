"""Filter interactions against filters applied one after the other."""

import random
import re
from itertools import permutations

from paddock.llm import filter_audit


def _fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": text in earlier,
    }


def test_interactions_equal_filters_in_sequence(spark, sentence, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_IDS", 50)
    rng = random.Random(2)
    docs = []
    for i in range(260):
        text = sentence(rng.randrange(90), rng.choice([10, 49, 50, 80]))
        text = rng.choice([text, text, text.upper(), text + " #", " ".join(["same"] * 60), "é\x0b\x1f " + text])
        docs.append((i * 3, text, rng.choice(["a", "b", None]), 0))
    docs += [(900, None, "c", 1), (901, "", "c", 1), (902, " \n", "c", 1)]
    labels = [(i, i % 2, i % 5 == 0) for i in range(0, 1000, 2)] + [(None, 1, True)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, part int")
    marks = spark.createDataFrame([(i, q, int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int")

    seen, failed = set(), {}
    for i, text, source, _ in docs:
        failed[i] = source or "", _fails(text or "", seen)
        seen.add(text or "")
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t}
    want = {}
    for part in {p for p, _ in failed.values()}:
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = {i for i, (p, _) in failed.items() if p == part}
            every = set(left)
            for step, f in enumerate(order, 1):
                fail = {i for i in every if failed[i][1][f]}
                gone = fail & left
                left -= gone
                total[f] += len(gone)
                only = sum(sum(failed[i][1].values()) == 1 for i in fail)
                want[part, "".join(order), step] = [len(left), len(gone), len(fail - gone), only, len(gone & good), len(gone & toxic)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    got = {tuple(r[:3]): list(r[3:]) for r in filter_audit.filter_interactions(table, marks).collect()}
    assert got == want and len(want) == 4 * 600
    assert filter_audit.filter_interactions(table.limit(0), marks).count() == 0


def test_combination_sizes():
    lists = [list(range(0, 100, 2)), [4, 5, 6, 97, 98, 500, 501, 502], [], [4, 98]]
    got = filter_audit.combination_sizes(lists)
    assert got == {1: 47, 2: 5, 3: 1, 11: 2}
