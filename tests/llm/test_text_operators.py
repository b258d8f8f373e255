"""Licence notices, recurring lines, personal data, benchmark leaks, quality and BPE on small tables."""

import os
import random
import re
import time

from tokenizers import Tokenizer

from paddock.llm import bpe, decontamination, licenses, line_dedup, personal_data, quality


def test_bpe_equals_whole_text_encoding(documents, sentence):
    texts = [None, "", " ", "a   b \x1c c", "line\r\n\n  next\tone  ", "<|endoftext|> a<|endoftext|>", "çé 漢字 🙂 " * 200]
    texts += [sentence(1, 3000), sentence(1, 3000) + " tail", "x" * 30_000, "word   " * 400]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: r for r in bpe.encode_documents(documents(enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids
        assert got[i].decoded == whole.decode(ids, skip_special_tokens=False) == (text or "")


def test_bpe_holds_a_chunk_and_its_decoded_text_once():
    coder = bpe._ChunkCoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    chunk = "river stone lamp"
    coder.learn({chunk})
    assert coder.chunks[chunk][1] is chunk


def test_recurring_lines_go_and_copies_stay(documents, sentence):
    rows = [(i, f"{sentence(i)}\nPage 1{i} of 99\nAll about lamps\n{sentence(i + 500)}") for i in range(25)]
    copy = "\n".join(sentence(900 + k, 12) for k in range(6))
    rows += [(100 + i, f"{copy}\n{sentence(i, 8)}") for i in range(25)] + [(200, None), (201, ""), (None, "All about lamps")]
    got = {r.doc_id: r for r in line_dedup.drop_recurring_lines(documents(rows)).collect()}
    assert len(got) == len(rows)
    for i, text in rows[:25]:
        assert got[i].text.split("\n") == [text.split("\n")[0], text.split("\n")[3]] and got[i].dropped_lines == 2
    assert all(got[i].text == text for i, text in rows[25:-1])
    assert got[None].text == ""


def test_short_pages_of_mostly_recurring_lines(documents, sentence):
    usual = "All about lamps and tables\nSend us a letter or come to the shop"
    rows = [(i, f"{sentence(i)}\n{usual}") for i in range(25)] + [(50, f"{usual}\nSold out")]
    got = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(documents(rows)).collect()}
    assert got == {i: sentence(i) for i in range(25)} | {50: "Sold out"}


def test_template_with_a_variable_word(documents, sentence):
    names = ["ada", "bo", "cy", "di", "ed"]
    rows = [(i, f"{sentence(i)}\nThis page was written by {names[i % 5]} for us") for i in range(40)]
    got = line_dedup.drop_recurring_lines(documents(rows)).collect()
    assert all(r.text == sentence(r.doc_id) for r in got)


def test_two_templates_and_prose_in_one_leaf(documents, sentence):
    ends, names = ["in our shop", "on this page"], [a + b for a in "bdfgk" for b in ("ada", "ole", "uri")]
    rows = [(i, f"{sentence(i)}\nRead more about {names[i % 15]} {ends[i % 2]}") for i in range(60)]
    prose = [(100 + i, f"{sentence(i + 100)}\nRead more about {' '.join(names[(i * k) % 15] + chr(97 + i % 26) for k in (1, 2, 4, 7))}") for i in range(60)]
    got = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(documents(rows + prose)).collect()}
    assert all(got[i] == sentence(i) for i, _ in rows)
    assert all(got[i] == text for i, text in prose)


def test_long_passages_stay_in_one_text(documents, sentence):
    passage = sentence(800, 55)
    rows = [(i, f"{sentence(i, 45)}\n{passage}\n{sentence(i + 50, 45)}") for i in range(3)]
    near = f"{sentence(300, 70)}\n{sentence(301, 70)}"
    rows += [(10, near), (11, near + " more")]
    got = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(documents(rows)).collect()}
    assert sum(passage in got[i] for i in range(3)) == 1
    assert all(sentence(i, 45) in got[i] and sentence(i + 50, 45) in got[i] for i in range(3))
    assert got[10] == near and got[11] == near + " more"


def test_licences(documents, sentence):
    rows = [
        (1, f"{sentence(1)}\nReleased under the MIT License."), (2, "LICENSED UNDER CC BY-NC 4.0."), (3, None), (4, ""),
        (5, "You must renew your driving license."), (6, sentence(6)), (7, "All rights reserved.\nReleased under the MIT License."),
    ]
    got = {(r.doc_id, r.paragraph, r.family) for r in licenses.find_licences(documents(rows)).collect() if r.family != "unknown"}
    assert got == {(1, 1, "mit"), (2, 0, "cc-by-nc"), (7, 0, "reserved"), (7, 1, "mit")}


def test_common_notices_are_found(documents, sentence):
    rows = [(i, f"{sentence(i)}\nCopyright (c) {1990 + i % 30} {sentence(i, 1)}. All rights reserved.") for i in range(300)]
    got = {(r.doc_id, r.paragraph, r.family) for r in licenses.find_licences(documents(rows)).collect()}
    assert got == {(i, 1, "reserved") for i in range(300)}


def test_personal_data_spans():
    weights = personal_data.trained_weights()
    # All addresses and numbers here are made up for the test.
    text = "Write to kim.lee@mail.example.com or +1 (555) 555-0100; host 10.0.0.255, not 10.0.0.256. Card 4111 1111 1111 1111."
    usual = [(text[a:b], k) for a, b, k in personal_data.usual_spans(text)]
    assert usual == [
        ("kim.lee@mail.example.com", "email"), ("+1 (555) 555-0100", "phone"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"),
    ]
    assert {s[:3] for s in personal_data.all_spans(text, weights)} >= set(personal_data.usual_spans(text))
    held_out = personal_data.made_up_examples(300, seed=99)
    assert sum(personal_data.model_spans(t, weights) == s for t, s in held_out) / len(held_out) > 0.85
    assert personal_data.all_spans("no numbers here", weights) == []


def test_addresses_equal_a_search_from_the_left():
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1@@.._- é") for _ in range(rng.randrange(25)))
        assert list(personal_data._addresses(text)) == [m.span() for m in mail.finditer(text)]
        text = "".join(rng.choice("1234...a") for _ in range(rng.randrange(25)))
        assert [m.span() for m in personal_data.PATTERNS["ip"].finditer(text)] == [m.span() for m in ip.finditer(text)]


def test_personal_data_takes_time_in_step_with_the_text():
    weights = personal_data.trained_weights()
    # A made-up long word, long number and log.
    log = "".join(f"10.0.{i % 256}.{i % 199} - call {i % 1000:03d}-555-01{i % 100:02d}\n" for i in range(12_000))
    for text in ("a" * 1_000_000 + " kim@example.org", "7" * 1_000_000, log):
        start = time.monotonic()
        spans = personal_data.all_spans(text, weights)
        assert time.monotonic() - start < 60
        assert all(a < b for a, b, *_ in spans)
    usual = [s for s in spans if s[3]]
    more = [s for s in spans if not s[3]]
    assert len(usual) >= 12_000 and more
    assert not any(u[0] < m[1] and m[0] < u[1] for m in more[:50] for u in usual)


def test_personal_data_rows(documents):
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents([(1, "a@b.example"), (2, None), (3, "")])).collect()}
    assert [(s.start, s.end, s.kind) for s in got[1]] == [(0, 11, "email")] and got[2] == got[3] == []


def test_benchmark_leaks(spark, documents, sentence):
    items = spark.createDataFrame(
        [(1, f"{sentence(70, 40)}? {sentence(71, 12)}."), (2, f"{sentence(72, 30)}? Yes."), (3, None), (4, "")], "item_id long, text string"
    )
    first, second = (r.text for r in items.orderBy("item_id").collect()[:2])
    rows = [
        (10, f"{sentence(1, 300)} {first} {sentence(2, 300)}"), (11, second.upper()), (12, sentence(3, 400)), (13, None),
        (14, first.split("?")[0]), (15, f"{sentence(5, 5000)} {first.replace('lamp', 'lamb', 1)}"),
    ]
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(rows), items).collect()}
    assert got == {(10, 1), (11, 2), (15, 1)}
    kept = decontamination.without_leaks(documents([*rows, (None, "x")]), items)
    assert {r.doc_id for r in kept.collect()} == {12, 13, 14, None}
    assert decontamination.find_leaks(documents(rows), items.filter("item_id > 2")).count() == 0


def test_leak_scores_do_not_depend_on_the_slices_of_the_index(spark, documents, sentence, monkeypatch):
    items = spark.createDataFrame([(i, f"{sentence(i, 20 + i)}? {sentence(i + 1, 12)}.") for i in range(40)], "item_id long, text string")
    docs = documents([(r.item_id, " ".join(r.text.split()[4:])) for r in items.collect()])
    scores = []
    for size in (256, 16):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        scores.append({(r.doc_id, r.item_id): round(r.score, 4) for r in decontamination.find_leaks(docs, items).collect()})
    assert len(scores[0]) >= 40 and scores[0] == scores[1]


def test_quality_sample_on_held_out_documents(spark, documents, sentence):
    rng = random.Random(5)
    shout = lambda i: " ".join(f"{w.upper()}!!" for w in sentence(i).split())
    rows = [(i, shout(i) if rng.random() < 0.2 else sentence(i)) for i in range(400)] + [(400, None), (401, "")]
    bad = {i for i, t in rows if t and "!!" in t}
    labels = spark.createDataFrame([(i, int(i not in bad), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    sample = quality.QualitySample(documents(rows), labels)
    assert {r.doc_id for r in sample.documents().collect()} == {i for i, _ in rows} - bad == {r.doc_id for r in sample.drawn().collect()}
    assert quality.QualitySample(documents(rows), labels.filter("quality = 1")).documents().count() == len(rows)


def test_kth_largest(spark):
    values = [random.Random(1).gauss(0, 1) for _ in range(3000)] + [0.5] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 700, 1000, 3050):
        assert quality.kth_largest(df, k, collected=40) == sorted(values, reverse=True)[k - 1]
