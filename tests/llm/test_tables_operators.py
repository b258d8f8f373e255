"""Vector search, chat repair and web archives on small tables."""

import base64
import hashlib
import random
import re
import zipfile
from pathlib import Path

from paddock.llm import chat_format, vector_search, warc
from paddock.llm.tables import connected_components


def test_vector_search_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(7)]) for i in range(90)] + [(100 + i, [0.5] * 7) for i in range(40)]
    odd = [(200, None), (201, [0.1, None] + [0.0] * 5), (202, [float("nan")] * 7), (203, [float("inf")] * 7), (204, []), (None, [1.0] * 7)]
    table = spark.createDataFrame([*rows, *odd, (205, [1.0, 2.0])], "vec_id long, embedding array<float>")
    vectors = vector_search.whole_number_vectors(table, "vec_id", "embedding").cache()
    whole = {r.vec_id: r.v for r in vectors.collect()}
    assert set(whole) == {i for i, _ in rows} | {205}
    got = vector_search.top_inner_products(vectors, vectors.filter("vec_id % 5 = 0"), k=3, block_rows=30).collect()
    want = set()
    for q in (i for i in whole if i % 5 == 0 and i != 205):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i not in (q, 205))
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:3], 1)}
    assert {tuple(r) for r in got} == want


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, k) for k in range(51, 90)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, **{i: 50 for i in range(50, 90)}}


def test_chat_repair(spark):
    # Invented chats with roles out of order.
    rows = [
        (1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (2, 0, "assistant", "d"), (3, 0, None, "e"), (3, 1, "bot", None),
        (None, None, "user", "f"), *[(9, i, ("user", "assistant", "system")[i * i % 3], f"t{i}") for i in range(500)],
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted(chat_format.format_conversations(turns).collect(), key=lambda r: r.place)
    assert len(got) == len(rows)
    chats = {}
    for r in got:
        chats[r.conv_id] = chats.get(r.conv_id, "") + r.rendered
    assert chats[1] == "<|im_start|>user\na\nb<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    for chat in chats.values():
        assert re.fullmatch("s?(ua)*u?", "".join(r[0] for r in re.findall(r"<\|im_start\|>(\w+)\n", chat)))
        assert chat.count("<|im_start|>") == chat.count("<|im_end|>")
    assert re.findall(r"t\d+", chats[9]) == [f"t{i}" for i in range(500)]
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    rows = [(3, "http://a.example/\r\nX: y", "<p>é</p>"), (5, None, "<p>é</p>"), (7, "u", None), (8, "u", ""), (9, "u", "long " * 50_000)]
    pages = spark.createDataFrame([*rows, (None, "u", "<p>é</p>")], "page_id long, url string, html string")
    folder = tmp_path.as_uri()
    archives = warc.write_archives(warc.with_revisits(pages), folder).cache()
    got = {r.page_id: r for r in warc.read_archives(archives, folder, range_bytes=100).collect()}
    first = {3: None, 5: 3, 7: None, 8: 7, 9: None}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert got[i].refers_to == first[i] and got[i].record_type == ("response" if first[i] is None else "revisit")
        assert got[i].payload_bytes == len(payload) and (first[i] is not None or got[i].payload == payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert len(got) == 6
    for path in Path(tmp_path).glob("*.zip"):
        assert zipfile.ZipFile(path).testzip() is None
