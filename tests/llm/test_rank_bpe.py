"""Rank-file BPE against the tiktoken library."""

import base64
import os

import regex
import tiktoken

from paddock.llm.rank_bpe import SPLIT_PATTERN, _short_split, encode_by_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _library():
    with open(PATH, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library(spark, data_root):
    odd = [
        "", None, " ", "  \n\n  a", "a\xa0 b\xa0  c \u3000 d\u2003\n \u2028e", "it's we'll 12 345", "<|endoftext|> x", "a\x1c\x1cb !\x1c?", "é" * 3000,
        " " * 70_000, "a" * 5001, "ab" * 4000, "-=" * 900, "สวัสดีครับ" * 300, "😀👩‍👩‍👧 ﷽", "\t\t \r\n x   y",
        "".join(chr(97 + i * i % 251 % 26) for i in range(30_000)), "word " * 20_000,
    ]
    given = [t for t, in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("text").collect()]
    texts = dict(enumerate(odd + given))
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, piece int, token_ids string")
    library, got = _library(), encode_by_ranks(table, ranks=PATH).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.token_ids == library.encode_ordinary(text), text[:50]
        assert bytes(r.decoded) == text.encode()


def test_classes_spelled_out_split_alike():
    every = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    text = "".join(f"a{c}1{c}{c} {c}'s.{c}  " for c in every)
    assert _short_split().findall(text) == regex.findall(SPLIT_PATTERN, text)


def test_no_rows(spark, documents):
    assert encode_by_ranks(documents([])).count() == 0
