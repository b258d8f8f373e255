"""Byte-pair encoding and decoding of whole documents, chunk by chunk.

Texts are cut where a rolling hash over words says so. Equal passages therefore get equal
cuts, and their chunks are encoded once per task and reused in every document that holds
them. At each joint the words on both sides are encoded together and apart; where the two
disagree, the chunks are joined and encoded as one, until all joints agree. The ids equal
those of encoding each document in one piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import ngram_hashes, span_hashes, text_blocks, word_spans

#: A cut follows every so many words on average.
CHUNK_WORDS = 128
#: Bytes of text whose chunks a task remembers.
MEMORY_BYTES = 16 << 20
#: Bytes of text encoded at once; the tokenizer takes many times as much memory until it is done.
BLOCK_BYTES = 1 << 17


class _ChunkCoder:
    """Encodes chunks and remembers them with their decoded text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunks: dict[str, tuple[np.ndarray, str]] = {}
        self.joints: dict[tuple[str, str], bool] = {}
        self.held = 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, texts: set[str]) -> None:
        new = [t for t in texts if t not in self.chunks]
        if new:
            ids = self._ids(new)
            decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
            for text, i, back in zip(new, ids, decoded):
                # Most chunks decode to themselves and are held once.
                self.chunks[text] = np.array(i, np.int32), text if back == text else back
                self.held += len(text)

    def learn_joints(self, joints: set[tuple[str, str]]) -> None:
        """Whether the text to both sides of a joint has the same ids together and apart."""
        new = [j for j in joints if j not in self.joints]
        if new:
            left, right = self._ids([a for a, _ in new]), self._ids([b for _, b in new])
            for joint, a, b, both in zip(new, left, right, self._ids([a + b for a, b in new])):
                self.joints[joint] = a + b == both

    def forget(self) -> None:
        if self.held > MEMORY_BYTES:
            self.chunks, self.joints, self.held = {}, {}, 0


def _cut(data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[str, str, str]]]:
    """The chunks of each text: (chunk, its last word or two, its first word or two).

    Cuts lie at ends of words, so that white space starts the next chunk.
    """
    starts, ends, firsts = word_spans(data, offsets)
    chosen = ngram_hashes(span_hashes(data, starts, ends), 4) % np.uint64(CHUNK_WORDS) == 0
    raw, cuts, texts = data.tobytes(), np.flatnonzero(chosen) + 3, []
    bounds = np.searchsorted(cuts, firsts).tolist()
    cuts, begin, stop = cuts.tolist(), starts.tolist(), ends.tolist()
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        low, high, at, chunks = int(firsts[i]), int(firsts[i + 1]), a, []
        for word in [w for w in cuts[bounds[i] : bounds[i + 1]] if w - 3 >= low and w + 1 < high] + [None]:
            end = b if word is None else stop[word]
            tail = "" if word is None else raw[stop[word - 2] : end].decode()
            head = "" if not chunks else raw[at : stop[next_word]].decode()
            chunks.append((raw[at:end].decode(), tail, head))
            at, next_word = end, (word or 0) + 1
        texts.append(chunks)
    return texts


def _joined(chunks: list[tuple[str, str, str]], coder: _ChunkCoder) -> list[str]:
    """The chunks' texts, those with a joint that disagrees made one."""
    texts = [chunks[0][0]]
    for (_, tail, _), (text, _, head) in zip(chunks, chunks[1:]):
        if coder.joints[tail, head]:
            texts.append(text)
        else:
            texts[-1] += text
    return texts


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Token ids of every text, and the text decoded from them: doc_id, token_ids, decoded.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library; by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names on the executors. Strings of
    special tokens in a text become those tokens, none are added, nothing is cut or padded.
    Null and empty texts have no ids and decode to an empty text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _ChunkCoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                texts = _cut(data, offsets)
                coder.learn_joints({(x[1], y[2]) for t in texts for x, y in zip(t, t[1:])})
                parts = [_joined(t, coder) for t in texts]
                coder.learn({c for t in parts for c in t})
                known = [[coder.chunks[c] for c in t] for t in parts]
                sizes = [sum(len(ids) for ids, _ in t) for t in known]
                ids = np.concatenate([ids for t in known for ids, _ in t])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(texts)),
                        pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids, pa.int32())),
                        pa.array(["".join(back for _, back in t) for t in known]),
                    ],
                    ["doc_id", "token_ids", "decoded"],
                )
                coder.forget()

    return docs.select(F.col(id_col).cast("long"), text).mapInArrow(
        encode, "doc_id long, token_ids array<int>, decoded string"
    )


def with_digests(encoded: DataFrame) -> DataFrame:
    """Per encoded document its number of tokens and SHA-256 of the ids (decimal, comma-joined) and decoded text."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the whole documents table."""
    return with_digests(encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")))
