"""Byte-level BPE from a rank file, for all new pieces of a block of texts at once.

A split pattern cuts every text into pieces, and the pieces that a worker has not met yet are
encoded together, as one column of tokens that starts with their bytes. Each step finds every
piece's lowest rank among its neighbouring tokens and contracts the pairs that have it, leftmost
first; a piece leaves when no pair of it can merge. The pieces' ids, put together in text order,
are those of the whole text, and the bytes of all texts of a block are decoded from them at once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import text_blocks

#: Splits a text into the pieces that are encoded apart, as the rank file's vocabulary expects.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 4 << 20
#: Characters of pieces that a worker remembers.
MEMORY_CHARS = 4_000_000
#: Longer pieces are first cut where two bytes never stand together inside a token.
LONG_PIECE = 1000

_BEYOND_16_BITS = re.compile("[\U00010000-\U0010ffff]")

#: Stands for the rank of two tokens that do not merge.
_NONE = 1 << 40


def _short_split() -> re.Pattern:
    """The split pattern for texts of 16-bit characters, with its classes spelled out.

    The standard library then splits such texts several times faster than a library that knows the classes by name.
    """
    import regex

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, numbers, spaces = (
        "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{kind}+", every))
        for kind in (r"\p{L}", r"\p{N}", r"\s")
    )
    pattern = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]")
    for kind, members in ((r"\p{L}", letters), (r"\p{N}", numbers), (r"\s", spaces), (r"\S", f"^{spaces}")):
        pattern = pattern.replace(kind, f"[{members}]")
    return re.compile(pattern)


class _PieceCoder:
    """One worker's merge table and the ids of the pieces it has encoded."""

    def __init__(self, path: str):
        import regex

        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, f))}
        self.split, self.short_split = regex.compile(SPLIT_PATTERN).findall, _short_split().findall
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        by_id = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())
        merges = {
            (self.ranks[t[:k]] << 32) + self.ranks[t[k:]]: rank
            for t, rank in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        self.beside = {t[i : i + 2] for t in self.ranks for i in range(len(t) - 1)}

    def _parts(self, piece: bytes) -> list[bytes]:
        if len(piece) <= LONG_PIECE:
            return [piece]
        cuts = [i for i in range(1, len(piece)) if piece[i - 1 : i + 1] not in self.beside]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def _ranks(self, piece: np.ndarray, token: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What each token at ``at`` and the next one merge to."""
        after = np.minimum(at + 1, len(token) - 1)
        pair = (token[at] << 32) + token[after]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[place] == pair) & (piece[at] == piece[after]) & (at < after), self.merged[place], _NONE)

    def _contract(self, parts: list[bytes]) -> dict[bytes, bytes]:
        token = self.byte_ids[np.frombuffer(b"".join(parts), np.uint8)]
        piece = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        rank = self._ranks(piece, token, np.arange(len(token)))
        done = []
        while len(token):
            firsts = np.flatnonzero(np.diff(piece, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, firsts), np.diff(firsts, append=len(piece)))
            ready = best == _NONE
            if ready.any():
                done.append((piece[ready], token[ready]))
                piece, token, rank, best = (x[~ready] for x in (piece, token, rank, best))
            hits = np.flatnonzero(rank == best)
            # Of pairs that overlap, as in a run of one token, every other one merges, from the left.
            n = np.arange(len(hits))
            opens = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, n, 0))
            hits = hits[(n - opens) % 2 == 0]
            token[hits] = rank[hits]
            keep = np.ones(len(token), bool)
            keep[hits + 1] = False
            piece, token, rank = piece[keep], token[keep], rank[keep]
            hits -= np.arange(len(hits))
            changed = np.concatenate([hits, hits[hits > 0] - 1])
            rank[changed] = self._ranks(piece, token, changed)
        piece, token = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(piece, kind="stable")
        ids = token[order].astype(np.int32).tobytes()
        ends = (4 * np.searchsorted(piece[order], np.arange(len(parts) + 1))).tolist()
        return {part: ids[a:b] for part, a, b in zip(parts, ends, ends[1:])}

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces; one that is a token itself needs no contraction."""
        new = {p: p.encode() for p in pieces}
        parts = {p: self._parts(raw) for p, raw in new.items() if raw not in self.ranks}
        coded = self._contract(list({part for cut in parts.values() for part in cut})) if parts else {}
        for piece, raw in new.items():
            self.known[piece] = b"".join([coded[part] for part in parts[piece]]) if piece in parts else np.int32(self.ranks[raw]).tobytes()
        self.held += sum(map(len, pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as 32-bit integers."""
        if self.held > MEMORY_CHARS:
            self.known, self.held = {}, 0
        cut = [(self.split if _BEYOND_16_BITS.search(t) else self.short_split)(t) for t in texts]
        self.learn(set().union(*cut).difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of every text, whose ids end at ``ends`` (0 first)."""
        tokens = self.tokens.take(pa.array(ids))
        _, offsets, data = tokens.buffers()
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(np.frombuffer(offsets, np.int32)[ends]), data])


_coders: dict[str, _PieceCoder] = {}


def encode_by_ranks(docs: DataFrame, id_col: str = "doc_id", text: str = "text", ranks: str | None = None) -> DataFrame:
    """Token ids of every text, and the bytes decoded from them: doc_id, token_ids, decoded.

    ``ranks`` is the path of a rank file on the executors (each line a token in base64 and its
    rank), by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names. There are no
    special tokens. Every row is encoded by itself, so repeated rows and ids stay; null and empty
    texts have no ids and decode to no bytes.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        if path not in _coders:
            _coders[path] = _PieceCoder(path)
        for batch in batches:
            for row, _, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                count = len(offsets) - 1
                coded = _coders[path].encode([t or "" for t in batch.column(1).slice(row, count).to_pylist()])
                ids = np.frombuffer(b"".join(coded), np.int32)
                ends = np.cumsum([0, *[len(i) // 4 for i in coded]])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, count),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                        _coders[path].decode(ids, ends),
                    ],
                    ["doc_id", "token_ids", "decoded"],
                )

    return docs.select(F.col(id_col).cast("long"), text).mapInArrow(
        encode, "doc_id long, token_ids array<int>, decoded binary"
    )


def document_rank_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its number of tokens and SHA-256 of the ids (decimal, joined by a space) and decoded bytes."""
    return encode_by_ranks(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
