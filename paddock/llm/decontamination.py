"""Training documents that contain benchmark items: BM25 search of every passage, then a check of the overlap.

The benchmark is the index: for each word the items that hold it, with their BM25 impacts,
in blocks of items with the highest impact noted. Every passage of every document is a
query. Impacts are shares of an item's own score, so one threshold serves all items. As in
block-max WAND, a passage is left as soon as the highest impacts of its words, over the
whole index and then per block, add up to less than the threshold; only what remains is
scored in full. Items found are confirmed when the document repeats most of the n-grams of
both the question and the answer, the item's last sentence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import small_side, written
from paddock.llm.words import ngram_hashes, span_hashes, text_blocks, word_spans

#: The least step from one passage to the next, in words; a passage has two steps. The step
#: is at least the longest item, so that some passage holds each item whole.
STEP_WORDS = 64
#: Benchmark text searched at once; a larger benchmark takes several runs over the documents.
RUN_BYTES = 32 << 20
#: Items of one index and of one of its blocks.
INDEX_ITEMS, BLOCK_ITEMS = 256, 16
#: Words of the overlapping n-grams, and the fewest words taken as the answer.
GRAM_WORDS, ANSWER_WORDS = 3, 10
K1, B = 1.2, 0.75


@dataclass
class Index:
    """Postings of up to INDEX_ITEMS items; impacts are shares of an item's score for its own text."""

    ids: list[int]
    longest: int
    words: np.ndarray  # sorted hashes
    highest: np.ndarray  # per word, the highest impact in any item
    blocks: np.ndarray  # the same per block of items
    impacts: np.ndarray  # per word and item
    parts: list[list[tuple[int, np.ndarray]]]  # per item, question and answer: n and the n-grams


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    return span_hashes(data, starts, ends)


def _parts(text: str, hashes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """n-grams of the question and of the answer: the last sentence, or the last words if it is short."""
    last = re.split(r"(?<=[.!?])\s+|\n", text.strip())[-1]
    answer = min(max(len(_hashes(last)), ANSWER_WORDS), len(hashes))
    question = hashes[:-answer] if len(hashes) - answer >= GRAM_WORDS else hashes
    sizes = [(min(GRAM_WORDS, len(x)), x) for x in (question, hashes[-answer:])]
    return [(n, np.unique(ngram_hashes(x, n))) for n, x in sizes]


def word_rarity(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """Sorted word hashes of all items, the rarity of each word, and the mean length of an item."""
    held, items, length = Counter(), 0, 0
    for text in texts:
        hashes = _hashes(text)
        held.update(np.unique(hashes).tolist())
        items, length = items + 1, length + len(hashes)
    words = np.array(sorted(held), np.uint64)
    counts = np.array([held[w] for w in words.tolist()])
    return words, np.log(1 + (items - counts + 0.5) / (counts + 0.5)), length / max(items, 1)


def build_index(items: list[tuple[int, str]], rarities: tuple[np.ndarray, np.ndarray, float]) -> Index:
    """Index items (id, text), each with at least one word; ``rarities`` are those of the whole benchmark."""
    hashed = [_hashes(text) for _, text in items]
    words = np.unique(np.concatenate(hashed))
    known, rarity, mean = rarities
    rarity = rarity[np.searchsorted(known, words)]
    impacts = np.zeros((len(words), -(-len(items) // BLOCK_ITEMS) * BLOCK_ITEMS), np.float32)
    for k, h in enumerate(hashed):
        found, count = np.unique(np.searchsorted(words, h), return_counts=True)
        score = rarity[found] * count * (K1 + 1) / (count + K1 * (1 - B + B * len(h) / mean))
        impacts[found, k] = score / score.sum()
    blocks = impacts.reshape(len(words), -1, BLOCK_ITEMS).max(axis=2)
    parts = [_parts(text, h) for (_, text), h in zip(items, hashed)]
    return Index([i for i, _ in items], max(map(len, hashed)), words, blocks.max(axis=1), blocks, impacts, parts)


def _promising(index: Index, words: np.ndarray, firsts: np.ndarray, step: int, threshold: float) -> list[tuple[int, int, int]]:
    """(text, first word, end) of the passages whose words' highest impacts reach the threshold, each word once."""
    sizes = np.diff(firsts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    steps = np.concatenate([[0], np.cumsum(-(-sizes // step))])
    known = np.flatnonzero(words >= 0)
    offset = known - firsts[text[known]]
    # Where the word stood before, in the same text.
    order = np.lexsort((known, words[known], text[known]))
    same = (np.diff(words[known][order]) == 0) & (np.diff(text[known][order]) == 0)
    before = np.full(len(known), -1)
    before[order[1:][same]] = offset[order[:-1][same]]
    at, gain = offset // step, index.highest[words[known]]
    here = steps[text[known]] + at
    bound = np.bincount(here, np.where(before < at * step, gain, 0), minlength=steps[-1])
    late = (at > 0) & (before < (at - 1) * step)
    bound += np.bincount(here[late] - 1, gain[late], minlength=steps[-1])
    found = np.flatnonzero(bound >= threshold)
    texts = np.searchsorted(steps, found, "right") - 1
    begin = firsts[texts] + (found - steps[texts]) * step
    return list(zip(texts.tolist(), begin.tolist(), np.minimum(begin + 2 * step, firsts[texts + 1]).tolist()))


def _leaks(index: Index, column: pa.Array, threshold: float, overlap: float) -> Iterator[tuple[int, int, float, float]]:
    """(row, item id, score, overlap) of every confirmed item."""
    step = max(STEP_WORDS, index.longest)
    for row, data, offsets in text_blocks(column):
        starts, ends, firsts = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(index.words, hashes), len(index.words) - 1)
        words = np.where(index.words[at] == hashes, at, -1)
        best: dict[tuple[int, int], float] = {}
        for text, begin, end in _promising(index, words, firsts, step, threshold):
            terms = np.unique(words[begin:end])
            terms = terms[terms >= 0]
            for block in np.flatnonzero(index.blocks[terms].sum(axis=0) >= threshold).tolist():
                items = slice(block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS)
                scores = index.impacts[terms, items].sum(axis=0)
                for i in np.flatnonzero(scores >= threshold).tolist():
                    key = text, items.start + i
                    best[key] = max(best.get(key, 0.0), float(scores[i]))
        for (text, item), score in best.items():
            own = hashes[firsts[text] : firsts[text + 1]]
            shared = min(float(np.isin(grams, ngram_hashes(own, n)).mean()) for n, grams in index.parts[item])
            if shared >= overlap:
                yield row + text, index.ids[item], score, shared


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    threshold: float = 0.5,
    overlap: float = 0.5,
) -> DataFrame:
    """Benchmark items (item_id, text) found in documents: doc_id, item_id, score, overlap.

    ``score`` is the best passage's BM25 score as a share of the item's own, ``overlap`` the
    smaller of the shares of the question's and the answer's n-grams that the document
    repeats. Null or empty texts and items are never found; repeated rows of either side
    are reported as often as they occur.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.col("text").rlike(r"[^ \t-\r]"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs, found = -(-size // RUN_BYTES), []
    docs = docs.select(F.col(id_col).cast("long"), text)
    rarities = word_rarity(r.text for r in items.select("text").toLocalIterator())
    for run in range(runs):
        rows = sorted(map(tuple, items.filter(F.pmod(F.xxhash64("text"), F.lit(runs)) == run).collect()), key=str)
        indexes = [build_index(rows[k : k + INDEX_ITEMS], rarities) for k in range(0, len(rows), INDEX_ITEMS)]
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [h for index in shared.value for h in _leaks(index, batch.column(1), threshold, overlap)]
                if hits:
                    row, item, score, common = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array(item, pa.int64()), pa.array(score), pa.array(common)],
                        ["doc_id", "item_id", "score", "overlap"],
                    )

        found.append(docs.mapInArrow(search, _FOUND))
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], _FOUND)


_FOUND = "doc_id long, item_id long, score double, overlap double"


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found; documents without an id are kept."""
    found = find_leaks(docs, benchmark, id_col, text).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(small_side(written(found, "leaks")), id_col, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return find_leaks(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
