"""Quality selection by importance resampling.

Two generative models over hashed n-grams are compared: one of target texts, the documents
labelled good, and one of all raw texts. A document's weight is the ratio of its
likelihoods under both. Documents are then drawn without replacement in proportion to
their weights, by the Gumbel top-k method: the k largest of log weight plus Gumbel noise.

The n-grams are of words and of word shapes (letter case, marks, digits, length, whether
the word repeats), so that shouting, marked-up or repeated text in unseen words is
recognised. How many documents to draw is read off the labelled ones: the log weight that
best separates good from bad is found on them, and k is the number of documents above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import small_side, written
from paddock.llm.words import mix, ngram_hashes, span_hashes, text_blocks, word_spans

BUCKETS = 1 << 14
#: Labelled documents used to fit the target model and the cut, at most: those with the smallest hashes.
LABELLED_DOCUMENTS = 20_000


def _byte_classes() -> np.ndarray:
    """One row each for capitals, small letters (with all non-ASCII bytes), digits and marks."""
    codes = np.arange(256)
    capital, digit = (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57)
    small = ((codes >= 97) & (codes <= 122)) | (codes >= 128)
    return np.stack([capital, small, digit, ~(capital | small | digit)])


_CLASSES = _byte_classes()


def _shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A small number per word for what it looks like."""
    sums = np.zeros((4, len(data) + 1), np.int32)
    for row, members in zip(sums, _CLASSES):
        np.cumsum(members[data], out=row[1:])
    capital, small, digit, mark = (s[ends] - s[starts] for s in sums)
    case = np.where(small > 0, np.minimum(capital, 2), 3 + (capital > 1))
    again = np.zeros(len(words), np.int64)
    again[1:] = words[1:] == words[:-1]
    size = np.digitize(ends - starts, [2, 4, 8, 16, 32])
    return (((case * 4 + np.minimum(mark, 3)) * 2 + (digit > 0)) * 6 + size) * 2 + again


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, word by word (one column each), and each text's first word."""
    starts, ends, firsts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    shapes = mix(_shapes(data, starts, ends, words).astype(np.uint64))
    pairs = np.concatenate([ngram_hashes(shapes, 2), shapes[-1:]])
    pairs[firsts[1:][firsts[1:] > firsts[:-1]] - 1] = 0
    half = np.uint64(BUCKETS // 2)
    return np.stack([words % half, pairs % half + half]).astype(np.int64), firsts


def ngram_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                total += np.bincount(_features(data, offsets)[0].ravel(), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _log_shares(counts: np.ndarray) -> np.ndarray:
    """Log probability of each bucket, for words and for shapes apart, smoothed."""
    halves = counts.reshape(2, -1) + 1.0
    return np.log(halves / halves.sum(axis=1, keepdims=True)).ravel()


def _keys(column: pa.Array, ratio: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text its log weight, and that plus Gumbel noise; the noise follows from the text."""
    weights, noise = np.zeros(len(column)), np.zeros(len(column), np.uint64)
    for row, data, offsets in text_blocks(column):
        features, firsts = _features(data, offsets)
        sums = np.concatenate([[0.0], np.cumsum(ratio[features].sum(axis=0))])
        weights[row : row + len(firsts) - 1] = sums[firsts[1:]] - sums[firsts[:-1]]
        grams = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(features[0].astype(np.uint64)))])
        noise[row : row + len(firsts) - 1] = grams[firsts[1:]] - grams[firsts[:-1]]
    uniform = ((mix(noise + np.uint64(seed)) >> np.uint64(11)).astype(float) + 0.5) / 2.0**53
    return weights, weights - np.log(-np.log(uniform))


def _best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that separates labelled documents with the fewest errors, amid the widest such gap."""
    values = np.sort(np.concatenate([good, bad]))
    edges = np.concatenate([[-np.inf], values, [np.inf]])
    errors = np.searchsorted(np.sort(good), edges[1:], "left") + len(bad) - np.searchsorted(np.sort(bad), edges[1:], "left")
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    low, high = edges[widest], edges[widest + 1]
    return float(high if np.isinf(low) else low + 1.0 if np.isinf(high) else (low + high) / 2)


def kth_largest(values: DataFrame, k: int, collected: int = 10_000) -> float:
    """The ``k``-th largest of a table of one column, narrowed down by counts per bin."""
    name = values.columns[0]
    low, high, count = values.agg(F.min(name), F.max(name), F.count(name)).first()
    while count > collected and low < high:
        inside = values.filter(F.col(name).between(low, high))
        bins = inside.groupBy(F.floor((F.col(name) - low) / (high - low) * 1000).alias("bin")).agg(
            F.min(name).alias("low"), F.max(name).alias("high"), F.count("*").alias("n")
        )
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high, count = row["low"], row["high"], row["n"]
                break
            k -= row["n"]
    if low == high:
        return low
    rows = values.filter(F.col(name).between(low, high)).collect()
    return sorted((r[0] for r in rows), reverse=True)[k - 1]


class QualitySample:
    """The importance sample of a table of documents: weights, and the key a document must reach."""

    def __init__(
        self, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", seed: int = 0,
        labelled: int = LABELLED_DOCUMENTS,
    ):
        """``labels`` has the id and ``quality``, 1 for target texts and 0 for bad ones.

        Without good or without bad labels nothing can be told apart, and all documents are kept.
        """
        self.docs, self.id_col, self.text, self.seed = docs, id_col, text, seed
        rated = labels.filter(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, "quality")
        rated = rated.orderBy(F.xxhash64(id_col), "quality").limit(labelled).dropDuplicates([id_col])
        sample = docs.select(id_col, text).join(small_side(written(rated, "quality-labels")), id_col)
        sample = written(sample.select(text, "quality"), "quality-sample")
        target = ngram_counts(sample.filter("quality = 1"), text)
        self.ratio = _log_shares(target) - _log_shares(ngram_counts(docs, text))
        scored = sample.select(F.lit(0).cast("long").alias(id_col), text, "quality")
        scores = self._weighed(scored.filter("quality = 1")).toArrow(), self._weighed(scored.filter("quality = 0")).toArrow()
        good, bad = (s["log_weight"].to_numpy() for s in scores)
        self.weights = written(self._weighed(docs), "quality-weights")
        self.cut = -np.inf
        if len(good) and len(bad):
            k = self.weights.filter(F.col("log_weight") >= _best_cut(good, bad)).count()
            self.cut = kth_largest(self.weights.select("sampling_key"), k) if k else np.inf

    def _weighed(self, docs: DataFrame) -> DataFrame:
        ratio, seed = self.ratio, self.seed

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [batch.column(0), *map(pa.array, _keys(batch.column(1), ratio, seed))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "log_weight", "sampling_key"])

        ids = docs.select(F.col(self.id_col).cast("long"), self.text)
        return ids.mapInArrow(weigh, "doc_id long, log_weight double, sampling_key double")

    def drawn(self) -> DataFrame:
        """The documents drawn: doc_id, log_weight, sampling_key."""
        return self.weights.filter(F.col("sampling_key") >= F.lit(float(self.cut)))

    def documents(self) -> DataFrame:
        """The rows of the documents drawn, with all their columns."""
        ratio, seed, cut, at = self.ratio, self.seed, self.cut, self.docs.columns.index(self.text)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(_keys(batch.column(at), ratio, seed)[1] >= cut))

        return self.docs.mapInArrow(keep, self.docs.schema)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the whole table that the importance sample keeps."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return QualitySample(docs, labels).drawn()
