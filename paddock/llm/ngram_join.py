"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two texts are linked when their sets of distinct n-word shingles share at least
``percent`` per cent of their union. Rare shingles come first in a common order, so
two linked texts must share one within their first few (the prefix). The job

1. counts shingles over all texts in a table of hash buckets, which sets the order;
2. gathers, per prefix shingle, the distinct texts that hold it, and keeps the pairs
   that sizes and positions allow;
3. leaves out pairs whose 512-bit sketches differ in more places than linked sets can (the
   parity of a set's shingles per bit: sets differ by at least as many shingles);
4. verifies each remaining pair once on the whole sets;
5. joins links to groups.

Inside a group only connectedness matters. So each text is first compared with one
text per shingle, the first of its holders in one of a few orders, then with one
member of every other group it may belong to, and all other pairs are compared only where
this left two texts in different groups. A group of thousands of copies thus costs a few
comparisons per copy, and no link between groups is lost.

Texts with equal sets count as one throughout. Sets and shingles are identified by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import connected_components, intermediates, small_side, written
from paddock.llm.words import mix, ngram_hashes, shingle_sets, span_hashes, text_blocks, word_spans

#: Orders by which shingles choose their first text, so that a text meets several of a large group.
LEADERS = 4
#: The sketch of a set, 64 bits a column.
BITS = [f"bits{i}" for i in range(8)]
#: Hash buckets of the table of shingle counts that a task sends in one row.
_SEGMENT = 1024
_CODEC = "zstd"


def _bucket(hashes: np.ndarray, size: int) -> np.ndarray:
    """The first bits of the hashes; ``size`` is a power of two."""
    return (hashes >> np.uint64(65 - int(size).bit_length())).astype(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    """32-bit counts, compressed: most are small, so their bytes are sorted by rank first."""
    return pa.compress(counts.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), _CODEC, asbytes=True)


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    data = pa.decompress(packed.as_buffer(), 4 * _SEGMENT, _CODEC)
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.int32).reshape(-1)


def shingle_counts(docs: DataFrame, text: str, n: int, buckets: int = 1 << 22) -> np.ndarray:
    """How many shingles of all texts fall into each of ``buckets`` (a power of two) hash buckets.

    Every task sends one table, so its size is fixed: one that grew with the texts would make
    the whole grow with their square. More buckets tell rare shingles apart better.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(buckets, np.int32)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                starts, ends, firsts = word_spans(data, offsets)
                grams = ngram_hashes(span_hashes(data, starts, ends), n)
                whole = np.ones(len(grams) + n, bool)
                for k in range(1, n):  # runs that reach into the next text
                    whole[firsts[1:] - k] = False
                np.add.at(table, _bucket(grams[whole[: len(grams)]], buckets), 1)
        segments = table.reshape(-1, _SEGMENT)
        yield from rows_of((i, segments[i]) for i in np.flatnonzero(segments.any(axis=1)).tolist())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only the segments that come to this task take memory.
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums.setdefault(segment, np.zeros(_SEGMENT, np.int64))
                sums[segment] += _unpacked(counts)
        yield from rows_of((i, np.minimum(total, 2**31 - 1)) for i, total in sums.items())

    def rows_of(segments: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        while some := list(islice(segments, 256)):
            counts = pa.array([_packed(c) for _, c in some], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in some], pa.int64()), counts], ["segment", "counts"])

    schema = "segment long, counts binary"
    sums = docs.select(text).mapInArrow(count, schema).repartition("segment").mapInArrow(add, schema).toArrow()
    table = np.zeros((buckets // _SEGMENT, _SEGMENT), np.int32)
    for segment, counts in zip(sums["segment"].to_pylist(), sums["counts"]):
        table[segment] = _unpacked(counts)
    return table.reshape(-1)


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a set of shingles, as a signed number."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))]))[0].astype(np.int64))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 bits, whether an odd number of shingles falls on it."""
    odd = np.bincount((shingles & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def document_sets(docs: DataFrame, id_col: str, text: str, n: int) -> DataFrame:
    """Per document its id, number of shingles, and its set's fingerprint (null without words) and sketch."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets = np.zeros(len(batch), np.int64), [None] * len(batch)
            bits = np.zeros((len(batch), len(BITS)), np.int64)
            for row, shingles in shingle_sets(batch.column(1), n):
                if len(shingles):
                    sizes[row], sets[row], bits[row] = len(shingles), _set_id(shingles), _sketch(shingles)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(sets, pa.int64()), *(pa.array(b) for b in bits.T)],
                ["doc_id", "n_shingles", "set_id", *BITS],
            )

    ids = docs.select(F.col(id_col).cast("long"), text)
    return ids.mapInArrow(summarise, ", ".join(f"{c} long" for c in ["doc_id", "n_shingles", "set_id", *BITS]))


def _prefixes(docs: DataFrame, text: str, n: int, percent: int, counts) -> DataFrame:
    """The rarest shingles of each distinct set, enough of them to meet any linked set.

    ``place`` holds the shingle's position in the set's order times 2^32, plus the set's size.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, done = counts.value, set()
        names = ["shingle", "set_id", "place"]
        for batch in batches:
            parts, held = [], 0
            for _, shingles in shingle_sets(batch.column(0), n):
                size = len(shingles)
                if not size or (key := _set_id(shingles)) in done:
                    continue
                done.add(key)
                length = size - -(-percent * size // 100) + 1
                first = np.argsort(table[_bucket(shingles, len(table))], kind="stable")[:length]
                place = (np.arange(length, dtype=np.int64) << 32) + size
                parts.append((shingles[first].view(np.int64), np.full(length, key), place))
                held += length
                if held > 200_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names)
                    parts, held = [], 0
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names)

    return docs.select(text).mapInArrow(emit, "shingle long, set_id long, place long")


def _may_link(percent: int) -> F.Column:
    """Whether two sets can still share enough after the positions of a shingle they have in common."""
    position, size = (lambda c: F.shiftright(c, 32)), (lambda c: F.col(c).bitwiseAND(0xFFFFFFFF))
    left = F.least(size("place") - position("place"), size("other_place") - position("other_place"))
    return (100 + percent) * left >= percent * (size("place") + size("other_place"))


def _sketches_allow(percent: int) -> F.Column:
    """Whether the sketches of two sets differ in no more bits than linked sets of their sizes can."""
    differ = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"other_{b}"))) for b in BITS), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("other_size"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = (100 + percent) * common >= percent * (len(x) + len(y))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    both = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    return both.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def _shingles_of(docs: DataFrame, wanted: DataFrame, members: DataFrame, id_col: str, text: str, n: int) -> DataFrame:
    """The whole shingle set of each wanted set id, computed from one document that has it."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = [], []
            for _, shingles in shingle_sets(batch.column(0), n):
                if len(shingles):
                    keys.append(_set_id(shingles))
                    values.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(values, pa.binary())], ["set_id", "shingles"])

    one = written(members.join(wanted, "set_id").select("set_id", F.col("least_id").alias(id_col)), "ngram-verify")
    texts = docs.join(small_side(one.select(id_col)), id_col, "left_semi").select(text)
    sets = texts.mapInArrow(emit, "set_id long, shingles binary")
    # An id that stands for several texts brings sets nobody asked for, or one set twice.
    sets = sets.join(small_side(one.select("set_id")), "set_id", "left_semi")
    sets = written(sets.withColumn("row", F.monotonically_increasing_id()), "ngram-shingles")
    # Only ids are shuffled to find the repeated ones; sets are wide.
    again = sets.selectExpr("row", "min(row) over (partition by set_id) as first").filter("row > first").select("row")
    return sets.join(small_side(written(again, "ngram-again")), "row", "left_anti").drop("row")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose n-word shingle sets are linked, directly or through others.

    Returns one row per document: doc_id, n_shingles (size of its set) and component_id,
    the smallest id in its group. Texts without words (null, empty, white space) have no
    shingles and form groups of their own; so do documents without an id, whose
    component_id is null. Repeated rows are returned as often as they occur.
    """
    with intermediates():
        summary = written(document_sets(docs, id_col, text, n), "ngram-sets", keep=True)
        named = written(_named_sets(docs, summary, id_col, text, n, percent), "ngram-components", keep=True)
    return summary.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def _named_sets(docs: DataFrame, summary: DataFrame, id_col: str, text: str, n: int, percent: int) -> DataFrame:
    """Per distinct set the smallest document id in its group: set_id, component_id."""
    members = summary.filter("set_id is not null and doc_id is not null").groupBy("set_id")
    members = written(
        members.agg(F.min("doc_id").alias("least_id"), F.max("n_shingles").alias("size"), *(F.max(b).alias(b) for b in BITS)),
        "ngram-members",
    )

    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, text, n))
    has_id = docs.filter(F.col(id_col).isNotNull())
    # Dealt out before the window, whose ordering columns would otherwise be shuffled too.
    prefixes = _prefixes(has_id, text, n, percent, counts).repartition("shingle")
    by_shingle = "over (partition by shingle)"
    shared = written(
        prefixes.selectExpr(
            "*",
            f"min_by(struct(set_id, place), xxhash64(set_id, pmod(shingle, {LEADERS}))) {by_shingle} as lead",
            f"min(set_id) {by_shingle} < max(set_id) {by_shingle} as several",
        )
        .filter("several")
        .selectExpr("shingle", "set_id", "place", "lead.set_id as other", "lead.place as other_place"),
        "ngram-prefixes",
    )

    pairs = shared.filter("set_id <> other").filter(_may_link(percent))
    pairs = written(pairs.select(F.col("set_id").alias("a"), F.col("other").alias("b")).distinct(), "ngram-pairs")
    groups = connected_components(_links(docs, pairs, members, id_col, text, n, percent))

    # Texts may be linked though neither is linked with the first text of a shingle they share.
    # First each text meets one member of every other group at its shingles, which joins most
    # of what belongs together; then all pairs that are still apart meet.
    for full in (False, True):
        pairs = written(_apart(shared, groups, members, percent, full), "ngram-pairs")
        if not pairs.isEmpty():
            joined = _links(docs, pairs, members, id_col, text, n, percent)
            if not joined.isEmpty():
                groups = _merged(groups, joined)

    named = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return named.join(least, "component").select("set_id", "component_id")


def _apart(shared: DataFrame, groups: DataFrame, members: DataFrame, percent: int, full: bool) -> DataFrame:
    """Pairs of texts with a common shingle that are in different groups and may be linked.

    Texts in the group of their shingle's first text meet those outside it only. Unless
    ``full``, a text meets a single member of each other group.
    """
    group_of = small_side(groups)
    placed = shared.join(group_of.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    lead = group_of.select(F.col("node").alias("other"), F.col("component").alias("lead"))
    apart = placed.join(lead, "other", "left").filter("component <> coalesce(lead, other)").drop("lead")
    apart = written(apart, "ngram-apart")
    held = ["set_id", "component", "place"]
    rest = placed.join(small_side(written(apart.select("shingle").distinct(), "ngram-open")), "shingle", "left_semi").select("shingle", *held)
    if full:
        # All holders meet, so sketches go along to leave out most pairs at once.
        sketches, held = members.drop("least_id"), [*held, "size", *BITS]
        apart, rest = apart.join(sketches, "set_id"), rest.join(sketches, "set_id")
        allowed = _may_link(percent) & _sketches_allow(percent)
    else:
        one = F.min_by(F.struct("set_id", "place"), F.xxhash64("set_id", "shingle")).alias("one")
        rest = rest.groupBy("shingle", "component").agg(one).select("shingle", "component", "one.*")
        allowed = _may_link(percent)
    rest = rest.select("shingle", *(F.col(c).alias(f"other_{c}") for c in held))
    pairs = apart.drop("other_place").join(rest, "shingle").filter("component <> other_component and other_set_id <> other").filter(allowed)
    return pairs.select(F.greatest("set_id", "other_set_id").alias("a"), F.least("set_id", "other_set_id").alias("b")).distinct()


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (node, component) after more links, of which one between two groups is as good as many."""
    ends = links
    for end in ("a", "b"):
        known = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        ends = ends.join(known, end, "left").withColumn(end, F.coalesce(f"{end}_group", end))
    joined = connected_components(ends.select("a", "b").distinct())
    moved = groups.join(joined.toDF("component", "into"), "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return written(moved.unionByName(joined.join(groups, "node", "left_anti")), "ngram-groups")


def _links(
    docs: DataFrame, pairs: DataFrame, members: DataFrame, id_col: str, text: str, n: int, percent: int
) -> DataFrame:
    first = members.select(F.col("set_id").alias("a"), "size", *BITS)
    second = members.select(F.col("set_id").alias("b"), *(F.col(c).alias(f"other_{c}") for c in ["size", *BITS]))
    pairs = pairs.join(first, "a").join(second, "b").filter(_sketches_allow(percent)).select("a", "b")
    # The sets are needed for these links only, and are the largest table.
    with intermediates():
        pairs = written(pairs, "ngram-pairs")
        ends = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
        sets = _shingles_of(docs, ends, members, id_col, text, n)
        return written(_verified(pairs, sets, percent), "ngram-links", keep=True)


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Documents without an id stay; of rows that repeat an id, all stay or none.
    """
    with intermediates():
        groups = near_duplicate_groups(docs, id_col, text, n, percent)
        others = groups.filter("component_id < doc_id").select(F.col("doc_id").alias(id_col)).distinct()
        others = small_side(written(others, "ngram-dropped", keep=True))
    return docs.join(others, id_col, "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
