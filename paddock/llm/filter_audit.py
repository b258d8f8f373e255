"""How document filters interact: what each one removes after the others, in every order.

Per part of the corpus and range of document ids, each filter has a sorted list of the ids that
fail it. One galloping merge of these lists counts the ids by the lists that hold them. The
sizes of all unions and differences of the lists are sums of these counts, over all ranges.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import written

#: Failure conditions, by letter: too few words, repetitive, upper case, symbols, copy of an earlier text.
FILTERS = "ABCDE"
_REPEATED = 1 << FILTERS.index("E")
_GOOD, _TOXIC = 1 << len(FILTERS), 2 << len(FILTERS)
#: Document ids in one range; a range is merged in one group.
RANGE_IDS = 8192

REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def _text_failures(text: str) -> Column:
    """Bits of the filters that a text fails by itself."""
    size, words, distinct = F.length(text), F.size("words"), F.size(F.array_distinct("words"))
    capitals = size - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * size, F.col(text).rlike("[#$%&*|]")]
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(fails)), F.lit(0))


def _gallop(ids: list[int], at: int, bound: int) -> int:
    """The first position from ``at`` on whose id is not below ``bound``, searched in doubling steps."""
    step = 1
    while at + step < len(ids) and ids[at + step] < bound:
        at, step = at + step, 2 * step
    return bisect_left(ids, bound, at, min(at + step, len(ids)))


def combination_sizes(lists: list[list[int]]) -> Counter[int]:
    """How many ids stand in exactly the lists named by a set of bits, for each such set.

    The lists are sorted. Ids of one list below all other lists' next ids are passed in one stride.
    """
    sizes: Counter[int] = Counter()
    heads = {i: 0 for i, ids in enumerate(lists) if ids}
    while heads:
        low = min(lists[i][at] for i, at in heads.items())
        holders = [i for i, at in heads.items() if lists[i][at] == low]
        bits = sum(1 << i for i in holders)
        if len(holders) == 1:
            (i,) = holders
            others = [lists[j][at] for j, at in heads.items() if j != i]
            end = _gallop(lists[i], heads[i], min(others)) if others else len(lists[i])
            sizes[bits] += end - heads[i]
            heads[i] = end
        else:
            sizes[bits] += 1
            for i in holders:
                heads[i] += 1
        heads = {i: at for i, at in heads.items() if at < len(lists[i])}
    return sizes


def _merged_range(rows: pd.DataFrame) -> pd.DataFrame:
    """The combination sizes of every part within one range of ids."""
    docs, marks = rows[rows["part"].notna()], rows[rows["part"].isna()]
    bits = marks["bits"].to_numpy()
    firsts, good, toxic = (np.unique(marks["id"].to_numpy()[bits & b > 0]) for b in (_REPEATED, _GOOD, _TOXIC))
    out = []
    for part, group in docs.groupby("part"):
        ids, bits = group["id"].to_numpy(), group["bits"].to_numpy()
        every = np.unique(ids)
        lists = [np.unique(ids[bits & (1 << i) > 0]) for i in range(len(FILTERS) - 1)]
        lists += [np.setdiff1d(every, firsts, True), np.intersect1d(every, good, True), np.intersect1d(every, toxic, True)]
        sizes = combination_sizes([x.tolist() for x in lists])
        sizes[0] = len(every) - sum(sizes.values())
        out += [(part, held, n) for held, n in sizes.items()]
    return pd.DataFrame(out, columns=["part", "held", "n"])


def _orders(rows: pd.DataFrame) -> pd.DataFrame:
    """The report of one part: every order of the filters, step by step."""
    held, n, k = rows["held"].to_numpy(), rows["n"].to_numpy(), len(FILTERS)

    def removed(earlier: int, i: int, also: int = 0) -> int:
        return int(n[(held & (1 << i) > 0) & (held & earlier == 0) & (held & also == also)].sum())

    sizes = {(e, i): [removed(e, i), removed(e, i, _GOOD), removed(e, i, _TOXIC)] for e in range(1 << k) for i in range(k) if not e >> i & 1}
    shapley = [0] * k
    for (earlier, i), (count, _, _) in sizes.items():
        before = earlier.bit_count()
        shapley[i] += factorial(before) * factorial(k - 1 - before) * count
    out = []
    for order in permutations(range(k)):
        earlier, kept = 0, int(n.sum())
        for step, i in enumerate(order, 1):
            count, good, toxic = sizes[earlier, i]
            kept -= count
            only = sizes[(1 << k) - 1 - (1 << i), i][0]
            letters = "".join(FILTERS[j] for j in order)
            out.append((rows["part"].iloc[0], letters, step, kept, count, sizes[0, i][0] - count, only, good, toxic, shapley[i]))
            earlier |= 1 << i
    return pd.DataFrame(out, columns=[c.split()[0] for c in REPORT.split(", ")])


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """What each of five filters removes in every order of applying them, per part of the corpus.

    A document fails A with under 50 words, B when under 65% of its words are distinct, C when over
    5% of its characters are A-Z, D when it holds one of #$%&*|, and E when a document of smaller id,
    in any part, has the same text. Per part, order and step (whose filter is that letter): documents
    kept after the step; removed by it; redundant, which fail the filter but were removed earlier;
    unique_fails, which fail no other filter; good_lost and toxic_lost, those removed that ``labels``
    calls good or toxic; and shapley, the documents its filter removes summed over all orders.

    Null texts are empty, a null part is an empty name, and documents without an id or label are not
    labelled. A repeated id counts once in its part and fails what any of its rows fails; rows
    without an id stand in no list and are left out. An empty table gives no rows.
    """
    split = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    texts = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text")
    )
    marked = written(
        texts.withColumn("words", split).select("id", "part", _text_failures("text").alias("bits"), F.sha2("text", 256).alias("digest")), "failures"
    )
    firsts = marked.groupBy("digest").agg(F.min("id").alias("id")).select("id", F.lit(None).cast("string").alias("part"), F.lit(_REPEATED).alias("bits"))
    label_bits = F.when(F.col("quality") == 1, _GOOD).otherwise(0) + F.when(F.col("toxic") == 1, _TOXIC).otherwise(0)
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.lit(None).cast("string").alias("part"), label_bits.alias("bits"))
    rows = marked.drop("digest").unionByName(firsts).unionByName(known.filter("id IS NOT NULL AND bits > 0"))
    merged = rows.groupBy(F.floor(F.col("id") / RANGE_IDS)).applyInPandas(_merged_range, "part string, held int, n long")
    return merged.groupBy("part", "held").agg(F.sum("n").alias("n")).groupBy("part").applyInPandas(_orders, REPORT)


def source_filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filters' interactions per source of the whole documents table."""
    return filter_interactions(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
