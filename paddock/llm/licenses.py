"""Licence notices: a paragraph classifier over word n-grams, confirmed against known notices.

A sparse multinomial logistic regression assigns each paragraph (a line of text) to a
licence family or to none. It is trained on the notices below, whole and in parts, against
sentences that use the same words otherwise and a bounded sample of the corpus. The
probability a family must reach is set on all paragraphs with a single licence word. A prediction stands
when the paragraph also shares enough word pairs with one notice of that family; otherwise
the family is reported as unknown.

Features are n-grams with at least one licence word: a word of the notices that ordinary text
does not use all the time. How often the corpus has it does not matter, as notices can be
common. A paragraph without any of these words has no features, so whole texts are first
checked for the words.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import written

#: Notices per licence family, as projects and publishers print them.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS.',
    ],
    "bsd": [
        "Distributed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "reserved": [
        "All rights reserved.",
        "Copyright (c) 2020 The Publisher. All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without the prior written permission of the publisher.",
    ],
}
#: Sentences that share words with notices and are none.
ORDINARY = [
    "You need a driving license to rent a car here.",
    "Students at MIT released a paper on public transport.",
    "He was granted permission to leave early without restriction.",
    "The apache helicopter landed near the village, version of events unclear.",
    "All seats are reserved for the general public.",
    "Human rights groups published a copy of the letter.",
    "The new copyright law was discussed in parliament.",
    "The source of the river is subject to change.",
    "Free software was the topic of the program this evening.",
    "She bought the international edition of the creative work.",
    "The license plate was distributed under the old rules.",
]
#: Words of the notices that are usual in any text and mark no licence.
USUAL = frozenset((
    "a above agreed all along an and any applicable are as associated at basis be being binary by can charge code conditions "
    "contributors copies copy deal documentation except file files following for form forms free from general have hereby http in "
    "included including international is it its law library may met must name names neither no nor not obtain of on or org other "
    "part person portions prior product products program provided public published publisher received reproduced required shall "
    "should source specific subject substantial such terms that the their this to transmitted under unless use used v version with "
    "without work writing written www you your"
).split())
#: Corpus paragraphs sampled to train on as text without a licence, those with the smallest hashes.
SAMPLE = 2000
#: The least probability lets through this share of the paragraphs with a single licence word, but is
#: never below LEAST, nor above what the known notices reach.
PASSED, LEAST = 0.001, 0.5
#: Word pairs that a paragraph must share with a notice, of the shorter of the two.
CONFIRMED = 0.6


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat_ws(" ", a, b))


def _grams(words: Column) -> Column:
    return F.array_distinct(F.concat(words, _pairs(words)))


def _paragraphs(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("paragraph", "line"))


class LicenceModel:
    """The trained classifier: words to look for and n-gram weights per family."""

    def __init__(self, docs: DataFrame, text: str = "text", sample: int = SAMPLE):
        spark = docs.sparkSession
        lines = docs.select(F.explode(F.split(text, "\n")).alias("line")).filter("trim(line) <> ''")
        lines = lines.select(F.xxhash64("line").alias("h"), "line")
        least = written(lines.select("h").distinct().orderBy("h").limit(sample), "licence-sample")
        drawn = written(lines.join(F.broadcast(least), "h").dropDuplicates(["h"]).select("line"), "licence-sample")
        notices = [(family, line) for family, many in NOTICES.items() for line in many]
        known = spark.createDataFrame([*notices, *(("", line) for line in ORDINARY)], "family string, line string")
        known = known.select("family", _words(F.col("line")).alias("words"))
        # Whole notices, and their first, middle and last parts.
        parts = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in [(0, 1), (0, 0.6), (0.2, 0.6), (0.4, 0.6)]])
        cut = F.slice(F.col("words"), F.floor(F.size("words") * F.col("p.a")).cast("int") + 1, F.ceil(F.size("words") * F.col("p.b")).cast("int"))
        cut = known.withColumn("p", F.explode(parts)).select("family", F.when(F.size("words") > 6, cut).otherwise(F.col("words")).alias("words"))

        mine = known.filter("family <> ''").select(F.explode("words").alias("w")).distinct()
        self.words = sorted(r.w for r in mine.collect() if len(r.w) > 1 and r.w not in USUAL and not r.w.isdigit())
        rare = F.array(*map(F.lit, self.words))
        # Sampled lines with two licence words may be notices.
        plain = drawn.select(_words(F.col("line")).alias("words")).filter(F.size(F.array_intersect("words", rare)) < 2)

        grams = known.filter("family <> ''").select(F.explode(_grams(F.col("words"))).alias("g")).distinct()
        grams = grams.filter(F.arrays_overlap(F.split("g", " "), rare))
        self.grams = sorted(r.g for r in grams.collect())
        self.families = ["", *NOTICES]
        vocabulary = F.array(*map(F.lit, self.grams))
        rows = cut.unionByName(plain.select(F.lit("").alias("family"), "words"))
        held = F.transform(vocabulary, lambda g: F.array_contains(F.col("grams"), g).cast("double"))
        rows = rows.select(
            (F.array_position(F.array(*map(F.lit, self.families)), F.col("family")) - 1).cast("double").alias("label"),
            _grams(F.col("words")).alias("grams"),
        )
        # Written first, so that the n-grams are made once and not per feature.
        rows = written(rows, "licence-training").select(
            "label", array_to_vector(held).alias("features"), F.when(F.col("label") == 0, 1.0).otherwise(5.0).alias("weight")
        )
        model = LogisticRegression(
            family="multinomial", regParam=1e-3, elasticNetParam=0.5, maxIter=40, standardization=False, weightCol="weight"
        ).fit(rows)
        self.weights = model.coefficientMatrix.toArray().tolist()
        self.bias = list(model.interceptVector)

    def scored(self, paragraphs: DataFrame, keys: list[str]) -> DataFrame:
        """The likeliest family and its probability, for paragraphs (keys, words) with any feature."""
        spark = paragraphs.sparkSession
        columns = [f"w{k}" for k in range(len(self.families))]
        table = [(g, *(w[i] for w in self.weights)) for i, g in enumerate(self.grams)]
        weights = F.broadcast(spark.createDataFrame(table, "g string, " + ", ".join(f"{c} double" for c in columns)))
        sums = paragraphs.select(*keys, F.explode(_grams(F.col("words"))).alias("g")).join(weights, "g")
        sums = sums.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in columns))
        powers = [F.exp(F.col(c) + b) for c, b in zip(columns, self.bias)]
        total = sum(powers[1:], powers[0])
        best = F.array_max(F.array(*[F.struct(p.alias("p"), F.lit(f).alias("f")) for p, f in zip(powers[1:], self.families[1:])]))
        return sums.select(*keys, best["f"].alias("family"), (best["p"] / total).alias("probability"))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text: str = "text", model: LicenceModel | None = None) -> DataFrame:
    """Licence notices in documents: doc_id, paragraph (line number from 0), family, probability, overlap, line.

    ``family`` is unknown where no notice of the predicted family confirms it. Null and
    empty texts have none; rows that repeat a document are reported once.
    """
    model = model or LicenceModel(docs, text)
    rare = F.array(*map(F.lit, model.words))
    some = docs.filter(F.arrays_overlap(F.split(F.lower(text), "[^a-z0-9]+"), rare))
    lines = _paragraphs(some, id_col, text).withColumn("words", _words(F.col("line"))).filter(F.arrays_overlap("words", rare))
    lines = written(lines.withColumn("line_id", F.xxhash64("line")), "licence-lines")
    # Equal lines are classified once.
    distinct = lines.groupBy("line_id").agg(F.first("words").alias("words"))
    distinct = written(distinct, "licence-candidates")
    scored = written(model.scored(distinct, ["line_id"]), "licence-scores")
    single = scored.join(distinct.filter(F.size(F.array_intersect("words", rare)) < 2), "line_id")
    top = single.agg(F.percentile_approx("probability", 1 - PASSED, 10_000)).first()[0]
    notices = docs.sparkSession.createDataFrame([(f, n) for f, many in NOTICES.items() for n in many], "family string, notice string")
    known = model.scored(notices.select("notice", _words(F.col("notice")).alias("words")), ["notice"]).agg(F.min("probability")).first()[0]
    found = scored.filter(F.col("probability") >= max(LEAST, min(top or 0.0, known)))
    notices = notices.select("family", F.array_distinct(_pairs(_words(F.col("notice")))).alias("theirs"))
    own = F.array_distinct(_pairs(F.col("words")))
    shared = F.size(F.array_intersect(own, F.col("theirs"))) / F.greatest(F.least(F.size(own), F.size("theirs")), F.lit(1))
    found = found.join(distinct, "line_id").join(F.broadcast(notices), "family")
    found = found.groupBy("line_id", "family", "probability").agg(F.max(shared).alias("overlap"))
    family = F.when(F.col("overlap") >= CONFIRMED, F.col("family")).otherwise("unknown").alias("family")
    return lines.join(found, "line_id").select("doc_id", "paragraph", family, "probability", "overlap", "line").distinct()


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the whole documents table."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
