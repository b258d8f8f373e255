"""Recurring lines: a fixed-depth tree of line templates over all documents.

Each line goes down a tree by its number of tokens and its first tokens, where tokens with
digits count as a variable field. In a leaf, lines that agree on most positions share a
template; a leaf can hold many. The other positions are variable fields: a line's tokens
that are rare in the leaf, then its next rarest ones, or any single one.

Short lines are dropped when their own pattern, or a template they fit, recurs in at least
``min_docs`` different texts. Long lines are passages: they are dropped from the second
text on, and one text keeps them.

Near copies of a text count as one text, or all that they share would go from each of them;
they are left for a near-duplicate step to judge. Each text is compared with the first text
of every recurring line it has, by fixed-size sketches of the word n-grams of both.

Only hashes of lines are kept and shuffled; texts are scanned again rather than moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import connected_components, intermediates, small_side, written

#: Leading tokens that lead to a leaf.
DEPTH = 3
#: A template needs this share of fixed positions, or unlike lines would pass for one.
FIXED_POSITIONS = 0.7
#: Lines of so many words are passages.
LONG_WORDS = 50
#: Near copies share this percentage of their n-grams of so many words.
COPY_PERCENT, GRAM_WORDS = 80, 5
#: The least hashes of a set of n-grams that stand for it; shares are read off to about 4 points.
SKETCH = 128


def _text_key(text: str) -> list[Column]:
    """128 bits that identify a text."""
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit("second"), text).alias("text_b")]


def _masked(line: str) -> Column:
    """A trimmed line with its variable tokens masked, those with digits."""
    # From the start of a token only, so that very long tokens cost no more than their length.
    masked = F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", "<*>")
    # A line that is mostly numbers says nothing by its form and stands for itself.
    readable = 2 * (F.size(F.split(masked, "<\\*>")) - 1) <= _tokens(masked)
    # Two conditions, one in the other: Spark would evaluate both sides of an "and" for every line.
    return F.when(F.col(line).rlike("[0-9]"), F.when(readable, masked).otherwise(F.col(line))).otherwise(F.col(line))


def _tokens(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """Every line that is not blank, by hashes: text key and length, position, pattern, leaf and passage (long lines only)."""
    # The columns of a text come first, or each of its lines would compute them again.
    rows = docs.select(*_text_key(text), F.length(text).alias("size"), F.split(text, "\n").alias("lines"))
    rows = rows.select("text_a", "text_b", "size", F.posexplode("lines").alias("position", "line"))
    rows = rows.withColumn("line", F.trim("line")).filter("line <> ''")
    rows = rows.withColumn("masked", _masked("line")).withColumn("tokens", _tokens(F.col("masked")))
    return rows.select(
        "text_a", "text_b", "size", "position", F.when(F.col("tokens") >= LONG_WORDS, F.xxhash64("line")).alias("passage"),
        F.xxhash64("masked").alias("pattern"), F.xxhash64("tokens", F.substring_index("masked", " ", DEPTH)).alias("leaf"),
    )


def _examples(docs: DataFrame, lines: DataFrame, text: str) -> DataFrame:
    """The masked text of each pattern in ``lines``, taken from one line that has it: leaf, pattern, masked."""
    places = lines.groupBy("leaf", "pattern").agg(F.min(F.struct("text_a", "position")).alias("place"))
    places = places.groupBy(F.col("place.text_a").alias("text_a")).agg(F.collect_list(F.struct("place.position", "leaf", "pattern")).alias("found"))
    texts = docs.select(_text_key(text)[0], F.col(text).alias("text"))
    found = texts.join(small_side(written(places, "line-places")), "text_a").select(F.split("text", "\n").alias("lines"), "found")
    each = found.select(F.explode(F.transform("found", lambda f: F.struct(F.get("lines", f["position"]).alias("line"), f["leaf"].alias("leaf"), f["pattern"].alias("pattern")))).alias("f"))
    # Copies of a text bring the same lines.
    return each.select("f.leaf", "f.pattern", F.trim("f.line").alias("line")).groupBy("leaf", "pattern").agg(F.min("line").alias("line")).select("leaf", "pattern", _masked("line").alias("masked"))


def recurring_patterns(docs: DataFrame, lines: DataFrame, text: str = "text", min_docs: int = 20) -> DataFrame:
    """Hashes of the line patterns that recur in enough texts, alone or through a template, with the hash of the template.

    ``lines`` has the documents' lines by their hashes.
    """
    counts = lines.groupBy("leaf", "pattern", "text_a").agg(F.lit(1).alias("one"))
    counts = written(counts.groupBy("leaf", "pattern").agg(F.count("*").alias("docs")), "line-patterns")
    alone = counts.filter(F.col("docs") >= min_docs).select("pattern", F.col("pattern").alias("template"), F.col("docs").alias("n"))

    leaves = counts.groupBy("leaf").agg(F.sum("docs").alias("leaf_docs"), F.count("*").alias("patterns"), F.min("docs").alias("least"))
    leaves = leaves.filter((F.col("leaf_docs") >= min_docs) & (F.col("patterns") > 1) & (F.col("least") < min_docs))
    leaves = small_side(written(leaves.select("leaf"), "line-leaves"))
    varied = _examples(docs, lines.join(leaves, "leaf"), text)
    varied = written(varied.join(counts, ["leaf", "pattern"]).withColumn("tokens", F.split("masked", " ")).drop("masked"), "line-varied")
    tokens = varied.select("leaf", "pattern", "docs", F.size("tokens").alias("width"), F.posexplode("tokens").alias("at", "token"))
    tokens = tokens.select("leaf", "pattern", "docs", "width", F.xxhash64("at", "token").alias("token"))
    usual = tokens.groupBy("leaf", "token").agg(F.sum("docs").alias("held")).filter(F.col("held") >= min_docs)
    tokens = tokens.join(small_side(written(usual, "line-tokens")), ["leaf", "token"])

    # A template is known by its fixed tokens: those at least as usual as a given one, or all usual ones but one.
    line = Window.partitionBy("leaf", "pattern")
    down = line.orderBy(F.desc("held"))
    tokens = tokens.select(
        "leaf", "pattern", "docs", "width", "token", F.count("*").over(line).alias("fixed"), F.bit_xor("token").over(line).alias("all"),
        F.count("*").over(down).alias("upper_fixed"), F.bit_xor("token").over(down).alias("upper"),
    )
    enough = FIXED_POSITIONS * F.col("width")
    forms = F.array(
        F.when(F.col("upper_fixed") >= enough, F.col("upper")), F.when(F.col("fixed") - 1 >= enough, F.col("all").bitwiseXOR(F.col("token")))
    )
    forms = tokens.filter(F.col("fixed") >= enough).select("leaf", "pattern", "docs", "width", F.explode(forms).alias("form"))
    forms = forms.filter("form is not null").select("pattern", "docs", F.xxhash64("leaf", "form").alias("template")).distinct()
    forms = written(forms, "line-forms")
    common = forms.groupBy("template").agg(F.sum("docs").alias("n")).filter(F.col("n") >= min_docs)
    fits = forms.join(small_side(written(common, "line-templates")), "template").select("pattern", "template", "n")
    # Of several templates the most common one.
    return alone.unionByName(fits).groupBy("pattern").agg(F.max(F.struct("n", "template"))["template"].alias("template"))


def _near_copies(docs: DataFrame, hits: DataFrame, text: str) -> DataFrame:
    """Groups of near copies among texts with recurring lines: (text_a, group)."""
    first = small_side(written(hits.groupBy("template").agg(F.min(F.struct("text_a", "size")).alias("first")), "line-firsts"))
    pairs = hits.join(first, "template").filter("text_a <> first.text_a")
    # Texts of very different length are no near copies.
    pairs = pairs.filter("size <= 2 * first.size and first.size <= 2 * size")
    pairs = written(pairs.select(F.col("text_a").alias("a"), F.col("first.text_a").alias("b")).distinct(), "line-pairs")
    ends = pairs.select(F.col("a").alias("text_a")).unionByName(pairs.select(F.col("b").alias("text_a"))).distinct()
    texts = docs.select(F.xxhash64(text).alias("text_a"), F.split(F.lower(F.trim(text)), r"\s+").alias("words"))
    texts = texts.join(small_side(written(ends, "line-ends")), "text_a").dropDuplicates(["text_a"])
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - GRAM_WORDS + 1, F.lit(1)))
    grams = F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, GRAM_WORDS))))
    sketches = written(texts.select("text_a", F.slice(F.array_sort(grams), 1, SKETCH).alias("grams")), "line-sketches")
    both = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
    # The least hashes of both sets together are a random sample of their union.
    sample = F.slice(F.array_sort(F.array_union("x", "y")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("x", "y"), sample))
    links = both.filter(100 * common >= COPY_PERCENT * F.size(sample)).select("a", "b")
    return connected_components(written(links, "line-copies")).toDF("text_a", "group")


def _dropped_positions(docs: DataFrame, text: str, min_docs: int) -> DataFrame:
    """The lines to drop from each text that has any: text key, positions."""
    lines = written(_lines(docs, text), "line-hashes")
    patterns = small_side(written(recurring_patterns(docs, lines, text, min_docs), "line-recurring"))
    passages = lines.filter("passage is not null").groupBy("passage").agg(F.min("text_a").alias("least"), F.max("text_a").alias("most"))
    passages = small_side(written(passages.filter("least < most").select("passage"), "line-passages"))
    keys = ["text_a", "text_b", "size", "position", F.col("passage").isNotNull().alias("long")]
    hits = lines.join(patterns, "pattern").select(*keys, "template")
    hits = hits.unionByName(lines.join(passages, "passage").select(*keys, F.col("passage").alias("template")))
    # Copies of a text report the same positions; the set holds each once.
    hits = written(hits.distinct(), "line-hits")

    groups = small_side(written(_near_copies(docs, hits, text), "line-groups"))
    hits = hits.join(groups, "text_a", "left").withColumn("group", F.coalesce("group", "text_a"))
    spread = hits.groupBy("template", "group").agg(F.lit(1).alias("one")).groupBy("template")
    spread = small_side(written(spread.agg(F.count("*").alias("n"), F.min("group").alias("keeper")), "line-spread"))
    found = hits.join(spread, "template").filter(F.when(F.col("long"), F.col("group") != F.col("keeper")).otherwise(F.col("n") >= min_docs))
    found = found.groupBy("text_a", "text_b").agg(F.collect_set("position").alias("positions"))
    return written(found, "line-positions", keep=True)


def drop_recurring_lines(docs: DataFrame, text: str = "text", min_docs: int = 20) -> DataFrame:
    """The documents without recurring lines: all columns, with ``text`` shortened, plus ``dropped_lines``.

    Every row is returned, also where no line is left. Null texts stay null; blank lines are
    never dropped. A column ``dropped_lines`` that ``docs`` already has is replaced.
    """
    with intermediates():
        found = small_side(_dropped_positions(docs, text, min_docs))

    own = [c for c in docs.columns if c != "dropped_lines"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"), *_text_key(text)).join(found, ["text_a", "text_b"], "left")
    body = F.col("doc").getField(text)
    drop = F.col("positions").isNotNull()
    kept = F.array_join(F.filter(F.split(body, "\n"), lambda line, i: ~F.array_contains("positions", i)), "\n")
    return rows.select(
        *[F.when(drop, kept).otherwise(body).alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in own],
        F.when(drop, F.size("positions")).otherwise(0).alias("dropped_lines"),
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table without recurring lines: doc_id, text, dropped_lines."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs)
