"""Benchmark decontamination that also finds questions with changed numbers and names.

Numbers, units and names are replaced by typed placeholders, so that a question
and its copies with other values become the same template.  Windows of template
words are hashed and joined with those of the benchmark, and so are windows of the
plain words, whatever their case and spacing.  Where enough plain windows agree,
the text is a copy.  Where only templates do, the values are compared: a name or
unit that the question repeats must be repeated in the text too, and different
ones must differ, in the whole passage or in a stretch of it that is long enough.
Numbers may be equal or differ by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import load, once, stored

#: Words in a window.  An item with fewer is one window, which must agree word for word.
WINDOW_WORDS = 8
#: Windows in a row that must agree (13 words), or all of a shorter item.
LEAST_WINDOWS = 6
STRETCH_WORDS = WINDOW_WORDS + LEAST_WINDOWS - 1
#: Template windows with fewer words that are no placeholders say too little to count.
LEAST_LITERALS = 4
#: A shorter passage is reported, but no reason to drop a document: "yes" is in many.
LEAST_DROPPED_WORDS = 5
#: Benchmark windows that every task may hold in memory (about 50 bytes each);
#: a larger benchmark is joined by a shuffle.
MOST_BROADCAST_WINDOWS = 1_000_000

NUMBER = r"[0-9]+(?:[.,:][0-9]+)*"
#: Capitalised words, also where a sentence begins.
NAME = r"(?<![\p{L}\p{N}#])\p{Lu}\p{Ll}\p{L}*"
UNITS = (
    "mm cm m km in ft mi miles inches feet metres meters g kg mg lb lbs pounds ounces grams tons l ml litres liters gallons s sec "
    "seconds min minutes h hours days weeks months years percent dollars euros cents degrees mph kmh watts volts"
).split()
#: Placeholders begin with a mark that is taken out of texts before.
TEMPLATE_WORD = r"#[^\x00-\x20]+|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_words(text: Column) -> Column:
    """The words of a text, lower-cased, with ``#n``, ``#u`` and ``#p`` before each number, unit and name."""
    text = F.translate(F.coalesce(text, F.lit("")), "#", " ")
    text = F.regexp_replace(text, NUMBER, " #n$0 ")
    unit = f"(#n[^ ]*)[\\x00-\\x20]+((?i:{'|'.join(sorted(UNITS, key=len, reverse=True))}))(?![\\p{{L}}\\p{{N}}])"
    text = F.regexp_replace(text, unit, "$1 #u$2 ")
    text = F.regexp_replace(text, NAME, " #p$0 ")
    return F.regexp_extract_all(F.lower(text), F.lit(TEMPLATE_WORD), F.lit(0))


def windows(texts: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """``key``, ``n_words`` (of the text), ``length``, ``place`` and ``window`` of every window of these lengths.

    ``window`` is a hash; its lowest bit tells a template (of :data:`WINDOW_WORDS`
    only) from plain words.  Hashes of longer windows are made of those of
    shorter ones.
    """
    rows = once(texts.select(key, "text"), "words", template_words(F.col("text"))).drop("text")
    marked = lambda w: w.startswith("#")
    rows = once(rows, "plain1", F.transform("words", lambda w: F.xxhash64(F.when(marked(w), F.substr(w, F.lit(3))).otherwise(w))))
    rows = once(rows, "pattern1", F.transform("words", lambda w: F.xxhash64(F.when(marked(w), F.substring(w, 1, 2)).otherwise(w))))
    rows = once(rows, "n_words", F.size("words")).drop("words")

    def joined(kind: str, length: int) -> Column:
        """The hashes of all windows of a length, from those of its powers of two."""
        sizes = [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]
        if len(sizes) == 1 and length > 1 and f"{kind}{length}" not in rows.columns:
            sizes = [length // 2, length // 2]
        starts = F.sequence(F.lit(0), F.greatest(F.col("n_words") - length, F.lit(0)))
        at = [sum(sizes[:k]) for k in range(len(sizes))]
        window = lambda k: F.xxhash64(*[F.get(f"{kind}{size}", k + start) for size, start in zip(sizes, at)])
        whole = F.col(f"{kind}{length}") if len(sizes) == 1 else F.transform(starts, window)
        return F.when(F.col("n_words") >= length, whole)

    size = 2
    while size <= max(lengths):
        rows = once(rows, f"plain{size}", joined("plain", size))
        if WINDOW_WORDS in lengths:
            rows = once(rows, f"pattern{size}", joined("pattern", size))
        size *= 2
    each = []
    for length in lengths:
        hashes = F.transform(joined("plain", length), lambda h: h.bitwiseAND(F.lit(-2)))
        if length == WINDOW_WORDS:
            hashes = F.concat(hashes, F.transform(joined("pattern", length), lambda h: h.bitwiseOR(F.lit(1))))
        each.append(F.struct(F.lit(length).alias("length"), hashes.alias("windows")))
    rows = rows.select(key, "n_words", F.explode(F.array(*each)).alias("of"))
    rows = rows.select(key, "n_words", "of.length", F.posexplode("of.windows").alias("place", "window"))
    return rows.withColumn("place", F.pmod("place", F.col("n_words") - F.col("length") + 1))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """``item_id``, ``item_place``, ``length``, ``window`` and ``by_template`` of the items' windows; a short item is one window."""
    found = windows(items, "item_id", list(range(1, WINDOW_WORDS + 1)))
    found = found.where(F.col("length") == F.least("n_words", F.lit(WINDOW_WORDS)))
    by_template = F.col("window").bitwiseAND(F.lit(1)) == 1
    found = found.select("item_id", F.col("place").alias("item_place"), "length", "window", by_template.alias("by_template"))
    words = items.select("item_id", template_words(F.col("text")).alias("words"))
    literals = F.size(F.filter(F.slice("words", F.col("item_place") + 1, WINDOW_WORDS), lambda w: ~w.startswith("#")))
    told = found.join(words, "item_id").where(~F.col("by_template") | (literals >= LEAST_LITERALS))
    return told.drop("words").distinct()


def same_pattern(pairs: Column) -> Column:
    """Whether each name or unit on one side always stands for the same one on the other."""
    slots = F.filter(pairs, lambda x: x["a"].startswith("#") & x["b"].startswith("#") & ~x["a"].startswith("#n"))
    count = F.size(F.array_distinct(slots))
    return (count == F.size(F.array_distinct(F.transform(slots, lambda x: x["a"])))) & (
        count == F.size(F.array_distinct(F.transform(slots, lambda x: x["b"])))
    )


def same_template(pairs: Column) -> Column:
    """Whether all words are equal, or placeholders of one type."""
    return F.forall(
        pairs, lambda x: (x["a"] == x["b"]) | (x["a"].startswith("#") & (F.substring(x["a"], 1, 2) == F.substring(x["b"], 1, 2)))
    )


def agreeing_stretch(pairs: Column) -> Column:
    """Whether some :data:`STRETCH_WORDS` words in a row agree, their values in one pattern; equal values always do."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(pairs) - STRETCH_WORDS + 1, F.lit(1)))
    parts = F.transform(starts, lambda k: F.slice(pairs, k, STRETCH_WORDS))
    return F.exists(parts, lambda part: same_template(part) & same_pattern(part))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which benchmark items each document holds, word for word or with other values.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Returns one
    row per document and item: ``doc_id``, ``item_id``, ``n_windows`` (in a row that agree),
    ``share`` (of the item's windows), ``first_word`` (of the passage in the text),
    ``n_words`` (of the passage) and ``exact`` (no value was changed).  Null and empty
    texts hold nothing and are in nothing.  An item of a word or two is found
    wherever these stand.  Repeated rows count once.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null").dropDuplicates()
    known = stored(benchmark_windows(items), "benchmark-windows")
    lengths = [row["length"] for row in known.select("length").distinct().orderBy("length").collect()] or [WINDOW_WORDS]
    template_place = F.when(F.col("by_template"), F.col("item_place"))
    sizes = known.groupBy("item_id").agg(
        F.countDistinct("item_place").alias("item_windows"),
        F.countDistinct(template_place).alias("item_templates"),
        F.max("length").alias("length"),
    )
    known = known.drop("length")
    looked_up = F.broadcast(known) if known.count() <= MOST_BROADCAST_WINDOWS else known
    met = windows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", lengths).join(looked_up, "window")
    copied = F.col("n_plain") >= F.least(F.lit(LEAST_WINDOWS), "item_windows")
    alike = (F.col("item_templates") > 0) & (F.col("n_templates") >= F.least(F.lit(LEAST_WINDOWS), "item_templates"))
    runs = (
        met.select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"), "item_place", "by_template")
        .distinct()
        .groupBy("doc_id", "item_id", "shift")
        .agg(
            F.countDistinct("item_place").alias("n_windows"), F.count_if(~F.col("by_template")).alias("n_plain"),
            F.count_if("by_template").alias("n_templates"), F.min("item_place").alias("low"), F.max("item_place").alias("high"),
        )
        .join(sizes, "item_id")
        .withColumn("copied", copied)
        .where(F.col("copied") | alike)
    )
    runs = stored(runs, "benchmark-runs")
    before, length = (-F.col("low") - F.col("shift")).alias("before"), F.col("high") - F.col("low") + F.col("length")
    passage = ["n_windows", before, length.cast("long").alias("n_words")]
    copies = runs.where("copied").select(
        "doc_id", "item_id", "item_windows", F.struct(*passage, (F.col("n_plain") == F.col("n_windows")).alias("exact")).alias("found")
    )
    # Only passages with other values need a look at them.
    changed = runs.where("not copied")
    theirs = items.select("item_id", template_words(F.col("text")).alias("item_words"))
    ours = changed.join(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id").join(theirs, "item_id")
    ours = once(ours, "doc_words", template_words(F.col("text"))).drop("text")
    pairs = F.arrays_zip(
        F.slice("item_words", F.col("low") + 1, length).alias("a"), F.slice("doc_words", F.col("low") + F.col("shift") + 1, length).alias("b")
    )
    checked = once(ours, "pairs", pairs).where(same_pattern(F.col("pairs")) | agreeing_stretch(F.col("pairs")))
    return (
        checked.select("doc_id", "item_id", "item_windows", F.struct(*passage, F.lit(False).alias("exact")).alias("found"))
        .union(copies)
        .groupBy("doc_id", "item_id", "item_windows")
        .agg(F.max("found").alias("best"))
        .select(
            "doc_id", "item_id", "best.n_windows", (F.col("best.n_windows") / F.col("item_windows")).alias("share"),
            (-F.col("best.before")).alias("first_word"), "best.n_words", "best.exact",
        )
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, unchanged, that hold no benchmark item of :data:`LEAST_DROPPED_WORDS` words or more."""
    found = leaks(docs, benchmark).where(F.col("n_words") >= LEAST_DROPPED_WORDS)
    found = stored(found.select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(found.withColumnRenamed("doc_id", "_leak"), F.col("doc_id").cast("long") == F.col("_leak"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that the documents hold."""
    return leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
