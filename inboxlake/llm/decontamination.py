"""Benchmark questions in training documents, also with other numbers, names and units.

Texts become templates: numbers, capitalised words and units after a number turn into
typed placeholders. Windows of the benchmark's templates are hash-joined with those of
all documents, and so are windows that keep their names in lower case, since a copy in
other case has other names. Words put in or left out move the rest of a copy, so windows count together
where they are moved by a few words at most. Where enough windows of an item line up, or
enough words in a row, the values behind the placeholders are compared: a
re-parameterised question replaces each value by one other value throughout, while
chance matches do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.llm.tables import id_and_text, own_columns, read_table, stored

#: A power of two.
WINDOW_WORDS = 8
#: Fewest words of a benchmark window that are not placeholders.
PLAIN_WORDS = 4
#: Least share of an item's windows that must line up in a document.
MIN_COVERAGE = 0.3
#: So many words of an item in a row are a match, however long the item is.
RUN_WORDS = 13
#: Windows count together if words put in or left out move them by at most so many places.
MAX_DRIFT = 8
#: Least share of placeholder values that are replaced consistently.
MIN_CONSISTENCY = 0.8
#: Benchmark windows, and ids of documents with matches, are broadcast up to this number (24 bytes each at
#: most) and joined by shuffle beyond it.
MAX_BROADCAST_WINDOWS = 1_000_000
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml l gal s sec min h hr hrs "
         "seconds minutes hours days weeks months years meters metres miles grams kilograms liters litres "
         "pounds dollars euros cents percent").split()


def template_words(text: Column, values: bool = False, names: bool = True) -> Column:
    """Lower-case words with placeholders: # a number, % a unit after a number, @ a name.

    Names are words with a capital first letter; without ``names`` they stay words. With
    ``values``, each placeholder is followed by the text that it stands for. The number
    of words depends on neither, nor on the case of the text.
    """
    # The start of a word is checked behind its first character, which few places get to.
    keep = (lambda mark, group: f"{mark}${group}") if values else (lambda mark, _: mark)
    words = F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " ")
    words = F.regexp_replace(words, rf"(\d(?<!\S.)\d*) ?((?i:{'|'.join(UNITS)}))(?!\S)",
                             f"{keep('#', 1)} {keep('%', 2)}")
    words = F.regexp_replace(words, r"(\d(?<!\S.)\S*)", keep("#", 1))
    if names:
        words = F.regexp_replace(words, r"(\p{Lu}(?<!\S.)\S*)", keep("@", 1))
    return F.split(F.lower(F.trim(words)), " ")


def _with_windows(table: DataFrame, words: str, name: str) -> DataFrame:
    """``table`` with the hashes of all windows of a column of words, none if there are too few.

    Words are hashed first, then pairs of neighbours, then pairs of pairs, up to whole windows.
    """
    table = table.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    width = 1
    while width < WINDOW_WORDS:
        size = F.size(name)
        table = table.withColumn(name, F.zip_with(
            F.slice(name, 1, F.greatest(size - width, F.lit(0))), F.slice(name, width + 1, size),
            lambda a, b: F.xxhash64(a, b)))
        width *= 2
    return table


def _both_windows(table: DataFrame, text: str, place: str) -> DataFrame:
    """``table`` with a row per window: its place, its hash and whether names are placeholders in it.

    A window without names is the same either way and has one row.
    """
    words = table.withColumns({"plain": template_words(F.col(text), names=False),
                               "template": template_words(F.col(text))})
    hashes = _with_windows(_with_windows(words, "plain", "kept"), "template", "named")
    size = F.size("kept")
    return (hashes.select("*", F.posexplode(F.concat("kept", F.zip_with(
        "named", "kept", lambda n, k: F.when(n != k, n)))).alias("at", "hash")).filter("hash is not null")
        .withColumns({place: F.col("at") % size, "templated": F.col("at") >= size})
        .drop("at", "kept", "named"))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``(item_key, item_id, item)``: each text of each item once, whatever rows repeat it."""
    return benchmark.filter("item_id is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("item")).distinct().select(
        F.xxhash64("item_id", "item").alias("item_key"), "item_id", "item")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``(item_key, item_at, in_template, n_template, n_windows, hash)`` of windows with enough plain words.

    ``in_template`` says whether enough words are left at this place when names are
    placeholders; ``n_template`` counts such places and ``n_windows`` all of them.
    """
    def enough(words: str) -> Column:
        return F.size(F.filter(F.slice(words, F.col("item_at") + 1, WINDOW_WORDS),
                               lambda w: ~w.isin("#", "%", "@"))) >= PLAIN_WORDS

    found = _both_windows(benchmark_items(benchmark).select("item_key", "item"), "item", "item_at").select(
        "item_key", "item_at", "hash", "templated", enough("template").alias("in_template"),
        enough("plain").alias("in_plain")).filter(F.when(F.col("templated"), F.col("in_template"))
                                                  .otherwise(F.col("in_plain")))
    total = found.groupBy("item_key").agg(
        F.count_distinct(F.when(F.col("in_template"), F.col("item_at"))).alias("n_template"),
        F.count_distinct("item_at").alias("n_windows"))
    return found.join(total, "item_key").select(
        "item_key", "item_at", "in_template", "n_template", "n_windows", "hash")


def _covered(places: Column) -> Column:
    """The places of all words in the windows that begin at ``places``."""
    return F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(i, i + WINDOW_WORDS - 1))))


def _longest_run(places: Column) -> Column:
    """Most words in a row that windows at the sorted ``places`` cover."""
    def add(acc: Column, place: Column) -> Column:
        start = F.when(place <= acc["end"], acc["start"]).otherwise(place)
        end = place + WINDOW_WORDS
        return F.struct(start.alias("start"), end.alias("end"), F.greatest(acc["most"], end - start).alias("most"))

    none = F.struct(F.lit(0).alias("start"), F.lit(-1).alias("end"), F.lit(0).alias("most"))
    return F.aggregate(places, none, add, lambda acc: acc["most"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, coverage, slot_consistency)`` of every item found in a document.

    Null texts and texts shorter than a window match nothing, and so do benchmark items
    that short. Rows with a null id on either side are ignored. Repeated rows count once.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    if windows.count() <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    text = id_and_text(docs).filter("doc_id is not null")
    found = _both_windows(text, "text", "doc_at").select("doc_id", "doc_at", "hash")
    shifted = (found.join(windows, "hash")
               .groupBy("doc_id", "item_key", (F.col("doc_at") - F.col("item_at")).alias("shift"))
               .agg(F.array_sort(F.collect_set("item_at")).alias("places"),
                    F.collect_set(F.when(F.col("in_template"), F.col("item_at"))).alias("in_template"),
                    F.max("n_template").alias("n_template"), F.max("n_windows").alias("n_windows")))
    # Each shift is looked at alone and in two overlapping ranges, so that near shifts share one.
    near = F.floor(F.col("shift") / MAX_DRIFT)
    ranges = F.array(*[F.struct(F.lit(alone).alias("alone"), at.cast("long").alias("at"))
                       for alone, at in ((True, F.col("shift")), (False, near), (False, near + 1))])
    aligned = stored(
        shifted.withColumn("range", F.explode(ranges)).withColumn("run", _longest_run(F.col("places")))
        .groupBy("doc_id", "item_key", "range")
        .agg(F.collect_list(F.struct("shift", "places", "in_template")).alias("matches"), F.max("run").alias("run"),
             F.max("n_template").alias("n_template"), F.max("n_windows").alias("n_windows"))
        # Renamed copies can only match where a template has enough words, so these places also count alone.
        .withColumn("coverage", F.greatest(
            F.size(F.array_distinct(F.flatten("matches.places"))) / F.col("n_windows"),
            F.size(F.array_distinct(F.flatten("matches.in_template"))) / F.nullif(F.col("n_template"), F.lit(0))))
        .filter((F.col("coverage") >= MIN_COVERAGE) | (F.col("run") >= RUN_WORDS)), "benchmark-matches")
    # Only the texts with matches are needed again, so the others are left out before any shuffle.
    matched = aligned.select("doc_id").distinct()
    if matched.count() <= MAX_BROADCAST_WINDOWS:
        matched = F.broadcast(matched)
    texts = text.join(matched, "doc_id", "left_semi")
    words = (aligned.join(benchmark_items(benchmark), "item_key").join(texts, "doc_id")
             .withColumn("words", F.array(F.struct(template_words(F.col("item"), True).alias("a"),
                                                   template_words(F.col("text"), True).alias("b")))))

    def pairs(words: Column) -> Column:
        return F.flatten(F.transform("matches", lambda m: F.transform(_covered(m["places"]), lambda i: F.struct(
            F.get(words["a"], i).alias("a"),
            F.ltrim(F.get(words["b"], (i + m["shift"]).cast("int")), F.lit("@")).alias("b")))))

    slots = F.array_distinct(F.filter(F.flatten(F.transform("words", pairs)), lambda p: p["a"].rlike("^[#%@]")))
    consistency = F.when(F.size("slots") == 0, 1.0).otherwise(
        F.size(F.array_distinct(F.col("slots.a"))) / F.size("slots"))
    return (words.select("doc_id", "item_id", "coverage", slots.alias("slots"))
            .withColumn("slot_consistency", consistency)
            .filter(F.col("slot_consistency") >= MIN_CONSISTENCY)
            .groupBy("doc_id", "item_id")
            .agg(F.max("coverage").alias("coverage"), F.max("slot_consistency").alias("slot_consistency")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found; null ids stay."""
    hit = contaminated(docs, benchmark).select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"] == hit["hit_id"], "left_anti").select(*own_columns(docs))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with how much of it lines up."""
    return contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
