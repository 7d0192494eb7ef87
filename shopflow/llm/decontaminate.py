"""Benchmark passages inside training documents, found by a prefix-filtered join.

An item's windows of ten consecutive words must occur in a document whole. So
each window needs to be looked up by one of its words only, and the rarest one
brings the fewest candidates. The word's place in the window says where in the
document the window would have to start; there it is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.text_sql import lower_ascii
from shopflow.sources.tables import read_table

#: Words of a window; an item of fewer words is one window.
WINDOW = 10
#: Benchmark texts up to so many characters are sent to every executor, larger ones are shuffled.
BROADCAST_CHARS = 2_000_000


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, in the case they have."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def spelt(words: Column) -> Column:
    """Words as one string with A-Z in lower case, which is how windows are compared."""
    return lower_ascii(F.array_join(words, " "))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(window, items): each distinct window of the items' words and the ids that have it."""
    rows = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"),
                                                     words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    rows = rows.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at"))
    return (rows.groupBy(spelt(F.slice("words", F.col("at"), F.lit(window))).alias("window"))
            .agg(F.collect_set("item").alias("items")))


def _small(items: DataFrame, limit: int) -> bool:
    return (items.agg(F.sum(F.length("text"))).first()[0] or 0) <= limit


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  broadcast_chars: int = BROADCAST_CHARS) -> DataFrame:
    """How much of each document lies inside benchmark windows.

    `docs` has doc_id and text, `items` item_id and text. One row per document:
    doc_id, text_hash (xxhash64), n_words, n_hit (words inside an occurrence of any window) and items
    (ids of the benchmark items met, sorted as strings). Texts without words
    and null texts have no hits; items without an id are ignored, and rows that
    repeat an identifier and its text are one document.
    """
    hint = F.broadcast if _small(items, broadcast_chars) else (lambda df: df)
    # The empty word in front stands for the document itself, so one without a hit stays too.
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.concat(F.array(F.lit("")), words_of(F.col("text"))).alias("words"))
    # Words meet in full lower case, which is quick; the comparison after that is exact.
    places = item_windows(items, window).select(
        "window", "items", F.posexplode(F.split("window", " ")).alias("place", "word"))
    places = places.withColumn("word", F.lower("word"))
    # How often each benchmark word occurs in the documents decides which word looks a window up.
    counts = (docs.select(F.explode("words").alias("word")).select(F.lower("word").alias("word"))
              .join(hint(places.select("word").distinct()), "word", "left_semi").groupBy("word").count())
    rarest = places.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)), "word", "place")).alias("least"),
        F.first("items").alias("items"))
    by_word = rarest.groupBy(F.col("least.word").alias("word")).agg(F.collect_list(F.struct(
        F.col("least.place").alias("place"), F.size(F.split("window", " ")).alias("size"), "window", "items")).alias("windows"))
    itself = by_word.sparkSession.range(1).select(F.lit("").alias("word"),
                                                  F.array().cast(by_word.schema["windows"].dataType).alias("windows"))

    tokens = docs.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word"))
    first = F.greatest(F.col("at") - (window - 2), F.lit(1))
    tokens = tokens.select("doc_id", "text_hash", (F.size("words") - 1).alias("n_words"), "at",
                           F.lower("word").alias("word"), first.alias("from"),
                           F.slice("words", first, F.lit(2 * window - 1)).alias("near"))
    found = F.filter("windows", lambda w: (F.col("at") + 1 - w["place"] >= F.col("from")) & (spelt(
        F.slice("near", F.greatest(F.col("at") + 2 - w["place"] - F.col("from"), F.lit(1)), w["size"])) == w["window"]))
    hits = F.transform(found, lambda w: F.struct(
        (F.col("at") - 1 - w["place"]).alias("start"), w["size"].alias("size"), w["items"].alias("items")))
    rows = (tokens.join(hint(by_word.unionByName(itself)), "word")
            .select("doc_id", "text_hash", "n_words", "at", hits.alias("hits")).where("size(hits) > 0 or at = 0"))
    whole = rows.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, h: F.struct(F.greatest(a["end"], h["start"] + h["size"]).alias("end"),
                              (a["n"] + F.greatest(h["start"] + h["size"] - F.greatest(a["end"], h["start"]),
                                                   F.lit(0))).alias("n")),
        lambda a: a["n"])
    return whole.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The input rows whose text holds no benchmark window, columns unchanged."""
    hit = (contamination(docs.select("doc_id", "text"), items).where("n_hit > 0")
           .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["__id"])
                     & (F.xxhash64(docs["text"]) == hit["__hash"]), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words in every document, with a digest of the items met."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
