"""Finding test passages in training text through a positional inverted index.

The index has one posting per word of a document: the word and its position.
A passage is looked up by its rarest words: the postings of the rarest one
say where the passage could start, those of the next rarest confirm few of
these places, and only there are all words compared.  Positions may be off
by a few words, which finds passages with inserted or missing words too.

All steps are joins and grouped aggregates of Spark SQL.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetspark.llm.storage import stored
from fleetspark.sources.tables import read_table

NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # words are digits, letters and all beyond ASCII
BLOCK = 32  # positions that share a join key when words may be out of place


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NO_WORD), "")


def _lower(word: Column) -> Column:
    """A to Z in lower case; other letters stay."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase))


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Postings ``doc_id``, ``version``, ``position`` and ``word`` of all words, or of ``terms`` (column ``word``).

    ``version`` is a hash of the text and tells rows with equal ids apart.
    An empty word closes each document: its position is the number of words.
    """
    postings = (docs.select("doc_id", F.hash("text").alias("version"), F.concat(_words("text"), F.array(F.lit(""))).alias("words"))
                .select("doc_id", "version", F.posexplode("words").alias("position", "word"))
                .withColumn("word", _lower(F.col("word"))))
    if terms is not None:
        postings = postings.join(terms.select("word").union(terms.sparkSession.sql("SELECT ''")), "word", "left_semi")
    return stored(postings.select("doc_id", "version", "position", "word"), "postings")


def passages_of(items: DataFrame, size: int) -> DataFrame:
    """Distinct runs of ``size`` words of the items' texts: ``passage``, ``words``, ``n`` and the ``items`` with it.

    An item of fewer words is one passage; one without words has none.
    """
    words = items.select("item_id", F.transform(_words("text"), _lower).alias("w")).filter(F.size("w") > 0)
    first = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    runs = words.select("item_id", F.explode(F.transform(first, lambda a: F.slice("w", a, size))).alias("words"))
    return stored(runs.groupBy("words").agg(F.collect_set("item_id").alias("items")).select(
        F.monotonically_increasing_id().alias("passage"), "words", F.size("words").alias("n"), "items"), "passages")


def find_passages(index: DataFrame, passages: DataFrame, slack: int = 2) -> DataFrame:
    """Where documents have the passages: ``passage``, ``doc_id``, ``version``, ``start``, ``n`` and ``exact``.

    ``exact`` is true for the very words in a row.  Otherwise all words are there, each at most ``slack`` places
    from where it belongs, counted from the passage's rarest word.  Passages have at most 63 words.
    """
    places = passages.select("passage", "n", F.posexplode("words").alias("offset", "word"))
    times = index.groupBy("word").agg(F.count("*").alias("times"))
    rarest = Window.partitionBy("passage").orderBy("times", "offset")
    places = stored(places.join(times, "word", "left").fillna(0, "times")
                    .withColumn("rank", F.row_number().over(rarest)), "places")

    def confirmed(starts: DataFrame, asked: DataFrame, postings: DataFrame) -> DataFrame:
        """Starts at which all ``asked`` words are near their places, and whether all are exactly there."""
        due = F.col("start") + F.col("offset")
        blocks = F.array_distinct(F.array(F.floor((due - slack) / BLOCK), F.floor((due + slack) / BLOCK)))
        wanted = starts.join(asked, "passage").select(*starts.columns, "word", due.alias("due"), F.expr(
            "shiftleft(1L, offset)").alias("bit"), F.explode(blocks).alias("block"))
        had = postings.select(F.col("doc_id").alias("d"), F.col("version").alias("v"), F.col("word").alias("w"), "position")
        same = (F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")) & (F.col("word") == F.col("w"))
                & (F.col("block") == F.floor(F.col("position") / BLOCK)) & (F.abs(F.col("position") - F.col("due")) <= slack))
        bits = asked.groupBy("passage").agg(F.expr("bit_or(shiftleft(1L, offset))").alias("all"))
        return (wanted.join(had, same).groupBy(*starts.columns)
                .agg(F.expr("bit_or(bit)").alias("near"), F.expr("bit_or(IF(position = due, bit, 0L))").alias("there"))
                .join(bits, "passage").filter("near = all").select(*starts.columns, (F.col("there") == F.col("all")).alias("exact")))

    starts = index.join(places.filter("rank = 1"), "word").select(
        "passage", "doc_id", "version", (F.col("position") - F.col("offset")).alias("start"))
    second = places.filter("rank = least(2, n)")
    likely = stored(confirmed(starts, second, index.join(second.select("word").distinct(), "word", "left_semi"))
                    .drop("exact"), "likely")
    docs = stored(likely.select(F.col("doc_id").alias("d"), F.col("version").alias("v")).distinct(), "likely-documents")
    theirs = index.join(docs, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left_semi")
    return confirmed(likely, places, theirs).join(passages.select("passage", "n"), "passage")


def find_leaked_items(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 2) -> DataFrame:
    """Test items (``item_id``, ``text``) that appear in documents (``doc_id``, ``text``).

    Returns for each document ``doc_id``, ``n_words``, ``n_hit`` (words inside passages of ``size`` words that an item
    has too), the ``items`` that have them and ``near_items``, those found only with words out of place.

    A NULL text has no words.  Rows with a NULL or repeated ``doc_id`` get a row each.  Items with a NULL id count as
    hits but are not listed; several with one id are listed once.  Other columns are ignored.
    """
    passages = passages_of(items, size)
    index = build_index(docs, passages.select(F.explode("words").alias("word")).distinct())
    found = stored(find_passages(index, passages, slack), "found")
    doc = ["doc_id", "version"]
    hits = (found.filter("exact").select(*doc, F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at"))
            .distinct().groupBy(*doc).agg(F.count("*").alias("n_hit")))
    listed = (found.select(*doc, "passage", "exact").distinct().join(passages.select("passage", "items"), "passage")
              .select(*doc, "exact", F.explode("items").alias("item")).groupBy(*doc, "item").agg(F.max("exact").alias("exact"))
              .groupBy(*doc).agg(F.collect_list(F.when(F.col("exact"), F.col("item"))).alias("items"),
                                 F.collect_list(F.when(~F.col("exact"), F.col("item"))).alias("near_items")))
    docs = index.filter("word = ''").select(*doc, F.col("position").cast("long").alias("n_words"))
    for part in (hits, listed):
        part = part.withColumnsRenamed({"doc_id": "d", "version": "v"})
        docs = docs.join(part, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left").drop("d", "v")
    none = F.array().cast(dict(listed.dtypes)["items"])
    return docs.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                       F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and of which items."""
    found = find_leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
