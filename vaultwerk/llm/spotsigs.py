"""Document fingerprints from words, and chains of content words after common words.

A text's common words anchor its signatures: each anchor with the next CHAIN
content words after it, skipping other common words, is one. Running prose is
full of anchors; navigation, tables and lists have few, so fingerprints
follow the prose. One in ANCHOR_SHARE other words, picked by its hash, is an
anchor too, so texts in any language have some. The words themselves are
signatures as well: a short text has few chains or none, and an edit could miss
or remove them all. All work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Common words of English, French, German and Spanish.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from", "had", "has", "have", "he", "her", "his",
    "in", "is", "it", "not", "of", "on", "or", "she", "that", "the", "they", "this", "to", "was", "we", "were", "which",
    "with", "you", "au", "ce", "dans", "de", "des", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "ne",
    "pas", "plus", "pour", "que", "qui", "sur", "un", "une", "auf", "das", "dem", "den", "der", "die", "ein", "eine",
    "er", "es", "ich", "ist", "mit", "nicht", "sich", "sie", "und", "von", "war", "zu", "con", "del", "el", "las",
    "los", "no", "para", "por", "se", "su", "una", "y",
)
ANCHOR_SHARE = 8
CHAIN = 2
# Likeness below this is not told apart from none.
LEAST = 0.1


def signatures(text: Column, anchors: Sequence[str] = ANCHORS) -> Column:
    """The text's set of signatures as 32-bit hashes.

    Case and punctuation do not count. Texts of every length have their words
    and chains as signatures; one without words, the hash of the whole text.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    numbered = F.transform(words, lambda w: F.struct(w.alias("w"), (w.isin(*anchors) | (F.pmod(F.hash(w), F.lit(ANCHOR_SHARE)) == 0)).alias("common")))

    def chains(words: Column) -> Column:
        content = F.transform(F.filter(words, lambda x: ~x["common"]), lambda x: x["w"])
        places = F.filter(F.transform(words, lambda x, i: F.when(x["common"], i)), lambda i: i.isNotNull())
        return _let(F.struct(words.alias("words"), content.alias("content"), places.alias("places")), lambda t: F.transform(
            # k anchors stand before the k-th, so place - k content words do.
            F.filter(F.transform(t["places"], lambda i, k: F.struct(i.alias("i"), (i - k).alias("c"))),
                     lambda p: p["c"] + CHAIN <= F.size(t["content"])),
            lambda p: F.hash(F.get(t["words"], p["i"])["w"], *[F.get(t["content"], p["c"] + j) for j in range(CHAIN)]),
        ))

    def chains_and_words(words: Column) -> Column:
        return F.array_union(chains(words), F.transform(words, lambda x: F.hash(x["w"])))

    found = _let(numbered, chains_and_words)
    return _let(found, lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(F.hash(text))))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in several places of ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(signatures: Column) -> Column:
    """The signature set as text: sorted hexadecimal numbers."""
    return F.array_join(F.transform(F.array_sort(signatures), lambda s: F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def length_class(size: Column, least: float = LEAST) -> Column:
    """Sets whose classes differ by more than one are less than ``least`` alike, whatever they hold."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / F.log(F.lit(1 / least)))


def likeness(a: Column, b: Column, least: float = LEAST) -> Column:
    """Jaccard similarity of two signature sets; 0 where their sizes rule out ``least``."""
    far = F.abs(length_class(F.size(a), least) - length_class(F.size(b), least)) > 1
    both = F.size(F.array_intersect(a, b))
    return F.when(far, 0.0).otherwise(both / (F.size(a) + F.size(b) - both))


def with_next(docs: DataFrame, id_col: str, columns: Sequence[str]) -> tuple[DataFrame, Window]:
    """Deal rows into ranges of ids, each closed by a copy of the row that follows it.

    Returns the rows with ``_range`` and ``_copy``, and a window in which
    lead() reaches the next row by id; after the last comes the first. One
    shuffle moves the rows; range bounds come from approximate quantiles.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_col, [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] or []
    cuts = sorted(set(cuts))
    step = max(1, int(len(cuts) ** 0.5))
    # Find the range in two steps, so that a row is held against few bounds.
    chunks = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    own = F.coalesce(F.col(id_col), F.lit(cuts[0] if cuts else 0))
    below = lambda bounds: F.size(F.filter(bounds, lambda c: c < own))
    if chunks:
        coarse = below(F.array(*[F.lit(c[-1]) for c in chunks]))
        fine = F.get(F.array(*[F.array(*[F.lit(x) for x in c]) for c in chunks]), coarse)
        place = coarse * step + F.coalesce(below(fine), F.lit(0))
    else:
        place = F.lit(0)
    rows = docs.select(*columns).withColumn("_range", place.cast("int"))
    firsts = rows.groupBy("_range").agg(F.min(id_col).alias(id_col))  # one row per range
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select(id_col, F.coalesce(F.lag("_range").over(Window.orderBy("_range")), F.last("_range").over(everything)).alias("_to"))
    copies = rows.join(F.broadcast(firsts), id_col).dropDuplicates([id_col]).withColumn("_range", F.col("_to")).drop("_to")
    both = rows.withColumn("_copy", F.lit(0)).unionByName(copies.withColumn("_copy", F.lit(1)))
    return both, Window.partitionBy("_range").orderBy("_copy", F.col(id_col).asc_nulls_first())


def edited_fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Fingerprint every text, and the text as it reads after an edit.

    The edit replaces the last quarter of a text (rounded down, in code
    points) by as much from the start of the next document by id. Returns id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. Null texts count as empty. The next document of a single one
    is itself. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows, order = with_next(texts, "id", ["id", "text"])
    size = F.char_length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    return (
        rows.withColumn("signatures", signatures(F.col("text")))
        .withColumn("next_text", F.lead("text").over(order)).withColumn("next_signatures", F.lead("signatures").over(order))
        .filter("_copy = 0")
        .select("id", size.cast("long").alias("n_chars"), "signatures", "next_signatures", edited.alias("edited"))
        .withColumn("edited_signatures", signatures(F.col("edited")))
        .select(
            "id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("signatures")).alias("fingerprint"),
            fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
            likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
            likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
        )
    )
