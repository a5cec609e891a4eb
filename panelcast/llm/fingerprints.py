"""Fingerprints of documents from the words that follow common words.

Common words stand in the running text of a page and seldom in its navigation,
so the chains of content words right after them tell one text from another and
survive edits elsewhere. A fingerprint is the set of a text's chains, hashed.
Two fingerprints are compared by Jaccard similarity, but only if their lengths
allow a likeness worth reporting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish.
ANCHORS = ("the of and to in is was that it for on with as by be at this are from or "
           "le la les de des du et un une est en que qui dans pour sur par pas au avec "
           "der die das und den dem ein eine ist von zu mit nicht sich auf für im des "
           "el los las una del y se con por para no su lo como más").split()
#: Content words in a chain.
CHAIN = 2


def _anchor_pattern() -> str:
    """A blank and a common word. Longer words are passed over at once, the others told by their first letter."""
    rests: dict[str, list[str]] = {}
    for word in dict.fromkeys(ANCHORS):
        rests.setdefault(word[0], []).append(word[1:])
    words = "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in rests.items())
    return rf" (?=[^ ]{{1,{max(map(len, ANCHORS))}}} )(?:{words})(?= )"


def marks(text: Column) -> Column:
    """The sorted hashes of a text's chains; a text without a chain has one for itself."""
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    after = F.split(plain, _anchor_pattern())
    after = F.transform(F.slice(after, F.lit(2), F.size(after)), F.trim)
    whole = F.filter(after, lambda x: F.substring_index(x, " ", CHAIN - 1) != x)
    chains = F.array_sort(F.array_distinct(F.transform(whole, lambda x: F.hash(F.substring_index(x, " ", CHAIN)))))
    return F.when(F.size(chains) > 0, chains).otherwise(F.array(F.hash(text)))


def likeness(a: Column, b: Column, least: float = 0.02) -> Column:
    """Jaccard similarity of two fingerprints; 0 if their lengths alone keep it under `least`."""
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(short < least * long, 0.0).otherwise(common / (F.size(a) + F.size(b) - common))


def with_next(rows: DataFrame, key: str, text: str, add: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add `next`, the next row in descending order of the key; after the last comes the first.

    Rows are dealt into ranges of the key, and the next row is looked up
    within a range; only the first row of each range is sent to the one before.
    Equal keys follow in the order of a hash of the text, missing keys last.
    `add` makes further columns, which both the row and the next one get.
    """
    count = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile(key, [i / count for i in range(1, count)], 0.1 / count)))
    bounds = F.array(*(F.lit(int(x)) for x in cuts)) if cuts else F.array().cast("array<bigint>")
    place = F.when(F.col(key).isNull(), -1).otherwise(F.size(F.filter(bounds, lambda x: x <= F.col(key))))
    rows = rows.withColumn("_range", place).withColumn("_tie", F.xxhash64(text))
    full = add(rows)
    columns = [c for c in full.columns if c not in ("_range", "_tie")]
    order = Window.partitionBy("_range").orderBy(F.desc_nulls_last(key), "_tie")
    inside = full.withColumn("next", F.lead(F.struct(*columns)).over(order))

    heads = rows.groupBy("_range").agg(F.min(F.struct((-F.col(key)).alias("k"), "_tie")).alias("head"))
    firsts = rows.join(F.broadcast(heads.select(F.col("_range").alias("_of"), "head")),  # a row for each range
                       (F.col("_range") == F.col("_of")) & (F.col("_tie") == F.col("head._tie")) & F.col(key).eqNullSafe(-F.col("head.k")))
    firsts = add(firsts.dropDuplicates(["_range"])).select("_range", F.struct(*columns).alias("first"))
    ranges = Window.orderBy(F.desc("_range"))
    after = (heads.select("_range").withColumn("_from", F.lead("_range").over(ranges))
             .withColumn("_from", F.coalesce("_from", F.max("_range").over(Window.partitionBy())))
             .join(firsts.withColumnRenamed("_range", "_from"), "_from").select("_range", "first"))
    return inside.join(after, "_range").withColumn("next", F.coalesce("next", "first")).drop("_range", "_tie", "first")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, and the text with its last third replaced by the start of the next document.

    Takes doc_id and text. Returns doc_id, n_chars, edited_sha256, fingerprint and
    edited_fingerprint (hashes in hexadecimal, joined by commas), near_edited and
    near_next (likeness to the edited text's and the next document's). The
    next document is the one with the next smaller doc_id; after the last comes
    the first. Null text is empty. One row for each input row.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, "doc_id", "text", lambda x: x.withColumn("marks", marks(F.col("text"))))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.left("text", size - third), F.left(F.col("next.text"), third))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "marks", F.col("next.marks").alias("next_marks"), edited.alias("edited"))
    rows = rows.withColumn("edited_marks", marks(F.col("edited")))
    shown = lambda x: F.array_join(F.transform(x, lambda h: F.right(F.lower(F.hex(h)), F.lit(8))), ",")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), shown("marks").alias("fingerprint"), shown("edited_marks").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"), likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
