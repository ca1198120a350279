"""Document fingerprints: bottom-k sketches of word shingle hashes.

A fingerprint is the sorted array of a text's ``SKETCH`` smallest distinct
shingle hashes.  In scripts written without spaces every letter is a word, and
texts of fewer than ten words have the shingles of their characters too, so that
an edit leaves something in common there as well.  Fingerprints of parts merge into that of the whole, and
estimate resemblance, containment and the number of distinct shingles.  All of
it is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.common import staged

SHINGLE, SKETCH = 5, 128
BLOCK = 1024  # ids in one window partition
# Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
WITHOUT_SPACES = "[\\u0e00-\\u0eff\\u1000-\\u109f\\u1780-\\u17ff\\u3040-\\u30ff\\u3400-\\u9fff\\uf900-\\ufaff]"


def words(text: Column) -> Column:
    """Words of a text, divided at ASCII white space and around each letter of a script without spaces."""
    return F.filter(F.split(F.regexp_replace(text, WITHOUT_SPACES, " $0 "), "[ \\t-\\r]+"), lambda w: w != "")


def shingle_hashes(tokens: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` tokens; fewer tokens are one run, none give an empty array."""
    many = F.transform(F.sequence(F.lit(0), F.size(tokens) - size), lambda i: F.xxhash64(*[F.get(tokens, i + j) for j in range(size)]))
    return F.when(F.size(tokens) >= size, many).when(F.size(tokens) > 0, F.array(F.xxhash64(tokens))).otherwise(F.array().cast("array<long>"))


def fingerprint(words: Column, shingle: int = SHINGLE, k: int = SKETCH) -> Column:
    """Fingerprint of an array of words; no words give an empty array."""
    characters = F.filter(F.split(F.array_join(words, " "), ""), lambda c: c != "")
    hashes = F.when(F.size(words) >= 2 * shingle, shingle_hashes(words, shingle)) \
        .otherwise(F.concat(shingle_hashes(words, shingle), shingle_hashes(characters, shingle)))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH) -> Column:
    """Fingerprint of two parts together (shingles across their border excepted)."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH) -> Column:
    """Shared share of all distinct shingles, 0 to 1; two empty texts are alike."""
    both = merge(a, b, k)
    return F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(
        (k - 1) / (F.get(a, F.lit(k - 1)).cast("double") / 2.0**64 + 0.5))


def containment(a: Column, b: Column, k: int = SKETCH) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The fingerprint as a string of hexadecimal hashes."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def next_blocks(rows: DataFrame) -> DataFrame:
    """For each block of ids, the first id of the next block that has any (of the first block after the last).

    Blocks are range-partitioned; windows run inside a partition, and one
    over a single row for each partition joins their ends.
    """
    blocks = rows.groupBy("block").agg(F.min("id").alias("first_id"))
    ranged = staged(blocks.repartitionByRange("block").withColumn("part", F.spark_partition_id()), "blocks")
    parts = ranged.groupBy("part").agg(F.min("first_id").alias("low"))
    after = parts.select("part", F.coalesce(F.lead("low").over(Window.orderBy("part")),
                                            F.min("low").over(Window.partitionBy())).alias("next_low"))
    inside = F.lead("first_id").over(Window.partitionBy("part").orderBy("block"))
    return ranged.withColumn("inside", inside).join(after, "part") \
        .select("block", F.coalesce("inside", "next_low").alias("next_id"))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``block``, ``text`` and ``next_text``, that of the next document by id; the first follows the last.

    Null texts are empty and rows without an id are left out.  Rows that share
    an id follow each other in the order of their texts.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")) \
        .where("id is not null").withColumn("block", F.floor(F.col("id") / BLOCK).cast("long"))
    nexts = staged(next_blocks(rows), "next_blocks")
    first_texts = rows.join(nexts.select(F.col("next_id").alias("id")), "id", "left_semi").groupBy("id").agg(F.min("text").alias("first_text"))
    heads = staged(nexts.join(first_texts, nexts.next_id == first_texts.id).select("block", "first_text"), "first_texts")
    order = Window.partitionBy("block").orderBy("id", "text")
    led = rows.withColumn("inside", F.lead("text").over(order)).withColumn("last", F.col("inside").isNull())
    heads = heads.withColumnRenamed("block", "of_block")
    return led.join(heads, (F.col("block") == F.col("of_block")) & F.col("last"), "left") \
        .select("id", "block", "text", F.coalesce("inside", "first_text").alias("next_text"), "last")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edit of it, and how alike they are.

    The edit replaces the last half of the text by the beginning of the next
    document.  Returns ``id``, ``n_chars``, ``edited`` (text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    texts = with_next_text(docs, id_col, text_col).withColumn(
        "edited", F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half)))
    texts = texts.select("id", "block", "text", "edited", "last", F.length("text").cast("long").alias("n_chars"),
                         words(F.col("text")).alias("w"), words(F.col("edited")).alias("edited_w"),
                         F.when(F.col("last"), words(F.col("next_text"))).alias("next_w"))
    prints = texts.select("id", "block", "text", "edited", "n_chars", fingerprint(F.col("w")).alias("fingerprint"),
                          fingerprint(F.col("edited_w")).alias("edited_fingerprint"),
                          F.when(F.col("last"), fingerprint(F.col("next_w"))).alias("head"))
    following = F.coalesce("head", F.lead("fingerprint").over(Window.partitionBy("block").orderBy("id", "text")))
    return prints.withColumn("following", following).select(
        "id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
        resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        resemblance(F.col("fingerprint"), F.col("following")).alias("near_next"))
