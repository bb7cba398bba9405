"""Document fingerprints by a homomorphic multiset hash, in DataFrame functions only.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of its paragraphs' vectors, each number
modulo 2^32.  So the order of paragraphs doesn't matter, and a paragraph can be put in or taken out by adding or
subtracting its vector (`combined`).  The vector has two parts:

* WIDTH numbers hashed from the whole paragraph.  Texts with the same paragraphs, each as often, have equal numbers, and
  others don't.
* BITS counts of the bits set in the hashes of the paragraph's neighbouring word pairs, and the number of pairs.
  The cosine between two texts' centred counts estimates how much of their wording they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import staged

WIDTH = 8
BITS = 64
PARTS = WIDTH + BITS + 1
MODULUS = 0xFFFFFFFF
#: Two bits of a hash that are counted in one long: a string has fewer than 2^31 word pairs, so the counts don't meet.
TWO_BITS = 1 | 1 << 32


def _sums() -> list[Column]:
    """Sums over a text's word pairs; the first pair of a paragraph carries the paragraph's own hashes."""
    own = [F.sum(F.when(F.col("at") == 0, F.xxhash64("paragraph", F.lit(k)).bitwiseAND(F.lit(MODULUS))).otherwise(0)) for k in range(WIDTH)]
    counts = [F.sum(F.shiftrightunsigned("pair", k).bitwiseAND(F.lit(TWO_BITS))) for k in range(BITS // 2)]
    return [*own, *counts, F.count("pair")]


def _vector(sums: list[Column]) -> Column:
    """All numbers of a fingerprint from `_sums`, each modulo 2^32."""
    high = [F.shiftrightunsigned(c, 32) for c in sums[WIDTH:-1]]
    return F.array(*[c.bitwiseAND(F.lit(MODULUS)) for c in [*sums[:-1], *high, sums[-1]]])


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """`keys` and vector (array of longs) of every `text`; texts of equal keys are added up.

    Paragraphs are a text's lines, words are separated by blanks.  A null text counts as empty, and an empty text is one
    empty paragraph.
    """
    lines = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("paragraph"))
    words = lines.withColumn("word", F.split("paragraph", " "))
    pairs = words.select(*keys, "paragraph", F.posexplode(F.arrays_zip(
        F.col("word").alias("a"), F.slice("word", F.lit(2), F.size("word")).alias("b"))).alias("at", "two"))
    hashed = pairs.select(*keys, "paragraph", "at", F.xxhash64("two.a", "two.b").alias("pair"))
    sums = _sums()
    added = hashed.groupBy(*keys).agg(*[c.alias(f"_{i}") for i, c in enumerate(sums)])
    return added.select(*keys, _vector([F.col(f"_{i}") for i in range(len(sums))]).alias("vector"))


def combined(one: Column, other: Column, sign: int = 1) -> Column:
    """The vector of both texts' paragraphs together, or, with sign -1, of the first without those of the second."""
    return F.zip_with(one, other, lambda a, b: (a + sign * b).bitwiseAND(F.lit(MODULUS)))


def as_text(vector: Column) -> Column:
    """The fingerprint as a string: all numbers in hexadecimal."""
    return F.array_join(F.transform(vector, lambda v: F.lower(F.hex(v))), "-")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common wording, 0 to 1; 1 for equal fingerprints."""

    def centred(vector: Column) -> Column:
        return F.transform(F.slice(vector, WIDTH + 1, BITS), lambda n: 2 * n - vector[PARTS - 1])

    a, b = centred(one), centred(other)
    zero = F.lit(0.0)

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), zero, lambda s, v: s + v)

    size = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(size > 0, dot(a, b) / size).otherwise(zero)
    return F.when(one == other, 1.0).otherwise(F.least(F.greatest(cosine, zero), F.lit(1.0)))


def with_successors(ids: DataFrame) -> DataFrame:
    """Add next_id to a table of distinct doc_ids: the next one in ascending order, and the first after the last.

    Ids are dealt out by range, so each task orders its own range, and only the ranges' first ids are put together.
    """
    ranged = staged(ids.repartitionByRange("doc_id").withColumn("_range", F.spark_partition_id()), "ids")
    firsts = ranged.groupBy("_range").agg(F.min("doc_id").alias("_first"))  # one row per range
    ahead, whole = Window.orderBy("_range"), Window.partitionBy()
    firsts = firsts.select("_range", F.coalesce(F.lead("_first").over(ahead), F.min("_first").over(whole)).alias("_then"))
    within = F.lead("doc_id").over(Window.partitionBy("_range").orderBy("doc_id"))
    return ranged.join(F.broadcast(firsts), "_range").withColumn("next_id", F.coalesce(within, "_then")).drop("_range", "_then")


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints respond to an edit: each text against itself with its last quarter overwritten.

    The last quarter of a text's characters is replaced by as many from the beginning of the next document (all, if it has
    fewer).  Returns doc_id, n_chars, edited_sha256, both fingerprints, their likeness (near_edited) and the likeness to
    the next document (near_next).  A null text counts as empty.  Rows without an id are left out; rows that repeat an id
    count as one document with the paragraphs of all, n_chars being the longest's.  Other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = docs.groupBy("doc_id").agg(F.max(F.length("text")).cast("long").alias("n_chars"))
    order = staged(with_successors(sizes), "order")
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for"), F.floor(F.col("n_chars") / 4).cast("int").alias("take"))
    heads = docs.join(wanted, "doc_id").select(F.col("for").alias("doc_id"), F.substring("text", F.lit(1), F.col("take")).alias("head"))
    kept = F.length("text") - F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), kept), "head")
    both = docs.join(heads, "doc_id").withColumn("edited", edited).select("doc_id", F.explode(F.array(
        F.struct(F.lit(False).alias("is_edited"), "text", F.lit(None).cast("string").alias("sha")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"), F.sha2("edited", 256).alias("sha")))).alias("v"))
    found = staged(fingerprints(both.select("doc_id", "v.*"), "doc_id", "is_edited", "sha"), "fingerprints")
    own = found.where(~F.col("is_edited")).select("doc_id", "vector")
    changed = found.where("is_edited").select("doc_id", F.col("sha").alias("edited_sha256"), F.col("vector").alias("edited"))
    after = own.select(F.col("doc_id").alias("next_id"), F.col("vector").alias("next"))
    rows = order.join(own, "doc_id").join(changed, "doc_id").join(after, "next_id")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("vector")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("vector"), F.col("edited")).alias("near_edited"),
        likeness(F.col("vector"), F.col("next")).alias("near_next"))
