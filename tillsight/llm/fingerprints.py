"""Document fingerprints by winnowing.

Every run of five words is hashed, and of each 8 consecutive runs the one with the
least hash is kept, the rightmost of equal ones, with its position. Two texts that share
12 consecutive words therefore share a kept hash. All of it is built from Spark's own
array functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.ordering import numbered

GRAM_WORDS = 5
#: The widths by which a window's least hash is found: 1, 2, 4, then 8 grams.
DOUBLINGS = (1, 2, 4)
WINDOW_GRAMS = 2 * DOUBLINGS[-1]
_POSITION_BITS = 30
_LAST_POSITION = (1 << _POSITION_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body).getItem(0)


def winnow(text: Column) -> Column:
    """Kept hashes of a text in order of position, packed with it into longs.

    The high 33 bits are the gram's hash; the low 30 count positions down from the
    highest, so that the least of a window is the rightmost of equal hashes. A text
    of fewer than five words has one gram; null and blank texts have none.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

    def grams(words: Column) -> Column:
        count = F.greatest(F.size(words) - (GRAM_WORDS - 1), F.least(F.size(words), F.lit(1)))

        def pack(word: Column, place: Column) -> Column:
            gram = F.xxhash64(word, *[F.get(words, place + k) for k in range(1, GRAM_WORDS)])
            high = F.shiftleft(F.shiftrightunsigned(gram, 64 - 33), _POSITION_BITS)
            return high + (F.lit(_LAST_POSITION) - place)

        return F.transform(F.slice(words, F.lit(1), count), pack)

    def doubled(width: int) -> Callable[[Column], Column]:
        return lambda v: F.transform(v, lambda value, place: F.least(value, F.get(v, place + width)))

    out = _let(F.transform(words, lambda word: F.xxhash64(word)), grams)
    for width in DOUBLINGS:
        out = _let(out, doubled(width))
    full = _let(out, lambda v: F.slice(v, F.lit(1), F.greatest(F.size(v) - (WINDOW_GRAMS - 1), F.lit(1))))
    return F.array_distinct(full)


def as_string(kept: Column) -> Column:
    """Fingerprint as text: ``position:hash`` of each kept gram, joined by commas."""

    def entry(packed: Column) -> Column:
        position = F.lit(_LAST_POSITION) - packed.bitwiseAND(F.lit(_LAST_POSITION))
        return F.concat_ws(":", position, F.lower(F.hex(F.shiftright(packed, _POSITION_BITS))))

    return F.array_join(F.transform(kept, entry), ",")


def likeness(left: Column, right: Column) -> Column:
    """Share of the kept hashes of two texts that both have; 1 if neither has any."""

    def hashes(kept: Column) -> Column:
        return F.array_distinct(F.transform(kept, lambda packed: F.shiftright(packed, _POSITION_BITS)))

    def compare(pair: Column) -> Column:
        common = F.size(F.array_intersect(pair["a"], pair["b"]))
        return F.coalesce(F.try_divide(common, F.size(pair["a"]) + F.size(pair["b"]) - common), F.lit(1.0))

    return _let(F.struct(hashes(left).alias("a"), hashes(right).alias("b")), compare)


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, and the same with half of it taken from the next.

    Takes ``doc_id`` and ``text``; other columns are ignored. The next document is that
    of the next smaller id; after the smallest comes the largest. In the edited text the
    last half of the code points is replaced by as many from the start of the next
    document, or all it has. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Null counts as an empty text, whose fingerprint is empty. A single document is its
    own next. Rows without an id are left out; a row whose id or whose next id is
    repeated comes once for every row of that next id.
    """
    own = documents.where("doc_id is not null").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), winnow(F.col("text")).alias("kept")
    )
    half = (F.char_length(F.coalesce("text", F.lit(""))) / 2).cast("int")
    halves = documents.where("doc_id is not null").groupBy("doc_id").agg(F.max(half).alias("half"))
    order = numbered(halves, "doc_id", descending=True).checkpoint()
    count = order.count()
    follows = order.select(
        F.pmod(F.col("number") - 1, F.lit(max(count, 1))).alias("number"), F.col("doc_id").alias("next_id")
    )
    follows = order.join(follows, "number").select(F.col("doc_id").alias("for_id"), "half", "next_id")
    heads = own.join(follows, F.col("doc_id") == F.col("next_id")).select(
        "for_id", F.expr("substring(text, 1, half)").alias("head"), F.col("kept").alias("next_kept")
    )
    joined = own.join(heads, F.col("doc_id") == F.col("for_id")).withColumn("n_chars", F.char_length("text"))
    edited = joined.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "kept",
        "next_kept",
        F.concat(F.expr("substring(text, 1, n_chars - cast(n_chars / 2 as int))"), "head").alias("edited"),
    ).withColumn("edited_kept", winnow(F.col("edited")))
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_string(F.col("kept")).alias("fingerprint"),
        as_string(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint ``documents`` and compare each with an edited text and its neighbour."""
    return compare_with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))
