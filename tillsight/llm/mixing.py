"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. As many complete passes over the source as fit are
taken first. The rest comes from an Efraimidis-Spirakis sample: every document draws an
exponential key divided by its quality weight, and documents are taken in order of
their keys until the budget is used up, the last one in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.ordering import numbered
from tillsight.session import checkpoint_root

#: Documents of a source that one task puts in order, about.
BIN_DOCUMENTS = 5000


def quality_weight(text: Column) -> Column:
    """Weight from 0.05 to 1 that falls with the share of symbols in a text."""
    symbols = F.regexp_count(text, F.lit(r"[!#$%&*<=>@\\^_`{|}~]"))
    share = symbols / F.greatest(F.char_length(text), F.lit(1))
    return F.greatest(F.lit(0.05), 1 - 5 * share)


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most_passes: float = 3,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document a mix takes that is as large as the corpus.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. The sources,
    in order of their names by code point and null last, weigh ``weights`` in turn. A
    source gives at most ``most_passes`` times its size; what exceeds that is shared
    out among the others by weight. Returns one row per document: ``doc_id``, ``size``
    (its words between ASCII white space), ``source_size``, ``target`` (words wanted of
    its source) and ``taken`` (words of it in the mix, repeats counted).

    Null, empty and blank texts have size 0 and give nothing. Equal rows draw equal
    keys, and their order does not matter. The draws depend on ``seed`` and the ids
    alone, so a new run takes the same.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = documents.select(
        "doc_id",
        "source",
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        (-F.log(draw) / quality_weight(text)).alias("key"),
    ).checkpoint()
    sources = _targets(rows, weights, most_passes)
    same = rows["source"].eqNullSafe(sources["source"])
    placed = rows.join(sources, same).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "number",
        "key",
        # A weight only shifts the logarithm of a key, so whatever the weights are, no
        # stretch of a given length holds more than 37% of the documents per unit.
        F.floor(F.log("key") * F.col("bins") / 3).alias("bin"),
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("passes"),
    )
    placed = placed.withColumn("budget", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))
    bins = placed.groupBy("number", "bin").agg(F.sum("size").alias("bin_size"))
    earlier_bins = Window.partitionBy("number").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.select("number", "bin", F.coalesce(F.sum("bin_size").over(earlier_bins), F.lit(0)).alias("start"))
    earlier = Window.partitionBy("number", "bin").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("budget") - before))
    return placed.join(starts, ["number", "bin"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + part).cast("long").alias("taken"),
    )


def _targets(rows: DataFrame, weights: tuple[float, ...], most_passes: float) -> DataFrame:
    """Each source's number, size, target and number of bins for its documents."""
    sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / BIN_DOCUMENTS).alias("bins")
    )
    turn = F.pmod("number", F.lit(len(weights))).cast("int")
    sources = (
        numbered(sizes, "source")
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("most", most_passes * F.col("source_size"))
        .checkpoint()
    )
    # The share of one unit of weight grows as sources reach their limits.
    unit, full = 0.0, -1
    while True:
        limited = F.col("most") <= unit * F.col("weight")
        total, fixed, free, count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(limited, F.col("most")).otherwise(0.0)),
            F.sum(F.when(limited, 0.0).otherwise(F.col("weight"))),
            F.count_if(limited),
        ).first()
        if count == full or not free:
            break
        unit, full = (total - fixed) / free, count
    return sources.withColumn("target", F.least("most", unit * F.col("weight")))


def plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of ``documents`` at weights 1, 2, 3 in turn, to the corpus's size."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
