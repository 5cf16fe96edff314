"""Prepare a text corpus for training, one stage after another.

Every stage takes the documents that the one before it kept and returns documents again:
toxic texts go, repeated passages of lines are cut, one document of each group of near
copies stays, documents that quote benchmark items go, and what is left is mixed to the
target weights of its sources. ``run`` applies all stages to the ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontamination import benchmark_overlap
from tillsight.llm.mixing import mix_sources
from tillsight.llm.near_duplicates import near_duplicates
from tillsight.llm.repeated_lines import without_repeated_lines
from tillsight.llm.toxicity import fit_toxicity
from tillsight.llm.training import held_out, score_texts
from tillsight.session import checkpoint_root, unique_suffix


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a model of the folder's ``labels`` takes for toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = fit_toxicity(docs, labels)
    return score_texts(docs, model.score, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three or more lines seen before; drop documents left blank by that."""
    cut = without_repeated_lines(docs, "_removed")
    blank = (F.col("_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(~blank).drop("_removed")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item of ``benchmark``."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_overlap(docs, benchmark, "_overlap").where("size(_overlap.items) = 0").drop("_overlap")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with ``taken``: how many words of each it has, repeats counted.

    Rows that share an id, or have none, all get the greatest share that one of them has.
    """
    shares = mix_sources(docs).groupBy(F.col("doc_id").alias("_mixed")).agg(F.max("taken").alias("taken"))
    return docs.drop("taken").join(shares.where("taken > 0"), F.col("doc_id").eqNullSafe(F.col("_mixed"))).drop("_mixed")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, each written before the next begins.

    The results lie in a new folder beside the cluster's checkpoints.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{unique_suffix()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
