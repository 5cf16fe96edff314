"""Token counts of documents, kept from run to run.

The cache is a table of content digest, tokenizer digest and number of tokens. A run
joins the documents' digests to it, encodes each text that is missing once, however many
documents have it, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
#: A word with the spaces before it. The tokenizer never joins tokens across these cuts.
PIECES = re.compile(r"(?<=\S)(?= )")
#: Distinct pieces whose counts a task remembers before it starts anew.
REMEMBERED_PIECES = 500_000


class _PieceCounts(dict):
    """Number of tokens by piece of text, encoded when first met."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        count = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return count


def count_tokens(documents: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """Number of tokens of each text under a byte-level BPE tokenizer.

    ``tokenizer_file`` is a ``tokenizer.json`` that the driver can read; its content goes
    to the tasks and its digest into the cache, so another version is counted anew.
    ``cache`` is the path of a Parquet table, made if missing, in storage that all
    executors share. Two runs that append the same counts do no harm.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, without begin or end tokens.
    Null counts as an empty text, which has no tokens.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    texts = texts.withColumn("content", F.sha2("text", 256))
    sized = texts.select("doc_id", "n_bytes", "content")

    first = sized.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    stored = _stored(spark, cache, version)
    missing = first if stored is None else first.join(stored, "content", "left_anti")
    new = (
        texts.select("doc_id", "content", "text")
        .join(missing.select(F.col("doc_id").alias("id"), F.col("content").alias("digest")), _same_row(), "left_semi")
        .select("content", "text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _PieceCounts(definition)
        for batch in batches:
            found = [sum(map(counts.__getitem__, PIECES.split(x.as_py()))) for x in batch.column("text")]
            names = pa.array([version] * len(found), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), names, pa.array(found, pa.int64())], ["content", "tokenizer", "n_tokens"]
            )

    new.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return sized.join(_stored(spark, cache, version), "content").select("doc_id", "n_bytes", "n_tokens")


def _same_row():
    return F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("digest"))


def _stored(spark: SparkSession, cache: str, version: str) -> DataFrame | None:
    """Counts in the cache for one tokenizer, one row per content; None without a cache."""
    try:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return table.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of ``documents``, and which exceed a context of 1,024 tokens.

    Uses ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. The cache lies
    in the warehouse, one for each data folder.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    cache = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/token_counts/{folder}"
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
