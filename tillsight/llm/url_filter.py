"""Judge web addresses by rules, and by the words in them where no rule fits.

Host names run words together. A unigram model of the words in page titles splits each
name at its likeliest word boundaries (Viterbi). Whole host names are no part of that
vocabulary, as each would then be its own likeliest split.

A multinomial naive Bayes model of these words judges every address. It starts from a short list of
words of unwanted topics: with these words hidden, it learns from the addresses that have one which
other words go with them, and finds more such addresses. From all of them it learns the weight of every word.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import checkpoint_root

#: Words of gambling, adult, drug, spam and advertising sites.
UNWANTED = ("ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")
#: Length up to which a shorter stretch of a name is no likelier to be an unknown word.
SHORT = 4

#: Rules as verdict, host and path.
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, with A-Z lower-cased, and the path."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule for the host or a parent domain whose path begins the path.

    A struct of ``length``, ``rule`` (host and path) and ``verdict``; null if none fits.
    """
    fits = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in rules
    ]
    return F.array_max(F.array_compact(F.array(*fits))) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def segment_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into words: ``name``, ``parts``.

    ``words`` has ``word`` and its count ``n``. Only the substrings of the names are
    looked up in it, so neither table has to fit in memory.
    """
    total, longest = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max(F.length("word")), F.lit(1))).first()
    length = F.least(F.length("name") - F.col("start"), F.lit(longest))
    pieces = (
        names.select("name", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("start"))
        .select("name", "start", F.explode(F.sequence(F.lit(1), length)).alias("length"))
        .withColumn("word", F.expr("substring(name, start + 1, length)"))
    )
    found = pieces.join(words, "word").groupBy("name").agg(
        F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"), F.collect_list("n").alias("counts")
    )

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [
                _likeliest(row.name_, dict(zip(zip(row.starts, row.lengths, strict=True), row.counts, strict=True)), total)
                if row.starts is not None
                else [row.name_]
                for row in batch.rename(columns={"name": "name_"}).itertuples()
            ]
            yield pd.DataFrame({"name": batch["name"], "parts": parts})

    return names.join(found, "name", "left").mapInPandas(split, "name string, parts array<string>")


def _likeliest(name: str, counts: dict[tuple[int, int], int], total: int) -> list[str]:
    """The split of a name with the highest product of word probabilities.

    An unknown stretch is as likely as a word seen once in so many times ten to the
    power of its length, or of ``SHORT`` if that is more.
    """
    known: dict[int, list[tuple[int, int]]] = {}
    for (start, length), n in counts.items():
        known.setdefault(start + length, []).append((start, n))
    unknown, letter = math.log(total + 1), math.log(10)
    best, far = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        if end >= SHORT:  # the best start of a long unknown stretch, whatever its end
            far = min(far, (best[end - SHORT][0] - (end - SHORT) * letter, end - SHORT))
        choices = [(best[start][0] + math.log(total / n), start) for start, n in known.get(end, [])]
        choices += [(best[k][0] + unknown + SHORT * letter, k) for k in range(max(0, end - SHORT + 1), end)]
        best.append(min([*choices, (far[0] + unknown + end * letter, far[1])]))
    parts, end = [], len(name)
    while end:
        start = best[end][1]
        parts.append(name[start:end])
        end = start
    return parts[::-1]


def _scores(tokens: DataFrame, labelled: DataFrame) -> DataFrame:
    """How much likelier each address's words are in bad addresses than in others, as a logarithm.

    ``labelled`` says which addresses are ``bad``.
    """
    counts = tokens.join(labelled, ["host", "path_words"]).groupBy("word").agg(
        F.count_if("bad").alias("in_bad"), F.count_if(~F.col("bad")).alias("in_good")
    )
    bad, good, known = counts.agg(F.sum("in_bad"), F.sum("in_good"), F.count("*")).first()
    if not bad:
        return labelled.select("host", "path_words", F.lit(0.0).alias("score"))
    ratio = F.log((F.col("in_bad") + 1) / (bad + known)) - F.log((F.col("in_good") + 1) / (good + known))
    return tokens.join(counts.select("word", ratio.alias("ratio")), "word").groupBy("host", "path_words").agg(
        (F.sum("ratio") + math.log(bad / (good + 1))).alias("score")
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule], unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """Allow or block every page by its address.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row
    per input row: ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, as
    host and path, or null) and ``verdict``: the rule's or else the model's.

    A null url, or one without ``://``, has an empty host and path and is allowed, as is
    any without words. If no address has an unwanted word, the model allows all.
    """
    host, path = host_and_path(F.col("url"))
    runs = F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+"), F.lit(0))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "path_words", F.array_join(F.array_sort(F.array_distinct(runs)), " ")
    )
    addresses = judged.groupBy("host", "path_words").agg(F.count("*").alias("pages"))
    title = F.lower(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1))
    words = (
        pages.select(F.explode(F.regexp_extract_all(title, F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .unionByName(pages.sparkSession.createDataFrame([(word,) for word in unwanted], "word string"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    hosts = addresses.select("host").distinct()
    names = hosts.select("host", F.explode(F.array_distinct(F.split("host", r"[.\-_:@]+"))).alias("name")).where("name <> ''")
    host_words = names.join(segment_names(names.select("name").distinct(), words), "name").select(
        "host", F.explode("parts").alias("word")
    )
    tokens = (
        addresses.join(host_words, "host")
        .select("host", "path_words", "word")
        .unionByName(addresses.select("host", "path_words", F.explode(F.split("path_words", " ")).alias("word")))
        .where("word <> ''")
        .distinct()
    )
    checkpoint_root(pages.sparkSession)
    tokens = tokens.checkpoint()
    named = tokens.groupBy("host", "path_words").agg(F.max(F.col("word").isin(*unwanted)).alias("bad"))
    alike = _scores(tokens.where(~F.col("word").isin(*unwanted)), named)
    more = F.col("bad") | (F.coalesce("score", F.lit(0.0)) > 0)
    found = named.join(alike, ["host", "path_words"], "left").select("host", "path_words", more.alias("bad"))
    judged = judged.join(_scores(tokens, found.checkpoint()), ["host", "path_words"], "left")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("fit", rule).select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"),
    )


#: The rules applied to crawled pages.
PAGE_RULES: tuple[Rule, ...] = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every address in ``pages``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), PAGE_RULES)
