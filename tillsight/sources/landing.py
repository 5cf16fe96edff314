"""Landing files: till CSV drops held one file per row.

A landing frame has ``file_name``, ``received_at`` and ``csv_text`` (the whole
file). Each file is parsed inside its own row: the text is split into lines,
every line is parsed as CSV and its fields are matched to the file's own header
by name. Because a file never leaves its row until the final explode, the
per-file verdicts of the loader need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions import landing_rules as rules
from tillsight.functions.arrays import bind
from tillsight.schema import CSV_HEADER

# A field with the comma before it. A quoted one ends at a quote that a comma or nothing
# follows; quotes in it are doubled. Other quotes are ordinary characters.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)"


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Landing files stored as a Parquet table of (file_name, received_at, csv_text)."""
    return spread(spark.read.parquet(path).select("file_name", "received_at", "csv_text"))


def spread(files: DataFrame) -> DataFrame:
    """Spread files over the cluster's cores.

    A landing table of a few large rows can come back as a single Parquet
    split, which would parse every file in one task. Parsing costs far more
    than moving the raw text, so the files are always dealt out anew.
    """
    session = files.sparkSession
    tasks = int(session.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(max(tasks, session.sparkContext.defaultParallelism))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a CSV file, or of all files below a folder, that are not empty.

    Large files are read in parts. ``part`` tells where a line's part begins in its
    file, and ``place`` grows with the lines of a part, without gaps. ``file_name`` is
    the path below the folder. Spark passes over hidden files: see ``show_hidden_files``.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    return (
        lines.select(
            _name_below(spark, path),
            F.col("_metadata.file_block_start").alias("part"),
            F.regexp_replace("value", "\r$", "").alias("line"),
        )
        .where("line <> ''")
        .withColumn("place", F.monotonically_increasing_id())
    )


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Name and modification time (``received_at``) of the files that ``path`` holds."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select(
        _name_below(spark, path), F.col("modificationTime").cast("timestamp_ntz").alias("received_at")
    )


def show_hidden_files(spark: SparkSession, path: str, folder: str) -> bool:
    """Copy the files of ``path`` that Spark's readers pass over to a new ``folder``.

    These are files such as ``_a.csv``, or below a folder such as ``.b``. Each part of their
    names gets a ``+`` before it, which ``true_names`` takes away. Tells whether there are any.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    fs, root = _root(spark, path)
    target = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(conf)
    is_hidden = jvm.org.apache.spark.util.HadoopFSUtils.shouldFilterOutPathName
    files, found = fs.listFiles(jvm.org.apache.hadoop.fs.Path(path), True), False
    while files.hasNext():
        file = files.next()
        parts = file.getPath().toUri().getPath()[len(root) + 1 :].split("/")
        if any(map(is_hidden, parts)):
            copy = jvm.org.apache.hadoop.fs.Path("/".join([folder, *(f"+{part}" for part in parts)]))
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, file.getPath(), target, copy, False, conf)
            target.setTimes(copy, file.getModificationTime(), -1)
            found = True
    return found


def true_names(files: DataFrame) -> DataFrame:
    """Give files copied by ``show_hidden_files`` their own names back."""
    return files.withColumn("file_name", F.regexp_replace("file_name", r"(^|/)\+", "$1"))


def _root(spark: SparkSession, path: str):
    """File system of ``path``, and the path of the folder that file names start from."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    root = fs.makeQualified(root)
    if fs.exists(root) and fs.getFileStatus(root).isFile():
        root = root.getParent()
    return fs, root.toUri().getPath().rstrip("/")


def _name_below(spark: SparkSession, path: str) -> Column:
    _fs, root = _root(spark, path)
    # Spark gives file paths as URIs, in which only "+" stands for itself.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.regexp_replace(full, r"^[^:/]+:(//[^/]*)?", "")
    return F.substring(below, len(root) + 2, 1 << 30).alias("file_name")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of ``read_csv_lines`` from 0, the header, in each file.

    Only the sizes of the parts of a file are put in order, never its lines.
    """
    parts = lines.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return lines.join(starts, ["file_name", "part"]).select(
        "file_name", (F.col("place") - F.col("first") + F.col("before")).alias("line_no"), "line"
    )


def _lines(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\r?\n"), "")


def _header_line() -> Column:
    """The first line of a file that is not empty."""
    text = F.ltrim(F.col("csv_text"), F.lit("\r\n"))
    return F.rtrim(F.substring_index(text, "\n", 1), F.lit("\r"))


def fields(line: Column) -> Column:
    """All fields of a CSV line as they stand there, for ``field_text`` to read."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def field_text(field: Column) -> Column:
    """What a CSV field says, without its quotes; NULL for a blank one."""
    inside = F.replace(F.substring(field, F.lit(2), F.length(field) - F.lit(2)), F.lit('""'), F.lit('"'))
    text = F.when(field.startswith('"') & field.rlike(rf"^{_QUOTED_FIELD}\z"), inside).otherwise(field)
    return F.nullif(text, F.lit(""))


def header_places(header: Column) -> Column:
    """Where each of the 13 names stands in a header line: from 1, or 0 where it is missing."""
    names = F.transform(fields(header), field_text)
    return bind(names, lambda found: F.array(*[F.coalesce(F.array_position(found, h), F.lit(0)) for h in CSV_HEADER]))


def with_structure(files: DataFrame) -> DataFrame:
    """Add ``positions`` (``header_places``), ``missing`` (names that the header lacks) and
    ``data_lines`` (the lines after the header). One row per file."""
    # The one-element inline is a plan barrier: filters on what the header lacks
    # stay above it instead of parsing the header again.
    positions = F.struct(header_places(_header_line()).alias("positions"))
    names = F.array(*[F.lit(h) for h in CSV_HEADER])
    lines = _lines(F.col("csv_text"))
    return (
        files.select("*", F.inline(F.array(positions)))
        .withColumn("missing", F.filter(names, lambda _name, i: F.get("positions", i) == 0))
        .withColumn("data_lines", bind(lines, lambda all_: F.slice(all_, 2, F.greatest(F.size(all_), F.lit(1)))))
    )


def landing_lines(files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """One row per data line with its file's context and raw fields.

    The lines are those of ``csv_text``, or of ``lines`` (file_name, line_no, line)
    where ``csv_text`` holds only the header.

    Columns: file_name, received_at, header_ok, missing, line_no and the 13
    header-named raw fields (NULL when blank, short or absent from the
    header). Lines are exploded first, a narrow step, so the per-line
    parsing below runs as ordinary generated code with each line parsed once.
    """
    structured = with_structure(files)
    context = [
        "file_name",
        "received_at",
        (F.size("missing") == 0).alias("header_ok"),
        "missing",
        "positions",
    ]
    if lines is None:
        exploded = structured.select(*context, F.posexplode("data_lines").alias("_pos", "line"))
        exploded = exploded.withColumn("line_no", F.col("_pos") + F.lit(1))
    else:
        exploded = lines.join(structured.select(*context), "file_name")
    parsed = exploded.withColumn("_fields", fields(F.col("line")))
    place = [F.get("positions", k).cast("int") - 1 for k in range(len(CSV_HEADER))]
    raw_fields = F.struct(*[field_text(F.get("_fields", p)).alias(h) for p, h in zip(place, CSV_HEADER, strict=True)])
    # The one-element inline is a plan barrier: filters on the raw fields stay
    # above it instead of being rewritten into copies of the CSV parse.
    return parsed.select(
        "file_name",
        "received_at",
        "header_ok",
        "missing",
        F.col("line_no").cast("long").alias("line_no"),
        F.inline(F.array(raw_fields)),
    )


def checked_lines(files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Every data line with its parsed values and first failing rule (``reason``).

    Parsed values are named ``parsed_<fact column>``; they are NULL where the
    field breaks its rule.
    """
    raw = landing_lines(files, lines)
    typed = raw.select(
        "*",
        rules.product_text(F.col("Product")).alias("parsed_product"),
        rules.transaction_id(F.col("Transaction_ID")).alias("parsed_transaction_id"),
        rules.sale_time(F.col("Date")).alias("parsed_transaction_ts"),
        rules.total_items(F.col("Total_Items")).alias("parsed_total_items"),
        rules.total_cost(F.col("Total_Cost")).alias("parsed_total_cost"),
    )
    # A second one-element inline keeps the rule checks out of the code that
    # later aggregates the lines, so neither grows too large for the JIT.
    typed = typed.select(F.inline(F.array(F.struct(*[F.col(c) for c in typed.columns]))))
    return typed.withColumn(
        "reason",
        rules.first_failure(
            F.col("parsed_product"),
            F.col("parsed_transaction_id"),
            F.col("parsed_transaction_ts"),
            F.col("parsed_total_items"),
            F.col("parsed_total_cost"),
        ),
    )


def file_heads(files: DataFrame, *more: str) -> DataFrame:
    """One row per file: file_name, received_at, header_ok, missing and the columns ``more``."""
    header = (F.size("missing") == 0).alias("header_ok")
    return with_structure(files).select("file_name", "received_at", header, "missing", *more)


def file_checks(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Add to the files of ``file_heads`` what their checked lines say: line_count, file_ok
    and first_bad (line_no, reason) of the first failing line.

    Lines of one file sit in one partition after the explode, so the partial
    aggregate already reduces them to one row per file before the shuffle.
    """
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min(F.when(F.col("reason").isNotNull(), F.struct("line_no", "reason"))).alias("first_bad"),
    )
    return (
        heads.join(per_file, "file_name", "left")
        .fillna(0, ["line_count"])
        .withColumn("file_ok", F.col("header_ok") & F.col("first_bad").isNull())
    )


def with_file_verdict(lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Attach each file's ``file_ok`` to its lines."""
    return lines.join(checks.select("file_name", "file_ok"), "file_name")


def csv_scan(files: DataFrame) -> DataFrame:
    """Every data line of every file as raw text columns matched by header name.

    One row per data line: file_name, line_no (1 = first line after the header)
    and the 13 header columns holding the field text exactly. A blank field, a
    field missing because the line is short, or a column absent from that
    file's header is NULL; extra fields are ignored. Nothing is validated.
    """
    return landing_lines(files).select("file_name", "line_no", *CSV_HEADER)
