"""Parse raw match download lines into typed fixture rows and a quarantine.

Each line is handled on its own, so parsing is a narrow projection that runs
wherever the lines are. Only numbering rows in file order needs a global view,
and that is done with per-block counts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.schema import RAW_FIXTURE_COLUMNS, RAW_FIXTURE_SCHEMA
from touchline.sources.snapshots import write_snapshot
from touchline.sources.workspace import run_dir, shared_dir

# The header line of a match download, in file order.
HEADER = ",".join(RAW_FIXTURE_COLUMNS)
N_FIELDS = len(RAW_FIXTURE_COLUMNS)

# A comma outside double quotes: one followed by an even number of quotes.
_FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_NULL_TOKENS = ("", "NA")
_SCORES = ("score1", "score2")

# What nearly every line looks like: unquoted fields that can be read as they are. Only its date can still be wrong.
_PLAIN_FIELDS = {"string": '[^",]*+', "date": "(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|NA)?+", "int": "(?:[0-9]{1,9}+|NA)?+",
                 "double": "(?:[0-9]++(?:[.][0-9]*+)?+|NA)?+"}
_PLAIN_LINE = "^" + ",".join(_PLAIN_FIELDS[f.dataType.simpleString()] for f in RAW_FIXTURE_SCHEMA) + r"\z"


def _unquote(field: Column) -> Column:
    """Trim spaces, remove enclosing double quotes (undoubling inner ones) and
    trim again. Plain string functions, no regular expressions: this runs
    once per field of every line."""
    t = F.trim(field)
    quoted = F.startswith(t, F.lit('"')) & F.endswith(t, F.lit('"')) & (F.length(t) >= 2)
    inner = F.substring(t, F.lit(2), F.length(t) - 2)
    return F.when(quoted, F.trim(F.replace(inner, F.lit('""'), F.lit('"')))).otherwise(t)


def _present(text: Column) -> Column:
    return text.isNotNull() & ~text.isin(*_NULL_TOKENS)


def _problem(text: Column, position: Column) -> Column:
    """A note on what is wrong with the field at ``position``, null if nothing is."""
    number = text.try_cast("int")
    is_int = text.rlike(_INT_TEXT) & number.isNotNull()
    is_date = text.rlike(_DATE_TEXT) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    is_double = text.rlike(_DECIMAL_TEXT) & text.try_cast("double").isNotNull()

    def among(names: list[str]) -> Column:
        return position.isin([RAW_FIXTURE_COLUMNS.index(c) for c in names])

    typed = {t: [f.name for f in RAW_FIXTURE_SCHEMA if f.dataType.simpleString() == t] for t in ("date", "int", "double")}
    problem = (F.when(among(typed["double"]) & ~is_double, "not a decimal number")
               .when(among(_SCORES) & ~(is_int & (number >= 0)), "not a non-negative whole number")
               .when(among(typed["int"]) & ~is_int, "not a whole number")
               .when(among(typed["date"]) & ~is_date, "not a YYYY-MM-DD date"))
    name = F.get(F.array(*map(F.lit, RAW_FIXTURE_COLUMNS)), position)
    return F.when(_present(text), F.concat(name, F.lit(": "), problem, F.lit(": "), text))


def parse_match_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse each line.

    Adds ``kind`` ('blank', 'header' or 'data'), ``reason`` (null for a valid
    data line, else a note on the first failed check) and the 22 typed fixture
    columns, null unless the line is valid. A line is valid when it has exactly
    22 comma-separated fields (double-quote quoting), each either null (empty
    or NA after trimming) or parseable for its column; scores must not be
    negative.

    One pattern recognises plain lines, whose fields need no unquoting and no checks of their own. Fields of
    other lines are handled as an array, with one expression for all of them: generated code that spells out
    every check of every field is too long for the JVM to compile, and runs many times slower.
    """
    base = ["file_name", "line_no", "line"]
    text = F.when(F.startswith("line", F.lit("\ufeff")), F.substr("line", F.lit(2))).otherwise(F.col("line"))
    kind = (F.when(F.trim(text) == "", F.lit("blank"))
            .when(text == HEADER, F.lit("header"))
            .otherwise(F.lit("data")))
    # A line without quotes splits at every comma, which is what the
    # quote-aware pattern gives it too, in a fraction of the time.
    fields = F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)) \
        .otherwise(F.split(text, _FIELD_SEPARATOR, -1))
    split = lines.select(*base, kind.alias("kind"), fields.alias("_f"), text.rlike(_PLAIN_LINE).alias("_plain"))
    texts = split.select(*base, "kind", "_plain", F.when(F.col("_plain"), F.col("_f"))
                         .otherwise(F.transform("_f", _unquote)).alias("_t"))
    day = F.get("_t", F.lit(RAW_FIXTURE_COLUMNS.index("date")))
    dated = texts.select("*", F.when(_present(day), F.try_to_date(day, "yyyy-MM-dd")).alias("_day"),
                         _present(day).alias("_has_day"))

    reason = (F.when((F.col("kind") != "data") | (F.col("_plain") & (F.col("_day").isNotNull() | ~F.col("_has_day"))), None)
              .when(F.size("_t") != N_FIELDS,
                    F.format_string("expected %d fields, found %d", F.lit(N_FIELDS), F.size("_t")))
              .otherwise(F.get(F.filter(F.transform("_t", _problem), lambda note: note.isNotNull()), F.lit(0))))
    decided = dated.select(*base, "kind", reason.cast("string").alias("reason"), "_t", "_day")
    valid = (F.col("kind") == "data") & F.col("reason").isNull()
    kept = decided.select(*base, "kind", "reason", F.when(valid, F.col("_t")).alias("_t"), F.when(valid, F.col("_day")).alias("_day"))

    def value(i: int, dtype: str) -> Column:
        if dtype == "date":
            return F.col("_day")
        field = F.get("_t", F.lit(i))
        field = F.trim(field) if dtype == "string" else field
        return F.when(_present(field), field.try_cast(dtype))

    return kept.select(*base, "kind", "reason", *[
        value(i, f.dataType.simpleString()).alias(f.name) for i, f in enumerate(RAW_FIXTURE_SCHEMA)])


def _block_offsets(sizes: DataFrame, file_col: str) -> DataFrame:
    """Add ``_off``, the rows in all earlier blocks, to a table of block sizes ``_n``.

    Blocks are put in ranges, and sizes summed within each; only one total per range, as many as there
    are shuffle partitions, passes through the driver.
    """
    shared_dir(sizes.sparkSession)
    ranged = (sizes.repartitionByRange(file_col, "_blk").withColumn("_range", F.spark_partition_id()).checkpoint())
    totals = dict(ranged.groupBy("_range").agg(F.sum("_n")).collect())
    starts = [0, *accumulate(totals.get(i, 0) for i in range(max(totals, default=0)))]
    earlier = Window.partitionBy("_range").orderBy(file_col, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    start = F.get(F.lit(starts), F.col("_range"))
    return ranged.select(file_col, "_blk", (start + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_off"))


def number_in_order(df: DataFrame, order_cols: tuple[str, str] = ("file_name", "line_no"),
                    id_col: str = "match_id", block_lines: int = 1 << 20) -> DataFrame:
    """Add ``id_col``: 1-based position of each row when ordered by
    ``order_cols`` (a file key, then a line number).

    Rows are cut into blocks of at most ``block_lines`` consecutive line
    numbers of one file. A small table of block sizes (one row per block)
    gives each block its offset; rows are then numbered within their block.
    No task ever holds more than one block, however large a file is, and the
    offset table grows only with rows / ``block_lines``.
    """
    file_col, line_col = order_cols
    keyed = df.withColumn("_blk", F.floor(F.col(line_col) / F.lit(block_lines)))
    sizes = keyed.groupBy(file_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _block_offsets(sizes, file_col)
    within = Window.partitionBy(file_col, "_blk").orderBy(line_col)
    numbered = keyed.join(offsets, [file_col, "_blk"], "inner") \
        .withColumn(id_col, (F.col("_off") + F.row_number().over(within)).cast("long"))
    return numbered.drop("_blk", "_off")


def typed_match_rows(parsed: DataFrame) -> DataFrame:
    """Valid data lines of ``parse_match_lines`` output, numbered in file
    order as ``match_id``."""
    valid = parsed.filter((F.col("kind") == "data") & F.col("reason").isNull())
    numbered = number_in_order(valid.select("file_name", "line_no", *RAW_FIXTURE_COLUMNS))
    return numbered.select("match_id", *RAW_FIXTURE_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Data lines that failed validation, with the reason."""
    return parsed.filter((F.col("kind") == "data") & F.col("reason").isNotNull()) \
        .select("file_name", "line_no", "line", "reason")


def stored_parse(lines: DataFrame) -> DataFrame:
    """``parse_match_lines``, stored as Parquet in the shared folder and read back.

    Each line is parsed once, later steps read only the columns they need, and the filters that split
    valid from invalid lines can't be pushed into the parser, which would repeat the field checks. The
    text of valid lines isn't kept.
    """
    path = run_dir(lines.sparkSession, "parsed-lines")
    parsed = parse_match_lines(lines)
    parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).write.parquet(path)
    return lines.sparkSession.read.schema(parsed.schema).parquet(path)


def ingest_match_lines(lines: DataFrame, load_date) -> tuple[DataFrame, DataFrame]:
    """Typed fixture rows (with ``snapshot_date``) and quarantined lines.

    The parsed lines are stored once (see ``stored_parse``; a job runs here)
    and both outputs read that copy.
    """
    parsed = stored_parse(lines)
    rows = typed_match_rows(parsed).withColumn("snapshot_date", F.lit(str(load_date)).cast("date"))
    return rows, quarantined_lines(parsed)


def store_match_ingest(lines: DataFrame, root: str, load_date) -> None:
    """Parse ``lines`` and store the snapshot of ``load_date`` under
    ``root/fixtures`` and its quarantine under ``root/quarantine``.

    Each is written once as a dated partition; a rerun for the same date
    replaces only that date.
    """
    rows, bad = ingest_match_lines(lines, load_date)
    write_snapshot(rows.drop("snapshot_date"), f"{root}/fixtures", load_date)
    write_snapshot(bad, f"{root}/quarantine", load_date)


def read_match_files(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded CSV files as ``file_name, line_no, line``.

    Lines are numbered within each file without a shuffle: rows of one file
    split are consecutive in ``monotonically_increasing_id``, so a line's
    number is its distance from the first id of its split plus the line count
    of the file's earlier splits. Only the small table of split sizes is
    aggregated. It is broadcast: it has one row per file split, which Spark's
    driver lists anyway to plan the read.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"))
    splits = raw.groupBy("file_name", "_start").agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "_start", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    joined = raw.join(F.broadcast(splits), ["file_name", "_start"], "inner")
    return joined.select("file_name",
                         (F.col("_off") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"),
                         "line")
