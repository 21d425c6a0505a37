"""Read downloaded CSV files from disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources import match_lines


def read_matches(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed fixture rows numbered in file order, and the quarantined lines,
    from the match download files under ``path``.

    Files are read as text so that each line keeps its file name and line
    number; the lines then go through the same validation as stored lines.
    """
    parsed = match_lines.stored_parse(match_lines.read_match_files(spark, path))
    return match_lines.typed_match_rows(parsed), match_lines.quarantined_lines(parsed)


def read_rankings(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A rating list CSV with a header.

    Empty fields are null, and so is ``NA`` in number columns. Texts stay as they are: a club may be
    called ``NA``, and a quoted empty text isn't a missing one. Without a schema the column types are
    inferred, which costs one extra pass over the files.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is None:
        schema = reader.option("nullValue", "NA").option("inferSchema", True).csv(path).schema
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    # A null value that no file holds keeps quoted empty texts apart from missing ones.
    rows = spark.read.option("header", True).option("escape", '"').option("nullValue", "\0").option("emptyValue", "").schema(texts).csv(path)
    return rows.select(*[F.col(f.name) if isinstance(f.dataType, T.StringType)
                         else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
