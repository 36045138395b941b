"""Per-subject CSV files from an upload folder.

An upload listing has one row per file version: ``file_name``,
``modified_at``, ``size_bytes`` and ``body`` (the file's text).  It can come
from a table, or from a folder through :func:`read_upload_folder`, which reads
file contents with Spark's ``binaryFile`` source under a declared schema.

Bodies are parsed with Spark's array functions, so parsing runs inside the
scan: the header names the columns (surrounding double quotes removed), and
every data field binds to its column by header position, never by a fixed
order, so files whose columns are ordered differently stack correctly.  Commas
inside double quotes belong to their field; a field ends with its line.  A file
without a data line gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import parse_decimal

# A comma, then a field: text without commas, or with commas inside double quotes.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|")*+)'

LISTING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("body", T.StringType(), False),
])


def read_upload_folder(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """An upload listing built from the files of a folder."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                        F.col("modificationTime").alias("modified_at"),
                        F.col("length").alias("size_bytes"),
                        F.decode(F.col("content"), "UTF-8").alias("body"))


def latest_versions(listing: DataFrame, key: str = "file_name",
                    order: str = "modified_at") -> DataFrame:
    """One row per file name: its latest version."""
    cols = [c for c in listing.columns if c != key]
    latest = F.max_by(F.struct(*cols), F.col(order))
    return listing.groupBy(key).agg(latest.alias("_v")).select(key, "_v.*")


def _lines(body: Column) -> Column:
    text = F.regexp_replace(body, "\r", "")
    return F.filter(F.split(text, "\n"), lambda line: F.length(line) > 0)


def _fields(line: Column) -> Column:
    """The comma-separated fields of a line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1))


def _header(lines: Column) -> Column:
    """The column names in a file's first line, without surrounding double quotes."""
    return F.transform(_fields(F.get(lines, F.lit(0))), lambda h: F.regexp_replace(
        F.regexp_replace(h, r'^"(.*)"$', "$1"), '""', '"'))


def column_names(listing: DataFrame, roi: str = "roi") -> DataFrame:
    """The distinct feature names in the headers, those of files without data lines included."""
    return (listing.select(F.explode(_header(_lines(F.col("body")))).alias("feature"))
            .where(F.col("feature") != roi).distinct())


def _records(listing: DataFrame) -> DataFrame:
    """One row per data line: file_name, 1-based line, _header names and _fields."""
    lines = listing.select("file_name", _lines(F.col("body")).alias("_lines"))
    rows = lines.select("file_name", _header(F.col("_lines")).alias("_header"),
                        F.posexplode(F.slice("_lines", 2, 1 << 30)).alias("_pos", "_line"))
    return rows.select("file_name", (F.col("_pos") + 1).cast("int").alias("line"), "_header",
                       _fields(F.col("_line")).alias("_fields"))


def parsed_cells(listing: DataFrame) -> DataFrame:
    """One row per data line and header column: file_name, line, column, text.

    ``line`` is the 1-based data line number and ``text`` the field exactly as
    written; a line with fewer fields than the header gives NULL text.
    """
    cells = _records(listing).select("file_name", "line", "_fields",
                                     F.posexplode("_header").alias("_col", "column"))
    return cells.select("file_name", "line", "column", F.get("_fields", F.col("_col")).alias("text"))


def csv_values(listing: DataFrame) -> DataFrame:
    """Every cell with its parsed number: file_name, line, column, text, number."""
    return parsed_cells(listing).withColumn("number", parse_decimal(F.col("text")))


def subject_rows(listing: DataFrame, suffix: str = "_HE.csv", key: str = "subject_id",
                 roi: str = "roi") -> DataFrame:
    """Long table of a subject's region values: subject_id, file_name, roi, feature, value.

    Only names ending with ``suffix`` count; the subject key is the name
    without it.  ``NA``, empty, ``#DIV/0!`` and non-finite numbers are NULL.
    """
    records = _records(listing.where(F.col("file_name").endswith(suffix)))
    roi_text = F.get("_fields", F.array_position("_header", roi).cast("int") - 1)
    cells = records.select(_stem(suffix).alias(key), "file_name", F.trim(roi_text).try_cast("int").alias(roi),
                           "_fields", F.posexplode("_header").alias("_col", "feature"))
    return cells.where(F.col("feature") != roi).select(
        key, "file_name", roi, "feature", parse_decimal(F.get("_fields", F.col("_col"))).alias("value"))


def _stem(suffix: str) -> Column:
    """The file name without the suffix."""
    return F.expr(f"substring(file_name, 1, length(file_name) - {len(suffix)})")


def subject_rows_from_cells(cells: DataFrame, suffix: str, key: str = "subject_id",
                            roi: str = "roi") -> DataFrame:
    """Long subject rows from parsed cells (file_name, line, column, number)."""
    if "number" not in cells.columns:
        cells = cells.withColumn("number", parse_decimal(F.col("text")))
    roi_of = (cells.where(F.col("column") == roi)
                   .select("file_name", "line", F.trim("text").try_cast("int").alias(roi)))
    values = cells.where(F.col("column") != roi)
    return (values.join(roi_of, ["file_name", "line"], "left")
                  .select(_stem(suffix).alias(key), "file_name", roi, F.col("column").alias("feature"),
                          F.col("number").alias("value")))
