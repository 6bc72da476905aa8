"""Parsing of daily logger CSV exports delivered as lines.

Each file's first line names its columns; columns are bound by these names,
never by position, since column order differs between files.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Export header names and the column each maps to.
HEADER_NAMES: tuple[tuple[str, str], ...] = (
    ("Wind_Speed", "wind_speed"),
    ("Weather_Temperature_Celsius", "air_temp"),
    ("Global_Horizontal_Radiation", "ghi"),
    ("Wind_Direction", "wind_direction"),
    ("Weather_Daily_Rainfall", "rainfall"),
    ("Max_Wind_Speed", "max_wind_speed"),
    ("Air_Pressure", "air_pressure"),
    ("Pyranometer_1", "pyranometer"),
    ("Active_Power", "active_power"),
    ("Temperature_Probe_1", "probe_1"),
    ("Temperature_Probe_2", "probe_2"),
    ("Current_Phase_Average", "phase_current"),
    ("Hail_Accumulation", "hail_accumulation"),
)
TIMESTAMP_HEADER = "timestamp"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
MEASURE_COLUMNS = [c for _, c in HEADER_NAMES]
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def with_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines (file_name, line, ...) that differ from their file's header (file_name, header_line), with the
    fields of both."""
    return (
        lines.join(headers, "file_name")
        .filter(F.col("line") != F.col("header_line"))
        .withColumn("fields", F.split("line", ",", -1))
        .withColumn("header", F.split("header_line", ",", -1))
        .drop("header_line")
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines with their file's header fields.

    Returns (file_name, line_no, line, fields, header) for every line after
    line 1 that differs from its header.
    """
    clean = lines.select("file_name", "line_no", _strip_cr(F.col("line")).alias("line"))
    headers = clean.filter(F.col("line_no") == 1).select("file_name", F.col("line").alias("header_line"))
    return with_fields(clean.filter(F.col("line_no") > 1), headers)


def field(name: str) -> Column:
    """The text of the field that the header names ``name`` (null if absent)."""
    idx = F.array_position(F.col("header"), F.lit(name))
    return F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))


def as_number(text: Column) -> Column:
    """Decimal text as a double; empty, NaN and other text become null."""
    t = F.trim(text)
    return F.when(t.rlike(_NUMBER), t.cast("double"))


def is_number_or_nan(text: Column) -> Column:
    t = F.trim(text)
    return t.rlike(_NUMBER) | (t == "NaN")


def parse_wall_clock(text: Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Strictly parsed wall-clock timestamp, null when not a real time."""
    strict = F.try_to_timestamp(text, F.lit(fmt))
    parts = F.regexp_extract_all(text, F.lit(r"(\d+)"), 1)
    nth = [F.try_element_at(parts, F.lit(i)).cast("int") for i in range(1, 7)]
    ntz = F.try_make_timestamp_ntz(*nth)
    return F.when(strict.isNotNull() & text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), ntz)


def read_sensor_rows(lines: DataFrame) -> DataFrame:
    """One row per data line whose field count matches its header: the
    timestamp text as written and each measure by header name."""
    return _rows_of(split_lines(lines), "file_name", "line_no")


def _rows_of(split: DataFrame, *keep: str) -> DataFrame:
    return split.filter(F.size("fields") == F.size("header")).select(
        *keep, field(TIMESTAMP_HEADER).alias("timestamp"), *[as_number(field(h)).alias(c) for h, c in HEADER_NAMES])


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all CSV files at any depth below ``folder``: ``file_name`` (the path below it), the
    timestamp text as written and each measure, bound by the header of the row's own file.

    Files are read in splits, so a large one spreads over many tasks.  A header is the first line of the
    split at the start of its file; repeated headers and lines with another number of fields give no rows.
    """
    top = urlparse(folder).path.rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder).select(
        F.substr(path, F.locate(top, path) + len(top)).alias("file_name"), _strip_cr(F.col("value")).alias("line"),
        F.col("_metadata.file_block_start").alias("_start"))
    headers = lines.filter("_start = 0").withColumn("_at", F.monotonically_increasing_id()).groupBy("file_name").agg(
        F.min_by("line", "_at").alias("header_line"))
    return _rows_of(with_fields(lines.drop("_start"), headers), "file_name")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed values and, if invalid, a reason.

    Adds ``ts`` and the measures, plus ``reason`` (null for a valid line):
    a wrong field count, a timestamp that is not a real time, or a field
    that is neither empty, a number nor NaN.
    """
    s = split_lines(lines)
    ok_count = F.size("fields") == F.size("header")
    ts = parse_wall_clock(field(TIMESTAMP_HEADER))
    bad_fields = F.exists(
        F.arrays_zip(F.col("header"), F.col("fields")),
        lambda z: (z["header"] != F.lit(TIMESTAMP_HEADER)) & (F.trim(z["fields"]) != "")
        & ~is_number_or_nan(z["fields"]),
    )
    reason = (
        F.when(~ok_count, F.lit("field count differs from header"))
        .when(ts.isNull(), F.lit("timestamp is not a real yyyy-MM-dd HH:mm:ss time"))
        .when(bad_fields, F.lit("field is not a number"))
    )
    return s.select(
        "file_name", "line_no", "line", ts.alias("ts"),
        *[as_number(field(h)).alias(c) for h, c in HEADER_NAMES],
        reason.alias("reason"),
    )


def folder_code(file_name: Column) -> Column:
    """Installation code from ``exports/<code>/<date>.csv``."""
    return F.upper(F.trim(F.regexp_extract(file_name, r"^(?:.*/)?([^/]+)/[^/]+$", 1)))
