"""Readers for CSV files from external systems: raw position reports and report exports.

Files are read as text and split with column expressions, because Spark's CSV reader fails on a
line with too many fields, skips lines of control characters, and treats the first non-blank line
as the header. Multi-line fields are not supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstead import schemas
from roadstead.functions.numbers import parse_number
from roadstead.operators.shaping import repeat_rows, with_column_once
from roadstead.scratch import checkpoint, prepare_lookup_table
from roadstead.sources import files

_LINES_PER_PART = 250_000

# Matches a field and its trailing comma. Possessive quantifiers avoid stack overflow on long input.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def _split_fields(line_col: str, max_fields: int | None = None) -> Column:
    """Split a line into fields, keeping quotes; fields beyond `max_fields` may stay unsplit."""
    regex_split = F.regexp_extract_all(
        F.concat(line_col, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    comma_split = F.split(line_col, ",", max_fields + 1 if max_fields else -1)
    return F.when(F.col(line_col).contains('"'), regex_split).otherwise(comma_split)


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_csv_line(line_col: str) -> Column:
    """Parse the CSV line in `line_col` into an array of fields, with empty fields as null."""
    return F.transform(_split_fields(line_col), _unquote_field)


def _with_fields(lines: DataFrame, max_fields: int | None = None) -> DataFrame:
    """Drop empty or space-only lines and add a `fields` array column."""
    return with_column_once(
        lines.filter(F.ltrim("line") != ""), "fields", _split_fields("line", max_fields)
    )


def _read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    return spark.read.text(pattern, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS offset",
        "value AS line",
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as its `header`."""
    numbered_lines = lines.filter("offset = 0").withColumn(
        "position", F.monotonically_increasing_id()
    )
    return numbered_lines.groupBy("path").agg(
        F.min_by("line", "position").alias("header")
    )


def parse_ais_lines(lines: DataFrame) -> DataFrame:
    """Parse the first five fields of each `line` into the raw ping schema (batch or streaming)."""
    columns = schemas.names(schemas.AIS_RAW)
    raw_df = _with_fields(lines, len(columns)).select(
        *[
            _unquote_field(F.get("fields", i)).alias(name)
            for i, name in enumerate(columns)
        ]
    )
    # Use a generator expression so that downstream filters don't re-parse the numeric columns.
    numeric_cols = F.stack(F.lit(1), *map(parse_number, columns[2:])).alias(
        *columns[2:]
    )
    return raw_df.select(*columns[:2], numeric_cols)


def scan_ais_csv(
    spark: SparkSession, pattern: str, keep_repeated_headers: bool = True
) -> DataFrame:
    """Read raw AIS CSV files by column position, skipping each file's first line and blank lines.

    Extra fields are ignored. Missing fields and invalid numbers become null, so malformed lines
    stay visible and never fail the read. Callers that drop malformed rows anyway can disable
    `keep_repeated_headers` to save a scan of the files.
    """
    files.require_input_exists(spark, pattern, "position report files")
    lines = _read_lines(spark, pattern)
    headers = prepare_lookup_table(_extract_headers(lines))
    joined_df = lines.join(headers, "path")
    data_lines = joined_df.filter("line != header").select("line")
    if (
        keep_repeated_headers
        or not parse_ais_lines(headers.toDF("path", "line")).dropna().isEmpty()
    ):
        header_groups = joined_df.filter("line = header").groupBy("path", "line")
        repeated_headers = repeat_rows(
            header_groups.agg((F.count("*") - 1).alias("repeats")), "repeats"
        )
        data_lines = data_lines.union(repeated_headers.select("line"))
    return parse_ais_lines(data_lines)


def _file_name(path_col: str) -> Column:
    """Extract the file name from a path, using the original name for a restored archive part."""

    def unescape(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    archived_name = F.regexp_extract(
        path_col, r"/file_name=([^/]+)/part=-?\d+/[^/]+$", 1
    )
    basename = F.substring_index(path_col, "/", -1)
    return F.when(archived_name != "", unescape(unescape(archived_name))).otherwise(
        unescape(basename)
    )


def _resolve_column_positions(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's `header` and, as `places`, 1-based `columns` positions (0 if missing)."""
    headers = with_column_once(
        _extract_headers(lines), "names", parse_csv_line("header")
    )
    positions = F.array(
        *[F.array_position("names", name).cast("int") for name in columns]
    )
    file_name = _file_name("path").alias("file_name")
    return prepare_lookup_table(
        headers.select("path", "header", file_name, positions.alias("places"))
    )


def _field_or_default(index: int, default: str | None = None) -> Column:
    position = F.col("places")[index]
    return F.when(
        position > 0, _unquote_field(F.get("fields", position - 1))
    ).otherwise(default)


def scan_by_header(
    spark: SparkSession, pattern: str, defaults: Mapping[str, str | None]
) -> DataFrame:
    """Read CSV files with differing schemas, resolving columns from each file's header.

    Returns `file_name` and one string column per key of `defaults`. A default applies only when
    a file lacks the column; empty fields stay null. Headers are joined in as a lookup table, so
    the plan is the same for any number of files and layouts, and large files remain splittable.
    """
    files.require_input_exists(spark, pattern, "CSV files")
    lines = _read_lines(spark, pattern)
    data_lines = lines.join(
        _resolve_column_positions(lines, list(defaults)), "path"
    ).filter("line != header")
    output_cols = [
        _field_or_default(i, defaults[name]).alias(name)
        for i, name in enumerate(defaults)
    ]
    return _with_fields(data_lines).select("file_name", *output_cols)


def snapshot_by_header(
    spark: SparkSession, pattern: str, columns: Sequence[str]
) -> DataFrame:
    """Snapshot CSV files, returning as strings the `columns` present in at least one file.

    Each file's first line and blank lines are skipped. `place` is the line's index across all
    files in name order. The input is checkpointed, so replacing the files later has no effect.
    """
    lines = checkpoint(
        _read_lines(spark, pattern).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    layouts = _resolve_column_positions(lines, columns)
    max_positions = layouts.agg(
        *[F.max(F.col("places")[i]) for i in range(len(columns))]
    ).first()
    # Only one row per file split, so the unpartitioned window below stays small.
    splits = lines.groupBy("path", "offset").agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )
    line_offset = F.sum("size").over(Window.orderBy("path", "offset")) - F.col("size")
    joined_df = lines.join(
        prepare_lookup_table(splits.withColumn("before", line_offset)),
        ["path", "offset"],
    )
    data_lines = joined_df.filter("offset > 0 OR number > first").join(layouts, "path")
    output_cols = [
        _field_or_default(i).alias(name)
        for i, name in enumerate(columns)
        if max_positions[i]
    ]
    return _with_fields(data_lines).select(
        F.expr("before + number - first AS place"), *output_cols
    )


def column_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the column names from the header of one of the matching CSV files."""
    return spark.read.text(pattern).limit(1).select(parse_csv_line("value")).first()[0]


def parse_csv_lines(
    lines: DataFrame, columns: Sequence[str], key_col: str
) -> DataFrame:
    """Parse each `line` into the given string `columns` (batch or streaming).

    A line that contains only identifiers, including `key_col`, is treated as a header. It is
    dropped if it matches `columns` and raises an error otherwise.
    """
    parsed_df = with_column_once(lines, "values", parse_csv_line("line"))
    all_identifiers = F.forall(
        "values", lambda value: value.isNull() | value.rlike(r"^[\p{L}_][\w ]*$")
    )
    is_header = (F.array_contains("values", key_col) & all_identifiers).eqNullSafe(True)
    matches_columns = F.col("values") == F.array(*map(F.lit, columns))
    header_error = F.raise_error(
        F.concat(F.lit("A CSV file has an unexpected header: "), "line")
    )
    rows = parsed_df.filter(
        F.when(~is_header, True).when(matches_columns, False).otherwise(header_error)
    )
    return rows.select(
        *[F.get("values", i).alias(name) for i, name in enumerate(columns) if name]
    )


def restore_files(
    lines: DataFrame, folder: str, lines_per_part: int = _LINES_PER_PART
) -> str:
    """Write archived lines (`file_name`, `line_no`, `line_text`) as CSV files in `folder`.

    Each archived file becomes a folder of bounded-size parts that each start with its header, so
    a very large file can be written and later read in parallel. Returns `folder`.
    """
    parts = lines.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    repeated_headers = (
        parts.groupBy("file_name", "part")
        .agg(F.min(F.struct("line_no", "line_text")).alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("file_name")))
        .filter("header.line_no < first.line_no")
        .select("file_name", "part", "header.*")
    )
    (
        parts.unionByName(repeated_headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(folder)
    )
    return folder
