"""Parse ingested CSV files as strings, mapping columns by each file's own header.

The functions take a DataFrame with one row per file: its ``content`` and any identifying columns,
which are passed through. No types are inferred.

A file may also arrive as several splits that each start with its header. ``records_before`` then holds each
split's record offset. It is null for the first split, which is used for file-level validation.
Split and whole files produce the same results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.functions import csv_text
from floorledger.functions.csv_text import MISSING_VALUE_TOKENS
from floorledger.functions.expressions import sql_string
from floorledger.schema import BUSINESS_COLUMNS

MALFORMED = "malformed"
MISSING_COLUMNS = "missing_columns"
# Validation error for a file with null content: Spark skips names that start with an underscore or a dot.
HIDDEN_NAME = "hidden_name"

RECORDS_BEFORE = "records_before"

_VALIDATION_COLUMNS = ("problem", "missing_columns")


def check_headers(files: DataFrame) -> DataFrame:
    """Report the missing and extra columns in each file's header. Matching is case-sensitive."""
    return _with_header_names(_filter_first_splits(files)).selectExpr(
        *_get_identity_columns(files),
        "missing_columns = '' AS header_ok",
        "missing_columns",
        f"array_join(filter(names, name -> name NOT IN {_sql_list(BUSINESS_COLUMNS)}), ',') AS extra_columns",
    )


def header_spellings(files: DataFrame) -> DataFrame:
    """Return each raw spelling of a column name, its trimmed form, and the number of files that use it."""
    header_counts_df = (
        _filter_first_splits(files)
        .groupBy(csv_text.extract_header(F.col("content")).alias("header"))
        .count()
    )
    header = F.col("header")
    name_pairs = F.arrays_zip(
        csv_text.split_fields(header).alias("header_text"),
        csv_text.parse_header_names(header).alias("column_name"),
    )
    return (
        header_counts_df.select(
            F.inline(F.when(header != "", F.array_distinct(name_pairs))), "count"
        )
        .groupBy("header_text", "column_name")
        .agg(F.sum("count").alias("file_count"))
    )


def scan(
    files: DataFrame,
    missing_values: Sequence[str] = MISSING_VALUE_TOKENS,
    judge: bool = True,
) -> DataFrame:
    """Parse and validate the files in a single pass.

    Every file produces a row with ``record_no`` 0, whose ``problem`` and ``missing_columns`` describe any
    validation error. Valid files also produce their records, numbered from 1, as the eight business columns.
    ``missing_values`` become null; fields missing from a short record are treated as empty.
    Set ``judge=False`` to skip validation for files already known to be valid.
    """
    file_columns = [*_get_identity_columns(files), *_VALIDATION_COLUMNS]
    field_indexes_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in BUSINESS_COLUMNS
    )
    # Blank out invalid files instead of filtering them: a filter would be pushed down and parse headers again.
    record_arrays_df = _with_validation_error(
        _repartition_small_input(files), judge
    ).select(
        *file_columns,
        F.expr(
            f"{RECORDS_BEFORE if RECORDS_BEFORE in files.columns else 'bigint(NULL)'} AS {RECORDS_BEFORE}"
        ),
        F.expr(f"array({field_indexes_sql}) AS places"),
        F.when(F.isnull("problem"), csv_text.split_records(F.col("content")))
        .otherwise(F.array(F.lit("")))
        .alias("records"),
    )
    exploded_df = record_arrays_df.select(
        *file_columns,
        RECORDS_BEFORE,
        "places",
        F.posexplode_outer("records").alias("record_no", "record"),
    ).filter(f"record_no > 0 OR {RECORDS_BEFORE} IS NULL")
    parsed_df = exploded_df.withColumn(
        "fields", csv_text.split_fields(F.col("record"))
    ).selectExpr(
        *file_columns,
        f"record_no + coalesce({RECORDS_BEFORE}, 0) AS record_no",
        *[
            f"coalesce(get(fields, places[{index}]), '') AS {name}"
            for index, name in enumerate(BUSINESS_COLUMNS)
        ],
    )
    if not missing_values:
        return parsed_df
    tokens_sql = _sql_list(missing_values)
    return parsed_df.withColumns(
        {
            name: F.expr(f"IF({name} IN {tokens_sql}, NULL, {name})")
            for name in BUSINESS_COLUMNS
        }
    )


def get_data_records(scanned_df: DataFrame) -> DataFrame:
    """Return only the data records from the output of :func:`scan`."""
    return scanned_df.filter("record_no > 0").drop(*_VALIDATION_COLUMNS)


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files that fail validation and so produce no records, with the reason in ``problem``."""
    validated_df = _with_validation_error(
        _repartition_small_input(_filter_first_splits(files))
    )
    # Use explode to block predicate pushdown, which would validate each file a second time.
    return validated_df.selectExpr(
        *_get_identity_columns(files), "explode(array(problem)) AS problem"
    ).filter("problem IS NOT NULL")


def missing_value_counts(
    files: DataFrame, missing_values: Sequence[str] = MISSING_VALUE_TOKENS
) -> DataFrame:
    """Count the fields and distinct files that contain each missing-value token, per column."""
    records_df = get_data_records(scan(select_with_file_id(files), missing_values=()))
    return (
        records_df.unpivot("file_id", list(BUSINESS_COLUMNS), "column_name", "token")
        .filter(F.col("token").isin(*missing_values))
        .groupBy("column_name", "token")
        .agg(
            F.count("*").alias("field_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )


def select_with_file_id(files: DataFrame) -> DataFrame:
    """Drop every identifying column except ``file_id``."""
    return files.drop(
        *(name for name in _get_identity_columns(files) if name != "file_id")
    )


def _get_identity_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name not in ("content", RECORDS_BEFORE)]


def _filter_first_splits(files: DataFrame) -> DataFrame:
    return (
        files.filter(f"{RECORDS_BEFORE} IS NULL")
        if RECORDS_BEFORE in files.columns
        else files
    )


def _repartition_small_input(files: DataFrame) -> DataFrame:
    """Repartition an input too small to use all cores. Parsing is CPU-intensive, and a small shuffle is cheap."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    split_key = [name for name in files.columns if name != "content"]
    return (
        files.repartition(parallelism, *split_key)
        if 2 * files.rdd.getNumPartitions() <= parallelism
        else files
    )


def _sql_list(values: Sequence[str]) -> str:
    return f"({', '.join(map(sql_string, values))})"


def _with_header_names(files: DataFrame) -> DataFrame:
    missing_columns_sql = f"array_join(array_except(array{_sql_list(BUSINESS_COLUMNS)}, names), ',') AS missing_columns"
    with_header_df = files.withColumn(
        "header", csv_text.extract_header(F.col("content"))
    )
    return with_header_df.withColumn(
        "names", csv_text.parse_header_names(F.col("header"))
    ).selectExpr("*", missing_columns_sql)


def _with_validation_error(files: DataFrame, judge: bool = True) -> DataFrame:
    validation_error = (
        F.when(F.isnull("content"), HIDDEN_NAME)
        .when(~csv_text.is_well_formed(F.col("content"), F.size("names")), MALFORMED)
        .when(F.col("missing_columns") != "", MISSING_COLUMNS)
    )
    return _with_header_names(files).withColumn(
        "problem", validation_error if judge else F.expr("string(NULL)")
    )
