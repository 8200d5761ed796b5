"""Read CSV files from a file system into rows of ``file_id``, ``file_name``, ``arrived_at`` and ``content``.

An ordinary file becomes one row. A large or compressed file is divided at record boundaries into splits that
each start with its header and share its ``file_id``, so no task holds the whole file. ``csv_files`` accepts both
forms. The ID is a hash of the path, modification time and length, so a replaced file gets a new one.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorledger.functions import csv_text
from floorledger.operators.running import with_running_total
from floorledger.schema import TIMESTAMP_NTZ, STRING, BIGINT, build_schema
from floorledger.session import create_local_dataframe
from floorledger.sources.csv_files import RECORDS_BEFORE
from floorledger.sources.filesystem import FileSystem, ListedFile
from floorledger.sources.scratch import materialize

MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
LINES_PER_SPLIT = 20_000
# Folder listings are processed in batches of this many files.
FILES_PER_BATCH = 10_000

_LISTING_SCHEMA = build_schema(
    path=STRING, file_name=STRING, arrived_at=TIMESTAMP_NTZ, length=BIGINT
)
_FILE_METADATA_COLUMNS = ("file_name", "arrived_at", "length")
_FILE_ID_EXPR = f"xxhash64({', '.join(_FILE_METADATA_COLUMNS)}) AS file_id"
_FILE_METADATA_EXPRS = (
    "_metadata.file_path AS file_name",
    "TIMESTAMP_NTZ '1970-01-01' + unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND AS arrived_at",
    "_metadata.file_size AS length",
)
_CHUNK_KEY = ["file_name", "block", "chunk"]
_HIDDEN_FILE_PATTERN = re.compile(r"/[_.][^/]*\Z|\._COPYING_\Z")
_CSV_FILE_PATTERN = re.compile(r"\.csv(\.gz|\.bz2)?\Z", re.IGNORECASE)


def read_drop_folder(
    spark: SparkSession,
    path: str,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_piece: int = LINES_PER_SPLIT,
) -> DataFrame:
    """Read the file, folder or glob at ``path``. ``arrived_at`` is the modification time in UTC.

    Spark cannot read files whose names start with an underscore or a dot. These are skipped unless they end
    in ``.csv``, in which case they are returned with null content so that validation rejects them.
    """
    batch_dfs = []
    for batch in batched(_list_csv_files(spark, path), FILES_PER_BATCH):
        files_df = _read_files(spark, batch, max_whole_bytes, lines_per_piece)
        # A scan keeps its file list in memory, so materialize each full batch to release it.
        batch_dfs.append(
            materialize(files_df) if len(batch) == FILES_PER_BATCH else files_df
        )
    return reduce(DataFrame.union, batch_dfs) if batch_dfs else _read_files(spark, [])


def iter_new_file_batches(
    spark: SparkSession, path: str, known: DataFrame
) -> Iterator[DataFrame]:
    """Like :func:`read_drop_folder`, but yield batches of files whose ``file_id`` is not in ``known``, oldest first."""
    listing_dfs = [create_local_dataframe(spark, [], _LISTING_SCHEMA)]
    for batch in batched(_list_csv_files(spark, path), FILES_PER_BATCH):
        listing_dfs.append(
            materialize(
                create_local_dataframe(spark, batch, _LISTING_SCHEMA).coalesce(1)
            )
        )
    new_files_df = (
        reduce(DataFrame.union, listing_dfs)
        .selectExpr("*", _FILE_ID_EXPR)
        .join(known, "file_id", "left_anti")
    )
    queue_df = materialize(
        with_running_total(new_files_df, "place", F.lit(1), ["arrived_at", "file_name"])
    )
    for offset in range(0, queue_df.count(), FILES_PER_BATCH):
        batch = queue_df.filter(
            F.col("place").between(offset + 1, offset + FILES_PER_BATCH)
        ).select(*_LISTING_SCHEMA.names)
        yield _read_files(spark, [ListedFile(*row) for row in batch.collect()])


def _list_csv_files(spark: SparkSession, path: str) -> Iterator[ListedFile]:
    path = str(path)
    fs = FileSystem(spark, path)
    for pattern in (_escape_glob(path), path):
        if fs.exists(pattern):
            return (
                file
                for file in fs.files_at(pattern)
                if _CSV_FILE_PATTERN.search(file.path)
                or not _HIDDEN_FILE_PATTERN.search(file.path)
            )
    raise FileNotFoundError(f"No CSV file at {path}")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_escaped_paths(files: Iterable[ListedFile]) -> list[str]:
    return [_escape_glob(file.path) for file in files]


def _read_files(
    spark: SparkSession,
    listed: Sequence[ListedFile],
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_piece: int = LINES_PER_SPLIT,
) -> DataFrame:
    placeholder_rows = []
    whole_files = []
    files_to_split = []
    for file in listed:
        if (hidden_match := _HIDDEN_FILE_PATTERN.search(file.path)) or not file.length:
            placeholder_rows.append((*file[1:], None if hidden_match else ""))
        else:
            (
                files_to_split
                if file.length > max_whole_bytes or file.path.endswith((".gz", ".bz2"))
                else whole_files
            ).append(file)

    files_df = create_local_dataframe(
        spark,
        placeholder_rows,
        build_schema(
            file_name=STRING, arrived_at=TIMESTAMP_NTZ, length=BIGINT, content=STRING
        ),
    )
    if whole_files:
        binary_df = spark.read.format("binaryFile").load(
            _get_escaped_paths(whole_files)
        )
        files_df = files_df.union(
            binary_df.selectExpr(*_FILE_METADATA_EXPRS, "CAST(content AS STRING)")
        )
    if files_to_split:
        splits_df = _finalize_splits(
            _with_headers(
                _read_splits(spark, _get_escaped_paths(files_to_split), lines_per_piece)
            )
        )
        files_df = files_df.unionByName(splits_df, allowMissingColumns=True)
    return files_df.selectExpr(_FILE_ID_EXPR, "*").drop("length")


def _read_splits(
    spark: SparkSession, paths: list[str], lines_per_piece: int
) -> DataFrame:
    """Read files as record-aligned splits, assigning each multiline record to the chunk where it starts."""
    # Materialize because block offsets and line IDs depend on scan partitioning, which varies with the executors.
    lines_df = materialize(
        spark.read.text(paths, lineSep="\n")
        .selectExpr(
            *_FILE_METADATA_EXPRS,
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line",
            "value",
        )
        .withColumn("chunk", F.expr(f"line DIV {lines_per_piece}"))
    )
    # The reader already stripped any leading byte order mark. Prepend a newline so a later one is treated as data.
    content_sql = r"concat('\n', array_join(sort_array(collect_list(struct(block, line, value))).value, '\n')) AS content"
    return materialize(
        lines_df.join(materialize(_compute_chunk_boundaries(lines_df)), _CHUNK_KEY)
        .groupBy(
            *_FILE_METADATA_COLUMNS,
            F.expr("IF(line <= last_line_of_open_record, open_piece, piece) AS piece"),
        )
        .agg(F.expr(content_sql))
    )


def _with_headers(splits_df: DataFrame) -> DataFrame:
    """Drop each file's leading blank splits and prepend its header to every split after the first."""
    content = F.col("content")
    start_candidate = F.struct(
        ~content.rlike(r"[^ \t\r\n]"),
        "piece",
        csv_text.extract_header(content).alias("header"),
    )
    first_splits_df = materialize(
        splits_df.groupBy("file_name").agg(F.min(start_candidate).alias("start"))
    )
    content_with_header_sql = r"IF(piece = start.piece, content, concat('\n', start.header, content)) AS content"
    return (
        splits_df.join(first_splits_df, "file_name")
        .filter("piece >= start.piece")
        .selectExpr(*_FILE_METADATA_COLUMNS, "piece", content_with_header_sql)
    )


def _finalize_splits(splits_df: DataFrame) -> DataFrame:
    """Add each split's record offset. For a malformed file, keep only the first malformed split."""
    content = F.col("content")
    column_count = F.size(csv_text.parse_header_names(csv_text.extract_header(content)))
    validated_df = splits_df.select(
        "file_name",
        "piece",
        (F.size(csv_text.split_records(content)) - 1).alias("records"),
        F.when(~csv_text.is_well_formed(content, column_count), F.col("piece")).alias(
            "faulty"
        ),
    )
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = materialize(
        validated_df.withColumn("faulty", F.min("faulty").over(file_window))
        .filter("faulty IS NULL OR piece = faulty")
        .select(
            "file_name",
            "piece",
            F.sum("records").over(preceding_window).alias(RECORDS_BEFORE),
        )
    )
    return splits_df.join(offsets_df, ["file_name", "piece"]).drop("piece")


def _compute_chunk_boundaries(lines_df: DataFrame) -> DataFrame:
    """For each chunk, find the last line of any record continued from an earlier chunk, and the split it belongs to.

    Each line either sets the quote state (inside or outside quotes) regardless of the previous state, toggles it,
    or leaves it unchanged. The state at any point is therefore the last one set, flipped once per subsequent toggle.
    This is aggregated per chunk, then accumulated over each file's small number of chunks.
    """
    quote_transitions_df = lines_df.withColumns(
        {
            "opens": csv_text.has_unclosed_quote(F.col("value")),
            "stays_open": csv_text.has_unclosed_quote(F.concat(F.lit('"'), "value")),
        }
    )
    chunks_df = quote_transitions_df.groupBy(_CHUNK_KEY).agg(
        F.expr("max(struct(line, opens)) FILTER (WHERE opens = stays_open) AS settled"),
        F.expr(
            "collect_list(line) FILTER (WHERE opens AND NOT stays_open) AS swapping"
        ),
        F.expr("min(line) FILTER (WHERE NOT stays_open) AS first_closing"),
        F.expr("max(line) AS last_line"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block", "chunk")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_toggle_count = F.coalesce(F.sum("swaps").over(preceding_window), F.lit(0))
    base_parity = F.last(
        F.expr("int(settled.opens) + swaps_before"), ignorenulls=True
    ).over(preceding_window)
    last_closing_split = F.max(F.expr("IF(first_closing IS NULL, 0, piece)")).over(
        Window.partitionBy("file_name")
    )
    starts_in_quotes = (
        F.coalesce(base_parity, F.lit(0)) + F.col("swaps_before")
    ) % 2 == 1
    new_split_id = F.expr("IF(continues AND first_closing IS NULL, NULL, piece)")
    return (
        chunks_df.withColumn(
            "swaps",
            F.expr("size(filter(swapping, at -> at > coalesce(settled.line, -1)))"),
        )
        .withColumns(
            {
                "swaps_before": prior_toggle_count,
                "piece": F.row_number().over(file_window),
            }
        )
        # An unclosed quote makes the file malformed anyway, so the remaining chunks need not be merged into one split.
        .withColumn(
            "continues", starts_in_quotes & (F.col("piece") <= last_closing_split)
        )
        .select(
            *_CHUNK_KEY,
            "piece",
            F.max(new_split_id).over(preceding_window).alias("open_piece"),
            F.expr(
                "IF(continues, coalesce(first_closing, last_line), NULL) AS last_line_of_open_record"
            ),
        )
    )
