"""Tests for reading CSV files. The deliberately corrupted files are synthetic."""

import gzip
import random

import pytest

from floorledger.jobs.file_ingest import read_records
from floorledger.schema import BUSINESS_COLUMNS, STRING, BIGINT, build_schema
from floorledger.session import create_local_dataframe
from floorledger.sources import csv_files, drop_folder
from floorledger.sources.drop_folder import read_drop_folder
from tests import by_hand
from tests.support import HEADER, to_multiset, drop

LINE_ENDINGS = ["\n", "\n", "\r", "\r\n"]
CSV_FRAGMENTS = [
    "a",
    "NA",
    " ",
    "\t",
    "\\",
    ",",
    ",",
    '"',
    '""',
    '"x"',
    '"p\nq"',
    *LINE_ENDINGS,
    "\u2028",
    "\ufeff",
]


def generate_fuzz_inputs(seed: int, count: int, longest: int) -> list[str]:
    rng = random.Random(seed)
    headers = [HEADER] * 6 + [
        "\ufeff" + HEADER,
        "\n \r" + HEADER,
        '\ufeff"a\nb",' + HEADER,
        "fp," + HEADER,
        "",
    ]
    return [
        rng.choice(headers)
        + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(longest)))
        for _ in range(count)
    ]


def make_files_df(spark, contents):
    return create_local_dataframe(
        spark, list(enumerate(contents)), build_schema(file_id=BIGINT, content=STRING)
    )


def test_fuzzed_files_match_reference_parser(spark):
    contents = generate_fuzz_inputs(seed=3, count=3_000, longest=25)
    expected = list(enumerate(map(by_hand.read_csv, contents)))
    files_df = make_files_df(spark, contents)

    assert to_multiset(csv_files.unreadable_files(files_df)) == to_multiset(
        (file_id, error) for file_id, (error, _) in expected if error
    )
    assert to_multiset(
        csv_files.get_data_records(csv_files.scan(files_df))
    ) == to_multiset(
        (file_id, record_no, *row)
        for file_id, (_, rows) in expected
        for record_no, row in enumerate(rows, 1)
    )


def test_very_long_fields_and_files_do_not_overflow_stack(spark):
    name = 'a "quoted",\nname ' * 50_000
    content = HEADER + '1,2,"' + name.replace('"', '""') + '"\n' + "1,2,3\n\n" * 100_000
    records_df = csv_files.get_data_records(
        csv_files.scan(make_files_df(spark, [content]))
    )
    assert to_multiset(records_df.groupBy("egm_description").count()) == to_multiset(
        [(name, 1), ("3", 100_000)]
    )


def test_missing_value_tokens_match_exactly_and_are_configurable(spark):
    files_df = make_files_df(spark, [HEADER + '"NA", NA,na,None,-,007'])
    default_values = csv_files.get_data_records(csv_files.scan(files_df)).first()[2:]
    custom_values = csv_files.get_data_records(
        csv_files.scan(files_df, missing_values=["-"])
    ).first()[2:]
    assert default_values == (None, " NA", "na", None, "-", "007", None, None)
    assert custom_values == ("NA", " NA", "na", "None", None, "007", "", "")


def test_headers_are_trimmed_and_case_sensitive(spark):
    contents = [
        HEADER.replace("fp", "\u3000fp\t,fp") + '"',
        HEADER.replace("fp", "FP,,FP"),
        '"' + HEADER,
    ]
    assert to_multiset(
        csv_files.check_headers(make_files_df(spark, contents))
    ) == to_multiset(
        [
            (0, True, "", ""),
            (1, False, "fp", "FP,,FP"),
            (2, False, ",".join(BUSINESS_COLUMNS), ""),
        ]
    )


@pytest.mark.parametrize("lines_per_piece", [1, 4])
def test_chunked_reads_match_whole_file_reads(
    spark, warehouse, tmp_path, lines_per_piece
):
    valid_csv = HEADER + '1,NA,"two\nlines"\n\n' * 9
    contents = [
        *generate_fuzz_inputs(seed=4, count=80, longest=60),
        valid_csv,
        valid_csv + "," * 8,
        f'"{valid_csv}',
        " \n" * 9,
        f"\n\ufeff{valid_csv}",
    ]
    for file_id, content in enumerate(contents):
        drop(tmp_path / "drop", str(file_id), content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "128")
    chunks_df = read_drop_folder(
        session, tmp_path / "drop", max_whole_bytes=0, lines_per_piece=lines_per_piece
    )
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    whole_files_df = read_drop_folder(spark, tmp_path / "drop")

    assert chunks_df.count() > whole_files_df.count() == len(contents)
    scanned_df = csv_files.scan(chunks_df).selectExpr(
        "int(split_part(file_name, '/', -1))", "record_no", *BUSINESS_COLUMNS
    )
    expected = enumerate(map(by_hand.read_csv, contents))
    assert to_multiset(scanned_df.filter("record_no > 0")) == to_multiset(
        (file_id, record_no, *row)
        for file_id, (_, rows) in expected
        for record_no, row in enumerate(rows, 1)
    )
    for read in (
        csv_files.unreadable_files,
        csv_files.check_headers,
        csv_files.header_spellings,
        csv_files.missing_value_counts,
        lambda files_df: read_records(warehouse, files_df),
    ):
        assert to_multiset(read(chunks_df)) == to_multiset(read(whole_files_df))


def test_chunks_of_one_file_are_parsed_by_multiple_tasks(spark, tmp_path):
    chunks_df = read_drop_folder(
        spark,
        drop(tmp_path, "large.csv", HEADER + "1\n" * 40),
        max_whole_bytes=0,
        lines_per_piece=2,
    )
    assert (
        csv_files.scan(chunks_df.coalesce(1))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_large_file_listing_is_read_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(drop_folder, "FILES_PER_BATCH", 2)
    for i in range(5):
        drop(tmp_path, f"{i}.csv", f"{HEADER}{i}")
    records_df = csv_files.get_data_records(
        csv_files.scan(read_drop_folder(spark, tmp_path))
    )
    assert sorted(row.bus_date for row in records_df.collect()) == list("01234")


def test_handles_empty_compressed_and_undecodable_files_and_special_character_names(
    spark, tmp_path
):
    drop(tmp_path, "no rows.csv", "")
    special_chars_path = drop(tmp_path, "day [1] 100%.csv", HEADER + "plain")
    (tmp_path / "day {2}.csv.gz").write_bytes(gzip.compress(f"{HEADER}packed".encode()))
    (tmp_path / "latin.csv").write_bytes(f"{HEADER}caf\u00e9".encode("latin-1"))

    files_df = read_drop_folder(spark, tmp_path)
    assert to_multiset(
        csv_files.get_data_records(csv_files.scan(files_df)).select("bus_date")
    ) == to_multiset([("plain",), ("packed",)])
    assert to_multiset(
        csv_files.unreadable_files(files_df).select("problem")
    ) == to_multiset([("missing_columns",), ("malformed",)])
    assert read_drop_folder(spark, special_chars_path).count() == 1
    assert read_drop_folder(spark, tmp_path / "*.csv").count() == 3


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_drop_folder(spark, tmp_path / "absent.csv")
