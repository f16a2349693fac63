"""Tests for reading and writing CSV files and parsing CSV text stored in a column."""

import csv
import io
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward_shop import BYTE_ORDER_MARK
from tests.support import DEFAULT_RECEIVED_AT, evaluate, make_df, collect_tuples
from tillbook.functions.csv_text import (
    ends_inside_quotes,
    first_record,
    split_fields,
    split_records,
    unquote,
)
from tillbook.jobs.intake import load_customer_files, scan_order_files
from tillbook.plans.deliveries import check_files, read_records
from tillbook.sources import csv_files
from tillbook.sources.csv_files import (
    SOURCE_ORDER,
    EmptyFileError,
    MissingColumnsError,
    IncompleteOutputError,
    read_back_csv,
    read_csv,
    write_csv,
)
from tillbook.sources.csv_records import UnclosedQuoteError
from tillbook.sources.stored import VersionedTable

SPECIAL_CHARACTERS = "a,\"\\ \t\r\n#'é😀"
ORDER_HEADER = "order_id,customer_id,product,amount,order_date,status"


def split(spark, content: str) -> list[list[str]]:
    records = split_records(F.col("x"))
    fields = F.transform(
        records, lambda record: F.transform(split_fields(record), unquote)
    )
    return evaluate(spark, fields, [content])[0]


def make_export_files(spark, dataset: str, *contents: str):
    rows = [
        (n, f"file-{n}.csv", dataset, text, DEFAULT_RECEIVED_AT)
        for n, text in enumerate(contents, 1)
    ]
    return make_df(spark, "export_files", rows)


def write_csv_file(directory, content: str, name: str = "table.csv") -> str:
    (directory / name).write_bytes(content.encode())
    return str(directory / name)


def session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


def read_in_file_order(spark, path: str) -> list[tuple]:
    rows = read_csv(spark, path, source_order=True).collect()
    return [row[:-1] for row in sorted(rows, key=lambda row: row[SOURCE_ORDER])]


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.lists(st.text(SPECIAL_CHARACTERS, max_size=5), min_size=1), max_size=8
    ),
    ending=st.sampled_from(["\r\n", "\r\n\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    start=st.sampled_from(["", BYTE_ORDER_MARK, "\n"]),
)
def test_split_round_trips_stdlib_csv_writer_output(
    spark, records, ending, quoting, start
):
    content = io.StringIO()
    csv.writer(content, lineterminator=ending, quoting=quoting).writerows(records)
    assert split(spark, start + content.getvalue()) == records


def test_split_handles_very_long_fields_and_records(spark):
    field = 'say ""hi"",\n' * 100_000
    assert split(spark, f'"{field}",b') == [[field.replace('""', '"'), "b"]]
    assert split(spark, '"a",' * 50_000) == [["a"] * 50_000 + [""]]


def test_first_record_skips_bom_and_empty_lines(spark):
    contents = [f'{BYTE_ORDER_MARK}\r\n\n"a\nb",c\r\nd', "\n\n", " \nb"]
    assert evaluate(spark, first_record(F.col("x")), contents) == ['"a\nb",c', "", " "]


def test_malformed_quoting_does_not_block_validation_or_other_files(spark):
    # The first file is intentionally malformed.
    files = make_export_files(
        spark, "orders", f'{ORDER_HEADER}\n"open,x\na"b', f"{ORDER_HEADER}\nO1,C1"
    )
    assert check_files(files).count() == 2
    valid_df = read_records(files, "orders").filter("file_id = 2")
    assert collect_tuples(valid_df) == [
        (2, 1, "O1", "C1", None, None, None, None, False)
    ]


@pytest.mark.parametrize(
    "job, dataset, absent",
    [
        (scan_order_files, "orders", "amount,order_date,order_id,product,status"),
        (load_customer_files, "customers", "email,name,region,signup_date"),
    ],
)
def test_rejected_files_are_recorded_with_name_and_reason(
    spark, tmp_path, job, dataset, absent
):
    rejected = VersionedTable(spark, str(tmp_path))
    assert job(
        make_export_files(spark, dataset, "", "customer_id,Name\nC1,x"), rejected
    ).isEmpty()
    assert sorted(collect_tuples(rejected.read())) == [
        (1, "file-1.csv", "empty", ""),
        (2, "file-2.csv", "missing_columns", absent),
    ]


def test_write_and_read_round_trip_special_characters(spark, tmp_path):
    rng = random.Random(0)

    def random_field() -> str | None:
        return "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(6))) or None

    rows = [(random_field(), random_field(), random_field()) for _ in range(5000)]
    write_csv(
        make_df(spark, "a string, b string, c string", rows), str(tmp_path / "out")
    )
    df = read_csv(spark, str(tmp_path / "out"), source_order=True).orderBy(SOURCE_ORDER)
    assert collect_tuples(df, "a", "b", "c") == rows


def test_write_limits_records_per_file_and_both_readers_agree(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_RECORDS_PER_FILE", 4000)
    rng = random.Random(1)
    path = str(tmp_path / "out")
    tokens = [
        *SPECIAL_CHARACTERS,
        "\r\n",
        "\0",
        "\x85",
        "\u2028",
        BYTE_ORDER_MARK,
        "NA",
    ]
    fields = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(30_000)]
    rows = [
        *zip(fields[::2], fields[1::2]),
        (None, None),
        ('say "hi",\n' * 20_000, "long"),
    ]
    write_csv(
        make_df(spark, "a string, b string", rows).toDF("a", "b.c").coalesce(1), path
    )

    null_markers = ("", "NA", "#NA")
    expected = Counter(
        tuple(None if text in null_markers else text for text in row) for row in rows
    )
    for reader in (read_back_csv, read_csv):
        assert Counter(collect_tuples(reader(spark, path, ["b.c"]))) == expected
        with pytest.raises(MissingColumnsError, match="lacks the columns: d"):
            reader(spark, path, ["d"])
    assert len(read_back_csv(spark, path).inputFiles()) == 4


@pytest.mark.parametrize(
    "content",
    [
        'id,unit.cost\n007, NA\n"NA","x\ny"\n',
        '"id","unit.cost"\r\n007, NA\r\n\r\n"NA","x\ny"',
        f'{BYTE_ORDER_MARK}id,unit.cost\n007, NA\nNA,"x\ny"\n',
        f'{BYTE_ORDER_MARK}"id",unit.cost\n007, NA\n,"x\ny"\n',
    ],
)
def test_reads_fields_as_strings_and_null_markers_as_null(spark, tmp_path, content):
    df = read_csv(spark, write_csv_file(tmp_path, content), ["unit.cost", "id"])
    assert df.columns == ["id", "unit.cost"]
    assert collect_tuples(df) == [("007", " NA"), (None, "x\ny")]


def test_invalid_input_raises_specific_error_with_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(EmptyFileError, match=tmp_path.name):
        read_csv(spark, str(tmp_path))
    for content in ("", "\n\n"):
        with pytest.raises(EmptyFileError, match="table.csv"):
            read_csv(spark, write_csv_file(tmp_path, content))
    with pytest.raises(MissingColumnsError, match="table.csv lacks the columns: b, c"):
        read_csv(spark, write_csv_file(tmp_path, "a,B\n1,2\n"), ["a", "b", "c"])
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(IncompleteOutputError, match=tmp_path.name):
        read_csv(spark, str(tmp_path))


def test_header_only_file_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(read_csv(spark, write_csv_file(tmp_path, "a,b\n"), ["a"])) == []
    )


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,2\n", "first.csv")
    write_csv_file(tmp_path, "\nb,note,a\n4,x,3\n", "second.csv")
    write_csv_file(tmp_path, "", "third.csv")
    assert read_in_file_order(spark, str(tmp_path)) == [
        ("1", "2", None),
        ("3", "4", "x"),
    ]

    write_csv_file(tmp_path, "a,B\n5,6\n", "third.csv")
    with pytest.raises(MissingColumnsError, match="third.csv lacks the columns: b"):
        read_csv(spark, str(tmp_path), ["a", "b"])


def test_header_deduplication_renames_only_extra_columns(spark, tmp_path):
    df = read_csv(
        spark, write_csv_file(tmp_path, "Status,status,,status\n1,2,3,4\n"), ["status"]
    )
    assert df.first().asDict() == {
        "Status_2": "1",
        "status": "2",
        "_c2": "3",
        "status_3": "4",
    }


@pytest.mark.parametrize(
    "content, records",
    [
        ("id,status\r\nO1,done\nO2,done\n", [("O1", "done"), ("O2", "done")]),
        ("id,status\nO1,done\r\n\r\nO2,done\r\n", [("O1", "done"), ("O2", "done")]),
        ("id,status\n   \nO1,a\rb,surplus\n", [("   ", None), ("O1", "a\rb")]),
        ("id,status\nid,status\n", [("id", "status")]),
    ],
)
def test_small_files_large_files_and_directories_parse_consistently(
    spark, tmp_path, content, records
):
    padding_rows = [("O9", "x" * 1000)] * 10_000
    small_path = write_csv_file(tmp_path, content, "a.csv")
    large_path = write_csv_file(
        tmp_path, content + "".join(f"{a},{b}\n" for a, b in padding_rows), "b.csv"
    )
    assert read_in_file_order(spark, small_path) == records
    assert read_in_file_order(spark, large_path) == records + padding_rows
    assert read_in_file_order(spark, str(tmp_path)) == records + records + padding_rows


@pytest.mark.parametrize("split_bytes", [23, 150])
def test_quoted_fields_can_span_multiple_input_splits(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    long_field = '"' + "e\n" * 40 + '"'
    fields = [
        "x",
        'Rule 12"',
        '"a\nb"',
        '"\r\n\n"',
        '"""\n,"""',
        '"c,d"',
        '",\n"',
        long_field,
    ]
    records = [",".join(rng.choices(fields, k=2)) for _ in range(30)]
    content = '"first\ncolumn",b\n'
    content += "".join(text + rng.choice(["\n", "\r\n"]) for text in records)
    actual = read_in_file_order(
        session_with_split_size(spark, split_bytes), write_csv_file(tmp_path, content)
    )
    assert actual == list(map(tuple, csv.reader(io.StringIO(content, newline=""))))[1:]


def test_unclosed_quote_at_end_of_file_raises(spark, tmp_path):
    with pytest.raises(UnclosedQuoteError, match="table.csv"):
        read_csv(spark, write_csv_file(tmp_path, 'a,b\n1,"open\n2,x\n'))


def test_source_order_is_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    path = write_csv_file(tmp_path, "n\n" + "".join(f"{n}\n" for n in range(5000)))
    df = read_csv(session, path, source_order=True)
    assert df.select(F.spark_partition_id()).distinct().count() > 10
    assert collect_tuples(df.orderBy(SOURCE_ORDER), "n") == [
        (str(n),) for n in range(5000)
    ]


def test_ends_inside_quotes_flags_only_unclosed_quoted_fields(spark):
    complete_lines = ["", "a,b", 'Rule 12",b', '"a,""b""",c', '"",""', '"a"b"']
    unclosed_lines = ['"', 'a,"b', '"a""', '12","b', '"a","b,c']
    actual = evaluate(
        spark, ends_inside_quotes(F.col("x")), complete_lines + unclosed_lines
    )
    assert actual == [False] * len(complete_lines) + [True] * len(unclosed_lines)


@pytest.mark.parametrize("last_field", ["a, b", "a\nb"])
def test_large_file_is_partitioned_even_with_multiline_field(
    spark, tmp_path, last_field
):
    content = "n,text\n" + f"1,{'x' * 1000}\n" * 20_000 + f'2,"{last_field}"\n'
    df = read_csv(spark, write_csv_file(tmp_path, content))
    assert collect_tuples(df.filter("n <> '1'")) == [("2", last_field)]
    assert max(collect_tuples(df.groupBy(F.spark_partition_id()).count(), "count")) < (
        10_000,
    )
