"""Tests for reading a file in byte-range splits and quarantining malformed records. All values are synthetic."""

import csv
import gzip
import io
import json
import random
from datetime import date

import pytest
from pyspark.errors import PySparkException

from careloom.plans import loading, staging
from careloom.sources import records
from careloom.sources.delimited import REJECTION_COLUMN, Dialect, read_text_columns
from careloom.sources.warehouse import Warehouse
from tests.support import to_multiset, measured, settings
from tests.test_loading import SEPARATE_FILES, deliver


def split_size_settings(split_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }


def make_edge_case_rows(seed: int, count: int) -> list[list[str]]:
    """Generate rows with embedded quotes and line breaks. Some fields resemble whole records or span several splits."""
    rng = random.Random(seed)
    tokens = [
        "a",
        "é🙂",
        " ",
        ",",
        ";",
        '"',
        "'",
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\\",
        "\n1,2,3\n",
        '\n"x",,"z"\n',
    ]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3)]
        for _ in range(count)
    ]
    rows[count // 2][1] = "no quote in this line\n" * 80
    return [*rows, ["a", "b", "c"]]


def to_csv_bytes(rows: list[list[str]], **options) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **options).writerows([["a", "b", "c"], *rows])
    return buffer.getvalue().encode()


def expected(rows: list[list[str]]):
    return to_multiset([field or None for field in row] for row in rows)


@pytest.mark.parametrize(
    "dialect, options",
    [
        (Dialect(), {"lineterminator": "\r\n"}),
        (Dialect(), {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}),
        (Dialect(), {"lineterminator": "\r", "quoting": csv.QUOTE_ALL}),
        (Dialect(";", "'"), {"delimiter": ";", "quotechar": "'"}),
    ],
)
def test_file_with_multiline_fields_is_read_in_parallel(
    spark, tmp_path, dialect, options
):
    rows = make_edge_case_rows(len(options), 400)
    (tmp_path / "one.csv").write_bytes(to_csv_bytes(rows, **options))
    with settings(spark, split_size_settings(500)):
        df = read_text_columns(spark, str(tmp_path / "one.csv"), dialect)
    # Execute with different settings from those used for planning, as can happen after executor loss.
    actual_rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert to_multiset(row[:3] for row in actual_rows) == expected(rows)
    assert len({row.task for row in actual_rows}) > 20


def test_reads_directory_with_compressed_empty_and_header_only_files(spark, tmp_path):
    rows_by_file = [make_edge_case_rows(seed, 30) for seed in range(3)]
    (tmp_path / "1.csv").write_bytes(
        b"\xef\xbb\xbf" + to_csv_bytes(rows_by_file[0]).rstrip()
    )
    (tmp_path / "2.csv").write_bytes(
        to_csv_bytes(rows_by_file[1], quoting=csv.QUOTE_ALL) + b"\r\n\n"
    )
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(to_csv_bytes(rows_by_file[2])))
    (tmp_path / "4.csv").write_bytes(b"")
    (tmp_path / "5.csv").write_bytes(b"A,B,C")
    with settings(spark, split_size_settings(1500)):
        assert to_multiset(read_text_columns(spark, str(tmp_path))) == expected(
            sum(rows_by_file, [])
        )
    (tmp_path / "6.csv").write_bytes(b"a,c,b\n1,2,3\n")
    with pytest.raises(ValueError, match="6.csv has another header"):
        read_text_columns(spark, str(tmp_path))


def test_cr_line_terminator_is_detected_from_first_header(spark, tmp_path):
    rows_by_file = [make_edge_case_rows(seed, 30) for seed in range(2)]
    options = {"quoting": csv.QUOTE_ALL}
    (tmp_path / "1.csv.gz").write_bytes(b"")
    (tmp_path / "2 of 3.csv.gz").write_bytes(
        gzip.compress(
            to_csv_bytes(rows_by_file[0], lineterminator="\r", **options) + b"\r"
        )
    )
    (tmp_path / "3.csv").write_bytes(
        to_csv_bytes(rows_by_file[1], lineterminator="\r\n", **options)
    )
    with settings(spark, split_size_settings(1500)):
        assert to_multiset(read_text_columns(spark, str(tmp_path))) == expected(
            sum(rows_by_file, [])
        )


def test_single_line_records_require_no_shuffle(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(to_csv_bytes([["1", 'say "2"', "3,4"]] * 1000))
    with settings(spark, split_size_settings(4000)):
        df = read_text_columns(spark, str(tmp_path / "plain.csv"))
    with measured(spark, tmp_path / "log") as metrics:
        assert to_multiset(df) == {("1", 'say "2"', "3,4"): 1000}
    assert metrics.rows_shuffled == 0


def test_sparse_multiline_records_require_minimal_shuffle(spark, tmp_path):
    rows = [
        [str(i), 'one\n"two"\n\nthree' if i % 400 == 7 else "a,b", "c"]
        for i in range(2000)
    ]
    (tmp_path / "quoted.csv").write_bytes(to_csv_bytes(rows, quoting=csv.QUOTE_ALL))
    with settings(spark, split_size_settings(8000)):
        df = read_text_columns(spark, str(tmp_path / "quoted.csv"))
    with measured(spark, tmp_path / "log") as metrics:
        assert to_multiset(df) == expected(rows)
    assert metrics.rows_shuffled < 100


@pytest.mark.parametrize("size", [7, 1 << 20])
def test_malformed_records_are_preserved_verbatim_without_affecting_valid_rows(
    spark, tmp_path, size
):
    lines = [
        "a,b",
        "1,Smith, John",
        '2,5" long',
        '3,"half"quoted',
        "4",
        '5,"two\nlines",\r',
        ",",
        '6,"never\nclosed',
    ]
    (tmp_path / "rows.csv").write_bytes("\n".join(lines).encode())
    with settings(spark, split_size_settings(size)):
        df = read_text_columns(spark, str(tmp_path / "rows.csv"), keep_rejected=True)
    assert to_multiset(
        df.select("a", "b", f"{REJECTION_COLUMN}.*").drop("file")
    ) == to_multiset(
        [
            *(
                (*fields, None, None, None)
                for fields in [("2", '5" long'), ("3", '"half"quoted'), (None, None)]
            ),
            (None, None, "too_many_cells", 3, lines[1]),
            (None, None, "too_few_cells", 1, lines[4]),
            (None, None, "too_many_cells", 3, lines[5]),
            (None, None, "unclosed_quote", 2, lines[7]),
        ]
    )


def test_unclosed_quote_raises_when_record_exceeds_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "_MOST_RECORD_BYTES", 1000)
    (tmp_path / "rows.csv").write_text('a,b\n1,"open\n' + "2,next\n" * 1000)
    with settings(spark, split_size_settings(500)):
        with pytest.raises(ValueError, match="between bytes 0 and 500"):
            read_text_columns(spark, str(tmp_path / "rows.csv"))
        single_line_df = read_text_columns(
            spark,
            str(tmp_path / "rows.csv"),
            Dialect(multiline=False),
            keep_rejected=True,
        )
    assert to_multiset(single_line_df.select("b", f"{REJECTION_COLUMN}.reason")) == {
        ("next", None): 1000,
        (None, "unclosed_quote"): 1,
    }


def test_record_with_extra_field_fails_staging_but_is_quarantined_on_load(
    spark, tmp_path
):
    malformed_files = {
        "patients": "Id,LAST\np1,Smith, John\np2,Lee\n",
        "devices": "START,PATIENT,CODE,UDI\n2020-01-02\n",
    }
    source = deliver(tmp_path / "export", SEPARATE_FILES | malformed_files)
    target = tmp_path / "loaded"
    with pytest.raises(PySparkException, match="patients.csv has a malformed record"):
        staging.stage_patients(spark, source).select("patient_id").collect()
    with pytest.warns(UserWarning, match="1 records were set aside"):
        loading.load_raw_export(spark, source, target=str(target))
    warehouse = Warehouse(spark, str(target))
    assert to_multiset(
        warehouse.read("patients").select("id", "last_name")
    ) == to_multiset([("p2", "Lee")])
    (rejected,) = warehouse.read("rejected_patients").collect()
    assert rejected[1:] == (
        "too_many_cells",
        3,
        "p1,Smith, John",
    ) and rejected.file.endswith("export/patients.csv")
    report = json.loads((target / "reports/load.json").read_text())
    assert report["patient_records"] == {
        "loaded": 4,
        "rejected": 1,
        "reasons": {"too_few_cells": 1},
    }

    loading.load_raw_export(
        spark, deliver(tmp_path / "corrected", SEPARATE_FILES), target=str(target)
    )
    assert Warehouse(spark, str(target)).names("rejected_") == []


def test_load_with_quarantine_supports_custom_tables(spark, tmp_path):
    (tmp_path / "visits.txt").write_text(
        "size|seen_date|remark\n'1'|2020-01-02|'a|b'\nbig||\n1|2|3|4\n"
    )
    options = {
        "columns": "seen_date size:int",
        "separator": "|",
        "quote": "'",
        "target": str(tmp_path / "loaded"),
    }
    for _ in range(2):
        with pytest.warns(UserWarning, match="rejected_visits"):
            result_df = loading.load_with_quarantine(
                spark, str(tmp_path / "visits.txt"), table="visits", **options
            )
    assert to_multiset(result_df) == to_multiset(
        [
            ("loaded", 3, None, date(2020, 1, 2), 1, "a|b"),
            ("loaded", 3, None, None, None, None),
            ("too_many_cells", 4, "1|2|3|4", None, None, None),
        ]
    )
    assert Warehouse(spark, options["target"]).names() == ["rejected_visits", "visits"]
    with pytest.raises(ValueError, match="give its columns"):
        loading.load_with_quarantine(
            spark, str(tmp_path / "visits.txt"), table="visits"
        )
