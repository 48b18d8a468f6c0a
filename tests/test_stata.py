"""Test the Stata reader, using pandas to write input files and as a reference reader."""

import struct
from collections import Counter
from datetime import date, datetime
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id, substring

from tests.stata_files import core_rows, unpivot_records, read_pandas_records
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    count_rows_per_partition,
    run_specification,
)
from waveloom import RequestError, StataFiles, StataFormatError, stata_panel
from waveloom.jobs import assemblies, catalog, extracts, maintenance, panels
from waveloom.jobs.specifications import build_specification_sql
from waveloom.sources.dta import DtaFile
from waveloom.sources.tables import StudyData

PEOPLE = pd.DataFrame(
    {
        "hhidpn": np.array([3010, 3020, 10001010], "int32"),
        "state": np.array([1, 9, -3], "int8"),
        "age": np.array([50, 32740, -32767], "int16"),
        "height": np.array([1.5, np.nan, -2], "float32"),
        "income": [1e300, 0.25, np.nan],
        "born": pd.to_datetime(["1931-02-03", None, "1960-01-01"]),
        "seen": pd.to_datetime(
            ["1959-12-31 23:59:59.250", "2014-03-30 02:30:00.000", None]
        ),
        "town": ["Åé", "", "b c "],
        "note": ["x" * 240, "", "x" * 240],
    }
)


@pytest.mark.parametrize("version", [114, 117, 118, 119])
@pytest.mark.parametrize("byteorder", ["little", "big"])
def test_reads_all_format_versions_and_byte_orders(spark, tmp_path, version, byteorder):
    # pandas writes long strings (strL) in the wrong byte order in big-endian files, so that case is tested separately.
    strl_options = (
        {"convert_strl": ["note"]} if version >= 117 and byteorder == "little" else {}
    )
    PEOPLE.to_stata(
        tmp_path / "people.dta",
        write_index=False,
        version=version,
        byteorder=byteorder,
        convert_dates={"born": "td", "seen": "tc"},
        value_labels={"state": {1: "fiancé", -3: "other"}},
        **strl_options,
    )
    df = StataFiles.at(spark, str(tmp_path)).read().drop("source_file")
    expected_types = [
        "bigint",
        "int",
        "string",
        "smallint",
        "float",
        "double",
        "date",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert df.dtypes == list(zip(["row_no", *PEOPLE], expected_types))
    before_epoch = datetime(1959, 12, 31, 23, 59, 59, 250_000)
    assert sorted(df.collect()) == [
        (
            1,
            3010,
            "fiancé",
            50,
            1.5,
            1e300,
            date(1931, 2, 3),
            before_epoch,
            "Åé",
            "x" * 240,
        ),
        (2, 3020, "9", 32740, None, 0.25, None, datetime(2014, 3, 30, 2, 30), "", ""),
        (
            3,
            10001010,
            "other",
            -32767,
            -2.0,
            None,
            date(1960, 1, 1),
            None,
            "b c ",
            "x" * 240,
        ),
    ]


@pytest.mark.parametrize(("version", "variable_bytes"), [(117, 4), (118, 2), (119, 3)])
def test_long_strings_in_big_endian_files(spark, tmp_path, version, variable_bytes):
    path = tmp_path / "notes.dta"
    notes_pdf = pd.DataFrame({"note": ["one", "two"]})
    notes_pdf.to_stata(
        path, write_index=False, version=version, byteorder="big", convert_strl=["note"]
    )
    text_by_row = {1: "oné" if version == 117 else "né", 2: "two"}
    encoding, row_bytes = ("latin-1", 4) if version == 117 else ("utf-8", 8)
    variable_id = (1).to_bytes(4)
    type_and_length = b"\x82" + (4).to_bytes(4)
    sections = {
        b"<data>": [
            (1).to_bytes(variable_bytes) + row.to_bytes(8 - variable_bytes)
            for row in text_by_row
        ],
        b"<strls>": [
            b"GSO"
            + variable_id
            + row.to_bytes(row_bytes)
            + type_and_length
            + f"{text}\0".encode(encoding)
            for row, text in text_by_row.items()
        ],
    }
    for tag, entries in sections.items():
        head, _, rest = path.read_bytes().partition(tag)
        path.write_bytes(
            head + tag + b"".join(entries) + rest[sum(map(len, entries)) :]
        )
    assert (
        dict(StataFiles.at(spark, str(path)).read().drop("source_file").collect())
        == text_by_row
    )


def test_extended_missing_codes_and_bytes_after_null_terminator(spark, tmp_path):
    path = tmp_path / "codes.dta"
    PEOPLE[["state", "age", "hhidpn", "height", "income", "town"]].to_stata(
        path, write_index=False, byteorder="little"
    )
    record_struct = struct.Struct("<bhifd4s")
    # Missing codes . and .z and large valid values for each type, with garbage bytes after the string terminators.
    records = [
        (101, 32741, 2147483621, 2.0**127, 2.0**1023, b"a\0xy"),
        (
            127,
            32767,
            2147483647,
            2.0**127 * (1 + 26 / 4096),
            2.0**1023 * (1 + 26 / 4096),
            b"\0xyz",
        ),
        (100, 32740, 2147483620, 2.0**126, 2.0**1022, b"full"),
    ]
    header = path.read_bytes()[1 : -3 * record_struct.size]
    path.write_bytes(
        bytes([115])
        + header
        + b"".join(record_struct.pack(*values) for values in records)
    )
    actual = [
        tuple(row)[1:]
        for row in sorted(
            StataFiles.at(spark, str(path)).read().drop("source_file").collect()
        )
    ]
    assert actual == [(*[None] * 5, "a"), (*[None] * 5, ""), (*records[2][:5], "full")]


def test_weekly_to_yearly_date_formats_match_pandas(spark, tmp_path):
    formats = {name: name for name in ("tw", "tm", "tq", "th", "ty")}
    pd.DataFrame(dict.fromkeys(formats, pd.to_datetime(["1959-11-20"]))).to_stata(
        tmp_path / "dates.dta", write_index=False, convert_dates=formats
    )
    expected = [value.date() for value in pd.read_stata(tmp_path / "dates.dta").iloc[0]]
    assert list(StataFiles.at(spark, str(tmp_path)).read().first())[2:] == expected


def test_single_file_is_split_across_partitions(spark, tmp_path):
    person_ids = np.arange(5000, dtype="int32")
    pdf = pd.DataFrame(
        {
            "hhidpn": person_ids,
            "note": [f"note {person_id % 70}" for person_id in person_ids],
        }
    )
    pdf.to_stata(
        tmp_path / "large one.dta",
        write_index=False,
        version=118,
        convert_strl=["note"],
    )
    files = StataFiles.at(spark, str(tmp_path), split_bytes=5003)
    rows_per_partition = (
        files.read(["hhidpn"]).groupBy(spark_partition_id()).count().collect()
    )
    assert len(rows_per_partition) > 4
    assert_same_rows(
        files.read().drop("source_file"),
        [(person_id + 1, person_id, note) for person_id, note in pdf.values],
    )


def test_file_stored_in_table_is_split_across_partitions(spark, medium_data):
    df = StudyData(spark, medium_data).stata("wide_core").read(["hhidpn"])
    partition_counts_df = (
        df.select("source_file", spark_partition_id())
        .distinct()
        .groupBy("source_file")
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) > 1


def test_long_strings_are_read_in_blocks(tmp_path):
    notes = [f"note {i}" for i in range(20_000)]
    pd.DataFrame({"note": notes}).to_stata(
        tmp_path / "notes.dta", version=118, convert_strl=["note"]
    )
    source = Mock(wraps=pa.BufferReader((tmp_path / "notes.dta").read_bytes()))
    dta_file, size = DtaFile(source), source.size()
    source.reset_mock()
    splits = [
        dta_file.long_strings(start, start + 200_000)
        for start in range(0, size, 200_000)
    ]
    assert [
        text.decode()
        for split in splits
        for batch in split
        for _, text, _, _ in batch
        if text
    ] == notes
    assert source.read_at.call_count <= 2 * len(splits)


def test_multiple_long_string_columns_with_embedded_or_corrupt_gso_headers(
    spark, tmp_path
):
    # Embed a fake GSO entry for the first row in another row's string; it must not be parsed as a real entry.
    fake_entry = "GSO" + struct.pack("<IQBI", 2, 1, 130, 5).decode("latin-1") + "fake!"
    pdf = pd.DataFrame(
        {
            "id": [1, 2, 3],
            "first": ["real", "x" * 3000 + fake_entry, ""],
            "second": ["", "real", "last"],
        }
    )
    pdf.to_stata(
        tmp_path / "notes.dta",
        write_index=False,
        version=118,
        convert_strl=["first", "second"],
    )
    file_bytes = (
        (tmp_path / "notes.dta")
        .read_bytes()
        .replace(b"x" + fake_entry.encode(), b"xx" + fake_entry.encode("latin-1"))
    )
    (tmp_path / "notes.dta").write_bytes(file_bytes)
    df = StataFiles.at(spark, str(tmp_path), split_bytes=500).read()
    expected = [(1, "real", ""), (2, "xxxx", "real"), (3, "", "last")]
    assert_same_rows(df.select("id", substring("first", 1, 4), "second"), expected)

    (tmp_path / "notes.dta").write_bytes(
        file_bytes.replace(b"<strls>GSO", b"<strls>???")
    )
    with pytest.raises(StataFormatError, match="damaged in .*notes.dta"):
        StataFiles.at(spark, str(tmp_path)).read()


def test_files_are_unioned_by_variable_name(spark, tmp_path):
    first_pdf = pd.DataFrame(
        {"hhidpn": np.array([10, 10], "int32"), "r1mstat": np.array([1, 1], "int8")}
    )
    second_pdf = pd.DataFrame(
        {"r2mstat": [3.0], "r1mstat": [1.0], "hhidpn": [4999227010.0]}
    )
    first_pdf.to_stata(
        tmp_path / "1.dta", write_index=False, value_labels={"r1mstat": {1: "married"}}
    )
    second_pdf.to_stata(tmp_path / "2.DTA", write_index=False, version=118)
    second_pdf[:0].to_stata(tmp_path / "3.dta", write_index=False)
    (tmp_path / "readme.txt").write_text("not data")
    files = StataFiles.at(spark, str(tmp_path))
    duplicate_rows = [("000000010", 1, "married"), ("000000010", 2, None)] * 2
    assert_same_rows(
        stata_panel(files, ["r*mstat"]),
        [*duplicate_rows, ("4999227010", 1, "1"), ("4999227010", 2, "3")],
    )
    assert [row.r1mstat for row in files.read(["r1mstat"], labels=False).collect()] == [
        1.0
    ] * 3
    with pytest.raises(RequestError):
        stata_panel(files, ["x*"])


def test_format_error_lists_truncated_and_unsupported_files(spark, tmp_path):
    for version in (114, 118):
        people_pdf = PEOPLE[["hhidpn", "state"]]
        people_pdf.to_stata(
            tmp_path / "sound.dta", version=version, value_labels={"state": {1: "one"}}
        )
        file_bytes = (tmp_path / "sound.dta").read_bytes()
        for length in (40, len(file_bytes) - 70, len(file_bytes) - 1):
            (tmp_path / f"cut-{version}-{length}.dta").write_bytes(file_bytes[:length])
    (tmp_path / "future.dta").write_bytes(file_bytes.replace(b">118<", b">121<"))
    (tmp_path / "empty.dta").write_bytes(b"")
    with pytest.raises(StataFormatError) as exc_info:
        StataFiles.at(spark, str(tmp_path)).read()
    assert "future.dta: unsupported format 121" in str(exc_info.value)
    assert str(exc_info.value).count(".dta: the file is cut off") == 7
    assert "sound.dta" not in str(exc_info.value)


def test_records_and_panel_match_pandas(spark, medium_data):
    records = read_pandas_records(medium_data, "wide_core")
    actual_df = extracts.read_stata(spark, medium_data)
    expected_records = (
        {**record, "rabdate": record.get("rabdate") and record["rabdate"].date()}
        for record in records
    )
    assert sorted(actual_df.collect()) == sorted(
        tuple(map(record.get, actual_df.columns)) for record in expected_records
    )
    assert_same_rows(panels.stata_panel(spark, medium_data), core_rows(records))


def test_codebook_counts_match_pandas(spark, medium_data):
    expected, variable_files = Counter(), set()
    for source in ("wide_core", "wide_mail"):
        for record in read_pandas_records(medium_data, source):
            for name, value in list(record.items())[2:]:
                variable_files.add((source, name, record["file_id"]))
                expected[source, name, "record_count"] += 1
                expected[source, name, "missing_count"] += value in (None, "")
                is_label = (
                    name != "ranote" and isinstance(value, str) and not value.isdigit()
                )
                expected[source, name, "labelled_count"] += is_label
    expected.update((source, name, "file_count") for source, name, _ in variable_files)
    rows = catalog.stata_codebook(spark, medium_data).collect()
    actual = Counter()
    for row in rows:
        actual.update(
            {
                (row.source_name, row.variable, name): row[name]
                for name in row.__fields__[3:]
            }
        )
    assert actual == expected
    assert {
        row.storage_type for row in rows if row.variable in ("hhidpn", "ranote")
    } == {"long", "double", "string"}


def test_releases_are_compared_and_upserted_by_key(spark, medium_data):
    earlier = {
        row[:2]: row[2:]
        for row in core_rows(read_pandas_records(medium_data, "wide_core"))
    }
    current_rows = (
        tuple(row.values()) for row in run_specification("wide_core_panel", medium_data)
    )
    current = {row[:2]: row[2:] for row in current_rows}
    expected_diff, expected_upsert = [], []
    for key in earlier | current:
        old, new = earlier.get(key), current.get(key)
        status_index = (
            0 if old is None else 1 if new is None else 2 if old == new else 3
        )
        pairs = zip(old or [None] * 3, new or [None] * 3)
        expected_diff.append(
            (
                *key,
                *sum(pairs, ()),
                ("current_only", "earlier_only", "same", "revised")[status_index],
            )
        )
        expected_upsert.append(
            (
                *key,
                *(new or old),
                ("inserted", "kept", "unchanged", "updated")[status_index],
            )
        )
    assert_same_rows(panels.join_release_panels(spark, medium_data), expected_diff)
    assert_same_rows(
        maintenance.upsert_wide_release(spark, medium_data), expected_upsert
    )


def test_stage_coverage_matches_duckdb_join_counts(spark, messy_data):
    spending_columns = ["hctots", "hcdurs", "hcndur", "hctotc"]
    templates = [f"h{{}}{name[1:]}" for name in spending_columns]
    mail_rows = unpivot_records(
        read_pandas_records(messy_data, "wide_mail"), range(5, 13), templates
    )
    panel_rows = core_rows(read_pandas_records(messy_data, "wide_core"))
    sources = ["core", "stata_core", "stata_mail", "mail"]
    expected = []
    with connect_duckdb(messy_data) as conn:
        core_from_clause = (
            f"FROM ({build_specification_sql('explore_panel')}) WHERE wave < 14"
        )
        conn.execute(
            f"CREATE TABLE core AS SELECT * EXCLUDE (hhid, pn) {core_from_clause}"
        )
        conn.execute(
            f"CREATE TABLE mail AS SELECT * EXCLUDE (hhid, pn) FROM ({build_specification_sql('mail_panel')})"
        )
        conn.register(
            "stata_core",
            pd.DataFrame(
                panel_rows, columns=["hhidpn", "wave", "rmstat", "ragey_b", "hitot"]
            ),
        )
        conn.register(
            "stata_mail",
            pd.DataFrame(mail_rows, columns=["hhidpn", "wave", *spending_columns]),
        )
        stages = {source: source for source in sources}
        for source_count in (2, 3, 4):
            joins = (
                f" FULL JOIN {name} USING (hhidpn, wave)"
                for name in sources[1:source_count]
            )
            stages[f"join{source_count}"] = "core" + "".join(joins)
        for stage, table_expr in stages.items():
            counts_sql = f"SELECT wave, count(COLUMNS(* EXCLUDE (wave))) FROM (FROM {table_expr}) GROUP BY wave"
            unpivoted = conn.sql(f"UNPIVOT ({counts_sql}) ON COLUMNS(* EXCLUDE (wave))")
            expected += [(stage, *row) for row in unpivoted.fetchall()]
    assert_same_rows(assemblies.assemble_stage_coverage(spark, messy_data), expected)


def test_partitions_are_balanced_when_file_sizes_are_skewed(spark, tmp_path):
    for file_index, row_count in enumerate([200_000, *[1] * 200]):
        pd.DataFrame({"hhidpn": np.arange(row_count, dtype=float)}).to_stata(
            tmp_path / f"{file_index}.dta", write_index=False
        )
    rows_per_partition = count_rows_per_partition(
        StataFiles.at(spark, str(tmp_path)).read()
    )
    assert sum(rows_per_partition) == 200_200
    assert (
        max(rows_per_partition)
        < 1.5 * sum(rows_per_partition) / spark.sparkContext.defaultParallelism
    )
