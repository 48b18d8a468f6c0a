"""Tests for panel assembly, resuming from checkpoints, CSV export and the CLI."""

import csv
import io
import logging
import shutil
from dataclasses import replace
from itertools import product
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.archives import (
    ID_LAYOUT,
    REQUEST,
    SAMPLE,
    make_core_files,
    write_archive_folder,
)
from tests.support import assert_same_rows
from waveloom import (
    Assembly,
    AssemblySpec,
    Request,
    RequestError,
    WideSource,
    assemble,
    read_csv,
    write_csv,
)
from waveloom.cli import main
from waveloom.jobs import assemblies, maintenance, panels
from waveloom.settings import parse_spec

# Synthetic strings that are often corrupted by a CSV round trip.
EDGE_CASE_STRINGS = [
    "007",
    "NA",
    "null",
    "",
    None,
    " a ",
    'say "hi", \\"',
    "\\",
    "é 😀",
]
EDGE_CASE_STRINGS += ["a\rb", "a\r\nb", "x\ny", "#1", '"', "\t"]


@pytest.fixture(scope="module")
def spec(sample_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("wide")
    pd.DataFrame({"hhidpn": [3010, 77010], "r14agey_b": [71, 55]}).to_stata(
        folder / "core.dta", write_index=False
    )
    pd.DataFrame({"hhidpn": [3010], "h9ctots": [12345678.5]}).to_parquet(
        folder / "mail.parquet"
    )
    wide_core = WideSource(f"{folder}/core.dta", ("r*",))
    wide_mail = WideSource(f"{folder}/mail.parquet", ("h*ctots",))
    return AssemblySpec(
        sample_folder, REQUEST, wide_core, wide_mail, core_years=(2018,)
    )


def test_assembles_all_source_combinations(spark, spec, tmp_path):
    unrequested_source = WideSource(str(tmp_path / "does not exist"), ())
    for use_wide_core, use_wide_mail, use_mail in product([False, True], repeat=3):
        case_spec = replace(
            spec,
            wide_core=spec.wide_core if use_wide_core else unrequested_source,
            wide_mail=spec.wide_mail if use_wide_mail else None,
            request=REQUEST if use_mail else REQUEST.only("core", "legacy"),
        )
        panel_df = Assembly(spark, case_spec, str(tmp_path)).panel()
        assert [name in panel_df.columns for name in ("ragey_b", "hctots", "car")] == [
            use_wide_core,
            use_wide_mail,
            use_mail,
        ]
        assert panel_df.count() == 5 + use_wide_core + (
            3 if use_mail else use_wide_mail
        )


def test_restart_builds_only_incomplete_sources(spark, spec, tmp_path, caplog):
    work_dir = tmp_path / "work"
    Assembly(spark, spec, str(work_dir)).build_sources(
        ["core", "wide_core", "wide_mail"]
    )
    (incomplete_dir,) = work_dir.glob("wide_mail-*")
    (incomplete_dir / "_FINISHED").unlink()
    (incomplete_dir / "part-left-over.parquet").write_text("not finished")
    completed_files = set(work_dir.glob("core-*/*"))

    assert Assembly(spark, spec, str(work_dir)).build_sources() == ["wide_mail", "mail"]
    assert set(work_dir.glob("core-*/*")) == completed_files
    assert not Assembly(
        spark, replace(spec, core_years=(2004,)), str(work_dir)
    ).is_finished("core")

    with caplog.at_level(logging.INFO, "waveloom"):
        result = assemble(
            spark,
            spec,
            str(tmp_path),
            str(work_dir),
            single_file=True,
            sort_by=["hhidpn", "wave", "car"],
        )
    assert "core coverage: wave=14, hhid=5, pn=4, hhidpn=4, month=2" in caplog.text
    assert result.rows.count() == 9
    assert (tmp_path / "all_data.csv").read_text().splitlines()[:3] == [
        "hhid,pn,hhidpn,wave,month,lose_job,tenure,pn_fin,pn_fam,pn_cs,ragey_b,hctots,car",
        "000003,010,000003010,5,,,,,,,,,1.0",
        "000003,010,000003010,9,,,,,,,,12345678.5,1.0",
    ]


def test_assemble_downloads_exports_all_four_sources(spark, tmp_path):
    files = {
        path: content
        for path, content in SAMPLE.items()
        if "H18A_R" in path or "MAIL09_R" in path
    }
    folder = write_archive_folder(tmp_path / "data", files)
    releases = {
        "wide_core": {
            "hhidpn": [3010, 77010],
            "r14mstat": [1, 4],
            "r14agey_b": [71, 55],
            "h14itot": [900.5, None],
        },
        "wide_mail": {
            "hhidpn": [3010],
            **{f"h9{name}": [2.5] for name in ("ctots", "cdurs", "cndur", "ctotc")},
        },
    }
    for source, columns in releases.items():
        Path(folder, "stata", source).mkdir(parents=True)
        labels = (
            {"r14mstat": {1: "married, together"}, "r14agey_b": {55: "not a code"}}
            if "core" in source
            else None
        )
        pd.DataFrame(columns).to_stata(
            Path(folder, "stata", source, "1.dta"),
            write_index=False,
            value_labels=labels,
        )

    request = Request.of(core={"a500": "month"}, mail={"b1": "car"})
    assert (
        assemblies.assemble_downloads(
            spark, folder, request=request, output=str(tmp_path)
        ).count()
        == 6
    )
    lines = {
        line
        for part in (tmp_path / "all_data.csv").glob("part-*")
        for line in part.read_text().splitlines()
    }
    assert lines == {
        "hhid,pn,hhidpn,wave,month,rmstat,ragey_b,hitot,hctots,hcdurs,hcndur,hctotc,car",
        '000003,010,000003010,14,4.0,"married, together",71,900.5,,,,,',
        "000003,020,000003020,14,11.0,,,,,,,,",
        "010001,010,010001010,14,,,,,,,,,",
        ",,000077010,14,,4,55,,,,,,",
        "000003,010,000003010,9,,,,,2.5,2.5,2.5,2.5,5.0",
        "000003,010,000003010,9,,,,,2.5,2.5,2.5,2.5,1.0",
    }

    patterns = {"core_patterns": ["h*itot"], "mail_patterns": []}
    subset_df = assemblies.assemble_downloads(
        spark, folder, request=request, output=str(tmp_path), **patterns
    )
    assert (
        subset_df.columns == ["hhid", "pn", "hhidpn", "wave", "month", "hitot", "car"]
        and subset_df.count() == 6
    )


@pytest.fixture(scope="module")
def unlabelled_data(messy_data, tmp_path_factory):
    """Create a dataset with no value labels in either the label table or the Stata files."""
    folder = shutil.copytree(messy_data, tmp_path_factory.mktemp("unlabelled") / "data")
    pq.write_table(
        pq.read_table(folder / "value_labels.parquet")[:0],
        folder / "value_labels.parquet",
    )
    stata_buffer = io.BytesIO()
    pd.DataFrame(
        {"hhidpn": [3010], "r1mstat": [4], "r1agey_b": [55], "h1itot": [1.0]}
    ).to_stata(stata_buffer)
    files_pdf = pd.DataFrame(
        {
            "file_id": [1],
            "source_name": "wide_core",
            "file_bytes": stata_buffer.getvalue(),
        }
    )
    files_pdf.to_parquet(folder / "stata_files.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("job", "coded"),
    [
        (panels.wide_core_panel, ["rmstat"]),
        (panels.stata_panel, ["rmstat"]),
        (panels.join_release_panels, ["rmstat_earlier", "rmstat_current"]),
        (maintenance.upsert_wide_release, ["rmstat"]),
        (assemblies.assemble_two_sources, ["sracem", "raracem"]),
        (assemblies.assemble_four_sources, ["rmstat"]),
    ],
)
def test_coded_features_are_strings_when_labels_are_missing(
    spark, unlabelled_data, job, coded
):
    for values in zip(*job(spark, unlabelled_data).select(coded).collect()):
        assert any(values) and all(
            value.isdigit() for value in values if value is not None
        )


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trips_and_overwrites_existing_output(spark, tmp_path, single_file):
    path = str(tmp_path / "out.csv")
    rows = [(text, 0.1 * index) for index, text in enumerate(EDGE_CASE_STRINGS)]
    df = spark.createDataFrame([*rows, (None, None)], "t string, n double")
    write_csv(df.union(df), path, single_file)
    write_csv(df, path, single_file)
    assert_same_rows(read_csv(spark, path, df.schema), df)
    write_csv(df.limit(0), path, single_file)
    assert read_csv(spark, path, df.schema).count() == 0


def test_single_file_output_is_sorted_standard_csv(spark, tmp_path):
    df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_STRINGS))[::-1], "place int, text string"
    )
    write_csv(df, str(tmp_path / "out.csv"), single_file=True, sort_by=["place"])
    with open(tmp_path / "out.csv", newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["place", "text"],
            *([str(n), text or ""] for n, text in enumerate(EDGE_CASE_STRINGS)),
        ]


@pytest.mark.parametrize("name", ["thesis.txt", "part-00000.parquet", ".git", "_notes"])
def test_write_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    with pytest.raises(RequestError, match=name):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / name).exists()


def test_example_settings_include_all_four_sources():
    spec = parse_spec(
        (Path(__file__).parents[1] / "examples" / "assembly.toml").read_text()
    )
    assert spec.sources == ["core", "wide_core", "wide_mail", "mail"]


@pytest.mark.parametrize(
    "text",
    [
        "archive = ",
        "archive = 'a'",
        "archive = 'a'\ncolour = 1\n[request]",
        "[request]\ncore = 1",
    ],
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(RequestError):
        parse_spec(text)


def test_cli_subcommands(spark, sample_folder, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f"archive = '{sample_folder}'\ncore_years = [2004]\n[request.core]\na500 = 'month'"
    )
    assert (
        main(
            [
                "assemble",
                str(settings_path),
                str(tmp_path / "panel.csv"),
                "--single-file",
            ]
        )
        == 0
    )
    assert (
        tmp_path / "panel.csv"
    ).read_text() == "hhid,pn,hhidpn,wave,month\n000003,010,000003010,7,12.0\n"

    assert (
        main(
            [
                "run",
                "survey_manifest",
                sample_folder,
                "--save",
                str(tmp_path / "manifest"),
            ]
        )
        == 0
    )
    assert len(pd.read_parquet(tmp_path / "manifest")) == 12
    assert main(["run", "read_wave", sample_folder, "--set", "yaer=2018"]) == 1
    assert "no setting 'yaer'" in capsys.readouterr().err
    assert main(["jobs"]) == 0
    assert "assemble_four_sources" in capsys.readouterr().out


def test_cli_accepts_scalar_for_list_and_reports_malformed_number(
    spark, tmp_path, capsys
):
    files = make_core_files(
        2004,
        "H04A_R",
        f'{ID_LAYOUT} JA500 10-11; LABEL JA500 = "Interview month"',
        "0000030101O",
    )
    folder = write_archive_folder(tmp_path / "archive", files)
    assert main(["run", "codebook_search", folder, "--set", "terms=month"]) == 0
    assert "Interview month" in capsys.readouterr().out

    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f"archive = '{folder}'\ncore_years = [2004]\noptions.strict = true\nrequest.core.a500 = 'm'"
    )
    assert main(["assemble", str(settings_path), str(tmp_path)]) == 1
    assert "malformed number '1O' in field ja500" in capsys.readouterr().err
    assert not (tmp_path / "all_data.csv").exists()
