"""Test panels built from a synthetic archive against manually computed expected rows."""

import re

import pytest

from tests.archives import (
    ID_LAYOUT,
    REQUEST,
    SAMPLE,
    make_core_files,
    write_archive_folder,
    write_tables,
)
from tests.support import (
    assert_matches_specification,
    assert_same_rows,
    capture_physical_plans,
    settings,
    run_specification,
)
from waveloom import (
    ArchiveError,
    ReadOptions,
    Request,
    RequestError,
    Study,
    core_panel,
    mail_panel,
    open_archive,
    read_wave,
)
from waveloom.jobs.registry import discover_jobs
from waveloom.operators.outer_join import MAX_GROUP_ROWS_SETTING
from waveloom.plans.panel import plan_survey
from waveloom.sources.tables import StudyData
from waveloom.study import FINANCIAL_FIRST

STRICT_OPTIONS = ReadOptions(strict=True)


@pytest.fixture
def archive(spark, sample_folder):
    return open_archive(spark, sample_folder)


def test_core_panel_covers_all_eras(archive, caplog):
    panel = core_panel(archive, REQUEST)
    assert_same_rows(
        panel.select("hhid", "hhidpn", "wave", "month", "lose_job", "tenure"),
        [
            ("000003", "000003010", 1, 7.0, None, None),
            ("000003", "000003020", 1, 5.0, None, None),
            ("000003", "000003010", 4, 2.0, None, None),
            ("000003", "000003010", 7, 12.0, None, None),
            ("000003", "000003010", 14, 4.0, 50.0, 1.0),
            ("000003", "000003020", 14, 11.0, None, 1.0),
            ("010001", "010001010", 14, None, None, 1.0),
            ("020002", "020002010", 14, None, 10.0, 2.0),
            ("030003", None, 14, None, None, 7.0),
        ],
    )
    assert "core/h98da/H98F_H.da is skipped" in caplog.text
    scanned_files = re.findall(
        r"(\w+)\.da\b",
        "".join(
            capture_physical_plans(archive.spark, lambda: core_panel(archive, REQUEST))
        ),
    )
    assert set(scanned_files) == {
        "HEALTH",
        "H98A_R",
        "H04A_R",
        "H18A_R",
        "H18P_R",
        "H18H_H",
    }


def test_household_priority_is_configurable(spark, sample_folder):
    archive = open_archive(
        spark, sample_folder, Study(household_priority=FINANCIAL_FIRST)
    )
    assert {
        row.tenure
        for row in read_wave(archive, REQUEST, 2018).collect()
        if row.hhid == "000003"
    } == {2.0}


def test_household_only_archive_with_uppercase_member_aliases(spark, tmp_path):
    files = {path: content for path, content in SAMPLE.items() if "H18H_H" in path}
    request = Request.of(
        {
            "H004": "own or rent",
            "pn_fin": "PN_FIN",
            "pn_fam": "PN_FAM",
            "pn_cs": "PN_CS",
        }
    )
    panel = core_panel(
        open_archive(spark, write_tables(tmp_path, files)), request, [2018]
    )
    assert sorted((row.pn, row["own or rent"]) for row in panel.collect()) == [
        (None, code) for code in (1, 1, 2, 7)
    ]


def test_mail_panel_deduplicates_but_read_wave_keeps_duplicates(archive):
    expected = [("000003010", 5, 1.0), ("000003010", 9, 1.0), ("000003010", 9, 5.0)]
    assert_same_rows(mail_panel(archive, REQUEST).drop("hhid", "pn"), expected)
    assert sorted(row.car for row in read_wave(archive, REQUEST, 2009).collect()) == [
        1,
        5,
        5,
    ]


def test_variable_is_cast_to_string_if_string_in_any_year(spark, tmp_path):
    files = {
        **make_core_files(2002, "H02B_R", f"{ID_LAYOUT} HB063 $ 10-12", "000003010 01"),
        **make_core_files(
            2004, "H04B_R", f"{ID_LAYOUT} JB063 10-12", "000003010.50", "0000030201e1"
        ),
    }
    panel = core_panel(
        open_archive(spark, write_tables(tmp_path, files)),
        Request.of({"b063": "state"}),
    )
    assert sorted(row.state for row in panel.collect()) == ["0.5", "01", "10"]


@pytest.mark.parametrize("years", [[1993], [2020], [2018, 2017], []])
def test_invalid_survey_years_are_rejected(archive, years):
    with pytest.raises(RequestError):
        core_panel(archive, REQUEST, years)


@pytest.mark.parametrize("alias", ["wave", "HHID", "a.b", "_x", ""])
def test_reserved_or_invalid_aliases_are_rejected(alias):
    with pytest.raises(RequestError):
        Request.of({"a500": alias})


def test_year_without_files_is_empty_or_raises_in_strict_mode(archive):
    assert read_wave(archive, REQUEST, 2010).collect() == []
    with pytest.raises(ArchiveError, match="2010"):
        core_panel(archive, REQUEST, [2010, 2018], STRICT_OPTIONS)


@pytest.mark.parametrize(
    ("files", "cause"),
    [
        (
            make_core_files(2016, "H16A_R", f"{ID_LAYOUT} PA500 10-11", "0000030101O"),
            "'1O' in field pa500 of core/h16da/H16A_R.da",
        ),
        (
            {"core/h16da/H16A_R.da": ["000003010"]},
            "H16A_R.da is wanted but unusable: missing_layout",
        ),
        (
            make_core_files(2016, "H16A_R", "PN 1"),
            "H16A_R.sas is wanted but unusable: invalid_layout",
        ),
        (make_core_files(2016, "H16A_R", ID_LAYOUT), r"nothing to read .* \[2016\]"),
    ],
)
def test_strict_mode_reports_error_cause(spark, tmp_path, files, cause):
    with pytest.raises(Exception, match=cause):
        read_wave(
            open_archive(spark, write_archive_folder(tmp_path, files)),
            REQUEST,
            2016,
            STRICT_OPTIONS,
        ).collect()


def test_strict_mode_ignores_malformed_data_outside_request(spark, tmp_path):
    files = {
        **make_core_files(
            2016, "H16A_R", f"{ID_LAYOUT} PA500 10 PA501 11", "0000030104?"
        ),
        "core/h16da/H16C_R.da": ["?"],
    }
    assert (
        read_wave(
            open_archive(spark, write_archive_folder(tmp_path, files)),
            REQUEST,
            2016,
            STRICT_OPTIONS,
        )
        .first()
        .month
        == 4
    )


@pytest.mark.parametrize(
    "name", ["core_panel", "assemble_core_only", "read_wave", "attach_household"]
)
def test_splitting_skewed_household_keys_preserves_results(spark, messy_data, name):
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 5}):
        assert_matches_specification(
            discover_jobs()[name](spark, messy_data), name, messy_data
        )


def test_duplicate_rows_do_not_cause_join_explosion(spark, tmp_path):
    files = {}
    for section in "ANP":
        files |= make_core_files(
            2018,
            f"H18{section}_R",
            f"{ID_LAYOUT} Q{section}1 10",
            *["0000000101"] * 20_000,
        )
    request = Request.of({"a1": "a", "n1": "n", "p1": "p"})
    panel = core_panel(
        open_archive(spark, write_tables(tmp_path, files)), request, [2018]
    )
    assert panel.collect() == [("000000", "010", "000000010", 14, 1.0, 1.0, 1.0)]


@pytest.mark.parametrize("aliases", [["race"], ["own_or_rent_home", "rmonth_survey"]])
def test_answers_and_person_waves_match_full_panel(spark, messy_data, aliases):
    data = StudyData(spark, messy_data)
    plan = plan_survey(data.archive, data.request("batch"), "core")
    person_rows = [
        row for row in run_specification("core_panel", messy_data) if row["hhidpn"]
    ]
    expected = {
        tuple(row[name] for name in ("hhidpn", "wave", *aliases)) for row in person_rows
    }
    assert_same_rows(plan.answers(data.archive, aliases), expected)
    assert_same_rows(
        plan.person_waves(data.archive).distinct(), {row[:2] for row in expected}
    )
