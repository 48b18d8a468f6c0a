"""Tests that compare job output with hand-computed results on a small synthetic dataset."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.archives import ID_LAYOUT, make_core_files, layout, write_tables
from tests.support import assert_same_rows
from waveloom import Request
from waveloom.jobs.registry import discover_jobs
from waveloom.stats.weights import adjust_for_nonresponse

ANA = "000001010"
BEN = "000001020"
CY = "000002010"
DEE = "000001030"

FILES = {
    **make_core_files(
        2016,
        "H16A_R",
        f"{ID_LAYOUT} PA019 10-11 PA500 12 PA001 13 PA002 14",
        f"{ANA}601",
        f"{BEN}701",
        f"{CY}551",
    ),
    **make_core_files(
        2018,
        "H18A_R",
        f"{ID_LAYOUT} QA019 10-11 QA500 12-13 QA001 $ 14 QA003 15",
        f"{ANA}6209",
        f"{DEE}30NA",
        f"{CY}75 9",
    ),
    **make_core_files(
        2018,
        "H18P_R",
        f"{ID_LAYOUT} QP001 10 QP002 11 QP003 12-14",
        *(
            f"{ANA}11 10",
            f"{ANA}11 20",
            f"{CY}11 90",
            f"{DEE}11 40",
            f"{DEE}11999",
            f"{CY}21 50",
        ),
    ),
    **make_core_files(2018, "H18E_MC", "HHID $ 1-6", "000001"),
    "mail/mail2017/MAIL17_R.sas": layout(ID_LAYOUT),
    "mail/mail2017/MAIL17_R.da": [ANA, DEE],
}
EXPECTATION_ALIASES = {
    "p001": "own_or_rent_home",
    "p002": "home_value_change_fill",
    "p003": "rpr_home_value_change",
}
WIDE = {
    "hhidpn": [1010, 1020, 2010, 1234567010],
    "ragender": [1, 2, 1, 1],
    "raracem": [1, 2, None, 1],
    "r13iwstat": [1, 1, 1, 1],
    "r14iwstat": [1, 4, 1, 5],
    "r13wtresp": [10.0, 20.0, 30.0, 40.0],
    "r13agey_b": [60, 70, 55, 90],
    "r13shlt": [1, 1, 1, 5],
    "h13itot": [100.0, 100.0, 200.0, 0.0],
    "r13iwend": [date(2016, 5, 1), date(2016, 6, 1), date(2017, 1, 9), None],
    "s13racem": [2, 1, None, None],
    "s13hhidpn": [1020, None, 1234567010, 999010],
}

EXPECTED = {
    "balanced_panel": [
        ("000001", "010", ANA, 13, 1.0),
        ("000001", "010", ANA, 14, 9.0),
        ("000002", "010", CY, 13, 1.0),
        ("000002", "010", CY, 14, 9.0),
    ],
    "answer_drift": [("month", 2018, 2016, 2, 3, 1.0)],
    "longitudinal_conflicts": [(CY, 14, "birth_year", 1943.0, 13, 1961.0)],
    "home_value_expectations": [
        (14, 1.0, 1.0, 4, 3, 40.0, 30.0),
        (14, 2.0, 1.0, 1, 1, 50.0, 50.0),
    ],
    "layout_drift": [
        (2018, "h18a_r", "a001", "type_changed", 1, 1),
        (2018, "h18a_r", "a002", "removed", 1, None),
        (2018, "h18a_r", "a003", "added", None, 1),
        (2018, "h18a_r", "a500", "width_changed", 1, 2),
    ],
    "panel_level_files": [(2016, "r", 1, 3), (2017, "r", 1, 2), (2018, "r", 2, 9)],
    "section_savings": [(2016, 1, 0, 3, 0), (2017, 1, 1, 2, 2), (2018, 3, 1, 10, 6)],
    "unusual_spellings": [("09", 9.0, False, 1), ("NA", None, True, 1)],
    "person_register": [
        (ANA, 2016, 2018, 5),
        (BEN, 2016, 2016, 1),
        (CY, 2016, 2018, 4),
        (DEE, 2017, 2018, 4),
    ],
    "mail_alignment": [(2017, 13, 2, 1)],
    "key_crosswalk": [
        (1010, ANA, "000001", "010"),
        (1020, BEN, "000001", "020"),
        (2010, CY, "000002", "010"),
        (1234567010, "1234567010", "1234567", "010"),
    ],
    "fieldwork_calendar": [(13, 2016, 2, 0.0), (13, 2017, 1, 0.5)],
    "linked_households": [
        (1010, 1010, 2, 1),
        (1020, 1010, 2, 1),
        (2010, 2010, 2, 2),
        (1234567010, 2010, 2, 2),
    ],
    # Incomes 0, 100 and 200 have weight shares 0.4, 0.3 and 0.3, so the mean and mean absolute difference are both 90.
    "income_distribution": [(13, 4, 0.0, 0.0, 100.0, 200.0, 200.0, 0.5)],
    # The only nonrespondent's gender class has no respondents, so their weight (20) is redistributed across
    # all respondents (total weight 40). Deceased people are excluded.
    "nonresponse_weights": [
        (1010, 13, 10.0, 2 / 3, 15.0),
        (2010, 13, 30.0, 2 / 3, 45.0),
    ],
}


@pytest.fixture(scope="module")
def study(tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    pq.write_table(pa.table(WIDE), folder / "wide_core.parquet")
    labels = {
        "feature": ["raracem"],
        "label_code": pa.array([1], pa.int32()),
        "label_text": ["one"],
    }
    pq.write_table(pa.table(labels), folder / "value_labels.parquet")
    return write_tables(
        folder,
        FILES,
        {
            "batch": Request.of(EXPECTATION_ALIASES),
            "explore": Request.of({"a500": "month"}),
        },
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, study, name):
    assert_same_rows(discover_jobs()[name](spark, study), EXPECTED[name])


def test_household_changes_counts_added_and_removed_members(spark, study):
    changes_df = discover_jobs()["household_changes"](spark, study).filter("wave = 14")
    assert_same_rows(
        changes_df, [("000001", 14, 13, 2, 1, 1), ("000002", 14, 13, 1, 0, 0)]
    )


def test_time_invariant_feature_is_exported_in_separate_row(spark, study):
    exported_df = discover_jobs()["assemble_two_sources"](spark, study).filter(
        f"hhidpn = '{ANA}'"
    )
    expected = [
        (None, None, None, None, "one"),
        (None, 13, None, "2", None),
        ("000001", 14, 10.0, None, None),
        ("000001", 14, 20.0, None, None),
    ]
    assert_same_rows(
        exported_df.select(
            "hhid", "wave", "rpr_home_value_change", "sracem", "raracem"
        ),
        expected,
    )


def test_class_without_respondents_redistributes_weight_to_nearest_parent_class(spark):
    rows = [
        (1, "a", 1, 2.0, True),
        (1, "a", 1, 2.0, False),
        (1, "a", 2, 6.0, True),
        (1, "a", 3, 4.0, False),
    ]
    rows += [(1, "b", 1, 2.0, True), (1, None, 1, 5.0, False), (2, "a", 1, 7.0, False)]
    df = spark.createDataFrame(
        rows, "wave int, group string, kind int, weight double, responded boolean"
    )
    adjusted_df = adjust_for_nonresponse(df, "weight", df.responded, ["group", "kind"])
    expected = [("a", 1, 4.0 + 1 + 1), ("a", 2, 6.0 + 3 + 3), ("b", 1, 2.0 + 1)]
    assert_same_rows(adjusted_df.select("group", "kind", "adjusted_weight"), expected)
