"""Test lineage tracing from panel answers to source cells. All respondents and answers are synthetic."""

from pyspark.sql.functions import col, substring_index

from tests.archives import (
    ID_LAYOUT,
    REQUEST,
    make_core_files,
    write_archive_folder,
    write_tables,
)
from tests.support import assert_same_rows, capture_physical_plans
from waveloom import Request, open_archive
from waveloom.jobs.panels import core_panel
from waveloom.jobs.quality import trace_panel_answers
from waveloom.plans.panel import plan_files
from waveloom.plans.provenance import trace_answer_lineage

HOUSEHOLD_LAYOUT = "HHID $ 1-6 QPN_CS $ 7 QPN_FIN $ 8 QPN_FAM $ 9 QH004 10"


def test_lineage_includes_only_cells_used_in_panel(spark, tmp_path):
    section_a_lines = (
        "00000101007",
        "00000101007",
        "000001020 1",
        "000001020NA",
        "000001030",
        "000001    2",
        "000003    2",
    )
    files = {
        **make_core_files(2018, "H18A_R", f"{ID_LAYOUT} QH004 10-11", *section_a_lines),
        **make_core_files(
            2018,
            "H18P_R",
            f"{ID_LAYOUT} QH004 10",
            "0000010103",
            "0000010204",
            "000001",
            "000003   5",
        ),
        **make_core_files(
            2018,
            "H18H_H",
            HOUSEHOLD_LAYOUT,
            "0000012  6",
            "0000011  8",
            "000002   9",
            "000003   9",
            "         1",
        ),
    }
    lineage_df = trace_panel_answers(
        spark, write_tables(tmp_path, files), request=REQUEST
    ).filter("var_alias = 'tenure'")
    assert_same_rows(
        lineage_df.select(
            "hhid", "pn", substring_index("file_path", "/", -1), "cell_text"
        ),
        [
            *[("000001", "010", "H18A_R.da", "07")] * 2,
            ("000001", "020", "H18A_R.da", "1"),
            ("000001", "020", "H18P_R.da", "4"),
            ("000001", "030", "H18H_H.da", "8"),
            ("000001", None, "H18A_R.da", "2"),
            ("000001", None, "H18H_H.da", "8"),
            ("000002", None, "H18H_H.da", "9"),
            ("000003", None, "H18A_R.da", "2"),
            ("000003", None, "H18P_R.da", "5"),
            (None, None, "H18H_H.da", "1"),
        ],
    )


def test_decoded_source_cells_match_panel_values(spark, messy_data):
    keys = ["hhid", "pn", "wave"]
    panel = core_panel(spark, messy_data)
    numeric_columns = [name for name, dtype in panel.dtypes if dtype == "double"]
    lineage_df = trace_panel_answers(spark, messy_data).filter(
        col("var_alias").isin(numeric_columns)
    )
    assert_same_rows(
        lineage_df.select(
            *keys, "var_alias", col("cell_text").cast("double")
        ).distinct(),
        panel.unpivot(keys, numeric_columns, "var_alias", "value")
        .dropna(subset="value")
        .distinct(),
    )


def test_lineage_avoids_join_explosion_for_skewed_person_key(spark, tmp_path):
    lines = [f"000001010{value:5}" for value in range(32_000)]
    files = make_core_files(2018, "H18A_R", f"{ID_LAYOUT} QA500 10-14", *lines)
    files |= make_core_files(2018, "H18P_R", f"{ID_LAYOUT} QP014 10-14", *lines)
    assert trace_panel_answers(
        spark, write_archive_folder(tmp_path, files), request=REQUEST
    ).count() == 2 * len(lines)


def test_lineage_is_empty_when_no_file_matches_request(spark, sample_folder):
    assert (
        trace_panel_answers(
            spark, sample_folder, request=Request.of({"a999": "absent"})
        ).collect()
        == []
    )


def test_household_lines_are_selected_once_and_first_non_null_answer_is_used(
    spark, tmp_path
):
    files = {
        **make_core_files(2018, "H18A_R", f"{ID_LAYOUT} QA500 10", "0000010101"),
        **make_core_files(
            2018, "H18A_H", HOUSEHOLD_LAYOUT, "0000011  6", "0000021", "         1"
        ),
        **make_core_files(
            2018, "H18H_H", HOUSEHOLD_LAYOUT, "0000011  7", "0000021  8", "         2"
        ),
    }
    archive = open_archive(spark, write_tables(tmp_path, files))
    rows = []
    plan = plan_files(archive.files(), REQUEST, archive.study.household_priority)
    physical_plans = capture_physical_plans(
        spark, lambda: rows.extend(trace_answer_lineage(plan, archive).collect())
    )
    tenures = [
        (row.hhid, row.pn, row.cell_text) for row in rows if row.var_alias == "tenure"
    ]
    assert_same_rows(
        tenures,
        [
            ("000001", "010", "6"),
            ("000002", None, "8"),
            (None, None, "1"),
            (None, None, "2"),
        ],
    )
    assert "".join(physical_plans).count("partial_min(struct(") == 1
