"""Tests the life table against hand-calculated results for a few synthetic respondents."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import assert_same_rows
from waveloom.jobs.longitudinal import life_table

# Gender, year of birth, and the interview status in 1992, 1994, 1996 and 1998.
PEOPLE = {
    "dies at 62, whatever follows": (1, 1932, 1, 5, 1, 1),
    "is lost at 64, after a gap": (1, 1932, 1, None, 4, 7),
    "joins at 61 and dies at 63": (1, 1933, 5, 1, 6, 6),
    "is seen once and never at risk": (1, 1932, 0, 0, 0, 1),
    "is never interviewed": (1, 1932, 4, 4, 5, 6),
    "has no gender": (None, 1932, 1, 1, 1, 1),
    "has no year of birth": (2, None, 1, 1, 1, 1),
    "is alone in a gender": (2, 1902, 0, 0, 1, 5),
}


def test_life_table_counts_respondents_at_risk_from_entry_to_exit(spark, tmp_path):
    columns = ["ragender", "rabyear", *(f"r{wave}iwstat" for wave in range(1, 5))]
    pq.write_table(
        pa.table(list(zip(*PEOPLE.values())), columns), tmp_path / "wide_core.parquet"
    )
    result_df = life_table(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "int",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
    ]
    assert_same_rows(
        result_df,
        [
            (1, 61, 2, 0, 0.0, 1.0),
            (1, 62, 3, 1, 1 / 3, 2 / 3),
            (1, 63, 2, 1, 0.5, 1 / 3),
            (1, 64, 1, 0, 0.0, 1 / 3),
            (2, 95, 1, 0, 0.0, 1.0),
            (2, 96, 1, 1, 1.0, 0.0),
        ],
    )
