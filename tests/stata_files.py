"""Read Stata files with pandas to produce reference results for tests."""

import io
import re
from typing import Any

import pandas as pd
import pyarrow.parquet as pq


def _to_python_value(value: Any, labels: dict[int, str] | None) -> Any:
    if pd.isna(value):
        return None
    if labels is not None:
        return labels.get(value, str(int(value)))
    return value.to_pydatetime() if isinstance(value, pd.Timestamp) else value


def read_pandas_records(data_dir: str, source: str) -> list[dict[str, Any]]:
    """Return all records of a source with ``file_id`` and ``row_no``. Value labels are looked up by feature name."""
    records = []
    for file in pq.read_table(
        f"{data_dir}/stata_files.parquet", filters=[("source_name", "=", source)]
    ).to_pylist():
        with pd.read_stata(
            io.BytesIO(file["file_bytes"]), iterator=True, convert_categoricals=False
        ) as reader:
            stata_pdf, labels = reader.read(), reader.value_labels()
        for row_no, row in enumerate(stata_pdf.to_dict("records"), start=1):
            values = {
                name: _to_python_value(value, labels.get(re.sub(r"\d", "", name)))
                for name, value in row.items()
            }
            records.append({"file_id": file["file_id"], "row_no": row_no, **values})
    return records


def unpivot_records(
    records: list[dict[str, Any]], waves: range, templates: list[str]
) -> list[tuple]:
    """Return one panel row per record and wave. Column templates such as ``r{}mstat`` are formatted with the wave."""
    return [
        (
            f"{int(record['hhidpn']):09}",
            wave,
            *(record.get(template.format(wave)) for template in templates),
        )
        for record in records
        for wave in waves
    ]


def core_rows(records: list[dict[str, Any]]) -> list[tuple]:
    rows = unpivot_records(records, range(1, 13), ["r{}mstat", "r{}agey_b", "h{}itot"])
    return [
        (key, wave, marital_status, None if age is None else int(age), income)
        for key, wave, marital_status, age, income in rows
    ]
