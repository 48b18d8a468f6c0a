"""Builders for small test archives. All respondents, responses and malformed lines are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from waveloom import Request

Files = Mapping[str, str | Sequence[str] | None]

LINE_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "file_path": pa.string(),
        "line_text": pa.string(),
        "received_at": pa.timestamp("us"),
    }
)
ID_LAYOUT = "HHID $ 1-6 PN $ 7-9"
MEMBER_ALIASES = {"pn_fin": "pn_fin", "pn_fam": "pn_fam", "pn_cs": "pn_cs"}


def layout(entries: str) -> str:
    return f"DATA X;\nINPUT\n{entries}\n;\nRUN;\n"


def make_core_files(year: int, stem: str, entries: str, *lines: str) -> Files:
    dir_prefix = f"core/h{year % 100:02}"
    return {
        f"{dir_prefix}sas/{stem}.sas": layout(entries),
        f"{dir_prefix}da/{stem}.da": lines,
    }


REQUEST = Request.of(
    core={"a500": "month", "p014": "lose_job", "h004": "tenure", **MEMBER_ALIASES},
    legacy={"f704": "month", "v128": "month", "v999": "month"},
    mail={"b1": "car"},
)

SAMPLE: Files = {
    **make_core_files(
        2018,
        "H18A_R",
        f"{ID_LAYOUT} QA500 10-11 QA019 12-14",
        "000003010 4 71",
        "00000302011 68",
        "010001010   80",
    ),
    **make_core_files(
        2018, "H18P_R", f"{ID_LAYOUT} QP014 10-12", "000003010 50", "020002010 10"
    ),
    **make_core_files(
        2018,
        "H18H_H",
        "HHID $ 1-6 QPN_CS $ 7-9 QPN_FIN $ 10-12 QPN_FAM $ 13-15 QH004 16",
        "0000030100200201",
        "0000030200100102",
        "010001010   0103",
        "010001010020   1",
        "0200020100100102",
        "0200020100100101",
        "030003010      7",
    ),
    **make_core_files(2018, "H18C_R", f"{ID_LAYOUT} QC001 10", "9999990101"),
    **make_core_files(2018, "H18A_H", "HHID $ 1-6 QA100 7", "9999991"),
    **make_core_files(2018, "H18E_MC", "HHID $ 1-6 QE001 7", "9999991"),
    **make_core_files(2004, "H04A_R", "JA500 1-2 HHID $ 3-8 PN $ 9-11", "12000003010"),
    **make_core_files(1998, "H98A_R", f"{ID_LAYOUT} F704 10-11", "000003010 2"),
    **make_core_files(1998, "H98F_H", "HHID $ 1-6 F100 7", "0000031"),
    **make_core_files(
        1992,
        "HEALTH",
        f"{ID_LAYOUT} V999 10 V128 11-12",
        "0000030101 7",
        "000003010107\r",
        "0000030205  ",
    ),
    "mail/mail01/MAIL01_R.sas": layout(f"{ID_LAYOUT} B1_01 10 B11_01 11"),
    "mail/mail01/mail01_r.DA": ["00000301015"],
    "mail/mail2009/sas/MAIL09_R.sas": layout(f"{ID_LAYOUT} b1_09 10"),
    "mail/mail2009/data/MAIL09_R.da": ["0000030105", "0000030105", "0000030101"],
    "core/readme.txt": "a stray",
}


def write_archive_folder(root: Path, files: Files, encoding: str = "utf-8") -> str:
    for path, content in files.items():
        text = (
            content
            if isinstance(content, str)
            else "".join(f"{line}\n" for line in content or ())
        )
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode(encoding))
    return str(root)


def build_line_records(files: Files) -> list[dict]:
    """Build the rows of the lines table, with out-of-order ``received_at`` timestamps spanning 2017 to 2021."""
    lines = [
        (path, line)
        for path, content in files.items()
        if not isinstance(content, str | None)
        for line in content
    ]
    return [
        {
            "record_id": 3 * index,
            "file_path": path,
            "line_text": line,
            "received_at": datetime(2017, 1, 1)
            + timedelta(days=index * 37 % 40 * 45, hours=index % 2),
        }
        for index, (path, line) in enumerate(lines)
    ]


def write_tables(
    root: Path, files: Files, requests: Mapping[str, Request] | None = None
) -> str:
    root.mkdir(parents=True, exist_ok=True)
    texts = pa.array(
        [content if isinstance(content, str) else None for content in files.values()],
        pa.string(),
    )
    pq.write_table(
        pa.table({"file_path": list(files), "file_text": texts}),
        root / "archive_files.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(build_line_records(files)[::-1], LINE_SCHEMA),
        root / "survey_lines.parquet",
    )
    if requests:
        rows = [
            (name, variable.scheme, variable.code, variable.alias, seq_no)
            for name, request in requests.items()
            for seq_no, variable in enumerate(request.variables)
        ]
        *string_columns, seq_numbers = zip(*rows)
        column_names = ["request_name", "scheme", "var_code", "var_alias", "seq_no"]
        table = pa.table(
            [*string_columns, pa.array(seq_numbers, pa.int32())], column_names
        )
        pq.write_table(table, root / "variable_requests.parquet")
    return str(root)
