"""Generate a synthetic study with deliberate data quality issues in nearly every row."""

import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.archives import LINE_SCHEMA, Files, build_line_records, write_tables
from waveloom import Study

_CELL_VALUES = {
    "hhid": ["000000", "000000", "000003", "1000004", " 000005", "", ""],
    "pn": ["010", "010", "020", ""],
    "member": ["010", "020", "20", ""],
    "text": ["NA", "null", 'a,"b"', "é ", "😀\\", "x\ty", "a\rb", "01", ""],
    "number": [
        "1",
        "5",
        "07",
        "+5",
        "2.",
        ".5",
        "1e1",
        "50",
        "100",
        "-3",
        "9999",
        "9998",
        "98",
        "8",
        "\t2",
        "",
        "",
    ]
    + [".", "NA", "NaN", "Inf", "1d", "1,5", "１"],
}
_WIDTHS = {"hhid": 7, "pn": 3, "member": 3, "text": 6, "number": 4}
_PERSON = "hhid pn"
_HOUSEHOLD = "hhid pn_cs pn_fin pn_fam"
_FILES = {
    1992: {
        "HEALTH": f"{_PERSON} v128 w120 v127",
        "JOBS": f"{_PERSON} v128 v3205",
        "X": _PERSON,
        "Y": _PERSON,
        "Z": "hhid",
    },
    1998: {
        "H98A_R": f"{_PERSON} f704",
        "H98F_H": "hhid f703",
        "H98D_MC": f"{_PERSON} f4583",
    },
    2016: {
        "H16A_R": f"{_PERSON} a500 a019",
        "H16B_R": f"{_PERSON} b028 b063$ b089m1m",
        "H16H_H": "hhid pn_cs h004",
    },
    2018: {
        "H18A_R": f"{_PERSON} a500 a501 a019 p014",
        "H18B_R": f"{_PERSON} b028 b047s$ b063 b089m1m",
        "H18L_R": _PERSON,
        "H18LB_R": f"{_PERSON} lb032_2",
        "H18P_R": f"{_PERSON} p014 p166 p196 h004",
        "H18H_H": f"{_HOUSEHOLD} h004 h020",
        "H18Q_H": f"{_HOUSEHOLD} q015 h004",
    },
    2009: {
        "MAIL09_R": f"{_PERSON} b1 b5 b11",
        "MAIL09X_R": f"{_PERSON} b1 b2",
        "MAIL09_H": "hhid b3",
        "MAIL09_D": "hhid b4",
    },
}


def _kind(code: str) -> str:
    return (
        code
        if code in _WIDTHS
        else "member" if code.startswith("pn_") else "text" if "$" in code else "number"
    )


def _archive(rng: random.Random) -> Files:
    files = {
        "core/h14sas/H14A_R.sas": None,
        "core/h14da/H14A_R.da": ["000003010"],
        "core/h12sas/H12A_R.sas": "INPUT HHID $ 1-6 hhid 7;",
        "core/h10sas/H10A_R.sas": "input hhid$1-7 pn$8-10 ma500 11;",
        "CORE/H10DA/h10a_r.DA": [],
        "core/h08da/H08A_R.da": ["000003010"],
        "core/h18da/old/H18A_R.da": ["000003010"],
    }
    for year, codes_by_stem in _FILES.items():
        year_config = Study().year(year)
        for stem, field_codes in codes_by_stem.items():
            codes = rng.sample(field_codes.split(), len(field_codes.split()))
            field_specs, labels, start = [], [], 1
            for code in codes:
                name = (
                    code
                    if code in _WIDTHS
                    else year_config.field_name(code.rstrip("$"))
                )
                width = _WIDTHS[_kind(code)]
                field_specs.append(
                    f"{name.upper()} {'' if _kind(code) == 'number' else '$'}{start}-{start + width - 1}"
                )
                labels.append(
                    f'{name} = "{rng.choice(["Home; VALUE", "homework value", "INPUT"])}"'
                )
                start += width
            lines = ["", " \t\r"]
            for _ in range(24):
                line = "".join(
                    rng.choice(_CELL_VALUES[_kind(code)]).rjust(_WIDTHS[_kind(code)])
                    for code in codes
                )
                lines += rng.choice(
                    [[line], [line], [line, f"{line} \r"], [line[:-5]], [f"{line}x"]]
                )
            files[f"{year_config.layout_folder}/{stem}.SAS"] = (
                f"INPUT {' '.join(field_specs)};\nLABEL {' '.join(labels)};"
            )
            files[f"{year_config.data_folder}/{stem.lower()}.da"] = lines
    return files


def _inject_dirty_values(wide_table: pa.Table, rng: random.Random) -> pa.Table:
    """Randomly inject nulls, NaN, zeros, bad dates and spouse links, and other rows' values into a wide table."""
    ids = wide_table["hhidpn"].to_pylist()
    for column_index, field in list(enumerate(wide_table.schema))[1:]:
        dirty_values = [None]
        if pa.types.is_floating(field.type):
            dirty_values += [float("nan"), 0.0, -5.0]
        elif field.name.endswith("hhidpn"):
            dirty_values += [ids[0], ids[-1], 7]
        elif pa.types.is_date(field.type):
            dirty_values += [date(1999, 12, 31)]
        else:
            dirty_values += rng.sample(wide_table[column_index].to_pylist(), 3)
        values = [
            rng.choice(dirty_values) if rng.random() < 0.1 else value
            for value in wide_table[column_index].to_pylist()
        ]
        wide_table = wide_table.set_column(
            column_index, field, pa.array(values, field.type)
        )
    return wide_table


def write_messy_study(root: Path, sample_dir: Path) -> str:
    """Write the study to ``root``, copying the requests, labels and totals from ``sample_dir``."""
    rng = random.Random(11)
    files = _archive(rng)
    write_tables(root, files)
    records_with_unlisted_file = build_line_records(
        {**files, "core/h18da/H18A_R.DA": ["000003010"]}
    )
    pq.write_table(
        pa.Table.from_pylist(records_with_unlisted_file[::-1], LINE_SCHEMA),
        root / "survey_lines.parquet",
    )
    for table in (
        "variable_requests",
        "value_labels",
        "population_totals",
        "stata_files",
    ):
        shutil.copyfile(sample_dir / f"{table}.parquet", root / f"{table}.parquet")
    for table in ("wide_core", "wide_mail"):
        pq.write_table(
            _inject_dirty_values(pq.read_table(sample_dir / f"{table}.parquet"), rng),
            root / f"{table}.parquet",
        )
    return str(root)
