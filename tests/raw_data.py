"""Small raw tables for the tests. All locations, measurements and corrupted values are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from wattscreen.schema import PANEL_YEARS
from wattscreen.sources.raw import (
    DELIVERED_FILES,
    DEPRIVATION,
    DIRECTORY,
    ELECTRICITY,
    REVISIONS,
    RawTable,
)

POSTCODES, AREAS = 400, 40
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
EDGE_CASE_NUMBERS = (
    None,
    "",
    "n/a",
    "NaN",
    "inf",
    "12d",
    "1,234.5",
    "6.1E+04",
    "+12",
    "\xa012\t",
    "0",
    "-3",
    "12.5",
    "1e999",
)
EDGE_CASE_POSTCODES = (
    None,
    "",
    " \t",
    "???",
    "Unallocated",
    "All postcodes",
    " all\xa0 Postcodes ",
    "Note: résumé " * 300,
)
DISTRICT_NAMES = ("Ashby, City of", 'The "Old" Vale', "Dŵr O'Hara", "Two\nLines")


def postcode(index: int) -> str:
    return f"Q{'ABCDE'[index % 5]}{index % 3 + 1} {index % 7}{chr(65 + index // 26)}{chr(65 + index % 26)}"


def make_lsoa_code(index: int) -> str:
    return f"E0199{index % AREAS:04d}"


def consumption(
    code: str | None, year: int, total: float | str | None, meters: int = 10
) -> tuple:
    """Build a raw consumption row with a positive mean and median."""
    mean = (
        f"{total / meters:.3f}"
        if isinstance(total, int | float) and total > 0 and meters
        else "100"
    )
    return (
        (code or "").split(" ")[0],
        code,
        str(meters),
        None if total is None else str(total),
        mean,
        "90",
        year,
    )


def make_revision(
    revision_id: int, day_offset: int, row: tuple, change_type: str = "upsert"
) -> tuple:
    return (
        change_type,
        *row,
        revision_id,
        datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(days=day_offset),
    )


def electricity_rows() -> list[tuple]:
    rng, rows = random.Random(1), []
    postcode_formatters = (
        str.lower,
        " {} ".format,
        lambda code: code.replace(" ", f"\t{EM_SPACE}"),
        lambda code: code.replace(" ", ""),
    )
    for i in range(POSTCODES):
        meters = rng.randint(5, 40)
        mean_kwh = rng.uniform(2000, 5000)
        for year in PANEL_YEARS:
            meters = meters + rng.choice((0, 0, 1))
            mean_kwh = mean_kwh * rng.choice((1, rng.lognormvariate(0, 0.2)))
            row = list(
                consumption(postcode(i), year, round(meters * mean_kwh, 1), meters)
            )
            row[5] = f"{mean_kwh * rng.uniform(0.7, 1):.1f}"
            if rng.random() < 0.05:
                row[1] = rng.choice(postcode_formatters)(row[1])
            if rng.random() < 0.05:
                row[rng.randint(2, 5)] = rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.02:
                row[0] = rng.choice((None, " ", "qa1\t", "Q#"))
            rows += [tuple(row)] * rng.choices((0, 1, 2, 3), (2, 94, 3, 1))[0]
            if rng.random() < 0.01:
                rows.append(consumption(postcode(i), year, 777))
    return rows + [
        ("QA1", *consumption(code, year, total)[1:])
        for code in EDGE_CASE_POSTCODES
        for year in PANEL_YEARS
        for total in (0.5, 9e6)
    ]


def directory_rows() -> list[tuple]:
    rows = [
        (
            postcode(i),
            make_lsoa_code(i),
            "E92000001",
            "E06990001",
            f"E1200000{i % AREAS % 9 + 1}",
            "",
        )
        for i in range(10, POSTCODES + 20)
    ]
    return (
        rows
        + rows[:3]
        + [
            (
                postcode(0).lower(),
                f" {make_lsoa_code(0)} ",
                "E92000001\xa0",
                None,
                "E99999999",
                "202106",
            ),
            (
                postcode(1),
                make_lsoa_code(1).lower(),
                "E92000001",
                "",
                "E12000001",
                None,
            ),
            (postcode(2), "W01990001", "W92000004", "W06990001", "W99999999", " "),
            (postcode(3), make_lsoa_code(3), "e92000001", "E06990001", "E12000001", ""),
            (postcode(4), make_lsoa_code(4), "E92000001", "E06990001", None, ""),
            (postcode(5), None, None, None, None, None),
            (postcode(6), "E01999999", "E92000001", "E06990001", "E12000001", ""),
            (
                postcode(20),
                make_lsoa_code(21),
                "E92000001",
                "E06990001",
                "E12000001",
                "201001",
            ),
            (
                postcode(22),
                "E01999999",
                "E92000001",
                "E06990001",
                "E12000001",
                "201001",
            ),
            (None, make_lsoa_code(1), "E92000001", None, None, None),
            (" ", make_lsoa_code(1), "E92000001", None, None, None),
        ]
    )


def deprivation_rows() -> list[tuple]:
    rows = [
        (
            make_lsoa_code(i),
            f"E0699000{i % 4}",
            DISTRICT_NAMES[i % 4],
            f"{60 - i}.5",
            str(i + 1),
            f"{i // 4 + 1}",
        )
        for i in range(AREAS - 3)
    ]
    return (
        rows
        + rows[:2]
        + [
            (make_lsoa_code(7), "E06990003", DISTRICT_NAMES[3], "1.5", "8", "2"),
            (
                f" {make_lsoa_code(37).lower()}\xa0",
                "e06990001 ",
                " Ashby, City of ",
                "9",
                "12,345",
                "3.0",
            ),
            (make_lsoa_code(38), "E06990002", "", "n/a", "99999999999", ".."),
            (make_lsoa_code(39), None, None, "2", "40", "12"),
            (None, None, "Source: made up", None, None, None),
            (" ", None, None, None, None, None),
        ]
    )


def revision_rows() -> list[tuple]:
    rng = random.Random(2)
    rows = [
        make_revision(
            revision_id,
            rng.randint(0, 3),
            consumption(
                postcode(rng.randint(30, 60)),
                rng.randint(2018, 2024),
                rng.choice((None, 9000, 60000, 99000)),
            ),
            rng.choice(("upsert", "upsert", "delete")),
        )
        for revision_id in range(150)
    ]
    return (
        rows
        + rows[:9]
        + [
            make_revision(900 + i, 1, consumption(code, 2024, 5))
            for i, code in enumerate(EDGE_CASE_POSTCODES)
        ]
    )


def delivered_rows() -> list[tuple]:
    header = (
        "Outcode,Postcode,Num_meters,Total_cons_kwh,Mean_cons_kwh,Median_cons_kwh\n"
    )
    body = (
        "Q1,All postcodes,9,90,10,9\nQ1,q11ae,2,20,10,9\n\nQ1,Q1 1AF,3\nQ1,Q1 1AF,3\n"
        "Q1, ,1,1,1,1\nQ1,Q1,1.5,n/a,1e1,+2"
    )
    quoted_csv = (
        f'{BOM}"Notes, ""if"" any",, Full  postcode ,METERS,Total (kW h)\r\n'
        '"a, ""b""",,"Q1\xa01AE","4","1,234"\r\n'
    )
    directory_csv = "PCD,pcds,LSOA11CD\nQ1  1AE,none, e01990001 \nQ11AF,none,\nQ11AE,none,E01990002\n"
    imd_header = ",".join(
        f"Index of Multiple Deprivation (IMD) {measure}"
        for measure in ("Score", "Rank", "Decile")
    )
    deprivation_csv = (
        f"{BOM}LSOA code,Housing Score,{imd_header}\nE01990001,1,30.5,7,2.0\n,1,1,1,1\n"
    )
    folders = [
        {
            "electricity_2019.csv": header + body,
            "a/b/Electricity 2020-2021.csv": quoted_csv,
            "electricity_2021.csv": header + "Q9,Q9 9ZZ,1,1,1,1",
            "2022/electricity.csv": header + body,
            "electricity_2022.csv.bak": header + body,
            "electricity_2023.csv": "",
            "electricity_2024.csv": "Post code,Number of meters\nQ1 1AE,1\n",
            "x/ONSPD.csv": directory_csv,
            "File_7.csv": deprivation_csv,
        },
        {
            "electricity_2020.csv": header + body,
            "electricity_2021.csv": header,
            "onspd.csv": directory_csv,
        },
        {
            "electricity_2019.csv": "",
            "electricity_2020.csv": quoted_csv,
            "onspd.csv": "pcds,lsoa21\n",
            "file7.csv": deprivation_csv,
        },
        {"readme.txt": "Nothing here yet"},
    ]
    return [
        (path, text, i)
        for i, files in enumerate(folders)
        for path, text in files.items()
    ]


def to_arrow_table(table: RawTable, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def write_raw_tables(folder: Path, **overrides: list[tuple]) -> str:
    """Write all five tables as Parquet. Pass rows by table name to override that table's defaults."""
    tables = (
        (ELECTRICITY, electricity_rows),
        (DIRECTORY, directory_rows),
        (DEPRIVATION, deprivation_rows),
        (REVISIONS, revision_rows),
        (DELIVERED_FILES, delivered_rows),
    )
    folder.mkdir(exist_ok=True)
    for table, make_default_rows in tables:
        rows = overrides[table.name] if table.name in overrides else make_default_rows()
        pyarrow.parquet.write_table(
            to_arrow_table(table, rows), table.path(str(folder))
        )
    return str(folder)


def write_raw_csv_folder(folder: Path) -> str:
    """Write the three main tables as CSV input files for a screening run."""
    folder.mkdir(exist_ok=True)
    files = {
        "onspd.csv": to_arrow_table(DIRECTORY, directory_rows()),
        "imd_file_7.csv": to_arrow_table(DEPRIVATION, deprivation_rows()),
    }
    for year in PANEL_YEARS:
        rows = [row for row in electricity_rows() if row[-1] == year]
        files[f"electricity_{year}.csv"] = to_arrow_table(
            ELECTRICITY, rows
        ).drop_columns("file_year")
    for name, rows in files.items():
        pyarrow.csv.write_csv(rows, folder / name)
    return str(folder)
