"""Sample survey extended with edge-case rows and files. All added data is synthetic."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from waveloom.sources.survey import INPUT_SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
FIELD_LIMIT = 131_072

EDGE_CASE_WEIGHTS = ["1e2", "+.5", "3.", f"{NBSP}2.5\t", "-0"]
UNPARSEABLE_WEIGHTS = ["1e999", "Infinity", "1d", "0x1p3", "1_0", " ", "1.5\x1f", None]
EDGE_CASE_QUARTILES = [
    "+2",
    "-1",
    "2.0",
    " 3\n",
    "99999999999999999999",
    "\N{ARABIC-INDIC DIGIT TWO}",
    "",
    None,
]
EDGE_CASE_CELLS = [
    "",
    " ",
    f"{WIDE_SPACE}1",
    "1\x85",
    "1\x1f",
    "01",
    "é",
    "a|b=c",
    "2",
    "97",
    None,
]

# Deliberately malformed CSV exports.
EDGE_CASE_FILES = {
    "drop_9/src_zed_wave_40.csv": (
        f'{BOM} RespID ,weight,a,A,a_1,,??,2nd try,"x, ""y""",OPEN_WHY,open_why ,Table_Name,q8,Q1_1\r\n'
        '1,1.5,"plain, text",b,c,d,e,f,g,hidden,hidden too,t,3,1\r\n'
        '2,0.5,"say ""hi"" ok",go" there,"ab"cd,#,\\,\x00,\x1f x \x1e,'
        '"first\r\n\r\nsecond ""line""\r\nthird",z,t,4,0\r\n'
        "\r\n"
        "   \n"
        "3,short\n"
        '4,1,,,,,,,,,,,5,1,surplus,"more\nsurplus","still\nmore",end\n'
        ' "5",2,"lone\rreturn","","""",,,,,,"one\n","2\n",2,1\n'
        "1,2.5,resent,,,,,,,,,,1,1\n"
        ",1,no id,,,,,,,,,,2,1\n"
        '6,1,,,,,,,,,,,1,"cut off\n'
    ),
    "drop 9+%41 [é]/deep/src_zed_wave_40.csv": "q8,respid,extra\n007,1,#first\nq8,respid,extra\n",
    "src_zed_wave_041.csv": 'only\n\n""\n#x\n"\nopen\n',
    "drop_9/src_zed_wave_42.csv": 'open_why\nhidden\n"hidden\nagain"\n\n',
    "drop_9/src_zed_wave_43.csv": (
        'respid,"open_more\n'
        f"1,{'é' * FIELD_LIMIT}\n"
        f"2,{'x' * (FIELD_LIMIT + 1)}\n"
        f'3,"{'""' * FIELD_LIMIT}"\n'
        f'4,"{"y" * (FIELD_LIMIT // 2)}\n{"y" * (FIELD_LIMIT // 2 - 1)}"\n'
        f'5,"{"y" * (FIELD_LIMIT // 2)}\n{"y" * (FIELD_LIMIT // 2)}"\n'
        f'6,ok,"{"z" * FIELD_LIMIT}\n"\n'
    ),
    "drop_9/src_quorvel_wave_4.csv": "respid,weight\n",
    "drop_9/src_quorvel_wave_6.csv": f"{BOM}{NBSP} \r\n1,2\n",
    "drop_9/src_zed_wave_44.csv": b"resp\xe9id\n1\n",
    "drop_9/src_Zed_wave_45.csv": "respid\n1\n",
    "drop_9/src_zed_wave_1234567890.csv": "respid\n1\n",
}


def to_export_line_rows(files: dict[str, str | bytes]) -> list[dict]:
    """Convert file contents to `export_lines` rows. Each file must end with a line feed."""
    return [
        {"file_path": path, "line_no": line_no, "line_bytes": line}
        for path, content in files.items()
        for line_no, line in enumerate(
            (content.encode() if isinstance(content, str) else content).split(b"\n")[
                :-1
            ],
            1,
        )
    ]


def _build_edge_case_interviews(interviews: list[dict]) -> list[dict]:
    rng = random.Random(7)
    value_columns = [
        name
        for name in interviews[0]
        if name not in ("table_name", "loaded_at", "respid", "responseid")
    ]
    new_rows = []

    def add_row(template: dict, **overrides: object) -> None:
        new_rows.append(
            template | {"responseid": f"made-up-{len(new_rows)}"} | overrides
        )

    for weight in EDGE_CASE_WEIGHTS + UNPARSEABLE_WEIGHTS:
        add_row(rng.choice(interviews), weight=weight)
    for quartile in EDGE_CASE_QUARTILES:
        add_row(rng.choice(interviews), quartile_country=quartile)
    for _ in range(40):
        add_row(
            rng.choice(interviews),
            **{
                name: rng.choice(EDGE_CASE_CELLS)
                for name in rng.sample(value_columns, 30)
            },
        )
    for responseid, respid in [
        (None, None),
        ("", "7"),
        (NBSP, "7"),
        (None, " 7 "),
        ("7\t", None),
    ] * 2:
        add_row(
            interviews[0],
            responseid=responseid,
            respid=respid,
            weight=rng.choice(["1", "2", None]),
        )
    add_row(interviews[0], **dict.fromkeys(value_columns))
    add_row(
        interviews[1],
        **dict.fromkeys(value_columns)
        | {"table_name": "src_quorvel_wave_2", "weight": "1", "gor_code": "1"},
    )

    # The latest wave is unregistered and, like earlier waves, has interviews with null IDs.
    for template in interviews[:6]:
        add_row(template, table_name="src_zed_wave_100")
        add_row(template, table_name="src_zed_wave_100", responseid=None, respid=None)

    # Add data skew: one hot ID and one set of answers each account for a large share of the rows.
    for i in range(len(interviews) // 2):
        loaded_at = interviews[2]["loaded_at"] + timedelta(hours=i % 50)
        add_row(
            rng.choice(interviews),
            table_name=interviews[2]["table_name"],
            responseid="hot",
            loaded_at=loaded_at,
        )
        add_row(interviews[3], weight=f"{rng.uniform(0.5, 2):.6f}")
    return new_rows


def write_edge_case_survey(sample_dir: str, output_dir: Path) -> str:
    """Copy a sample survey to `output_dir`, adding edge-case interviews and exports and shuffling all rows."""
    for source_path in (
        Path(sample_dir, f"{name}.parquet")
        for name in INPUT_SCHEMAS.keys() - {"allowed_labels"}
    ):
        table = pq.read_table(source_path)
        rows = table.to_pylist()
        if source_path.stem == "raw_waves":
            rows += _build_edge_case_interviews(rows)
        elif source_path.stem == "export_lines":
            rows += to_export_line_rows(EDGE_CASE_FILES)
        elif source_path.stem == "wave_plan":
            rows += rows[::40]
        elif source_path.stem == "codebook":
            extra_rows = [
                ("q9", "q9", " ", "Blank"),
                ("q9", "q9", "1 ", "Padded"),
                ("q9", "q9", "é", 'It\'s "odd" \\'),
            ]
            rows += [dict(zip(table.column_names, row)) for row in extra_rows]
        random.Random(7).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / source_path.name
        )
    return str(output_dir)
