"""Reference implementation of export parsing and repair, using Python's csv module to validate the Spark jobs."""

import csv
import io
import random
from collections.abc import Iterator

from waveloom import IngestRules

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    ",",
    '","',
    "a",
    "bc",
    "12345",
    *" \té\\#\x00\x1f\N{GRINNING FACE}",
]
LINE_ENDS = ["\n", "\r\n"]


def generate_corrupt_export(rng: random.Random, num_lines: int) -> str:
    """Generate a deliberately malformed synthetic CSV export whose third column is `note`."""
    body = (
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(9))) + rng.choice(LINE_ENDS)
        for _ in range(num_lines)
    )
    return "id,Score, NOTE ,last\n" + "".join(body)


def records(text: str, mode: str) -> Iterator[tuple[int, list[str]]]:
    """Yield the starting line number and fields of each record after the header."""
    lines = [line + "\n" for line in text.split("\n")[1:-1]]
    if mode == "line":
        for line_no, line in enumerate(lines, 2):
            yield line_no, next(csv.reader([line.strip()]))
        return
    reader, line_no = csv.reader(lines), 2
    for fields in reader:
        if fields:
            yield line_no, fields
        line_no = reader.line_num + 2


def reference_repaired_rows(
    path: str, text: str, rules: IngestRules
) -> Iterator[tuple]:
    """Yield the expected repaired rows for an export with a simple, unquoted header."""
    column_names = [name.strip().lower() for name in text.split("\n")[0].split(",")]
    for line_no, fields in records(text, rules.records):
        if any(len(field) > rules.max_field_chars for field in fields):
            yield path, line_no, True, None, None, None, None
            continue
        cleaned_fields = [
            " ".join((field.replace(",", "") if rules.delete_commas else field).split())
            for field in fields
        ]
        output_fields = [
            value
            for name, value in zip(
                column_names, cleaned_fields + [""] * len(column_names)
            )
            if name not in rules.sensitive
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(output_fields)
        num_changed = sum(
            cleaned != field for cleaned, field in zip(cleaned_fields, fields)
        )
        yield path, line_no, False, len(fields), len(fields) != len(
            column_names
        ), num_changed, buffer.getvalue()
