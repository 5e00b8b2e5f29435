"""User-defined survey configuration: column definitions, column roles and ingestion rules."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Literal

QUESTION_TYPES = ("single", "multi")


@dataclass(frozen=True)
class MeasureColumn:
    """A numeric column, called `source` in the raw waves and `name` after staging."""

    source: str
    name: str
    kind: Literal["decimal", "integer"]


@dataclass(frozen=True)
class CodedColumn:
    """A coded demographic column, called `source` in the raw waves and `name` after staging.

    `label` names its lookup and its published column. `allowed` lists its valid codes; if empty,
    validation is skipped. With `keep_empty`, a blank cell stays an empty string and therefore fails
    validation against the allowed codes; otherwise it becomes null and passes.
    """

    source: str
    name: str
    label: str | None = None
    allowed: tuple[str, ...] = ()
    keep_empty: bool = False


def build_code_range(last_code: int, *special_codes: int) -> tuple[str, ...]:
    """Return codes 1 to `last_code` plus any special codes, such as 95 (other) and 98 (refused)."""
    return tuple(str(code) for code in (*range(1, last_code + 1), *special_codes))


@dataclass(frozen=True)
class SurveySpec:
    """The ID columns, data types and labels of a raw interview record.

    The defaults are the column names and allowed codes of the providers' standard export. The
    first non-null value in `id_columns` identifies the respondent within the wave.
    """

    id_columns: tuple[str, ...] = ("responseid", "respid")
    measures: tuple[MeasureColumn, ...] = (
        MeasureColumn("weight", "weight", "decimal"),
        MeasureColumn("quartile_country", "imd_quartile_country", "integer"),
    )
    codes: tuple[CodedColumn, ...] = (
        CodedColumn("gender", "gender_code", "gender", build_code_range(4, 95, 98)),
        CodedColumn("age", "age_code", "age_group", build_code_range(8)),
        CodedColumn(
            "qualification2020",
            "qualification_code",
            "qualification",
            build_code_range(9),
            keep_empty=True,
        ),
        CodedColumn(
            "ethnicity",
            "ethnicity_code",
            "ethnicity",
            build_code_range(17, 95, 98),
            keep_empty=True,
        ),
        CodedColumn(
            "gor_code",
            "government_office_region_code",
            "government_office_region",
            build_code_range(12),
            keep_empty=True,
        ),
        CodedColumn(
            "lang",
            "is_english_main_language_code",
            "is_english_main_language",
            build_code_range(2, 98),
        ),
        CodedColumn("employmentstatus", "employmentstatus"),
        CodedColumn("socioeconomicgrade", "socioeconomicgrade"),
    )

    @property
    def labels(self) -> list[str]:
        """The names of the published demographic attributes."""
        return [code.label for code in self.codes if code.label]

    @property
    def source_columns(self) -> list[str]:
        """The raw columns that staging reads, excluding answer columns."""
        return [
            *self.id_columns,
            *(column.source for column in (*self.measures, *self.codes)),
        ]


STANDARD_SPEC = SurveySpec()


@dataclass(frozen=True)
class ColumnRoles:
    """The manually maintained column list, grouped by role."""

    attributes: tuple[str, ...] = ()
    answers: tuple[str, ...] = ()
    sensitive: tuple[str, ...] = ()
    reserved: tuple[str, ...] = ()

    @property
    def master(self) -> list[str]:
        """The columns of the common schema used to union all waves."""
        return sorted({*self.attributes, *self.answers})


@dataclass(frozen=True)
class IngestRules:
    """Options for parsing exports into records and repairing them.

    With `records="quoted"`, a line break inside quotes stays in its field. With `"line"`, every
    physical line is a record. This confines an unbalanced quote to its own line, but continuation
    lines of a multi-line answer can bypass redaction; `operators.export_checks.find_leaking_lines`
    detects such lines.

    A record with a field longer than `max_field_chars` is skipped, and a file with more than
    `max_skipped` such records fails.
    """

    sensitive: Collection[str] = ()
    records: Literal["quoted", "line"] = "quoted"
    delete_commas: bool = True
    max_field_chars: int = 131_072
    max_skipped: int = 1_000

    def __post_init__(self) -> None:
        if self.records not in ("quoted", "line"):
            raise ValueError(
                f"records must be 'quoted' or 'line', not {self.records!r}"
            )
