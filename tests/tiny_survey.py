"""A synthetic survey with two waves and two questions, small enough to verify results by hand."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from waveloom import Survey
from waveloom.sources.small_tables import create_dataframe
from waveloom.sources.survey import INPUT_SCHEMAS

ATTRIBUTES = [
    "respid",
    "responseid",
    "weight",
    "quartile_country",
    "gender",
    "age",
    "ethnicity",
    "gor_code",
]
ANSWERS = ["mood", "fruit_1", "fruit_2"]
RAW_SCHEMA = "table_name string, loaded_at timestamp, " + ", ".join(
    f"{name} string" for name in ATTRIBUTES + ANSWERS
)


def make_interview(
    wave: int, respid: str | None, day: int = 1, **overrides: str | None
) -> tuple:
    """Build a raw interview row with valid defaults, applying any column `overrides`."""
    values = {
        "respid": respid,
        "weight": "1",
        "gender": "1",
        "gor_code": "1",
    } | overrides
    loaded_at = datetime(2020, 1, day, 23, 30, tzinfo=UTC)
    return (
        f"src_acme_wave_{wave}",
        loaded_at,
        *(values.get(name) for name in ATTRIBUTES + ANSWERS),
    )


INTERVIEWS = [
    make_interview(9, "a", mood="1", weight="3"),
    make_interview(9, "b", mood=" 2 "),
    make_interview(10, "a", mood="1", fruit_1="1", fruit_2="1"),
    make_interview(10, "c", mood="2", fruit_1="0", fruit_2="1", gender="2"),
]

LOOKUP_ROWS = {
    "column_spec": [(name, "attribute") for name in ATTRIBUTES]
    + [(name, "answer") for name in ANSWERS]
    + [("note", "sensitive"), ("order", "reserved")],
    "wave_columns": [
        (f"src_acme_wave_{wave}", "tests", name, position)
        for wave in (9, 10)
        for position, name in enumerate([*ATTRIBUTES, *ANSWERS, "Order"], 1)
    ],
    "wave_registry": [
        (f"wave {wave}", "acme", date(2020, 1, 1), date(2020, 1, 2))
        for wave in (8, 9, 10)
    ],
    "question_registry": [
        ("mood", "Today", "How are you?", "single"),
        ("fruit", "Food", "What did you eat?", "multi"),
    ],
    "codebook": [
        ("mood", "mood", "1", "Good"),
        ("mood", "mood", "2", "Bad"),
        ("fruit", "fruit_1", "1", "Apple"),
        ("fruit", "fruit_2", "1", "Pear"),
    ],
    "wave_plan": [("wave 9", "mood"), ("wave 10", "mood"), ("wave 10", "fruit")],
    "attribute_codes": [
        ("gender", "acme", "1", "Male"),
        ("gender", "acme", "2", "Female"),
        ("government_office_region", "acme", "1", "North"),
    ],
    "delivery_notes": [(1, "wave 9", 2), (2, "wave 10", 1), (3, "wave 10", 1)],
}


def create_raw_waves_df(spark: SparkSession, interviews: list[tuple]) -> DataFrame:
    """Create a `raw_waves` DataFrame from interview rows."""
    return create_dataframe(spark, interviews, RAW_SCHEMA)


def replace_table_rows(survey: Survey, **tables: list[tuple]) -> Survey:
    """Return the survey with the rows of the given tables replaced."""
    schemas = INPUT_SCHEMAS | {"raw_waves": RAW_SCHEMA}
    return survey.replace(
        **{
            name: create_dataframe(survey.spark, rows, schemas[name])
            for name, rows in tables.items()
        }
    )


def build_tiny_survey(spark: SparkSession) -> Survey:
    """Build the baseline survey, which has no data quality issues."""
    return replace_table_rows(Survey(spark), raw_waves=INTERVIEWS, **LOOKUP_ROWS)
