"""The declared tables: their columns, descriptions, keys and required values."""

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from waveloom.spec import QUESTION_TYPES, SurveySpec

ANSWER_TABLES = ("question_responses", "question_response_selections")
RESPONDENT_TABLES = ("survey_responses", *ANSWER_TABLES)


class Field(NamedTuple):
    """One declared column."""

    name: str
    description: str
    data_type: str = "string"
    required: bool = True


@dataclass(frozen=True)
class Table:
    """One declared table. Its first `key_width` columns are its unique key."""

    name: str
    description: str
    fields: tuple[Field, ...]
    key_width: int = 1
    allowed_values: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.fields if column.required]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column.name}` {column.data_type}" for column in self.fields
        )

    @property
    def schema(self) -> StructType:
        """The columns, each with its description as a comment."""
        typed = zip(StructType.fromDDL(self.ddl), self.fields)
        return StructType(
            [
                StructField(a.name, a.dataType, metadata={"comment": b.description})
                for a, b in typed
            ]
        )

    def conform(self, df: DataFrame, *keep: str) -> DataFrame:
        """The declared columns of `df`, typed and described, followed by those in `keep`."""
        declared = (
            col(name).cast(kind).alias(name, metadata={"comment": text})
            for name, text, kind, _ in self.fields
        )
        return df.select(*declared, *keep)


def _as_optional(*fields: Field) -> list[Field]:
    return [column._replace(required=False) for column in fields]


_PROVIDER = Field("provider", "The organisation that ran the fieldwork.")
_WAVE_NAME = Field("name", "The wave's name, such as 'wave 12'.")
_FIELDWORK_FIELDS = (
    _PROVIDER,
    Field("start_date", "The first day of fieldwork.", "date"),
    Field("end_date", "The last day of fieldwork.", "date"),
)
_SRC_QUESTION_ID = Field("src_question_id", "The question's id in the questionnaire.")
_QUESTION_DETAILS = (
    _SRC_QUESTION_ID,
    Field("question_group_text", "The heading that a grid of questions shares."),
    Field("question_text", "The wording put to respondents."),
    Field("question_type", "'single' for one answer, 'multi' for a tick list."),
)
_CHOICE_VALUE = Field("choice_value", "The code that stands for the option in a cell.")
_CHOICE_TEXT = Field("choice_text", "The option as respondents saw it.")
_WAVE_ID = Field("survey_wave_id", "Key of the wave.")
_RESPONDENT_ID = Field("survey_response_id", "Key of one respondent in one wave.")
_QUESTION_ID = Field("question_id", "Key of the question.")
_RESPONSE_ID = Field(
    "question_response_id", "Key of one respondent's response to one question."
)
_SRC_COLUMN = Field("src_column_name", "The column that holds the code.")
_SELECTION_COLUMN = Field(
    "src_question_response_column_name", "The column in which the option was recorded."
)
_SELECTION_VALUE = Field("selection_value", "The code in the cell.")

WAVE_REGISTRY = Table(
    "wave_registry",
    "Every commissioned wave.",
    (_WAVE_NAME, *_FIELDWORK_FIELDS),
    key_width=2,
)
QUESTION_REGISTRY = Table(
    "question_registry",
    "Every question that has been written.",
    _QUESTION_DETAILS,
    allowed_values={"question_type": QUESTION_TYPES},
)
CODEBOOK = Table(
    "codebook",
    "What each code in each answer column means.",
    (_SRC_QUESTION_ID, _SRC_COLUMN, _CHOICE_VALUE, _CHOICE_TEXT),
    key_width=3,
)
WAVE_PLAN = Table(
    "wave_plan",
    "The questions that each wave was to ask.",
    (Field("wave_name", "The wave's name in the wave registry."), _SRC_QUESTION_ID),
    key_width=2,
)
LOOKUPS = (WAVE_REGISTRY, QUESTION_REGISTRY, CODEBOOK, WAVE_PLAN)

# Of the intermediate tables, only the columns that are checked are declared.
STAGED = Table(
    "staged_respondents", "Interviews, cleaned and keyed.", (_RESPONDENT_ID, _WAVE_ID)
)
ANSWER_MAP = Table(
    "answer_map",
    "The question and label of each column and code.",
    tuple(_as_optional(_QUESTION_ID, _SRC_COLUMN, _SELECTION_VALUE)),
    key_width=3,
)
DECODED_ANSWERS = Table(
    "decoded_answers",
    "One row per selected option.",
    (_RESPONDENT_ID, _QUESTION_ID, _SELECTION_COLUMN, _SELECTION_VALUE),
    key_width=4,
)

# The measures and labels that no published respondent may lack; whole waves lack the others.
_REQUIRED_RESPONDENT_COLUMNS = ("weight", "gender", "government_office_region")
_MEASURE_TYPES = {"decimal": "double", "integer": "bigint"}


def attribute_lookup(attribute: str) -> Table:
    """The lookup from providers' codes to the labels of one demographic attribute."""
    return Table(
        attribute,
        f"Each provider's codes for {attribute.replace('_', ' ')}.",
        (
            _PROVIDER,
            Field("attribute_code", "The code in the provider's exports."),
            Field("attribute_label", "The label that is published for it."),
        ),
        key_width=2,
    )


def model_tables(spec: SurveySpec) -> dict[str, Table]:
    """The seven published tables by name. The first column of each is its key."""
    measures = [
        Field(
            measure.name,
            f"The export's {measure.source} as a number.",
            _MEASURE_TYPES[measure.kind],
        )
        for measure in spec.measures
    ]
    labels = [
        Field(code.label, f"The label of the export's {code.source} code.")
        for code in spec.codes
        if code.label
    ]
    details = [
        column._replace(required=column.name in _REQUIRED_RESPONDENT_COLUMNS)
        for column in measures + labels
    ]
    tables = (
        Table(
            "survey_waves",
            "The waves that have data.",
            (_WAVE_ID, _WAVE_NAME, *_as_optional(*_FIELDWORK_FIELDS)),
        ),
        Table(
            "survey_responses",
            "One row per interview, with its weight and demographic labels.",
            (
                _RESPONDENT_ID,
                _WAVE_ID,
                Field("src_response_id", "The provider's id within the wave."),
                *details,
            ),
        ),
        Table(
            "questions",
            "Every registered question, asked or not.",
            (_QUESTION_ID, *_QUESTION_DETAILS),
        ),
        Table(
            "question_response_choices",
            "Every option offered for each question, chosen or not.",
            (
                Field(
                    "question_response_choice_id", "Key of one label of one question."
                ),
                _QUESTION_ID,
                _CHOICE_TEXT,
                _CHOICE_VALUE,
            ),
        ),
        Table(
            "survey_wave_questions",
            "The questions that each wave was planned to ask.",
            (
                Field("survey_wave_question_id", "Key of one question in one wave."),
                _WAVE_ID,
                _QUESTION_ID,
            ),
        ),
        Table(
            "question_responses",
            "One row for each question that each respondent answered.",
            (_RESPONSE_ID, _RESPONDENT_ID, _QUESTION_ID),
        ),
        Table(
            "question_response_selections",
            "One row for each option that each respondent selected.",
            (
                Field(
                    "question_response_selection_id",
                    "Key of one answer column within one response.",
                ),
                _RESPONSE_ID,
                _SELECTION_COLUMN,
                Field("selection_text", "The option as the respondent saw it."),
            ),
        ),
    )
    return {table.name: table for table in tables}
