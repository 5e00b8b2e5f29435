"""Decode each interview in place into a compact array of choice indices.

The long format has dozens of rows per interview, which any per-respondent query would have to
regroup with a shuffle. Storing the selections in an array means that at most one narrow row per
interview is shuffled, and labels are attached after aggregation.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import zip_longest
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    btrim,
    col,
    explode_outer,
    get,
    lit,
    octet_length,
    transform,
    when,
    zip_with,
)

from waveloom.functions.columns import (
    columns_to_array,
    nested_literal,
    string_structs_literal,
)
from waveloom.functions.text import WHITE_SPACE


class Choice(NamedTuple):
    """One decodable row of the answer map."""

    src_question_id: str
    selection_text: str
    src_column_name: str
    selection_value: str
    question_id: str
    question_type: str
    question_group_text: str


class Grouping:
    """Choices grouped by a set of fields, with the groups indexed in questionnaire order."""

    def __init__(self, choices: Iterable[Choice], fields: tuple[str, ...]) -> None:
        index_by_key: dict[tuple, int] = {}
        keys = (tuple(getattr(choice, field) for field in fields) for choice in choices)
        self._group_of_choice = nested_literal(
            [index_by_key.setdefault(key, len(index_by_key)) for key in keys],
            "array<int>",
        )
        self.groups = [dict(zip(fields, key)) for key in index_by_key]
        self._details = string_structs_literal(self.groups, fields)

    def of_choice(self, choice: Column | str) -> Column:
        """Return the group index for a choice index."""
        return get(self._group_of_choice, choice)

    def among(self, choices: Column | str) -> Column:
        """Return the distinct group indices for an array of choice indices."""
        return array_distinct(transform(choices, lambda choice: self.of_choice(choice)))

    def describe(self, group: Column | str) -> Column:
        """Return a struct of the group's field values, or null if the index is out of range."""
        return get(self._details, group)


class Questionnaire:
    """The decodable choices, indexed by question and then label, both in code point order."""

    def __init__(self, choices: Iterable[Choice]) -> None:
        self.choices = sorted(
            choices, key=lambda choice: [field or "" for field in choice]
        )

    @classmethod
    def of(cls, decodable_df: DataFrame) -> Self:
        """Build a questionnaire from the output of `decode.filter_decodable`.

        Collecting is safe because the codebook is maintained by hand and does not grow with the interviews.
        """
        return cls(
            Choice(*row) for row in decodable_df.select(*Choice._fields).collect()
        )

    def where(self, predicate: Callable[[Choice], bool]) -> Self:
        """Return the subset of choices matching `predicate`. Decoding with it reads only that subset's columns."""
        return type(self)(filter(predicate, self.choices))

    def of_type(self, question_type: str) -> Self:
        """Return the subset of choices with the given question type."""
        return self.where(lambda choice: choice.question_type == question_type)

    def grouped_by(self, *fields: str) -> Grouping:
        """Group the choices by the given `Choice` fields."""
        return Grouping(self.choices, fields)

    @cached_property
    def questions(self) -> Grouping:
        return self.grouped_by("src_question_id", "question_id")

    @cached_property
    def options(self) -> Grouping:
        """Choices grouped by question and label. Codes that share a label form one option."""
        return self.grouped_by("src_question_id", "selection_text")

    def describe(self, choice: Column | str) -> Column:
        """Return a struct of all `Choice` fields for a choice index."""
        return get(self._details, choice)

    @cached_property
    def _details(self) -> Column:
        return string_structs_literal(
            [choice._asdict() for choice in self.choices], Choice._fields
        )

    def selected_in(self, raw_df: DataFrame) -> Column:
        """Return a `choices` column with the indices of the choices matching each raw row's trimmed cells.

        Rows that select the same choices list them in the same order.
        """
        columns, lookups = [], []
        for column, indices_by_code in self._choices_by_cell().items():
            # A cell that maps to several questions is looked up once per question.
            for indices in zip_longest(*indices_by_code.values()):
                columns.append(column)
                lookups.append(
                    {
                        code: index
                        for code, index in zip(indices_by_code, indices)
                        if index is not None
                    }
                )

        def decode_cell(cell: Column, lookup: Column) -> Column:
            return lookup[
                when(octet_length(cell) > 1, btrim(cell, lit(WHITE_SPACE))).otherwise(
                    cell
                )
            ]

        decoded = zip_with(
            columns_to_array(raw_df, columns),
            nested_literal(lookups, "array<map<string, int>>"),
            decode_cell,
        )
        return array_compact(decoded).alias("choices")

    def _choices_by_cell(self) -> dict[str, dict[str, list[int]]]:
        """Return choice indices by column and code. Blank codes are excluded because blank cells select nothing."""
        indices_by_column: dict[str, dict[str, list[int]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for index, choice in enumerate(self.choices):
            if (choice.selection_value or "").strip(WHITE_SPACE):
                indices_by_column[choice.src_column_name][
                    choice.selection_value
                ].append(index)
        return indices_by_column


def explode_computed_array(
    df: DataFrame, array_col: Column | str, alias: str, *keep_cols: Column | str
) -> DataFrame:
    """Explode a computed array into a column named `alias`, placed after `keep_cols`. Null elements are dropped.

    With a plain `explode`, Catalyst would evaluate the array a second time to check whether it is empty.
    """
    return df.select(*keep_cols, explode_outer(array_col).alias(alias)).where(
        col(alias).isNotNull()
    )


def options_by_question(
    df: DataFrame, questionnaire: Questionnaire, *keep_cols: str
) -> DataFrame:
    """Return one row per interview and answered `question`, with the distinct `options` selected for it."""
    questions = questionnaire.questions
    question_choices = F.filter(
        "choices", lambda choice: questions.of_choice(choice) == col("question")
    )
    answered_df = explode_computed_array(
        df, questions.among("choices"), "question", *keep_cols, "choices"
    )
    return answered_df.select(
        *keep_cols,
        "question",
        questionnaire.options.among(question_choices).alias("options")
    )
