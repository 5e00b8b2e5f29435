"""Selection of the respondent sample used for analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from waveloom.operators.decode import answer_map, filter_decodable
from waveloom.operators.questionnaire import Questionnaire
from waveloom.operators.respondents import filter_valid
from waveloom.operators.staging import label_attributes, stage_attributes
from waveloom.sources.survey import Survey


def build_questionnaire(survey: Survey) -> Questionnaire:
    """Build a questionnaire from the choices that the survey's codebook can decode."""
    choices = answer_map(survey["codebook"], survey["question_registry"])
    return Questionnaire.of(filter_decodable(choices, survey.roles.answers))


def get_valid_respondents(
    survey: Survey,
    questionnaire: Questionnaire | None = None,
    labels: Sequence[str] = (),
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the staged interviews that have a positive weight and a unique id.

    Each row includes its `choices` from `questionnaire`, the demographic `labels`, and the `keep`
    columns evaluated against the raw row.
    """
    raw = survey["raw_waves"]
    choice_columns = [questionnaire.selected_in(raw)] if questionnaire else []
    valid_respondents = filter_valid(
        stage_attributes(raw, survey.spec, [*choice_columns, *keep])
    )
    if not labels:
        return valid_respondents
    return label_attributes(
        valid_respondents, survey.waves, survey["attribute_codes"], survey.spec, labels
    )


def get_demographic_groups(survey: Survey) -> DataFrame:
    """Return every combination of `wave_name`, `attribute_name` and `attribute_label` in the lookup tables."""
    codes = survey.waves.select("name", "provider").join(
        survey["attribute_codes"], "provider"
    )
    return codes.selectExpr("name AS wave_name", "attribute_name", "attribute_label")
