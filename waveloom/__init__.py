"""Transform the exports of a multi-wave survey into a validated relational model and weighted results."""

from waveloom.session import build_session
from waveloom.sources.survey import Survey
from waveloom.spec import ColumnRoles, IngestRules, SurveySpec

__all__ = ["ColumnRoles", "IngestRules", "Survey", "SurveySpec", "build_session"]
