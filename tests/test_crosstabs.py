"""Test that crosstabs count choices in each of a respondent's groups, using a single long grouping key for efficiency."""

import re

from tests.support import assert_rows_equal, get_physical_plan
from waveloom.analysis.shares import compute_crosstabs
from waveloom.operators.questionnaire import Choice, Questionnaire
from waveloom.sources.small_tables import create_dataframe


def test_aggregates_on_single_long_key_and_counts_respondents_once_per_option_and_base(
    spark,
):
    codes = [
        ("fruit", "Apple", "1"),
        ("fruit", "Apple", "2"),
        ("fruit", "Pear", "3"),
        ("pet", "Cat", "4"),
    ]
    questionnaire = Questionnaire(
        Choice(name, text, f"q{code}", "1", name, "multi", "")
        for name, text, code in codes
    )
    rows = [
        ("wave 1", 1.0, [2, 0, 3, 1], "North", "Young"),
        ("wave 1", 3.0, [2], "North", None),
        ("wave 1", 5.0, [], "North", "Old"),
        ("wave 2", 2.0, [1], None, "North"),
    ]
    respondents_df = create_dataframe(
        spark,
        rows,
        "wave_name string, weight double, choices array<int>, area string, age string",
    )
    crosstabs_df = compute_crosstabs(respondents_df, questionnaire, ["area", "age"])

    (grouping_keys,) = re.findall(
        r"HashAggregate\(keys=\[(.*?)\], functions=\[partial_count",
        get_physical_plan(crosstabs_df),
    )
    assert re.fullmatch(r"\w+#\d+L", grouping_keys)
    assert_rows_equal(
        crosstabs_df,
        [
            ("wave 1", "area", "North", "fruit", "Apple", 1, 2, 0.25),
            ("wave 1", "area", "North", "fruit", "Pear", 2, 2, 1.0),
            ("wave 1", "area", "North", "pet", "Cat", 1, 1, 1.0),
            ("wave 1", "age", "Young", "fruit", "Apple", 1, 1, 1.0),
            ("wave 1", "age", "Young", "fruit", "Pear", 1, 1, 1.0),
            ("wave 1", "age", "Young", "pet", "Cat", 1, 1, 1.0),
            ("wave 2", "age", "North", "fruit", "Apple", 1, 1, 1.0),
        ],
    )
