"""Test the built-in queries on small synthetic surveys with hand-calculated expected results."""

import hashlib
import math

import pyarrow.parquet as pq
import pytest

from tests.awkward_survey import to_export_line_rows
from tests.support import assert_rows_equal, create_string_df
from tests.tiny_survey import LOOKUP_ROWS
from waveloom.queries import catalog, ingest, quality, results
from waveloom.sources.small_tables import create_dataframe
from waveloom.sources.survey import INPUT_SCHEMAS

REGION = "government_office_region"


def make_row(
    wave: int, respid: str | None, weight: object = 1, **fields: object
) -> dict[str, str | None]:
    fields = {name: str(value) for name, value in {"weight": weight, **fields}.items()}
    return {"table_name": f"src_acme_wave_{wave}", "respid": respid, **fields}


def key(wave: int, respid: str) -> str:
    return hashlib.md5(f"wave {wave}-{respid}".encode()).hexdigest()


# The first five rows are the valid respondents. Their weights sum to 4 in each wave.
INTERVIEWS = [
    make_row(
        9,
        "a",
        3,
        gender=1,
        gor_code=1,
        mood=1,
        bus=1,
        fruit_1=1,
        fruit_2=1,
        fruit_3=1,
        q12_1=11,
        q1_1=1,
        q2_1=3,
    ),
    make_row(
        9,
        "b",
        1,
        gender=2,
        gor_code=1,
        mood=" 2 ",
        bus=2,
        fruit_1=0,
        fruit_2=1,
        q12_1=1,
        q1_1=" 1",
        q2_1=" ",
    ),
    make_row(10, "a", 1, gender=1, gor_code=1, mood=1, bus=1, fruit_1=1, q12_1=97),
    make_row(
        10, "c", 1, gender=3, gor_code=2, mood=2, bus=1, fruit_1=1, fruit_2=1, q12_1=5
    ),
    make_row(10, "d", 2, mood=2, bus=2, pet=1, fruit_2=1, q12_1=8, q12_2=12, stray="x"),
    make_row(9, "changed", mood=1),
    make_row(9, "changed", mood=2),
    *[make_row(9, "repeated", mood=1)] * 2,
    make_row(9, None, mood=2, q2_1=9),
    make_row(9, "zero", 0, mood="01"),
    make_row(10, "unreadable", "n/a", mood=7, stray="b"),
    make_row(10, "negative", -1, mood=10),
]
WAVE_COLUMNS = {
    "src_acme_wave_9": ["Mood", "respid", "Order"],
    "src_acme_wave_10": ["mood", "fruit_1", "pet"],
    "src_acme_wave_12": ["respid"],
    "src_quota 2024": ["mood"],
}
EXPORTS = {
    "drop_1/src_acme_wave_9.csv": "id,note,NOTE,note,,\n1\n2\n3,,,,,\n",
    "drop_2/src_acme_wave_9.csv": "id, Note \n1,x\n",
    "drop_2/src_acme_wave_10.csv": "id\n1,x\n2,x\n",
    "drop_2/src_acme_wave_11.csv": "note\n",
    "drop_2/src_acme_wave_12.csv": "id\n1,x\n",
    "drop_2/src_acme_wave_13.csv": b"note\n\xff\n",
}
TABLES = {
    "column_spec": [
        (name, "answer")
        for name in ("mood", "bus", "pet", "fruit_1", "fruit_2", "fruit_3", "stray")
    ]
    + [("note", "sensitive"), ("order", "reserved")],
    "wave_columns": [
        (table, "tests", name, position)
        for table, names in WAVE_COLUMNS.items()
        for position, name in enumerate(names)
    ],
    "wave_registry": LOOKUP_ROWS["wave_registry"],
    "question_registry": [(name, "", "?", "single") for name in ("mood", "bus", "pet")]
    + [("fruit", "", "?", "multi")],
    "codebook": [
        *LOOKUP_ROWS["codebook"],
        ("fruit", "fruit_3", "1", "Apple"),
        ("bus", "bus", "1", "Yes"),
        ("bus", "bus", "2", "No"),
        ("pet", "pet", "1", "Cat"),
        ("pet", "pet", "2", "Dog"),
    ],
    "wave_plan": [
        ("wave 8", "mood"),
        *[("wave 9", "mood")] * 2,
        ("wave 10", "pet"),
        ("wave 10", "ghost"),
    ],
    "attribute_codes": [
        *LOOKUP_ROWS["attribute_codes"],
        ("gender", "acme", "3", "Female"),
        ("gender", "other", "1", "male"),
        (REGION, "acme", "2", "South"),
        ("shoe_size", "acme", "1", "Small"),
    ],
    "population_targets": [
        ("gender", "Male", 100),
        ("gender", "Female", 300),
        ("gender", "Other", 100),
        (REGION, "North", 10),
        (REGION, "South", 0),
    ],
    "export_lines": [line.values() for line in to_export_line_rows(EXPORTS)],
}


def write_survey(spark, data_dir, interviews, **table_overrides) -> str:
    pq.write_table(
        create_string_df(spark, *interviews).toArrow(), data_dir / "raw_waves.parquet"
    )
    for name, rows in (TABLES | table_overrides).items():
        pq.write_table(
            create_dataframe(spark, rows, INPUT_SCHEMAS[name]).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_survey(spark, tmp_path_factory.mktemp("by-hand"), INTERVIEWS)
    return lambda query: query(spark, data_dir)


def test_header_profile_uses_raw_column_names(run):
    profiles = [
        (6, "note", "|note", 2),
        (2, "", "", 0),
        (1, "", "", 0),
        (1, "note", "", 0),
        (1, "", "", 0),
    ]
    assert_rows_equal(
        run(ingest.profile_export_headers),
        [(path, *profile) for path, profile in zip(EXPORTS, profiles)],
    )


def test_removed_column_is_counted_once_per_successful_export(run):
    assert_rows_equal(run(ingest.removed_column_counts), [("note", 2, 3)])


def test_jagged_exports_are_ranked_by_count_then_name(run):
    expected_rates = [
        (10, 2, 2, 100.0, 1, True),
        (9, 4, 2, 50.0, 2, True),
        (12, 1, 1, 100.0, 3, True),
    ]
    expected_rates += [(11, 0, 0, None, 4, False)]
    assert_rows_equal(run(ingest.jagged_rates_by_wave).drop("filename"), expected_rates)
    assert [row[1:] for row in run(ingest.most_jagged_exports).collect()] == [
        (9, 3, 2),
        (10, 2, 2),
        (12, 1, 1),
    ]


def test_column_lists_and_manifests(run):
    expected_columns = [
        ("src_acme_wave_9", "mood,respid", 2),
        ("src_acme_wave_10", "fruit_1,mood,pet", 3),
    ]
    assert_rows_equal(
        run(catalog.columns_by_table),
        [*expected_columns, ("src_acme_wave_12", "respid", 1)],
    )
    assert_rows_equal(
        run(catalog.master_column_manifest),
        [('"fruit_1",\n"mood",\n"pet",\n"respid"',)],
    )
    mood_entry = "    ('wave 9', 'mood')"
    respid_entry = "    ('wave 9', 'respid')"
    manifests = [
        ("wave 9", 9, f"{mood_entry},\n{mood_entry},\n{respid_entry}", mood_entry),
        ("wave 12", 12, "    ('wave 12', 'respid')", None),
    ]
    assert_rows_equal(
        run(catalog.wave_plan_manifest).where("wave_number != 10"), manifests
    )


def test_questions_are_inferred_from_columns(run):
    wave_10_rows = [
        ("wave 10", "mood", 1, 1, False),
        ("wave 10", "fruit", 1, 3, False),
        ("wave 10", "pet", 1, 1, True),
    ]
    assert_rows_equal(
        run(catalog.infer_wave_questions),
        [("wave 9", "mood", 1, 1, True), *wave_10_rows],
    )


def test_schema_drift_reports_dropped_and_readded_column_twice(run):
    wave_10_drift = [
        (10, 9, "fruit_1", "added"),
        (10, 9, "pet", "added"),
        (10, 9, "respid", "dropped"),
    ]
    wave_12_drift = [
        (12, 10, "respid", "added"),
        *((12, 10, name, "dropped") for name in ("mood", "fruit_1", "pet")),
    ]
    assert_rows_equal(
        run(catalog.schema_drift_between_waves), wave_10_drift + wave_12_drift
    )


def test_null_profiles(run):
    mixed = "mixed_null_and_non_null"
    assert_rows_equal(
        run(catalog.column_null_profile),
        [
            ("src_acme_wave_9", "mood", 8, 8, "no_nulls"),
            ("src_acme_wave_9", "respid", 8, 7, mixed),
            ("src_acme_wave_10", "mood", 5, 5, "no_nulls"),
            ("src_acme_wave_10", "fruit_1", 5, 2, mixed),
            ("src_acme_wave_10", "pet", 5, 1, mixed),
            ("src_acme_wave_12", "respid", 0, 0, "always_null"),
            ("src_quota 2024", "mood", 0, 0, "always_null"),
        ],
    )
    summary = [(9, 0, 1, 1), (10, 0, 2, 1), (12, 1, 0, 0), (None, 1, 0, 0)]
    assert_rows_equal(
        run(catalog.null_profile_summary),
        [(table, *counts) for table, counts in zip(WAVE_COLUMNS, summary)],
    )


def test_screening_assigns_first_matching_status(run):
    wave_9_rows = [
        ("wave 9", *status_count)
        for status_count in [
            ("valid", 2),
            ("repeated_id", 4),
            ("missing_id", 1),
            ("bad_weight", 1),
        ]
    ]
    assert_rows_equal(
        run(quality.screen_respondents),
        [*wave_9_rows, ("wave 10", "valid", 3), ("wave 10", "bad_weight", 2)],
    )


def test_attribute_labels_require_exact_match(run):
    expected = [
        ("gender", "other", "1", "male"),
        (REGION, "acme", "1", "North"),
        (REGION, "acme", "2", "South"),
    ]
    assert_rows_equal(run(quality.check_attribute_labels), expected)


def test_unmapped_values_break_ties_by_code_point_order(run):
    assert_rows_equal(
        run(quality.unmapped_answer_values),
        [
            ("wave 9", "fruit_1", "unticked", 1, 1, "0"),
            ("wave 9", "mood", "unknown_code", 1, 1, "01"),
            ("wave 10", "mood", "unknown_code", 2, 2, "10"),
            ("wave 10", "stray", "unknown_column", 2, 2, "b"),
        ],
    )


def test_choice_counts_include_all_interviews_and_unselected_choices(run):
    counts_df = run(quality.choice_selection_counts).where(
        "src_column_name IN ('mood', 'pet', 'fruit_3')"
    )
    expected = [
        ("Good", 5, 2, 9, 10),
        ("Bad", 5, 2, 9, 10),
        ("Apple", 1, 1, 9, 9),
        ("Cat", 1, 1, 10, 10),
    ]
    assert_rows_equal(
        counts_df.select(counts_df.columns[3:]), [*expected, ("Dog", 0, 0, None, None)]
    )


def test_single_choice_conflicts_ignore_exact_duplicates(run):
    assert_rows_equal(
        run(quality.single_choice_conflicts),
        [(key(9, "changed"), "mood", 2, "Bad|Good")],
    )


def test_routing_audit_counts_missing_and_unexpected_follow_ups(run):
    assert_rows_equal(
        run(quality.follow_up_routing_audit), [("wave 9", "q2_1", 2, 1, 1)]
    )


def test_straightlining_and_duplicate_interview_thresholds_are_inclusive(
    spark, tmp_path
):
    def make_answers(*codes: object) -> dict[str, object]:
        return {f"g{index}": code for index, code in enumerate(codes)}

    varied_codes = [1, 2] * 10
    grid_columns = list(make_answers(*range(20)))
    interviews = [
        make_row(9, "five", **make_answers(*[97] * 5)),
        make_row(9, "four", **make_answers(*[1] * 4, "junk")),
        make_row(9, "wavering", **make_answers(*[1] * 5, 2)),
        make_row(9, "original", **make_answers(*varied_codes)),
        make_row(9, "copy", 7, **make_answers(" 1", *varied_codes[1:])),
        make_row(10, "other wave", **make_answers(*varied_codes)),
        *(
            make_row(9, respid, **make_answers(*varied_codes[:19]))
            for respid in ("short", "also short")
        ),
    ]
    data_dir = write_survey(
        spark,
        tmp_path,
        interviews,
        column_spec=[(name, "answer") for name in grid_columns],
        question_registry=[(name, "Views", "?", "single") for name in grid_columns],
        codebook=[
            (name, name, code, f"Answer {code}")
            for name in grid_columns
            for code in ("1", "2", "97")
        ],
    )
    assert_rows_equal(
        quality.straightlining_respondents(spark, data_dir),
        [(key(9, "five"), "Views", "wave 9", 5, "97")],
    )
    duplicate_keys = [key(9, "original"), key(9, "copy")]
    assert_rows_equal(
        quality.copied_interviews(spark, data_dir),
        [
            (respondent_key, "wave 9", min(duplicate_keys), 2, 20)
            for respondent_key in duplicate_keys
        ],
    )


def test_respondent_is_counted_once_across_columns_with_same_label(run):
    assert_rows_equal(
        run(results.weighted_answer_shares).where(
            "src_question_id IN ('fruit', 'pet')"
        ),
        [
            ("wave 9", "fruit", "Apple", 1, 3.0, 4.0, 0.75),
            ("wave 9", "fruit", "Pear", 2, 4.0, 4.0, 1.0),
            ("wave 10", "fruit", "Apple", 2, 2.0, 4.0, 0.5),
            ("wave 10", "fruit", "Pear", 2, 3.0, 4.0, 0.75),
            ("wave 10", "pet", "Cat", 1, 2.0, 2.0, 1.0),
        ],
    )


def test_crosstabs_exclude_null_labels(run):
    mood_df = (
        run(results.demographic_crosstabs)
        .where("src_question_id = 'mood'")
        .drop("src_question_id")
    )
    single_respondent_groups = [("gender", "Male", "Good"), ("gender", "Female", "Bad")]
    single_respondent_groups += [(REGION, "North", "Good"), (REGION, "South", "Bad")]
    partial_share_rows = [
        ("wave 9", REGION, "North", "Good", 1, 2, 0.75),
        ("wave 9", REGION, "North", "Bad", 1, 2, 0.25),
    ]
    full_share_rows = [
        ("wave 9", *group, 1, 1, 1.0) for group in single_respondent_groups[:2]
    ] + [("wave 10", *group, 1, 1, 1.0) for group in single_respondent_groups]
    assert_rows_equal(mood_df, partial_share_rows + full_share_rows)


def test_wave_on_wave_z_scores_use_effective_sample_size(run):
    changes_df = run(results.wave_on_wave_change).where(
        "selection_text IN ('Good', 'Pear', 'Cat')"
    )
    expected_good = (
        "wave 10",
        "mood",
        "Good",
        "wave 9",
        0.25,
        0.75,
        -0.5,
        -0.5 / math.sqrt(3 / 16 * (10 / 16 + 6 / 16)),
    )
    expected_pear = (
        "wave 10",
        "fruit",
        "Pear",
        "wave 9",
        0.75,
        1.0,
        -0.25,
        -0.25 / math.sqrt(3 / 16 * 6 / 16),
    )
    assert_rows_equal(changes_df, [expected_good, expected_pear])


def test_pooled_shares_use_trailing_window(run):
    pooled_df = (
        run(results.pooled_region_shares)
        .where("src_question_id = 'mood'")
        .drop("src_question_id")
    )
    north_rows = [
        (9, "North", "Good", 2, 0.75),
        (9, "North", "Bad", 2, 0.25),
        (10, "North", "Good", 3, 0.8),
    ]
    assert_rows_equal(
        pooled_df,
        [*north_rows, (10, "North", "Bad", 3, 0.2), (10, "South", "Bad", 1, 1.0)],
    )


def test_response_rates_have_one_row_per_planned_wave_and_question(run):
    wave_10_rows = [
        ("wave 10", "pet", 3, 1, 1 / 3, 0.5),
        ("wave 10", "ghost", 3, 0, 0.0, 0.0),
    ]
    assert_rows_equal(
        run(results.question_response_rates),
        [("wave 9", "mood", 2, 2, 1.0, 1.0), *wave_10_rows],
    )


def test_scale_score_is_code_minus_one(run):
    expected = [("wave 9", "q12_1", 2, 0, 7.5, 10), ("wave 10", "q12_1", 2, 1, 6.0, 7)]
    assert_rows_equal(run(results.scale_score_summary), expected)


def test_lift_and_association(run):
    expected_pairs = [
        ("wave 9", "fruit", "Apple", "Pear", 1, 0.75, 1.0),
        ("wave 10", "fruit", "Apple", "Pear", 1, 0.25, 2 / 3),
    ]
    assert_rows_equal(run(results.option_co_selection), expected_pairs)
    assert_rows_equal(
        run(results.question_association), [("bus", "mood", 5, 20 / 9, 2 / 3)]
    )


def test_weighting_efficiency(run):
    expected = [
        ("wave 9", 2, 4.0, 1.0, 3.0, 1.6, 1.25),
        ("wave 10", 3, 4.0, 1.0, 2.0, 8 / 3, 1.125),
    ]
    assert_rows_equal(run(results.weighting_efficiency), expected)


def test_cube_grouping_sets_sum_to_grand_total(run):
    cube_df = run(results.sample_composition_cube)
    assert_rows_equal(cube_df.groupBy().sum(), [(16 * 5, 16 * 8.0)])
    by_gender_df = cube_df.where(
        f"wave_name = '(all)' AND age_group = '(all)' AND {REGION} = '(all)'"
    )
    expected = [
        ("Male", 2, 4.0),
        ("Female", 2, 2.0),
        ("(none)", 1, 2.0),
        ("(all)", 5, 8.0),
    ]
    assert_rows_equal(
        by_gender_df.select("gender", "respondents", "total_weight"), expected
    )


def test_sample_base_includes_only_labels_with_population_targets(run):
    assert_rows_equal(
        run(results.sample_against_population).drop("attribute_name"),
        [
            ("wave 9", "Male", 1, 0.5, 0.75, 0.2),
            ("wave 9", "Female", 1, 0.5, 0.25, 0.6),
            ("wave 9", "Other", 0, 0.0, 0.0, 0.2),
            ("wave 9", "North", 2, 1.0, 1.0, 1.0),
            ("wave 10", "Male", 1, 0.5, 0.5, 0.2),
            ("wave 10", "Female", 1, 0.5, 0.5, 0.6),
            ("wave 10", "Other", 0, 0.0, 0.0, 0.2),
            ("wave 10", "North", 1, 1.0, 1.0, 1.0),
        ],
    )


def test_disclosure_risk_flags_cells_smaller_than_five(spark, tmp_path):
    genders = [2, 2, 2, 3, 3, 1, 1, 1, 1, "unknown"]
    data_dir = write_survey(
        spark,
        tmp_path,
        [make_row(9, str(n), gender=gender) for n, gender in enumerate(genders)],
    )
    assert_rows_equal(
        results.disclosure_risk_by_wave(spark, data_dir), [("wave 9", 10, 3, 1, 5, 0.5)]
    )
