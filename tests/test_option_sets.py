"""Test that frequent itemsets match brute-force counts regardless of how respondents are partitioned."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tests.support import assert_rows_equal, get_physical_plan
from waveloom.analysis import option_sets
from waveloom.operators.questionnaire import Choice, Questionnaire
from waveloom.sources.small_tables import create_dataframe


def test_counts_itemsets_of_all_sizes_across_partitions_and_batches(spark, monkeypatch):
    monkeypatch.setattr(option_sets, "_SETS_PER_BUNDLE", 4)
    rng = random.Random(5)
    baskets = [
        [item for item in range(7) if rng.random() < 0.8 - item / 9] for _ in range(300)
    ]
    questionnaire = Questionnaire(
        Choice("q", f"label {n}", f"c{n}", "1", "id", "multi", None) for n in range(7)
    )
    respondents = create_dataframe(
        spark, ([basket] for basket in baskets), "choices array<int>"
    ).repartition(3)
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 8)
        for items in combinations(basket, size)
    )

    actual = option_sets.find_frequent_itemsets(
        respondents, questionnaire, Fraction(1, 20)
    )
    assert "ExistingRDD" not in get_physical_plan(actual)
    expected = [
        (",".join(f"c{item}" for item in items), len(items), n, n / 300)
        for items, n in counts.items()
    ]
    assert_rows_equal(actual, [row for row in expected if row[2] >= 15])
