"""Tests for candidate pair pruning in fuzzy name matching."""

import random

from graphdocs.operators import similarity
from graphdocs.workspace import small_table
from tests.support import rows


def test_candidate_join_prunes_pairs_with_low_trigram_overlap(spark):
    rng = random.Random(8)
    names = {"".join(rng.choices("abcde", k=20)) for _ in range(400)}
    names_df = small_table(spark, zip(names), "name string")
    candidates = rows(
        similarity._generate_candidate_pairs(
            similarity._sort_trigrams_by_frequency(names_df, names_df), 0.7
        ),
        "left_name",
        "right_name",
    )
    assert {(name, name) for name in names} <= set(candidates)
    assert len(candidates) < 1.1 * len(names)
