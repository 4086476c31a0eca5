"""Test ML jobs against simple baselines on held-out data, and name matching against brute force."""

import random
from collections import defaultdict
from itertools import islice
from pathlib import Path
from statistics import mean

import numpy as np
import pytest

from graphdocs.jobs import predictions
from graphdocs.jobs.dataset import DIRECT, main_graph
from graphdocs.operators.similarity import similar_names
from graphdocs.workspace import small_table
from tests.brute_force import build_adjacency
from tests.support import LABEL, SAME_AS, TYPE, connect, rows, select


def write_modified_dataset(
    data_dir: str, output_dir: Path, **table_queries: str
) -> str:
    """Write the result of each query as a Parquet table and return the dataset directory."""
    for table_name, query in table_queries.items():
        connect(data_dir).execute(
            f"COPY ({query}) TO '{output_dir}/{table_name}.parquet'"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def profiles(medium_data) -> dict[str, tuple[str | None, set]]:
    """Map each subject to its type and set of predicates."""
    query = f"""
        SELECT s, min(o) FILTER (p = '{TYPE}' AND o_kind = 'uri'), list(p) FROM main_graph WHERE is_resolved GROUP BY s
    """
    return {
        s: (type_uri, set(predicates))
        for s, type_uri, predicates in select(medium_data, "main_graph", query)
    }


def test_sameas_matcher_outperforms_label_baseline(spark, medium_data, tmp_path):
    holdout_condition = "proposed_at >= '2024-02-01'"
    masked_data_dir = write_modified_dataset(
        medium_data,
        tmp_path,
        link_reviews=f"SELECT * REPLACE (if({holdout_condition}, NULL, is_same) AS is_same) FROM link_reviews",
        **{
            name: f"FROM {name} WHERE p <> '{SAME_AS}'"
            for name in ("entity_triples", "linked_triples")
        },
    )
    predictions_by_id = {
        row.review_id: row
        for row in predictions.learn_sameas_matcher(spark, masked_data_dir).collect()
    }

    shares_label = f"""EXISTS (
        FROM entity_triples e JOIN linked_triples l ON e.p = l.p AND lower(e.o) = lower(l.o)
        WHERE e.p = '{LABEL}' AND e.s = entity_uri AND l.s = linked_uri
    )"""
    query = f"SELECT review_id, is_same, {shares_label} FROM link_reviews WHERE {holdout_condition} OR is_same IS NULL"
    reviews = connect(medium_data).sql(query).fetchall()
    labelled = [
        (predictions_by_id[review_id], is_same, baseline)
        for review_id, is_same, baseline in reviews
        if is_same is not None
    ]
    baseline_error_rate = mean(baseline != is_same for _, is_same, baseline in labelled)
    assert set(predictions_by_id) == {review[0] for review in reviews}
    assert (
        mean(row.predicted_same != is_same for row, is_same, _ in labelled)
        < baseline_error_rate / 2
    )
    assert (
        mean((row.probability - is_same) ** 2 for row, is_same, _ in labelled)
        < baseline_error_rate / 2
    )


def test_partner_link_prediction_outperforms_popularity_baseline(spark, medium_data):
    query = f"""
        SELECT least(s, o), greatest(s, o), min(triple_id) % 10 = 0 FROM entity_triples
        WHERE p = '{DIRECT}partner' AND o_kind = 'uri' AND s <> o GROUP BY ALL
    """
    pairs = connect(medium_data).sql(query).fetchall()
    partners = build_adjacency(
        edge
        for a, b, is_held_out in pairs
        if not is_held_out
        for edge in ((a, b), (b, a))
    )
    nodes_by_degree = sorted(partners, key=lambda node: (-len(partners[node]), node))
    baseline = {
        s: list(
            islice((c for c in nodes_by_degree if c != s and c not in partners[s]), 10)
        )
        for s in partners
    }

    predicted = defaultdict(list)
    scores = defaultdict(list)
    for s, hit_rank, candidate, score in rows(
        predictions.predict_partner_links(spark, medium_data)
    ):
        assert hit_rank == len(predicted[s]) + 1
        assert candidate in partners and candidate not in {
            s,
            *partners[s],
            *predicted[s],
        }
        predicted[s].append(candidate)
        scores[s].append(score)

    def count_hits(rankings: dict) -> int:
        return sum(
            b in rankings.get(a, ()) or a in rankings.get(b, ())
            for a, b, is_held_out in pairs
            if is_held_out
        )

    assert {s: len(candidates) for s, candidates in predicted.items()} == dict.fromkeys(
        partners, 10
    )
    assert all(
        node_scores == sorted(node_scores, reverse=True)
        for node_scores in scores.values()
    )
    assert count_hits(predicted) > 2 * count_hits(baseline)


def test_embeddings_cover_all_terms_and_training_converges(spark, medium_data, caplog):
    vectors = {
        (row.kind, row.term): row.vector
        for row in predictions.entity_embeddings(spark, medium_data).collect()
    }
    terms_query = """
        SELECT 'entity', s FROM entity_triples UNION SELECT 'entity', o FROM entity_triples WHERE o_kind <> 'literal'
        UNION SELECT 'predicate', p FROM entity_triples
    """
    assert set(vectors) == set(connect(medium_data).sql(terms_query).fetchall())
    assert np.isfinite(list(vectors.values())).all()
    assert np.abs(list(vectors.values())).max(axis=1).min() > 0
    assert "converged" not in caplog.text


@pytest.mark.parametrize("threshold", [0.4, 0.7, 1.0])
def test_similar_names_matches_brute_force(spark, threshold):
    rng = random.Random(6)
    stems = [
        "".join(rng.choices("abcdef", k=length))
        for length in (2, 3, 4, 5, 7, 12, 12, 30, 70, 90, 200)
    ]

    def generate_variants(count: int) -> list[str]:
        samples = (
            (rng.choice(stems), rng.choice([0, 0, 0.1, 0.3, 0.5])) for _ in range(count)
        )
        return [
            stem[int(len(stem) * trim_ratio) :] + rng.choice(["", "", "a", "xy"])
            for stem, trim_ratio in samples
        ]

    def jaccard(*names: str) -> float:
        a, b = ({name[i : i + 3] for i in range(len(name) - 2)} for name in names)
        return len(a & b) / max(len(a | b), 1)

    left = list(enumerate(generate_variants(80)))
    right = list(enumerate(generate_variants(120)))
    input_dfs = small_table(spark, left, "a int, name string"), small_table(
        spark, right, "b int, name string"
    )
    assert rows(similar_names(*input_dfs, threshold), "a", "b", "similarity") == [
        (a, b, jaccard(x, y))
        for a, x in left
        for b, y in right
        if jaccard(x, y) >= threshold
    ]
