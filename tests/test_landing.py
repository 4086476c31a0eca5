"""Test paginated harvests and the property graph against the SQL definition of their triple pool."""

import pytest

from graphdocs.jobs.builds import build_property_graph
from graphdocs.jobs.harvests import harvest_resume_by_page
from graphdocs.plans.landing import PagedHarvest
from graphdocs.plans.spec import JobSpec, Source
from graphdocs.sources.endpoints import EndpointClient
from graphdocs.sources.paged import HarvestError
from tests.endpoint import FakeEndpoint
from tests.support import (
    link,
    literal,
    read_published,
    raw_graph,
    rows,
    select,
    solution,
)

ENDPOINT_URL = "https://kb.example/sparql"
QUERY = "?subject ?predicate ?object"
SOLUTION_VIEWS = {
    "class_members": "member_solutions",
    "class_neighbours": "neighbour_solutions",
    "sameas_rekey": "linked_member_solutions",
    "sameas_neighbours": "linked_neighbour_solutions",
}


def test_duplicates_span_pages_and_partially_written_page_is_reprocessed(
    spark, tmp_path, monkeypatch
):
    seat_links = [link(f"firm{n}", "x/seat", "town") for n in range(5)]
    triples = [*seat_links, literal("town", "a", "1"), link("town", "b", "_:x")]
    raw_graph(spark, triples).write.parquet(str(tmp_path / "graph"))
    source = Source(
        "towns",
        "entities",
        "graph",
        f"?firm x:seat ?subject . {QUERY}",
        {"x": "x/"},
        9,
        page_size=4,
    )
    harvest = PagedHarvest(spark, JobSpec((source,)), str(tmp_path), str(tmp_path))
    harvest.run(max_pages=1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("graphdocs.plans.landing.complete_edition", lambda *_: 1 / 0)
        harvest.run()
    harvest.run(pages_per_edition=1)
    pages = rows(harvest.pages(), "page_no", "n_solutions", "n_triples", "run_no")
    assert pages == [(0, 4, 4, 1), (1, 4, 1, 3), (2, 1, 0, 3)]
    assert rows(harvest.triples(), "page_offset", "p", "copies") == [
        (0, "a", 4),
        (4, "a", 1),
    ]


@pytest.mark.parametrize(
    "row_limit, faults, failed, n_pages",
    [
        (None, {"broken": (10,)}, [(10, "bad_status")], 3),
        (40, {"cap": 7}, [(0, "short"), (10, "short")], 4),
    ],
)
def test_failed_and_truncated_pages_are_reported_and_retried(
    spark, tmp_path, row_limit, faults, failed, n_pages
):
    solutions = [solution(link(f"s{n:02}", "p", "o")) for n in range(25)]

    def make_harvest(endpoint: FakeEndpoint) -> PagedHarvest:
        source = Source(
            "remote", "entities", ENDPOINT_URL, QUERY, row_limit=row_limit, page_size=10
        )
        return PagedHarvest(
            spark,
            JobSpec((source,), client=EndpointClient(endpoint, 1, 1)),
            None,
            str(tmp_path),
        )

    failing_harvest = make_harvest(
        FakeEndpoint(solutions, tmp_path / "first", **faults)
    )
    with pytest.raises(HarvestError, match=failed[0][1]):
        failing_harvest.run(pages_per_edition=2)
    failures_df = read_published(spark, f"{failing_harvest.folder}/failed_requests")
    reported_failures = rows(
        failures_df, "page_offset", "cause", "endpoint", "query_text"
    )
    assert reported_failures == [(*failure, ENDPOINT_URL, QUERY) for failure in failed]
    assert failing_harvest.pages().count() == n_pages - len(failed)

    resumed_harvest = make_harvest(
        endpoint := FakeEndpoint(solutions, tmp_path / "second")
    )
    resumed_harvest.run()
    assert len(endpoint.queries) == len(failed) and endpoint.offsets == [
        offset for offset, _ in failed
    ]
    assert rows(resumed_harvest.triples(), "s", "copies") == [
        (f"s{n:02}", 1) for n in range(25)
    ]
