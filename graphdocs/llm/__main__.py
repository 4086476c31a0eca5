"""Run one corpus job: ``python -m graphdocs.llm JOB DATA_FOLDER OUTPUT_FOLDER``."""

import argparse
import logging

from graphdocs.llm import entities, jobs
from graphdocs.session import get_session
from graphdocs.sinks.editions import publish_table

JOBS = (
    jobs.balanced_shards,
    jobs.document_languages,
    jobs.toxicity_scores,
    jobs.secret_findings,
    jobs.benchmark_overlap,
    jobs.near_duplicate_groups,
    jobs.similar_vectors,
    jobs.license_findings,
    jobs.token_round_trip,
    entities.similar_entities,
)


def main(argv: list[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="graphdocs.llm", description="Apply one operator to a whole corpus."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="folder that holds the tables")
    parser.add_argument("output_dir", help="where to publish the result")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("graphdocs").setLevel(logging.INFO)
    publish_table(
        jobs_by_name[args.job](get_session(args.job), args.data_dir), args.output_dir
    )


if __name__ == "__main__":
    main()
