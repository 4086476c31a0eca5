"""Reference DuckDB queries over the corpus tables, for jobs whose output can be expressed in SQL."""

from pathlib import Path

BENCHMARK_OVERLAP = (Path(__file__).parent / "benchmark_overlap.sql").read_text(
    encoding="utf-8"
)
