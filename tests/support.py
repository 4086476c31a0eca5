"""Test helpers for building small graphs and comparing results."""

import json
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from graphdocs.jobs.dataset import TABLE_SCHEMAS, VOCABULARY
from graphdocs.jobs.sql import build_sql_query
from graphdocs.model import EXPORT_SCHEMA
from graphdocs.operators.triples import normalize
from graphdocs.sinks.editions import get_current_path
from graphdocs.workspace import small_table

TYPE = VOCABULARY.type
LABEL = VOCABULARY.label
SAME_AS = VOCABULARY.same_as
XSD = VOCABULARY.xsd

# On tiny inputs, code generation takes longer than interpreted execution.
NO_CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}

# Force multiple partitions and shuffle joins so that small inputs execute like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _node_kind(node: str) -> str:
    return "bnode" if node.startswith("_:") else "uri"


def link(s: str, p: str, o: str) -> tuple:
    """Build a raw triple whose object is a URI, or a blank node if it starts with ``_:``."""
    return s, _node_kind(s), p, o, _node_kind(o), None, None


def literal(
    s: str, p: str, text: str, datatype: str | None = None, lang: str | None = None
) -> tuple:
    """Build a raw triple with a literal object. ``datatype`` is the local name of an XSD type."""
    return s, _node_kind(s), p, text, "literal", datatype and XSD + datatype, lang


def raw_graph(spark, triples) -> DataFrame:
    return small_table(
        spark,
        [(3 * index, *triple) for index, triple in enumerate(triples)],
        EXPORT_SCHEMA,
    )


def graph(spark, triples) -> DataFrame:
    return normalize(raw_graph(spark, triples), VOCABULARY)


def write_dataset(spark, output_dir: Path, **tables: list) -> str:
    """Write the given dataset tables as Parquet. Pass triples without IDs, as these are generated."""
    for name, records in tables.items():
        schema = TABLE_SCHEMAS[name]
        df = (
            raw_graph(spark, records)
            if schema == EXPORT_SCHEMA
            else small_table(spark, records, schema)
        )
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def edge_list(spark, pairs) -> DataFrame:
    return small_table(spark, pairs, "src string, dst string")


def sparql_results_json(solutions: list) -> str:
    return json.dumps({"head": {"vars": []}, "results": {"bindings": solutions}})


def solution(triple: tuple) -> dict:
    """Convert a raw triple to a solution in the SPARQL JSON results format."""
    s, s_kind, p, o, o_kind, datatype, lang = triple
    obj = {"type": o_kind, "value": o, "datatype": datatype, "xml:lang": lang}
    return {
        "subject": {"type": s_kind, "value": s},
        "predicate": {"type": "uri", "value": p},
        "object": {name: value for name, value in obj.items() if value is not None},
    }


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


def read_published(spark, table_dir: Path) -> DataFrame:
    return spark.read.parquet(get_current_path(spark, str(table_dir)))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def select(data_dir: str, view: str, statement: str) -> list[tuple]:
    """Query the tables in DuckDB, with the SQL definition of ``view`` available as a CTE."""
    return (
        connect(data_dir)
        .sql(f"WITH {view} AS ({build_sql_query(view)}) {statement}")
        .fetchall()
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_matches_definition(actual: pa.Table, job: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the output of the job's SQL definition."""
    expected = connect(data_dir).sql(build_sql_query(job)).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)
