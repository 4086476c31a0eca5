"""Streaming jobs that consume endpoint responses as a running harvest writes them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnull, lit

from graphdocs.model import PAGE, RESPONSE_SCHEMA, TRIPLE_SCHEMA
from graphdocs.operators.joins import skew_join
from graphdocs.operators.triples import without_predicates
from graphdocs.sources import responses
from graphdocs.streaming.base import FeedJob
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize


class PageIngest(FeedJob):
    """Maintain a table of the triples from each page's latest valid response.

    A newer valid response replaces the entire page. Older or invalid responses never overwrite it.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: DataFrame,
        vocabulary: Vocabulary,
    ):
        super().__init__(spark, folder)
        self.exclusions = sources.select("source_id", "exclude_patterns")
        self.vocabulary = vocabulary
        id_schema = "source_id bigint, page_offset bigint, fetch_id bigint"
        self.pages = self.table(
            "pages", f"{id_schema}, fetched_at timestamp_ntz, n_solutions bigint", PAGE
        )
        self.triples = self.table(
            "triples", f"{id_schema}, row_no int, {TRIPLE_SCHEMA}", PAGE
        )
        self.quarantine = self.table(
            "quarantine", f"{RESPONSE_SCHEMA}, fault string", ["fetch_id"]
        )

    def updates(self, feed: DataFrame) -> DataFrame:
        return responses.validate_responses(feed)

    def commit(self, batch: DataFrame) -> None:
        batch = materialize(
            batch.withColumn(
                "response_body", expr("if(fault IS NULL, NULL, response_body)")
            )
        )
        self.quarantine.upsert(responses.get_invalid_responses(batch))

        stored_pages = self.pages.read().selectExpr(
            *PAGE, "struct(fetched_at, fetch_id) AS landed"
        )
        page_updates = (
            responses.get_current_responses(batch)
            .join(stored_pages, list(PAGE), "left")
            .filter("landed IS NULL OR struct(fetched_at, fetch_id) > landed")
        )
        triples = responses.extract_resolved_triples(
            skew_join(page_updates, self.exclusions, "source_id", "left"),
            self.vocabulary,
        )
        # Write triples before recording their pages, so a failure between the two writes loses no data.
        self.triples.upsert(
            without_predicates(triples, col("exclude_patterns")), delete=page_updates
        )
        self.pages.upsert(page_updates)

    def result(self) -> DataFrame:
        counts = self.triples.read().groupBy(*PAGE).agg(count("*").alias("n_triples"))
        return (
            self.pages.read()
            .drop("fetched_at")
            .join(counts, list(PAGE), "left")
            .fillna(0, ["n_triples"])
        )


class FetchHealth(FeedJob):
    """Track hourly request, failure and solution counts for each endpoint."""

    def __init__(self, spark: SparkSession, folder: str, sources: DataFrame):
        super().__init__(spark, folder)
        self.endpoints = sources.select("source_id", "endpoint")
        schema = (
            "endpoint string, hour_start timestamp_ntz, n_fetches bigint, n_failed bigint, "
            "n_solutions bigint, failure_rate double"
        )
        self.hours = self.table("hours", schema, ["endpoint", "hour_start"])

    def updates(self, feed: DataFrame) -> DataFrame:
        # Build the timestamp from its fields, because date_trunc would convert through the session time zone.
        hour_start = expr(
            "make_timestamp_ntz(year(fetched_at), month(fetched_at), day(fetched_at), hour(fetched_at), 0, 0)"
        )
        return (
            responses.validate_responses(feed)
            .select(
                "fetch_id", "source_id", "n_solutions", hour_start.alias("hour_start")
            )
            .dropDuplicates(["fetch_id"])
            .join(self.endpoints, "source_id", "left")
            .fillna("unknown", ["endpoint"])
            .groupBy("endpoint", "hour_start")
            .agg(
                count("*").alias("n_fetches"),
                count_if(isnull("n_solutions")).alias("n_failed"),
                coalesce(F.sum("n_solutions"), lit(0)).alias("n_solutions"),
            )
            .withColumn("failure_rate", col("n_failed") / col("n_fetches"))
        )

    def commit(self, batch: DataFrame) -> None:
        self.hours.upsert(batch)

    def result(self) -> DataFrame:
        return self.hours.read()
