"""Streaming jobs that consume a graph's change feed. Implied datatypes must already be filled in."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    pmod,
    timestamp_diff,
    when,
    xxhash64,
)

from graphdocs.functions.keys import feature_key
from graphdocs.functions.terms import is_value_of
from graphdocs.model import TRIPLE, TRIPLE_SCHEMA
from graphdocs.operators.changes import apply_edits, filter_edits, get_latest_edits
from graphdocs.operators.documents import DocumentRules, Documents
from graphdocs.operators.joins import skew_join
from graphdocs.operators.schemas import flatten_schemas
from graphdocs.operators.triples import filter_resolved, distinct_subjects
from graphdocs.sinks.store import FileStore
from graphdocs.streaming.base import FeedJob
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize, materialize_with_metrics

STATE_SCHEMA = (
    f"{TRIPLE_SCHEMA}, is_present boolean, change_id bigint, changed_at timestamp_ntz"
)

# Target number of triples per export bucket. The bucket count is capped to keep file listing fast.
BUCKET_ROWS = 20_000
MAX_BUCKETS = 16_384


class GraphState(FeedJob):
    """Track the latest state of every edited triple.

    Deleted triples are kept as tombstones so that an older, late-arriving add cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = self.table("triple_states", STATE_SCHEMA, TRIPLE)

    def updates(self, feed: DataFrame) -> DataFrame:
        return get_latest_edits(feed)

    def commit(self, batch: DataFrame) -> None:
        self.states.upsert(batch)

    def result(self) -> DataFrame:
        return self.states.read()


class DocumentSync(FeedJob):
    """Initialize a document store from ``graph`` and keep it in sync with the change feed.

    Each batch rebuilds the documents of its edited subjects from their exported triples and accumulated
    edit states. Streaming state never holds a whole subject, so subjects can be of any size. The first
    run partitions the export into hash buckets by subject, and each batch reads only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        graph: DataFrame,
        rules: DocumentRules,
        bucket_rows: int = BUCKET_ROWS,
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.store = FileStore(spark, f"{folder}/store")
        self.states = self.table(
            "triple_states",
            f"{STATE_SCHEMA}, bucket int",
            [*TRIPLE, "bucket"],
            "bucket",
        )

        layout = self.table("layout", "n_buckets int", ["n_buckets"])
        layout.initialize(
            graph.selectExpr(
                f"int(least(count(*) DIV {bucket_rows} + 1, {MAX_BUCKETS})) AS n_buckets"
            )
        )
        self.bucket = pmod(xxhash64("s"), lit(layout.read().first().n_buckets)).cast(
            "int"
        )
        export = self.table(
            "export", f"{TRIPLE_SCHEMA}, bucket int", ["s", "bucket"], "bucket"
        )
        export.initialize(filter_resolved(graph).withColumn("bucket", self.bucket))
        self.export = export.read()
        if not self.store.documents.exists():
            self.store.upsert_documents(Documents.of_graph(graph, rules).nested())

    def updates(self, feed: DataFrame) -> DataFrame:
        return get_latest_edits(filter_resolved(feed))

    def commit(self, batch: DataFrame) -> None:
        # Switch to the main session: the stream's session has no AQE, so every task would write a file to every bucket.
        batch = materialize(batch, self.spark).withColumn("bucket", self.bucket)
        self.states.upsert(batch)
        edited_subjects, metrics = materialize_with_metrics(
            batch.select("s", "bucket").distinct(), buckets=collect_set("bucket")
        )
        bucket_filter = (
            f"bucket IN ({', '.join(map(str, metrics['buckets'])) or 'NULL'})"
        )
        exported, states = (
            skew_join(
                df.filter(bucket_filter), edited_subjects.select("s"), "s", "semi"
            )
            for df in (self.export, self.states.read())
        )
        triples = materialize(
            apply_edits(exported, states).withColumn("copies", expr("1L"))
        )
        rebuilt_docs = Documents.of_bag(triples, self.rules).nested()
        self.store.documents.upsert(
            self.store.prepare(rebuilt_docs),
            delete=edited_subjects.selectExpr("s AS doc_uri"),
        )

    def result(self) -> DataFrame:
        return self.store.documents.read()


class SchemaDiscovery(FeedJob):
    """Detect schema drift by comparing the keys and datatypes of added values with the stored ``schemas``."""

    def __init__(
        self, spark: SparkSession, folder: str, schemas: DataFrame, rules: DocumentRules
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.known = (
            flatten_schemas(schemas)
            .groupBy("feature_key")
            .agg(collect_set("datatype").alias("known_datatypes"))
        )
        schema = (
            "feature_key string, datatype string, novelty string, n_adds bigint, "
            "first_seen timestamp_ntz, last_seen timestamp_ntz"
        )
        self.findings = self.table("findings", schema, ["feature_key", "datatype"])

    def updates(self, feed: DataFrame) -> DataFrame:
        return (
            filter_edits(feed)
            .filter(col("is_add") & self.rules.is_feature())
            .select("change_id", "changed_at", "p", "o_datatype")
            .dropDuplicates(["change_id"])
            .groupBy(
                feature_key(col("p")).alias("feature_key"),
                col("o_datatype").alias("datatype"),
            )
            .agg(
                count("*").alias("n_adds"),
                F.min("changed_at").alias("first_seen"),
                F.max("changed_at").alias("last_seen"),
            )
        )

    def commit(self, batch: DataFrame) -> None:
        novelty = (
            when(isnull("known_datatypes"), "new_key")
            .when(array_contains("known_datatypes", col("datatype")), "known")
            .otherwise("new_datatype")
        )
        self.findings.upsert(
            batch.join(self.known, "feature_key", "left").withColumn("novelty", novelty)
        )

    def result(self) -> DataFrame:
        return self.findings.read()


class EditBursts(FeedJob):
    """Sessionize each subject's edits into bursts, splitting on inactivity longer than ``gap``.

    The stream aggregates edits into tumbling windows (slots) of length ``gap``, within which a burst
    cannot split. Slots are then merged into bursts, so a subject has at most one row per slot regardless
    of edit volume, and a late edit can still merge two bursts.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta):
        super().__init__(spark, folder)
        self.gap_micros = gap // timedelta(microseconds=1)
        stats_schema = "first_edit timestamp_ntz, last_edit timestamp_ntz, n_adds bigint, n_deletes bigint"
        self.slots = self.table(
            "slots", f"s string, slot bigint, {stats_schema}", ["s", "slot"]
        )
        self.bursts = self.table("bursts", f"s string, {stats_schema}", ["s"])

    def updates(self, feed: DataFrame) -> DataFrame:
        elapsed_micros = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', changed_at)"
        return (
            filter_edits(feed)
            .select("change_id", "changed_at", "s", "is_add")
            .dropDuplicates(["change_id"])
            .groupBy("s", expr(f"{elapsed_micros} DIV {self.gap_micros}").alias("slot"))
            .agg(
                F.min("changed_at").alias("first_edit"),
                F.max("changed_at").alias("last_edit"),
                count_if("is_add").alias("n_adds"),
                count_if(~col("is_add")).alias("n_deletes"),
            )
        )

    def commit(self, batch: DataFrame) -> None:
        edited_subjects = distinct_subjects(self.slots.upsert(batch))
        subject_window = Window.partitionBy("s").orderBy("slot")
        idle_micros = timestamp_diff(
            "MICROSECOND", lag("last_edit").over(subject_window), col("first_edit")
        )
        self.bursts.upsert(
            skew_join(self.slots.read(), edited_subjects, "s", "semi")
            .withColumn("pause", idle_micros)
            .withColumn(
                "burst", count_if(col("pause") > self.gap_micros).over(subject_window)
            )
            .groupBy("s", "burst")
            .agg(
                F.min("first_edit").alias("first_edit"),
                F.max("last_edit").alias("last_edit"),
                F.sum("n_adds").alias("n_adds"),
                F.sum("n_deletes").alias("n_deletes"),
            )
        )

    def result(self) -> DataFrame:
        return self.bursts.read()


class NewMemberEnrichment(FeedJob):
    """Enrich subjects that the feed adds to a class with their triples from ``enrichments``.

    ``membership`` is the condition that matches membership triples. Existing members in ``graph`` are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        graph: DataFrame,
        membership: Column,
        enrichments: DataFrame,
        vocabulary: Vocabulary,
    ):
        super().__init__(spark, folder)
        self.membership = membership
        self.vocabulary = vocabulary
        # Materialize both up front to avoid recomputing them for every batch.
        self.old_members = materialize(distinct_subjects(graph.filter(membership)))
        self.enrichments = materialize(filter_resolved(enrichments))
        self.members = self.table("members", "s string, joined_at timestamp_ntz", ["s"])
        self.triples = self.table("enrichment_triples", TRIPLE_SCHEMA, ["s"])

    def updates(self, feed: DataFrame) -> DataFrame:
        membership_adds = filter_edits(feed).filter(col("is_add") & self.membership)
        return membership_adds.groupBy("s").agg(F.min("changed_at").alias("joined_at"))

    def commit(self, batch: DataFrame) -> None:
        new_members = materialize(batch.join(self.old_members, "s", "anti"))
        # Write triples before recording their members, so a failure between the two writes loses no data.
        pending_members = new_members.select("s").join(self.members.read(), "s", "anti")
        self.triples.upsert(skew_join(self.enrichments, pending_members, "s", "semi"))
        self.members.upsert(new_members)

    def result(self) -> DataFrame:
        label = F.min(when(is_value_of(self.vocabulary.label), col("o"))).alias("label")
        summary = (
            self.triples.read().groupBy("s").agg(count("*").alias("n_triples"), label)
        )
        return self.members.read().join(summary, "s", "left").fillna(0, ["n_triples"])
