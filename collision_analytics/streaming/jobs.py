"""Streaming jobs over arriving extract files.

Each job starts its query (or queries), waits for it to stop (with the
default trigger, once everything that has arrived is processed), and
returns the result as it stands in the job's output folder.  A batch
that was running when a job stopped is replayed from the checkpoint on
restart, and every sink write is idempotent for a replayed batch.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from collision_analytics import schemas
from collision_analytics.plans.analyses import male_fatality_crashes
from collision_analytics.plans.quality import quarantine_reason
from collision_analytics.plans.report import crash_report, write_report
from collision_analytics.sources.owned import claim, replace_output
from collision_analytics.sources.tables import LOADERS, load_persons, load_units
from collision_analytics.streaming.sources import arrivals, raw_schema

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, trigger: Mapping[str, object] | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to end; if one fails, stop the others and raise its error."""
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(1)
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()


def male_fatality_crash_count(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: Mapping[str, object] | None = None,
) -> DataFrame:
    """Running count of distinct crashes in which a male died, as persons rows arrive.

    Crash ids are deduplicated in the streaming state, so a crash seen in
    a later batch is not counted again; the one-row count is rewritten
    after every batch.
    """
    persons = load_persons(arrivals(spark, source, "persons", files_per_batch))
    kept = persons.where((F.col("DEATH_CNT") > 0) & (F.col("PRSN_GNDR_ID") == "MALE"))
    counts = kept.select("CRASH_ID").dropDuplicates(["CRASH_ID"]).groupBy().agg(
        F.count(F.lit(1)).alias("CRASH_CNT")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_output(spark, output, batch.write.mode("overwrite").parquet)

    no_rows = load_persons(spark.createDataFrame([], raw_schema("persons")))
    replace_output(spark, output, male_fatality_crashes(no_rows).write.mode("ignore").parquet)
    query = _start(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish),
        trigger,
    )
    query.awaitTermination()
    return spark.read.parquet(output)


def colour_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: Mapping[str, object] | None = None,
) -> DataFrame:
    """Units per colour over all rows arrived so far, rewritten after every batch."""
    units = arrivals(spark, source, "units", files_per_batch)
    counts = units.groupBy("VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("UNIT_CNT"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_output(spark, output, batch.write.mode("overwrite").parquet)

    none = spark.createDataFrame([], "VEH_COLOR_ID string, UNIT_CNT bigint")
    replace_output(spark, output, none.write.mode("ignore").parquet)
    query = _start(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish),
        trigger,
    )
    query.awaitTermination()
    return spark.read.schema("VEH_COLOR_ID string, UNIT_CNT bigint").parquet(output)


def charges_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: Mapping[str, object] | None = None,
) -> DataFrame:
    """Append arriving charges rows to ``output``, each distinct row exactly once.

    Rows already written are remembered in the streaming state; the file
    sink commits each batch exactly once.  Rows that another job put into
    ``output`` are unknown to that state, so such a folder is refused.
    """
    claim(spark, output)
    charges = arrivals(spark, source, "charges", files_per_batch)
    query = _start(
        charges.dropDuplicates()
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output),
        trigger,
    )
    query.awaitTermination()
    return spark.read.schema(raw_schema("charges")).parquet(output)


def units_quarantine(
    spark: SparkSession,
    source: str,
    clean_output: str,
    quarantine_output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: Mapping[str, object] | None = None,
) -> DataFrame:
    """Route arriving units rows: loadable rows typed to ``clean_output``, the rest with
    their ``REASON`` to ``quarantine_output``.  Returns the quarantine.

    Two queries read the arrivals, each with its own checkpoint and an
    exactly-once file sink; their filters are complementary, so every row
    reaches exactly one output.
    """
    units = arrivals(spark, source, "units", files_per_batch)
    reason = quarantine_reason(units)
    clean = load_units(units.where(reason.isNull()))
    stored = [F.col(c) for c in schemas.column_names("units")]
    quarantined = units.select(*stored, reason.alias("REASON")).where(F.col("REASON").isNotNull())
    queries = [
        _start(
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .option("path", path),
            trigger,
        )
        for name, df, path in (
            ("clean", clean, clean_output),
            ("quarantine", quarantined, quarantine_output),
        )
    ]
    _await_all(queries)
    return spark.read.schema(quarantined.schema).parquet(quarantine_output)


def report_refresh(
    spark: SparkSession,
    sources: Mapping[str, str],
    store: str,
    report_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: Mapping[str, object] | None = None,
) -> DataFrame:
    """Keep the eight-analysis report current while the six tables arrive as streams.

    Each table's stream appends its batch to a store table, partitioned by
    batch id and overwritten by partition so a replayed batch replaces
    itself, then recomputes the report over everything stored so far and
    rewrites the CSV.  Batches of different tables take turns, so each
    rewrite sees every batch stored before it.
    """
    for table in schemas.TABLE_NAMES:
        empty = spark.createDataFrame([], raw_schema(table)).withColumn("_batch", F.lit(None).cast("long"))
        replace_output(spark, f"{store}/{table}", empty.write.mode("ignore").partitionBy("_batch").parquet)

    turn = threading.Lock()
    latest: dict[str, DataFrame] = {}

    def refresh() -> None:
        tables = {
            t: LOADERS[t](spark.read.schema(raw_schema(t)).parquet(f"{store}/{t}"))
            for t in schemas.TABLE_NAMES
        }
        report = crash_report(tables).checkpoint(eager=True)
        write_report(report, report_dir)
        latest["report"] = report

    def sink_for(table: str):
        def publish(batch: DataFrame, batch_id: int) -> None:
            with turn:
                writer = (
                    batch.withColumn("_batch", F.lit(batch_id).cast("long"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("_batch")
                )
                replace_output(spark, f"{store}/{table}", writer.parquet)
                refresh()

        return publish

    queries = [
        _start(
            arrivals(spark, source, table, files_per_batch)
            .writeStream.option("checkpointLocation", f"{checkpoint}/{table}")
            .foreachBatch(sink_for(table)),
            trigger,
        )
        for table, source in sources.items()
    ]
    _await_all(queries)
    if "report" not in latest:
        # Nothing arrived in this run (a restart with no new files): report what is stored.
        with turn:
            refresh()
    return latest["report"]
