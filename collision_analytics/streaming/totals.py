"""Each crash's totals, kept current while deliveries that correct earlier ones arrive.

Spark keeps the running totals of every delivery of a crash. After each batch those that changed are
added to a log, of which the highest delivery of a crash holds. Totals over all crashes change by what
the batch's crashes count now less what they counted before.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collision_analytics.functions.text import whole_number
from collision_analytics.sources.owned import replace_output
from collision_analytics.streaming.jobs import _start
from collision_analytics.streaming.sources import arrivals

COUNTS = ("UNIT_CNT", "INJURY_CNT", "DEATH_CNT")
_LOG = "CRASH_ID bigint, DELIVERY_NBR bigint, UNIT_CNT bigint, INJURY_CNT bigint, DEATH_CNT bigint, _batch bigint"
_OVERALL = "CRASH_CNT bigint, UNIT_CNT bigint, INJURY_CNT bigint, DEATH_CNT bigint, _batch bigint"


def _current(log: DataFrame) -> DataFrame:
    """Of each crash the totals of its highest delivery, as they were last."""
    last = F.max_by(F.struct("DELIVERY_NBR", *COUNTS), F.struct("DELIVERY_NBR", "_batch"))
    return log.groupBy("CRASH_ID").agg(last.alias("last")).select("CRASH_ID", "last.*")


def _overall(crashes: DataFrame) -> DataFrame:
    return crashes.agg(F.count("*").alias("CRASH_CNT"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS))


def overall_totals(spark: SparkSession, output: str) -> DataFrame:
    """One row: crashes, units, injuries and deaths over all crashes, as of the last batch."""
    rows = spark.read.schema(_OVERALL).parquet(f"{output}/overall")
    last = rows.groupBy().agg(F.max_by(F.struct("CRASH_CNT", *COUNTS), "_batch").alias("last"))
    return last.select(*(F.coalesce(F.col(f"last.{c}"), F.lit(0)).alias(c) for c in ("CRASH_CNT", *COUNTS)))


def live_crash_totals(
    spark: SparkSession,
    units: str,
    deliveries: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: Mapping[str, object] | None = None,
) -> DataFrame:
    """Per crash its highest delivery and that delivery's units, injuries and deaths.

    Units count as delivery 0. A delivery may spread over several batches, whose rows add up, and one that
    arrives after a higher one of the same crash changes nothing. A batch that runs again after a stop
    replaces what it wrote. `overall_totals` reads the totals over all crashes.
    """
    first = arrivals(spark, units, "units", files_per_batch).withColumn("DELIVERY_NBR", F.lit(0).cast("bigint"))
    rows = first.unionByName(arrivals(spark, deliveries, "unit_deliveries", files_per_batch))
    totals = (
        rows.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID", "DELIVERY_NBR")
        .agg(
            F.count(F.lit(1)).alias("UNIT_CNT"),
            F.sum(whole_number("TOT_INJRY_CNT", "bigint")).alias("INJURY_CNT"),
            F.sum(whole_number("DEATH_CNT", "bigint")).alias("DEATH_CNT"),
        )
    )

    def write(rows: DataFrame, name: str, batch_id: int) -> None:
        numbered = rows.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        writer = numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch")
        replace_output(spark, f"{output}/{name}", writer.parquet)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write(batch, "log", batch_id)
        log = spark.read.schema(_LOG).parquet(f"{output}/log").where(F.col("_batch") <= batch_id)
        touched = log.where(F.col("_batch") == batch_id).select("CRASH_ID").distinct()
        log = log.join(touched, "CRASH_ID", "left_semi")
        now, before = _overall(_current(log)), _overall(_current(log.where(F.col("_batch") < batch_id)))
        kept = spark.read.schema(_OVERALL).parquet(f"{output}/overall").where(F.col("_batch") < batch_id)
        last = kept.orderBy(F.desc("_batch")).limit(1).drop("_batch")
        taken_back = before.select(*(-F.col(c) for c in before.columns))
        write(now.union(taken_back).union(last).groupBy().agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in now.columns)), "overall", batch_id)

    for name, schema in (("log", _LOG), ("overall", _OVERALL)):
        empty = spark.createDataFrame([], schema)
        replace_output(spark, f"{output}/{name}", empty.write.mode("ignore").partitionBy("_batch").parquet)
    query = _start(
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish), trigger
    )
    query.awaitTermination()
    return _current(spark.read.schema(_LOG).parquet(f"{output}/log"))
