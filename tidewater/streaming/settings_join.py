"""Readings joined with sensor settings as both arrive, corrected when settings come late."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.settings import with_settings
from tidewater.sources.tables import event_time_readings
from tidewater.streaming import upserts
from tidewater.streaming.carried import KeyedState, delivered

READING = ("seq", "id", "ts", "tmp")
MESSAGE = ("id", "valid_from", "change_id", "site", "max_tmp")


def join_settings(readings: DataFrame, settings: DataFrame, work: str) -> StreamingQuery:
    """Give each reading the settings in force at its ``ts``, as upserts by ``seq`` under ``work`` (see ``joined``).

    Both streams arrive in the order of their delivery positions, ``seq`` and ``change_id``, and a repeat counts once.
    A batch joins its new readings, and joins earlier ones again where its settings hold from a time
    before them.  Only rows whose settings change are written again.
    """
    spark = readings.sparkSession
    handled = KeyedState(spark, f"{work}/handled", ["position"], "position string, last long")
    known = KeyedState(spark, f"{work}/settings", ["id", "valid_from"],
                       "id string, valid_from long, change_id long, site string, max_tmp double")

    def run(batch: DataFrame, batch_id: int) -> None:
        last = {row["position"]: row["last"] for row in handled.before(batch_id).collect()}
        batch, rows = batch.persist(), None

        def unseen(position: str) -> DataFrame:
            new = F.col(position) > last[position] if last.get(position) is not None else F.col(position).isNotNull()
            return batch.where(new).dropDuplicates([position])

        try:
            messages = unseen("change_id").where(F.col("id").isNotNull() & F.col("valid_from").isNotNull())
            content = F.struct(*MESSAGE[2:])
            known.write(messages.groupBy("id", "valid_from").agg(F.max_by(content, "change_id").alias("latest"))
                        .select("id", "valid_from", "latest.*"), batch_id)
            new = unseen("seq").select(*READING, F.lit(None).cast("long").alias("joined_to"), F.lit(True).alias("new"))
            # The join reads its rows more than once, and finding them takes shuffles.  They wait on disk, so memory holds no more.
            rows = new.unionByName(_reached(spark, work, messages, batch_id)).persist(StorageLevel.DISK_ONLY)
            result = with_settings(rows, known.before(batch_id + 1))
            changed = F.col("new") | ~F.col("change_id").eqNullSafe(F.col("joined_to"))
            upserts.batch_writer(f"{work}/joined")(result.where(changed).drop("new", "joined_to"), batch_id)
            latest = batch.agg(F.max("seq").alias("seq"), F.max("change_id").alias("change_id")).first().asDict()
            held = [(name, max((n for n in (last.get(name), value) if n is not None), default=None)) for name, value in latest.items()]
            handled.write(spark.createDataFrame(held, handled.schema), batch_id)
        finally:
            if rows is not None:
                rows.unpersist()
            batch.unpersist()

    both = readings.select(*READING).unionByName(settings.select(*MESSAGE), allowMissingColumns=True)
    return (both.writeStream.queryName("join_settings").foreachBatch(run).option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True).start())


def _reached(spark: SparkSession, work: str, messages: DataFrame, batch_id: int) -> DataFrame:
    """Readings of earlier batches at or after the time from which a message of this batch holds for their sensor."""
    since = messages.groupBy("id").agg(F.min("valid_from").alias("since"))
    earliest = since.agg(F.min("since")).first()[0]
    versions = [f"{work}/joined/{upserts.VERSION}={number}" for number in range(batch_id)]
    if earliest is None or not versions:
        return spark.createDataFrame([], "seq long, id string, ts long, tmp double, joined_to long, new boolean")
    # The first filter reaches the scan, which then skips files of readings from before.
    log = event_time_readings(spark.read.option("basePath", f"{work}/joined").parquet(*versions)).where(F.col("ts") >= earliest)
    touched = log.join(since, "id").where(F.col("ts") >= F.col("since"))
    return (touched.groupBy(*READING).agg(F.max_by("change_id", upserts.VERSION).alias("joined_to"))
            .select(*READING, "joined_to", F.lit(False).alias("new")))


def joined(spark: SparkSession, work: str) -> DataFrame:
    """Every reading with its settings as known after the last batch."""
    columns = delivered(spark, work, "joined").columns
    return upserts.current(spark, f"{work}/joined", ["seq"]).select(*columns)
