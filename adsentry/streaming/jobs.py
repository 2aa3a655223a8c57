"""Continuous versions of the log and event jobs.

Each job reads its table as a file stream with a declared schema, keeps its
progress in a checkpoint folder and writes through an idempotent sink, so a
stop and restart neither loses nor doubles a row:

* file sinks (masked export, stitched log) commit each micro-batch through
  the sink's own metadata log;
* `foreachBatch` sinks write each micro-batch's result under its batch id with
  a dynamic partition overwrite, so a replayed batch replaces its own output;
  readers then combine the batches (latest update per key, or a sum).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adsentry.operators import identity as idn
from adsentry.operators import paths as pth
from adsentry.operators.privacy import apply_privacy
from adsentry.sources.sinks import hadoop_fs, list_files, path_exists
from adsentry.sources.tables import SCHEMAS, table_path

BATCH = "batch_id"
#: Micro-batches between two merges of what they stored.
MERGE_EVERY = 50
LATE_AFTER = "2 days"


@dataclass(frozen=True)
class StreamOptions:
    """How a stream is read and triggered: files per micro-batch, and either stop when caught up
    (`available_now`) or run continuously with a micro-batch every `processing_time` (e.g. "1 minute")."""
    max_files_per_trigger: int | None = None
    available_now: bool = True
    processing_time: str | None = None


def read_stream(spark: SparkSession, data_dir: str, name: str, options: StreamOptions = StreamOptions()) -> DataFrame:
    """Stream a table's files with its declared schema (a folder of parts, or a single file)."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if options.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", options.max_files_per_trigger)
    fs, hpath, _ = hadoop_fs(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def _run(writer, options: StreamOptions) -> StreamingQuery:
    if options.processing_time:
        writer = writer.trigger(processingTime=options.processing_time)
    elif options.available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def await_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int, extra: list[str] | None = None) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *(extra or []))
        .parquet(path)
    )


def _batch_numbers(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, str]]:
    found = []
    for folder in list_files(spark, path):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(prefix):
            found.append((int(name.removeprefix(prefix)), folder))
    return sorted(found)


def _merged_before(spark: SparkSession, path: str, before: int | None) -> tuple[int, str | None]:
    """The newest complete merge of batches that all precede batch `before`, and the last batch in it."""
    for upto, folder in reversed(_batch_numbers(spark, f"{path}_merged", "upto=")):
        if (before is None or upto < before) and path_exists(spark, f"{folder}/_SUCCESS"):
            return upto, folder
    return -1, None


def _stored_batches(spark: SparkSession, like: DataFrame, path: str, before: int | None = None) -> DataFrame:
    """Rows that `_write_batch` has stored, with the columns of `like` and their batch; none if every batch so far was empty.

    What `_merge_batches` has merged is read from there, so few files are opened however long a stream has run. A
    batch that may be a replay passes its number as `before`, to leave out merges that already hold it.
    """
    schema = T.StructType([*like.schema.fields, T.StructField(BATCH, T.LongType())])
    upto, merged = _merged_before(spark, path, before)
    later = [folder for number, folder in _batch_numbers(spark, path, f"{BATCH}=") if number > upto]
    parts = [spark.read.schema(schema).parquet(merged)] if merged else []
    if later:
        parts.append(spark.read.schema(schema).option("basePath", path).parquet(*later))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _merge_batches(spark: SparkSession, like: DataFrame, path: str, batch_id: int, extra: list[str] | None = None,
                   combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Every `MERGE_EVERY` batches, write all stored rows up to this batch to a folder of their own.

    `combine` may reduce them, as long as readers get the same result from what is left. The merged batches'
    files stay, unread; the storage's retention rules can expire them.
    """
    if (batch_id + 1) % MERGE_EVERY:
        return
    rows = combine(_stored_batches(spark, like, path, batch_id).filter(F.col(BATCH) <= batch_id))
    rows = rows.hint("rebalance", *(extra or []))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*extra) if extra else writer).parquet(f"{path}_merged/upto={batch_id}")


# ---------------------------------------------------------------- log totals

TOTAL_KEYS = ["log_date", "shard", "advertiser_id"]


def start_log_totals(spark: SparkSession, data_dir: str, target: str, checkpoint: str,
                     options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Running per-day, per-shard, per-account totals; each micro-batch upserts the keys it changed.

    The aggregation state lives in the checkpoint's state store; updated keys
    are written under their batch id, and the latest batch per key holds the
    current totals.
    """
    log = read_stream(spark, data_dir, "auction_log", options)
    totals = log.groupBy(*TOTAL_KEYS).agg(
        F.sum("cost").alias("cost_micros"),
        F.sum("has_won").alias("imps"), F.sum("has_click").alias("clicks"),
        F.sum("has_conv").alias("conv"), F.sum("has_ltconv").alias("ltconv"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: _write_batch(df, target, bid))
    )
    return _run(writer, options)


def read_log_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current totals: the latest update of each key."""
    updates = spark.read.parquet(target)
    latest = updates.groupBy(*TOTAL_KEYS).agg(
        F.max_by(F.struct("cost_micros", "imps", "clicks", "conv", "ltconv"), BATCH).alias("t")
    )
    return latest.select(
        *TOTAL_KEYS,
        (F.col("t.cost_micros") / F.lit(1e6)).alias("cost"),
        *[F.col(f"t.{c}").cast("bigint").alias(c) for c in ("imps", "clicks", "conv", "ltconv")],
    )


# ------------------------------------------------------------ masked export

def start_masked_export(spark: SparkSession, data_dir: str, target: str, checkpoint: str,
                        options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Privacy-masked log rows appended to a folder partitioned by log_date, exactly once per input row."""
    masked = apply_privacy(read_stream(spark, data_dir, "auction_log", options), need_latlong=True)
    writer = (
        masked.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .partitionBy("log_date")
        .outputMode("append")
    )
    return _run(writer, options)


def read_masked_export(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(target).select(*columns)


# ------------------------------------------------------------ stitched log

def start_stitched_log(spark: SparkSession, data_dir: str, target: str, checkpoint: str, persons: DataFrame,
                       options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Stream-static join of arriving log rows with the newest snapshot's device-person picks."""
    log = read_stream(spark, data_dir, "auction_log", options).select(
        "auction_id", "advertiser_id", "campaign_id", "request_duid_sha256", "most_associated_duid_sha256"
    )
    stitched = idn.stitch(log, persons)
    writer = (
        stitched.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .outputMode("append")
    )
    return _run(writer, options)


# ------------------------------------------------------- conversion dedupe

GROUP_KEY = "_group_key"
BUCKET = "_bucket"
STORE_BUCKETS = 64


def _conversion_rows(events: DataFrame) -> DataFrame:
    """Cleaned conversion rows of a batch with their dedupe group key."""
    cleaned = (
        events.filter(F.col("event_at").isNotNull() & ~F.coalesce(F.col("is_test_event"), F.lit(False)))
        .withColumn("event_type", F.lower(F.trim("event_type")))
        .withColumns({
            "has_conversion": F.coalesce("has_conversion", F.col("event_type") == "conversion"),
            "conversion_count_type": F.coalesce(F.lower(F.trim("conversion_count_type")), F.lit("multiple")),
        })
        .filter(F.col("has_conversion"))
    )
    conv_id = F.coalesce("conversion_event_id", "event_id")
    key = F.to_json(F.array(F.col("anonymous_user_id"), F.col("conversion_tracker_id"), F.coalesce("order_id", conv_id)))
    return (
        cleaned.withColumn(GROUP_KEY, F.xxhash64(key))
        .withColumn("_group_text", key)
        .withColumn(BUCKET, F.pmod(F.col(GROUP_KEY), F.lit(STORE_BUCKETS)).cast("int"))
    )


def start_conversion_dedupe(spark: SparkSession, data_dir: str, target: str, checkpoint: str,
                            options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Keeps deduplicated conversions current as events arrive, late ones included.

    Each micro-batch appends its cleaned conversions to a store (by batch id
    and hash bucket of the dedupe group), re-ranks only the groups it touched,
    reading only their buckets, and writes those groups' kept rows under its
    batch id; a group's latest batch replaces whatever was kept for it before.
    """
    store = f"{target}/store"
    kept = f"{target}/kept"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = _conversion_rows(batch)
        _write_batch(rows, store, batch_id, [BUCKET])
        touched = rows.select(GROUP_KEY, "_group_text").distinct()
        buckets = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        history = _stored_batches(spark, rows, store, batch_id).filter((F.col(BATCH) <= batch_id) & F.col(BUCKET).isin(buckets))
        history = history.join(touched, [GROUP_KEY, "_group_text"], "left_semi").dropDuplicates(["event_id"])
        regrouped = pth.deduped_conversions(history.drop(BATCH, BUCKET)).join(
            history.select(F.col("event_id").alias("source_event_id"), GROUP_KEY, "_group_text"), "source_event_id"
        )
        marker = touched.withColumn("source_event_id", F.lit(None).cast("string"))
        current = regrouped.unionByName(marker, allowMissingColumns=True)
        _write_batch(current, kept, batch_id)
        _merge_batches(spark, rows, store, batch_id, [BUCKET])
        _merge_batches(spark, current, kept, batch_id, combine=_latest_groups)

    events = read_stream(spark, data_dir, "marketing_events", options)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, options)


DEDUPE_COLUMNS = [
    "source_event_id", "conversion_event_id", "anonymous_user_id", "conversion_tracker_id", "campaign_id",
    "order_id", "conversion_at", "conversion_date", "conversion_value", "conversion_count_type", "conversion_rank",
]


def _latest_groups(kept: DataFrame) -> DataFrame:
    """The rows of each dedupe group from the latest batch that touched it."""
    latest = Window.partitionBy(GROUP_KEY, "_group_text")
    return kept.withColumn("_latest", F.max(BATCH).over(latest)).filter(F.col(BATCH) == F.col("_latest")).drop("_latest")


def read_conversion_dedupe(spark: SparkSession, target: str) -> DataFrame:
    """Kept conversions: for each group, the rows of the latest batch that touched it."""
    rows = _conversion_rows(spark.createDataFrame([], SCHEMAS["marketing_events"]))
    like = pth.deduped_conversions(rows).select("*", F.lit("").alias("_group_text"), F.lit(0).cast("long").alias(GROUP_KEY))
    kept = _stored_batches(spark, like.select(*DEDUPE_COLUMNS, GROUP_KEY, "_group_text"), f"{target}/kept")
    return _latest_groups(kept).filter(F.col("source_event_id").isNotNull()).select(*DEDUPE_COLUMNS)


# --------------------------------------------------- campaign-day counts

COUNT_KEYS = ["campaign_id", "event_date"]


def _cleaned_events(events: DataFrame) -> DataFrame:
    """Timed, non-test events with flags from the normalized type, their event day and lateness."""
    return (
        events.filter(F.col("event_at").isNotNull() & ~F.coalesce(F.col("is_test_event"), F.lit(False)))
        .withColumn("event_type", F.lower(F.trim("event_type")))
        .withColumns({
            "has_impression": F.coalesce("has_impression", F.col("event_type") == "impression"),
            "has_click": F.coalesce("has_click", F.col("event_type") == "click"),
            "has_conversion": F.coalesce("has_conversion", F.col("event_type") == "conversion"),
            "event_date": F.col("event_at").cast("date"),
            "_late": F.col("loaded_at") > F.col("event_at") + F.expr(f"INTERVAL {LATE_AFTER}"),
        })
    )


def _unseen(spark: SparkSession, rows: DataFrame, seen_path: str, batch_id: int, key: str, day: str) -> DataFrame:
    """Rows whose key no earlier batch has stored; only the days at hand are looked up."""
    days = [r[0] for r in rows.select(day).distinct().collect()]
    seen = _stored_batches(spark, rows.select(key, day), seen_path, batch_id).filter(
        (F.col(BATCH) < batch_id) & F.col(day).isin(days)).select(key)
    return rows.join(seen, key, "left_anti")


def _summed(stored: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
    """Partial sums of many batches as those of one."""
    kept = [c for c in stored.columns if c not in (*keys, BATCH)]
    sums = stored.groupBy(*keys).agg(*[F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in kept])
    return sums.withColumn(BATCH, F.lit(batch_id).cast("long"))


def start_campaign_day_counts(spark: SparkSession, data_dir: str, target: str, checkpoint: str,
                              options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Impressions, clicks, conversions and cost per campaign and event day, late events (over two days
    after the event) left out and counted.

    Repeated deliveries of an event count once in whatever order files arrive:
    each micro-batch keeps the event ids no earlier batch has seen, looking them
    up only in the event days the batch touches (the seen-id store is
    partitioned by event day), records its own ids, and writes its partial
    counts under its batch id; the reader sums the partials. A replayed batch
    checks against earlier batches only and overwrites its own output, so
    restarts neither lose nor double a row, and no streaming state is kept in
    memory.
    """
    seen_path = f"{target}/seen"
    partials_path = f"{target}/partials"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = _cleaned_events(batch).dropDuplicates(["event_id"])
        rows = _unseen(spark, rows, seen_path, batch_id, "event_id", "event_date")
        on_time = ~F.col("_late")
        agg = rows.groupBy(*COUNT_KEYS).agg(
            F.count_if(on_time & F.col("has_impression")).alias("impressions"),
            F.count_if(on_time & F.col("has_click")).alias("clicks"),
            F.count_if(on_time & F.col("has_conversion")).alias("conversions"),
            F.sum(F.when(on_time, F.coalesce("cost_micros", F.lit(0.0)))).alias("cost_micros"),
            F.count_if(F.col("_late")).alias("late_events"),
        )
        _write_batch(agg, partials_path, batch_id)
        ids = rows.select("event_id", "event_date")
        _write_batch(ids, seen_path, batch_id, ["event_date"])
        _merge_batches(spark, ids, seen_path, batch_id, ["event_date"])
        _merge_batches(spark, agg, partials_path, batch_id, combine=lambda stored: _summed(stored, COUNT_KEYS, batch_id))

    events = read_stream(spark, data_dir, "marketing_events", options)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, options)


def read_campaign_day_counts(spark: SparkSession, target: str) -> DataFrame:
    stored = T.StructType.fromDDL("campaign_id string, event_date date, impressions long, clicks long, conversions long, "
                                  "cost_micros double, late_events long")
    parts = _stored_batches(spark, spark.createDataFrame([], stored), f"{target}/partials")
    return parts.groupBy(*COUNT_KEYS).agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        (F.coalesce(F.sum("cost_micros"), F.lit(0.0)) / F.lit(1e6)).alias("media_cost"),
        F.sum("late_events").cast("bigint").alias("late_events"),
    )


# ---------------------------------------------------- audience saturation

VIEWER = ["line_item_id", "uniq_imp_id"]
SATURATION_LEVELS = (5, 10, 20)


def start_audience_saturation(spark: SparkSession, data_dir: str, target: str, checkpoint: str,
                              options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Impressions per line item and user, kept current while log rows arrive in any order.

    Copies of an auction share its request time, so ids seen before are looked up in the request days of a
    micro-batch only, however far apart copies arrive. Each batch stores the impressions it adds for a user.
    """
    seen_path, partials_path = f"{target}/seen", f"{target}/partials"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("auction_id", F.col("request_time").cast("date").alias("request_day"), *VIEWER, "has_won").distinct()
        rows = _unseen(spark, rows, seen_path, batch_id, "auction_id", "request_day")
        imps = rows.groupBy(*VIEWER).agg(F.sum("has_won").cast("long").alias("imps"))
        ids = rows.select("auction_id", "request_day")
        _write_batch(imps, partials_path, batch_id)
        _write_batch(ids, seen_path, batch_id, ["request_day"])
        _merge_batches(spark, ids, seen_path, batch_id, ["request_day"])
        _merge_batches(spark, imps, partials_path, batch_id, combine=lambda stored: _summed(stored, VIEWER, batch_id))

    log = read_stream(spark, data_dir, "auction_log", options)
    won = log.filter((F.col("has_won") > 0) & F.col("uniq_imp_id").isNotNull())
    return _run(won.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), options)


def read_audience_saturation(spark: SparkSession, target: str) -> DataFrame:
    """Reach, impressions and users with at least 5, 10 and 20 impressions per line item, as of the latest batch."""
    like = spark.createDataFrame([], "line_item_id long, uniq_imp_id string, imps long")
    users = _stored_batches(spark, like, f"{target}/partials").groupBy(*VIEWER).agg(F.sum("imps").alias("imps"))
    found = users.groupBy("line_item_id").agg(
        F.count(F.lit(1)).alias("reach"), F.sum("imps").alias("impressions"),
        *[F.count_if(F.col("imps") >= n).alias(f"users_{n}_plus") for n in SATURATION_LEVELS])
    return found.select("line_item_id", "reach", "impressions", (F.col("impressions") / F.col("reach")).alias("avg_imp_per_user"),
                        *[f"users_{n}_plus" for n in SATURATION_LEVELS])


__all__ = [
    "StreamOptions", "read_stream", "start_log_totals", "read_log_totals", "start_masked_export",
    "read_masked_export", "start_stitched_log", "start_conversion_dedupe", "read_conversion_dedupe",
    "start_campaign_day_counts", "read_campaign_day_counts", "start_audience_saturation", "read_audience_saturation",
]
