"""Topic logs: keyed messages with their partition, offset and timestamp.

A topic is read either from Kafka or, offline, from Parquet files holding
the same columns as a message sink lands them::

    msg_partition int, msg_offset bigint, msg_ts timestamp,
    msg_key string, value string

The schema is always declared, never inferred.  A message may be delivered
more than once; copies share ``(msg_partition, msg_offset)`` and are equal
in every column.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.ranking import number_within_groups
from keyflow.sources import files

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
MESSAGE_ID = ("msg_partition", "msg_offset")
LANDING_PREFIX = "batch-"
#: Partitions of a topic that is published to files.
PARTITIONS = 8
#: What one micro-batch takes of a backlog, at most: bytes of files, or messages of Kafka.
BATCH_BYTES = 16 << 30
BATCH_MESSAGES = 100_000_000


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Map Kafka's source columns onto the topic schema."""
    return df.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def _file_source_path(spark: SparkSession, path: str) -> str:
    if files.exists(spark, path) and any(
        n.startswith(LANDING_PREFIX) for n in files.list_names(spark, path)
    ):
        return f"{path.rstrip('/')}/{LANDING_PREFIX}*"
    return path


def read_topic(
    spark: SparkSession, path: str | None = None, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Batch read of a topic log, every delivery included."""
    options = dict(options or {})
    if fmt == "kafka":
        return from_kafka_columns(spark.read.format("kafka").options(**options).load())
    return spark.read.format(fmt).schema(TOPIC_SCHEMA).options(**options).load(_file_source_path(spark, path))


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a topic log with the declared schema.

    ``path`` is a file, a glob or a folder.  A folder may still be empty when the stream
    starts; files that land in it or in its subfolders later are taken in.  A
    backlog comes in batches of at most ``BATCH_BYTES`` or ``BATCH_MESSAGES``, unless
    ``max_files_per_trigger`` or the source's own options say otherwise.
    """
    options = dict(options or {})
    if fmt == "kafka":
        limits = {} if "maxoffsetspertrigger" in map(str.lower, options) else {"maxOffsetsPerTrigger": BATCH_MESSAGES}
        return from_kafka_columns(spark.readStream.format("kafka").options(**limits, **options).load())
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = max_files_per_trigger
    elif not {"maxfilespertrigger", "maxbytespertrigger"} & set(map(str.lower, options)):
        options["maxBytesPerTrigger"] = BATCH_BYTES
    if files.is_file(spark, path):
        path = files.exact_file_glob(path)  # the source takes no single files
    elif files.exists(spark, path):
        options["recursiveFileLookup"] = True
    return spark.readStream.format(fmt).schema(TOPIC_SCHEMA).options(**options).load(path)


def first_deliveries(stream: DataFrame, remembered: str = "1 day") -> DataFrame:
    """The stream without redelivered copies, also where these arrive in a later batch.

    A message is remembered for the time ``remembered`` after its first delivery.  That time
    runs by the clock, not by the messages' own times, so no late message is lost.
    """
    seen = stream.withColumn("_seen_at", F.current_timestamp()).withWatermark("_seen_at", remembered)
    return seen.dropDuplicatesWithinWatermark([*MESSAGE_ID]).drop("_seen_at")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: redelivered copies count once.

    A redelivered copy has the same ``(msg_partition, msg_offset)`` and is
    equal in every column, so a plain ``distinct`` is exact.  It runs as a
    hash aggregation on the whole row with partial de-duplication before
    the shuffle, which is cheaper than keeping the first row per id (that
    needs a sort-based aggregation).
    """
    return messages.distinct()


def routed(messages: DataFrame, key: str, order: list[str], partitions: int, first_offset: int = 0) -> DataFrame:
    """``messages`` with the ``msg_partition`` and ``msg_offset`` that a topic of so many partitions gives them.

    All messages of a key share a partition, and offsets follow ``order`` there
    without gaps.  Messages without a key are spread by their order.  A partition
    is numbered in many tasks, so a key may hold any share of the messages.
    """
    at = F.when(F.col(key).isNull(), F.xxhash64(*order)).otherwise(F.xxhash64(key))
    placed = messages.withColumn("msg_partition", F.pmod(at, F.lit(partitions)).cast("int"))
    numbered = number_within_groups(placed, ["msg_partition"], order, out="msg_offset", kind="bigint")
    return numbered.withColumn("msg_offset", F.col("msg_offset") + (first_offset - 1))


def publish(
    messages: DataFrame,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    order: list[str] | None = None,
    partitions: int = PARTITIONS,
) -> str | None:
    """Append ``(key, value)`` messages to a topic or to its landing folder.

    All messages of a key go to one partition, in the order of the columns
    ``order``, or as the rows come.  With Kafka the rows go to the broker through
    Spark's Kafka sink, those of a key from one task, and the broker's own number of
    partitions holds.  With files, the batch is first written under a hidden staging
    name and then renamed into place as one ``batch-*`` folder, so a reader lists
    either the whole batch or none of it.  Returns the landed folder.
    """
    order = order or ["_row"]
    kv = messages.withColumn("_row", F.monotonically_increasing_id())
    kv = kv.select(F.col("key").cast("string"), F.col("value").cast("string"), *[F.col(x).alias(f"_order_{i}") for i, x in enumerate(order)])
    order = [f"_order_{i}" for i in range(len(order))]
    if fmt == "kafka":
        spread = F.when(F.col("key").isNull(), F.xxhash64(*order)).otherwise(F.xxhash64("key"))
        in_order = kv.repartition(spread).sortWithinPartitions(*order)
        in_order.select("key", "value").write.format("kafka").options(**dict(options or {})).save()
        return None
    spark = messages.sparkSession
    root = path.rstrip("/")
    batch_id = uuid.uuid4().hex
    staging = f"{root}/_staging-{batch_id}"
    target = f"{root}/{LANDING_PREFIX}{batch_id}"
    sequence, next_offset = _next_offset(spark, root)
    landed = routed(kv, "key", order, partitions, next_offset).select(
        "msg_partition", "msg_offset", F.current_timestamp().alias("msg_ts"), F.col("key").alias("msg_key"), "value"
    )
    landed.write.format(fmt).options(**dict(options or {})).save(staging)
    # Record where the next batch continues before this one becomes
    # visible; a failure in between leaves only a gap in the offsets.
    last = spark.read.format(fmt).schema(TOPIC_SCHEMA).load(staging).agg(F.max("msg_offset")).first()[0]
    files.write_text(
        spark, f"{root}/{OFFSETS}/{sequence + 1:010d}.json",
        json.dumps({"next_offset": next_offset if last is None else last + 1}),
    )
    if not files.rename(spark, staging, target):
        raise RuntimeError(f"could not move {staging} into place")
    return target


OFFSETS = "_offsets"


def _next_offset(spark: SparkSession, root: str) -> tuple[int, int]:
    """The number of a landing folder's latest offsets record, and the offset it gives.

    All partitions continue at the same offset, above every earlier one, so
    offsets rise with gaps and a record has one number, however many tasks write.
    Only the newest record is read, so publishing costs in proportion to the
    batch, not to the folder.  One publisher per landing folder is assumed.
    """
    names = [n for n in files.list_names(spark, f"{root}/{OFFSETS}") if n.endswith(".json")]
    if not names:
        return 0, 0
    record = json.loads(files.read_text(spark, f"{root}/{OFFSETS}/{names[-1]}"))
    # Records of earlier versions hold one offset per partition.
    return int(names[-1].split(".")[0]), max((int(v) for v in record.values()), default=0)
