"""On/off state of the live stages from their stream of switch messages.

The stream only parses messages and appends them to a table, so it keeps no state that grows,
and late or repeated messages need no special care. The state is read from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import body as B
from ..plans.common import output_folder
from .sources import read_stream

UPDATE = "stageupdate"


def switch_messages(messages: DataFrame) -> DataFrame:
    """Messages as (seq, stage, live); ``live`` is NULL when a message switches nothing."""
    v = B.parse("message")
    is_update = B.is_object(v) & (B.string(v, "type") == UPDATE) & (B.kind(v, "value") == "BOOLEAN")
    return messages.select("seq", "stage", F.when(is_update, F.try_variant_get(v, "$.value", "boolean")).alias("live"))


def stage_state_of(switches: DataFrame) -> DataFrame:
    """Per stage: its last switch by seq (off without one), that seq and the number of switches."""
    seq = F.when(F.col("live").isNotNull(), F.col("seq"))
    return (switches.dropDuplicates(["seq"]).groupBy("stage")
            .agg(F.coalesce(F.max_by("live", seq), F.lit(False)).alias("live"), F.max(seq).alias("last_seq"),
                 F.count(seq).alias("updates")))


def start_stage_stream(messages: DataFrame, switches_dir: str, checkpoint_dir: str, available_now: bool = True):
    writer = (switch_messages(messages).writeStream.format("parquet").option("path", switches_dir)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stage_state(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream all available messages and return the state of every stage."""
    folder = output_folder(spark, "stage_state", out_dir)
    messages = read_stream(spark, base, "stage_messages", "stage_messages.parquet")
    start_stage_stream(messages, f"{folder}/switches", f"{folder}/checkpoint").awaitTermination()
    return stage_state_of(spark.read.schema("seq bigint, stage string, live boolean").parquet(f"{folder}/switches"))
