"""Object-created notifications for landed raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import url_decode

EVENT_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "Records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "s3",
                            T.StructType(
                                [
                                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                                    T.StructField("object", T.StructType([T.StructField("key", T.StringType())])),
                                ]
                            ),
                        )
                    ]
                )
            ),
        )
    ]
)


def decode_arrival_events(events: DataFrame) -> DataFrame:
    """One row per record of every event, with bucket and URL-decoded key."""
    parsed = events.select("event_id", F.from_json("body", EVENT_BODY_SCHEMA).alias("b"))
    records = parsed.select("event_id", F.posexplode("b.Records").alias("record_index", "r"))
    return records.select(
        "event_id",
        F.col("record_index").cast("int").alias("record_index"),
        F.col("r.s3.bucket.name").alias("bucket"),
        url_decode(F.col("r.s3.object.key")).alias("key"),
    )
