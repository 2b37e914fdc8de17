"""Declared schemas. Every reader uses one of these; nothing is inferred."""

from pyspark.sql import types as T

CHAT_MESSAGES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("chat_type", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("msg", T.StringType()),
    ]
)
CHAT_COLUMNS = [f.name for f in CHAT_MESSAGES.fields]

# Records as a Kafka source delivers them.
CHAT_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

CHAT_FRAMES = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("frame", T.StringType()),
    ]
)

LIVE_PAGES = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

FOLLOWER_PAGES = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CHANNEL_CATALOG = T.StructType(
    [
        T.StructField("channel_name", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("concurrent_user_count", T.LongType()),
        T.StructField("follower_count", T.LongType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CHANNEL_CATALOG.fields]

# Channel lists as the collectors read them: camelCase JSON objects.
CHANNEL_LIST_JSON = T.StructType(
    [
        T.StructField("channelName", T.StringType()),
        T.StructField("channelId", T.StringType()),
        T.StructField("concurrentUserCount", T.LongType()),
        T.StructField("followerCount", T.LongType()),
    ]
)

# Frame JSON: the command code and the raw entry texts.
FRAME_JSON = "cmd int, bdy array<string>"

# Entry JSON, kept as a map so that an absent key differs from a JSON null.
ENTRY_JSON = "map<string,string>"

# Relay payload JSON.
PAYLOAD_JSON = T.StructType(
    [
        T.StructField("channelName", T.StringType()),
        T.StructField("chat_type", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("msg", T.StringType()),
    ]
)

# Live-listing response body.
LIVE_ITEM = T.StructType(
    [
        T.StructField("channelId", T.StringType()),
        T.StructField("channelName", T.StringType()),
        T.StructField("concurrentUserCount", T.LongType()),
        T.StructField("liveId", T.StringType()),
        T.StructField("liveTitle", T.StringType()),
        T.StructField("liveCategoryValue", T.StringType()),
        T.StructField("openDate", T.StringType()),
    ]
)
LIVE_BODY = T.StructType(
    [
        T.StructField(
            "content",
            T.StructType(
                [
                    T.StructField("data", T.ArrayType(LIVE_ITEM)),
                    T.StructField(
                        "page", T.StructType([T.StructField("next", T.StringType())])
                    ),
                ]
            ),
        )
    ]
)

# Follower-lookup response body.
FOLLOWER_ITEM = T.StructType(
    [
        T.StructField("channelId", T.StringType()),
        T.StructField("followerCount", T.LongType()),
    ]
)
FOLLOWER_BODY = T.StructType(
    [
        T.StructField(
            "content",
            T.StructType([T.StructField("data", T.ArrayType(FOLLOWER_ITEM))]),
        )
    ]
)

TABLE_SCHEMAS = {
    "chat_messages": CHAT_MESSAGES,
    "chat_records": CHAT_RECORDS,
    "chat_frames": CHAT_FRAMES,
    "live_pages": LIVE_PAGES,
    "follower_pages": FOLLOWER_PAGES,
    "channel_catalog": CHANNEL_CATALOG,
}
