"""Fixed schemas of the wire record, the landing table and the forum tables."""

from pyspark.sql import types as T

# The five fields every wire message carries. Nothing is inferred: messages are
# parsed against this schema, so a missing or mistyped field becomes null.
RECORD_FIELDS = ("comment", "prev_comment", "post", "author", "created_utc")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("comment", T.StringType()),
        T.StructField("prev_comment", T.StringType()),
        T.StructField("post", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
    ]
)

# A landed record: the parsed message plus its event time in whole seconds.
LANDED_SCHEMA = T.StructType(list(RECORD_SCHEMA.fields) + [T.StructField("timestamp", T.TimestampType())])
LANDED_DDL = "comment string, prev_comment string, post string, author string, created_utc double, timestamp timestamp"

LANDED_COLUMNS = RECORD_FIELDS + ("timestamp",)

WIRE_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("received_at", T.TimestampType())]
)

COMMENT_COLUMNS = (
    "comment_id",
    "parent_id",
    "post_id",
    "channel",
    "author",
    "body",
    "created_utc",
    "retrieved_at",
)

POST_COLUMNS = ("post_id", "channel", "author", "title", "selftext", "created_utc", "fetched_at")

COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("retrieved_at", T.TimestampType()),
    ]
)

POST_SCHEMA = "post_id long, channel string, author string, title string, selftext string, created_utc double, fetched_at timestamp"

# An enriched comment: the wire record keyed by the comment it came from.
ENRICHED_COLUMNS = ("comment_id",) + RECORD_FIELDS
