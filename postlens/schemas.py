"""Fixed schemas of the records the library reads and writes.

Schemas are declared, never inferred: a message topic or an archive can hold
anything, and the declared shape is the contract every job relies on.
"""

from pyspark.sql import types as T

# Columns a message-topic source delivers (the Kafka source's fixed schema).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The narrow view of a post that message decoding reads; every other field of
# the record is ignored by the parser.
MESSAGE_VIEW = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("indices", T.ArrayType(T.LongType())),
            T.StructField("text", T.StringType()),
        ]))),
    ])),
    T.StructField("coordinates", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        T.StructField("type", T.StringType()),
    ])),
    T.StructField("user", T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
    ])),
])

# Top-level fields of an archive record, each kept as a JSON value so that
# validation can tell a string from a number, a null from a missing key.
ARCHIVE_FIELDS = [
    "created_at", "id", "id_str", "text", "truncated", "entities", "source",
    "user", "geo_enabled", "coordinates",
]
ARCHIVE_VARIANT_VIEW = T.StructType(
    [T.StructField(name, T.VariantType()) for name in ARCHIVE_FIELDS]
)

HASHTAG_ENTITY = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
])
URL_ENTITY = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("expanded_url", T.StringType()),
    T.StructField("display_url", T.StringType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
])
ARCHIVE_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
])

LOCATION = T.StructType([
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

# Columns of an enriched post, in order.
ENRICHED_COLUMNS = [
    "id", "text", "timestamp", "location", "hashtags", "username",
    "user_location", "processed_at", "sentiment",
]

# Columns of a stored document, in order.
DOCUMENT_COLUMNS = [
    "id", "text", "username", "timestamp", "hashtags", "sentiment", "created_at",
]
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("sentiment", T.StructType([T.StructField("label", T.StringType())])),
    T.StructField("created_at", T.StringType()),
])
