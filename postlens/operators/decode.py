"""Decoding message bytes into the narrow post view.

One JSON parse per message: the value is parsed as the first member of an
array that a marker closes, which shows trailing text, several values and
non-objects in the same pass that reads the fields.

The parsed record is unpacked with a generator (``inline_outer``). Besides
turning the struct into columns, the generator keeps later filters on the
decoded fields (such as "has an id and a text") above the parse: Catalyst
would otherwise push such a filter below the projection and parse each
message a second time to evaluate it.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.schemas import MESSAGE_VIEW


# JSON as the standard has it: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def new_marker() -> str:
    """A marker's field name, drawn anew for each plan so that no message can hold it."""
    return f"_end_{uuid.uuid4().hex}"


def parse_marked(text: Column, schema: T.StructType, marker: str) -> Column:
    """Parse text as the first member of a JSON array that a marker member closes.

    The parser stops at the end of the array. Text that closes the array early, or holds several
    values, therefore moves or hides the marker, which :func:`is_whole_object` sees.
    """
    marked = T.StructType([*schema.fields, T.StructField(marker, T.BooleanType())])
    closed = F.concat(F.lit("["), text, F.lit(f',{{"{marker}":true}}]'))
    return F.from_json(closed, T.ArrayType(marked), STRICT)


def is_whole_object(parsed: Column, marker: str) -> Column:
    """Whether the text behind :func:`parse_marked` was exactly one JSON object."""
    return ((F.size(parsed) == 2) & F.get(parsed, 0).isNotNull()
            & F.coalesce(F.get(parsed, 1)[marker], F.lit(False)))


def decode_frame(messages: DataFrame, keep=("partition", "offset"),
                 value_col: str = "value") -> DataFrame:
    """``keep`` columns plus the top-level fields of the narrow post view.

    Exactly one row per message: an undecodable message gives null fields.
    """
    marker = new_marker()
    parsed = parse_marked(F.col(value_col).cast("string"), MESSAGE_VIEW, marker)
    # The parse gets its own projection so that the test below
    # reads the parsed column instead of repeating the parse.
    staged = messages.select(*[F.col(c) for c in keep], parsed.alias("_records"))
    one = F.when(is_whole_object(F.col("_records"), marker), F.slice("_records", 1, 1))
    return staged.select(*[F.col(c) for c in keep], F.inline_outer(one)).drop(marker)


def decode_messages(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Flatten each message into created_at, id_str, text, hashtags, coordinates and author."""
    return decode_frame(messages, keep).select(
        *[F.col(c) for c in keep],
        "created_at", "id_str", "text",
        F.col("entities.hashtags").alias("hashtags"),
        F.col("coordinates.coordinates").alias("coordinates"),
        F.col("coordinates.type").alias("coordinates_type"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.location").alias("user_location"),
    )


def author_fields(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Post id, author screen name and profile location, copied exactly."""
    return decode_frame(messages, keep).select(
        *[F.col(c) for c in keep],
        F.col("id_str").alias("id"),
        F.col("user.screen_name").alias("username"),
        F.col("user.location").alias("user_location"),
    )
