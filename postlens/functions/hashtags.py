"""Hashtag lists: extraction, storage coercion and case-folded tag sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import jvm_trim


def extract_hashtags(hashtag_entities: Column) -> Column:
    """Texts of the hashtag entities, in order; null list stays null."""
    return F.transform(hashtag_entities, lambda h: h.getField("text"))


def coerce_hashtags(value: Column, value_type: T.DataType = None) -> Column:
    """A never-null list of tag strings for storage.

    A list keeps its non-null members unchanged. A comma-separated string is
    split with trailing empty pieces dropped and each piece trimmed (an empty
    string gives ``[""]``). Null or any other type gives an empty list.
    """
    empty = F.array().cast("array<string>")
    if value_type is None or isinstance(value_type, T.ArrayType):
        as_list = F.filter(value.cast("array<string>"), lambda x: x.isNotNull())
        return F.coalesce(as_list, empty)
    if isinstance(value_type, T.StringType):
        stripped = F.regexp_replace(value, r",+\z", "")
        pieces = F.transform(F.split(stripped, ","), lambda p: jvm_trim(p))
        return (F.when(value.isNull(), empty)
                .when(value == "", F.array(F.lit("")))
                .when(stripped == "", empty)
                .otherwise(pieces))
    return empty


def post_tags(hashtags: Column) -> Column:
    """A post's tag set: lower-cased, null and empty dropped, each tag once."""
    lowered = F.transform(hashtags, lambda h: F.lower(h))
    kept = F.filter(lowered, lambda h: h.isNotNull() & (h != ""))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))
