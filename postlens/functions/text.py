"""Text cleaning and tokenising, as built-in Column expressions.

Everything here compiles to JVM regular expressions, so cleaning stays inside
whole-stage code generation with no Python in the hot path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space only: space, tab, line feed, vertical tab, form feed,
# carriage return. No-break and zero-width spaces are text, not white space.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"

# A token is a maximal run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def strip_urls(text: Column) -> Column:
    """Delete ``http://`` / ``https://`` links, then ``www.`` links.

    Each link runs to the next ASCII white space. The two passes are applied
    in order and are case-sensitive, so ``HTTP://X`` stays and
    ``www.http://x y`` becomes ``www. y``.
    """
    no_http = F.regexp_replace(text, rf"https?://[^ \t\n\x0B\f\r]+", "")
    return F.regexp_replace(no_http, rf"www\.[^ \t\n\x0B\f\r]+", "")


def squeeze_whitespace(text: Column) -> Column:
    """Collapse ASCII white-space runs to one space and trim both ends.

    Trimming removes every character from U+0000 to U+0020, control
    characters included, which is what ``String.trim`` does on the JVM.
    """
    single = F.regexp_replace(text, rf"{ASCII_SPACE}+", " ")
    return jvm_trim(single)


def jvm_trim(text: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends, as ``String.trim`` does.

    The anchors are absolute: a plain ``$`` would also match before a final
    line terminator (such as U+2028) and strip the spaces in front of it.
    """
    return F.regexp_replace(text, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def clean_text(text: Column) -> Column:
    """Link removal followed by white-space squeezing: the stored post text."""
    return squeeze_whitespace(strip_urls(text))


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text, in order (an empty array for '')."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def keyword_tokens(keywords) -> Column:
    """Tokens of search-box text given as a string, a list of strings or a Column."""
    if isinstance(keywords, Column):
        return tokens(keywords)
    if isinstance(keywords, str):
        keywords = [keywords]
    joined = " ".join(k for k in keywords if k is not None)
    return tokens(F.lit(joined))


def matches_keywords(text_tokens: Column, kw_tokens: Column, mode: str = "any",
                     lowered_text: Column = None) -> Column:
    """Whether a text matches keyword tokens under ``any``, ``all`` or ``substring``.

    ``any`` needs one shared token, ``all`` needs every keyword token among the
    text tokens, and ``substring`` needs one keyword token inside the
    lower-cased text. No keyword tokens never match.
    """
    has_keywords = F.size(kw_tokens) > 0
    if mode == "any":
        hit = F.exists(kw_tokens, lambda k: F.array_contains(text_tokens, k))
    elif mode == "all":
        hit = F.forall(kw_tokens, lambda k: F.array_contains(text_tokens, k))
    elif mode == "substring":
        if lowered_text is None:
            raise ValueError("substring matching needs the lower-cased text")
        hit = F.exists(kw_tokens, lambda k: F.instr(lowered_text, k) > 0)
    else:
        raise ValueError(f"unknown match mode {mode!r}; use any, all or substring")
    return F.coalesce(has_keywords & hit, F.lit(False))
