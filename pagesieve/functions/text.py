"""Text tokenisation and normalisation."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: exactly the characters matched by \s in a Java regex.
WHITESPACE = " \t\n\x0b\x0c\r"

# Characters treated as blank and trimmed in archive headers, logs and texts: U+0000 to U+0020.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def _without_trailing_whitespace(text: Column | str) -> Column:
    return F.rtrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE))


def tokens(text: Column | str) -> Column:
    """Lowercase the text and split it on each whitespace character.

    Empty tokens are kept, except trailing ones. A null or blank text yields one empty token, so
    a token set is never empty. Frequency tables exclude the empty token.
    """
    return F.split(F.lower(_without_trailing_whitespace(text)), r"\s")


def token_count(text: Column | str) -> Column:
    """Count the :func:`tokens` in a text without materialising them."""
    return (
        F.regexp_count(_without_trailing_whitespace(text), F.lit(r"\s")).cast("long")
        + 1
    )


def is_blank(text: Column | str) -> Column:
    """Check whether a text is null or has no character above U+0020."""
    return ~F.coalesce(F.regexp_like(text, F.lit(r"[^\x00-\x20]")), F.lit(False))


def trim_text(text: Column | str) -> Column:
    """Strip leading and trailing characters in the range U+0000 to U+0020."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def lower_batch(texts: pa.Array) -> pa.Array:
    """Lowercase an Arrow batch to match Spark's ``lower``, replacing nulls with empty strings.

    Arrow's per-character mapping is correct for all but two letters: capital sigma, whose lowercase
    form depends on its position in the word, and dotted capital I, which becomes two code points.
    """
    texts = texts.fill_null("")
    needs_fallback = pc.match_substring_regex(texts, "[Σİ]")
    fallback_texts = pa.array(
        [text.lower() for text in texts.filter(needs_fallback).to_pylist()], texts.type
    )
    return pc.utf8_lower(pc.replace_with_mask(texts, needs_fallback, fallback_texts))
