"""Text expressions used by staging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which a new word starts in title-cased place names.
WORD_DELIMITERS = " -/"


def title_case(col: Column | str, delimiters: str = WORD_DELIMITERS) -> Column:
    """Lower-case the text, then upper-case the first character of every word.

    A word starts at the beginning of the text or right after one of
    ``delimiters``. Spark's ``initcap`` only breaks on spaces, so the text is
    split after each delimiter (keeping it), each piece is capitalized and the
    pieces are joined again. NULL stays NULL; other characters are untouched.
    """
    col = F.col(col) if isinstance(col, str) else col
    klass = "".join("\\" + ch if ch in "-]\\^" else ch for ch in delimiters)
    pieces = F.split(F.lower(col), f"(?<=[{klass}])")
    capitalized = F.transform(
        pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
    )
    return F.array_join(capitalized, "")


def blank_to_null(col: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020 only); empty text becomes NULL."""
    col = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(col, F.lit(" "))
    return F.when(trimmed != F.lit(""), trimmed)


def concat_key(*parts: Column) -> Column:
    """Concatenate parts as text; NULL if any part is NULL."""
    return F.concat(*[p.cast("string") for p in parts])
