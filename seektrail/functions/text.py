"""Column expressions for search query text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERM_SEPARATORS = '[ \t\n\r"]+'


def has_quote(text: Column) -> Column:
    """Check whether the text contains an ASCII double quote or apostrophe, paired or not."""
    return text.contains('"') | text.contains("'")


def terms(text: Column) -> Column:
    """Tokenise the text on whitespace and double quotes into distinct lowercase terms."""
    return F.array_distinct(
        F.array_remove(F.split(F.lower(text), _TERM_SEPARATORS), "")
    )
