"""ASCII-only text normalization, independent of locale and Unicode version."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, translate, when


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(text.rlike("[A-Z]"), lowercased).otherwise(text)


def trim_whitespace(text: Column) -> Column:
    """Strip spaces, tabs and line breaks from both ends."""
    return btrim(text, lit(" \t\r\n"))
