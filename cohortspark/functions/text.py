"""Text normalisation of category values and code levels."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c) -> Column:
    """Trim, lower-case and collapse each run of spaces or hyphens to one underscore.

    " Expired " -> "expired", "Long Term Care Hospital (LTACH)" ->
    "long_term_care_hospital_(ltach)", "Non - Hispanic" -> "non_hispanic".
    """
    c = F.col(c) if isinstance(c, str) else c
    text = trim_lower(c)
    # most values have nothing to replace, which is quicker to see than to search by pattern
    return F.when(text.contains(" ") | text.contains("-"), F.regexp_replace(text, r"[ \-]+", "_")).otherwise(text)


def norm_text(text: str) -> str:
    """``norm`` for a setting's text."""
    return re.sub(r"[ \-]+", "_", text.strip(" ").lower())


def trim_lower(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def blank_to_null(c) -> Column:
    """Null for null, empty or all-space text; otherwise the text unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def level_or_unk(c) -> Column:
    """A code level: blank or null becomes 'UNK'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("UNK"))
