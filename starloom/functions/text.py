"""Text normalization for comparisons that ignore case, surrounding whitespace and Unicode form."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, java_method, lit, lower, when

# Spark has no Unicode normalization function, but it bundles this ICU class.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def fold_case(text: Column, trim_chars: str = " \t") -> Column:
    """Trim ``trim_chars`` from both ends of the text and lowercase it."""
    return lower(btrim(text, lit(trim_chars)))


def fold_spelling(text: Column) -> Column:
    """Apply ``fold_case``, also trimming no-break spaces, and normalize to Unicode NFC."""
    folded = fold_case(text, " \t\N{NO-BREAK SPACE}")
    normalized = java_method(lit(_NORMALIZER), lit("compose"), folded, lit(False))
    return when(text.isNotNull(), normalized)
