"""String expressions. Whitespace always means ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_white_space_sql(text: str) -> str:
    """Check whether a string is non-empty and contains only whitespace."""
    # The comparison skips the regex for strings that start with a visible character.
    return rf"({text} < '!' AND {text} RLIKE r'^\s+\z')"


def has_content(text: str) -> Column:
    """Return false for null, empty or whitespace-only strings, and true otherwise."""
    return F.expr(
        f"({text} IS NOT NULL AND {text} <> '' AND NOT {is_white_space_sql(text)})"
    )


def truncate_bytes_sql(text: str, max_bytes: int) -> str:
    """Truncate a string to `max_bytes` UTF-8 bytes, dropping any partial trailing character."""
    # Of the characters that start within max_bytes + 1 bytes, only the last exceeds the limit.
    char_count = (
        f"length(CAST(substring(CAST({text} AS BINARY), 1, {max_bytes + 1}) AS STRING))"
    )
    return f"IF(octet_length({text}) > {max_bytes}, substring({text}, 1, {char_count} - 1), {text})"


def contains_ignore_case(text: str, substring: str) -> Column:
    """Check whether the text contains `substring`, ignoring case; null for null input."""
    return F.contains(F.lower(F.expr(text)), F.lit(substring.lower()))


def is_mobile(user_agent: str) -> Column:
    """Check whether a user agent indicates a mobile device; null for null input."""
    return contains_ignore_case(user_agent, "mobile")


def fold(text: str) -> Column:
    """Normalise a string to NFC, lowercase it, then collapse and trim whitespace."""
    # Spark has no built-in Unicode normalisation function, but it ships ICU for its collations.
    nfc_sql = f"java_method('com.ibm.icu.text.Normalizer', 'compose', {text}, false)"
    normalized_sql = f"IF(octet_length({text}) > length({text}), {nfc_sql}, {text})"
    return F.expr(rf"trim(regexp_replace(lower({normalized_sql}), r'\s+', ' '))")
