"""Text clean-up with the client language's notion of white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the client-side trim sees it: ASCII space, tab, line feed,
# vertical tab, form feed, carriage return, every Unicode separator (which
# covers U+00A0, U+2028 and U+2029) and the byte-order mark U+FEFF.
JS_SPACE = r"[\s\x{000B}\p{Z}\x{FEFF}]"


def js_trim(text: Column) -> Column:
    """Remove white space at both ends; inner white space, case and accents stay."""
    return F.regexp_replace(text, rf"^{JS_SPACE}+|{JS_SPACE}+\z", "")


def fold(text: Column) -> Column:
    """The text under a case- and accent-insensitive collation, for equality and joins."""
    return F.collate(text, "UNICODE_CI_AI")
