"""White-space tokenizer for word counts.

Splits at runs of space, tab, newline, vertical tab, form feed and carriage
return only (the JVM's ``\\s``); empty tokens are dropped. Punctuation,
no-break space (U+00A0), ideographic space (U+3000) and accents stay inside
words; there is no case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The separator class, pinned to the six ASCII white-space characters.
WHITESPACE_PATTERN = "[ \\t\\n\\x0B\\f\\r]+"


def tokens(line: Column | str) -> Column:
    """Array of the line's non-empty white-space separated tokens."""
    ln = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(ln, WHITESPACE_PATTERN), lambda t: t != F.lit(""))
