"""Reading numbers out of raw text and normalising free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks around a number: space, tab, line breaks, vertical tab and form feed.
_BLANKS = r"[ \t\n\r\f\u000B]*"
WHOLE_NUMBER_PATTERN = rf"^{_BLANKS}([+-]?[0-9]+){_BLANKS}\z"
DECIMAL_NUMBER_PATTERN = rf"^{_BLANKS}([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)){_BLANKS}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, type_name: str = "int") -> Column:
    """Numeric text as a whole number, else NULL.

    After trimming blanks the text must be an optional sign and digits;
    ``NA``, empty text, decimals, out-of-range values and NULL give NULL.
    """
    return F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1).try_cast(type_name)


def decimal_number(c: Column | str) -> Column:
    """Trimmed decimal text (``0.08``, ``.5``, ``-3``) as a double, else NULL."""
    return F.regexp_extract(_col(c), DECIMAL_NUMBER_PATTERN, 1).try_cast("double")


def is_bad_whole_number(c: Column | str) -> Column:
    """True when the text is not NULL and is not a sign and digits between blanks."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(WHOLE_NUMBER_PATTERN)


def is_bad_decimal_number(c: Column | str) -> Column:
    """True when the text is not NULL and is not a decimal number between blanks."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(DECIMAL_NUMBER_PATTERN)


# Unicode white space, so that no-break and wide spaces also fold.
_WHITE_RUN = r"(?U)\s+"


def normalized_text(c: Column | str) -> Column:
    """Trim white space, collapse inner runs to one blank, upper-case; empty gives NULL."""
    collapsed = F.trim(F.regexp_replace(_col(c), _WHITE_RUN, " "))
    upper = F.upper(collapsed)
    return F.when(upper != "", upper)


def has_edge_blank(c: Column | str) -> Column:
    """True when the text starts or ends with white space."""
    return _col(c).rlike(r"(?U)^\s|\s$")


def contains_any_case(c: Column | str, word: str) -> Column:
    """Literal substring test after folding the text to lower case."""
    return F.lower(_col(c)).contains(word.lower())
