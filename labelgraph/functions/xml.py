"""XML attribute escaping as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that must be written as references inside a double-quoted XML
# attribute, in the order they are replaced ("&" first).
_ATTRIBUTE_REFERENCES = [
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("\t", "&#9;"),
    ("\n", "&#10;"),
    ("\r", "&#13;"),
]


def xml_attr(value: Column) -> Column:
    """Escape a string column for use inside a double-quoted attribute."""
    out = value
    for raw, ref in _ATTRIBUTE_REFERENCES:
        out = F.replace(out, F.lit(raw), F.lit(ref))
    return out
