"""Keys that arrive misspelt: full-width letters, white space and case."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The full-width forms of the printable ASCII characters, U+FF01 to U+FF5E.
_WIDE = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
_NARROW = "".join(chr(ord(c) - 0xFEE0) for c in _WIDE)


def fold_key(c: str | Column, drop: str = "") -> Column:
    """The text with full-width characters as their ASCII counterparts, ASCII
    letters in upper case, and without white space of any script and the characters
    ``drop``. Text that ends up empty is null. Folding twice changes nothing."""
    text = F.col(c) if isinstance(c, str) else c
    kept = _WIDE + string.ascii_lowercase, _NARROW.upper() + string.ascii_uppercase
    folded = F.translate(text, *kept)
    if drop:
        folded = F.translate(folded, drop, "")
    folded = F.regexp_replace(folded, r"\p{IsWhite_Space}+", "")
    return F.when(folded != "", folded)
