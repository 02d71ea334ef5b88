"""Name normalisation for matching district names across tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_district(name: Column | str) -> Column:
    """Trim blanks (U+0020), lower-case, then drop one trailing ' district'.

    ``'  Central District '`` and ``'central'`` both give ``'central'``.
    Accents and other characters are kept.  Each character is lower-cased on
    its own, so a closing sigma and a dotted capital I stay one plain letter.
    """
    c = F.col(name) if isinstance(name, str) else name
    low = F.lower(F.translate(F.btrim(c, F.lit(" ")), "\u0130\u03a3", "i\u03c3"))
    return F.regexp_replace(low, " district\\z", "")
