"""Keys taken from a delivery path.

A document lives at ``<dataset>/country/<c>/state/<state>/<year>/<q>.json``
where ``<dataset>`` is one of the registered dataset folders (nine by
default, see ``paylens.schemas.register_dataset``).  Paths of any other
depth or suffix (``.bak``, ``.md``, a file one folder too shallow or deep) are
not documents.  The state folder is used as written; the year is an INT only
when the folder is all digits; the quarter is the file name without ``.json``
(so ``notes.json`` gives ``notes``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.schemas import DATASET_OF_TABLE


def path_pattern() -> str:
    """Regular expression of a document path; longer dataset folders are
    tried first so that one folder may extend another."""
    datasets = sorted(DATASET_OF_TABLE.values(), key=len, reverse=True)
    return (
        "^("
        + "|".join(d.replace("/", "\\/") for d in datasets)
        + ")/country/([^/]+)/state/([^/]+)/([^/]+)/([^/]+)\\.json$"
    )


def path_parts(path: Column | str = "path") -> dict[str, Column]:
    """Columns ``dataset, state, year, quarter`` parsed from a delivery path.

    ``dataset`` is NULL for a path that is not a document of the nine datasets.
    """
    p = F.col(path) if isinstance(path, str) else path
    pattern = path_pattern()
    ok = p.rlike(pattern)
    year_text = F.regexp_extract(p, pattern, 4)
    return {
        "dataset": F.when(ok, F.regexp_extract(p, pattern, 1)),
        "state": F.when(ok, F.regexp_extract(p, pattern, 3)),
        "year": F.when(ok & year_text.rlike("^[0-9]+$"), year_text.try_cast("int")),
        "quarter": F.when(ok, F.regexp_extract(p, pattern, 5)),
    }
