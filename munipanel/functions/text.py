"""Text normalisation for names, codes, categories and headers."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish accented letters (capital, then small) and the ASCII letter each folds to.
ACCENTED = "ÁÉÍÓÚÜÑáéíóúüñ"
FOLDED = "AEIOUUNaeiouun"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_upper(c: Column | str) -> Column:
    """Fold the Spanish accented letters to ASCII, then upper-case; no trimming.

    ``'Bogotá'`` is ``'BOGOTA'`` and ``'Nariño'`` is ``'NARINO'``; other accents
    stay, so ``'São'`` is ``'SÃO'``.
    """
    return F.upper(F.translate(_col(c), ACCENTED, FOLDED))


def trim_fold_upper(c: Column | str) -> Column:
    """``fold_upper`` after trimming surrounding blanks."""
    return fold_upper(F.trim(_col(c)))


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad a code with zeros to ``width``; longer codes are cut; NULL stays NULL.

    ``'5001'`` is ``'05001'`` and ``''`` is ``'00000'`` at width 5.
    """
    return F.lpad(_col(c), width, "0")


def fill_category(c: Column | str, default: str = "SIN INFORMACION") -> Column:
    """NULL becomes an explicit category, then the value is upper-cased."""
    return F.upper(F.coalesce(_col(c), F.lit(default)))


def flag_equals(c: Column | str, value: str = "SI") -> Column:
    """1 when the value equals ``value`` exactly, otherwise 0 (NULL included)."""
    return F.when(_col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def band(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed labelled bands: below ``edges[0]`` is ``labels[0]`` and so on.

    ``labels`` has one more entry than ``edges``; NULL input gives NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def composite_key(*cols: Column | str, sep: str = "|") -> Column:
    """Parts joined by ``sep``, skipping NULL parts."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def slugify(name: str) -> str:
    """ASCII upper-case slug of a header.

    Canonical decomposition (NFD), combining marks removed, spaces and hyphens
    to ``_``, commas removed, upper-cased: ``'Básica, media-alta'`` gives
    ``'BASICA_MEDIA_ALTA'``. Other characters are kept.
    """
    decomposed = unicodedata.normalize("NFD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.replace(" ", "_").replace("-", "_").replace(",", "").upper()
