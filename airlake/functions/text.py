"""Text and value expressions: header normalisation, id checks, lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 8-4-4-4-12 hexadecimal digits.
UUID_ANY_CASE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
UUID_LOWER = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_header(text) -> Column:
    """Sheet header to a column name.

    Strips outer white space (Unicode aware), case-folds, turns each space into
    ``_`` and drops everything but Unicode letters, digits and ``_``:
    ``' Serial Number '`` gives ``serial_number``, ``'Height (m)'`` gives
    ``height_m``.
    """
    t = F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")
    t = F.regexp_replace(F.lower(t), "ß", "ss")
    t = F.regexp_replace(t, " ", "_")
    return F.regexp_replace(t, r"[^\p{L}\p{N}_]", "")


def is_uuid(text, lower_only: bool = False) -> Column:
    return _col(text).rlike(UUID_LOWER if lower_only else UUID_ANY_CASE)


def too_long(text, limit: int) -> Column:
    return F.char_length(_col(text)) > limit


def co2_excess(co2, baseline) -> Column:
    """CO2 above the deployment's baseline; a missing baseline counts as 0."""
    return _col(co2) - F.coalesce(_col(baseline).cast("double"), F.lit(0.0))


def site_matches(site, pattern: str) -> Column:
    """Case-sensitive SQL LIKE; a NULL site never matches."""
    return F.coalesce(_col(site).like(pattern), F.lit(False))


def to_number(text, name: str) -> Column:
    """JSON value text to a double; text that is not a number fails the job."""
    text = _col(text)
    value = text.try_cast("double")
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{name} is not a number: "), text)),
    ).otherwise(value)


def parse_document(text: Column, schema: T.DataType) -> Column:
    """The JSON document in ``text``, or NULL unless the text holds that one
    document and nothing more.

    Spark's parser stops after the first document; as the only element of an
    array, whatever follows it breaks the array or adds an element.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))
