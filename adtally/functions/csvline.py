"""Reading one CSV text line into the six event fields, JVM-side.

Raw landing lines and broker payloads hold one event as a CSV line. Fields
split at commas outside double quotes, enclosing quotes are removed, and
fields bind by position. A number field must be an optional minus and digits;
anything else (``abc``, ``1.7095e9``, ``view``) reads as NULL, as does an
empty field. Missing fields are NULL and extra ones are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schema import EVENT_COLUMNS

# Commas inside double quotes are masked while the line is split. The mask is a
# pair that occurs nowhere else, since its first character, where a line holds
# it, is followed by another one meanwhile.
_MARK = "\uffff"
_MASK = _MARK + "\ufffd"
_KEPT_MARK = _MARK + "\ufffe"
_INTEGER = r"^-?[0-9]+\z"
_BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z only; letters of other alphabets stay as they are."""
    return F.translate(_col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def strip_cr(line: Column | str) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_fields(line: Column | str) -> Column:
    """Array of raw fields of a CSV line, split at commas outside double quotes.

    Scanning left to right, a comma lies inside quotes when an odd number of
    double quotes precede it: those are the odd pieces of the line split at
    quotes. They are masked, the line is split at the remaining commas, and
    the mask is turned back into commas.
    """
    text = _col(line)
    pieces = F.split(F.replace(text, F.lit(_MARK), F.lit(_KEPT_MARK)), '"', -1)
    masked = F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.replace(p, F.lit(","), F.lit(_MASK))).otherwise(p))
    fields = F.split(F.array_join(masked, '"'), ",", -1)
    quoted = F.transform(fields, lambda f: F.replace(F.replace(f, F.lit(_MASK), F.lit(",")), F.lit(_KEPT_MARK), F.lit(_MARK)))
    # Most lines hold no quote at all and take the plain split.
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ",", -1))


def unquote(field: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    return F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")


def field_count(line: Column | str) -> Column:
    return F.size(split_fields(line))


def fields_event_struct(fields: Column) -> Column:
    """The six typed event fields from an already split field array."""
    raw = [unquote(F.get(fields, i)) for i in range(len(EVENT_COLUMNS))]
    cleaned = [F.when(r != "", r) for r in raw]
    return F.struct(
        _as_int(cleaned[0], "bigint").alias("timestamp"),
        _as_int(cleaned[1], "int").alias("event_type"),
        cleaned[2].alias("banner_id"),
        cleaned[3].alias("placement_id"),
        cleaned[4].alias("page_id"),
        cleaned[5].alias("user_id"),
    )


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(_INTEGER), F.lit(False))


def bad_number(text: Column) -> Column:
    """Non-empty and not an optional minus and digits."""
    return (text != "") & ~is_integer_text(text)


def _as_int(text: Column, type_name: str) -> Column:
    return F.when(is_integer_text(text), text.try_cast(type_name))


def event_struct(line: Column | str) -> Column:
    """The six typed event fields of a CSV line, bound by position, as a struct."""
    return fields_event_struct(split_fields(line))


def first_field_unquoted(line: Column | str, index: int) -> Column:
    return unquote(F.get(split_fields(line), index))


def is_event_header(line: Column | str) -> Column:
    """Line is the six event column names in any order, ASCII case ignored,
    after removing one leading byte-order mark."""
    text = F.regexp_replace(_col(line), "^" + _BOM, "")
    names = F.split(F.lower(text), ",", -1)
    wanted = F.array(*[F.lit(c) for c in EVENT_COLUMNS])
    return F.coalesce(
        (F.size(names) == len(EVENT_COLUMNS))
        & (F.array_sort(names) == F.array_sort(wanted)),
        F.lit(False),
    )


def header_status(line: Column | str) -> Column:
    """Classify a header line: ok, bom, case, reordered or missing."""
    text = _col(line)
    expected = ",".join(EVENT_COLUMNS)
    names = F.split(text, ",", -1)
    wanted = F.array(*[F.lit(c) for c in EVENT_COLUMNS])
    return (
        F.when(text == expected, "ok")
        .when(text == F.lit(_BOM + expected), "bom")
        .when(F.lower(text) == expected, "case")
        .when((F.size(names) == len(EVENT_COLUMNS)) & (F.array_sort(names) == F.array_sort(wanted)), "reordered")
        .otherwise("missing")
    )
