"""Field-level conversions and checks for reported aircraft values."""

from __future__ import annotations

from functools import reduce
from operator import or_

from aerolake.functions.casts import try_cast as _try_cast
from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolake.schema import FLIGHT_WIDTH, NAV_MODES_SLOTS, NAV_MODES_WIDTH, NUMERIC_FIELDS, TEXT_FIELDS, Field

# Wide enough for any value that can fit a positions column, with exact fractions.
_WIDE = "decimal(38,18)"


def trim_spaces(c: Column) -> Column:
    """Trim U+0020 only; other white space stays."""
    return F.btrim(c, F.lit(" "))


def callsign(flight: Column) -> Column:
    """The receiver pads callsigns with spaces; blank means no callsign."""
    return F.nullif(trim_spaces(flight), F.lit(""))


def as_number(text: Column, dtype: str = _WIDE) -> Column:
    """A number, or a string holding one, as a decimal; anything else is NULL."""
    return _try_cast(text, dtype)


def to_column_type(text: Column, field: Field) -> Column:
    """Round half away from zero to the column's scale; NULL when it does not fit."""
    if field.kind == "text":
        return text
    value = _try_cast(as_number(text), f"decimal({field.precision},{field.scale})")
    return value.cast("int") if field.kind == "int" else value


def nav_modes_text(modes: Column) -> Column:
    """The first six modes joined by spaces (a NULL entry adds nothing), trimmed; blank is NULL."""
    joined = F.array_join(F.slice(modes, 1, NAV_MODES_SLOTS), " ", "")
    return F.nullif(trim_spaces(joined), F.lit(""))


def mlat_count(mlat: Column) -> Column:
    """Number of fields derived by multilateration: 0 for an empty list, NULL when absent."""
    return F.when(mlat.isNotNull(), F.size(mlat).cast("int"))


def mode_flag(present: Column) -> Column:
    """1 when the key held any non-null value (false included), else 0."""
    return F.when(present, 1).otherwise(0)


#: A decimal number as JSON and Python write it; Java's own parser would also take "450f" and "NaN".
NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def numeric_violation(text: Column, field: Field) -> Column:
    """'not_numeric' or 'out_of_range' for a present value that cannot be stored, else NULL."""
    wide = as_number(text)
    is_num = text.rlike(NUMBER)
    fits = _try_cast(wide, f"decimal({field.precision},{field.scale})").isNotNull()
    return (
        F.when(text.isNull(), None)
        .when(~is_num, F.lit("not_numeric"))
        .when(~fits, F.lit("out_of_range"))
    )


def too_long(text: Column, width: int) -> Column:
    return F.when(F.octet_length(text) > width, F.lit("too_long"))


def element_violations(e: Column) -> Column:
    """Array of (field, reason) for every value of an element that its column cannot hold."""
    checks = [F.struct(F.lit(f.name).alias("field"), numeric_violation(e[f.key], f).alias("reason")) for f in NUMERIC_FIELDS]
    checks += [F.struct(F.lit(f.name).alias("field"), too_long(e[f.key], f.width).alias("reason")) for f in TEXT_FIELDS]
    checks.append(F.struct(F.lit("nav_modes").alias("field"), too_long(nav_modes_text(e["nav_modes"]), NAV_MODES_WIDTH).alias("reason")))
    checks.append(F.struct(F.lit("flight").alias("field"), too_long(trim_spaces(e["flight"]), FLIGHT_WIDTH).alias("reason")))
    return F.filter(F.array(*checks), lambda c: c["reason"].isNotNull())


def _plain_number(field: Field) -> str:
    """Pattern of plain numbers that the column holds: without rounding, or with a digit to spare for it."""
    digits = field.precision - field.scale
    exact = rf"[0-9]{{1,{digits}}}" + (rf"(?:\.[0-9]{{1,{field.scale}}})?" if field.scale else "")
    rounded = rf"|[0-9]{{1,{digits - 1}}}\.[0-9]{{1,18}}" if digits > 1 else ""
    return f"-?(?:{exact}{rounded})"


def _numbers_plainly_fit(e: Column) -> Column:
    """Whether every number of an element is absent or plain: one match instead of an exact check for each."""
    texts = F.array(*(e[f.key] for f in NUMERIC_FIELDS))
    pattern = ",".join(f"(?:{_plain_number(f)})?" for f in NUMERIC_FIELDS)
    # An empty text joins like an absent one, but is no number.
    return F.array_join(texts, ",", "").rlike(f"^{pattern}$") & (F.array_position(texts, "") == 0)


def has_violation(e: Column) -> Column:
    """Whether ``element_violations`` finds any; stops at the first and tries the plain case first."""
    numbers = reduce(or_, (numeric_violation(e[f.key], f).isNotNull() for f in NUMERIC_FIELDS))
    checks = [~_numbers_plainly_fit(e) & numbers]
    checks += [too_long(e[f.key], f.width).isNotNull() for f in TEXT_FIELDS]
    checks.append(too_long(nav_modes_text(e["nav_modes"]), NAV_MODES_WIDTH).isNotNull())
    checks.append(too_long(trim_spaces(e["flight"]), FLIGHT_WIDTH).isNotNull())
    return reduce(or_, checks)


def positioned_raw(e: Column) -> Column:
    """An element reports a position: lat present and at least one altitude present."""
    return e["lat"].isNotNull() & (e["alt_baro"].isNotNull() | e["alt_geom"].isNotNull())


def icao_address(hex_: Column) -> Column:
    """A real ICAO address: not NULL, not empty, no leading tilde."""
    return hex_.isNotNull() & (hex_ != F.lit("")) & ~F.startswith(hex_, F.lit("~"))
