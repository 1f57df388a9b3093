"""Normalising values read from registry pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = "N/A"
# Not-found markers each source appends to an aircraft's comments.
PROFILE_MARKER = "opensky NF"
LISTING_MARKER = "planespotters NF"
# Byte widths of the aircraft table's registry columns.
WIDTHS = {"registration": 8, "type": 12, "model": 75, "operator": 100, "comments": 255}


def null_placeholder(c: Column) -> Column:
    """Exactly 'N/A' or the empty string become NULL."""
    return F.when(~c.isin(PLACEHOLDER, ""), c)


def full_model(manufacturer: Column, model: Column) -> Column:
    """Prefix the manufacturer unless the model already contains it (ignoring case); then drop placeholders."""
    has = F.contains(F.lower(model), F.lower(manufacturer))
    return null_placeholder(F.when(has, model).otherwise(F.concat(manufacturer, F.lit(" "), model)))


def operator_or_owner(operator: Column, owner: Column) -> Column:
    """The owner stands in when the operator is exactly 'N/A' (not when empty); then drop placeholders."""
    return null_placeholder(F.when(operator == PLACEHOLDER, owner).otherwise(operator))


def mark_not_found(comments: Column, registration: Column, marker: str) -> Column:
    """Append the source's marker when no registration was found."""
    marked = F.when(comments.isNull(), F.lit(marker)).otherwise(F.concat(comments, F.lit("; " + marker)))
    return F.when(registration.isNull(), marked).otherwise(comments)


def is_pending(registration: Column, comments: Column, marker: str) -> Column:
    """No registration yet and not marked not-found by this source."""
    return registration.isNull() & ~F.contains(F.coalesce(comments, F.lit("")), F.lit(marker))


def fits_width(c: Column, width: int) -> Column:
    return F.coalesce(F.octet_length(c) <= width, F.lit(True))
