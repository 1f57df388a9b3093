"""Casts that give NULL instead of failing (ANSI mode raises on bad casts)."""

from __future__ import annotations

from pyspark.sql import Column


def try_cast(c: Column, dtype: str) -> Column:
    return c.try_cast(dtype)
