"""Saving what registry pages tell about aircraft, round by round."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.config import checkpoint_root
from aerolake.operators import enrichment as E

UPDATES = {"profile": E.profile_updates, "listing": E.listing_updates}
#: Aircraft looked up before the table is saved again.
ROUND = 100_000
