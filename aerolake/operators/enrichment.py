"""Enriching aircraft from saved registry pages.

Two sources: ``profile`` pages (one element per field, by id) and ``listing``
pages (a table of cells). A pending aircraft has no registration and is not
yet marked not-found by the source. Each pending aircraft takes its latest
page of the source; a page is rejected when it is incomplete or a value would
not fit its column, and then the aircraft stays pending. Applying all pages is
one keyed update (a left join on hex), so a rerun changes nothing: enriched
aircraft are no longer pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import registry as R
from aerolake.functions.html import extract_listing, extract_profile

SOURCES = {"profile": R.PROFILE_MARKER, "listing": R.LISTING_MARKER}
URL_TEMPLATES = {
    "profile": "https://profiles.registry-a.example/aircraft/{hex}",
    "listing": "https://listings.registry-b.example/hex/{HEX}",
}
_AIRCRAFT = ["hex", "first_seen", "last_seen", "registration", "type", "model", "operator", "comments"]


def pending_lookups(aircraft: DataFrame) -> DataFrame:
    out = None
    for source, marker in SOURCES.items():
        p = aircraft.filter(R.is_pending(F.col("registration"), F.col("comments"), marker)).select(
            F.lit(source).alias("source"), "hex", F.lit(marker).alias("marker")
        )
        out = p if out is None else out.unionByName(p)
    return out


def lookup_urls(pending: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    t = templates or URL_TEMPLATES
    url = F.lit(None).cast("string")
    for source, tmpl in t.items():
        filled = F.lit(tmpl)
        filled = F.replace(filled, F.lit("{hex}"), F.col("hex"))
        filled = F.replace(filled, F.lit("{HEX}"), F.upper("hex"))
        url = F.when(F.col("source") == source, filled).otherwise(url)
    return pending.select("source", "hex", url.alias("url"))


def lookup_batch(pending: DataFrame, n: int = 5) -> DataFrame:
    """The first n pending hexes per source in byte order (a distributed top-n per source)."""
    out = None
    for source in SOURCES:
        top = pending.filter(F.col("source") == source).select("source", "hex").orderBy("hex").limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy("hex")).cast("int"))
        out = ranked if out is None else out.unionByName(ranked)
    return out


def extract_profiles(pages: DataFrame) -> DataFrame:
    p = pages.filter(F.col("source") == "profile").select("page_id", "hex", extract_profile("html").alias("x"))
    fields = ["type", "manufacturer", "model", "registration", "owner", "operator"]
    complete = F.lit(True)
    for f in fields:
        complete = complete & F.col(f"x.{f}").isNotNull()
    return p.select("page_id", "hex", *(F.col(f"x.{f}").alias(f) for f in fields), complete.alias("complete"))


def extract_listings(pages: DataFrame) -> DataFrame:
    p = pages.filter(F.col("source") == "listing").select("page_id", F.lower("hex").alias("hex"), extract_listing("html").alias("x"))
    return p.select("page_id", "hex", "x.registration", "x.model", "x.operator")


def null_placeholders(profiles: DataFrame) -> DataFrame:
    fields = ["type", "manufacturer", "model", "registration", "owner", "operator"]
    return profiles.select("page_id", *(R.null_placeholder(F.col(f)).alias(f) for f in fields))


def _latest(pages: DataFrame, source: str, pending: DataFrame) -> DataFrame:
    """The latest page (greatest fetched_at, then page_id) of each pending aircraft; no other page is parsed."""
    address = F.lower("hex") if source == "listing" else F.col("hex")
    own = pages.filter(F.col("source") == source).select("page_id", "fetched_at", address.alias("hex"))
    newest = own.join(pending, "hex", "left_semi").groupBy("hex").agg(F.max(F.struct("fetched_at", "page_id")).alias("_b"))
    return pages.join(newest.select("_b.page_id"), "page_id", "left_semi")


def profile_updates(aircraft: DataFrame, pages: DataFrame) -> DataFrame:
    """New values per pending aircraft with an accepted profile page; ``registered`` tells the outcome."""
    pend = aircraft.filter(R.is_pending(F.col("registration"), F.col("comments"), R.PROFILE_MARKER)).select("hex", "comments")
    latest = extract_profiles(_latest(pages, "profile", pend))
    reg = R.null_placeholder(F.col("registration"))
    v = latest.join(pend, "hex").select(
        "hex",
        "complete",
        reg.alias("registration"),
        R.null_placeholder(F.col("type")).alias("type"),
        R.full_model(F.col("manufacturer"), F.col("model")).alias("model"),
        R.operator_or_owner(F.col("operator"), F.col("owner")).alias("operator"),
        R.mark_not_found(F.col("comments"), reg, R.PROFILE_MARKER).alias("comments"),
    )
    ok = F.col("complete")
    for c, w in R.WIDTHS.items():
        ok = ok & R.fits_width(F.col(c), w)
    return v.filter(ok).drop("complete")


def listing_updates(aircraft: DataFrame, pages: DataFrame) -> DataFrame:
    pend = aircraft.filter(R.is_pending(F.col("registration"), F.col("comments"), R.LISTING_MARKER)).select(
        "hex", "type", "comments"
    )
    latest = extract_listings(_latest(pages, "listing", pend))
    reg = R.null_placeholder(F.col("registration"))
    v = latest.join(pend, "hex").select(
        "hex",
        reg.alias("registration"),
        "type",
        R.null_placeholder(F.col("model")).alias("model"),
        R.null_placeholder(F.col("operator")).alias("operator"),
        R.mark_not_found(F.col("comments"), reg, R.LISTING_MARKER).alias("comments"),
    )
    ok = F.lit(True)
    for c in ("registration", "model", "operator", "comments"):
        ok = ok & R.fits_width(F.col(c), R.WIDTHS[c])
    return v.filter(ok)


def apply_updates(aircraft: DataFrame, updates: DataFrame) -> DataFrame:
    """Keyed update: updated columns replace stored ones (even with NULL) for the updated hexes."""
    u = updates.select("hex", *(F.col(c).alias(f"_u_{c}") for c in ("registration", "type", "model", "operator", "comments")), F.lit(True).alias("_hit"))
    j = aircraft.join(u, "hex", "left")
    cols = []
    for c in _AIRCRAFT:
        if c in ("registration", "type", "model", "operator", "comments"):
            cols.append(F.when(F.col("_hit").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def enrich_from_profile_pages(aircraft: DataFrame, pages: DataFrame) -> DataFrame:
    return apply_updates(aircraft, profile_updates(aircraft, pages))


def enrich_from_listing_pages(aircraft: DataFrame, pages: DataFrame) -> DataFrame:
    return apply_updates(aircraft, listing_updates(aircraft, pages))


def enrich_both_sources(aircraft: DataFrame, pages: DataFrame) -> DataFrame:
    """Profile pass first; the listing pass then sees the profile pass's output."""
    return enrich_from_listing_pages(enrich_from_profile_pages(aircraft, pages), pages)


def mark_not_found_rows(aircraft: DataFrame, pages: DataFrame) -> DataFrame:
    p = profile_updates(aircraft, pages).select(F.lit("profile").alias("source"), "hex", "comments")
    lst = listing_updates(aircraft, pages).select(F.lit("listing").alias("source"), "hex", "comments")
    return p.unionByName(lst)


def global_rank(df: DataFrame, order_col: str, by: str) -> DataFrame:
    """Dense 1-based rank by ``order_col`` within each ``by`` value, without a single-task window.

    Range-partitions on (by, order_col), counts rows per partition (a tiny
    table, one row per partition, so broadcasting it is bounded), turns the
    counts into offsets, and numbers rows within each partition.
    """
    parts = df.repartitionByRange(by, order_col).withColumn("_p", F.spark_partition_id())
    counts = parts.groupBy("_p", by).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(by).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_p", by, "_off")
    local = Window.partitionBy("_p", by).orderBy(order_col)
    return (
        parts.withColumn("_i", F.row_number().over(local))
        .join(F.broadcast(offsets), ["_p", by])
        .withColumn("rank", (F.col("_off") + F.col("_i")).cast("int"))
        .drop("_p", "_off", "_i")
    )


def enrich_in_batches(aircraft: DataFrame, pages: DataFrame, n: int = 5) -> DataFrame:
    """Rounds of n pending aircraft per source in hex order, profile rounds first.

    Every aircraft pending at the start of a source's rounds is tried exactly
    once, in hex order, so its round number is (rank - 1) div n + 1. Outcomes
    come from the same keyed update the one-shot enrichment applies.
    """
    out = None
    current = aircraft
    for source, marker, updates in (
        ("profile", R.PROFILE_MARKER, profile_updates),
        ("listing", R.LISTING_MARKER, listing_updates),
    ):
        pend = current.filter(R.is_pending(F.col("registration"), F.col("comments"), marker)).select(
            "hex", F.lit(source).alias("source")
        )
        upd = updates(current, pages)
        res = upd.select("hex", F.when(F.col("registration").isNotNull(), "registered").otherwise("not_found").alias("outcome"))
        ranked = global_rank(pend, "hex", "source").join(res, "hex", "left")
        rows = ranked.select(
            "source",
            "hex",
            (F.floor((F.col("rank") - 1) / n) + 1).cast("int").alias("batch"),
            F.coalesce(F.col("outcome"), F.lit("no_page")).alias("outcome"),
        )
        out = rows if out is None else out.unionByName(rows)
        current = apply_updates(current, upd)
    return out


def registry_coverage(aircraft: DataFrame) -> DataFrame:
    c = F.coalesce(F.col("comments"), F.lit(""))
    pnf, lnf = F.contains(c, F.lit(R.PROFILE_MARKER)), F.contains(c, F.lit(R.LISTING_MARKER))
    state = (
        F.when(F.col("registration").isNotNull(), "registered")
        .when(pnf & lnf, "not_found_both")
        .when(pnf, "profile_not_found")
        .when(lnf, "listing_not_found")
        .otherwise("pending")
    )
    return aircraft.groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("aircraft"))


# Reference statements of the lookup work lists in plain SQL (DuckDB dialect).
PENDING_LOOKUPS_SQL = """
SELECT 'profile' AS source, hex, 'opensky NF' AS marker FROM known_aircraft
WHERE registration IS NULL AND strpos(COALESCE(comments, ''), 'opensky NF') = 0
UNION ALL
SELECT 'listing', hex, 'planespotters NF' FROM known_aircraft
WHERE registration IS NULL AND strpos(COALESCE(comments, ''), 'planespotters NF') = 0
"""

LOOKUP_URLS_SQL = """
WITH pending AS (""" + PENDING_LOOKUPS_SQL + """)
SELECT source, hex,
       CASE WHEN source = 'profile' THEN 'https://profiles.registry-a.example/aircraft/' || hex
            ELSE 'https://listings.registry-b.example/hex/' || upper(hex) END AS url
FROM pending
"""

LOOKUP_BATCH_SQL = """
WITH pending AS (""" + PENDING_LOOKUPS_SQL + """),
ranked AS (SELECT source, hex, CAST(ROW_NUMBER() OVER (PARTITION BY source ORDER BY hex) AS INTEGER) AS rank FROM pending)
SELECT source, hex, rank FROM ranked WHERE rank <= 5
"""
