"""Quote scraper monitoring: capture audits, schedule coverage and page layout changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import clock
from gleanery.functions.html import attribute, find_all, extract, first, record, tag
from gleanery.functions.text import shown_text
from gleanery.functions.urls import host_of
from gleanery.plans.quotes.pages import parse_captures
from gleanery.sources.files import append_new
from gleanery.sources.tables import MARKET_PAGES

_LAYOUT_EXTRACTOR = find_all(
    tag("table"),
    record(
        table_class=attribute("class"),
        headings=first(tag("thead"), find_all(tag("th"))),
    ),
)


def audit_captures(captures: DataFrame) -> DataFrame:
    """Return one audit row per capture, with its delivery count, late-arrival flag and parse outcome."""
    deliveries = captures.select(
        "capture_id",
        clock.local_time("captured_at").alias("local_time"),
        clock.is_late("captured_at", "received_at").alias("is_late"),
        "outcome",
        F.expr("bigint(coalesce(array_size(quotes), 0)) AS n_rows"),
        F.expr("bigint(n_bad) AS n_bad"),
    )
    delivery_counts = deliveries.groupBy(*deliveries.columns).agg(
        F.expr("count(*) AS n_deliveries")
    )
    return delivery_counts.select("capture_id", "n_deliveries", *deliveries.columns[1:])


def audit_market_runs(spark: SparkSession, pages_path: str, audit_path: str) -> int:
    """Append captures not already in the audit table and return the number appended."""
    return append_new(
        audit_captures(parse_captures(MARKET_PAGES.read(spark, pages_path))),
        audit_path,
        ["capture_id"],
    )


def compute_schedule_coverage(pages: DataFrame) -> DataFrame:
    """Label each scheduled slot in the time range of ``pages`` as ``loaded``, ``failed`` or ``missed``."""
    slot_range = pages.agg(
        F.expr("min(captured_at) AS first_at"), F.expr("max(captured_at) AS last_at")
    ).select(
        clock.ceil_slot_index("first_at").alias("first_slot"),
        clock.floor_slot_index("last_at").alias("last_slot"),
    )
    slots = slot_range.filter("first_slot <= last_slot").selectExpr(
        "explode(sequence(first_slot, last_slot)) AS slot_no"
    )
    captures = parse_captures(pages.filter(clock.is_scheduled_minute("captured_at")))
    attempts = (
        captures.select(
            clock.floor_slot_index("captured_at").alias("slot_no"),
            "capture_id",
            "outcome",
        )
        .distinct()
        .groupBy("slot_no")
        .agg(
            F.expr("count(*) AS n_captures"),
            F.expr("count_if(outcome = 'ok') AS n_sound"),
        )
    )
    return (
        slots.join(attempts, "slot_no", "full")
        .fillna(0)
        .select(
            clock.slot_timestamp("slot_no").alias("slot_at"),
            "n_captures",
            "n_sound",
            F.expr(
                "CASE WHEN n_sound > 0 THEN 'loaded' WHEN n_captures > 0 THEN 'failed' ELSE 'missed' END AS status"
            ),
        )
    )


def summarize_table_layouts(pages: DataFrame) -> DataFrame:
    """Return the capture count and first and last seen times for each host, table class and list of headings.

    Cells are parsed by position, so a new class or new headings signal schema drift that will break a scraper.
    """
    fetched = pages.filter("http_status < 400")
    parsed = fetched.select(
        "capture_id",
        "captured_at",
        "url",
        extract("html", _LAYOUT_EXTRACTOR).alias("tables"),
    )
    layout_cols = {
        "host": host_of("url"),
        "headings": F.transform(F.coalesce("headings", F.array()), shown_text),
    }
    tables = parsed.selectExpr(
        "capture_id", "captured_at", "url", "inline(tables)"
    ).withColumns(layout_cols)
    return (
        tables.distinct()
        .groupBy("host", "table_class", "headings")
        .agg(
            F.expr("count(*) AS n_captures"),
            F.expr("min(captured_at) AS first_seen_at"),
            F.expr("max(captured_at) AS last_seen_at"),
        )
    )
