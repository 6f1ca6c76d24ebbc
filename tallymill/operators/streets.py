"""Build a directory of streets and districts from scraped street guide pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    get,
    isnull,
    lit,
    struct,
    when,
)

from tallymill.functions.html import extract_element_texts
from tallymill.operators.reshape import repartition_for_parallelism

# In the guide's HTML, the street is the heading and districts are list items, with the main district first.
STREET_TAGS = ("<h1>", "</h1>")
DISTRICT_TAGS = ('<li class="district">', "</li>")


def parse_street_pages(pages: DataFrame, skip_empty_items: bool = True) -> DataFrame:
    """Parse ``street`` and ``districts`` from each page, with a rejection ``reason`` for invalid pages.

    If ``skip_empty_items`` is False, an empty first item means that the main district is unknown,
    and the page is rejected even if it lists other districts.
    """
    districts = extract_element_texts("html", *DISTRICT_TAGS)
    parsed_pages = repartition_for_parallelism(pages, "page_id").withColumns(
        {
            "street": get(extract_element_texts("html", *STREET_TAGS), 0),
            "districts": array_remove(districts, "") if skip_empty_items else districts,
        }
    )
    reason = (
        when(~col("http_status").eqNullSafe(200), "bad_status")
        .when(isnull("html"), "no_html")
        .when(coalesce("street", lit("")) == "", "no_street")
        .when(coalesce(get("districts", 0), lit("")) == "", "no_district")
    )
    return parsed_pages.withColumn("reason", reason).drop("html")


def get_latest_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the most recently fetched valid page for each street, breaking ties by highest ``page_id``."""
    return (
        parsed_pages.filter(isnull("reason"))
        .groupBy("street")
        .agg(F.max(struct("fetched_at", "page_id", "districts")).alias("page"))
        .select("street", "page.*")
    )
