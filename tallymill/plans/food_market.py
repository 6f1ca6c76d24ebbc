"""Analysis of a city's food-service market using its outlet register and stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from tallymill.functions import html
from tallymill.functions.text import fold, extract_street
from tallymill.functions.values import UNKNOWN, coalesce_unknown, ratio
from tallymill.operators.cleaning import deduplicate, fill_with_median
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import compute_percentiles, top_k
from tallymill.operators.profiling import profile_columns
from tallymill.operators.reshape import repartition_for_parallelism
from tallymill.operators.streets import get_latest_pages, parse_street_pages
from tallymill.operators.summaries import compute_box_plot_stats, flag_outliers, shares
from tallymill.sources.outputs import Outputs
from tallymill.sources.scratch import pin
from tallymill.sources.tables import EATERIES, PAGES, STREET_PAGES


def _fill_missing_outlet_type(outlets: DataFrame) -> DataFrame:
    return outlets.withColumn("outlet_type", coalesce_unknown("outlet_type"))


def _deduplicate_outlets(raw_outlets: DataFrame) -> DataFrame:
    outlets = deduplicate(
        raw_outlets, [fold("outlet_name"), fold("address")], "outlet_id"
    )
    return outlets.withColumnRenamed("copies", "registrations")


def eatery_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each outlet register column: missing values, distinct counts, minimum and maximum."""
    return profile_columns(EATERIES.read(spark, data_dir))


def eatery_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate outlets by normalised name and address, keeping the first record."""
    return _deduplicate_outlets(EATERIES.read(spark, data_dir)).select(
        "outlet_id", "outlet_name", "address", "outlet_type", "seats", "registrations"
    )


def eatery_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing seat counts and average bills, and impute them with the median per outlet type."""
    flagged = EATERIES.read(spark, data_dir).withColumns(
        {"seats_missing": isnull("seats"), "bill_missing": isnull("avg_bill")}
    )
    return (
        fill_with_median(flagged, ["seats", "avg_bill"], ["outlet_type"])
        .fillna({"is_chain": False})
        .select(
            "outlet_id",
            "seats",
            "avg_bill",
            "is_chain",
            "seats_missing",
            "bill_missing",
        )
    )


def eatery_seats_box_plot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for seat counts by outlet type and write ``outlying_outlets``."""
    flagged = flag_outliers(
        _fill_missing_outlet_type(EATERIES.read_checked(spark, data_dir)),
        "seats",
        ["outlet_type"],
    )
    Outputs(spark, out_dir).table(
        "outlying_outlets", flagged.filter(isnotnull("outlier"))
    )
    return compute_box_plot_stats(flagged, "seats", ["outlet_type"]).withColumnRenamed(
        "count", "outlets"
    )


def eatery_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market share by outlet type and by ownership (chain or independent) within each type."""
    is_chain = col("is_chain")
    ownership = (
        when(is_chain, "chain").when(~is_chain, "independent").otherwise(UNKNOWN)
    )
    outlets = _fill_missing_outlet_type(EATERIES.read(spark, data_dir)).withColumn(
        "ownership", ownership
    )
    return shares(outlets, ["outlet_type", "ownership"]).withColumnsRenamed(
        {
            "count": "outlets",
            "share_of_all": "share_of_market",
            "share_of_outlet_type": "share_of_type",
        }
    )


def eatery_top_chains(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` chains by outlet count for each type, with mean seat count and rating."""
    chains = (
        _fill_missing_outlet_type(EATERIES.read(spark, data_dir))
        .filter(col("is_chain") & isnotnull("outlet_name"))
        .groupBy("outlet_type", fold("outlet_name").alias("chain"))
        .agg(
            count("*").alias("outlets"),
            avg("seats").alias("mean_seats"),
            ratio(F.sum("rating"), count("rating")).alias("mean_rating"),
        )
    )
    return top_k(chains, k, [desc("outlets"), "chain"], ["outlet_type"]).select(
        "outlet_type", "chain", "place", "outlets", "mean_seats", "mean_rating"
    )


def web_page_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, title, links and visible text from each stored web page."""
    pages = repartition_for_parallelism(PAGES.read(spark, data_dir), "page_id")
    return pages.withColumn("shown", html.strip_hidden_content("html")).select(
        "page_id",
        html.host("url").alias("host"),
        html.title("shown").alias("title"),
        html.links("shown").alias("links"),
        html.visible_text("shown").alias("visible_text"),
    )


def street_directory_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per street and district, parsed from the street's latest valid page."""
    pages = get_latest_pages(parse_street_pages(STREET_PAGES.read(spark, data_dir)))
    exploded = pages.select(
        "*", posexplode(array_distinct("districts")).alias("index", "district")
    )
    return exploded.selectExpr(
        "street", "district", "index = 0 AS is_main", "page_id", "fetched_at"
    )


def eatery_top_streets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` streets by outlet count with their districts, main district first."""
    top_streets = (
        _deduplicate_outlets(
            EATERIES.read(spark, data_dir).select("outlet_id", "outlet_name", "address")
        )
        .groupBy(extract_street("address").alias("street"))
        .agg(count("*").alias("outlets"))
        .filter(isnotnull("street"))
        .orderBy(desc("outlets"), "street")
        .limit(k)
    )
    pages = get_latest_pages(parse_street_pages(STREET_PAGES.read(spark, data_dir)))
    return top_streets.join(pages, "street", "left").select(
        "street", "outlets", array_distinct("districts").alias("districts")
    )


def _summarise_market(outlets: DataFrame) -> DataFrame:
    group_cols = ["district", "outlet_type"]
    district_total = F.sum("outlets").over(Window.partitionBy("district"))
    return (
        outlets.groupBy(*group_cols)
        .agg(
            count("*").alias("outlets"),
            ratio(count_if("is_chain"), count("*")).alias("chain_share"),
            ratio(F.sum("avg_bill"), count("avg_bill")).alias("mean_bill"),
        )
        .join(
            compute_percentiles(outlets, "seats", {"median_seats": 50}, group_cols),
            group_cols,
            "left",
        )
        .select(*group_cols, "outlets", "chain_share", "median_seats", "mean_bill")
        .withColumn("district_share", ratio("outlets", district_total))
    )


def food_market_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise the market by district and outlet type from the raw register and street directory.

    Uses stored pages only; nothing is fetched. Writes ``unusable_pages``, ``outlets`` and
    ``summary``, and returns ``summary``.
    """
    raw_outlets = EATERIES.read_checked(spark, data_dir)
    street_pages = pin(
        parse_street_pages(
            STREET_PAGES.read_checked(spark, data_dir), skip_empty_items=False
        )
    )
    main_districts = get_latest_pages(street_pages).select(
        "street", col("districts")[0].alias("district")
    )
    outlets = _fill_missing_outlet_type(_deduplicate_outlets(raw_outlets)).withColumn(
        "street", extract_street("address")
    )
    enriched_outlets = (
        LookupTable(main_districts, ["street"])
        .join(outlets)
        .fillna({"district": UNKNOWN})
    )

    writer = Outputs(spark, out_dir)
    stored_tables = writer.tables(
        unusable_pages=street_pages.filter(isnotnull("reason")),
        outlets=enriched_outlets.select(*outlets.columns, "district"),
    )
    return writer.table("summary", _summarise_market(stored_tables["outlets"]))
