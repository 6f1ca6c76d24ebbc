"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

# The number of decimal digits in the maximum value of each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def _can_cast_losslessly(source: DataType | None, target: DataType) -> bool:
    """Return whether every value of type ``source`` can be cast to ``target`` without loss."""
    if source in _INTEGER_DIGITS and target in _INTEGER_DIGITS:
        return _INTEGER_DIGITS[source] <= _INTEGER_DIGITS[target]
    if source in _INTEGER_DIGITS:
        source = DecimalType(_INTEGER_DIGITS[source])
    if target in _INTEGER_DIGITS:
        target = DecimalType(_INTEGER_DIGITS[target] - 1)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return 0 <= target.scale - source.scale <= target.precision - source.precision
    return source == target or (source, target) == (FloatType(), DoubleType())


@dataclass(frozen=True)
class Table:
    """An input table, stored at ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the declared schema, skipping schema inference."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table and validate the file schema against the declared schema.

        Parquet reads a missing column as nulls, so jobs validate before publishing any output.
        """
        return self.conform(spark.read.parquet(self.path(data_dir)))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df``, widening types where needed.

        Raises ``SchemaMismatchError`` listing every missing or incompatible column.
        """
        expected_schema = StructType.fromDDL(self.schema)
        actual_types = {field.name: field.dataType for field in df.schema}
        type_names = dict(df.dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} "
            f"but is {type_names.get(field.name, 'missing')}"
            for field in expected_schema
            if not _can_cast_losslessly(actual_types.get(field.name), field.dataType)
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")
        return df.to(expected_schema)


VISITS = Table(
    "visits",
    "visit_id bigint, user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "channel string, device string, landing_url string, loaded_at timestamp_ntz",
)
WEB_ORDERS = Table(
    "web_orders",
    "order_id bigint, revision int, user_id bigint, seller_id bigint, category string, "
    "ordered_at timestamp_ntz, order_status string, revenue decimal(12,2), "
    "loaded_at timestamp_ntz",
)
AD_COSTS = Table(
    "ad_costs", "campaign string, cost_date date, channel string, spend decimal(12,2)"
)
REPORT_SHEET = Table(
    "report_sheet",
    "seller_id bigint, report_month date, order_count bigint, revenue decimal(12,2), "
    "plan_text string, remark string",
)
HYPOTHESES = Table(
    "hypotheses",
    "hypothesis_id bigint, team string, summary string, "
    "reach int, impact int, confidence int, effort int",
)
AB_EVENTS = Table(
    "ab_events",
    "event_id bigint, test_id bigint, visitor_id bigint, arm string, device string, "
    "event_at timestamp_ntz, kind string, revenue decimal(12,2)",
)
RECEIPT_LINES = Table(
    "receipt_lines",
    "receipt_id bigint, line_no int, sold_at timestamp_ntz, shop string, customer_id bigint, "
    "is_member boolean, product_id bigint, department string, quantity int, "
    "unit_price decimal(10,2)",
)
EATERIES = Table(
    "eateries",
    "outlet_id bigint, outlet_name string, outlet_type string, is_chain boolean, "
    "address string, seats int, avg_bill decimal(10,2), rating decimal(2,1)",
)
STREET_PAGES = Table(
    "street_pages",
    "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string",
)
SUBSCRIBERS = Table(
    "subscribers",
    "subscriber_id bigint, tariff string, lives_near boolean, referred boolean, age int, "
    "tenure_months int, contract_months int, months_left int, usual_visits decimal(6,2), "
    "recent_visits decimal(6,2), extra_spend decimal(10,2), churned boolean",
)
ADVICE_POSTS = Table(
    "advice_posts", "post_id bigint, posted_at timestamp_ntz, lang string, body string"
)
WORD_FORMS = Table(
    "word_forms", "word_form string, lang string, lemma string, is_stop boolean"
)
DOCUMENTS = Table("documents", "doc_id bigint, text string, lang string")
PAGES = Table("pages", "page_id bigint, url string, html string")

ALL_TABLES = (
    VISITS,
    WEB_ORDERS,
    AD_COSTS,
    REPORT_SHEET,
    HYPOTHESES,
    AB_EVENTS,
    RECEIPT_LINES,
    EATERIES,
    STREET_PAGES,
    SUBSCRIBERS,
    ADVICE_POSTS,
    WORD_FORMS,
    DOCUMENTS,
    PAGES,
)
