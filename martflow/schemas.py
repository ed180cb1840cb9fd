"""Table schemas: the star tables as extracted, and the warehouse sinks."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FCT_TRANSACTIONS = _schema(
    ("payment_key", StringType()),
    ("customer_key", StringType()),
    ("time_key", StringType()),
    ("item_key", StringType()),
    ("store_key", StringType()),
    ("quantity", IntegerType()),
    ("unit", StringType()),
    ("unit_price", IntegerType()),
    ("total_price", IntegerType()),
)

DIM_ITEM = _schema(
    ("item_key", StringType()),
    ("item_name", StringType()),
    ("desc", StringType()),
    ("unit_price", FloatType()),
    ("man_country", StringType()),
    ("supplier", StringType()),
    ("unit", StringType()),
)

DIM_TIME = _schema(
    ("time_key", StringType()),
    ("date", StringType()),
    ("hour", IntegerType()),
    ("day", IntegerType()),
    ("week", StringType()),
    ("month", IntegerType()),
    ("quarter", StringType()),
    ("year", IntegerType()),
)

DIM_CUSTOMER = _schema(
    ("customer_key", StringType()),
    ("name", StringType()),
    ("contact_no", StringType()),
    ("nid", StringType()),
)

DIM_PAYMENT = _schema(
    ("payment_key", StringType()),
    ("trans_type", StringType()),
    ("bank_name", StringType()),
)

DIM_STORE = _schema(
    ("store_key", StringType()),
    ("division", StringType()),
    ("district", StringType()),
    ("upazila", StringType()),
)

# The six tables of the retail star, by name.
STAR_TABLES: dict[str, StructType] = {
    "fct_transactions": FCT_TRANSACTIONS,
    "dim_item": DIM_ITEM,
    "dim_time": DIM_TIME,
    "dim_customer": DIM_CUSTOMER,
    "dim_payment": DIM_PAYMENT,
    "dim_store": DIM_STORE,
}

# The three tables the daily job extracts, scores and stages.
EXTRACTED_TABLES = ("fct_transactions", "dim_item", "dim_time")

# Summary as computed: 64-bit sums and distinct count.
SUMMARY = _schema(
    ("transaction_date", DateType()),
    ("item_category", StringType()),
    ("total_transaction_value", LongType()),
    ("total_goods_sold", LongType()),
    ("count_transacting_customer", LongType()),
)

# Summary as the warehouse stores it (staging and production).
SINK_SUMMARY = _schema(
    ("transaction_date", DateType()),
    ("item_category", StringType()),
    ("total_transaction_value", DoubleType()),
    ("total_goods_sold", IntegerType()),
    ("count_transacting_customer", IntegerType()),
    ("updated_at", LongType()),
    ("load_seq", LongType()),
)

# Quality-score history.
DQ_METRICS = _schema(
    ("dag_id", StringType()),
    ("table_name", StringType()),
    ("metric", StringType()),
    ("value", FloatType()),
    ("processed_at", TimestampType()),
)

SUMMARY_KEYS = ("transaction_date", "item_category")
SUMMARY_MEASURES = ("total_transaction_value", "total_goods_sold", "count_transacting_customer")
