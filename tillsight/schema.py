"""Fixed schemas of the fact table and of the till CSV export."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Money is stored as an exact decimal so sums never depend on partitioning.
MONEY = DecimalType(12, 2)

FACT_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType(), False),
        StructField("transaction_ts", TimestampNTZType(), False),
        StructField("customer_name", StringType(), False),
        StructField("product", StringType(), False),
        StructField("total_items", LongType(), False),
        StructField("total_cost", MONEY, False),
        StructField("payment_method", StringType(), False),
        StructField("city", StringType(), False),
        StructField("store_type", StringType(), False),
        StructField("discount_applied", BooleanType(), False),
        StructField("customer_category", StringType(), False),
        StructField("season", StringType(), False),
        StructField("promotion", StringType(), False),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Header names of the till CSV export, in the till's own column order, and the
# fact column each one loads into.
CSV_HEADER = [
    "Transaction_ID",
    "Date",
    "Customer_Name",
    "Product",
    "Total_Items",
    "Total_Cost",
    "Payment_Method",
    "City",
    "Store_Type",
    "Discount_Applied",
    "Customer_Category",
    "Season",
    "Promotion",
]
HEADER_TO_COLUMN = dict(zip(CSV_HEADER, FACT_COLUMNS))

RAW_SCHEMA = StructType([StructField(h, StringType(), True) for h in CSV_HEADER])

# Text columns of the fact table, and the descriptive ones that label groups.
TEXT_COLUMNS = [
    "customer_name",
    "product",
    "payment_method",
    "city",
    "store_type",
    "customer_category",
    "season",
    "promotion",
]
LABEL_COLUMNS = [
    "customer_name",
    "payment_method",
    "city",
    "store_type",
    "customer_category",
    "promotion",
]

# Fact table and summary names used by the jobs.
FACT_TABLE = "raw.pos_transactions"
SUMMARY_DATABASE = "summary"
