"""Column names and schemas shared by the bronze table, the ledger and the listing."""

from pyspark.sql.types import (
    ArrayType,

    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven measure columns of a lab sample, in bronze order.
MEASURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
)
LABEL = "quality"
SOURCE_COLUMNS = MEASURES + (LABEL,)
LINEAGE_COLUMNS = ("load_dt", "load_source", "load_component")
ROW_ID = "id"
BRONZE_COLUMNS = SOURCE_COLUMNS + LINEAGE_COLUMNS + (ROW_ID,)

# Partition column of bronze tables written by this library: one value per
# load run (a batch load or a stream micro-batch), so a run can be replaced
# or rolled back as a whole directory.
LOAD_BATCH = "load_batch"

SOURCE_SCHEMA = StructType(
    [StructField(c, DoubleType()) for c in MEASURES] + [StructField(LABEL, IntegerType())]
)

BRONZE_SCHEMA = StructType(
    list(SOURCE_SCHEMA.fields)
    + [
        StructField("load_dt", TimestampType()),
        StructField("load_source", StringType()),
        StructField("load_component", StringType()),
        StructField(ROW_ID, LongType()),
    ]
)

LEDGER_COLUMNS = (
    "load_start_dt",
    "load_end_dt",
    "load_process",
    "load_source",
    "load_target",
    "load_count",
    "load_checksum",
    "load_metrics",
)

LEDGER_SCHEMA = StructType(
    [
        StructField("load_start_dt", TimestampType()),
        StructField("load_end_dt", TimestampType()),
        StructField("load_process", StringType()),
        StructField("load_source", StringType()),
        StructField("load_target", StringType()),
        StructField("load_count", LongType()),
        StructField("load_checksum", DoubleType()),
        StructField("load_metrics", StringType()),
    ]
)

# Ledger rows written by this library also name the files of a load (a
# folder or micro-batch load covers several) and the run that wrote them.
LEDGER_EXTRA_SCHEMA = StructType(
    [
        StructField("load_files", ArrayType(StringType())),
        StructField(LOAD_BATCH, StringType()),
    ]
)

LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("name", StringType()),
        StructField("size", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

LINES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

MODEL_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("version", IntegerType()),
        StructField("stage", StringType()),
        StructField("features", ArrayType(StringType())),
        StructField("weights", ArrayType(DoubleType())),
        StructField("intercept", DoubleType()),
        StructField("registered_at", TimestampType()),
    ]
)

# Target name under which bronze loads are recorded in the ledger.
BRONZE_TARGET = "quality_bronze"

__all__ = [
    "BRONZE_COLUMNS",
    "BRONZE_SCHEMA",
    "BRONZE_TARGET",
    "LABEL",
    "LEDGER_COLUMNS",
    "LEDGER_EXTRA_SCHEMA",
    "LEDGER_SCHEMA",
    "LINEAGE_COLUMNS",
    "LINES_SCHEMA",
    "LISTING_SCHEMA",
    "LOAD_BATCH",
    "MEASURES",
    "MODEL_SCHEMA",
    "ROW_ID",
    "SOURCE_COLUMNS",
    "SOURCE_SCHEMA",
]
