"""Schemas of the input tables and of the fact table."""

from pyspark.sql import types as T

# Columns of the fact table, in storage order.
FACT_COLUMNS = [
    "date",
    "game_name",
    "force",
    "ig_date",
    "ig_tick",
    "data_type",
    "data_subtype",
    "data_name",
    "value",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("force", T.StringType()),
        T.StructField("ig_date", T.StringType()),
        T.StructField("ig_tick", T.LongType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("data_subtype", T.StringType()),
        T.StructField("data_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

LOAD_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("tech_file", T.StringType()),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

TECH_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TEXT_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("log_path", T.StringType()),
        T.StructField("tech_path", T.StringType()),
    ]
)

TEXT_FILES_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.StringType())])

TABLE_SCHEMAS = {
    "fact_archive": FACT_SCHEMA,
    "load_requests": LOAD_REQUESTS_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "tech_lines": TECH_LINES_SCHEMA,
    "text_runs": TEXT_RUNS_SCHEMA,
    "text_files": TEXT_FILES_SCHEMA,
}
