"""Schemas of the access-log tables.

A log line holds twelve positional, headerless CSV fields. The parsed
request table keeps them in this order, optionally preceded by the hour
key of the file the line came from (``file_hour``).
"""

from pyspark.sql import types as T

# The twelve fields of a log line, in file order, with their types.
LINE_FIELDS = [
    ("timestamp", T.StringType()),
    ("remote_ip", T.StringType()),
    ("host", T.StringType()),
    ("path", T.StringType()),
    ("params", T.StringType()),
    ("method", T.StringType()),
    ("protocol", T.StringType()),
    ("status", T.IntegerType()),
    ("request_time", T.IntegerType()),
    ("bytes_sent", T.IntegerType()),
    ("user_agent", T.StringType()),
    ("email", T.StringType()),
]

REQUEST_COLUMNS = [name for name, _ in LINE_FIELDS]

# Name of the parser's bookkeeping field that holds the raw text of a line
# that does not fit the schema.
CORRUPT_FIELD = "_malformed_text"

RAW_LINE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LINE_FIELDS])

PARSE_SCHEMA = T.StructType(
    RAW_LINE_SCHEMA.fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
)

TYPED_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField(n, T.TimestampNTZType() if n == "timestamp" else t, True)
        for n, t in LINE_FIELDS
    ]
)

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Suffix of an hourly log file name: <YYYYmmddHH>.nginx.access.csv
LOG_FILE_SUFFIX = ".nginx.access.csv"
