"""loglens: access-log analytics on Apache Spark.

Reads hourly web-server access logs (raw CSV lines or an already parsed
request table), validates and types them, removes scanner and monitor
noise, and produces extracts, audits, counts and behavioural analytics as
Spark DataFrames. Everything is a lazy DataFrame plan built from built-in
Spark SQL expressions; nothing is collected to the driver.
"""

from loglens.schema import LINE_FIELDS, REQUEST_COLUMNS

__all__ = ["LINE_FIELDS", "REQUEST_COLUMNS"]
