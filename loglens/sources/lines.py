"""Parsing raw log lines into request rows.

A line is headerless CSV in Spark's default dialect: ``,`` separates,
``"`` quotes a field (commas inside stay), ``\\`` escapes a quote inside
quotes and an empty field is NULL. The parse runs inside the JVM through
``from_csv``; ``inline(array(...))`` keeps it to one parse per line.

Whether a line is malformed is decided on the whole line - all twelve
fields are always parsed - so it never depends on which columns a later
step reads (a native CSV scan with ``DROPMALFORMED`` only checks the
columns a query touches).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.time import hour_key_start, wall_clock_timestamp
from loglens.schema import CORRUPT_FIELD, LOG_FILE_SUFFIX, PARSE_SCHEMA, REQUEST_COLUMNS

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxColumns": str(1_000_000),
}

# Up to this length a line cannot have more fields than the parser's column limit.
_SURELY_PARSED = 1_000_000 - 1

# Every quoted field of the line is closed: a field is empty, unquoted (not
# starting with a quote), or a quote, escaped or other characters, and a
# closing quote. A line cut off inside a quoted last field fails it, while
# the parser alone would accept such a line with twelve fields. Runs of
# ordinary characters are consumed possessively, so the match neither
# backtracks nor recurses per character on multi-kilobyte values.
_FIELD = r'(?:"(?:[^"\\]++|\\[\s\S])*+"[^,]*+|[^,"][^,]*+|)'
_QUOTES_CLOSED = "^" + _FIELD + "(?:," + _FIELD + ")*+$"

# The first thirteen fields of a longer line: enough to read twelve and to see
# that there are more. A quote that is never closed takes the rest of the line.
_FIRST_FIELDS = "^(?:" + _FIELD + r",){0,12}(?:" + _FIELD + r"(?=,|$)|[\s\S]*)"

_FILE_NAME_PATTERN = r"^[0-9]{10}\.nginx\.access\.csv$"


def file_hour_key(file_name: Column | str) -> Column:
    """The ``YYYYmmddHH`` key of a file named exactly
    ``<key>.nginx.access.csv`` where the key names a real hour, else NULL.
    Rotated copies (``...csv.1``) and hour 24 are not readable."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    key = F.substring(name, 1, 10)
    return F.when(name.rlike(_FILE_NAME_PATTERN) & hour_key_start(key).isNotNull(), key)


def parse_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the twelve request fields and ``well_formed`` to a table of lines.

    Unreadable values become NULL (a non-integer status, for example),
    missing trailing fields are NULL and fields past the twelfth are
    ignored, so every line keeps a row. ``blank`` marks empty lines;
    ``well_formed`` is true for a non-blank line with exactly twelve fields
    whose integer fields are empty or 32-bit integers.
    """
    text = F.col(line_col)
    fields = F.when(F.length(text) <= _SURELY_PARSED, text).otherwise(F.regexp_extract(text, _FIRST_FIELDS, 0))
    parsed = F.from_csv(fields, PARSE_SCHEMA.simpleString(), _CSV_OPTIONS)
    out = lines.select("*", F.inline(F.array(parsed)))
    blank = F.col(line_col) == ""
    well_formed = (
        ~blank
        & F.col(CORRUPT_FIELD).isNull()
        & F.col(line_col).rlike(_QUOTES_CLOSED)
    )
    return (
        out.withColumn("blank", blank)
        .withColumn("well_formed", well_formed)
        .drop(CORRUPT_FIELD)
    )


def select_hour_range(df: DataFrame, key: Column, start: str | None, end: str | None,
                      name_col: str | None = None) -> DataFrame:
    """Keep rows whose hour key lies in ``[start, end]`` (text order, which
    is time order for ten-digit keys). ``None`` leaves a side open and
    ``start > end`` selects nothing.

    When ``name_col`` holds the file name, a range on it that the key range
    implies is added as well, so Parquet row groups and files outside the
    range are skipped at the scan.
    """
    cond = key.isNotNull()
    if start is not None:
        cond = cond & (key >= F.lit(start))
        if name_col is not None:
            cond = cond & (F.col(name_col) >= F.lit(start))
    if end is not None:
        cond = cond & (key <= F.lit(end))
        if name_col is not None:
            cond = cond & (F.col(name_col) <= F.lit(end + LOG_FILE_SUFFIX))
    return df.where(cond)


def well_formed_requests(lines: DataFrame, start: str | None = None, end: str | None = None,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed request rows of the well-formed lines of readable files in an
    hour range, with the file's key as ``file_hour``.

    ``lines`` has ``file_name`` and ``line`` (plus any ``keep`` columns,
    such as ``line_id``). The timestamp is normalised to wall-clock time.
    """
    key = file_hour_key("file_name")
    selected = select_hour_range(lines, key, start, end, name_col="file_name")
    parsed = parse_log_lines(selected.withColumn("file_hour", key))
    typed = parsed.where("well_formed").withColumn("timestamp", wall_clock_timestamp("timestamp"))
    return typed.select(*keep, "file_hour", *REQUEST_COLUMNS)
