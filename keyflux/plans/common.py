"""Shared inputs of the report plans: the distinct landed records and their messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyflux.operators import messages as M
from keyflux.session import prepare_session, write_out
from keyflux.sources.tables import read_table
from keyflux.sources.topics import to_console


def records(spark: SparkSession, root: str) -> DataFrame:
    """Landed topic records, one row per (topic, src_partition, src_offset)."""
    prepare_session(spark)
    return M.dedupe_records(read_table(spark, root, "topic_records"))


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages of the distinct landed records."""
    return M.parse_messages(records(spark, root), dedupe=False)


def shown(rows: DataFrame, lines: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write a report once and print it to the console: its rows, or `lines` made of what was written."""
    written = write_out(rows)
    to_console(lines(written) if lines else written)
    return written


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, name)


# Reference SQL (DuckDB) for the shared inputs, used by the tests to check the
# plans: distinct records, their decoded payloads and the messages they give.
# Tables are views under their own names. A payload's first JSON value is the
# shortest valid prefix ending in ']' when the whole text is not valid JSON.
def integer_field_sql(x: str) -> str:
    """DuckDB expression: the JSON value `x` as an accepted 32-bit integer, else NULL."""
    return (
        f"(CASE json_type({x}) "
        f"WHEN 'BIGINT' THEN TRY_CAST(CAST({x} AS BIGINT) AS INTEGER) "
        f"WHEN 'UBIGINT' THEN TRY_CAST(CAST({x} AS UBIGINT) AS INTEGER) "
        f"WHEN 'VARCHAR' THEN TRY_CAST(regexp_extract({x} ->> '$', '^[ \\t\\n\\v\\f\\r]*([+-]?[0-9]+)[ \\t\\n\\v\\f\\r]*$', 1) AS INTEGER) "
        f"END)"
    )


DECODED_RECORDS_SQL = f"""
records AS (
  SELECT DISTINCT ON (topic, src_partition, src_offset) topic, src_partition, src_offset, ts, ts_type, key, value
  FROM topic_records
),
first_value AS (
  SELECT *, CASE
      WHEN value IS NULL OR NOT regexp_matches(value, '^[ \\t\\n\\r]*\\[') THEN NULL
      WHEN json_valid(value) THEN length(value)
      ELSE list_filter(range(1, length(value) + 1),
                       lambda i: substr(value, i, 1) = ']' AND json_valid(left(value, i)))[1]
    END AS first_len
  FROM records
),
parsed AS (
  SELECT *, json_extract(CAST(left(value, first_len) AS JSON), '$[*]') AS els FROM first_value
),
decoded AS (
  SELECT *, CASE
      WHEN els IS NULL THEN 'not_object_array'
      WHEN NOT coalesce(list_bool_and(list_transform(els, lambda e:
           coalesce(json_type(e) = 'OBJECT' AND len(json_keys(e)) = 2
                    AND list_sort(json_keys(e)) = ['Id', 'Quantity'], false))), true) THEN 'bad_fields'
      WHEN NOT coalesce(list_bool_and(list_transform(els, lambda e:
           {integer_field_sql("json_extract(e, '$.Id')")} IS NOT NULL
           AND {integer_field_sql("json_extract(e, '$.Quantity')")} IS NOT NULL)), true) THEN 'bad_value'
    END AS reason
  FROM parsed
),
elements AS (
  SELECT topic, src_partition, src_offset, ts,
         CAST(unnest(range(len(els))) AS INTEGER) AS pos, unnest(els) AS e
  FROM decoded WHERE reason IS NULL
),
messages AS (
  SELECT topic, src_partition, src_offset, pos, ts,
         {integer_field_sql("json_extract(e, '$.Id')")} AS id,
         {integer_field_sql("json_extract(e, '$.Quantity')")} AS quantity
  FROM elements
)"""


def ts_from_ms_sql(ms: str) -> str:
    """DuckDB expression: epoch milliseconds as a UTC timestamp."""
    return f"(to_timestamp(0) + to_milliseconds({ms}))"


def day_sql(ts: str) -> str:
    """DuckDB expression: the UTC date of a timestamp."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch_ms({ts}) / 86400000.0) AS INTEGER))"
