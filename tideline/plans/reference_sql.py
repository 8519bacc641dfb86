"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the raw input tables registered
as views under their own names.  The tests run the Spark job and the SQL on
the same data and compare the results row for row.
"""

# Well-formed readings: trim characters up to U+0020, split on commas, three
# fields at least, non-empty id, 64-bit integer time, decimal or NaN value.
_READINGS = r"""
readings AS (
  SELECT "partition", "offset", id_txt AS id, ts, temperature, record_ts
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(ts_txt, '[+-]?[0-9]+') THEN TRY_CAST(ts_txt AS BIGINT) END AS ts,
      CASE WHEN regexp_full_match(t_txt, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
           WHEN regexp_full_match(t_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN TRY_CAST(t_txt AS DOUBLE) END AS temperature
    FROM (
      SELECT "partition", "offset", record_ts, text, len(f) AS n,
        regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_txt,
        regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ts_txt,
        regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_txt
      FROM (
        SELECT DISTINCT topic, "partition", "offset", "timestamp" AS record_ts,
               decode(value) AS text, string_split(decode(value), ',') AS f
        FROM sensor_feed
      )
    )
  )
  WHERE text IS NOT NULL AND n >= 3 AND id_txt <> '' AND ts IS NOT NULL
    AND temperature IS NOT NULL
)
"""

PARSED_READINGS_SQL = f"WITH {_READINGS} SELECT * FROM readings"

MALFORMED_RECORDS_SQL = r"""
WITH f AS (
  SELECT "partition", "offset", text, len(parts) AS n,
    regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_txt,
    regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ts_txt,
    regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_txt
  FROM (SELECT DISTINCT topic, "partition", "offset", decode(value) AS text,
               string_split(decode(value), ',') AS parts FROM sensor_feed)
), r AS (
  SELECT "partition", "offset", text AS value,
    CASE WHEN text IS NULL THEN 'null'
         WHEN n < 3 THEN 'fields'
         WHEN id_txt = '' THEN 'id'
         WHEN NOT regexp_full_match(ts_txt, '[+-]?[0-9]+') OR TRY_CAST(ts_txt AS BIGINT) IS NULL
           THEN 'time'
         WHEN NOT (regexp_full_match(t_txt, '[+-]?NaN')
                   OR regexp_full_match(t_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
           THEN 'temperature'
    END AS reason
  FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

THRESHOLD_TAGS_SQL = f"""WITH {_READINGS}
SELECT "partition", "offset", id, ts, temperature,
       CASE WHEN NOT isnan(temperature) AND temperature > 30 THEN 'high' ELSE 'low' END AS tag
FROM readings"""

THRESHOLD_ROUTES_SQL = f"""WITH {_READINGS}
SELECT "partition", "offset", id, ts, temperature,
       CASE WHEN NOT isnan(temperature) AND temperature > 30 THEN 'high' ELSE 'low' END AS route
FROM readings"""

# Null outside the years 1 to 9999.
_READING_DAY = """CASE WHEN ts BETWEEN -62135596800 AND 253402300799
            THEN CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) END"""

PUBLISHED_WINDOWS_SQL = f"""WITH {_READINGS},
placed AS (SELECT id, temperature, record_ts, make_timestamp((ts - k) * 1000000) AS window_start, make_timestamp((ts - k + 10) * 1000000) AS window_end
           FROM readings, range(10) AS steps(k) WHERE ts BETWEEN -62135596790 AND 253402300789),
judged AS (SELECT *, epoch_us(record_ts) < epoch_us(window_end) + 600000000 AS taken FROM placed)
SELECT id, window_start, window_end,
       CASE WHEN bool_or(isnan(temperature)) FILTER (WHERE taken) THEN CAST('NaN' AS DOUBLE)
            ELSE min(temperature) FILTER (WHERE taken) END AS min_temperature,
       count(*) FILTER (WHERE taken) AS readings, count(*) FILTER (WHERE NOT taken) AS late
FROM judged GROUP BY ALL"""

OUTAGES_SQL = f"""WITH {_READINGS},
heard AS (SELECT "partition", "offset", id, lag(record_ts) OVER (PARTITION BY id ORDER BY "offset") AS silent_from, record_ts AS silent_to
          FROM readings)
SELECT * FROM heard WHERE silent_to > silent_from + INTERVAL 1 HOUR"""

OFFSET_GAPS_SQL = """WITH ids AS (
    SELECT topic, "partition", "offset", count(*) AS n
    FROM (SELECT topic, "partition", "offset" FROM sensor_feed UNION ALL SELECT topic, "partition", "offset" FROM change_feed)
    GROUP BY ALL),
placed AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM ids),
runs AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, CAST(sum(n) - count(*) AS BIGINT) AS copies
         FROM placed GROUP BY topic, "partition", run)
SELECT topic, "partition", first_offset, last_offset,
       coalesce(first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1, 0) AS missing_before, copies
FROM runs"""

DAILY_PROFILE_SQL = f"""WITH {_READINGS}
SELECT id, {_READING_DAY} AS day,
       count(*) AS readings,
       CASE WHEN bool_or(isnan(temperature)) THEN CAST('NaN' AS DOUBLE)
            ELSE min(temperature) END AS min_temperature,
       count(*) FILTER (WHERE NOT isnan(temperature) AND temperature > 30) AS high
FROM readings GROUP BY 1, 2"""

LATE_READINGS_SQL = f"""WITH {_READINGS}
SELECT "partition", "offset", id, ts, record_ts,
       CAST(floor(epoch(record_ts)) AS BIGINT) - ts AS lag_seconds
FROM readings
WHERE CAST(floor(epoch(record_ts)) AS BIGINT) - ts > 600"""


def _sliding_min(start: str, size: str) -> str:
    return f"""WITH {_READINGS}
SELECT id, make_timestamp(CAST({start} AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST({start} AS BIGINT) * 1000000) + INTERVAL {size} AS window_end,
       CASE WHEN bool_or(isnan(temperature)) THEN CAST('NaN' AS DOUBLE)
            ELSE min(temperature) END AS min_temperature
FROM readings CROSS JOIN range(10) AS k(k)
GROUP BY 1, 2, 3"""


# A reading at second t lies in the windows starting t-9 .. t.
SLIDING_MIN_SECONDS_SQL = _sliding_min("ts - k", "10 SECOND")
SLIDING_MIN_HOURS_SQL = _sliding_min("(CAST(floor(ts / 3600) AS BIGINT) - k) * 3600", "10 HOUR")
SLIDING_MIN_APPEND_TIME_SQL = _sliding_min("CAST(floor(epoch(record_ts)) AS BIGINT) - k",
                                           "10 SECOND")

HOURLY_MAX_SQL = f"""WITH {_READINGS}
SELECT id, make_timestamp(CAST(floor(ts / 3600) AS BIGINT) * 3600 * 1000000) AS hour,
       CASE WHEN bool_or(isnan(temperature)) THEN CAST('NaN' AS DOUBLE)
            ELSE max(temperature) END AS max_temperature,
       count(*) AS readings
FROM readings GROUP BY 1, 2"""

FIRST_TIME_LAST_VALUE_SQL = f"""WITH {_READINGS}
SELECT id, arg_min(ts, "offset") AS first_ts, arg_max(temperature, "offset") AS last_temperature,
       count(*) AS readings
FROM readings GROUP BY id"""

ROLLING_PER_RECORD_SQL = f"""WITH {_READINGS}
SELECT "partition", "offset", id,
       first_value(ts) OVER (PARTITION BY id ORDER BY "offset") AS first_ts,
       temperature,
       row_number() OVER (PARTITION BY id ORDER BY "offset") AS n
FROM readings"""

CSV_EXPORT_SQL = f"WITH {_READINGS} SELECT id, ts, temperature FROM readings"

INDEXED_READINGS_SQL = f"""WITH {_READINGS}
SELECT id, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       ts AS timestamp
FROM readings"""

LAST_TEMPERATURE_SQL = f"""WITH {_READINGS}
SELECT id, CASE WHEN isnan(t) THEN NULL ELSE t END AS temp
FROM (SELECT id, arg_max(temperature, "offset") AS t FROM readings GROUP BY id)"""

INGESTED_READINGS_SQL = f"""WITH {_READINGS}
SELECT "partition", "offset", id, ts, temperature,
       {_READING_DAY} AS reading_date
FROM readings"""

STREAM_PROGRESS_SQL = f"""WITH {_READINGS},
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM sensor_feed),
bad AS (SELECT r."partition", r."offset" FROM recs r
        ANTI JOIN readings g ON r."partition" = g."partition" AND r."offset" = g."offset"),
raw AS (SELECT "partition", count(*) AS n, min("offset") AS lo, max("offset") AS hi
        FROM sensor_feed GROUP BY 1)
SELECT raw."partition", lo AS first_offset, hi AS last_offset,
       (SELECT count(*) FROM recs WHERE recs."partition" = raw."partition") AS records,
       (SELECT count(*) FROM bad WHERE bad."partition" = raw."partition") AS malformed,
       n - (SELECT count(*) FROM recs WHERE recs."partition" = raw."partition") AS copies
FROM raw"""

SUFFIX_RELAY_SQL = """
SELECT DISTINCT "partition", "offset", decode(value) || 'hello kafka' AS value
FROM sensor_feed"""

# Seven text columns; the time as 'yyyy-MM-dd HH:mm:ss' plus the fraction
# without trailing zeros, all in UTC.
_ENVELOPE = """
SELECT DISTINCT topic AS kafka_topic,
  CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS kafka_partition_offset,
  CAST("offset" AS VARCHAR) AS kafka_offset,
  strftime(make_timestamp(epoch_us("timestamp")), '%Y-%m-%d %H:%M:%S') ||
    CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN ''
         ELSE '.' || rtrim(lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0'), '0')
    END AS kafka_timestamp,
  decode(key) AS kafka_key, decode(value) AS kafka_value,
  strftime(make_timestamp(epoch_us("timestamp")), '%Y-%m-%d') AS partition_date
FROM {table}"""

SENSOR_ARCHIVE_SQL = _ENVELOPE.format(table="sensor_feed")
BINLOG_ARCHIVE_SQL = _ENVELOPE.format(table="change_feed")
ARCHIVE_DAYS_10_TO_19_SQL = (f"SELECT * FROM ({SENSOR_ARCHIVE_SQL}) "
                             "WHERE partition_date BETWEEN '2026-03-10' AND '2026-03-19'")

# --- words -------------------------------------------------------------------

# JVM split on one space: trailing empty tokens dropped, '' -> [''].
_TOKENS = """
lines AS (SELECT DISTINCT line_id, arrived, line FROM word_lines),
tokens AS (
  SELECT line_id, arrived, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos
  FROM (
    SELECT line_id, arrived,
      CASE WHEN line = '' THEN ['']
           WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
           ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM lines
  )
)
"""

WORD_COUNTS_SQL = f"WITH {_TOKENS} SELECT word, count(*) AS n FROM tokens GROUP BY word"

WORD_COUNTS_PER_SOURCE_SQL = f"""WITH {_TOKENS},
sources AS (SELECT DISTINCT line_id, source FROM word_lines)
SELECT s.source, t.word, count(*) AS n
FROM tokens t JOIN sources s USING (line_id) GROUP BY 1, 2"""

TOP_WORDS_SQL = f"""WITH {_TOKENS}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM tokens GROUP BY word)
ORDER BY n DESC, word LIMIT 100"""

RUNNING_PER_RECORD_SQL = f"""WITH {_TOKENS}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n
FROM tokens"""

HEAVY_HITTERS_SQL = f"""WITH {_TOKENS}
SELECT word, CAST(n AS DOUBLE) AS n_est
FROM (SELECT word, count(*) AS n, sum(count(*)) OVER () AS total FROM tokens GROUP BY word)
WHERE n >= 0.01 * total"""

INTERVAL_COUNTS_SQL = f"""WITH {_TOKENS}
SELECT make_timestamp(s * 1000000) AS window_start,
       make_timestamp((s + 2) * 1000000) AS window_end, word, count(*) AS n
FROM (SELECT CAST(floor(epoch_us(arrived) / 2000000) AS BIGINT) * 2 AS s, word FROM tokens)
GROUP BY 1, 2, 3"""

# Read in one batch, no token is late.
PUBLISHED_WORD_WINDOWS_SQL = f"SELECT *, 0 AS late FROM ({INTERVAL_COUNTS_SQL})"

# JVM split on \\s+: space, tab, LF, VT, FF, CR.
SLIDING_COUNTS_SQL = r"""
WITH lines AS (SELECT DISTINCT line_id, arrived, line FROM word_lines),
stripped AS (
  SELECT arrived, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM lines
),
tokens AS (
  SELECT arrived, unnest(CASE WHEN line = '' THEN ['']
                              WHEN s = '' THEN CAST([] AS VARCHAR[])
                              ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') END) AS word
  FROM stripped
)
SELECT make_timestamp((sec - k) * 1000000) AS window_start,
       make_timestamp((sec - k + 2) * 1000000) AS window_end, word, count(*) AS n
FROM (SELECT CAST(floor(epoch_us(arrived) / 1000000) AS BIGINT) AS sec, word FROM tokens)
CROSS JOIN range(2) AS k(k)
GROUP BY 1, 2, 3"""

ARCHIVED_LINES_SQL = """
SELECT DISTINCT line_id, arrived, source, line,
       strftime(make_timestamp(epoch_us(arrived)), '%Y-%m-%d') AS arrival_date
FROM word_lines"""

# --- member table ---------------------------------------------------------------

PRECOMBINED_MEMBERS_SQL = """
SELECT write_no, seq, member_id, name, city, score, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY write_no, ts, member_id ORDER BY seq) AS rn
  FROM member_writes)
WHERE rn = 1"""

INITIAL_LOAD_SQL = """
SELECT ts, member_id, name, city, score, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY ts, member_id ORDER BY seq) AS rn
  FROM member_writes WHERE write_no = 0)
WHERE rn = 1"""

# The final table in one pass: an identity's last upsert survives unless a
# delete of the same or a later write names it (exactly, or without a date).
_FINAL_MEMBERS = """
final_members AS (
  SELECT u.ts, u.member_id, u.name, u.city, u.score, u.write_no, u.seq
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, member_id
                                 ORDER BY write_no DESC, seq) AS rn
    FROM member_writes) u
  WHERE u.rn = 1
    AND NOT EXISTS (
      SELECT 1 FROM member_deletes d
      WHERE d.member_id = u.member_id AND d.write_no >= u.write_no
        AND (d.ts IS NULL OR d.ts = u.ts))
)
"""

FINAL_MEMBERS_SQL = f"WITH {_FINAL_MEMBERS} SELECT * FROM final_members"

MEMBER_PARTITION_COUNTS_SQL = f"""WITH {_FINAL_MEMBERS}
SELECT ts, count(*) AS rows, count(name) AS named FROM final_members GROUP BY ts"""

MEMBER_PARTITIONS_SQL = f"WITH {_FINAL_MEMBERS} SELECT DISTINCT ts FROM final_members"

# --- index dump, SQL and catalog tables --------------------------------------------

INDEX_COUNTS_SQL = "SELECT index_name, count(*) AS documents FROM index_dump GROUP BY 1"

EMP_DEPT_SQL = """
SELECT doc_key, json_extract_string(body, '$.dept') AS value
FROM index_dump WHERE index_name = 'emp'"""

MEMBER_DELETES_TEXT_SQL = """
SELECT CAST(write_no AS VARCHAR) AS write_no, seq, member_id, ts FROM member_deletes"""

MEMBER_WRITES_TEXT_SQL = """
SELECT CAST(write_no AS VARCHAR) AS write_no, seq, member_id, name, city, score, ts
FROM member_writes"""

# --- change log ----------------------------------------------------------------------

CHANGE_LOG_AUDIT_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset", count(*) AS n, any_value(decode(value)) AS v
  FROM change_feed GROUP BY 1, 2, 3
), parsed AS (
  SELECT n, CASE WHEN json_valid(v) AND v <> '' THEN v END AS j FROM recs
)
SELECT json_extract_string(j, '$.database') AS database,
       json_extract_string(j, '$.table') AS tbl,
       json_extract_string(j, '$.type') AS type,
       count(*) AS messages,
       CAST(sum(coalesce(json_array_length(j, '$.data'), 0)) AS BIGINT) AS elements,
       CAST(sum(n - 1) AS BIGINT) AS copies
FROM parsed GROUP BY 1, 2, 3"""


def _cdc_table(table: str, columns: list[str], keys: list[str]) -> str:
    """Final rows of one shopdb table: last change per key by log position."""
    cols = ",\n       ".join(f"json_extract_string(e, '$.{c}') AS {c}" for c in columns
                             if c != "ts")
    key = ", ".join(f"json_extract_string(e, '$.{k}')" for k in keys)
    return f"""
WITH recs AS (
  SELECT DISTINCT "partition", "offset", decode(value) AS v FROM change_feed
), msgs AS (
  SELECT "partition", "offset", v FROM recs
  WHERE v <> '' AND json_valid(v)
    AND json_extract_string(v, '$.database') = 'shopdb'
    AND json_extract_string(v, '$.table') = '{table}'
    AND json_extract_string(v, '$.type') IN ('INSERT', 'UPDATE', 'DELETE')
), elems AS (
  SELECT "partition", "offset", i AS pos, json_extract_string(v, '$.type') AS type,
         json_extract_string(v, '$.ts') AS msg_ts,
         json_extract(v, '$.data[' || i || ']') AS e
  FROM msgs, range(CAST(coalesce(json_array_length(v, '$.data'), 0) AS BIGINT)) AS r(i)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key}
                               ORDER BY "partition" DESC, "offset" DESC, pos DESC) AS rn
  FROM elems
)
SELECT {cols},
       CASE WHEN json_exists(e, '$.ts') THEN json_extract_string(e, '$.ts')
            ELSE msg_ts END AS ts
FROM ranked WHERE rn = 1 AND type <> 'DELETE'"""


ACCOUNTS_TABLE_SQL = _cdc_table(
    "accounts", ["account_id", "handle", "email", "status", "balance", "updated_at", "tier",
                 "ts"], ["account_id"])
SHIPMENTS_TABLE_SQL = _cdc_table(
    "shipments", ["shipment_id", "account_id", "state", "weight_kg", "ts"], ["shipment_id"])
SHIPMENT_LEGS_TABLE_SQL = _cdc_table(
    "shipment_legs", ["shipment_id", "leg_no", "hub", "eta", "done", "ts"],
    ["shipment_id", "leg_no"])
