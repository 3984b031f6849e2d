"""Building blocks of the DuckDB statements that state what the jobs return.

The statements run over the input tables registered as views under their
names.  Regular expressions are RE2, where ``$`` is the end of the text.
"""

from __future__ import annotations

# Character classes of the tokenizers: whitespace (with vertical tab), the
# blanks of a default tokenizer (without it), space only, space or tab, and
# the inverted-index delimiters.
WS = r"[ \t\n\x0B\f\r]"
BLANK_RUN = r"[^ \t\n\r\f]+"
NONWS_RUN = r"[^ \t\n\x0B\f\r]+"
SPACE = "[ ]"
SPACE_TAB = r"[ \t]"
INDEX = r"[ \t\n\x0B\f\r\"()]"


def split_sql(col: str, cls: str = WS) -> str:
    """List of pieces of ``col`` cut at each character of ``cls``: trailing empties dropped,
    '' gives [''] and a line of delimiters only gives []."""
    stripped = f"regexp_replace({col}, '{cls}+$', '')"
    return (
        f"(CASE WHEN {col} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split_regex({stripped}, '{cls}') END)"
    )


def runs_sql(col: str, run: str = BLANK_RUN) -> str:
    """List of maximal runs matching ``run``."""
    return f"regexp_extract_all({col}, '{run}')"


LOG_READING = f"""log_reading AS (
  SELECT log_id, f[1] AS user_name, f[2] AS action, f[3] AS ip, logged_at, received_at
  FROM (SELECT log_id, logged_at, received_at, {split_sql('line')} AS f
        FROM (SELECT DISTINCT log_id, line, logged_at, received_at FROM activity_log))
  WHERE len(f) >= 3)"""

VALID_PROFILES = f"""valid_profiles AS (
  SELECT line_no, f[1] AS user_name, f[2] AS gender, f[3] AS province
  FROM (SELECT line_no, {split_sql('line')} AS f FROM user_profiles)
  WHERE len(f) >= 3)"""

LATEST_PROFILES = """latest_profiles AS (
  SELECT user_name, arg_max(gender, line_no) AS gender, arg_max(province, line_no) AS province,
         max(line_no) AS line_no
  FROM valid_profiles GROUP BY user_name)"""


def word_count_sql(tokens: str) -> str:
    return f"""SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({tokens}) AS word FROM corpus_lines) GROUP BY word"""


# Job-history lines: event word, attribute names and values of complete pairs.
HISTORY = """history AS (
  SELECT job_id, seq, event,
         regexp_extract_all(tail, '(?:^|\\s)(\\w+)="([^"]*)"', 1) AS n,
         regexp_extract_all(tail, '(?:^|\\s)(\\w+)="([^"]*)"', 2) AS v
  FROM (SELECT job_id, seq,
               CASE WHEN strpos(line, ' ') = 0 THEN line ELSE substr(line, 1, strpos(line, ' ') - 1) END AS event,
               CASE WHEN strpos(line, ' ') = 0 THEN '' ELSE substr(line, strpos(line, ' ') + 1) END AS tail
        FROM task_history))"""


def attr_sql(name: str, names: str = "n", values: str = "v") -> str:
    """Value of the last pair called ``name`` (NULL when none)."""
    return (
        f"list_extract(list_filter(list_transform(range(1, len({names}) + 1), "
        f"lambda i: CASE WHEN {names}[i] = '{name}' THEN {values}[i] END), lambda x: x IS NOT NULL), -1)"
    )


def seconds_sql(expr: str) -> str:
    return f"floor(TRY_CAST({expr} AS BIGINT) / 1000)::BIGINT"


_COUNTERS = attr_sql("COUNTERS")
_BYTES = (
    "TRY_CAST(" + attr_sql(
        "File Systems.HDFS bytes written",
        f"regexp_extract_all({_COUNTERS}, '(?:^|,)([^:,]+):([^,]*)', 1)",
        f"regexp_extract_all({_COUNTERS}, '(?:^|,)([^:,]+):([^,]*)', 2)",
    ) + " AS BIGINT)"
)
_START, _FINISH = attr_sql("START_TIME"), attr_sql("FINISH_TIME")
_FIN = f"({_START} IS NULL AND {_FINISH} IS NOT NULL)"

TASK_TABLE = f"""task_fields AS (
  SELECT job_id, {attr_sql('TASKID')} AS task_id, seq,
         CASE WHEN event = 'ReduceAttempt' THEN 'reduce' ELSE 'map' END AS kind,
         CASE WHEN {_START} IS NOT NULL THEN {seconds_sql(_START)} END AS start,
         CASE WHEN {_FIN} AND event = 'ReduceAttempt' THEN {seconds_sql(attr_sql('SHUFFLE_FINISHED'))} END AS shuffle_end,
         CASE WHEN {_FIN} AND event = 'ReduceAttempt' THEN {seconds_sql(attr_sql('SORT_FINISHED'))} END AS sort_end,
         CASE WHEN {_FIN} THEN {seconds_sql(_FINISH)} END AS finish,
         NULL::BIGINT AS bytes
  FROM history WHERE event IN ('MapAttempt', 'ReduceAttempt') AND {attr_sql('TASKID')} IS NOT NULL
  UNION ALL
  SELECT job_id, {attr_sql('TASKID')}, seq, NULL, NULL, NULL, NULL, NULL, {_BYTES}
  FROM history WHERE event = 'Task' AND {attr_sql('TASK_TYPE')} = 'REDUCE' AND {_COUNTERS} IS NOT NULL),
task_table AS (
  SELECT job_id, task_id,
         arg_max(kind, seq) FILTER (WHERE kind IS NOT NULL) AS kind,
         arg_max(start, seq) FILTER (WHERE start IS NOT NULL) AS start,
         arg_max(shuffle_end, seq) FILTER (WHERE shuffle_end IS NOT NULL) AS shuffle_end,
         arg_max(sort_end, seq) FILTER (WHERE sort_end IS NOT NULL) AS sort_end,
         arg_max(finish, seq) FILTER (WHERE finish IS NOT NULL) AS finish,
         arg_max(bytes, seq) FILTER (WHERE bytes IS NOT NULL) AS bytes
  FROM task_fields GROUP BY job_id, task_id
  HAVING arg_max(kind, seq) FILTER (WHERE kind IS NOT NULL) IS NOT NULL)"""
