"""A DuckDB statement of the user history."""

from tunestar.plans.sql_parts import ms, uid

USER_HISTORY = f"""
WITH log AS (SELECT *, {uid('userId')} AS user_id FROM play_log),
moments AS (
  SELECT user_id, ts, firstName AS first_name, lastName AS last_name, gender, level,
         count(*) FILTER (WHERE page = 'NextSong') OVER (PARTITION BY user_id, ts) AS plays
  FROM log WHERE user_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY src_file DESC, src_line DESC) = 1
  UNION ALL SELECT user_id, NULL, first_name, last_name, gender, level, 0 FROM known_users),
marked AS (
  SELECT *, row_number() OVER w = 1 OR (first_name, last_name, gender, level) IS DISTINCT FROM
         (lag(first_name) OVER w, lag(last_name) OVER w, lag(gender) OVER w, lag(level) OVER w) AS changed
  FROM moments WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST)),
numbered AS (
  SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST) AS version FROM marked),
versions AS (
  SELECT user_id, version, sum(plays) AS plays FROM numbered GROUP BY user_id, version)
SELECT CAST(n.user_id AS INTEGER) AS user_id, CAST(n.version AS INTEGER) AS version, first_name, last_name, gender, level,
       {ms('ts')} AS valid_from, {ms('lead(ts) OVER (PARTITION BY n.user_id ORDER BY n.version)')} AS valid_to, CAST(v.plays AS BIGINT) AS plays
FROM numbered n JOIN versions v ON v.user_id = n.user_id AND v.version = n.version WHERE changed"""
