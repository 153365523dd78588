"""DuckDB SQL equivalents of ``queries``."""

from scoreloom.functions.sql import IS_STUB, strip_whitespace, strip_to_null
from scoreloom.records.sql import DEDUPLICATED_CTES, SHEET_CTES

# Common table expressions for the validated requests and their keys.
REQUEST_CTES = f"""
typed_requests AS (
    SELECT run_id, started_at, coalesce({strip_to_null("program")}, 'B.Tech') AS program, semester,
           coalesce(threads, 2) AS threads,
           {strip_whitespace("start_key")} AS low, {strip_whitespace("end_key")} AS high
    FROM key_ranges
),
requests AS (
    SELECT *,
           (regexp_matches(low, '[A-Za-z][0-9]{{1,18}}$') AND regexp_matches(high, '[A-Za-z][0-9]{{1,18}}$')) IS TRUE
               AS lettered,
           (regexp_full_match(low, '[0-9]{{1,18}}') AND regexp_full_match(high, '[0-9]{{1,18}}')) IS TRUE AS plain,
           rtrim(low, '0123456789') AS prefix,
           try_cast(regexp_extract(low, '[0-9]+$') AS BIGINT) AS first_number,
           try_cast(regexp_extract(high, '[0-9]+$') AS BIGINT) AS last_number,
           CASE WHEN NOT (lettered OR plain) THEN 'BAD_KEYS' WHEN semester IS NULL THEN 'NO_SEMESTER'
                WHEN threads < 1 THEN 'BAD_THREADS' WHEN last_number < first_number THEN 'EMPTY'
                ELSE 'OK' END AS verdict,
           if(verdict = 'OK', last_number - first_number + 1, 0) AS key_count
    FROM typed_requests
),
requested AS (
    SELECT run_id, idx, program, semester, threads, started_at,
           prefix || if(lettered, repeat('0', length(low) - length(prefix || (first_number + idx))), '')
               || (first_number + idx) AS roll_no
    FROM (SELECT *, unnest(range(key_count)) AS idx FROM requests)
)"""

_PENDING_CTES = f"""{REQUEST_CTES}, {SHEET_CTES},
pending AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY idx) - 1 AS turn
    FROM requested
    ANTI JOIN result_records USING (program, semester, roll_no)
    ANTI JOIN sheet_records USING (program, semester, roll_no)
)"""

_EVENT_CTES = r"""
messages AS (
    SELECT DISTINCT run_id, line_no, regexp_extract(
        line, '(?s)^\[((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\] \[(engine|Thread-\d+)\] '
              || '(Processing roll: |Success: |Error for |MERGE FAILED for |FATAL: |)(.*)$',
        ['clock', 'source', 'opening', 'rest']) AS part
    FROM debug_lines
),
log_events AS (
    SELECT run_id, line_no,
           CASE WHEN part.source = '' THEN 'MALFORMED' WHEN part.opening = '' THEN 'OTHER'
                WHEN part.opening = 'Processing roll: ' THEN 'START' WHEN part.opening = 'Success: ' THEN 'SUCCESS'
                WHEN part.opening = 'Error for ' THEN 'ERROR' WHEN part.opening = 'FATAL: ' THEN 'FATAL'
                ELSE 'MERGE_FAILED' END AS kind,
           epoch(try_cast(part.clock AS TIME))::INT AS second_of_day, nullif(part.source, '') AS source,
           CASE WHEN kind IN ('START', 'SUCCESS') THEN part.rest
                WHEN kind IN ('ERROR', 'MERGE_FAILED') THEN split_part(part.rest, ': ', 1) END AS roll_no,
           CASE WHEN kind IN ('FATAL', 'OTHER') THEN part.rest
                WHEN roll_no <> part.rest THEN substr(part.rest, length(roll_no) + 3) END AS detail
    FROM messages
)"""

KEY_RANGE_GENERATE = (
    f"WITH {REQUEST_CTES} SELECT run_id, idx, program, semester, roll_no FROM requested"
)

RUN_PARAMETER_CHECK = f"""
WITH {REQUEST_CTES}
SELECT run_id, program, semester, threads, verdict, key_count,
       lettered AND prefix <> rtrim(high, '0123456789') AS prefix_differs
FROM requests
"""

PROGRAM_LOOKUP = f"""
WITH {REQUEST_CTES}
SELECT run_id, runs.program, known, endpoint, label
FROM (SELECT run_id, program, program IN (SELECT program FROM program_dim) AS known FROM requests) runs
LEFT JOIN program_dim ON program_dim.program = if(known, runs.program, 'B.Tech')
"""

PENDING_KEYS = (
    f"WITH {_PENDING_CTES} SELECT run_id, idx, program, semester, roll_no FROM pending"
)

SHARD_ASSIGN = f"""
WITH {_PENDING_CTES}
SELECT run_id, idx, roll_no, (turn % threads)::INT AS shard, turn // threads AS slot FROM pending
"""

RETRY_RANGES = f"""
WITH {_PENDING_CTES}
SELECT run_id, min(idx) AS first_idx, program, semester,
       arg_min(roll_no, idx) AS start_key, arg_max(roll_no, idx) AS end_key, count(*) AS key_count
FROM pending GROUP BY run_id, program, semester, idx - turn
"""

RANGE_COVERAGE = f"""
WITH {REQUEST_CTES},
openings AS (
    SELECT *, coalesce(first_number > 1 + max(last_number) OVER (
        PARTITION BY program, semester, prefix ORDER BY first_number, run_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM requests WHERE key_count > 0
),
blocks AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY program, semester, prefix ORDER BY first_number, run_id) AS block
    FROM openings
)
SELECT program, semester, prefix, min(first_number) AS first_number, max(last_number) AS last_number, count(*) AS runs,
       max(last_number) - min(first_number) + 1 AS distinct_keys, sum(key_count)::BIGINT AS requested_keys
FROM blocks GROUP BY program, semester, prefix, block
"""

RUN_RECONCILIATION = f"""
WITH {REQUEST_CTES}, {DEDUPLICATED_CTES},
settled AS (
    SELECT run_id, idx, program, semester, roll_no, CASE
        WHEN EXISTS (FROM typed t WHERE t.run_id = r.run_id AND t.roll_no = r.roll_no AND NOT {IS_STUB}) THEN 'CAPTURED'
        WHEN EXISTS (FROM typed t WHERE t.run_id = r.run_id AND t.roll_no = r.roll_no) THEN 'NOT_REGISTERED'
        WHEN EXISTS (FROM skips s WHERE s.run_id = r.run_id AND s.roll_no = r.roll_no) THEN 'SKIPPED'
        WHEN EXISTS (FROM captured_pages p WHERE p.run_id = r.run_id AND p.roll_no = r.roll_no) THEN 'PAGES_WAITING'
        WHEN EXISTS (FROM typed t WHERE t.program = r.program AND t.semester = r.semester AND t.roll_no = r.roll_no
                     AND t.captured_at < r.started_at) THEN 'ALREADY_STORED'
        ELSE 'UNACCOUNTED' END AS disposition
    FROM requested r
)
SELECT *, (
    SELECT min(reason) FROM skips s WHERE s.run_id = r.run_id AND s.roll_no = r.roll_no AND disposition = 'SKIPPED'
) AS reason
FROM settled r
"""

RUN_PACE = f"""
WITH counts AS (
    SELECT run_id, count(*) FILTER (disposition <> 'ALREADY_STORED') AS to_fetch,
           count(*) FILTER (disposition = 'UNACCOUNTED') AS unreached
    FROM ({RUN_RECONCILIATION}) GROUP BY ALL
),
activity AS (
    SELECT run_id, started_at, greatest(
        (SELECT max(captured_at) FROM result_records WHERE run_id = runs.run_id),
        (SELECT max(captured_at) FROM captured_pages WHERE run_id = runs.run_id),
        (SELECT max(logged_at) FROM skips WHERE run_id = runs.run_id)
    ) AS last_seen
    FROM key_ranges runs
)
SELECT run_id, to_fetch, to_fetch - unreached AS done, last_seen,
       CASE WHEN last_seen >= started_at AND done > 0
            THEN (epoch_us(last_seen) - epoch_us(started_at)) / 1e6 / done END AS seconds_per_key,
       seconds_per_key * unreached AS seconds_left
FROM counts JOIN activity USING (run_id)
"""

RUN_OUTCOME_COUNTS = f"""
WITH {REQUEST_CTES}, {DEDUPLICATED_CTES},
outcomes AS (
    SELECT run_id, if({IS_STUB}, 'stub', 'captured') AS outcome FROM typed
    UNION ALL
    SELECT run_id, CASE WHEN reason = 'No result found on portal' THEN 'no result'
                        WHEN reason = 'Failed after retries' THEN 'retries'
                        WHEN reason LIKE 'Thread init failed%' THEN 'worker' ELSE 'other' END
    FROM (SELECT DISTINCT * FROM skips)
)
SELECT run_id, key_count AS requested,
       count(*) FILTER (outcome = 'captured') AS captured, count(*) FILTER (outcome = 'stub') AS stubs,
       count(*) FILTER (outcome = 'no result') AS no_result, count(*) FILTER (outcome = 'retries') AS retries_failed,
       count(*) FILTER (outcome = 'worker') AS worker_failed, count(*) FILTER (outcome = 'other') AS other_skips
FROM requests LEFT JOIN outcomes USING (run_id) GROUP BY ALL
"""

CHRONIC_SKIPS = f"""
WITH {REQUEST_CTES}
SELECT program, semester, roll_no, count(DISTINCT run_id) AS runs,
       min(logged_at) AS first_skipped_at, max(logged_at) AS last_skipped_at,
       first(reason ORDER BY logged_at DESC, reason NULLS LAST) AS last_reason
FROM skips JOIN requests USING (run_id) ANTI JOIN result_records USING (program, semester, roll_no)
WHERE roll_no <> '' AND semester IS NOT NULL GROUP BY ALL HAVING runs >= 2
"""

DEBUG_LOG_PARSE = f"WITH {_EVENT_CTES} SELECT * FROM log_events"

WORKER_THROUGHPUT = f"""
WITH {_EVENT_CTES},
timings AS (
    SELECT *, CASE WHEN kind = 'START' AND lead(kind) OVER worker = 'SUCCESS' AND lead(roll_no) OVER worker = roll_no
                   THEN (lead(second_of_day) OVER worker - second_of_day + 86400) % 86400 END AS taken
    FROM log_events WHERE kind <> 'MALFORMED' WINDOW worker AS (PARTITION BY run_id, source ORDER BY line_no)
)
SELECT run_id, source, count(*) FILTER (kind = 'START') AS started, count(*) FILTER (kind = 'SUCCESS') AS succeeded,
       count(*) FILTER (kind = 'ERROR') AS errors, count(taken) AS timed, avg(taken) AS mean_seconds,
       max(taken) AS max_seconds
FROM timings GROUP BY ALL HAVING started > 0
"""

ERROR_SIGNATURES = f"""
WITH {_EVENT_CTES}
SELECT kind, {strip_whitespace("regexp_replace(left(coalesce(detail, ''), 50), '[0-9]+', '#', 'g')")} AS signature,
       count(*) AS line_count, count(DISTINCT run_id) AS runs, count(DISTINCT roll_no) AS roll_numbers,
       min(run_id) AS first_run_id, first(line_no ORDER BY run_id, line_no) AS first_line_no
FROM log_events WHERE kind IN ('ERROR', 'MERGE_FAILED', 'FATAL') GROUP BY ALL
"""

SILENT_LOSSES = f"""
WITH {_EVENT_CTES}
SELECT run_id, roll_no, min(line_no) FILTER (kind = 'START') AS line_no,
       CASE WHEN bool_or(kind = 'ERROR') THEN 'ERROR' WHEN bool_or(kind = 'SUCCESS') THEN 'LOST_AFTER_SUCCESS'
            ELSE 'DROPPED' END AS cause,
       first(detail ORDER BY line_no) FILTER (kind = 'ERROR') AS detail
FROM log_events ANTI JOIN result_records USING (run_id, roll_no) ANTI JOIN skips USING (run_id, roll_no)
GROUP BY run_id, roll_no HAVING bool_or(kind = 'START')
"""
