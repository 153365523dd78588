"""DuckDB reference queries for the final output of the streaming jobs."""

from scoreloom.functions.sql import IS_STUB, strip_to_null
from scoreloom.pages.sql import FLAGGED_PAGES
from scoreloom.records.sql import DEDUPLICATED_CTES
from scoreloom.reports.sql import BATCH_SUMMARY, SUBJECT_METRICS
from scoreloom.runs.sql import REQUEST_CTES

STREAM_MERGE = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, roll_no, arrival_seq, run_id, rank, name, result_status, sgpa, subjects FROM cards
"""

STREAM_SUBJECT_TOTALS = f"""
WITH firsts AS (
    SELECT DISTINCT program, semester, roll_no, subject_code, upper({strip_to_null("grade")}) AS grade
    FROM marks WHERE roll_no <> ''
    QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY program, semester, roll_no)
)
SELECT program, semester, subject_code, {SUBJECT_METRICS}
FROM firsts LEFT JOIN grade_dim USING (grade) WHERE grade IS NOT NULL GROUP BY program, semester, subject_code
"""

STREAM_COHORT_DASHBOARD = f"""
WITH {DEDUPLICATED_CTES}
SELECT * FROM ({BATCH_SUMMARY}) JOIN (
    SELECT program, semester, coalesce(string_agg(roll_no, ', ' ORDER BY rank) FILTER (NOT {IS_STUB}), '') AS top3
    FROM kept WHERE rank <= 3 GROUP BY program, semester
) USING (program, semester)
"""

STREAM_BACKLOG_ALERTS = f"""
WITH {DEDUPLICATED_CTES}
SELECT arrival_seq, subject_code, program, semester, roll_no, name, captured_at
FROM typed JOIN graded USING (arrival_seq) WHERE grade = 'F' AND roll_no <> ''
"""

STREAM_RUN_PROGRESS = f"""
WITH {REQUEST_CTES}
SELECT run_id, coalesce(key_count, 0) AS requested, count(DISTINCT roll_no) AS done,
       count(DISTINCT roll_no) FILTER (on_queue) AS queued, 100 * done / nullif(key_count, 0) AS done_pct,
       max(seen_at) AS last_seen
FROM (
    SELECT run_id, roll_no, captured_at AS seen_at, true AS on_queue FROM result_records
    UNION ALL SELECT run_id, roll_no, logged_at, false FROM skips
) LEFT JOIN requests USING (run_id)
WHERE roll_no <> '' GROUP BY run_id, key_count
"""

STREAM_BLOCKED_RATE = f"""
WITH {FLAGGED_PAGES}
SELECT time_bucket(INTERVAL 15 MINUTE, captured_at) AS period_start, program, count(*) AS page_count,
       count(keyword) AS blocked,
       blocked / page_count AS blocked_rate, blocked > 0 AS pause
FROM flagged GROUP BY 1, 2
"""
