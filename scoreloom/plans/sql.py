"""DuckDB SQL equivalents of the jobs in ``queries`` that do not parse page HTML."""

from scoreloom.functions.sql import COHORT_RANK, IS_STUB, STATUS_PASSES, TITLE
from scoreloom.records.sql import DEDUPLICATED_CTES, SHEET_CTES, STORE_CTES
from scoreloom.reports.sql import BATCH_SUMMARY

_GRADE_LISTING = (
    "coalesce(string_agg(subject_code || '=' || grade, '; ' ORDER BY subject_code), '')"
)

SHEET_RELOAD = (
    f"WITH {SHEET_CTES} SELECT * EXCLUDE (failed_subjects) FROM sheet_records"
)

CUMULATIVE_MERGE = f"WITH {STORE_CTES} SELECT * EXCLUDE (failed_subjects) FROM stored"

LATEST_RESULT_UPSERT = f"""
WITH {DEDUPLICATED_CTES},
current AS (
    SELECT * FROM typed WHERE roll_no <> ''
    QUALIFY row_number() OVER (
        PARTITION BY program, semester, roll_no ORDER BY {IS_STUB}, captured_at DESC, arrival_seq DESC
    ) = 1
)
SELECT program, semester, roll_no, arrival_seq, result_status, sgpa, {_GRADE_LISTING} AS grades
FROM current LEFT JOIN graded USING (arrival_seq) GROUP BY 1, 2, 3, 4, 5, 6
"""

REPORT_PUBLISH = f"""
WITH {DEDUPLICATED_CTES},
sizes AS (
    SELECT program, semester, count(*) AS result_rows, count(*) FILTER (backlog) AS backlog_rows,
           sum(subjects)::BIGINT AS grade_cells, arg_min(roll_no, rank) AS top_roll_no
    FROM cards GROUP BY ALL
),
subjects AS (SELECT program, semester, count(DISTINCT subject_code) AS codes FROM kept_marks GROUP BY ALL)
SELECT program, semester, {TITLE} AS title, result_rows, coalesce(codes, 0) AS subject_rows, backlog_rows, grade_cells,
       passed, pass_pct, avg_sgpa, top_roll_no
FROM sizes JOIN ({BATCH_SUMMARY}) USING (program, semester) LEFT JOIN subjects USING (program, semester)
"""

INCREMENTAL_REPORT_REFRESH = f"""
WITH {DEDUPLICATED_CTES},
loads AS (SELECT *, max(epoch_us(captured_at)) OVER () - epoch_us(captured_at) < 60 * 86400e6 AS recent FROM typed),
final AS (
    SELECT * FROM loads WHERE roll_no <> ''
    QUALIFY row_number() OVER (PARTITION BY program, semester, roll_no ORDER BY recent, arrival_seq) = 1
),
ranked AS (
    SELECT *, {COHORT_RANK} AS rank_after,
           row_number() OVER (PARTITION BY program, semester, recent ORDER BY sgpa DESC NULLS LAST, roll_no)
               AS rank_before
    FROM final
)
SELECT program, semester, count(*) FILTER (NOT recent) AS total_before, count(*) AS total_after,
       bool_or(recent) AS refreshed,
       count(*) FILTER ({STATUS_PASSES}) AS passed_after,
       count(*) FILTER (NOT recent AND rank_before <> rank_after) AS moved
FROM ranked GROUP BY ALL
"""

SHEET_ROUND_TRIP = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, roll_no, rank, name, result_status, sgpa, cgpa, {_GRADE_LISTING} AS grades
FROM kept LEFT JOIN (SELECT * FROM graded WHERE grade <> 'NAN') USING (arrival_seq) GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""

_CLASS_RANK = (
    "row_number() OVER (PARTITION BY program, semester, left(roll_no, 8) ORDER BY rank)"
)

WORKBOOK_ROUND_TRIP = (
    f"SELECT * REPLACE ({_CLASS_RANK} AS rank) FROM ({SHEET_ROUND_TRIP})"
)

# Expected output of ``class_workbook_export``, excluding file paths.
CLASS_WORKBOOK_CONTENTS = f"""
WITH {DEDUPLICATED_CTES},
codes AS (
    SELECT program, semester, left(roll_no, 8) AS class_code, count(DISTINCT subject_code) AS codes FROM kept_marks
    GROUP BY ALL
)
SELECT program, semester, class_code, count(*) AS students, coalesce(max(codes), 0) AS subject_columns,
       count(*) FILTER ({STATUS_PASSES}) AS passed, count(*) FILTER (backlog) AS backlog_rows,
       arg_min(roll_no, rank) AS top_roll_no
FROM (SELECT *, left(roll_no, 8) AS class_code FROM cards) LEFT JOIN codes USING (program, semester, class_code)
GROUP BY 1, 2, 3
"""

# Expected output of ``cohort_workbook_export``, excluding file paths.
COHORT_WORKBOOK_CONTENTS = f"""
SELECT program, semester, result_rows AS students, subject_rows AS subject_columns, passed, backlog_rows, top_roll_no
FROM ({REPORT_PUBLISH})
"""
