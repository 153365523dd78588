"""DuckDB SQL equivalents of ``queries``."""

from scoreloom.functions.sql import (
    IS_STUB,
    SPACE_CLASS,
    STATUS_FAILS,
    STATUS_PASSES,
    TITLE,
    rounded_mean,
    rounded_ratio,
)
from scoreloom.records.sql import DEDUPLICATED_CTES

RESULTS_RANKED = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, roll_no, rank, name, result_status, sgpa, cgpa FROM kept
"""

RESULTS_GLOBAL_RANK = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, roll_no, sgpa,
       row_number() OVER (ORDER BY sgpa DESC NULLS LAST, roll_no, program, semester) AS rank
FROM kept
"""

COHORT_TOP3 = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, rank, roll_no, name, sgpa FROM kept WHERE rank <= 3 AND NOT {IS_STUB}
"""

RESULTS_WIDE = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, roll_no, rank, name, result_status, sgpa, cgpa, count(subject_code) AS subject_columns,
       string_agg(coalesce(grade, ''), '|' ORDER BY subject_code) AS grades
FROM kept
LEFT JOIN (SELECT DISTINCT program, semester, subject_code FROM kept_marks) USING (program, semester)
LEFT JOIN graded USING (arrival_seq, subject_code)
GROUP BY ALL
"""

SUBJECT_LIST = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, subject_code,
       row_number() OVER (PARTITION BY program, semester ORDER BY subject_code) AS column_no, students,
       count(*) OVER same_subject AS spellings,
       first_value(subject_code) OVER (same_subject ORDER BY students DESC, subject_code) AS usual_code
FROM (SELECT program, semester, subject_code, count(*) AS students FROM kept_marks GROUP BY ALL)
WINDOW same_subject AS (
    PARTITION BY program, semester, regexp_replace(upper(subject_code), '[{SPACE_CLASS}-]', '', 'g')
)
"""

BATCH_SUMMARY = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, total, passed, total - passed AS failed, {rounded_ratio("100 * passed", "total")} AS pass_pct,
       avg_sgpa
FROM (
    SELECT program, semester, count(*) AS total, count(*) FILTER ({STATUS_PASSES}) AS passed,
           {rounded_mean("sgpa")} AS avg_sgpa
    FROM kept GROUP BY program, semester
)
"""

# Per-subject aggregate expressions. Input rows must have a cleaned grade and its points.
SUBJECT_METRICS = f"""
count(*) AS appeared, count(*) FILTER (grade <> 'F') AS passed, count(*) FILTER (grade = 'F') AS failed,
{rounded_ratio("100 * count(*) FILTER (grade <> 'F')", "count(*)")} AS pass_pct,
{rounded_ratio("sum(points)", "count(points)")} AS avg_points
"""

SUBJECT_ANALYSIS = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, subject_code, {SUBJECT_METRICS}, bool_or(grade = 'F') AS alert
FROM kept_marks GROUP BY program, semester, subject_code
"""

BACKLOG_LIST = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, roll_no, rank, name, result_status, sgpa, cgpa, failed_subjects FROM cards WHERE backlog
"""

RESULT_HIGHLIGHTS = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, roll_no, rank,
       CASE WHEN {IS_STUB} THEN 'NOT_REGISTERED' WHEN {STATUS_FAILS} THEN 'FAIL' WHEN {STATUS_PASSES} THEN 'PASS'
            WHEN rank % 2 = 0 THEN 'ALT' ELSE 'PLAIN' END AS result_class,
       rank <= 3 AND NOT {IS_STUB} AS top3, rank % 2 = 0 AND NOT {IS_STUB} AS banded,
       if({IS_STUB}, 0, fails) AS fail_cells, if({IS_STUB}, 0, subjects - fails) AS ok_cells
FROM cards
"""

GRADE_CELLS = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, roll_no, subject_code, grade, points,
       CASE WHEN {IS_STUB} THEN 'NONE' WHEN grade = 'F' THEN 'FAIL' ELSE 'OK' END AS grade_class
FROM kept_marks JOIN kept USING (program, semester, roll_no)
"""

COLUMN_WIDTH_PROFILE = f"""
WITH {DEDUPLICATED_CTES},
cells AS (
    SELECT program, semester, unnest([1, 1, 2, 3, 4, 5, 6]) AS column_no,
           unnest(['Rank', 'Rank', 'Roll No', 'Name', 'Result', 'SGPA', 'CGPA']) AS header,
           unnest([{TITLE}, rank::VARCHAR, roll_no, name, result_status, sgpa::VARCHAR, cgpa::VARCHAR]) AS text
    FROM kept
    UNION ALL
    SELECT program, semester, 6 + dense_rank() OVER (PARTITION BY program, semester ORDER BY subject_code),
           subject_code, grade
    FROM kept_marks
)
SELECT program, semester, column_no, header, max(greatest(length(header), length(text)))::INT AS max_length,
       least(40, greatest(8, max_length + 3)) AS width
FROM cells GROUP BY program, semester, column_no, header
"""
