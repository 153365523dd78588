"""DuckDB SQL equivalents of ``queries``, plus the record deduplication CTEs shared with other packages."""

from scoreloom.functions.results import GRADES
from scoreloom.functions.sql import (
    COHORT_RANK,
    IS_STUB,
    SPACE_CLASS,
    STATUS_FAILS,
    number,
    strip_whitespace,
    strip_to_null,
)

# CTEs: parsed records, deduplicated records with their rank, their marks, and the combined scorecards.
DEDUPLICATED_CTES = f"""
typed AS (
    SELECT DISTINCT arrival_seq, run_id, program, semester, roll_no, captured_at,
           {strip_to_null("name")} AS name, {strip_to_null("result_status")} AS result_status,
           {number("sgpa")} AS sgpa, {number("cgpa")} AS cgpa
    FROM result_records
),
kept AS (
    SELECT *, {COHORT_RANK} AS rank
    FROM typed
    WHERE roll_no <> '' AND arrival_seq IN (SELECT min(arrival_seq) FROM typed GROUP BY program, semester, roll_no)
),
graded AS (
    SELECT * FROM (SELECT DISTINCT arrival_seq, subject_code, upper({strip_to_null("grade")}) AS grade FROM marks)
    WHERE grade IS NOT NULL
),
kept_marks AS (
    SELECT arrival_seq, program, semester, roll_no, subject_code, grade, points
    FROM kept JOIN graded USING (arrival_seq) LEFT JOIN grade_dim USING (grade)
),
cards AS (
    SELECT kept.*, coalesce(subjects, 0) AS subjects, coalesce(fails, 0) AS fails,
           coalesce(failed_subjects, '') AS failed_subjects, {STATUS_FAILS} OR coalesce(fails, 0) > 0 AS backlog
    FROM kept LEFT JOIN (
        SELECT arrival_seq, count(*) AS subjects, count(*) FILTER (grade = 'F') AS fails,
               string_agg(subject_code, ', ' ORDER BY subject_code) FILTER (grade = 'F') AS failed_subjects
        FROM graded GROUP BY ALL
    ) USING (arrival_seq)
)"""

# CTEs: grades and student records parsed from saved sheets.
SHEET_CTES = f"""
headers AS (
    SELECT sheet_id, header, min(position) AS position
    FROM (
        SELECT sheet_id, unnest(cells) AS header, generate_subscripts(cells, 1) AS position
        FROM sheet_rows WHERE row_no = 2
    )
    WHERE {strip_whitespace("header")} <> '' GROUP BY ALL
),
sheet_values AS (
    SELECT sheet_id, row_no, program, semester, header, {strip_whitespace("cells[position]")} AS value,
           header NOT IN ('Rank', 'Roll No', 'Name', 'Father''s Name', 'Result', 'SGPA', 'CGPA') AS is_subject
    FROM sheet_rows JOIN headers USING (sheet_id)
    WHERE row_no >= 3 AND lower(value) NOT IN ('', 'nan')
),
sheet_records AS (
    SELECT sheet_id, row_no, program, semester,
           max(value) FILTER (header = 'Roll No') AS roll_no,
           max(value) FILTER (header = 'Name') AS name,
           max(value) FILTER (header = 'Result') AS result_status,
           max({number("value")}) FILTER (header = 'SGPA') AS sgpa,
           max({number("value")}) FILTER (header = 'CGPA') AS cgpa,
           count(*) FILTER (is_subject) AS subjects,
           coalesce(string_agg(header, ', ' ORDER BY header) FILTER (is_subject AND upper(value) = 'F'), '')
               AS failed_subjects
    FROM sheet_values GROUP BY sheet_id, row_no, program, semester HAVING roll_no IS NOT NULL
)"""

# CTEs: all of the above, plus the merged store, where sheet records take precedence over queued records.
STORE_CTES = f"""{DEDUPLICATED_CTES}, {SHEET_CTES},
stored AS (
    SELECT program, semester, roll_no, origin, sheet_id, arrival_seq, name, result_status, sgpa, cgpa, subjects,
           failed_subjects
    FROM (SELECT *, 'sheet' AS origin FROM sheet_records UNION ALL BY NAME SELECT *, 'queue' AS origin FROM cards)
    QUALIFY row_number() OVER (PARTITION BY program, semester, roll_no ORDER BY sheet_id NULLS LAST, row_no) = 1
)"""

RECORD_VALIDATION = f"""
WITH {DEDUPLICATED_CTES},
raw AS (SELECT DISTINCT arrival_seq, {strip_to_null("sgpa")} AS sgpa_text, {strip_to_null("cgpa")} AS cgpa_text FROM result_records)
SELECT arrival_seq, name, result_status, sgpa, cgpa, concat_ws(',',
    CASE WHEN roll_no = '' THEN 'NO_KEY' END,
    CASE WHEN program NOT IN (SELECT program FROM program_dim) THEN 'UNKNOWN_PROGRAM' END,
    CASE WHEN sgpa IS NULL AND sgpa_text IS NOT NULL THEN 'BAD_SGPA' END,
    CASE WHEN cgpa IS NULL AND cgpa_text IS NOT NULL THEN 'BAD_CGPA' END,
    CASE WHEN name IS NULL AND NOT {IS_STUB} THEN 'NO_NAME' END,
    CASE WHEN arrival_seq NOT IN (SELECT arrival_seq FROM marks) AND NOT {IS_STUB} THEN 'NO_MARKS' END,
    CASE WHEN arrival_seq IN (
        SELECT arrival_seq FROM marks WHERE grade IS NULL OR upper({strip_whitespace("grade")}) NOT IN {GRADES}
    ) THEN 'BAD_GRADE' END
) AS problems
FROM typed JOIN raw USING (arrival_seq)
"""

WIDE_TO_LONG = f"""
WITH {SHEET_CTES}
SELECT sheet_id, row_no, header AS subject_code, program, semester, roll_no, value AS grade
FROM sheet_values JOIN sheet_records USING (sheet_id, row_no, program, semester)
WHERE is_subject
"""

IGNORED_UPDATES = f"""
WITH {DEDUPLICATED_CTES},
items AS (
    SELECT DISTINCT arrival_seq, field, '' AS subject_code, upper({strip_to_null("text")}) AS value
    FROM (UNPIVOT result_records ON name, result_status, sgpa, cgpa INTO NAME field VALUE text)
    UNION ALL SELECT arrival_seq, 'grade', subject_code, grade FROM graded
),
later AS (
    SELECT typed.arrival_seq, program, semester, roll_no, kept.arrival_seq AS kept_seq
    FROM typed JOIN kept USING (program, semester, roll_no) WHERE typed.arrival_seq <> kept.arrival_seq
),
sides AS (
    SELECT later.*, field, subject_code, value AS kept_text, NULL AS later_text
    FROM later JOIN items ON items.arrival_seq = kept_seq
    UNION ALL
    SELECT later.*, field, subject_code, NULL, value FROM later JOIN items USING (arrival_seq)
)
SELECT arrival_seq, field, subject_code, program, semester, roll_no, kept_seq,
       max(kept_text) AS kept_value, max(later_text) AS later_value
FROM sides GROUP BY ALL HAVING kept_value IS DISTINCT FROM later_value
"""

# DuckDB's edit distance counts bytes, so the characters of each pair of names are first mapped to single bytes.
NAME_CONFLICTS = f"""
WITH {DEDUPLICATED_CTES},
spelled AS (
    SELECT roll_no, regexp_replace(upper(name), '[{SPACE_CLASS}]+', ' ', 'g') AS variant, count(*) AS records
    FROM typed WHERE roll_no <> '' AND name IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, first_value(variant) OVER (PARTITION BY roll_no ORDER BY records DESC, variant) AS usual_name FROM spelled
),
encoded AS (
    SELECT *, array_to_string(list_distinct(string_split(variant || usual_name, '')), '') AS alphabet,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes(code)) AS bytes
    FROM compared
)
SELECT roll_no, sum(records)::BIGINT AS record_count, count(*) AS variants, usual_name,
       max(levenshtein(translate(variant, alphabet, bytes), translate(usual_name, alphabet, bytes)))::INT
           AS max_distance
FROM encoded GROUP BY ALL HAVING variants > 1
"""

DOUBLE_COUNTED_STUDENTS = f"""
WITH {DEDUPLICATED_CTES}
SELECT upper({strip_whitespace("roll_no")}) AS roll_key, semester, count(*) AS copies,
       string_agg(DISTINCT program, ', ' ORDER BY program) AS programs,
       string_agg(DISTINCT roll_no, ', ' ORDER BY roll_no) AS spellings,
       min(arrival_seq) AS first_seq, count(DISTINCT sgpa) > 1 AS sgpa_differs
FROM kept WHERE NOT {IS_STUB} GROUP BY ALL HAVING copies > 1
"""
