"""DuckDB SQL reference implementations of the ``queries`` that have exact, deterministic results."""

from scoreloom.functions.sql import IS_STUB, STATUS_FAILS, STATUS_PASSES
from scoreloom.records.sql import DEDUPLICATED_CTES, STORE_CTES

SUMMARY_ROLLUP = f"""
WITH {DEDUPLICATED_CTES}
SELECT CASE grouping(program, semester, college)
            WHEN 0 THEN 'college' WHEN 1 THEN 'cohort' WHEN 3 THEN 'program' ELSE 'all' END AS level,
       program, semester, college, count(*) AS total, count(DISTINCT roll_no) AS students,
       count(*) FILTER ({STATUS_PASSES}) AS passed, 100 * passed / total AS pass_pct, avg(sgpa) AS avg_sgpa
FROM (SELECT *, left(roll_no, 4) AS college FROM kept) GROUP BY ROLLUP (program, semester, college) HAVING total > 0
"""

COLLEGE_LEAGUE_TABLE = f"""
WITH {DEDUPLICATED_CTES}
SELECT *, row_number() OVER (PARTITION BY program, semester ORDER BY pass_pct DESC, students DESC, college) AS place
FROM (
    SELECT program, semester, left(roll_no, 4) AS college, count(*) AS students,
           count(*) FILTER ({STATUS_PASSES}) AS passed,
           count(*) FILTER (backlog) AS backlogs, 100 * passed / students AS pass_pct, median(sgpa) AS median_sgpa
    FROM cards WHERE NOT {IS_STUB} GROUP BY 1, 2, 3
)
"""

FAIL_DEFINITION_CROSSCHECK = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, {IS_STUB} AS stub, NOT {STATUS_PASSES} AS summary_fail, {STATUS_FAILS} AS status_fail,
       fails > 0 AS grade_fail, hidden_fail, count(*) AS students, min(roll_no) AS example_roll_no
FROM (
    SELECT *, arrival_seq IN (
        SELECT arrival_seq FROM graded WHERE grade IN ('FAIL', 'AB', 'F(ABS)', 'F (ABS)')
    ) AS hidden_fail
    FROM cards
)
GROUP BY ALL
"""

GRADE_DISTRIBUTION = f"""
WITH {DEDUPLICATED_CTES},
counts AS (SELECT program, semester, subject_code, grade, points, count(*) AS students FROM kept_marks GROUP BY ALL)
SELECT program, semester, subject_code, own.grade, own.students, own.students / sum(other.students) AS share,
       own.points,
       sum(other.students) FILTER (other.points >= own.points)
           / sum(other.students) FILTER (other.points IS NOT NULL) AS share_at_least
FROM counts own JOIN counts other USING (program, semester, subject_code)
GROUP BY program, semester, subject_code, own.grade, own.students, own.points
"""

HARDEST_SUBJECTS = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester,
       row_number() OVER (
           PARTITION BY program, semester ORDER BY not_passed / appeared DESC, appeared DESC, subject_code
       ) AS place,
       subject_code, appeared, failed, not_passed, not_passed / appeared AS not_passed_rate
FROM (
    SELECT program, semester, subject_code, count(*) AS appeared, count(*) FILTER (grade = 'F') AS failed,
           count(*) FILTER (grade IN ('F', 'FAIL', 'AB', 'F(ABS)', 'F (ABS)')) AS not_passed
    FROM kept_marks GROUP BY ALL
)
WHERE appeared >= 10 AND not_passed > 0 QUALIFY place <= 5
"""

COLLEGE_SUBJECT_OUTLIERS = f"""
WITH {DEDUPLICATED_CTES},
rates AS (
    SELECT program, semester, subject_code, count(*) FILTER (grade = 'F') / count(*) AS cohort_rate FROM kept_marks
    GROUP BY ALL
)
SELECT *, round((failed - appeared * cohort_rate) / sqrt(appeared * cohort_rate * (1 - cohort_rate)), 6) AS z_score,
       abs(z_score) >= 2 AS outlier
FROM (
    SELECT program, semester, subject_code, left(roll_no, 4) AS college, count(*) AS appeared,
           count(*) FILTER (grade = 'F') AS failed
    FROM kept_marks GROUP BY ALL
) JOIN rates USING (program, semester, subject_code)
WHERE appeared >= 10 AND cohort_rate > 0 AND cohort_rate < 1
"""

SUBJECT_GRADE_CORRELATION = f"""
WITH {DEDUPLICATED_CTES}
SELECT a.program, a.semester, a.subject_code AS subject_a, b.subject_code AS subject_b, count(*) AS students,
       count(*) FILTER (a.grade = 'F' AND b.grade = 'F') AS both_failed,
       CASE WHEN min(a.points) < max(a.points) AND min(b.points) < max(b.points)
            THEN round(corr(a.points, b.points), 9) END AS correlation
FROM kept_marks a JOIN kept_marks b ON a.arrival_seq = b.arrival_seq AND a.subject_code < b.subject_code
WHERE a.points IS NOT NULL AND b.points IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING students >= 10
"""

CURRICULUM_GROUPS = f"""
WITH RECURSIVE {DEDUPLICATED_CTES},
held AS (SELECT *, count(*) OVER (PARTITION BY program, semester, subject_code) AS holders FROM kept_marks),
links AS (
    SELECT a.program, a.semester, a.subject_code AS here, b.subject_code AS there
    FROM held a JOIN held b USING (arrival_seq)
    GROUP BY 1, 2, 3, 4, a.holders, b.holders HAVING 4 * count(*) >= a.holders + b.holders - count(*)
),
reachable AS (
    SELECT program, semester, here AS subject_code, here FROM links
    UNION SELECT program, semester, subject_code, there FROM reachable JOIN links USING (program, semester, here)
),
members AS (
    SELECT program, semester, subject_code, min(here) AS group_code, count(*) AS group_size FROM reachable GROUP BY ALL
)
SELECT DISTINCT program, semester, subject_code, group_code, group_size,
       count(DISTINCT arrival_seq) OVER (PARTITION BY program, semester, group_code) AS group_students
FROM members JOIN kept_marks USING (program, semester, subject_code)
"""

FAILED_SUBJECT_SETS = f"""
WITH RECURSIVE {DEDUPLICATED_CTES},
failures AS (SELECT * FROM kept_marks WHERE grade = 'F'),
subsets AS (
    SELECT arrival_seq, program, semester, [subject_code] AS codes FROM failures
    UNION ALL
    SELECT arrival_seq, s.program, s.semester, list_append(codes, subject_code)
    FROM subsets s JOIN failures USING (arrival_seq) WHERE subject_code > codes[-1]
)
SELECT program, semester, array_to_string(codes, ', ') AS subjects, len(codes)::INT AS set_size, count(*) AS students,
       students / failing AS support
FROM subsets JOIN (SELECT program, semester, count(DISTINCT arrival_seq) AS failing FROM failures GROUP BY ALL)
    USING (program, semester)
GROUP BY program, semester, codes, failing HAVING len(codes) > 1 AND students >= 3 AND 100 * students >= failing
"""

MISSING_SUBJECTS = f"""
WITH {DEDUPLICATED_CTES},
members AS (
    SELECT arrival_seq, program, semester, roll_no, left(roll_no, 8) AS class_code,
           count(*) OVER (PARTITION BY program, semester, left(roll_no, 8)) AS class_size
    FROM cards WHERE subjects > 0
),
held AS (
    SELECT program, semester, left(roll_no, 8) AS class_code, subject_code, count(*) AS holders FROM kept_marks
    GROUP BY ALL
)
SELECT program, semester, roll_no, subject_code, class_size, holders
FROM members JOIN held USING (program, semester, class_code) ANTI JOIN graded USING (arrival_seq, subject_code)
WHERE class_size >= 5 AND 10 * holders >= 9 * class_size
"""

STUDENT_STANDING = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, roll_no, sgpa,
       rank() OVER (PARTITION BY program, semester, left(roll_no, 8) ORDER BY sgpa DESC) AS class_place,
       rank() OVER (PARTITION BY program, semester, left(roll_no, 4) ORDER BY sgpa DESC) AS college_place,
       rank() OVER (PARTITION BY program, semester ORDER BY sgpa DESC) AS cohort_place,
       100 * cume_dist() OVER (PARTITION BY program, semester ORDER BY sgpa) AS percentile
FROM kept WHERE sgpa IS NOT NULL
"""

STUDENT_GRADE_POINTS = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, roll_no, count(grade) AS subjects, count(points) AS rated, avg(points) AS mean_points, sgpa,
       coalesce(abs(sgpa::VARCHAR::DECIMAL(24, 9) * rated::INT - sum(points)::INT) > 1.5 * rated, false) AS suspect
FROM kept LEFT JOIN kept_marks USING (program, semester, roll_no) GROUP BY program, semester, roll_no, sgpa
"""

STUDENT_PROGRESS = f"""
WITH {DEDUPLICATED_CTES}
SELECT program, semester, roll_no, sgpa, rank, lag(semester) OVER student AS previous_semester,
       sgpa - lag(sgpa) OVER student AS sgpa_change, lag(rank) OVER student - rank AS places_gained,
       avg(sgpa) OVER student AS running_mean
FROM kept WHERE sgpa IS NOT NULL WINDOW student AS (PARTITION BY program, roll_no ORDER BY semester)
"""

STUDENT_TRANSCRIPTS = f"""
WITH {DEDUPLICATED_CTES},
terms AS (
    SELECT *, semester - row_number() OVER (PARTITION BY program, roll_no, backlog ORDER BY semester) AS streak
    FROM cards WHERE NOT {IS_STUB}
)
SELECT program, roll_no, count(*) AS semesters, max(semester) AS last_semester,
       arg_max(name, semester) AS name, arg_max(cgpa, semester) AS cgpa, sum(fails)::BIGINT AS f_grades,
       count(*) FILTER (backlog) AS backlog_semesters, max(streak_length) AS longest_streak
FROM (SELECT *, count(*) FILTER (backlog) OVER (PARTITION BY program, roll_no, streak) AS streak_length FROM terms)
GROUP BY 1, 2
"""

STATUS_TRANSITIONS = f"""
WITH {DEDUPLICATED_CTES},
states AS (
    SELECT program, semester, roll_no,
           CASE WHEN {IS_STUB} THEN 'NOT_REGISTERED' WHEN backlog THEN 'BACKLOG' ELSE 'NO_BACKLOG' END AS state
    FROM cards
)
SELECT a.program, a.semester, a.state AS from_state, coalesce(b.state, 'MISSING') AS to_state, count(*) AS students,
       count(*) / sum(count(*)) OVER (PARTITION BY a.program, a.semester, a.state) AS share
FROM states a LEFT JOIN states b ON a.program = b.program AND a.roll_no = b.roll_no AND a.semester + 1 = b.semester
GROUP BY 1, 2, 3, 4
"""

CGPA_CONSISTENCY = f"""
WITH {STORE_CTES}
SELECT program, a.semester, roll_no, a.cgpa, avg(b.sgpa) AS mean_sgpa, min(b.sgpa) AS low_sgpa,
       max(b.sgpa) AS high_sgpa,
       a.cgpa < low_sgpa OR a.cgpa > high_sgpa AS impossible
FROM stored a JOIN stored b USING (program, roll_no)
WHERE b.semester BETWEEN 1 AND a.semester AND a.cgpa IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(b.sgpa) = a.semester
"""
