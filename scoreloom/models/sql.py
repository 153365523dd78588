"""DuckDB SQL reference implementation of subject difficulty, the only model with an exact expected result."""

from scoreloom.records.sql import DEDUPLICATED_CTES

_ITERATIONS = "".join(f""",
levels_{step} AS (
    SELECT subject_code, count(*) AS observations, avg(points) AS raw_mean, avg(points - ability) AS adjusted_mean
    FROM observed JOIN abilities_{step - 1} USING (program, roll_no) GROUP BY ALL
),
abilities_{step} AS (
    SELECT program, roll_no, avg(points - adjusted_mean) AS ability
    FROM observed JOIN levels_{step} USING (subject_code) GROUP BY ALL
)""" for step in range(1, 11))

SUBJECT_DIFFICULTY_FIT = f"""
WITH {DEDUPLICATED_CTES},
observed AS MATERIALIZED (SELECT * FROM kept_marks WHERE points IS NOT NULL),
abilities_0 AS (SELECT DISTINCT program, roll_no, 0::DOUBLE AS ability FROM observed){_ITERATIONS}
SELECT * FROM levels_10
"""
