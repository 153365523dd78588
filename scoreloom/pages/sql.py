"""DuckDB SQL equivalents of the ``queries`` that need only raw, unparsed page HTML."""

# CTE: deduplicated pages, each with its first matching block keyword.
FLAGGED_PAGES = """
flagged AS (
    SELECT DISTINCT capture_id, run_id, program, roll_no, captured_at,
           [word FOR word IN ['service unavailable', 'access denied', '403 forbidden', 'too many requests']
                 IF contains(lower(html), word)][1] AS keyword
    FROM captured_pages
)"""

BLOCKED_PAGE_QUARANTINE = f"""
WITH {FLAGGED_PAGES}
SELECT capture_id, run_id, roll_no, keyword IS NOT NULL AS blocked, keyword FROM flagged
"""

BLOCK_EPISODES = f"""
WITH {FLAGGED_PAGES},
gaps AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (ORDER BY captured_at) AS gap
    FROM flagged WHERE keyword IS NOT NULL
)
SELECT min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS page_count,
       count(DISTINCT run_id) AS runs, count(DISTINCT nullif(roll_no, '')) AS roll_numbers
FROM (SELECT *, count(*) FILTER (gap > 600e6) OVER (ORDER BY captured_at) AS episode FROM gaps) GROUP BY episode
"""
