"""Key columns and the declared schemas of inputs and scorecards."""

COHORT = ["program", "semester"]
KEY = [*COHORT, "roll_no"]
RUN_KEY = ["run_id", *KEY]
CLASS = [*COHORT, "class_code"]
SUBJECT = [*COHORT, "subject_code"]
STUDENT = ["program", "roll_no"]
SHEET_ROW = ["sheet_id", "row_no"]

RESULT_FIELDS = ["name", "result_status", "sgpa", "cgpa"]

# A scorecard's marks: one entry per graded subject, ascending by code.
MARKS_TYPE = "array<struct<subject_code: string, grade: string>>"

# The fixed headers of a results sheet, in column order, mapped to their scorecard fields.
SHEET_HEADERS = {
    "Rank": "rank",
    "Roll No": "roll_no",
    "Name": "name",
    "Result": "result_status",
    "SGPA": "sgpa",
    "CGPA": "cgpa",
}
HEADER_ROW = 2
KEY_HEADER = "Roll No"
# Legacy column found in older sheets. It is not a subject and is never read.
PARENT_HEADER = "Father's Name"

INPUT_SCHEMAS = {
    "key_ranges": (
        "run_id bigint, started_at timestamp, program string, semester int, "
        "start_key string, end_key string, threads int"
    ),
    "captured_pages": (
        "capture_id bigint, run_id bigint, program string, semester int, roll_no string, "
        "attempt int, captured_at timestamp, alert_text string, html string"
    ),
    "result_records": (
        "arrival_seq bigint, run_id bigint, program string, semester int, roll_no string, "
        "name string, result_status string, sgpa string, cgpa string, captured_at timestamp"
    ),
    "marks": "arrival_seq bigint, program string, semester int, roll_no string, subject_code string, grade string",
    "sheet_rows": "sheet_id bigint, program string, semester int, row_no int, cells array<string>",
    "workbook_files": "file_id bigint, file_name string, content binary",
    "skips": "run_id bigint, roll_no string, reason string, logged_at timestamp",
    "debug_lines": "run_id bigint, line_no int, line string",
    "program_dim": "program string, endpoint string, label string",
    "grade_dim": "grade string, points int",
}
