"""Small input tables covering edge cases. All data is synthetic, including the malformed rows."""

import random

from tests.rows import (
    make_timestamp,
    make_log_rows,
    make_marks_rows,
    page,
    record,
    make_request_row,
    make_result_html,
    sheet,
    make_skip_row,
)

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
FORM = "<form id=desk><input id=txtRoll></form>"
BLOCKED = "<h1>403 Forbidden</h1><p>Access Denied</p>"
HEADER = ["Rank", "Roll No", "Name", "Result", "SGPA", "CGPA"]


def _key_ranges():
    return [
        make_request_row(1, "1001KS211001", "1001KS211020"),
        make_request_row(
            2,
            f" 1001KS211015{NBSP}",
            "1001ks211030\t",
            program=" ",
            threads=3,
            started_at=make_timestamp(days=30),
        ),
        make_request_row(3, "1001KS211031", "1001KS211033", program=None, threads=8),
        make_request_row(4, "1001KS211040", "1001KS211040", program="B.Tech "),
        make_request_row(5, "A998", "A1002", program="b.tech"),
        make_request_row(6, "0007", "0011", program="MBA"),
        make_request_row(7, "A5", "A4"),
        make_request_row(8, "A5", "7"),
        make_request_row(9, None, "A7"),
        make_request_row(10, "", ""),
        make_request_row(11, "A-1", "A-3"),
        make_request_row(12, "A1", "B3", semester=None),
        make_request_row(13, "A1", "A3", threads=0),
        make_request_row(14, "A" + "1" * 19, "A" + "1" * 19),
        make_request_row(15, "9" * 17 + "7", "9" * 18),
        make_request_row(16, "P01", "P12", threads=1),
        make_request_row(17, "P01", "P12"),
        make_request_row(18, "Z00001", "Z09000", threads=7),
        make_request_row(19, "Aé1", "Aé2"),
        make_request_row(20, "A١", "A٣"),
        make_request_row(21, "x\nA1", "x\nA2"),
    ]


def _regular_students():
    """Yield enough typical students across several semesters for analyses that require a minimum sample size."""
    rng = random.Random(7)
    grades = [
        "O",
        "A+",
        "A",
        "B+",
        "B",
        "C",
        "F",
        "F",
        "F",
        "AB",
        "F (ABS)",
        "FAIL",
        "P",
    ]
    arrival_seq = 1000
    for semester in (1, 2, 3, 5):
        for student in range(36):
            arrival_seq += 1
            branch = "KS" if student % 3 else "VM"
            result = rng.choice(["PASS", "PASS", "Fail", "Not Cleared", "WITHHELD"])
            gpa_fields = {
                "sgpa": f"{rng.randint(8, 19) / 2:.2f}",
                "cgpa": f"{rng.uniform(4, 9):.2f}",
            }
            roll_no = f"200{student % 2}{branch}211{student:03d}"
            time_fields = {
                "semester": semester,
                "captured_at": make_timestamp(days=-student * 3),
            }
            result_record = record(
                arrival_seq, roll_no, result_status=result, **time_fields, **gpa_fields
            )
            codes = [
                f"{branch}-{semester}0{subject_no} [T]"
                for subject_no in range(1, 5)
                if rng.random() > 0.04
            ]
            yield result_record, {
                **{code: rng.choice(grades) for code in codes},
                "GP-100": "A",
            }


def _edge_case_students():
    padded_name = f"{NBSP}Ann  O'Test\n"
    special_char_name = 'Q "Quote", Jr.\r\nline\rtwo <&> _x000D_ \x01'
    non_ascii_codes = {"ÉS-301": "B", "𝒜S-301": "B", "ＡS-301": "C"}
    yield record(1, "1001KS211001", " 8.5 ", name=padded_name), {
        "KS-301": " a+ ",
        "KS301": "F",
        "KS-302": None,
    }
    yield record(2, "1001KS211001", "8.50", "Fail", name="ANN OTEST", run_id=2), {
        "KS-301": "A+",
        "KS-303": "f",
    }
    yield record(
        3,
        "1001KS211001",
        " 8.5 ",
        name="Ánn O'Test",
        captured_at=make_timestamp(days=-90),
    ), {}
    yield record(4, "1001ks211001", "7.1"), {"KS 301": "nan"}
    yield record(5, "1001KS211001", "8.5", program="b.tech"), {"KS-301": "W"}
    yield record(6, "1001KS211002", "", f"not registered{NBSP}", name="", cgpa=None), {}
    yield record(7, "1001KS211002", "9.99", run_id=2), {"KS-301": "O"}
    yield record(8, "1001KS211003", "nan", "Fail in theory, pass in practical"), {
        "KS-301": "FAIL",
        "KS-309": "P",
    }
    yield record(9, "1001KS211003", "", "NOT REGISTERED", name=None), {}
    yield record(10, "1001KS211004", "750e-2", " f ", name=special_char_name), {
        "KS-301": ""
    }
    yield record(11, "1001KS211005", "+7.", None, name="nan", cgpa="7,5"), {
        'K"S,\n304': 'A"|,',
        "KS-301": "EX",
    }
    yield record(12, "1001KS211006", "7.5d", "", name=WIDE_SPACE, cgpa="1e999"), {
        "KS-301": "AB"
    }
    yield record(13, "1001KS211007", "12.5", "NOT REGISTERED", cgpa=".5"), {
        "KS-301": "F"
    }
    yield record(
        14, "1001KS211008", "-1", "Not Cleared", name="परीक्षा 𝒜", cgpa="٧"
    ), non_ascii_codes
    yield record(15, "", "10"), {"KS-301": "F"}
    yield record(16, " 1001KS211008 ", "inf"), {"KS-301": "B"}
    yield record(17, "1001KS211016", "6.5", run_id=99), {"KS-301": "A", "KS-302": "A"}
    yield record(18, "007", "2.67", program="MBA"), {}
    yield record(19, "8", "2.68", "CLEAR", program="MBA"), {}
    yield record(20, "nan", None, "NOT REGISTERED", program=""), {}
    yield record(
        21, " ", "5", program='../Ünï "x", y — Semester 1 = 100%', semester=-1
    ), {"KS-301": "F"}
    yield record(22, "P01", "4"), {"KS-301": "F"}


def _records_and_marks():
    students = [*_edge_case_students(), *_regular_students()]
    records = [result_record for result_record, _ in students]
    marks = [
        mark
        for result_record, grades in students
        for mark in make_marks_rows(result_record, grades)
    ]
    orphan_marks = make_marks_rows(
        record(0, "1001KS211005"), {"KS-301": " ", "KS-777": "F"}
    )
    return records + records[:12:2], marks + marks[:20:3] + orphan_marks


def _sheet_rows():
    manual_cells = ["TEST PARENT", "x", "x", "A", "late", "x", "extra"]
    return [
        *sheet(
            1,
            [
                *HEADER,
                "KS-301",
                "Father's Name",
                None,
                " ",
                "KS-301",
                "Remarks",
                "Name",
            ],
            [
                "1",
                " 1001KS211005 ",
                "OLD NAME",
                "PASS",
                "9.0",
                "nan",
                " f ",
                *manual_cells,
            ],
            ["2", "1001KS211005", "PASTED TWICE"],
            ["3", "1001KS211009", "NaN", None, "7,0", "", "NAN"],
            ["4", "nan", "NO KEY"],
            [],
        ),
        *sheet(
            2, ["KS-302", "Roll No"], ["F", "1001KS211009"], ["b+", "P02"], [None, None]
        ),
        *sheet(3, ["Rank", "Roll no.", "Name"], ["1", "1001KS211010", "UNREADABLE"]),
        *sheet(4, HEADER),
        *sheet(5, [], ["1", "1001KS211011"]),
        *sheet(6, HEADER, ["1", "2001KS211001", "EARLY", "PASS", "6", "6"], semester=4),
        *sheet(7, HEADER)[:1],
    ]


def _captured_pages():
    malformed_html = (
        "<DIV ID=pnlGrading><FONT ID=lblName> Sl&oacute;ppy <B>Test</B></FONT><I id='LBLSGPA'>6.5</I><TABLE>"
        "<TR><TD>1<TD>ks301 [t]<TD>o'neil's drawing-II<TD>b<TD>c+<TD>&nbsp;<TR><TD>KS-302<TD>Lab<TD>a-"
        "<TR><TD>KS-303<TD><TD><TR><TD>K301<TD>Title<TD>A<TR><TD>KS&#45;304<TD>Title<TD>F<TR><TD>ks-304<TD>Title<TD>O"
        f"<TR><TD>KS-304<TD>Title<TD>w<TR><TD>KS{NBSP}-  305<TD>A<TD>cut of"
    )
    nested_html = (
        "<script>var s='<span id=lblNameGrading>SCRIPT</span>'</script><!-- <tr><td>OLD-101<td>x<td>F -->"
        '<a title="a > b" data-id="lblSGPA">?</a><span id=lblNameGrading></span><span id="lblName2">LATE LABEL</span>'
        "<table><tr><td><table><tr><td>KS-301</td><td>Nested Title</td><td>A</td></tr></table></td></tr></table>"
    )
    pages = [
        page(1, "P01", make_result_html("ALREADY QUEUED"), run_id=16),
        page(2, "P03", FORM, run_id=16, alert_text="Wrong code"),
        page(
            3,
            "P03",
            make_result_html("THIRD TRY", "9.1", {"KS-301": "F"}, roll_no="p04"),
            3,
            run_id=16,
        ),
        page(
            4,
            "P03",
            make_result_html(
                "SECOND TRY", "x", {"KS-301": "A", "KS-302": "F"}, roll_no="p03"
            ),
            2,
            run_id=16,
        ),
        page(5, "P04", FORM, run_id=16, alert_text="Check the ENROLLMENT number"),
        page(6, "P04", make_result_html("AFTER A STUB", roll_no="Q99"), run_id=17),
        page(7, "P05", malformed_html, run_id=16),
        page(8, "P06", nested_html, run_id=16),
        page(9, "P06", make_result_html("UNDER A POP-UP"), 2, run_id=16, alert_text=""),
        page(10, "P06", make_result_html("TOO LATE"), 6, run_id=16),
        page(
            11,
            "P07",
            make_result_html("", grades={"KS-301": "B"}) + "<!-- Not Found -->",
            run_id=16,
        ),
        page(12, "P08", "no result", run_id=16),
        page(13, "P08", "No Result", 0, run_id=16),
        page(14, "P09", None, run_id=16),
        page(15, "P09", "", 2, run_id=16),
        page(
            16,
            "P09",
            make_result_html("WITH A NOTICE") + "too many requests, not found",
            run_id=17,
            captured_at=make_timestamp(days=2),
        ),
        page(17, None, make_result_html("NO KEY", roll_no="SHOWN1")),
        page(18, "", BLOCKED, captured_at=make_timestamp(minutes=-10)),
        page(19, "P10 ", make_result_html("PADDED KEY"), run_id=16),
        page(20, "UNASKED", make_result_html("NOT REQUESTED"), program=""),
        page(21, 'tab\t"quote"\r\nline', FORM, program=""),
        *[
            page(
                30 + n,
                "P11",
                BLOCKED if n % 2 else FORM,
                n,
                run_id=16,
                captured_at=make_timestamp(minutes=5 * (n - 1)),
            )
            for n in range(1, 6)
        ],
        page(
            36,
            "P11",
            BLOCKED,
            5,
            run_id=16,
            captured_at=make_timestamp(minutes=30, microseconds=1),
        ),
        *[page(40 + n, "P12", FORM, n, run_id=17) for n in range(1, 6)],
        page(40, "P12", make_result_html("DOUBLED ATTEMPT"), 4, run_id=17),
    ]
    return pages + pages[::4]


def _skips():
    return [
        make_skip_row(1, "1001KS211017"),
        make_skip_row(1, "1001KS211017"),
        make_skip_row(2, "1001KS211017", None, days=1),
        make_skip_row(
            2, "1001KS211017", "Thread init failed — browser did not start", days=1
        ),
        make_skip_row(1, "1001KS211018", "No result found on portal"),
        make_skip_row(2, "1001KS211018", None, days=2),
        make_skip_row(1, "1001KS211002", "No result found on portal"),
        make_skip_row(2, "1001KS211002", "Failed af"),
        make_skip_row(12, "A1"),
        make_skip_row(13, "A1"),
        make_skip_row(98, "1001KS211017"),
        make_skip_row(3, None),
        make_skip_row(3, ""),
    ]


def _debug_lines():
    lines = make_log_rows(
        1,
        "[23:59:58] [Thread-1] Processing roll: 1001KS211001",
        "[23:59:59] [Thread-2] Processing roll: 1001KS211019",
        "[00:00:03] [Thread-1] Success: 1001KS211001",
        "[00:00:04] [Thread-2] Error for 1001KS211019: timeout: after 20 s on port 9515 "
        + "x" * 40,
        "  continued from the line above",
        "[00:00:05] [Thread-1] Processing roll: 1001KS211020",
        "[24:00:00] [Thread-1] Success: 1001KS211020",
        "[00:00:09] [Thread-1] Success: 1001KS211020",
        "[00:00:10] [Thread-2] Processing roll: 1001KS211012 ",
        "[00:00:11] [Thread-2] Processing roll: 1001KS211017",
        "[00:00:12] [Thread-2] Success: 1001KS211013",
        "[00:00:13] [Thread-2] Processing roll: R: 1",
        "[00:00:14] [Thread-3] MERGE FAILED for 1001KS211001: ",
        "[00:00:15] [engine] FATAL:  no browser 7\nsecond line\n",
        "[00:00:16] [engine] ",
        "[00:00:17] [engine]",
        "[00:00:18] [Thread-] Success: X",
        "[00:00:19] [Thread-4] Processing roll: X",
        "[00:00:20] [Thread-4] Error for X",
        "[00:00:21] [Thread-4] Error for X: later",
        "[00:00:22] [Thread-4] note on FATAL: something",
        "",
    )
    return (
        lines
        + lines[::3]
        + make_log_rows(2, "[01:00:00] [Thread-1] Processing roll: 1001KS211005")
    )


_records, _marks = _records_and_marks()
