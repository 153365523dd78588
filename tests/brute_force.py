"""Pure-Python reference implementation of page and workbook parsing, built on the standard library's parsers."""

import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from functools import cache
from html.parser import HTMLParser
from xml.etree import ElementTree

from tests.rows import read_rows

GRADES = {*"O A+ A B+ B C+ C D+ D P F EX AB F(ABS) FAIL".split(), "F (ABS)"}
KEY = ("program", "semester", "roll_no")
RUN_KEY = ("run_id", *KEY)
FIXED_HEADERS = ("Roll No", "Name", "Result", "SGPA", "CGPA", "Rank", "Father's Name")
STUB = {
    "name": "",
    "result_status": "NOT REGISTERED",
    "sgpa": "",
    "cgpa": "",
    "marks": {},
}


class Element:
    def __init__(self, tag, element_id=None):
        self.tag = tag
        self.id = element_id or ""
        self.children = []

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def text(self):
        return "".join(
            child.text() if isinstance(child, Element) else child.strip()
            for child in self.children
        )


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [Element("document")]
        self.after_text = False
        self.feed(html)
        self.close()
        self.elements = list(self.path[0].descendants())

    def handle_starttag(self, tag, attrs):
        self.after_text = False
        for tag_to_close in {"tr": ["tr"], "td": ["td", "th"], "th": ["td", "th"]}.get(
            tag, []
        ):
            self.handle_endtag(tag_to_close)
        element = Element(tag, dict(reversed(attrs)).get("id"))
        self.path[-1].children.append(element)
        if tag not in ("br", "input", "meta", "img", "hr"):
            self.path.append(element)

    def handle_endtag(self, tag):
        self.after_text = False
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag == tag:
                del self.path[depth:]
                return
            if self.path[depth].tag == "table":
                return

    def handle_comment(self, data):
        self.after_text = False

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            children = self.path[-1].children
            children.append(children.pop() + data if self.after_text else data)
            self.after_text = True

    def label(self, label):
        visible_elements = (
            element
            for element in self.elements
            if element.tag not in ("script", "style")
        )
        return next(
            (
                element.text()
                for element in visible_elements
                if label.lower() in element.id.lower()
            ),
            "",
        )

    def rows(self):
        rows = [element for element in self.elements if element.tag == "tr"]
        return [
            [cell.text() for cell in row.descendants() if cell.tag in ("td", "th")]
            for row in rows
        ]


def pick(row, *columns, **extra_fields):
    return {**{column: row[column] for column in columns}, **extra_fields}


def key_of(row, key_cols=KEY):
    return tuple(row[column] for column in key_cols)


def group_rows(rows, key_cols):
    groups = defaultdict(list)
    for row in rows:
        groups[key_of(row, key_cols)].append(row)
    return list(groups.values())


def number(text):
    numeric_match = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    )
    return float(text) if numeric_match and math.isfinite(float(text)) else None


def _subject_rows(rows):
    for row_pos, cells in rows.items():
        code_indexes = [
            index
            for index in (0, 1)
            if re.match(r"[A-Za-z]{2,5}\s?-?\s*[0-9]{3}", cells[index])
        ]
        if code_indexes:
            code, *trailing_cells = cells[code_indexes[0] :]
            uppercase_cells = [cell.upper() for cell in trailing_cells]
            yield {
                "row_pos": row_pos,
                "subject_code": code.upper(),
                "title": (
                    trailing_cells[0].title()
                    if len(trailing_cells[0]) > 5
                    else "Unknown Subject"
                ),
                "grade": [None, *(cell for cell in uppercase_cells if cell in GRADES)][
                    -1
                ],
                "token": ["", *filter(None, uppercase_cells)][-1],
            }


def _parse_page(page):
    html = page["html"] or ""
    alert = page["alert_text"]
    document = Document(html)
    name = document.label("lblNameGrading") or document.label("lblName")
    rule_matches = [
        alert is not None and bool(re.search("not found|enrollment", alert.lower())),
        alert is not None,
        bool(re.search("pnlGrading|lblNameGrading", html) and name),
        "No Result" in html or "not found" in html.lower(),
        True,
    ]
    rows = {
        row_pos: cells
        for row_pos, cells in enumerate(document.rows(), 1)
        if len(cells) >= 3
    }
    subject_rows = list(_subject_rows(rows))
    return {
        **page,
        "name": name,
        "result_status": document.label("lblResultNew") or document.label("lblResult"),
        "sgpa": document.label("lblSGPA"),
        "cgpa": document.label("lblcgpa"),
        "shown_roll_no": document.label("lblRollNo"),
        "layout": ",".join(
            sorted({element.id.lower() for element in document.elements if element.id})
        ),
        "rows": rows,
        "subject_rows": subject_rows,
        "marks": {
            row["subject_code"]: row["grade"] for row in subject_rows if row["grade"]
        },
        "listings": Counter(
            row["subject_code"] for row in subject_rows if row["grade"]
        ),
        "rule_no": rule_matches.index(True) + 1,
        "outcome": ["NOT_FOUND", "RETRY", "FOUND", "NOT_FOUND", "RETRY"][
            rule_matches.index(True)
        ],
        "blocked": bool(
            re.search(
                "service unavailable|access denied|403 forbidden|too many requests",
                html.lower(),
            )
        ),
    }


@cache
def pages_in(folder):
    """Return the parsed pages in ``folder``, deduplicated and ordered by ``capture_id``."""
    pages_by_id = {
        page["capture_id"]: page for page in read_rows(folder, "captured_pages")
    }
    return [_parse_page(pages_by_id[capture_id]) for capture_id in sorted(pages_by_id)]


def is_answer(page):
    return (
        bool(page["roll_no"])
        and 1 <= page["attempt"] <= 5
        and page["outcome"] != "RETRY"
    )


def resolve_fetch_attempts(pages):
    """Yield the attempts for each run and key, with the first definitive response or None if there was none."""
    for attempts in group_rows([page for page in pages if page["roll_no"]], RUN_KEY):
        yield attempts, min(
            filter(is_answer, attempts),
            key=lambda page: (page["attempt"], page["capture_id"]),
            default=None,
        )


def get_earliest_records(responses):
    """Map each key to a typed record built from its earliest definitive response."""
    records = {}
    for page in sorted(
        filter(None, responses), key=lambda response: -response["capture_id"]
    ):
        fields = page if page["outcome"] == "FOUND" else STUB
        marks = sorted(fields["marks"].items())
        records[key_of(page)] = {
            **page,
            "name": fields["name"] or None,
            "result_status": fields["result_status"] or None,
            "sgpa": number(fields["sgpa"]),
            "cgpa": number(fields["cgpa"]),
            "subjects": len(marks),
            "codes": [code for code, _ in marks],
            "grades": "; ".join(f"{code}={grade}" for code, grade in marks),
            "failed_subjects": ", ".join(code for code, grade in marks if grade == "F"),
        }
    return records


def rank_within_cohorts(records):
    def sort_key(record):
        return record["sgpa"] is None, -(record["sgpa"] or 0), record["roll_no"]

    cohorts = group_rows(records, ("program", "semester"))
    return [
        {**record, "rank": rank}
        for cohort in cohorts
        for rank, record in enumerate(sorted(cohort, key=sort_key), 1)
    ]


def _read_results_sheet(content):
    """Return the Results sheet's cell text indexed by row and column, or None if the sheet is missing."""
    archive = zipfile.ZipFile(io.BytesIO(content or b""))

    @cache
    def find_elements(member, tag):
        member_path = member[1:] if member.startswith("/") else f"xl/{member}"
        return ElementTree.fromstring(archive.read(member_path)).findall(
            f".//{{*}}{tag}"
        )

    rels = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        name: rel.get("Target")
        for rel in rels
        for name in (rel.get("Id"), rel.get("Type").split("/")[-1])
    }
    sheet_paths = {
        sheet.get("name"): targets[list(sheet.attrib.values())[-1]]
        for sheet in find_elements("workbook.xml", "sheet")
    }
    if "Results" not in sheet_paths:
        return None
    grid, row_no = {}, 0
    for row in find_elements(sheet_paths["Results"], "row"):
        row_no = int(row.get("r") or row_no + 1)
        column = 0
        grid[row_no] = {}
        for cell in row:
            letters, cell_type, text = (
                re.sub(r"\d", "", cell.get("r", "")),
                cell.get("t", "n"),
                cell.findtext("{*}v") or "",
            )
            column = (
                sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(letters[::-1])
                )
                or column + 1
            )
            if cell_type in ("s", "inlineStr"):
                string_item = (
                    find_elements(targets["sharedStrings"], "si")[int(text)]
                    if cell_type == "s"
                    else cell
                )
                text = "".join(
                    part.text or "" for part in string_item.findall(".//{*}t")
                ).replace("_x000D_", "\r")
            elif cell_type == "n" and text and float(text) % 1 == 0:
                text = str(int(float(text)))
            grid[row_no][column] = "" if cell_type == "e" else text
    return grid


def read_workbook(file):
    """Return ``(None, records)`` with one record per data row, or ``(error_code, [])`` for an invalid workbook."""
    try:
        if (grid := _read_results_sheet(file["content"])) is None:
            return "NO_SHEET", []
    except (zipfile.BadZipFile, ElementTree.ParseError, KeyError):
        return "DAMAGED", []
    if not (
        title := re.search(
            r"(\S+) — Semester (\d+) Result Analysis$",
            grid.get(1, {}).get(1, "").strip(),
        )
    ):
        return "NO_COHORT", []
    columns = {
        name: column
        for column, name in reversed(grid.get(2, {}).items())
        if name.strip()
    }
    if "Roll No" not in columns:
        return "NO_KEY_HEADER", []
    records = []
    for cells in (cells for row_no, cells in sorted(grid.items()) if row_no > 2):
        values = {
            name: cells.get(column, "").strip() for name, column in columns.items()
        }
        values = {
            name: text
            for name, text in values.items()
            if text.lower() not in ("", "nan")
        }
        fixed_values = [values.pop(name, None) for name in FIXED_HEADERS]
        failed_subjects = ", ".join(
            sorted(code for code, grade in values.items() if grade.upper() == "F")
        )
        records.append(
            dict(
                zip(("roll_no", "name", "result_status"), fixed_values),
                program=title[1],
                semester=int(title[2]),
            )
            | {
                "sgpa": number(fixed_values[3] or ""),
                "cgpa": number(fixed_values[4] or ""),
                "file_id": file["file_id"],
            }
            | {
                "subjects": len(values),
                "failed_subjects": failed_subjects,
                "origin": "workbook",
                "capture_id": None,
            }
        )
    return None, records


def read_earliest_workbook_records(folder):
    """Map each key to its record from the earliest workbook that contains it."""
    files = sorted(
        read_rows(folder, "workbook_files"), key=lambda file: -file["file_id"]
    )
    return {
        key_of(row): row
        for file in files
        for row in reversed(read_workbook(file)[1])
        if row["roll_no"]
    }
