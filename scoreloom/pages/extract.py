"""Extract student fields and marks from the HTML of result pages.

Raw HTML is by far the largest data, so it is parsed in the scan stage and never
shuffled. Pages are deduplicated afterwards, on the much smaller parsed output.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    element_at,
    explode,
    length,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from scoreloom.functions.results import GRADES
from scoreloom.functions.text import SPACE_PATTERN, null_if_empty, title_case
from scoreloom.pages.markup import PageBatch
from scoreloom.schemas import RESULT_FIELDS

# Labels to match against element ids for each field, in priority order. The first non-empty text is used.
FIELD_LABELS = {
    "name": ("lblNameGrading", "lblName"),
    "result_status": ("lblResultNew", "lblResult"),
    "sgpa": ("lblSGPA",),
    "cgpa": ("lblcgpa",),
    "shown_roll_no": ("lblRollNo",),
}
# Label for the parent's name. No report needs this value and it is never stored.
PARENT_LABEL = "lblFname"

# A subject row has at least three cells, and one of the first two starts with a subject code.
# The cell after the code is the title if it meets the minimum length.
MIN_CELLS = 3
SUBJECT_CODE_PATTERN = rf"\A[A-Za-z]{{2,5}}{SPACE_PATTERN}?-?{SPACE_PATTERN}*[0-9]{{3}}"
MIN_TITLE_LENGTH = 6
UNKNOWN_TITLE = "Unknown Subject"

# Parsing HTML uses many times the input size in memory, so each task parses chunks of about this size.
SLICE_BYTES = 2 * 1024 * 1024


def with_parsed_html(
    pages: DataFrame,
    html: Column | str = "html",
    *,
    fields: Sequence[str] = (),
    rows: bool = False,
    ids: bool = False,
) -> DataFrame:
    """Parse the HTML and add the given ``fields`` (empty if missing), and optionally table ``rows`` and element ``ids``.

    The Python UDF returns only the requested values. To skip pages, pass an ``html`` expression that is null for them.
    """
    labels = [label for field in fields for label in FIELD_LABELS[field]]
    extractors = {
        label: ("string", partial(PageBatch.label_texts, label=label))
        for label in labels
    }
    if rows:
        extractors["rows"] = ("array<array<string>>", PageBatch.rows)
    if ids:
        extractors["ids"] = ("array<string>", PageBatch.ids)

    def parse_chunk(sources: pa.Array) -> pa.Array:
        encoded = sources.cast(pa.string()).fill_null("").dictionary_encode()
        batch = PageBatch(encoded.dictionary)
        return pa.StructArray.from_arrays(
            [extract(batch) for _, extract in extractors.values()], list(extractors)
        ).take(encoded.indices)

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, (data_type, _) in extractors.items())
    )
    def parse_html(sources: pa.Array) -> pa.Array:
        parsed = pa.concat_arrays(
            [parse_chunk(chunk) for chunk in _iter_slices(sources)]
        )
        pa.default_memory_pool().release_unused()
        return parsed

    def coalesce_labels(field: str) -> Column:
        return coalesce(
            *[null_if_empty(f"_page.{label}") for label in FIELD_LABELS[field]], lit("")
        )

    output_cols = {field: coalesce_labels(field) for field in fields}
    output_cols.update(
        {name: col(f"_page.{name}") for name in extractors if name not in labels}
    )
    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in downstream filters.
    return (
        pages.withColumn("_page", parse_html.asNondeterministic()(html))
        .withColumns(output_cols)
        .drop("_page")
    )


def _iter_slices(sources: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole pages. Each chunk fits in ``SLICE_BYTES``, excluding its last page."""
    sizes = pc.binary_length(sources).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(
            np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES)
        )
        + 1
    )
    return (
        sources[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), len(sources)])
    )


def from_code_cell(cells: Column) -> Column:
    """Return a subject row's cells starting at the subject code, or null for any other row."""
    return (
        when(size(cells) < MIN_CELLS, None)
        .when(cells[0].rlike(SUBJECT_CODE_PATTERN), cells)
        .when(cells[1].rlike(SUBJECT_CODE_PATTERN), F.slice(cells, 2, size(cells)))
    )


def last_cell_where(
    subject_cells: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the last uppercased cell after the subject code that satisfies ``predicate``, or null if none does."""
    last_cell = upper(element_at(subject_cells, -1))
    matching_cells = F.filter(
        subject_cells, lambda cell, index: (index > 0) & predicate(upper(cell))
    )
    # Fast path: the final cell almost always matches, which avoids scanning the others.
    return when(predicate(last_cell), last_cell).otherwise(
        upper(try_element_at(matching_cells, lit(-1)))
    )


def extract_grade(subject_cells: Column) -> Column:
    """Return the rightmost valid grade in a subject row, so a final grade takes precedence over a mid-term."""
    return last_cell_where(subject_cells, lambda cell: cell.isin(*GRADES))


def extract_title(subject_cells: Column) -> Column:
    """Return the cell after the subject code in title case, or ``UNKNOWN_TITLE`` if it is too short."""
    return when(
        length(subject_cells[1]) >= MIN_TITLE_LENGTH, title_case(subject_cells[1])
    ).otherwise(UNKNOWN_TITLE)


def _mark_columns(subject_cells: Column) -> list[Column]:
    return [
        upper(subject_cells[0]).alias("subject_code"),
        extract_grade(subject_cells).alias("grade"),
    ]


def with_page_marks(pages: DataFrame) -> DataFrame:
    """Replace ``rows`` with ``listed`` (graded rows in reverse page order) and ``marks`` (the last one per subject)."""
    row_marks = transform(
        transform("rows", from_code_cell),
        lambda subject_cells: struct(*_mark_columns(subject_cells)),
    )
    last_per_subject = F.filter(
        "listed",
        lambda mark, index: array_position("_codes", mark["subject_code"]) == index + 1,
    )
    return (
        pages.withColumn(
            "listed",
            reverse(F.filter(row_marks, lambda mark: mark["grade"].isNotNull())),
        )
        .withColumn("_codes", col("listed.subject_code"))
        .withColumn("marks", sort_array(last_per_subject))
        .drop("rows", "_codes")
    )


def page_fields(pages: DataFrame) -> DataFrame:
    """Return the text fields and subject count of each page that has a name or a graded subject."""
    return (
        with_page_marks(with_parsed_html(pages, fields=list(FIELD_LABELS), rows=True))
        .select(
            "capture_id",
            coalesce(null_if_empty("roll_no"), "shown_roll_no").alias("roll_no"),
            *RESULT_FIELDS,
            size(array_distinct("listed.subject_code")).cast("long").alias("subjects"),
        )
        .filter((col("name") != "") | (col("subjects") > 0))
        .distinct()
    )


def table_rows(pages: DataFrame) -> DataFrame:
    """Return ``capture_id``, ``row_pos`` and ``cells`` for each table row with at least three cells.

    Pages are not deduplicated.
    """
    return (
        with_parsed_html(pages, rows=True)
        .select("capture_id", posexplode("rows").alias("row_pos", "cells"))
        .withColumn("row_pos", col("row_pos") + 1)
        .filter(size("cells") >= MIN_CELLS)
    )


def subject_rows(rows: DataFrame) -> DataFrame:
    """Filter ``table_rows`` output to subject rows and add ``subject_code``, ``title`` and ``grade``."""
    subject_cells = col("subject_cells")
    return (
        rows.withColumn("subject_cells", from_code_cell(col("cells")))
        .filter(subject_cells.isNotNull())
        .select(
            *rows.columns,
            extract_title(subject_cells).alias("title"),
            *_mark_columns(subject_cells),
        )
    )


def subject_grades(pages: DataFrame) -> DataFrame:
    """Return the last listed grade per page and subject, and the number of graded rows with that subject code."""
    listing_count = size("codes") - size(array_remove("codes", col("subject_code")))
    return (
        with_page_marks(with_parsed_html(pages, rows=True))
        .select("capture_id", "listed")
        .distinct()
        .select(
            "capture_id",
            col("listed.subject_code").alias("codes"),
            col("listed.grade").alias("grades"),
        )
        .withColumn("subject_code", explode(array_distinct("codes")))
        .withColumn(
            "grade",
            element_at(
                "grades", array_position("codes", col("subject_code")).cast("int")
            ),
        )
        .select(
            "capture_id",
            "subject_code",
            "grade",
            listing_count.cast("long").alias("listings"),
        )
    )
