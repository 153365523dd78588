"""Streaming ingestion: merge records and pages into the result store and refresh the reports.

These jobs keep their state in the store, so they can alternate with the batch jobs. Merges and
refreshes are idempotent, which makes it safe to replay a batch.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.points import GradeScale
from scoreloom.operators.dedup import first_per_key
from scoreloom.pages.outcomes import (
    select_first_answers,
    is_answer,
    parse_page_scorecards,
    find_unusable_pages,
)
from scoreloom.plans.loading import queue_changes
from scoreloom.records.scorecards import get_arrival_range, deduplicate_records
from scoreloom.session import checkpoint, run_concurrently
from scoreloom.sinks.output import Output
from scoreloom.sinks.store import with_origin
from scoreloom.sources.tables import Tables, spread
from scoreloom.streaming.batches import start

log = logging.getLogger(__name__)


def merge_record_stream(
    records: DataFrame, tables: Tables, output: Output, poll: str | None = None
) -> StreamingQuery:
    """Upsert the first record per key, with its rows from the ``marks`` table, and refresh the reports.

    The first record has the lowest ``arrival_seq``. If files arrive out of order, the earlier record
    replaces the later one; records from sheets or pages are never replaced. The marks table may grow
    while the stream runs, but a record's marks must be written before the record.
    """
    scale = tables.grade_points()

    def process_batch(batch: DataFrame, _: int) -> None:
        marks = tables.read("marks").filter(
            col("arrival_seq").between(*get_arrival_range(batch))
        )
        store = output.store()
        is_earlier = col("arrival_seq") < col("held.arrival_seq")
        store.append(
            queue_changes(
                store, deduplicate_records(batch), marks, replace_when=is_earlier
            )
        )
        output.reports().refresh(store, scale)

    return start(records, "records", output, process_batch, poll)


def ingest_page_stream(
    pages: DataFrame, scale: GradeScale, output: Output, poll: str | None = None
) -> StreamingQuery:
    """Upsert each key's answer with the lowest ``capture_id``, quarantine unusable pages, and refresh the reports."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store_page_batch(read_page_batch(batch), batch_id, output)
        output.reports().refresh(output.store(), scale)

    return start(pages, "pages", output, process_batch, poll)


def read_page_batch(batch: DataFrame) -> DataFrame:
    """Parse a batch with ``parse_page_scorecards`` and deduplicate it by ``capture_id``."""
    return checkpoint(
        first_per_key(parse_page_scorecards(spread(batch)), ["capture_id"], "attempt")
    )


def store_page_batch(parsed_pages: DataFrame, batch_id: int, output: Output) -> None:
    """Merge the answers from ``read_page_batch`` into the store, quarantine unusable pages, and log the counts."""
    answers = with_origin(
        select_first_answers(parsed_pages.filter(is_answer())), "page"
    )
    *_, counts = run_concurrently(
        output.spark,
        lambda: output.store().merge(
            answers, replace_when=col("capture_id") < col("held.capture_id")
        ),
        lambda: output.quarantine(
            "pages", find_unusable_pages(parsed_pages), ["capture_id"]
        ),
        parsed_pages.agg(count("*"), count_if(is_answer()), count("keyword")).first,
    )
    log.info("Batch %d: %d pages, %d answers, %d blocked.", batch_id, *counts)
