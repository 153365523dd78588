"""Detect credentials in text using known patterns and a compression-based novelty score.

Identifiers, placeholders and paths consist of substrings found in their context or in an identifier dictionary,
so a compressor primed with both encodes them in a few bytes. A generated secret matches neither. Each candidate
in a sensitive context is therefore appended to its surrounding text, compressed with Zstandard, and reported
if it adds close to one compressed byte per character.

The identifier dictionary is built from counts over the whole corpus. The scan itself requires no shuffle.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
)

from scoreloom.llm.batches import MEGABYTE, split_batches_by_size, cache_per_worker
from scoreloom.llm.corpus import select_texts

# Known secret patterns, in the order used to break ties between spans with the same start.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

CANDIDATE = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
LOOKBEHIND_CHARS = 40
CONTEXT_CHARS = 256

# A candidate is sensitive if it follows one of these keywords on the same line or starts with one of these prefixes.
SENSITIVE_WORD = re.compile(
    "passw|passphrase|pwd|secret|token|key|credential|auth|bearer|signature|session",
    re.I,
)
SENSITIVE_PREFIX = re.compile(
    "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(live|test)_|sk-|AIza|ASIA|eyJ"
)

# Plain words are excluded because the dictionary cannot cover every language.
PLAIN_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Common components of identifiers and placeholders in code and configuration.
IDENTIFIER_WORDS = """
    access account address admin application authentication authorization bearer bucket cache certificate change
    client config configuration connection content context credentials current database default development
    directory encryption endpoint environment example expiration factory file generate handler header here
    identifier index insert instance local manager message name number options parameter password path
    placeholder primary private production project provider public random refresh replace request resource
    response sample secret security server service session settings signature storage string testing timeout token
    username value variable version your 0123456789 abcdefghijklmnopqrstuvwxyz
""".split()

# Multi-word snake_case or camelCase identifiers. Generated secrets do not match, so they stay out of the dictionary.
IDENTIFIER = r"(?<![A-Za-z0-9_])[A-Za-z][a-z]{2,15}+(?:_[a-z]{2,15}+|[A-Z][a-z]{2,15}+){1,5}+(?![A-Za-z0-9_])"

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)
SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"


class Span(NamedTuple):
    """A finding with end-exclusive code point offsets and a novelty score (compressed bytes added per character)."""

    kind: str
    start: int
    end: int
    novelty: float


def find_secrets(
    docs: DataFrame, min_novelty: float = 0.7, max_identifiers: int = 2_000
) -> DataFrame:
    """Return the ``spans`` of suspected secrets in each document, sorted by start and then kind; see ``Span``.

    The kinds ``assign`` (name and value), ``access`` and ``hex`` are the leftmost non-overlapping matches of
    each known pattern, regardless of novelty. ``novel`` is any other string of 16 or more characters in a
    sensitive context with a novelty of at least ``min_novelty``. The dictionary contains the
    ``max_identifiers`` identifiers with the highest document frequency, with ties broken alphabetically.

    Null or empty text yields no spans. See the package docstring for how duplicate and missing ids are handled.
    """
    texts = select_texts(docs)
    get_scanner = cache_per_worker(
        docs.sparkSession,
        SecretScanner,
        find_common_identifiers(texts, max_identifiers),
        min_novelty,
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, 4 * MEGABYTE):
            spans = pa.array(
                [get_scanner().spans(text) for text in batch["text"].to_pylist()],
                pa.list_(SPAN_TYPE),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return texts.mapInArrow(scan_partition, SCHEMA)


def find_common_identifiers(texts: DataFrame, limit: int) -> list[str]:
    """Return the top ``limit`` identifiers in descending order of document frequency."""
    identifiers = texts.select(
        explode(array_distinct(regexp_extract_all("text", lit(IDENTIFIER), 0))).alias(
            "name"
        )
    )
    top_identifiers = (
        identifiers.groupBy("name").count().orderBy(desc("count"), "name").limit(limit)
    )
    return top_identifiers.agg(
        sort_array(collect_list(struct(-col("count"), "name")))["name"]
    ).first()[0]


class SecretScanner:
    """Scans individual texts for secrets."""

    def __init__(self, identifiers: Sequence[str], min_novelty: float):
        case_variants = [
            to_case(word)
            for to_case in (str.upper, str.title, str.lower)
            for word in IDENTIFIER_WORDS
        ]
        content = "_".join([*reversed(identifiers), *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        # Words within identifiers are short, so the compressor must accept three-byte matches.
        params = zstandard.ZstdCompressionParameters(
            window_log=18,
            hash_log=15,
            chain_log=15,
            search_log=6,
            min_match=3,
            strategy=zstandard.STRATEGY_BTOPT,
        )
        dictionary.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        self._min_novelty = min_novelty

    def spans(self, text: str) -> list[Span]:
        """Return all findings in the text, sorted by start and then kind."""
        matches = [
            ("assign", match)
            for match in ASSIGNMENT.finditer(text)
            if len(match[2]) >= MIN_ASSIGNED_CHARS
        ]
        matches += [("access", match) for match in ACCESS_KEY.finditer(text)]
        matches += [("hex", match) for match in HEX_STRING.finditer(text)]
        known_spans = sorted(match.span() for _, match in matches)
        starts = [start for start, _ in known_spans]
        max_ends = list(accumulate((end for _, end in known_spans), max, initial=0))
        for match in CANDIDATE.finditer(text):
            if max_ends[
                bisect_right(starts, match.start())
            ] < match.end() and _is_sensitive(match):
                matches.append(("novel", match))
        # For assignments, score only the value (the last capture group).
        novelties = (
            self.novelty(text, *match.span(match.lastindex or 0))
            for _, match in matches
        )
        spans = [
            Span(kind, *match.span(), novelty)
            for (kind, match), novelty in zip(matches, novelties)
        ]
        findings = [
            span
            for span in spans
            if span.kind != "novel" or span.novelty >= self._min_novelty
        ]
        return sorted(findings, key=lambda span: (span.start, KINDS.index(span.kind)))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that ``text[start:end]`` adds to its context.

        Other occurrences of the substring are removed from the context first.
        """
        candidate = text[start:end]
        context = (
            text[end : end + CONTEXT_CHARS]
            + text[max(start - CONTEXT_CHARS, 0) : start]
        ).replace(candidate, "")
        context_size, total_size = (
            len(self._compressor.compress(part.encode()))
            for part in (context, context + candidate)
        )
        return (total_size - context_size) / len(candidate)


def _is_sensitive(match: re.Match) -> bool:
    if PLAIN_WORD.fullmatch(match[0]):
        return False
    preceding_text = match.string[
        max(match.start() - LOOKBEHIND_CHARS, 0) : match.start()
    ].rpartition("\n")[2]
    return bool(
        SENSITIVE_PREFIX.match(match[0]) or SENSITIVE_WORD.search(preceding_text)
    )
