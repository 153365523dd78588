"""Vectorized extraction of element text from Arrow batches of HTML pages.

Arrow tokenizes each batch into tags and text. The portal renders only a few templates, so tokens repeat
across pages, and Python only processes each distinct tag, text value and tag sequence.
The extracted text is interpreted in Spark; see ``extract``.
"""

import re
from collections.abc import Callable
from html import unescape
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.functions.text import WHITE_SPACE
from scoreloom.pages.nesting import Outline

# The ids of these tags count towards a page's layout but never match a label. Their content is not parsed as HTML.
_CODE_TAGS = ("script", "style")

# Arrow fast path: patterns for markup with no text or id, and for pages with only simple tags once that is removed.
_NON_RENDERED_PATTERN = r"(?is)<!doctype[^>]*>|<!--(?:-?>|.*?(?:--!?>|\z))" + "".join(
    rf'|<{tag}(?:\s+[a-z]{{3,}}(?:="[^"]*")?)*>.*?(?:</{tag}(?:[\s/][^>]*)?>|\z)'
    for tag in _CODE_TAGS
)
_PLAIN_PAGE = r"""(?i)\A(?:[^<]|<!>|</?[a-z]\w*(?:\s+[\w:-]+(?:=(?:"[^<>"]*"|'[^<>']*'|[^\s<>"']+))?)*\s*/?>)*\z"""

# Python fallback for all other pages: match each "<" as a tag (with any raw content), non-rendered markup or a literal.
_RAW_TAGS = "script|style|title|textarea|iframe|noembed|noframes"
_FLAGS = re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE
_MARKUP = re.compile(
    rf"""<(?: (?P<tag> (?:(?P<raw>{_RAW_TAGS})(?=[\s/>]) | /?[a-z][^\s/>]*+)
                       (?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+ )>
              (?(raw)(?P<content>(?:[^<]++|<(?!/(?P=raw)[\s/>]))*+))
            | (?P<unshown> !--(?:-?>|.*?(?:--!?>|\Z)) | /?[a-z].* | (?:[!?]|/(?=.))[^>]*+>? ) )?""",
    _FLAGS,
)
_NAME_AND_FIRST_ID = re.compile(
    r"""(?P<name>/?[^\s/]++)
    (?: (?:[\s/]*+(?!id(?![^\s/=]))[^\s/=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+))?)*+
        [\s/]*+id\s*+=\s*+(?P<quote>["'])?(?P<id>(?(quote).*?(?=(?P=quote))|\S*+)) )?""",
    _FLAGS,
)

_TAG_TYPE = pa.struct({"name": pa.string(), "id": pa.string()})
_OUTLINE_TYPE = pa.struct(
    {
        **dict.fromkeys(["ranks", "firsts", "sizes", "order"], pa.list_(pa.int32())),
        "divides": pa.list_(pa.bool_()),
        "rows": pa.list_(pa.list_(pa.int32())),
    }
)


class PageBatch:
    """A parsed batch of pages, exposing elements with an id and table rows. Script, style and comment text is ignored.

    The batch is stored as tokens, each a tag and the text that follows it. An element is identified by the
    index of its first token, and its text is the concatenation of its text nodes, each unescaped and stripped.
    """

    def __init__(self, sources: pa.Array):
        page_tokens = pc.split_pattern(_normalise_html(sources), "<")
        tokens = page_tokens.values.dictionary_encode()
        tag_text_pairs = pc.split_pattern(tokens.dictionary, ">", max_splits=1)
        names, ids = _map_distinct(
            pc.list_element(tag_text_pairs, 0), _parse_name_and_id, _TAG_TYPE
        ).flatten()
        outlines = _map_distinct(
            _join_by_offsets(names.take(tokens.indices), page_tokens.offsets, "<"),
            _build_outline,
            _OUTLINE_TYPE,
        )
        ranks, *token_fields, self._rows = outlines.flatten()

        self._page_starts = page_tokens.offsets.to_numpy()
        self._codes = tokens.indices.to_numpy()
        self._texts = pc.list_element(tag_text_pairs, 1)
        self._firsts, self._sizes, self._order, self._divides = (
            np.asarray(field.values) for field in token_fields
        )
        ranks = ranks.values.fill_null(-1).to_numpy()
        elements_with_id = np.flatnonzero(
            (ranks >= 0) & np.asarray(ids.is_valid())[self._codes]
        )
        self._id_pages = (
            np.searchsorted(self._page_starts, elements_with_id, side="right") - 1
        )
        self._identified = elements_with_id[
            np.argsort(
                self._page_starts[self._id_pages] + ranks[elements_with_id],
                kind="stable",
            )
        ]
        self._ids = ids.take(self._codes[self._identified])
        self._is_code = pc.is_in(names, pa.array(_CODE_TAGS)).take(
            self._codes[self._identified]
        )

    def ids(self) -> pa.Array:
        """Return each page's non-empty element ids, lowercased and in document order."""
        return pa.ListArray.from_arrays(
            np.searchsorted(self._id_pages, np.arange(len(self._page_starts))),
            self._ids,
        )

    def label_texts(self, label: str) -> pa.Array:
        """Return, per page, the text of the first element whose id contains ``label``, or an empty string if none does."""
        matches = np.flatnonzero(
            pc.and_not(pc.match_substring(self._ids, label.lower()), self._is_code)
        )
        page_indices, first_matches = np.unique(
            self._id_pages[matches], return_index=True
        )
        # Default to the placeholder comment that starts every page, which contains no text.
        elements = self._page_starts[:-1].copy()
        elements[page_indices] = self._identified[matches[first_matches]]
        return self._texts_of(elements, self._page_starts[:-1])

    def rows(self) -> pa.Array:
        """Return each page's table rows as lists of cell text, including the cells of nested tables."""
        rows = self._rows.values
        page_starts = np.repeat(
            self._page_starts[:-1], np.diff(rows.offsets.take(self._rows.offsets))
        )
        cell_texts = self._texts_of(rows.values.to_numpy() + page_starts, page_starts)
        return pa.ListArray.from_arrays(
            self._rows.offsets, pa.ListArray.from_arrays(rows.offsets, cell_texts)
        )

    def _texts_of(self, elements: np.ndarray, page_starts: np.ndarray) -> pa.Array:
        sizes = self._sizes[elements]
        offsets = np.append(0, np.cumsum(sizes))
        order_indices = np.repeat(
            page_starts + self._firsts[elements] - offsets[:-1], sizes
        ) + np.arange(offsets[-1])
        token_indices = self._order[order_indices] + np.repeat(page_starts, sizes)
        node_offsets = np.append(
            np.flatnonzero(self._divides[token_indices]), len(token_indices)
        )
        text_nodes = _join_by_offsets(
            self._texts.take(self._codes[token_indices]), node_offsets
        )
        return _join_by_offsets(
            _map_distinct(text_nodes, _clean_text, pa.string()),
            np.searchsorted(node_offsets, offsets),
        )


def _map_distinct(
    values: pa.Array, func: Callable[[str], Any], result_type: pa.DataType
) -> pa.Array:
    encoded = values.dictionary_encode()
    return pa.array(
        map(func, encoded.dictionary.to_numpy(zero_copy_only=False)), result_type
    ).take(encoded.indices)


def _join_by_offsets(
    values: pa.Array, offsets: pa.Array | np.ndarray, separator: str = ""
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)


def _normalise_html(sources: pa.Array) -> pa.Array:
    """Rewrite each page as ``!>text<tag>text<tag>text``, where every "<" starts a tag that ends at the next ">"."""
    stripped = pc.replace_substring_regex(sources, _NON_RENDERED_PATTERN, "<!>")
    stripped = pc.replace_substring_regex(
        stripped, "<title>([^<]*)</title>", r"<!>\1<!>"
    )
    is_plain = pc.and_not(
        pc.match_substring_regex(stripped, _PLAIN_PAGE),
        pc.match_substring_regex(stripped, f"(?i)<(?:{_RAW_TAGS})"),
    )
    needs_fallback = pc.invert(is_plain)
    rewritten = _map_distinct(
        sources.filter(needs_fallback),
        lambda source: _MARKUP.sub(_normalise_markup_match, source),
        pa.string(),
    )
    return pc.binary_join_element_wise(
        "!>", pc.replace_with_mask(stripped, needs_fallback, rewritten), ""
    )


def _normalise_markup_match(found: re.Match) -> str:
    tag, raw_tag, content, non_rendered = found.groups("")
    if not tag:
        return "<!>" if non_rendered else "&lt;"
    text = (
        content.replace("<", "&lt;") if raw_tag.lower() in ("title", "textarea") else ""
    )
    return f"<{tag.replace('<', '&lt;').replace('>', '&gt;')}>{text}"


def _parse_name_and_id(tag: str) -> tuple[str, str | None]:
    match = _NAME_AND_FIRST_ID.match(tag)
    return match["name"].lower(), unescape(match["id"]).lower() if match["id"] else None


def _build_outline(names: str) -> tuple[list, ...]:
    outline = Outline(names.split("<"))
    return (
        outline.ranks,
        outline.firsts,
        outline.sizes,
        outline.order,
        outline.divides,
        outline.rows,
    )


def _clean_text(text: str) -> str:
    return unescape(text.replace("\r\n", "\n").replace("\r", "\n")).strip(WHITE_SPACE)
