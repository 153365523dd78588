"""HTML tree construction: map text segments to elements using only a page's sequence of tag names.

This is the only step that cannot run in SQL or Arrow, because it depends on the stack of open
elements: tables nest, end tags are omitted and pages are truncated. It follows the HTML standard,
except that a formatting element such as ``<b>`` is not reopened after being closed early. Nesting
depth is unlimited, and the running time is linear in the number of tags.
"""

from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass, field
from operator import attrgetter

# Element categories, based on the HTML standard. "!" represents a comment.
_VOID = frozenset(
    "! area base br col embed hr img input link meta param source track wbr".split()
)
_CELLS = frozenset(("td", "th"))
_SECTIONS = frozenset(("tbody", "thead", "tfoot"))
_TABLE_PARTS = _CELLS | _SECTIONS | {"tr", "caption", "colgroup"}
_ROW_PARENTS = _SECTIONS | {"table"}
_CELL_PARENTS = _ROW_PARENTS | {"tr"}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_BLOCKS = _HEADINGS | frozenset(
    "address article aside blockquote center dd details div dl dt fieldset figure footer form header hr li "
    "main nav ol p pre section table ul".split()
)
_TERMS = frozenset(("dd", "dt"))
# Scope boundaries stop their ancestors from being closed by non-table tags, inline end tags and new items, respectively.
_SCOPE = _CELLS | {"table", "caption"}
_INLINE_SCOPE = _SCOPE | _BLOCKS
_ITEM_SCOPE = _INLINE_SCOPE - {"address", "div", "p"}
_OPTION_SCOPE = _SCOPE | {"select"}
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that apply.
_IMPLIED_END_TAGS = {
    "li": ("li", _ITEM_SCOPE),
    "dd": (_TERMS, _ITEM_SCOPE),
    "dt": (_TERMS, _ITEM_SCOPE),
    "option": ("option", _OPTION_SCOPE),
    "table": ("table", _SCOPE),
}
_TRACKED_TAG_GROUPS = (
    _HEADINGS,
    _TERMS,
    _SCOPE,
    _INLINE_SCOPE,
    _ITEM_SCOPE,
    _OPTION_SCOPE,
)
_KINDS_BY_TAG = {
    tag: [tag, *(kind for kind in _TRACKED_TAG_GROUPS if tag in kind)]
    for tag in frozenset.union(*_TRACKED_TAG_GROUPS)
}

Kind = str | frozenset[str]


@dataclass(slots=True, eq=False)
class _Element:
    """A tree node whose children are elements or text segments (stored as the index of the preceding tag).

    For a table, ``strays`` holds its foster-parented content.
    """

    tag: str
    parent: "_Element | None" = None
    position: int | None = None
    opened: int = 0
    children: list = field(default_factory=list)
    strays: "_Element | None" = None
    is_open: bool = True


class Outline:
    """The document structure built from a list of lowercase tag names such as ``["table", "tr", "td", "/table"]``.

    Each tag is followed by a text segment that shares its index. ``order`` lists the segments in document order,
    and ``divides`` flags the tags that end the preceding text node (all except ignored tags).
    ``ranks[i]`` is the document-order rank of the element opened by tag ``i``, or None if it opens none. That
    element contains ``sizes[i]`` segments, starting at index ``firsts[i]`` of ``order``. ``rows`` lists, for each
    table row, the start tag indices of all its cells, including nested ones.
    """

    def __init__(self, tags: list[str]):
        self._root = _Element("")
        self._stack, self._opened = [self._root], 0
        self._open_by_kind: dict[Kind, list[_Element]] = defaultdict(list)
        self.divides: list[bool] = []
        non_rendered, template_depth = [], 0
        for position, tag in enumerate(tags):
            if template_depth or tag == "template":
                template_depth += (tag == "template") - (tag == "/template")
                self.divides.append(True)
            else:
                self.divides.append(
                    self._end(tag[1:]) if tag[0] == "/" else self._start(tag, position)
                )
            (
                non_rendered if template_depth else self._place_for_content().children
            ).append(position)
        self._number(len(tags))
        self.order += non_rendered

    def _start(self, tag: str, position: int) -> bool:
        if tag in _TABLE_PARTS:
            if self._nearest("table") is self._root:
                return False
            self._make_room_in_table(tag)
        elif tag in ("html", "body", "form") and self._nearest(tag) is not self._root:
            return False
        elif tag == "a":
            self._end(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCKS:
            self._close_nearest("p", _SCOPE)
        self._open(tag, position)
        return True

    def _make_room_in_table(self, tag: str) -> None:
        """Close elements in the innermost table that cannot contain ``tag``, then open any implied ``tbody`` or ``tr``."""
        valid_parents = (
            _CELL_PARENTS
            if tag in _CELLS
            else _ROW_PARENTS if tag == "tr" else ("table",)
        )
        while self._stack[-1].tag not in valid_parents:
            self._close()
        if self._stack[-1].tag == "table" and "tbody" in valid_parents:
            self._open("tbody")
        if self._stack[-1].tag != "tr" and "tr" in valid_parents:
            self._open("tr")

    def _end(self, tag: str) -> bool:
        if tag in ("html", "body"):
            return False
        if self._stack[-1].tag == tag:
            self._close()
            return True
        if tag == "table" or tag in _TABLE_PARTS:
            return self._close_nearest(tag, "table")
        if tag == "form" or tag in _FORMATTING:
            return self._end_around_blocks(tag)
        if tag in _BLOCKS:
            return (
                self._close_nearest(_HEADINGS if tag in _HEADINGS else tag, _SCOPE)
                or tag == "p"
            )
        return self._close_nearest(tag, _INLINE_SCOPE) or tag == "br"

    def _end_around_blocks(self, tag: str) -> bool:
        """Close an element but leave the blocks inside it open. They are reparented unless the element is a form."""
        if (element := self._nearest(tag)).opened <= self._nearest(_SCOPE).opened:
            return False
        if self._nearest(_INLINE_SCOPE).opened < element.opened:
            return self._close_nearest(tag, _SCOPE)
        blocks = self._open_by_kind[_INLINE_SCOPE]
        first_nested_index = bisect(blocks, element.opened, key=attrgetter("opened"))
        element.is_open = False
        if tag == "form":
            del blocks[first_nested_index - 1]
            return self._stack[-1].tag == "p" and self._close_nearest("p", _SCOPE)
        ancestor = (block := blocks[first_nested_index]).parent
        element.parent.children.append(ancestor.children.pop())
        block.parent = element.parent
        while ancestor.opened > element.opened:
            ancestor.is_open, ancestor = False, ancestor.parent
        return True

    def _place_for_content(self) -> _Element:
        """Return the parent for new content. Table content outside any cell moves before the table (foster parenting)."""
        return (
            self._nearest("table").strays
            if self._stack[-1].tag in _CELL_PARENTS
            else self._stack[-1]
        )

    def _open(self, tag: str, position: int | None = None) -> None:
        parent, self._opened = (
            self._stack[-1] if tag in _TABLE_PARTS else self._place_for_content()
        ), self._opened + 1
        element = _Element(tag, parent, position, self._opened)
        if tag == "table":
            element.strays = _Element("")
            parent.children.append(element.strays)
        parent.children.append(element)
        if tag not in _VOID:
            self._stack.append(element)
            for kind in _KINDS_BY_TAG.get(tag) or (tag,):
                self._still_open(kind).append(element)

    def _still_open(self, kind: Kind) -> list[_Element]:
        """Return the elements of ``kind`` up to the innermost open one. Closed elements are pruned lazily here."""
        elements = self._open_by_kind[kind]
        while elements and not elements[-1].is_open:
            elements.pop()
        return elements

    def _nearest(self, kind: Kind) -> _Element:
        return elements[-1] if (elements := self._still_open(kind)) else self._root

    def _close_nearest(self, kind: Kind, scope: Kind) -> bool:
        if (
            element := self._nearest(kind)
        ) is self._root or element.opened < self._nearest(scope).opened:
            return False
        while element.is_open:
            self._close()
        return True

    def _close(self) -> None:
        self._stack[-1].is_open = False
        while not self._stack[-1].is_open:
            self._stack.pop()

    def _number(self, tag_count: int) -> None:
        """Index the completed tree in document order using an iterative depth-first traversal."""
        self.ranks: list[int | None] = [None] * tag_count
        self.firsts, self.sizes, self.order, self.rows = (
            [0] * tag_count,
            [0] * tag_count,
            [],
            [],
        )
        stack = [(self._root, iter(self._root.children))]
        open_rows = []
        rank = 0
        while stack:
            element, children = stack[-1]
            for child in children:
                if isinstance(child, int):
                    self.order.append(child)
                    continue
                if child.position is not None:
                    self.ranks[child.position], self.firsts[child.position], rank = (
                        rank,
                        len(self.order),
                        rank + 1,
                    )
                if child.tag == "tr":
                    open_rows.append([])
                    self.rows.append(open_rows[-1])
                for row in open_rows if child.tag in _CELLS else ():
                    row.append(child.position)
                stack.append((child, iter(child.children)))
                break
            else:
                stack.pop()
                if element.position is not None:
                    self.sizes[element.position] = (
                        len(self.order) - self.firsts[element.position]
                    )
                if element.tag == "tr":
                    open_rows.pop()
