"""Flattening captured pages into element rows (one Python pass per page).

`page_elements` parses each page once and emits one row per element matched by
a rule of the given specification: page_id, card_no (for rules scoped to a
repeated container such as a review card), field, priority (the rule's place
in its fallback list), pos (document order), anchor (the node matched by the
selector's first part, or the ancestor a rule asks for), text and attributes.
Every page also gets a `__page__` row and every container a `__card__` row, so
later aggregations see pages and cards without matches. A page without markup, or
one that fails to parse, gets an `__error__` row with the reason and the run goes on.

Everything after this pass is ordinary DataFrame work; select only needed
columns and filter pages before calling it, because predicates do not pass
through a Python stage.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..functions.selectors import PageTree, parse_selector

PAGE_MARK = "__page__"
CARD_MARK = "__card__"
ERROR_MARK = "__error__"
NO_MARKUP = "no_html"
# Elements are handed on once there are so many, or once so many characters were parsed:
# what a task holds doesn't grow with the number of its pages.
ROWS_AT_ONCE = 4096
MARKUP_AT_ONCE = 4_000_000


@dataclass(frozen=True)
class Rule:
    """One selector of a field's fallback list.

    scope='card' restricts matches to descendants of a container matched by the
    spec's card selector. first=True keeps only the first match per page or card.
    attrs lists attributes to keep (empty keeps none). ancestor, when set,
    reports the nearest ancestor matching it instead of the matched node.
    """
    field: str
    selector: str
    priority: int = 0
    scope: str = "page"
    attrs: tuple[str, ...] = ()
    text: bool = True
    first: bool = False
    ancestor: str | None = None


@dataclass(frozen=True)
class PageSpec:
    rules: tuple[Rule, ...]
    card_selector: str | None = None


ELEMENT_FIELDS = [
    T.StructField("page_id", T.LongType()),
    T.StructField("card_no", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("anchor", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
]

ELEMENT_ARROW = [
    pa.field("page_id", pa.int64()), pa.field("card_no", pa.int32()), pa.field("field", pa.string()),
    pa.field("priority", pa.int32()), pa.field("pos", pa.int32()), pa.field("anchor", pa.int32()),
    pa.field("text", pa.string()), pa.field("attrs", pa.map_(pa.string(), pa.string())),
]


def _extract_page(html: str, rules, card_chain):
    """Element tuples (card_no, field, priority, pos, anchor, text, attrs) of one page."""
    tree = PageTree(html)
    n = len(tree.tags)
    out = []
    card_of = [None] * n
    if card_chain is not None:
        card_no = 0
        card_pos = {}
        for i in range(n):
            if tree.match_chain(i, card_chain) is not None:
                card_no += 1
                card_pos[i] = card_no
                out.append((card_no, CARD_MARK, None, i, None, None, None))
        for i in range(n):
            p = tree.parent[i]
            card_of[i] = card_pos.get(p, card_of[p]) if p >= 0 else None
    for rule, chain, anc in rules:
        seen = set()
        for i in range(n):
            if rule.scope == "card":
                card = card_of[i]
                if card is None:
                    continue
            else:
                card = None
            if rule.first and card in seen:
                continue
            head = tree.match_chain(i, chain)
            if head is None:
                continue
            seen.add(card)
            node, anchor = i, (head if len(chain) > 1 else None)
            if anc is not None:
                a = tree.nearest_ancestor(i, anc)
                node, anchor = a, a
            text = tree.text(node) if (rule.text and node is not None) else None
            attrs = None
            if rule.attrs and node is not None:
                attrs = [(k, tree.attrs[node][k]) for k in rule.attrs if k in tree.attrs[node]]
            out.append((card, rule.field, rule.priority, i, anchor, text, attrs))
    return out


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(zip(*rows), schema)], schema=schema)


def _page_pass(spec: PageSpec, passthrough: list[str], schema: pa.Schema):
    rules = [(r, parse_selector(r.selector), parse_selector(r.ancestor) if r.ancestor else None) for r in spec.rules]
    card_chain = parse_selector(spec.card_selector) if spec.card_selector else None

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "html", *passthrough)]
            for at in range(batch.num_rows):
                page_id, html, *kept = (c[at].as_py() for c in columns)
                found = [(None, PAGE_MARK, None, -1, None, None, None)]
                if html is None or html.isspace() or not html:
                    found.append((None, ERROR_MARK, None, -1, None, NO_MARKUP, None))
                else:
                    try:
                        found += _extract_page(html, rules, card_chain)
                    except Exception as e:  # a malformed page must not stop the run
                        found.append((None, ERROR_MARK, None, -1, None, f"parse_error: {type(e).__name__}: {e}", None))
                rows += [(page_id, *element, *kept) for element in found]
                size += len(html or "")
                if len(rows) >= ROWS_AT_ONCE or size >= MARKUP_AT_ONCE:
                    yield _batch(rows, schema)
                    rows, size = [], 0
        if rows:
            yield _batch(rows, schema)

    return run


def page_elements(pages: DataFrame, spec: PageSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Element rows of `pages` (columns page_id, html and `keep`) for the given spec."""
    keep = tuple(c for c in keep if c not in ("page_id", "html"))
    src = pages.select("page_id", "html", *keep)
    # Parsing is CPU-bound Python; a page table in fewer files than there are cores is
    # spread out first. Larger inputs are parsed where they are read, without moving the
    # markup. Listing the files runs no part of the plan.
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if 0 < len(src.inputFiles()) < cores:
        src = src.repartition(cores)
    out_fields = ELEMENT_FIELDS + [src.schema[c] for c in keep]
    out_schema = T.StructType(out_fields)
    arrow_schema = pa.schema(ELEMENT_ARROW + [pa.field(c, _arrow_type(src.schema[c].dataType)) for c in keep])
    return src.mapInArrow(_page_pass(spec, list(keep), arrow_schema), out_schema)


def _arrow_type(t):
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(t, T.BooleanType):
        return pa.bool_()
    if isinstance(t, T.DoubleType):
        return pa.float64()
    return pa.string()
