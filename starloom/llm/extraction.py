"""Main text extraction from web pages using per-host wrapper induction."""

import itertools
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.groups import store
from starloom.llm.html_tokens import BOILERPLATE_MARKER, LINKS, Page, tokenize
from starloom.llm.main_content import select_article_blocks
from starloom.llm.text import map_blocks
from starloom.llm.wrappers import (
    GROUP,
    MAX_TRACKED_DIGESTS,
    Evidence,
    Term,
    build_expression,
    generalize,
    serialize_wrapper,
    deserialize_wrapper,
)
from starloom.operators.skew import LookupTable, join_lookup

_PARTIAL_WRAPPER_SCHEMA = (
    "host string, part bigint, is_full boolean, patterns array<bigint>, wrapper binary"
)
_WRAPPER_SCHEMA = "host string, patterns array<bigint>, wrapper binary"
_SLOT_SCHEMA = (
    "host string, wrapper_id bigint, path bigint, "
    "n_pages bigint, n_chars bigint, texts array<bigint>, pages array<bigint>"
)

# Partial wrappers per host at each tree aggregation level, so no task sees all of a host's pages.
_PARTS_PER_LEVEL = (1024, 32, 1)

_BLOCK_BYTES = 16 * 1024 * 1024
_WRAPPERS_PER_BATCH = 256
_MAX_PATTERNS_PER_WRAPPER = 100_000


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract each page's article text, dropping menus, ads, comments and markup.

    ``pages`` must have ``page_id``, ``url`` and ``html``. The result has ``page_id``, ``url`` and
    ``text``, with blocks in page order and separated by blank lines. Pass ``wrappers`` to reuse
    those of an earlier crawl; otherwise they are inferred from all the pages. Each page uses the
    wrapper that covers its pattern, falling back to its host's wrapper with the most patterns.
    Parts that the wrapper does not cover are scored from the page alone, so no page is skipped.

    Null, empty or contentless HTML yields an empty text. Pages without a parsable URL are grouped
    under one host. Every input row produces an output row regardless of its id, and duplicate pages
    count as one page during inference.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages)
    joined = _join_wrappers(_with_host(pages), wrappers)
    return map_blocks(
        joined, _extract_articles, "page_id bigint, url string, text string", "html"
    )


def infer_wrappers(pages: DataFrame, max_terms: int = 2_000) -> DataFrame:
    """Infer wrappers and return ``host``, the serialized ``wrapper`` and the ``patterns`` it covers.

    Use ``wrappers.deserialize_wrapper`` to decode the ``wrapper`` column.

    Pages with the same pattern are pre-aggregated before the shuffle. Patterns are then aligned in
    hash order, so the result does not depend on the partitioning. If a pattern would grow a wrapper
    beyond ``max_terms``, the host gets an additional wrapper. A host's wrappers share evidence for
    slots with the same path, so boilerplate is recognized whichever wrapper handles the page.
    """
    partials = map_blocks(
        _with_host(pages),
        _aggregate_patterns,
        _PARTIAL_WRAPPER_SCHEMA,
        "html",
        _BLOCK_BYTES,
    )
    for n_parts in _PARTS_PER_LEVEL:
        bucket = F.when(F.col("is_full"), _wrapper_id()).otherwise(
            F.col("part") % n_parts
        )
        partitioned = partials.withColumn("into", bucket).repartition("host", "into")
        ordered = partitioned.sortWithinPartitions("host", "into", "is_full", "part")
        partials = ordered.mapInArrow(
            partial(_merge_partial_wrappers, max_terms), _PARTIAL_WRAPPER_SCHEMA
        )
    partials = store(partials.drop("part"))
    wrappers = partials.drop("is_full")
    full_wrappers = partials.where("is_full")
    if full_wrappers.isEmpty():
        return wrappers
    multi_wrapper_hosts = LookupTable(full_wrappers.select("host").distinct(), "host")
    merged = _merge_host_evidence(multi_wrapper_hosts.join(wrappers, "left_semi"))
    return store(multi_wrapper_hosts.join(wrappers, "left_anti").unionByName(merged))


def _wrapper_id() -> Column:
    """Identify a wrapper by its first pattern, as each of a host's patterns has only one wrapper."""
    return F.col("patterns")[0]


def _merge_host_evidence(wrappers: DataFrame) -> DataFrame:
    """Replace each slot's evidence with the aggregate of all slots with the same host and path."""

    def explode_slots(block: pa.RecordBatch) -> Iterable:
        rows = [
            (row["host"], row["wrapper_id"], path, *evidence)
            for row in block.to_pylist()
            for path, evidence in _iter_slot_evidence(
                deserialize_wrapper(row["wrapper"])
            )
        ]
        return zip(*rows) if rows else [[]] * (3 + len(Evidence._fields))

    def update_evidence(block: pa.RecordBatch) -> tuple:
        updated = []
        for serialized, slots in zip(block["wrapper"], block["slots"]):
            wrapper = deserialize_wrapper(serialized.as_py())
            by_path = {
                slot.pop("path"): Evidence(**slot) for slot in slots.as_py() or ()
            }
            updated.append(
                serialize_wrapper(
                    _fill_slots(
                        wrapper,
                        (by_path[path] for path, _ in _iter_slot_evidence(wrapper)),
                    )
                )
            )
        return block["host"], block["patterns"], updated

    def collect_smallest_digests(name: str) -> Column:
        digests = F.sort_array(F.array_distinct(F.flatten(F.collect_list(name))))
        return F.slice(digests, 1, MAX_TRACKED_DIGESTS).alias(name)

    keys = ["host", "wrapper_id"]
    keyed_wrappers = wrappers.withColumn("wrapper_id", _wrapper_id())
    slots = store(
        map_blocks(
            keyed_wrappers.drop("patterns"), explode_slots, _SLOT_SCHEMA, "wrapper"
        )
    )
    sums = [F.sum(name).alias(name) for name in ("n_pages", "n_chars")]
    path_evidence = slots.groupBy("host", "path").agg(
        *sums, collect_smallest_digests("texts"), collect_smallest_digests("pages")
    )
    grouped_slots = join_lookup(
        slots.select(*keys, "path"), path_evidence, "host", "path"
    ).groupBy(*keys)
    wrapper_slots = grouped_slots.agg(
        F.collect_list(F.struct("path", *Evidence._fields)).alias("slots")
    )
    joined = keyed_wrappers.join(wrapper_slots.hint("merge"), keys, "left")
    return map_blocks(joined, update_evidence, _WRAPPER_SCHEMA, "wrapper")


def _iter_slot_evidence(term: Term, path: int = 0) -> Iterator[tuple[int, Evidence]]:
    """Yield ``(path, evidence)`` for each slot, where ``path`` hashes the labels leading to it.

    Siblings with the same label are numbered. Groups are flattened, since they do not correspond to
    page elements.
    """

    def iter_children(parent: Term) -> Iterator[Term]:
        for child in parent.body:
            yield from (
                iter_children(child) if child.label.startswith(GROUP) else [child]
            )

    if term.is_slot:
        yield path, term.evidence
    label_counts = Counter()
    for child in iter_children(term):
        label_counts[child.label] += 1
        yield from _iter_slot_evidence(
            child, _hash_text(f"{path} {label_counts[child.label]} {child.label}")
        )


def _join_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each page to its ``wrapper``, parsing the page only if its host has several wrappers."""

    def with_pattern(block: pa.RecordBatch) -> tuple:
        digests = [
            _hash_text(expression.pattern()) for _, _, expression in _parse_pages(block)
        ]
        return *block.columns, digests

    keyed_wrappers = wrappers.withColumn("wrapper_id", _wrapper_id())
    fallback_id = F.max_by(
        "wrapper_id", F.struct(F.size("patterns"), "wrapper_id")
    ).alias("widest")
    hosts = keyed_wrappers.groupBy("host").agg(
        fallback_id, F.count("*").alias("n_wrappers")
    )
    multi_wrapper_hosts = LookupTable(
        hosts.where("n_wrappers > 1").drop("n_wrappers"), "host"
    )
    if multi_wrapper_hosts.n_rows == 0:
        return join_lookup(
            pages, wrappers.select("host", "wrapper"), "host", how="left"
        )

    single_wrappers = multi_wrapper_hosts.join(
        wrappers.select("host", "wrapper"), "left_anti"
    )
    joined_by_host = join_lookup(
        multi_wrapper_hosts.join(pages, "left_anti"),
        single_wrappers,
        "host",
        how="left",
    )
    multi_wrapper_pages = multi_wrapper_hosts.join(pages)
    schema = f"{multi_wrapper_pages.schema.toNullable().toDDL()}, pattern bigint"
    parsed = store(map_blocks(multi_wrapper_pages, with_pattern, schema, "html"))
    multi_wrappers = multi_wrapper_hosts.join(keyed_wrappers, "left_semi")
    routes = multi_wrappers.select(
        "host", "wrapper_id", F.explode("patterns").alias("pattern")
    )
    routed = join_lookup(parsed, routes, "host", "pattern", how="left")
    assigned = routed.withColumn("wrapper_id", F.coalesce("wrapper_id", "widest"))
    joined_by_pattern = join_lookup(
        assigned, multi_wrappers.drop("patterns"), "host", "wrapper_id"
    )
    return joined_by_host.unionByName(joined_by_pattern.select(joined_by_host.columns))


def _with_host(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    host = F.regexp_extract(
        F.lower(url), r"^\s*(?:[a-z][\w+.-]*://|//)?(?:[^/@]*@)?([^/:?#]*)", 1
    )
    return pages.select(
        F.col("page_id").cast("bigint"),
        url,
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"),
    )


def _parse_pages(block: pa.RecordBatch) -> Iterator[tuple[str, Page, Term]]:
    """Yield the host, tokenized page and expression for each row.

    Expressions are cached because pages from one site often have the same tokens.
    """
    expression_cache = {}
    for host, markup in zip(block["host"].to_pylist(), block["html"]):
        page = tokenize(markup.as_py().decode(errors="replace"))
        if page.tokens not in expression_cache:
            expression_cache[page.tokens] = build_expression(page.tokens)
        yield host, page, expression_cache[page.tokens]


def _collect_page_evidence(page: Page, expression: Term) -> dict[int, Evidence]:
    """Return one page's evidence per slot, keyed by the slot's first block index, in page order.

    A page is fingerprinted by its non-boilerplate prose, so copies that differ only in their ads
    count as the same page.
    """

    def get_text(term: Term) -> str:
        return "".join([page.blocks[index] for index in term.blocks])

    def get_prose(term: Term) -> str:
        child_texts = (
            get_prose(t)
            for t in term.body
            if not t.label.startswith((BOILERPLATE_MARKER, LINKS))
        )
        return "".join(child_texts) if term.body else get_text(term)

    page_digest = zlib.crc32((get_prose(expression) or "".join(page.blocks)).encode())
    texts = {
        term.blocks[0]: get_text(term) for term in expression.walk() if term.blocks
    }
    return {
        i: Evidence(1, len(t), [zlib.crc32(t.encode())], [page_digest])
        for i, t in texts.items()
    }


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _fill_slots(term: Term, slot_evidence: Iterator[Evidence]) -> Term:
    body = tuple([_fill_slots(child, slot_evidence) for child in term.body])
    return term._replace(
        body=body, evidence=next(slot_evidence) if term.is_slot else None, blocks=()
    )


def _aggregate_patterns(block: pa.RecordBatch) -> Iterable:
    expressions = {}
    evidence_by_pattern = defaultdict(list)
    for host, page, expression in _parse_pages(block):
        digest = _hash_text(expression.pattern())
        expressions[digest] = expression
        evidence_by_pattern[host, digest].append(
            _collect_page_evidence(page, expression).values()
        )
    rows = []
    for (host, digest), page_evidence in evidence_by_pattern.items():
        wrapper = _fill_slots(
            expressions[digest], map(Evidence.pooled, zip(*page_evidence))
        )
        rows.append((host, digest, False, [digest], serialize_wrapper(wrapper)))
    return zip(*rows)


def _merge_partial_wrappers(
    max_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Incrementally merge sorted partial wrappers for each host and ``into`` bucket.

    If a merge would exceed the size limits, the larger of the two wrappers is emitted as full and
    excluded from further merges.
    """

    def count_terms(wrapper: Term) -> int:
        return sum(1 for _ in wrapper.walk())

    def merge_group(
        host: str, bucket: int, is_full: bool, rows: Iterator[dict]
    ) -> Iterator[tuple]:
        if is_full:
            yield from (
                (host, bucket, True, row["patterns"], row["wrapper"]) for row in rows
            )
            return
        wrapper, patterns = None, []
        for new_patterns, pattern_rows in itertools.groupby(
            rows, itemgetter("patterns")
        ):
            incoming = reduce(
                generalize,
                (deserialize_wrapper(row["wrapper"]) for row in pattern_rows),
            )
            merged = generalize(wrapper, incoming) if wrapper else incoming
            within_limits = (
                count_terms(merged) <= max_terms
                and len(patterns) < _MAX_PATTERNS_PER_WRAPPER
            )
            if within_limits or not wrapper:
                wrapper = merged
                patterns += new_patterns
            elif count_terms(incoming) > count_terms(wrapper):
                yield host, bucket, True, new_patterns, serialize_wrapper(incoming)
            else:
                yield host, bucket, True, patterns, serialize_wrapper(wrapper)
                wrapper, patterns = incoming, list(new_patterns)
        yield host, bucket, False, patterns, serialize_wrapper(wrapper)

    rows = (row for batch in batches for row in batch.to_pylist())
    groups = itertools.groupby(rows, itemgetter("host", "into", "is_full"))
    columns = ("host", "part", "is_full", "patterns", "wrapper")
    wrappers = (
        dict(zip(columns, row))
        for key, group in groups
        for row in merge_group(*key, group)
    )
    while chunk := list(itertools.islice(wrappers, _WRAPPERS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _extract_articles(block: pa.RecordBatch) -> tuple:
    """Extract article texts, caching the selection by host and tokens if all slots have evidence."""
    texts, selection_cache = [], {}
    for (host, page, expression), serialized in zip(
        _parse_pages(block), block["wrapper"]
    ):
        if (block_indices := selection_cache.get((host, page.tokens))) is None:
            wrapper = (
                deserialize_wrapper(serialized.as_py())
                if serialized.is_valid
                else build_expression(())
            )
            matched = generalize(wrapper, expression)
            all_slots_known = all(
                term.evidence for term in matched.walk() if term.blocks
            )
            block_indices = select_article_blocks(
                matched,
                {} if all_slots_known else _collect_page_evidence(page, expression),
            )
            if all_slots_known:
                selection_cache[host, page.tokens] = block_indices
        texts.append("\n\n".join([page.blocks[index] for index in block_indices]))
    return block["page_id"], block["url"], texts
