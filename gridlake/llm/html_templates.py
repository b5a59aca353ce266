"""Main-text extraction by equivalence-class template deduction (Arasu and Garcia-Molina, 2003).

1. A token's occurrence vector holds its count on each page of a host. Frequent tokens with equal
   vectors form an equivalence class, meaning the same part of a template generated them.
2. A class is valid if its tokens appear in a consistent order and every occurrence is nested in a
   slot of the same parent class. The hierarchy of valid classes forms the host's template.
3. Text that belongs to a class is boilerplate. All other text fills the template's slots, and the
   slots inside the element containing most of that text make up the article.

Each vector is reduced to a sum of hashes using map-side aggregation, and pages are validated
individually. A host's pages are therefore never collected into one task, however many there are.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlake.llm.batches import iter_values, slice_batches, to_utf8_bytes
from gridlake.llm.html_pages import ROOT, PageParser, find_main_region
from gridlake.llm.relational import join_lookup, join_salted
from gridlake.runtime.storage import materialize, stored_result
from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_HTML_BYTES_PER_BATCH = 2**21
_BYTES_PER_TOKEN = 64
# Minimum fraction of a class's pages that must agree on its token order, parent and slot.
_MIN_AGREEMENT = 0.9
# A few articles can share a line by chance, so text whose parent element is not in the same class
# must appear on more pages to count as template text.
_MIN_PAGES_FOR_SLOT_TEXT = 5

_SKELETON_SCHEMA = """host string, page bigint, sequence array<bigint>,
    tokens array<struct<token: bigint, parent: bigint, tag: string, count: int, weight: bigint>>"""


def extract_main_text(
    pages: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Extract the article from each row of `page_id`, `url` and `html`, returning `page_id`, `url` and `text`.

    Removes markup, scripts, template text and boilerplate elements such as menus, ads and comments.
    Character references are decoded, whitespace within a block is collapsed, and blocks are separated
    by a blank line. `templates_df` is the output of `deduce_templates`, computed from `pages` by default.

    Returns one row per input row, including duplicates. Null html yields empty text. Pages with no host,
    or whose host has no template, fall back to single-page heuristics. Other columns are ignored.
    """
    rules_df = materialize(
        _build_extraction_rules(
            deduce_templates(pages) if templates_df is None else templates_df
        )
    )
    joined_df = _join_hosts(_with_host(pages), rules_df, "fixed", "left").select(
        "page_id", "url", "html", "region", "fixed"
    )

    def extract_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = PageParser()
        for batch in slice_batches(batches, "html", _HTML_BYTES_PER_BATCH):
            texts = [
                parser.read(html).main_text(region or ROOT, set(template_tokens or ()))
                for html, region, template_tokens in zip(
                    iter_values(batch["html"]),
                    iter_values(batch["region"]),
                    iter_values(batch["fixed"]),
                )
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    return joined_df.mapInArrow(
        extract_text, StructType(joined_df.schema.fields[:2]).add("text", "string")
    )


@stored_result
def deduce_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Find each host's valid equivalence classes that occur on at least `min_pages` and `min_share` of its pages.

    Returns `host`, `class`, the enclosing `parent` class and `slot`, `pages`, `occurrences`, and
    `members` (the class's start tags and text blocks, each with the weight of its direct text).
    `min_share` limits a template's size to a multiple of the host's average page size.
    """
    skeletons_df = materialize(
        _extract_skeletons(_with_host(pages).where("host != ''"))
    )
    classes_df = materialize(_find_frequent_classes(skeletons_df, min_pages, min_share))
    return classes_df.join(
        _infer_class_nesting(skeletons_df, classes_df), ["host", "class"]
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(
        F.regexp_extract("url", r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )
    return pages.select(
        "page_id",
        "url",
        to_utf8_bytes("html").alias("html"),
        host.alias("host"),
        F.xxhash64("page_id", "url").alias("page"),
    )


def _join_hosts(
    pages: DataFrame, hosts_df: DataFrame, tokens_col: str, how: str = "inner"
) -> DataFrame:
    size_bytes = (
        hosts_df.agg(
            F.sum((F.size(tokens_col) + 1) * _BYTES_PER_TOKEN + F.octet_length("host"))
        ).first()[0]
        or 0
    )
    return join_lookup(pages, hosts_df, size_bytes, ["host"], "page", how)


def _extract_skeletons(pages: DataFrame) -> DataFrame:
    """Reduce each page to its token `sequence` and the counts of its distinct start tag and text tokens."""
    schema = StructType.fromDDL(_SKELETON_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = PageParser()
        for batch in slice_batches(batches, "html", _HTML_BYTES_PER_BATCH):
            sequences, token_stats = [], []
            for page in map(parser.read, iter_values(batch["html"])):
                counts, weights = Counter(page.tokens), defaultdict(int)
                nodes = {
                    element.token: (element.parent.token, element.tag)
                    for element in page.elements[1:]
                }
                nodes[ROOT] = (None, "")
                for block in page.blocks:
                    nodes[block.token] = (block.element.token, None)
                    weights[block.token] += (weight := block.weight)
                    weights[block.element.token] += weight
                sequences.append(page.tokens)
                token_stats.append(
                    [
                        (token, *node, counts[token], weights[token])
                        for token, node in nodes.items()
                    ]
                )
            yield pa.record_batch(
                [batch["host"], batch["page"], sequences, token_stats],
                schema=arrow_schema,
            )

    return pages.select("host", "page", "html").mapInArrow(parse_pages, schema)


def _find_frequent_classes(
    skeletons_df: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Group frequent tokens by occurrence vector. Drop text-only classes, which are quoted content, not template."""
    vectors_df = (
        skeletons_df.select("host", "page", F.inline("tokens"))
        .groupBy("host", "token", "parent", "tag")
        .agg(
            F.count("*").alias("pages"),
            F.sum("count").alias("occurrences"),
            F.sum("weight").alias("weight"),
            F.xxhash64(
                F.bit_xor(F.xxhash64("page", "count")), F.sum(F.hash("page", "count"))
            ).alias("class"),
        )
        .where(F.col("pages") >= min_pages)
    )
    return (
        join_salted(
            materialize(vectors_df),
            skeletons_df.groupBy("host").count(),
            ["host"],
            "token",
        )
        .where(F.col("pages") >= min_share * F.col("count"))
        .groupBy("host", "class", "pages", "occurrences")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("token", "parent", "tag", "weight"))
            ).alias("members")
        )
        .where("exists(members, member -> member.tag IS NOT NULL)")
    )


def _infer_class_nesting(skeletons_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Return the `parent` and `slot` of each class whose pages agree on its token order and position."""
    class_lookup_df = (
        classes_df.select("host", "class", F.inline("members"))
        .selectExpr(
            "host",
            "class",
            "explode(if(tag IS NULL, array(token), array(token, token + 1))) AS token",
        )
        .groupBy("host")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("token", "class"))).alias(
                "class_of"
            )
        )
    )
    schema = StructType.fromDDL(
        "host string, class bigint, order bigint, parent bigint, slot int, votes bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def count_layout_votes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, lookup_by_host = Counter(), {}
            for i, (host, sequence) in enumerate(
                zip(iter_values(batch["host"]), batch["sequence"])
            ):
                if host not in lookup_by_host:
                    lookup_by_host[host] = dict(batch["class_of"][i].as_py())
                votes.update(
                    (host, *layout)
                    for layout in iter_class_layouts(
                        sequence.values.to_numpy().tolist(), lookup_by_host[host]
                    )
                )
            rows = [
                dict(zip(arrow_schema.names, (*layout, count)))
                for layout, count in votes.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        _join_hosts(skeletons_df, materialize(class_lookup_df), "class_of")
        .select("host", "sequence", "class_of")
        .mapInArrow(count_layout_votes, schema)
        .groupBy("host", "class", "order", "parent", "slot")
        .agg(F.sum("votes").alias("votes"))
        .withColumn("cast", F.sum("votes").over(Window.partitionBy("host", "class")))
        .where(
            F.col("order").isNotNull()
            & (F.col("votes") >= _MIN_AGREEMENT * F.col("cast"))
        )
        .select("host", "class", "parent", "slot")
    )


def iter_class_layouts(
    tokens: Sequence[int], class_by_token: Mapping[int, int]
) -> Iterator[tuple]:
    """Yield (class id, token order hash, parent class, first slot in the parent) for each class on a page.

    The last three are None if the class's occurrences differ in token order or parent class, or if an
    occurrence spans a token of the parent class.
    """
    tokens = [token for token in tokens if token in class_by_token]
    # Ignore tags that directly wrap another class's text (e.g. a notice in an extra paragraph), as their role differs.
    wrapped_indices = {
        i
        for i, (start, text, end) in enumerate(zip(tokens, tokens[1:], tokens[2:]), 1)
        if end == start + 1 and class_by_token[start] != class_by_token[text]
    }
    tokens = [
        token
        for i, token in enumerate(tokens)
        if i - 1 not in wrapped_indices and i + 1 not in wrapped_indices
    ]
    tokens_by_class = defaultdict(list)
    for token in tokens:
        tokens_by_class[class_by_token[token]].append(token)
    orders = {
        class_id: sequence[: len(set(sequence))]
        for class_id, sequence in tokens_by_class.items()
    }
    orders = {
        class_id: order
        for class_id, order in orders.items()
        if order * (len(tokens_by_class[class_id]) // len(order))
        == tokens_by_class[class_id]
    }
    token_positions = {
        token: (class_id, position, len(order))
        for class_id, order in orders.items()
        for position, token in enumerate(order, 1)
    }

    parent_slots, open_classes = defaultdict(set), {}
    for class_id, position, class_size in filter(
        None, map(token_positions.get, tokens)
    ):
        if position == 1:
            parent_slots[class_id].add(next(reversed(open_classes.items()), (None, 0)))
        elif class_id not in open_classes:
            continue
        open_classes[class_id] = position
        while next(reversed(open_classes)) != class_id:
            orders.pop(open_classes.popitem()[0], None)
        if position == class_size:
            del open_classes[class_id]
    for class_id in tokens_by_class:
        is_valid = (
            class_id in orders
            and len({parent for parent, _ in parent_slots[class_id]}) == 1
        )
        yield (
            (class_id, hash(tuple(orders[class_id])), *min(parent_slots[class_id]))
            if is_valid
            else (class_id, None, None, None)
        )


def _build_extraction_rules(templates_df: DataFrame) -> DataFrame:
    """Return each host's article element (`region`) and template text tokens (`fixed`)."""

    @F.arrow_udf("bigint")
    def find_region_udf(templates: pa.Array) -> pa.Array:
        return pa.array(map(_find_article_region, iter_values(templates)), pa.int64())

    members_df = templates_df.selectExpr(
        "host", "pages", "occurrences", "members.token AS classmates", "inline(members)"
    )
    is_template = F.array_contains("classmates", F.col("parent")) | (
        F.col("pages") >= _MIN_PAGES_FOR_SLOT_TEXT
    )
    return (
        members_df.groupBy("host")
        .agg(
            F.collect_list(
                F.struct("token", "parent", "tag", "weight", "occurrences")
            ).alias("template"),
            F.collect_list(
                F.when(F.col("tag").isNull() & is_template, F.col("token"))
            ).alias("fixed"),
        )
        .select(
            "host", find_region_udf(F.sort_array("template")).alias("region"), "fixed"
        )
    )


def _find_article_region(template: list[dict]) -> int:
    elements = {
        member["token"]: member for member in template if member["tag"] is not None
    }
    weights = Counter({token: element["weight"] for token, element in elements.items()})
    for member in template:
        if member["tag"] is None:
            weights[member["parent"]] -= member["weight"]
    tree = {
        token: (element["parent"], element["tag"])
        for token, element in elements.items()
        if token != ROOT
    }
    occurrences = Counter(
        {token: element["occurrences"] for token, element in elements.items()}
    )
    repeated_tokens = {
        token
        for token, (parent, _) in tree.items()
        if occurrences[token] > occurrences[parent]
    }
    return find_main_region(tree, weights, repeated_tokens)
