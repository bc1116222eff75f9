"""Extract the main text of web pages by inferring a template for each of a host's layouts from all of its pages.

1. Tokenize each page into start tags, end tags and text nodes, each with its path from the root.
2. Group tokens that occur equally often on every page of a host into equivalence classes. Occurrence vectors
   are compared by an additive hash, so a host's pages never need to be collected into one task.
3. Split pages into layouts by the classes that define their structure. A path can have different roles in
   different layouts, so classes are inferred again within each layout until no layout splits further.
4. Validate each class: its tokens must appear in a consistent order and nest properly with other classes.
5. Combine a page's valid classes into its template. Drop the template text as boilerplate and extract the
   remaining slots in the region containing most of the layout's prose. Elements that the page itself marks
   as menus, ads or similar are always excluded.
"""

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lapsewatch.llm.html_pages import TokenKind, Page
from lapsewatch.llm.page_templates import (
    Template,
    TokenStats,
    find_violated_classes,
    compute_token_stats,
)
from lapsewatch.llm.words import make_text_udf
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import SkewAwareLookup
from lapsewatch.sources.datasets import OutputFolder

_TOKEN_STATS_FIELDS = (
    "token",
    "parent",
    "depth",
    "kind",
    "occurrences",
    "prose",
    "first_place",
)
_TOKEN_STATS_SCHEMA = (
    f"struct<{', '.join(f'{name}: long' for name in _TOKEN_STATS_FIELDS)}>"
)
_OUTLINE_SCHEMA = (
    f"tokens array<long>, uses array<{_TOKEN_STATS_SCHEMA}>, headings long"
)
_TOKEN_STATS_ARROW_TYPE = pa.struct({name: pa.int64() for name in _TOKEN_STATS_FIELDS})
_OUTLINE_ARROW_TYPE = pa.struct(
    {
        "tokens": pa.list_(pa.int64()),
        "uses": pa.list_(_TOKEN_STATS_ARROW_TYPE),
        "headings": pa.int64(),
    }
)
# Tolerate a few malformed pages so they do not invalidate a large host's template.
_MAX_VIOLATION_RATIO = 0.05


def extract_main_text(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each input row.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document order.
    Template tokens must appear on at least ``min_pages`` distinct pages of a host, regardless of its total page
    count. A page's template contains only that page's tokens, so its size does not grow with the host.

    Null html produces empty text. Pages whose url is null or has no host are processed individually. Duplicate
    rows are preserved, ids may be null, other columns are ignored, and an empty input returns no rows.
    """
    host = _extract_host(F.col("url"))
    pages = pages.select(
        "page_id", "url", "html", F.xxhash64(host, "html").alias("page")
    )
    outline = make_text_udf(_parse_outlines, _OUTLINE_SCHEMA)("html").alias("outline")
    pages_with_host = pages.filter((host != "") & F.col("html").isNotNull())
    outlines = pages_with_host.select(
        F.xxhash64(host).alias("layout"), "page", outline
    ).dropDuplicates(["page"])

    shapes, templates = (
        reduce(DataFrame.union, dfs)
        for dfs in zip(*_infer_templates(outlines, min_pages))
    )
    pages_with_shape = SkewAwareLookup(shapes, "page").join(pages, "left")
    text = make_text_udf(_apply_templates, "string")("html", "template")
    return (
        SkewAwareLookup(templates, "shape")
        .join(pages_with_shape, "left")
        .select("page_id", "url", text.alias("text"))
    )


def _extract_host(url: Column) -> Column:
    return F.lower(
        F.regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    )


def _infer_templates(
    outlines: DataFrame, min_pages: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split layouts until convergence, yielding shapes and templates for the pages finalized in each iteration."""

    def checkpoint_outlines(df: DataFrame) -> DataFrame:
        return OutputFolder.for_one_run(df.sparkSession, "page_outlines").replace(
            "outlines", df
        )

    while True:
        outlines = checkpoint_outlines(outlines)
        classes = _drop_duplicate_article_classes(
            _find_equivalence_classes(outlines, min_pages), outlines
        )
        page_classes = _get_page_classes(outlines, classes)
        sublayouts = SkewAwareLookup(_find_sublayouts(page_classes, min_pages), "part")
        yield _build_valid_templates(
            outlines, sublayouts.join(page_classes, "left_anti"), classes
        )
        if sublayouts.table.isEmpty():
            return
        reassigned_pages = SkewAwareLookup(
            sublayouts.join(page_classes).select("page", F.col("part").alias("layout")),
            "page",
        )
        outlines = reassigned_pages.join(outlines.drop("layout"))


def _find_equivalence_classes(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Find each layout's frequent equivalence classes, with ``members`` ordered by first occurrence.

    ``leader`` is the start tag that identifies the class. ``has_slots`` is true if its elements enclose prose
    from outside the class. ``lodgings`` lists the parent elements in other classes that contain its prose.
    """
    page_token_stats = outlines.select("layout", "page", F.inline("outline.uses"))
    token_stats = page_token_stats.groupBy("layout", "token").agg(
        F.count("*").alias("pages"),
        F.sum(F.xxhash64("page", "occurrences").cast("decimal(28)")).alias("vector"),
        *(F.max(name).alias(name) for name in ("parent", "depth", "kind")),
        *(F.sum(name).alias(name) for name in ("occurrences", "prose", "first_place")),
    )
    frequent_tokens = token_stats.filter(F.col("pages") >= min_pages)

    member = F.struct(
        "first_place",
        "token",
        "parent",
        "depth",
        "kind",
        "pages",
        "occurrences",
        "prose",
    )
    classes = frequent_tokens.groupBy("layout", "vector", "pages").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    # Repeated text with no markup of its own is shared content, not part of a template.
    classes = classes.filter(F.array_max("members.kind") >= int(TokenKind.PLAIN))

    def sum_prose(members: Column) -> Column:
        return F.aggregate(
            members["prose"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    elements = F.filter("members", lambda stats: stats.kind >= int(TokenKind.PLAIN))
    text_tokens = F.filter(
        "members", lambda stats: (stats.kind == int(TokenKind.TEXT)) & (stats.prose > 0)
    )
    nested_members = F.filter(
        "members", lambda stats: ~F.array_contains("surroundings", stats.parent)
    )
    annotated_classes = classes.withColumn(
        "surroundings", F.array_except("members.parent", "members.token")
    ).select(
        "layout",
        F.array_min(elements["token"]).alias("leader"),
        "pages",
        "members",
        (sum_prose(elements) > sum_prose(nested_members)).alias("has_slots"),
        F.array_intersect(text_tokens["parent"], "surroundings").alias("lodgings"),
    )
    return materialize(annotated_classes)


def _drop_duplicate_article_classes(
    classes: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Drop classes that fill a slot but have none of their own, such as a duplicate article with a table or quote."""
    members = classes.filter(F.size("lodgings") > 0).select(
        "layout", "leader", "lodgings", F.inline("members")
    )
    embedded_texts = members.filter(
        (F.col("kind") == int(TokenKind.TEXT))
        & F.array_contains("lodgings", F.col("parent"))
    )
    count_exprs = F.count("*").alias("constants"), F.count_distinct("leader").alias(
        "classes"
    )
    parent_stats = SkewAwareLookup(
        embedded_texts.groupBy("layout", "parent").agg(*count_exprs), "layout", "parent"
    )
    if parent_stats.table.isEmpty():
        return classes

    text_tokens = outlines.select("layout", F.inline("outline.uses")).filter(
        F.col("kind") == int(TokenKind.TEXT)
    )
    text_counts = (
        parent_stats.join(text_tokens)
        .groupBy(*parent_stats.table.columns)
        .agg(F.count_distinct("token").alias("texts"))
    )
    # An element is not a slot if it contains little besides layout-specific constant text.
    slots = SkewAwareLookup(
        text_counts.filter("texts - constants >= classes").select("layout", "parent"),
        "layout",
        "parent",
    )
    slotless_classes = classes.filter("NOT has_slots").select(
        "layout", "leader", F.explode("lodgings").alias("parent")
    )
    return materialize(
        classes.join(slots.join(slotless_classes), ["layout", "leader"], "left_anti")
    )


def _get_page_classes(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each page's class ids (``leaders``) and sublayout key (``part``), a hash of its layout and rarest frame.

    A frame is a class that has slots plus constant text or an article element, or has its own text in shared markup.
    """
    kinds = F.col("members.kind")
    has_text_or_article = F.array_contains(
        kinds, int(TokenKind.TEXT)
    ) | F.array_contains(kinds, int(TokenKind.ARTICLE))
    frame = F.when(
        F.col("has_slots") & has_text_or_article | (F.size("lodgings") > 0),
        F.struct("pages", "leader"),
    )
    class_lookup = SkewAwareLookup(
        classes.select("layout", "leader", frame.alias("frame")), "layout", "leader"
    )
    tokens = outlines.select(
        "layout",
        "page",
        "outline.headings",
        F.explode("outline.uses.token").alias("leader"),
    )
    by_page = class_lookup.join(tokens).groupBy("layout", "page", "headings")
    sublayout_key = F.xxhash64("layout", F.min("frame")).alias("part")
    return materialize(
        by_page.agg(
            F.sort_array(F.collect_list("leader")).alias("leaders"), sublayout_key
        )
    )


def _find_sublayouts(page_classes: DataFrame, min_pages: int) -> DataFrame:
    """Find sublayouts that are a proper subset of their layout and have enough pages to infer their own template."""
    # A sublayout containing only duplicates with the same headings would make their article look like boilerplate.
    article_key = F.coalesce("headings", "page")
    sublayouts = page_classes.groupBy("layout", "part").agg(
        (
            (F.count("*") >= min_pages) & (F.min(article_key) != F.max(article_key))
        ).alias("suffices")
    )
    split_layouts = (
        page_classes.groupBy("layout")
        .agg((F.min("part") != F.max("part")).alias("divided"))
        .filter("divided")
    )
    return sublayouts.filter("suffices").join(split_layouts, "layout").select("part")


def _build_valid_templates(
    outlines: DataFrame, page_classes: DataFrame, classes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each page's ``shape`` (a hash of its layout and classes) and each shape's ``template``.

    A template is a JSON array of the members of classes that are correctly ordered and nested on nearly all their pages.
    """
    page_classes = page_classes.withColumn("shape", F.xxhash64("layout", "leaders"))
    shapes = SkewAwareLookup(page_classes.select("page", "shape"), "page")
    shape_counts = page_classes.groupBy("layout", "shape", "leaders").agg(
        F.count("*").alias("holders")
    )
    shape_classes = shape_counts.select(
        "layout", "shape", "holders", F.explode("leaders").alias("leader")
    )
    class_struct = F.struct(
        "pages", F.size("members").alias("size"), "members", "leader"
    )
    by_shape = (
        SkewAwareLookup(classes, "layout", "leader")
        .join(shape_classes)
        .groupBy("layout", "shape", "holders")
    )
    ranked_classes = materialize(
        by_shape.agg(
            F.sort_array(F.collect_list(class_struct), asc=False).alias("classes")
        )
    )

    class_tokens = F.transform(
        "classes", lambda token_class: token_class["members"]["token"]
    ).alias("classes")
    sequences = shapes.join(outlines.select("page", "outline.tokens"))
    sequences = SkewAwareLookup(
        ranked_classes.select("shape", class_tokens), "shape"
    ).join(sequences)
    violation_counts = (
        sequences.mapInArrow(_find_class_violations, "shape long, number long")
        .groupBy("shape", "number")
        .count()
    )

    indexed_classes = ranked_classes.select(
        "layout", "shape", "holders", F.posexplode("classes").alias("number", "class")
    )
    indexed_classes = indexed_classes.withColumn("leader", F.col("class.leader"))
    by_class = indexed_classes.join(
        violation_counts, ["shape", "number"], "left"
    ).groupBy("layout", "leader")
    invalid_classes = by_class.agg(
        (F.sum("count") > _MAX_VIOLATION_RATIO * F.sum("holders")).alias("broken")
    ).filter("broken")
    valid_classes = SkewAwareLookup(invalid_classes, "layout", "leader").join(
        indexed_classes, "left_anti"
    )
    members = F.sort_array(F.flatten(F.collect_list("class.members")))
    return shapes.table, valid_classes.groupBy("shape").agg(
        F.to_json(members).alias("template")
    )


def _parse_outlines(sources: pa.Array) -> pa.StructArray:
    return pa.array(
        [_build_outline(Page(source or "")) for source in sources.to_pylist()],
        _OUTLINE_ARROW_TYPE,
    )


def _build_outline(page: Page) -> tuple[list[int], list[tuple[int, ...]], int | None]:
    content = list(page.content())
    token_stats = list(
        map(
            attrgetter(*_TOKEN_STATS_FIELDS),
            compute_token_stats(page, content).values(),
        )
    )
    headings = "\n".join(
        block.text for block in content if block.element.tag in ("h1", "h2", "h3")
    )
    return (
        page.tokens,
        token_stats,
        xxh3_64_intdigest(headings.encode()) >> 1 if headings else None,
    )


def _find_class_violations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each class whose ordering or nesting a page violates."""
    for batch in batches:
        classes_by_shape, violations = {}, []
        for row, (shape, tokens) in enumerate(
            zip(batch["shape"].to_pylist(), batch["tokens"])
        ):
            if shape not in classes_by_shape:
                classes_by_shape[shape] = batch["classes"][row].as_py()
            violated_classes = find_violated_classes(
                tokens.values.to_numpy().tolist(), classes_by_shape[shape]
            )
            violations += [
                {"shape": shape, "number": class_index}
                for class_index in violated_classes
            ]
        if violations:
            yield pa.RecordBatch.from_pylist(violations)


def _apply_templates(sources: pa.Array, encoded_templates: pa.Array) -> pa.Array:
    dict_encoded = encoded_templates.fill_null("[]").dictionary_encode()
    templates = [
        Template(TokenStats(**stats) for stats in json.loads(template_json))
        for template_json in dict_encoded.dictionary.to_pylist()
    ]
    pages = (Page(source or "") for source in sources.to_pylist())
    texts = [
        templates[index].main_text(page)
        for index, page in zip(dict_encoded.indices.to_numpy(), pages)
    ]
    return pa.array(texts, pa.string())
