"""Extract the main text of web pages using wrappers induced from all pages of each site.

Each page is parsed once. A site's distinct DOM outlines are aligned and merged hierarchically into a site template,
which assigns each text block to a template slot. Site-wide counts then identify constant texts and variable slots.
Only outlines and hashes are grouped by site, so a site's full pages are never collected in a single task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricesift.functions.evaluation import arrow_batch_udf, once
from pricesift.llm.regions import content_nodes, story_carriers, table_nodes
from pricesift.llm.rows import append_text_features, stage, utf8_bytes
from pricesift.llm.stories import read_story
from pricesift.llm.templates import merge, named_labels, repeated_slots, without_names
from pricesift.operators.skew import MOST_BROADCAST_BYTES, salted_join, join_lookup
from pricesift.session import materialize

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_MAX_LINK_DENSITY = 0.7
_PAGES_PER_FILLER = 4
# Assume a site auto-generates element names per page if at least this many outlines differ only in rare names.
_RENAMED_OUTLINES_THRESHOLD = 3
_BLOCK_TYPE = "struct<node: int, text: string, link_chars: int, is_heading: boolean, filling: bigint>"
_PAGE_SCHEMA = f"outline string, story bigint, blocks array<{_BLOCK_TYPE}>"
_NODES_TYPE = pa.list_(pa.int32())
_FLAGS_TYPE = pa.list_(pa.bool_())
_MERGED_TEMPLATE_TYPE = pa.struct(
    {"template": pa.string(), "places": pa.list_(_NODES_TYPE)}
)


@dataclass(frozen=True)
class InductionSettings:
    """Settings for wrapper induction.

    A text is boilerplate if it appears in its slot on at least ``min_pages`` pages and on at least ``slot_share`` of
    the pages that have the slot. A template covers all outlines of its site. Each merge step combines about
    ``template_outlines`` of them (minimum two).
    """

    min_pages: int = 3
    slot_share: float = 0.8
    template_outlines: int = 16
    broadcast_bytes: int = MOST_BROADCAST_BYTES


def _apply_per_row(
    func: Callable, return_type: pa.DataType, *columns: Column | str
) -> Column:
    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*arrays)],
            return_type,
        )

    return arrow_batch_udf(return_type)(apply)(*columns)


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``row``, ``site``, ``outline``, ``story``, ``blocks`` and ``layout`` (a site and outline hash)."""
    host = F.nullif(
        F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST_PATTERN, 1)),
        F.lit(""),
    )
    with_site = pages.select(
        "page_id",
        "url",
        "html",
        F.coalesce(host, F.md5(utf8_bytes("html"))).alias("site"),
    )
    parsed = append_text_features(with_site, "html", _PAGE_SCHEMA, read_story).drop(
        "html"
    )
    parsed = parsed.withColumn("row", F.monotonically_increasing_id())
    return stage(
        parsed.withColumn(
            "layout", F.unhex(F.md5(F.concat_ws(" ", "site", "outline")))
        ),
        "parsed-pages",
    )


def _add_layout_shapes(layouts: DataFrame, settings: InductionSettings) -> DataFrame:
    """Add ``shape``: the layout's outline with any auto-generated, per-page element names removed."""
    keys = ["site", "label"]
    labels = _apply_per_row(named_labels, pa.list_(pa.string()), "outline")
    layout_labels = materialize(
        layouts.select("site", "layout", "pages", F.explode(labels).alias("label"))
    )
    label_counts = layout_labels.groupBy(*keys).agg(
        F.count("*").alias("count"), F.sum("pages").alias("pages")
    )
    rare_labels = label_counts.filter(F.col("pages") < settings.min_pages).select(*keys)
    rare_labels = salted_join(
        rare_labels, layout_labels, keys, "inner", label_counts.drop("pages")
    )
    with_rare = layouts.join(
        rare_labels.groupBy("layout").agg(F.collect_list("label").alias("rare")),
        "layout",
        "left",
    )
    normalised = with_rare.withColumn(
        "shape", _apply_per_row(without_names, pa.string(), "outline", "rare")
    )
    normalised = materialize(normalised.drop("rare"))

    site_stats = (
        normalised.groupBy("site", "shape")
        .count()
        .groupBy("site")
        .agg(F.max("count").alias("alike"))
    )
    shape = F.when(
        F.col("alike") >= _RENAMED_OUTLINES_THRESHOLD, F.col("shape")
    ).otherwise(F.col("outline"))
    return (
        salted_join(site_stats, normalised, ["site"], "inner")
        .withColumn("shape", shape)
        .drop("alike")
    )


def _assign_template_slots(parts: DataFrame, max_parts: int, fan_in: int) -> DataFrame:
    """Map the nodes of each ``part``'s ``template`` to their ``slots`` in the site-wide template.

    A site's ``parts`` are merged recursively in groups of about ``fan_in`` until one remains. Each group records its
    members' node mappings, which are composed as the recursion unwinds. This avoids copying a template to each of its
    outlines.
    """
    if max_parts <= 1:
        return parts.selectExpr(
            "site", "part", "sequence(0, json_array_length(template) - 1) AS slots"
        )
    members_by_frequency = F.sort_array(
        F.collect_list(F.struct("pages", "template", "part")), asc=False
    ).alias("members")
    next_level = parts.withColumn("parts", F.ceil(F.col("parts") / fan_in))
    groups = next_level.groupBy("site", "parts", F.pmod("part", "parts").alias("group"))
    merged = groups.agg(F.sum("pages").alias("pages"), members_by_frequency).select(
        *(
            "site",
            "parts",
            "pages",
            F.col("group").alias("part"),
            F.col("members.part").alias("members"),
        ),
        F.inline(
            F.array(_apply_per_row(merge, _MERGED_TEMPLATE_TYPE, "members.template"))
        ),
    )
    merged = stage(merged, "templates")
    with_slots = merged.drop("template").join(
        _assign_template_slots(merged, math.ceil(max_parts / fan_in), fan_in),
        ["site", "part"],
    )
    member_slots = F.expr(
        "transform(places, nodes -> transform(nodes, node -> slots[node]))"
    )
    return with_slots.select(
        "site", F.inline(F.arrays_zip("members", member_slots))
    ).toDF("site", "part", "slots")


def _align_layouts(layouts: DataFrame, settings: InductionSettings) -> DataFrame:
    """Add ``slots`` (the template slot of each node) and ``repeated`` (the nodes that repeat within the layout)."""
    layouts = materialize(
        _add_layout_shapes(layouts, settings).withColumn("part", F.xxhash64("shape"))
    )
    shapes = layouts.groupBy("site", "part", F.col("shape").alias("template")).agg(
        F.sum("pages").alias("pages")
    )
    shapes = materialize(shapes)
    shape_counts = shapes.groupBy("site").count()
    parts = salted_join(
        shape_counts.withColumnRenamed("count", "parts"),
        shapes,
        ["site"],
        "inner",
        shape_counts,
    )
    slots = _assign_template_slots(
        parts,
        shape_counts.agg(F.max("count")).first()[0] or 0,
        max(settings.template_outlines, 2),
    )
    aligned = salted_join(slots, layouts, ["site", "part"], "inner")
    return aligned.withColumn(
        "repeated", _apply_per_row(repeated_slots, _NODES_TYPE, "shape")
    ).drop("shape", "part")


def _assign_block_slots(parsed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per block with its ``slot``, replacing the text with its ``hash`` and length (``chars``)."""
    digests = parsed.selectExpr(
        "row",
        "site",
        "layout",
        "story",
        """
        transform(blocks, block -> struct(
            block.node, xxhash64(block.text) AS hash, length(block.text) AS chars,
            block.link_chars, block.is_heading, block.filling)) AS blocks""",
    )
    slots = layouts.select("layout", "slots")
    layout_counts = layouts.select("layout", "count")
    pages = stage(
        salted_join(slots, digests, ["layout"], "inner", layout_counts).drop("layout"),
        "page-digests",
    )
    blocks = pages.withColumn(
        "blocks",
        F.transform("blocks", lambda b: b.withField("slot", F.get("slots", b["node"]))),
    )
    return blocks.select("row", "site", "story", F.inline("blocks"))


def _classify_slot_texts(blocks: DataFrame, settings: InductionSettings) -> DataFrame:
    """Return each slot's distinct texts, with slot-level counts and the ``is_constant`` and ``is_filler`` flags.

    Page counts are deduplicated by ``story``. A constant is present regardless of the slot's other content. Filler is
    any other frequent text that dominates its slot or rotates with a few others, such as an advert.
    """
    keys = ["site", "slot", "hash"]
    slot_keys = ["site", "slot"]
    page_count = F.countDistinct("story").alias("pages")
    filling_count = F.countDistinct("filling").alias("fillings")
    texts = stage(
        blocks.groupBy(*keys, "chars").agg(
            page_count, F.max("link_chars").alias("links")
        ),
        "text-counts",
    )
    slots = blocks.groupBy(*slot_keys, "is_heading").agg(page_count, filling_count)
    slots = slots.withColumnsRenamed(
        {"pages": "slot_pages", "fillings": "slot_fillings"}
    )
    slots = stage(
        slots.join(texts.groupBy(*slot_keys).count(), slot_keys), "slot-counts"
    )
    text_stats = salted_join(
        slots, texts, slot_keys, "inner", slots.select(*slot_keys, "count")
    )

    pages = F.col("pages")
    slot_pages = F.col("slot_pages")
    is_frequent = pages >= settings.min_pages
    is_dominant = pages >= settings.slot_share * slot_pages
    # Distinct fillings only need to be counted for the few texts that dominate their slot.
    dominant = stage(
        text_stats.filter(is_frequent & is_dominant).select(*keys, "slot_fillings"),
        "prevailing-texts",
    )
    occurrences = (
        join_lookup(blocks.select(*keys, "filling"), dominant, keys)
        .dropna()
        .groupBy(*dominant.columns)
    )
    is_constant = F.col("fillings") >= settings.slot_share * F.col("slot_fillings")
    constant_flags = stage(
        occurrences.agg(filling_count).select(*keys, is_constant.alias("is_constant")),
        "constants",
    )

    is_rotating = ~F.col("is_heading") & (
        slot_pages >= _PAGES_PER_FILLER * F.col("count")
    )
    is_filler = is_frequent & (is_dominant | is_rotating) & ~F.col("is_constant")
    text_stats = join_lookup(text_stats, constant_flags, keys).fillna(
        {"is_constant": False}
    )
    return text_stats.withColumns({"rotates": is_rotating, "is_filler": is_filler})


def _aggregate_slot_stats(texts: DataFrame) -> DataFrame:
    """Aggregate the constant text hashes (``constants``) and the statistics for ``content_nodes`` per site and slot."""
    # collect_list stays small: a constant must occur in a fixed share of the slot's fillings, so there are only about
    # as many constants as blocks on one page.
    agg_exprs = (
        "collect_list(hash) FILTER (WHERE is_constant) AS constants",
        "sum(if(is_constant, 0, chars)) AS distinct_chars",
        "sum(if(is_constant, 0, chars)) / slot_fillings AS with_filler",
        "sum(if(is_constant OR is_filler, 0, chars)) / greatest(slot_pages, slot_fillings) AS varying",
        f"NOT is_heading AND sum(links) > {_MAX_LINK_DENSITY} * sum(chars) AS is_menu",
        "slot_fillings > 1 AS differs",
    )
    by_slot = texts.groupBy(
        "site", "slot", "is_heading", "rotates", "slot_pages", "slot_fillings"
    )
    return by_slot.agg(*map(F.expr, agg_exprs))


def _induce_wrappers(layouts: DataFrame, slot_stats: DataFrame) -> DataFrame:
    """Build one wrapper per layout.

    A wrapper holds per-node ``is_content`` and ``is_cell`` flags, the article's headline and body nodes (``carriers``)
    and the hashed ``constants``.
    """
    keys = ["site", "slot"]
    nodes = layouts.select("*", F.posexplode("slots").alias("node", "slot"))
    nodes = nodes.select(
        *keys,
        "layout",
        "node",
        F.array_contains("repeated", F.col("node")).alias("is_repeated"),
    )
    # A slot that repeats in any layout counts as a repeated record, even on pages where it occurs only once.
    slots = (
        nodes.groupBy(*keys)
        .agg(F.bool_or("is_repeated").alias("is_repeated"))
        .join(slot_stats, keys, "left")
    )
    by_layout = salted_join(slots, nodes.drop("is_repeated"), keys, "inner").groupBy(
        "layout"
    )
    node_stats = F.struct(
        "node",
        "varying",
        "with_filler",
        "distinct_chars",
        "is_heading",
        "is_menu",
        "rotates",
        "differs",
    )
    wrappers = by_layout.agg(
        F.collect_list(F.when(F.col("varying").isNotNull(), node_stats)).alias(
            "figures"
        ),
        F.sort_array(F.collect_list(F.struct("node", "is_repeated")))[
            "is_repeated"
        ].alias("is_repeated"),
        F.flatten(
            F.collect_list(
                F.transform(
                    "constants", lambda text_hash: F.xxhash64("node", text_hash)
                )
            )
        ).alias("constants"),
    )
    input_cols = "outline", "figures", "is_repeated"
    wrappers = wrappers.join(layouts, "layout").withColumn(
        "carriers", _apply_per_row(story_carriers, _NODES_TYPE, *input_cols)
    )
    wrappers = wrappers.withColumn(
        "is_content",
        once(_apply_per_row(content_nodes, _FLAGS_TYPE, *input_cols, "carriers")),
    )
    is_cell = _apply_per_row(
        table_nodes, _FLAGS_TYPE, "outline", "figures", "is_content"
    ).alias("is_cell")
    return materialize(
        wrappers.select(
            "site", "slots", "layout", "is_content", is_cell, "carriers", "constants"
        )
    )


def _collect_page_fillers(
    blocks: DataFrame, texts: DataFrame, wrappers: DataFrame
) -> DataFrame:
    """Collect ``fillers``, as hashes of node and text, for each ``row`` that has filler in its content slots.

    Fillers are collected per page because a single slot can have very many of them.
    """
    keys = ["site", "slot", "hash"]
    content_slots = wrappers.selectExpr(
        "site", "explode(filter(slots, (slot, node) -> is_content[node])) AS slot"
    ).distinct()
    fillers = texts.filter("is_filler").join(
        content_slots, ["site", "slot"], "left_semi"
    )
    fillers = stage(fillers.select(*keys, "is_filler"), "fillers")
    filler_blocks = join_lookup(
        blocks.select("row", "node", *keys), fillers, keys
    ).filter("is_filler")
    return filler_blocks.groupBy("row").agg(
        F.collect_set(F.xxhash64("node", "hash")).alias("fillers")
    )


def _join_lookup(
    pages: DataFrame,
    lookup: DataFrame,
    key: str,
    row_bytes: Column,
    settings: InductionSettings,
) -> DataFrame:
    """Left join a materialized ``lookup`` on ``key``, broadcasting it when small enough to avoid shuffling the pages."""
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= settings.broadcast_bytes:
        return pages.join(F.broadcast(lookup), key, "left")
    return salted_join(lookup, pages, [key], "right")


def extract_main_text(
    pages: DataFrame, settings: InductionSettings = InductionSettings()
) -> DataFrame:
    """Extract the main text from each page's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text consists of the blocks in the site's content region, excluding constant texts, one per line in page order.
    Character references are decoded, whitespace is collapsed, and a ``br`` ends a block. Elements whose tag or role
    marks them as a menu, sidebar or footer are always excluded, since they often differ on every page. Forms, page
    headers and class names such as ``ad`` or ``comments`` are only boilerplate hints: these elements are aligned like
    any other, and kept if they contain the site's headlines or most of its variable prose. Named inline elements within
    a sentence are always kept. Unmarked comments are removed. They are detected as repeated records that follow the
    article, have a byline and are surrounded by constant texts. A site with fewer than ``min_pages`` distinct pages has
    no constants, so extraction relies on the markup hints and the content region alone.

    Rotating texts such as adverts are also removed, unless they appear on fewer than ``min_pages`` pages, in the
    headline or body slot, or in an article table that varies between pages. Pages that differ only in headings, links
    and a few short lines are counted as one page.

    There is no limit on page length, nesting depth or number of siblings. Aligning two sibling lists takes time
    proportional to the product of their lengths, measured from their first structural difference.

    Null or empty html yields an empty text. A page whose url is null or has no host is treated as its own site. Rows
    with null ids and duplicate rows are preserved. Empty input yields an empty result, and other columns are ignored.
    """
    parsed = _parse_pages(pages)
    counts = F.count("*").alias("count"), F.countDistinct("story").alias("pages")
    layouts = materialize(
        _align_layouts(
            materialize(parsed.groupBy("site", "layout", "outline").agg(*counts)),
            settings,
        )
    )
    blocks = _assign_block_slots(parsed, layouts)
    texts = _classify_slot_texts(blocks, settings)
    wrappers = _induce_wrappers(layouts, _aggregate_slot_stats(texts))
    fillers = materialize(_collect_page_fillers(blocks, texts, wrappers))

    enriched = parsed.select("page_id", "url", "row", "layout", "blocks")
    enriched = _join_lookup(
        enriched, fillers, "row", 64 + 9 * F.size("fillers"), settings
    )
    wrapper_bytes = 160 + 4 * F.size("is_content") + 9 * F.size("constants")
    enriched = _join_lookup(
        enriched, wrappers.drop("site", "slots"), "layout", wrapper_bytes, settings
    )
    block_hash = "xxhash64(block.node, xxhash64(block.text))"
    is_filler = f"array_contains(fillers, {block_hash}) IS TRUE AND NOT array_contains(carriers, block.node)"
    is_boilerplate = f"(array_contains(constants, {block_hash}) OR {is_filler}) AND NOT is_cell[block.node]"
    is_main_text = f"is_content[block.node] AND NOT ({is_boilerplate})"
    text = F.array_join(F.expr(f"filter(blocks, block -> {is_main_text}).text"), "\n")
    return enriched.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
