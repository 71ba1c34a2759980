"""Extract the main text of web pages using per-host templates.

The first pass reduces pages to outlines and aggregates them into a template and slot statistics for
each host. The second pass uses these to extract each page's article; see ``html_articles``.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.execution import materialize
from ledgerlake.llm.batches import list_array, map_texts, sanitize_utf8, struct_array
from ledgerlake.llm.html_articles import SlotStats, extract_article_text, page_content_hash, slot_id
from ledgerlake.llm.html_templates import TemplateRules, batch_templates, infer_templates
from ledgerlake.llm.html_tokens import page_tokens
from ledgerlake.operators.skew import compute_salt, salt_bitmap_agg, broadcast_or_salted_join

HOST_PATTERN = r"^\s*(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#]+)"

TOKEN_FIELDS = ("id", "element", "nth", "box", "chars", "link_chars")
SLOT_FIELDS = ("slot", "box", "text", "chars", "link_chars", "is_first", "boxes")


def extract_articles(pages: DataFrame, config: TemplateRules = TemplateRules()) -> DataFrame:
    """Map each page (``page_id``, ``url``, ``html``) to its ``page_id``, ``url`` and ``text``.

    The text has one article block per line, in page order, with character references decoded and
    whitespace collapsed. It is empty for null HTML and for pages that contain only boilerplate.
    Pages are parsed in full regardless of length or depth, and ties go to the first container.
    Duplicate rows and other copies of an article are all extracted, but count once in a template.
    Pages with a null URL, or whose host has too few pages, use only page-level slot statistics.
    """
    salted_pages = pages.select(
        "page_id",
        "url",
        F.lower(F.regexp_extract(sanitize_utf8("url"), HOST_PATTERN, 1)).alias("host"),
        compute_salt("page_id", "url"),
        sanitize_utf8("html").alias("html"),
    )
    outlines = _deduplicate_outlines(salted_pages.where(F.col("host") != ""))
    templates = infer_templates(outlines, config)
    host_profiles = materialize(templates.join(_frequent_slots(outlines, templates), "host", "left"))
    schema = StructType([*salted_pages.select("page_id", "url").schema.toNullable()]).add("text", "string")
    return broadcast_or_salted_join(salted_pages, host_profiles, ["host"]).mapInArrow(_extract_article_batches, schema)


def _deduplicate_outlines(pages: DataFrame) -> DataFrame:
    """Reduce pages to token ids and sizes, and deduplicate them by host and content hash."""
    fields = ", ".join(f"{name}: long" for name in TOKEN_FIELDS)
    outline = map_texts("html", _parse_outlines, f"page long, tokens array<struct<{fields}>>")
    return materialize(
        pages.select("host", "lane", outline.alias("outline"))
        .groupBy("host", "outline.page")
        .agg(F.min("outline.tokens").alias("tokens"), F.min("lane").alias("lane"), salt_bitmap_agg())
    )


def _parse_outlines(htmls: pa.Array) -> pa.Array:
    content_hashes, row_indices, records = [], [], []
    for row, tokens in enumerate(map(page_tokens, htmls.to_pylist())):
        occurrences = defaultdict(int)
        for token in tokens:
            occurrences[token.id] += 1
            text_stats = 0, 0, 0
            if token.text and not token.element.is_excluded:
                text_stats = token.element.box.role, len(token.text), token.link_chars
            records += token.id, token.element.role, occurrences[token.id], *text_stats
        content_hashes.append(page_content_hash(tokens))
        row_indices += [row] * len(tokens)
    columns = np.array(records).reshape(-1, len(TOKEN_FIELDS)).T
    tokens = struct_array(**dict(zip(TOKEN_FIELDS, columns, strict=True)))
    return struct_array(page=np.array(content_hashes), tokens=list_array(tokens, row_indices, len(htmls)))


def _frequent_slots(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each host's frequent ``slots`` as a JSON map from slot id to ``SlotStats`` fields."""
    schema = ", ".join(["host string", "min_pages long", *(f"{f} long" for f in SLOT_FIELDS)])
    distinct_ratio = F.least(F.approx_count_distinct("text", 0.1) / F.count("*"), F.lit(1.0))
    slot_stats = (
        broadcast_or_salted_join(outlines.drop("lanes"), templates, ["host"])
        .mapInArrow(_iter_slot_values, schema)
        .groupBy("host", "min_pages", "slot", "box")
        .agg(
            *(F.sum(name).alias(name) for name in ("chars", "link_chars", "boxes")),
            F.sum("is_first").alias("pages"),
            distinct_ratio.alias("variety"),
        )
        .where(F.col("pages") >= F.col("min_pages"))
    )
    slot_entry = F.struct("slot", F.struct("box", "boxes", "pages", "chars", "link_chars", "variety"))
    stats_by_slot = F.map_from_entries(F.collect_list(slot_entry))
    return slot_stats.groupBy("host").agg(F.to_json(stats_by_slot).alias("slots"))


def _iter_slot_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per text block in a slot of its host's template."""
    for batch in (batch.filter(batch["classes"].is_valid()) for batch in batches):
        for start in range(0, len(batch), 1000):
            yield _extract_slot_values(batch.slice(start, 1000))


def _extract_slot_values(batch: pa.RecordBatch) -> pa.RecordBatch:
    row_indices, records = [], []
    for row, template in enumerate(batch_templates(batch)):
        fields = (field.to_numpy().tolist() for field in batch["tokens"][row].values.flatten())
        token_ids, roles, _, container_roles, text_lengths, link_lengths = fields
        token_counts, seen_slots = Counter(token_ids), set()
        for gap, token_id, role, container_role, chars, link_chars in zip(
            template.nest(token_ids)[0], token_ids, roles, container_roles, text_lengths, link_lengths, strict=True
        ):
            if chars and gap is not None:
                slot = slot_id(gap, role)
                is_first = slot not in seen_slots
                seen_slots.add(slot)
                row_indices.append(row)
                records += slot, container_role, token_id, chars, link_chars, is_first, is_first * token_counts[container_role]
    hosts = batch.select(["host", "min_pages"]).take(np.array(row_indices, np.int64))
    columns = np.array(records, np.int64).reshape(-1, len(SLOT_FIELDS)).T
    return pa.record_batch([*hosts.columns, *columns], [*hosts.schema.names, *SLOT_FIELDS])


def _extract_article_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, slot_cache = [], {}
        for row, template in enumerate(batch_templates(batch)):
            if template not in slot_cache:
                raw_slots = json.loads(batch["slots"][row].as_py() or "{}")
                slot_cache[template] = {int(slot): SlotStats(**fields) for slot, fields in raw_slots.items()}
            tokens = page_tokens(batch["html"][row].as_py())
            texts.append(extract_article_text(tokens, template, slot_cache[template]))
        yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))
