"""Infer each host's page template from equivalence classes of tokens.

This follows ExAlg (Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003).
Tokens generated by the same part of a template occur equally often on each page of a host, so they
share an occurrence vector and form a class. A class is valid if its tokens always appear in the
same order and its occurrences nest with those of other classes. The valid classes form the
template, and the gaps between their tokens are the slots that hold page-specific text.

Vectors are compared by a signature aggregated over pages, and only frequent tokens are collected
into a template, so neither signatures nor templates grow with a host's page count.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    avg,
    bit_or,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from ledgerlake.execution import materialize
from ledgerlake.llm.html_tokens import KIND_MASK, TEXT
from ledgerlake.operators.skew import broadcast_or_salted_join


@dataclass(frozen=True)
class TemplateRules:
    """Minimum count and fraction of a host's pages that a frequent token or slot must appear on."""

    min_pages: int = 3
    min_share: float = 0.2


class Template:
    """Ordered equivalence classes of tokens, each identified by its first token."""

    def __init__(self, classes: Sequence[Sequence[int]]):
        self._places = {
            token_id: (members[0], rank, len(members) - 1)
            for members in classes
            for rank, token_id in enumerate(members)
        }

    @classmethod
    def deduce(
        cls, tokens: Sequence[dict], invalid_ids: Sequence[int] = ()
    ) -> "Template":
        """Group a host's frequent tokens, sorted by mean position, by occurrence vector.

        A text token is included only if it appears on every page that has its element, which rules
        out commonly quoted lines. Text-only classes are dropped; invalid ones are split by element.
        """
        page_counts = {token["id"]: token["pages"] for token in tokens}
        by_vector = defaultdict(list)
        classes = defaultdict(list)
        for token in tokens:
            if token["pages"] == page_counts.get(token["element"]):
                by_vector[token["vector"]].append(token)
        for vector, members in by_vector.items():
            is_valid = members[0]["id"] not in invalid_ids
            for token in members:
                classes[vector, None if is_valid else token["element"]].append(
                    token["id"]
                )
        return cls(
            [ids for ids in classes.values() if any(i & KIND_MASK != TEXT for i in ids)]
        )

    def nest(self, token_ids: Sequence[int]) -> tuple[list[int | None], set[int]]:
        """Match a page against the template, returning each token's gap and the invalid class ids.

        A gap is a hash of the positions in all enclosing classes. It is None for template tokens.
        """
        gaps, invalid_ids = [], set()
        stack = [(None, 0, 0)]
        for token_id in token_ids:
            if token_id not in self._places:
                gaps.append(stack[-1][2])
                continue
            gaps.append(None)
            class_id, rank, last_rank = self._places[token_id]
            if rank and stack[-1][:2] == (class_id, rank - 1):
                stack.pop()
            elif rank and (
                class_id in invalid_ids
                or not _try_resume_class(stack, class_id, rank, invalid_ids)
            ):
                continue
            if rank < last_rank and class_id not in invalid_ids:
                stack.append((class_id, rank, hash((stack[-1][2], token_id))))
        return gaps, invalid_ids.union(class_id for class_id, _, _ in stack[1:])


def infer_templates(outlines: DataFrame, config: TemplateRules) -> DataFrame:
    """Return ``lanes``, ``min_pages``, ``classes`` and ``invalid`` per host with enough pages.

    ``outlines`` has one row per distinct page: its ``host``, ``page`` hash, salt (``lane``), salt
    bitmap across duplicates (``lanes``) and ``tokens`` (``id``, ``element``, ``nth`` occurrence).
    """
    min_pages = greatest(lit(config.min_pages), ceil(col("pages") * config.min_share))
    hosts = materialize(
        outlines.groupBy("host")
        .agg(count("*").alias("pages"), bit_or("lanes").alias("lanes"))
        .filter(col("pages") >= config.min_pages)
        .select("host", "lanes", min_pages.alias("min_pages"))
    )
    vectors = (
        outlines.select(
            "host", "page", "lane", posexplode("tokens").alias("position", "token")
        )
        .groupBy("host", "token.id", "token.element")
        .agg(
            bit_xor(xxhash64("page", "token.nth")).alias("vector"),
            count_if(col("token.nth") == 1).alias("pages"),
            avg("position").alias("position"),
            min_by("lane", xxhash64("page", "token.id")).alias("lane"),
        )
        .filter(col("pages") >= config.min_pages)
    )
    token = struct("position", "id", "element", "vector", "pages")
    candidates = materialize(
        broadcast_or_salted_join(vectors, hosts, ["host"])
        .filter(col("pages") >= col("min_pages"))
        .groupBy("host")
        .agg(to_json(array_sort(collect_list(token))).alias("classes"))
        .join(hosts, "host")
    )
    pages = outlines.select("host", "lane", col("tokens.id").alias("ids"))
    invalid_classes = (
        broadcast_or_salted_join(pages, candidates, ["host"])
        .mapInArrow(_find_invalid_classes, "host string, name long")
        .groupBy("host")
        .agg(collect_set("name").alias("invalid"))
    )
    return materialize(candidates.join(invalid_classes, "host", "left"))


def batch_templates(batch: pa.RecordBatch) -> Iterator[Template]:
    """Yield each row's template, built once per host from ``classes`` and optional ``invalid``."""
    template_cache = {}
    for row, host in enumerate(batch["host"].to_pylist()):
        if host not in template_cache:
            invalid_ids = (
                batch["invalid"][row].as_py()
                if "invalid" in batch.schema.names
                else None
            )
            tokens = json.loads(batch["classes"][row].as_py() or "[]")
            template_cache[host] = Template.deduce(tokens, invalid_ids or ())
        yield template_cache[host]


def _try_resume_class(
    stack: list[tuple], class_id: int, rank: int, invalid_ids: set[int]
) -> bool:
    """Try to resume a class whose previous token is not on top of the stack.

    Classes still open inside it are improperly nested and are marked invalid. If ``rank`` is not
    its next expected position, the class itself is out of order and is marked invalid instead.
    """
    depth = next(
        (i for i, (other_id, _, _) in enumerate(stack) if other_id == class_id), None
    )
    if depth is not None and stack[depth][1] == rank - 1:
        invalid_ids.update(other_id for other_id, _, _ in stack[depth + 1 :])
        del stack[depth:]
        return True
    invalid_ids.add(class_id)
    stack[:] = [entry for entry in stack if entry[0] != class_id]
    return False


def _find_invalid_classes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(
            batch["host"].to_pylist(), batch_templates(batch), batch["ids"], strict=True
        )
        invalid_classes = {
            (host, class_id)
            for host, template, token_ids in pages
            for class_id in template.nest(token_ids.values.to_numpy().tolist())[1]
        }
        if invalid_classes:
            yield pa.record_batch(
                [*map(list, zip(*invalid_classes, strict=True))], ["host", "name"]
            )
