"""Build fill-in-the-middle (FIM) training examples from documents.

Implements Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022),
using piece tables. A document starts as one descriptor and is split at two points into prefix,
middle and suffix. Three more descriptors point into a buffer of sentinels. Each FIM format is a
permutation of the six, and the inverse permutation restores the document.

All random choices are derived from a hash of the seed and the document id, so they are
deterministic across runs and executors. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import accumulate, permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, concat_ws, conv, lit, sha2, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerlake.llm.batches import iter_block_slices, sanitize_utf8
from ledgerlake.llm.piece_table import PieceTable, invert_permutation

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Descriptor indices of a split document, followed by those of the sentinels.
PREFIX, MIDDLE, SUFFIX, PREFIX_MARK, MIDDLE_MARK, SUFFIX_MARK = range(6)
FIM_LAYOUTS = {
    PSM: (PREFIX_MARK, PREFIX, SUFFIX_MARK, SUFFIX, MIDDLE_MARK, MIDDLE),
    SPM: (SUFFIX_MARK, SUFFIX, PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE),
}

EXAMPLE_FIELDS = """
    n long, form string, prefix_chars long, middle_chars long, output string, sha256 string"""
RESTORED_FIELDS = "text string, sha256 string"


def _is_line_start(data: np.ndarray) -> np.ndarray:
    return data[:-1] == ord("\n")


def _is_character_start(data: np.ndarray) -> np.ndarray:
    return data[1:] & 0xC0 != 0x80


# Each detector returns a mask of the UTF-8 bytes that start a unit, excluding the first byte.
BOUNDARY_DETECTORS = {"line": _is_line_start, "character": _is_character_start}


@dataclass(frozen=True)
class InfillConfig:
    """Settings for splitting and reordering documents.

    ``unit`` selects line or character split points. ``percent`` of the documents are transformed,
    and ``spm_percent`` of those put the suffix first. The ``sentinels`` mark the start of the
    prefix, middle and suffix; none may overlap another or itself, or outputs would be ambiguous.
    """

    seed: int = 7
    unit: str = "line"
    percent: int = 100
    spm_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        if self.unit not in BOUNDARY_DETECTORS:
            raise ValueError(f"unit must be one of {', '.join(BOUNDARY_DETECTORS)}")
        is_nested = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if is_nested or any(
            b.startswith(a[n:]) for a, b in pairs for n in range(1, len(a))
        ):
            raise ValueError(f"sentinels may not overlap: {self.sentinels}")


def build_infill_example(
    doc_id: Column | str, text: Column | str, config: InfillConfig = InfillConfig()
) -> Column:
    """Return a struct with a document's FIM ``output``, its ``sha256`` and split metadata.

    ``n`` is the number of units in the text. ``form`` is 'psm' (prefix, suffix, middle, each after
    its sentinel), 'spm' (suffix, prefix, middle) or 'plain' (unchanged). A text that is null, empty
    or contains a sentinel stays plain. ``prefix_chars`` and ``middle_chars`` count code points, and
    are null if plain. Equal split points give an empty middle. A null id is hashed as an empty
    string, duplicate rows produce identical output, and long texts are not chunked or truncated.
    """
    markers = [sentinel.encode() for sentinel in config.sentinels]
    sentinels = PieceTable.of(b"".join(markers)).cut(
        0, list(accumulate(map(len, markers[:-1])))
    )
    is_unit_start = BOUNDARY_DETECTORS[config.unit]

    def transform(data: bytes, form: str, draws: list[int]) -> tuple:
        inner_starts = np.flatnonzero(is_unit_start(np.frombuffer(data, np.uint8))) + 1
        num_units = len(inner_starts) + bool(data)
        table, sizes = PieceTable.of(data), (None, None)
        if form != PLAIN:
            offsets = np.concatenate([[0], inner_starts, [len(data)]])
            table = table.cut(
                0, sorted(int(offsets[draw % (num_units + 1)]) for draw in draws)
            )
            sizes = table.code_points(PREFIX), table.code_points(MIDDLE)
            table = table.followed_by(sentinels).arranged(FIM_LAYOUTS[form])
        return num_units, form, *sizes, table.text(), table.sha256()

    text = sanitize_utf8(text)
    first_split, second_split, rate_draw, form_draw = _seeded_random_values(
        doc_id, config.seed
    )
    is_plain = (text == "") | (rate_draw % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, PLAIN)
        .when(form_draw % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )
    return _map_documents(
        transform, EXAMPLE_FIELDS, text, form, array(first_split, second_split)
    )


def restore_document(
    output: Column | str, form: Column | str, config: InfillConfig = InfillConfig()
) -> Column:
    """Invert the FIM transform, returning a struct of the original ``text`` and its ``sha256``.

    Only the output and its form are needed. A null output is treated as empty. The struct is null
    if the form is null or unknown, or if the form's sentinels are missing or out of order.
    """
    markers = dict(
        zip((PREFIX_MARK, MIDDLE_MARK, SUFFIX_MARK), map(str.encode, config.sentinels))
    )

    def restore(data: bytes, form: str | None) -> tuple | None:
        table = PieceTable.of(data)
        if form != PLAIN:
            layout = FIM_LAYOUTS.get(form, ())
            offsets = _sentinel_bounds(
                data, [markers[idx] for idx in layout if idx in markers]
            )
            if not offsets:
                return None
            table = table.cut(0, offsets).arranged(
                invert_permutation(layout)[:PREFIX_MARK]
            )
        return table.text(), table.sha256()

    return _map_documents(restore, RESTORED_FIELDS, sanitize_utf8(output), form)


def _seeded_random_values(doc_id: Column | str, seed: int) -> list[Column]:
    """Derive four unsigned 32-bit integers deterministically from the seed and document id."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id), 256)
    return [conv(digest.substr(1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)]


def _sentinel_bounds(data: bytes, markers: list[bytes]) -> list[int]:
    """Return the byte offsets that separate ``markers`` from the surrounding text.

    The result is empty unless ``data`` starts with the first marker and has the rest in order.
    """
    offsets = [0]
    for marker in markers:
        start = data.find(marker, offsets[-1])
        if start < 0:
            return []
        offsets += start, start + len(marker)
    return offsets[2:] if offsets[1:2] == [0] else []


def _map_documents(
    func, fields: str, text: Column, *extra_cols: Column | str
) -> Column:
    """Apply ``func`` to each text's bytes and ``extra_cols`` in an Arrow UDF returning a struct."""
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def map_blocks(*columns: pa.Array) -> pa.Array:
        chunks = (
            list(map(func, *(column[block].to_pylist() for column in columns)))
            for block in iter_block_slices(columns[0])
        )
        return pa.concat_arrays([pa.array(chunk, arrow_type) for chunk in chunks])

    return arrow_udf(map_blocks, schema)(text.cast("binary"), *extra_cols)
