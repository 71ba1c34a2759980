"""Hilbert curve packing preserves all token IDs, adds no padding and clusters similar documents."""

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm import jobs
from ledgerlake.llm.curve_packing import (
    SequenceLayout,
    assemble_sequences,
    pack_along_curve,
)
from ledgerlake.llm.hilbert import hilbert_keys
from ledgerlake.llm.token_ids import TokenEncoder
from ledgerlake.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import (
    collect_sorted_rows,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

TOKENIZER = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.TOKEN_ID_FILE)))
ENCODER = TokenEncoder(resolve_tokenizer_path(jobs.TOKEN_ID_FILE), 0)

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0   　aé語😀1.'", "'s", "the", "<|endoftext|>"]


def plain_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]


def unpack_token_ids(packed_ids) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    path = cells[np.argsort(keys)]
    assert set(np.abs(np.diff(path, axis=0)).sum(axis=1)) == {1}
    assert np.ptp(path.reshape(-1, 1 << dimensions, dimensions), axis=1).max() == 1


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_token_ids_match_full_text_tokenization(texts):
    token_ids, offsets = ENCODER.encode(pa.array(["cut off", *texts])[1:])
    assert [token_ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == list(
        map(plain_ids, texts)
    )


def test_text_is_not_presplit_for_other_tokenizers():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Two  Words\nand more"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert TokenEncoder(path, 70_000).encode(pa.array([text]))[0].tolist() == [
        *expected,
        70_000,
    ]


@given(st.integers(1, 300), st.integers(1, 40))
def test_sequence_lengths_are_max_length_or_power_of_two(total_tokens, max_length):
    layout = SequenceLayout(total_tokens, max_length)
    sizes = np.bincount(layout.sequence_at(np.arange(total_tokens)))
    assert all(
        size == max_length or (size < max_length and size.bit_count() == 1)
        for size in sizes
    )
    assert layout.start_of(np.arange(len(sizes) + 1)).tolist() == [0, *np.cumsum(sizes)]


def test_sequences_contain_all_documents_in_curve_order(spark):
    rows = [(doc_id, generate_prose(doc_id, doc_id * 3)) for doc_id in range(40)]
    rows += [
        (50, None),
        (51, ""),
        (None, "no id"),
        (52, "twice"),
        (52, "twice"),
        (49, "twice"),
    ]
    rows += [(53, generate_prose(1, 50_000))]
    segments_df = pack_along_curve(
        with_conflicting_columns(make_documents_df(spark, rows)), ENCODER, 64
    )
    curve_keys = dict(segments_df.select("doc_id", "curve_key").distinct().collect())
    sorted_rows = sorted(
        rows, key=lambda row: (curve_keys[row[0]], row[0] is None, row[0])
    )
    sequences = assemble_sequences(segments_df).orderBy("sequence_id").collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    expected_ids = [token_id for _, text in sorted_rows for token_id in plain_ids(text)]
    assert [
        token_id for row in sequences for token_id in unpack_token_ids(row.ids)
    ] == expected_ids
    assert {len(unpack_token_ids(row.ids)) for row in sequences} <= {
        1,
        2,
        4,
        8,
        16,
        32,
        64,
    }
    repacked_df = pack_along_curve(
        make_documents_df(spark, rows[::-1], partitions=7), ENCODER, 64
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(segments_df)


def test_adjacent_documents_share_a_topic(spark):
    rng = random.Random(0)
    words = [TOKENIZER.decode([token_id]) for token_id in range(1000, 9000)]
    topics = [rng.sample(words, 40) for _ in range(8)]
    texts = ["".join(rng.choices(topics[doc_id % 8], k=150)) for doc_id in range(400)]
    first_segments_df = pack_along_curve(
        make_documents_df(spark, texts), ENCODER
    ).filter("start = 0")
    topic_order = [
        row.doc_id % 8
        for row in first_segments_df.orderBy("sequence_id", "offset").collect()
    ]
    assert np.mean([a == b for a, b in itertools.pairwise(topic_order)]) > 0.85


def test_empty_input_returns_no_rows(spark):
    assert pack_along_curve(make_documents_df(spark, []), ENCODER).collect() == []


def test_job_packs_every_token_in_sample(spark, sample_dir):
    docs = jobs.table(spark, sample_dir, "documents").collect()
    token_ids_by_doc = {
        row.doc_id: np.array(plain_ids(row.text), "<u4") for row in docs
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in (
        jobs.curve_packing(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.start, segment.offset) == (
            doc_offsets[segment.doc_id],
            sequence_lengths[segment.sequence_id],
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        assert segment.doc_tokens == len(token_ids)
        doc_offsets[segment.doc_id] += segment.length
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert all(
        size <= 1024 and size.bit_count() == 1 for size in sequence_lengths.values()
    )
    assert sum(size < 1024 for size in sequence_lengths.values()) <= 10
