"""Test the longest-match automaton against a naive greedy matching implementation."""

from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerlake.llm import jobs
from ledgerlake.llm.token_counts import LongestMatchAutomaton, count_tokens
from ledgerlake.llm.vocabularies import (
    WordPieces,
    read_word_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpora import make_documents_df, evaluate_column

PIECE_SETS = st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=25)

SMALL_VOCABULARY = WordPieces(
    frozenset("a abcdx , 字".split()), frozenset("b c cdy dz".split())
)


def count_tokens_greedily(word: str, pieces: WordPieces) -> int:
    count, candidates = 0, pieces.initial
    while word:
        longest = max(
            (piece for piece in candidates if word.startswith(piece)),
            key=len,
            default=None,
        )
        if longest is None:
            return 0
        count, word, candidates = count + 1, word[len(longest) :], pieces.continuing
    return count


@settings(max_examples=500, deadline=None)
@given(
    PIECE_SETS,
    PIECE_SETS,
    st.text("ab", max_size=2),
    st.text("abc", min_size=1, max_size=14),
)
def test_automaton_count_matches_greedy_reference(initial, continuing, alphabet, word):
    pieces = WordPieces(initial | set(alphabet), continuing | set(alphabet))
    assert LongestMatchAutomaton(pieces).count(word) == count_tokens_greedily(
        word, pieces
    )


@settings(max_examples=200, deadline=None)
@given(PIECE_SETS, PIECE_SETS, st.text("ab😀", max_size=3))
def test_vectorised_counts_match_greedy_reference(initial, continuing, alphabet):
    pieces = WordPieces(initial | set(alphabet), continuing | set(alphabet))
    words = [
        "".join(letters)
        for length in range(6)
        for letters in product("abc😀", repeat=length)
    ]
    words += ["ab" * 40, "ab" * 40 + "?"]
    counts = LongestMatchAutomaton(pieces).count_all(pa.array(words))
    assert counts.tolist() == [count_tokens_greedily(word, pieces) for word in words]


def test_token_counts_job_matches_wordpiece_tokenizer(spark, sample_dir):
    pieces = read_word_pieces(resolve_tokenizer_path(jobs.WORD_PIECE_FILE))
    tokens = {piece for piece in pieces.initial if not piece.startswith("##")}
    tokens |= {f"##{piece}" for piece in pieces.continuing} | {"[UNK]"}
    vocab = {piece: token_id for token_id, piece in enumerate(tokens)}
    tokenizer = Tokenizer(models.WordPiece(vocab, max_input_chars_per_word=10_000))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    docs = jobs.table(spark, sample_dir, "documents").collect()
    expected = {row.doc_id: len(tokenizer.encode(row.text)) for row in docs}
    assert (
        dict(jobs.token_counts(spark, sample_dir)["doc_id", "n_tokens"].collect())
        == expected
    )


def test_count_tokens_handles_edge_cases(spark):
    cases = {
        None: (0, 0, 0),
        "": (0, 0, 0),
        " \n ": (0, 0, 0),
        " abcdz,abcdx ": (3, 6, 0),
        "abcd 字字 a😀": (4, 4, 2),
        "a" + "bc" * 500_000: (1, 1_000_001, 0),
        "ab " * 500_000: (500_000, 1_000_000, 0),
    }
    actual = evaluate_column(
        spark, count_tokens("text", SMALL_VOCABULARY), [*cases, *cases]
    )
    assert list(map(tuple, actual)) == [*cases.values()] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        make_documents_df(spark, [])
        .select(count_tokens("text", SMALL_VOCABULARY))
        .collect()
        == []
    )


def test_reads_wordpiece_vocab_file(tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "a\nabcdx\n,\n字\n##b\n##c\n##cdy\n##dz\n", encoding="utf-8"
    )
    assert read_word_pieces(tmp_path / "vocab.txt") == SMALL_VOCABULARY
