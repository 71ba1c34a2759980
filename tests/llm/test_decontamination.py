"""Test detection of verbatim and reparameterised benchmark items, using synthetic questions."""

import itertools
import random
import re

import pytest

from ledgerlake.execution import create_local_dataframe
from ledgerlake.llm import decontamination, jobs
from ledgerlake.llm.benchmark_index import BenchmarkIndex
from ledgerlake.llm.decontamination import (
    LeakConfig,
    find_benchmark_leaks,
    drop_contaminated,
    flag_contaminated,
)
from ledgerlake.operators import skew
from tests.llm.corpora import (
    collect_sorted_rows,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and buys some pears there. On the way home {1} gives {4} of"
    " the pears to {2} and keeps the rest. How far did she walk in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Anna", "Anna", "Ben", "3", "two", "km")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, generate_prose(99, 80)),
    (3, "Solve 12 + 7x = 40"),
    (4, "Why not?"),
    (5, None),
]

PASSAGES = {
    "verbatim": (ORIGINAL_QUESTION, 1, False),
    "shouted": (ORIGINAL_QUESTION.upper().replace(".", " ;\n"), 1, False),
    "strewn with signs": (ORIGINAL_QUESTION.replace("e ", "e$$$ "), 1, False),
    "unit as a sign": (
        QUESTION_TEMPLATE.format("Anna", "Anna", "Ben", "3", "two", "%"),
        1,
        True,
    ),
    "other values": (
        QUESTION_TEMPLATE.format("Li Na", "Li Na", "Omar", "1,250.5", "6", "miles"),
        1,
        True,
    ),
    "number words": (
        QUESTION_TEMPLATE.format("Eve", "Eve", "Ben", "twenty-one", "1/2", "feet"),
        1,
        True,
    ),
    "word inserted": (
        ORIGINAL_QUESTION.replace("some pears", "some ripe pears"),
        1,
        False,
    ),
    "thirteen words": (" ".join(generate_prose(99, 80).split()[20:33]), 2, False),
    "short item": ("solve 12+7x=40", 3, False),
    "one person becomes two": (
        QUESTION_TEMPLATE.format("Eve", "Kim", "Omar", "5", "6", "m"),
        None,
        None,
    ),
    "two people become one": (
        QUESTION_TEMPLATE.format("Eve", "Eve", "Eve", "5", "6", "m"),
        None,
        None,
    ),
    "twelve words": (" ".join(generate_prose(99, 80).split()[18:30]), None, None),
    "too unspecific": ("Why not? Solve 5 + 2x = 9", None, None),
    "other question": (
        "Anna walks 3 km to school and Ben rides. Who is faster?",
        None,
        None,
    ),
}


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, "item_id long, text string")


def find_contaminated_pairs(docs_df, benchmark_df, config=LeakConfig()) -> list:
    """Return the document ID and the ID of the item class's first member for each window match."""
    matches_df = decontamination._match_windows(
        docs_df, BenchmarkIndex(benchmark_df, config.window, config.stock_uses), config
    )
    return matches_df.select("doc_key.doc_id", "item_key.item.doc_id").collect()


def embedded(passage: str) -> str:
    return f"{generate_prose(1)} é {passage} zu {generate_prose(2)}"


@pytest.fixture(scope="module")
def verdicts(spark):
    docs_df = make_documents_df(
        spark, [embedded(passage) for passage, _, _ in PASSAGES.values()]
    )
    rows = (
        flag_contaminated(docs_df, make_benchmark_df(spark)).orderBy("doc_id").collect()
    )
    return dict(zip(PASSAGES, rows, strict=True))


@pytest.mark.parametrize("case", PASSAGES)
def test_flags_only_contaminated_passages(verdicts, case):
    _, item_id, reparameterised = PASSAGES[case]
    result = verdicts[case]
    assert (result.item_id, result.reparameterised) == (item_id, reparameterised)
    assert (
        result.contaminated
        == (item_id is not None)
        == (result.coverage > 0)
        == result.n_items
    )


def test_reports_leak_offsets(verdicts):
    result, (passage, _, _) = verdicts["other values"], PASSAGES["other values"]
    assert result.coverage == 1
    assert embedded(passage)[result.start : result.end] == passage.removesuffix("?")


@pytest.mark.parametrize("broadcast_tokens", [1_000_000, 0])
def test_job_matches_ngram_overlap_reference(
    spark, sample_dir, monkeypatch, broadcast_tokens
):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    monkeypatch.setattr(decontamination, "MAX_BROADCAST_TOKENS", broadcast_tokens)
    items = jobs.table(spark, sample_dir, "benchmark").collect()
    docs = jobs.table(spark, sample_dir, "documents").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    expected = {
        doc.doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(doc.text))
        for doc in docs
    }
    result_df = jobs.benchmark_decontamination(spark, sample_dir)
    assert (
        any(expected.values())
        and dict(result_df["doc_id", "contaminated"].collect()) == expected
    )


@pytest.mark.parametrize("broadcast_tokens", [1_000_000, 0])
def test_boilerplate_counts_towards_coverage_but_does_not_match_alone(
    spark, monkeypatch, broadcast_tokens
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_TOKENS", broadcast_tokens)
    phrase = "which of the following statements is the most likely to be true"
    preamble = generate_prose(5, 16).lower()
    questions = [
        f"{phrase if n < 20 else preamble} {generate_prose(n + 10, 20).lower()}"
        for n in range(30)
    ]
    benchmark_df = make_benchmark_df(spark, enumerate(questions))
    short_prefix, long_prefix = (
        " ".join(questions[4].split()[:count]) for count in (13, 16)
    )
    passages = [
        questions[3],
        long_prefix,
        questions[25],
        short_prefix,
        *[preamble, phrase] * 20,
    ]
    docs_df = make_documents_df(spark, [embedded(passage) for passage in passages])

    leaks = find_benchmark_leaks(docs_df, benchmark_df)[
        "doc_id", "item_id", "coverage"
    ].collect()
    assert sorted(leaks) == [(0, 3, 1), (1, 4, 16 / 32), (2, 25, 1)]
    assert set(find_contaminated_pairs(docs_df, benchmark_df)) == {
        (0, 3),
        (1, 4),
        (2, 25),
        (3, 4),
    }


def test_match_count_does_not_scale_with_duplicate_items(spark):
    variants = [
        QUESTION_TEMPLATE.format("Eve", "Eve", "Omar", n + 10, "6", "m")
        for n in range(100)
    ]
    benchmark_df = make_benchmark_df(
        spark, enumerate(variants + [ORIGINAL_QUESTION] * 100)
    )
    docs_df = make_documents_df(spark, [ORIGINAL_QUESTION] * 20)
    assert len(find_contaminated_pairs(docs_df, benchmark_df)) <= 3 * len(
        find_contaminated_pairs(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS[:1]))
    )
    result_df = flag_contaminated(docs_df, benchmark_df)
    assert (
        collect_sorted_rows(result_df, "n_items", "item_id", "reparameterised")
        == [(200, 100, False)] * 20
    )


def test_boilerplate_only_item_requires_full_match(spark):
    phrases = [generate_prose(seed + 20, 15).lower() for seed in range(20)]
    shared_middle = generate_prose(19, 8).lower()
    items = [
        f"{prefix} {shared_middle} {suffix}"
        for prefix in phrases[:10]
        for suffix in phrases[10:]
    ]
    docs_df = make_documents_df(
        spark, [embedded(items[37]), embedded(f"{phrases[3]} {shared_middle}")]
    )
    leaks_df = find_benchmark_leaks(docs_df, make_benchmark_df(spark, enumerate(items)))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [(0, 37)]


def test_matches_short_items_and_languages_without_spaces(spark):
    chinese = "小明有{}个苹果他给了小红两个请问他现在还剩下多少个苹果"
    thai = "เมืองหลวงของประเทศไทยคือเมืองอะไร"
    benchmark_df = make_benchmark_df(
        spark, enumerate([chinese.format(5), thai, "Define quantum entanglement."])
    )
    passages = {
        chinese.format(5): 0,
        f"今天的作业是{chinese.format(12)}请写出过程": 0,
        f"คำถาม{thai}ครับ": 1,
        "Define quantum entanglement.": 2,
        "Homework\ndefine quantum entanglement\nis due": 2,
        "We define quantum entanglement as follows.": None,
        "他现在还剩下多少个苹果": None,
    }
    actual = (
        flag_contaminated(make_documents_df(spark, list(passages)), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_id for row in actual] == list(passages.values())


def test_injected_questions_match_iff_slot_values_are_consistent(spark):
    rng = random.Random(5)
    values_by_kind = {
        "name": "Anna Ben Eve Omar Kim Ravi".split(),
        "number": "3 17 2.5 1,200 nine forty".split(),
        "unit": "miles grams hours euros liters volts".split(),
    }

    def is_consistent(slots, slot_values):
        return all(
            (a == b) == (x == y) or (a != b and a[0] != "name")
            for (a, x), (b, y) in itertools.combinations(
                zip(slots, slot_values, strict=True), 2
            )
        )

    items, doc_texts, expected = [], [], []
    for item_id in range(150):
        slots = [
            (rng.choice(list(values_by_kind)), rng.randrange(2))
            for _ in range(rng.randint(2, 6))
        ]
        phrases = (
            generate_prose(item_id * 9 + n, rng.randint(2, 7)).lower()
            for n in range(len(slots) + 1)
        )
        template = " {} ".join(phrases)
        replacements = {
            kind: rng.sample(values[2:], 2) for kind, values in values_by_kind.items()
        }
        slot_values = [
            replacements[kind][n if item_id % 3 else rng.randrange(2)]
            for kind, n in slots
        ]
        items.append(template.format(*(values_by_kind[kind][n] for kind, n in slots)))
        doc_texts.append(embedded(template.format(*slot_values)))
        expected += [(item_id, item_id)] * is_consistent(slots, slot_values)
    leaks_df = find_benchmark_leaks(
        make_documents_df(spark, doc_texts), make_benchmark_df(spark, enumerate(items))
    )
    assert 100 < len(expected) < 140
    assert (
        sorted(leaks_df.filter("reparameterised")["doc_id", "item_id"].collect())
        == expected
    )


def test_checks_slot_consistency_in_boilerplate(spark):
    def make_question(seed, *values):
        prefix = "{} gives {} pears to {} and then asks {}".format(*values)
        return f"{prefix} {generate_prose(seed + 10, 6).lower()}"

    benchmark_df = make_benchmark_df(
        spark, [(n, make_question(n, "Anna", n, "Ben", "Ben")) for n in range(12)]
    )
    variants = make_question(7, "Eve", 99, "Omar", "Omar"), make_question(
        7, "Eve", 99, "Omar", "Kim"
    )
    leaks_df = find_benchmark_leaks(
        make_documents_df(spark, list(map(embedded, variants))), benchmark_df
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "coverage", "reparameterised"
    ) == [(0, 7, 1, True)]


@pytest.mark.parametrize(
    "copies, broadcast_tokens", [(1, 1_000_000), (9, 1_000_000), (9, 0)]
)
def test_detects_reparameterised_questions_with_many_slots(
    spark, monkeypatch, copies, broadcast_tokens
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_TOKENS", broadcast_tokens)
    train_template = "A train travels {} in {} hours. What is its average speed?"
    # Every window of this question has fewer than four non-slot words.
    running_template = (
        "{} ran 5 km in {} minutes, Ben 8 km in 50 minutes and {} 2 km more."
    )
    debt_template = "{} owes Ben 5 dollars, Carl 7 dollars. How much does {} have to pay back in all?"
    questions = (
        train_template.format("120 km", 2),
        running_template.format("Ann", 30, "Ann"),
        debt_template.format("Ann", "Ann"),
    )
    passages = [
        train_template.format("300 miles", 5),
        running_template.format("Eve", 41, "Eve"),
        debt_template.format("Eve", "Eve"),
        running_template.format("Eve", 41, "Kim").replace("2 km", "2 miles"),
        debt_template.format("Eve", "Kim"),
        "A train travels 300 miles in 5 hours. Nobody gets off.",
    ]
    docs_df = make_documents_df(spark, list(map(embedded, passages)))
    leaks_df = find_benchmark_leaks(
        docs_df, make_benchmark_df(spark, enumerate(questions * copies))
    )
    actual = leaks_df["doc_id", "item_id", "coverage", "reparameterised"].collect()
    assert sorted(actual) == sorted(
        (item_id % 3, item_id, 1, True) for item_id in range(3 * copies)
    )


@pytest.mark.parametrize("copies", [1, 9])
def test_numeric_sequence_counts_towards_coverage_but_is_not_a_leak_alone(
    spark, copies
):
    text = generate_prose(6, 30).lower()
    prefix = " ".join(text.split()[:8])
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 16))) for start in (10, 50)
    )
    benchmark_df = make_benchmark_df(spark, enumerate([f"{text} {numbers}"] * copies))
    passages = [
        f"{text} {other_numbers}",
        f"{prefix} zu {other_numbers}",
        other_numbers,
    ]
    docs_df = make_documents_df(spark, list(map(embedded, passages)))

    leaks = find_benchmark_leaks(docs_df, benchmark_df)[
        "doc_id", "item_id", "coverage"
    ].collect()
    assert sorted(leaks) == [(0, item_id, 1) for item_id in range(copies)]
    assert {doc_id for doc_id, _ in find_contaminated_pairs(docs_df, benchmark_df)} == {
        0,
        1,
    }


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_drops_contaminated_documents_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs_df = make_documents_df(spark, [ORIGINAL_QUESTION, "fine"])
    assert collect_sorted_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark))
    ) == [(1, "fine")]


def test_handles_nulls_long_texts_duplicate_rows_and_conflicting_columns(spark):
    long_text = f"{generate_prose(3, 200_000)} {ORIGINAL_QUESTION}"
    clean_rows = [(1, None), (2, ""), (None, "fine"), (4, "fine"), (4, "fine")]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*clean_rows, (None, ORIGINAL_QUESTION), (4, long_text), (4, long_text)],
        )
    )
    benchmark_df = make_benchmark_df(
        spark,
        [
            (8, ORIGINAL_QUESTION),
            (8, ORIGINAL_QUESTION),
            (7, ORIGINAL_QUESTION),
            (None, ""),
            (9, None),
        ],
    )
    leaks_df = find_benchmark_leaks(docs_df, benchmark_df)
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (4, 7),
        (4, 8),
        (None, 7),
        (None, 8),
    ]
    flagged_df = flag_contaminated(docs_df, benchmark_df).filter("contaminated")
    assert collect_sorted_rows(flagged_df, "doc_id", "n_items", "item_id") == [
        (4, 2, 7),
        (4, 2, 7),
        (None, 2, 7),
    ]
    expected_df = with_conflicting_columns(make_documents_df(spark, clean_rows))
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(expected_df)


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [ORIGINAL_QUESTION]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
