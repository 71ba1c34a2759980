"""Test exact deduplication against reference SQL and manually computed duplicate groups."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from ledgerlake.llm import exact_dedup, jobs
from ledgerlake.llm.exact_dedup import (
    ExactDedupConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from ledgerlake.llm.sql import EXACT_DEDUP_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    collect_sorted_rows,
    make_documents_df,
    run_sql,
    with_conflicting_columns,
)

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(EXACT_DEDUP_SQL, sample_dir)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(jobs.exact_dedup(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "rules", [ExactDedupConfig(), ExactDedupConfig(digest=length, salts=2)]
)
def test_keeps_longest_duplicate_despite_hash_collisions(spark, rules):
    docs_df = make_documents_df(
        spark, ["ab", "a b", "a\tb", "a\v\f\r\nc", "ac", "a b", "AB"]
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df, rules), *DEDUP_RESULT_COLUMNS
    ) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]


def test_null_empty_and_blank_texts_are_duplicates(spark):
    result_df = find_exact_duplicates(make_documents_df(spark, [None, "", " \n"]))
    empty_digest = hashlib.sha256(b"").hexdigest()
    assert (
        collect_sorted_rows(result_df, "keep_id", "group_size", "digest")
        == [(2, 3, empty_digest)] * 3
    )


def test_long_texts_are_compared_in_full(spark):
    prefix = "lorem ipsum " * 300_000
    docs_df = make_documents_df(spark, [f"{prefix}a", f"{prefix}b", f"{prefix} a"])
    assert collect_sorted_rows(find_exact_duplicates(docs_df), "doc_id", "keep_id") == [
        (0, 2),
        (1, 1),
        (2, 2),
    ]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "a"), (5, "a"), (5, "a"), (5, "b"), (None, "c")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df), *DEDUP_RESULT_COLUMNS
    ) == [
        (5, 5, 1, True),
        (5, 5, 3, True),
        (5, 5, 3, True),
        (None, 5, 3, False),
        (None, None, 1, True),
    ]
    expected_df = with_conflicting_columns(
        make_documents_df(spark, [(5, "a"), (5, "b"), (None, "c")])
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs_df)) == collect_sorted_rows(
        expected_df
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_hot_key_uses_salted_partial_aggregation_without_python_udfs(
    spark, monkeypatch
):
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(exact_dedup, "materialize", capture_plan_and_checkpoint)
    docs_df = spark.range(0, 30_000, 1, 20).selectExpr(
        "id doc_id", "string(id * sign(id % 3)) text"
    )
    hot_key_df = find_exact_duplicates(docs_df, ExactDedupConfig(salts=4)).filter(
        "keep_id = 0"
    )
    assert collect_sorted_rows(hot_key_df.groupBy("group_size").count()) == [
        (10_000, 10_000)
    ]
    pre_shuffle_plan = plans[0].rpartition("Exchange")[2]
    assert "partial_min" in pre_shuffle_plan and "salt" in pre_shuffle_plan
    assert "Python" not in plans[0] and "Arrow" not in plans[0]


def test_duplicate_groups_match_python_reference_on_random_input(spark):
    rng, groups = random.Random(0), defaultdict(list)
    texts = [
        "".join(rng.choices("aé \n\t\xa0", k=rng.randrange(6))) or None
        for _ in range(500)
    ]
    for doc_id, text in enumerate(text or "" for text in texts):
        groups[re.sub("[ \t-\r]", "", text)].append((-len(text), doc_id))
    expected = [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]
    docs_df = make_documents_df(spark, texts, partitions=9)
    groups = find_exact_duplicates(docs_df, ExactDedupConfig(salts=4))
    assert collect_sorted_rows(groups, *DEDUP_RESULT_COLUMNS) == sorted(
        expected, key=repr
    )
    assert {row.doc_id for row in drop_exact_duplicates(docs_df).collect()} == {
        e[1] for e in expected
    }
