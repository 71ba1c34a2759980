"""Collocation mining: find phrases whose words occur together far more often than apart.

Each split of a phrase into two parts is scored as the squared phrase count divided by the product
of the part counts. The phrase's score is the minimum over all splits.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
)

from ledgerlake.execution import materialize
from ledgerlake.llm.phrase_counts import frequent_phrases
from ledgerlake.operators.ordering import with_row_numbers
from ledgerlake.operators.skew import fits_broadcast

# The score of a phrase whose parts never occur outside it.
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class PhraseConfig:
    """Candidate phrase thresholds and the number of results to report per language.

    A candidate has two to ``max_words`` words and occurs at least ``min_count`` times. It is
    dropped if a longer candidate containing it covers at least ``nested_percent`` of its count.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50
    top: int = 2000


def score_phrases(docs: DataFrame, config: PhraseConfig = PhraseConfig()) -> DataFrame:
    """Score the candidate phrases in ``docs`` (``text``, ``lang``) not subsumed by a longer one.

    Returns ``lang``, the single-spaced ``phrase``, its count ``a``, the part counts ``l`` and ``r``
    at its lowest-scoring split, the language's word count ``n``, and the ``score``
    floor(MAX_SCORE * a * a / (l * r)), in exact arithmetic. Ties go to the earliest split.

    A null language becomes 'und', a null or empty text has no words, and texts are never truncated.
    Duplicate rows are all counted. The result is empty if there are no candidates.
    """
    phrases, totals = frequent_phrases(docs, config.max_words, config.min_count)
    size, split_pos = F.size("words"), col("cut")

    def select_counts(text: str, count: str) -> DataFrame:
        return phrases.select(
            "lang", _join_words(1, size).alias(text), col("count").alias(count)
        )

    a, left, right = (f"cast({name} as decimal(19))" for name in "alr")
    score = expr(f"({a} * {a} * {MAX_SCORE}) div ({left} * {right})").alias("score")
    candidates = (
        phrases.filter(size > 1)
        .withColumn("cut", explode(sequence(lit(1), size - 1)))
        .select(
            "lang",
            "cut",
            col("count").alias("a"),
            _join_words(1, size).alias("phrase"),
            _join_words(1, split_pos).alias("head"),
            _join_words(split_pos + 1, size).alias("tail"),
        )
        .join(select_counts("head", "l"), ["lang", "head"])
        .join(select_counts("tail", "r"), ["lang", "tail"])
        .groupBy("lang", "phrase")
        .agg(F.min(struct(score, "cut", "a", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "weakest.*")
    )
    # The most frequent phrase containing a candidate is always just one word longer.
    subphrase = explode(array(_join_words(1, size - 1), _join_words(2, size))).alias(
        "phrase"
    )
    superphrase_counts = (
        phrases.filter(size > 2)
        .select("lang", subphrase, "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    is_standalone = col("longer") * 100 < col("a") * config.nested_percent
    return (
        candidates.join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(isnull("longer") | is_standalone)
        .join(_broadcast_language_stats(totals), "lang")
        .select("lang", "phrase", "a", "l", "r", "n", "score")
    )


def top_collocations(
    docs: DataFrame, config: PhraseConfig = PhraseConfig()
) -> DataFrame:
    """Return the top ``score_phrases`` results per language, with a 1-based ``rank``.

    Ties are broken by count, then by the phrase's UTF-8 bytes.
    """
    order = ["lang", desc("score"), desc("a"), "phrase"]
    # Range-sort all languages together to avoid sending a whole language to one task.
    numbered = with_row_numbers(
        materialize(score_phrases(docs, config)), order, "place"
    )
    offsets = _broadcast_language_stats(
        numbered.groupBy("lang").agg(F.min("place").alias("first_place"))
    )
    rank = (col("place") - col("first_place") + 1).alias("rank")
    ranked = numbered.join(offsets, "lang").select(
        "lang", rank, "phrase", *"alrn", "score"
    )
    return ranked.filter(col("rank") <= config.top)


def _broadcast_language_stats(stats: DataFrame) -> DataFrame:
    """Materialize per-language statistics and broadcast them if they are small enough."""
    stats = materialize(stats)
    return broadcast(stats) if fits_broadcast(stats) else stats


def _join_words(first: Column | int, count: Column) -> Column:
    """Join up to ``count`` of a phrase's ``words`` with spaces, starting at position ``first``."""
    return array_join(F.slice("words", first, count), " ")
