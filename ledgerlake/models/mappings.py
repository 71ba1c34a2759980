"""Suggest chart-of-accounts items for unmapped concepts and page titles.

The score combines two signals: string similarity to a known name, and figures that match those the
same filer reported under a chart item. Both are computed with equi-joins whose fan-out per row is
bounded by the number of chart entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
    zeroifnull,
)

from ledgerlake.execution import materialize
from ledgerlake.functions.accounting import BALANCE_SHEET, is_flow_statement
from ledgerlake.functions.periods import period_header
from ledgerlake.operators.companies import get_listed_filers
from ledgerlake.operators.filings import get_chart_items, map_facts_to_items
from ledgerlake.operators.quality import find_unmapped_facts
from ledgerlake.operators.selection import top_n_per_key
from ledgerlake.operators.vocabulary import UNKNOWN_STATEMENT, Vocabulary

MAX_SUGGESTIONS = 3

# Names that share only one word, such as "charges", score below this threshold.
MIN_SCORE = 0.65

# Pseudo-count of non-matching figures, so that a single chance match is only weak evidence.
PRIOR_MISSES = 2

NAME_KEY = ["source", "raw_name"]
FIGURE_KEY = ["cik", "header", "value"]


def find_unmapped_figures(
    facts: DataFrame,
    page_figures: DataFrame,
    companies: DataFrame,
    concept_map: DataFrame,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Return the distinct figures reported under unmapped concepts or unmapped page titles."""
    from_concepts = find_unmapped_facts(facts, concept_map).select(
        lit("concept").alias("source"),
        col("concept").alias("raw_name"),
        isnull("start_date").alias("is_balance"),
        *_fact_figure_columns(),
    )
    from_titles = (
        vocabulary.resolve(page_figures, "title")
        .filter(col("statement_type") == UNKNOWN_STATEMENT)
        .join(vocabulary.metrics, "item", "left_anti")
        .join(get_listed_filers(companies), "symbol", "left")
        .selectExpr(
            "'title'",
            "title",
            "page_kind = 'balance'",
            "cik",
            "header",
            "original_value",
        )
    )
    return from_concepts.union(from_titles).distinct()


def suggest_items(
    unmapped: DataFrame,
    facts: DataFrame,
    concept_map: DataFrame,
    item_aliases: DataFrame,
) -> DataFrame:
    """Return the top chart items and their scores for each name from ``find_unmapped_figures``.

    Balances are never matched with flows. A name with no match gets one row with a null item,
    which suggests that it needs a new chart item.
    """
    unmapped = materialize(unmapped)
    names = unmapped.groupBy(*NAME_KEY).agg(
        count("*").alias("figures"),
        (count_if("is_balance") * 2 > count("*")).alias("is_balance"),
    )
    known_names = (
        concept_map.select(explode(array("concept", "item")).alias("spelling"), "item")
        .union(item_aliases.select("alias_name", "standard_name"))
        .distinct()
    )
    candidates = _compute_name_similarities(names, known_names).join(
        _count_matching_figures(unmapped, map_facts_to_items(facts, concept_map)),
        [*NAME_KEY, "item"],
        "full",
    )
    statement = col("statement_type")
    similarity = zeroifnull("name_similarity")
    agreement = zeroifnull("equal_figures") / (col("figures") + PRIOR_MISSES)
    is_incompatible = when(col("is_balance"), is_flow_statement(statement)).otherwise(
        statement == BALANCE_SHEET
    )
    scored = (
        candidates.join(names, NAME_KEY)
        .join(get_chart_items(concept_map), "item")
        .filter(~is_incompatible)
        .select(
            *NAME_KEY,
            "item",
            similarity.alias("name_similarity"),
            agreement.alias("figure_agreement"),
            (1 - (1 - similarity) * (1 - agreement)).alias("score"),
        )
        .filter(col("score") >= MIN_SCORE)
    )
    suggestions = top_n_per_key(
        scored, NAME_KEY, [desc("score"), "item"], MAX_SUGGESTIONS
    )
    return names.join(suggestions, NAME_KEY, "left").select(
        *NAME_KEY,
        "figures",
        "place",
        "item",
        "name_similarity",
        "figure_agreement",
        "score",
    )


def _compute_name_similarities(names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Compute the highest trigram Dice coefficient between each name and an item's known names."""

    def explode_trigrams(df: DataFrame, name_col: str, size_col: str) -> DataFrame:
        with_trigrams = df.withColumn("triples", _char_trigrams(col(name_col)))
        trigram = explode_outer("triples").alias("triple")
        return with_trigrams.select(
            *df.columns, array_size("triples").alias(size_col), trigram
        )

    dice = 2 * col("count") / (col("own_size") + col("known_size"))
    return (
        explode_trigrams(names.select(*NAME_KEY), "raw_name", "own_size")
        .join(explode_trigrams(known_names, "spelling", "known_size"), "triple")
        .groupBy(*NAME_KEY, "item", "spelling", "own_size", "known_size")
        .count()
        .groupBy(*NAME_KEY, "item")
        .agg(F.max(dice).alias("name_similarity"))
    )


def _char_trigrams(name: Column) -> Column:
    """Return a name's distinct character trigrams, splitting words on separators and camel case."""
    words = regexp_replace(name, r"[^\p{L}\p{N}]+|(?<=\p{Ll})(?=\p{Lu})", " ")
    padded = concat(lit(" "), trim(lower(words)), lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?=(...))"), 1))


def _count_matching_figures(unmapped: DataFrame, mapped_facts: DataFrame) -> DataFrame:
    """Count each name's figures that equal an item's nonzero value for that filer and period."""
    nonzero = mapped_facts.filter(col("val") != 0)
    mapped = nonzero.groupBy(*_fact_figure_columns()).agg(
        collect_set("item").alias("items")
    )
    matches = unmapped.join(mapped, FIGURE_KEY).select(
        *NAME_KEY, explode("items").alias("item")
    )
    return matches.groupBy(*NAME_KEY, "item").agg(count("*").alias("equal_figures"))


def _fact_figure_columns() -> list[Column]:
    header = period_header(col("fp"), col("fy"))
    return [col("cik"), header.alias("header"), col("val").alias("value")]
