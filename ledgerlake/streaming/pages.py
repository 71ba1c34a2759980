"""Incremental table updates from streams of screener batches and ratio pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, struct

from ledgerlake.execution import materialize, run_concurrently, hint_sort_merge_join
from ledgerlake.operators.companies import filter_by_companies
from ledgerlake.operators.ratios import standard_ratios
from ledgerlake.operators.screener import current_cells
from ledgerlake.operators.selection import latest_per_key
from ledgerlake.sinks.table import Table
from ledgerlake.sources.company_pages import latest_ratio_pages, extract_ratio_figures
from ledgerlake.sources.responses import (
    SCREENER_BATCHES,
    filter_readable,
    filter_rejected,
)
from ledgerlake.sources.screener_batches import explode_screener_cells


def merge_screener_cells(batch: DataFrame, target: Table, quarantine: Table) -> None:
    """Merge screener batches into the long-format table of current cells.

    Null and invalid cells are stored too, because they can take precedence over cells that arrive
    in later batches.
    """
    parsed = _materialize_responses(SCREENER_BATCHES.classify(batch))

    def merge() -> None:
        target.merge(
            materialize(current_cells(explode_screener_cells(parsed))), current_cells
        )

    _merge_and_quarantine(parsed, quarantine, merge)


def replace_ratios(
    batch: DataFrame, companies: DataFrame, pages: Table, quarantine: Table
) -> None:
    """Replace the ratios of each company whose latest page is in this batch.

    ``pages`` has one row per company, with the latest page's ratios in a nested array. A page
    without ratios therefore still supersedes older pages that arrive late.
    """
    parsed = _materialize_responses(latest_ratio_pages(batch))

    def merge() -> None:
        current_pages = filter_by_companies(filter_readable(parsed), companies)
        ratio_struct = struct("item", "header", "period_date", "value")
        ratios = standard_ratios(extract_ratio_figures(current_pages))
        ratios_by_symbol = ratios.groupBy("symbol").agg(
            collect_list(ratio_struct).alias("ratios")
        )
        page_metadata = current_pages.select("symbol", "fetched_at", "page_id")
        incoming = page_metadata.join(
            hint_sort_merge_join(ratios_by_symbol), "symbol", "left"
        )
        pages.merge(materialize(incoming), _get_latest_pages)

    _merge_and_quarantine(parsed, quarantine, merge)


def read_ratios(pages: DataFrame) -> DataFrame:
    """Flatten the table written by ``replace_ratios`` to one row per company, ratio and header."""
    return pages.select("symbol", inline("ratios"), "page_id")


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    return latest_per_key(pages, ["symbol"], "page_id")


def _materialize_responses(responses: DataFrame) -> DataFrame:
    """Materialize classified responses with one partition per core for parallel decoding."""
    num_cores = responses.sparkSession.sparkContext.defaultParallelism
    return materialize(responses.repartition(num_cores))


def _merge_and_quarantine(
    parsed: DataFrame, quarantine: Table, merge: Callable[[], None]
) -> None:
    run_concurrently(
        parsed.sparkSession,
        merge,
        lambda: quarantine.upsert(
            materialize(filter_rejected(parsed)), ["response_id"]
        ),
    )
