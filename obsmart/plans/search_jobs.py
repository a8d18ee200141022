"""Jobs over user searches (``search_requests``) and stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart import presets
from obsmart.operators import search as Q
from obsmart.operators import serving as S
from obsmart.operators import star as St
from obsmart.session import new_run_dir
from obsmart.sources.sinks import stored
from obsmart.sources.tables import read_table

SEARCHES = "search_requests"
HISTORY = "reading_history"


def history_index(readings: DataFrame, limit: int = presets.HISTORY_LIMIT) -> DataFrame:
    """One row per lower-cased current city name with its newest readings as a list."""
    return S.history_lists(S.city_history_by_name(readings, St.current_attributes(readings), limit))


def stored_history_index(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """:func:`history_index` as a table under ``root``, so that joins can split a name searched very often."""
    return stored(history_index(read_table(spark, data_dir, HISTORY)), f"{root}/history_index")


def normalize_search_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search: typed length, acceptance, trimmed key and rejection reason."""
    return Q.normalize_search_key(read_table(spark, data_dir, SEARCHES))


def shape_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live provider answer as a city block and a current-conditions block."""
    return Q.shape_current(read_table(spark, data_dir, SEARCHES))


def search_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted searches with live conditions and the newest stored readings of that name."""
    searches = read_table(spark, data_dir, SEARCHES)
    return Q.enrich_with_history(searches, stored_history_index(spark, data_dir, new_run_dir(spark, "search_enrich")))


def search_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answered search as the texts of its result card."""
    searches = read_table(spark, data_dir, SEARCHES)
    return Q.search_cards(searches, stored_history_index(spark, data_dir, new_run_dir(spark, "search_card")))


def search_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches the provider could not answer, by lower-cased key and status."""
    return Q.search_miss_report(read_table(spark, data_dir, SEARCHES))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the
# search jobs return; tests compare the jobs with it.

_TRIMMED = "trim(query_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

NORMALIZED_SEARCH_KEYS_SQL = f"""
SELECT request_id, length(query_text)::INT AS length,
       length(query_text) BETWEEN 1 AND 100 AND length({_TRIMMED}) > 0 AS accepted,
       CASE WHEN length(query_text) BETWEEN 1 AND 100 AND length({_TRIMMED}) > 0 THEN {_TRIMMED} END AS search_key,
       CASE WHEN length(query_text) BETWEEN 1 AND 100 AND length({_TRIMMED}) > 0 THEN NULL
            WHEN length(query_text) > 100 THEN 'too_long'
            WHEN length(query_text) = 0 THEN 'empty' ELSE 'blank' END AS reason
FROM search_requests
"""

SEARCH_MISSES_SQL = f"""
SELECT lower({_TRIMMED}) AS search_key, live_status, count(*) AS searches,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM search_requests
WHERE length(query_text) BETWEEN 1 AND 100 AND length({_TRIMMED}) > 0 AND live_status IS DISTINCT FROM 200
GROUP BY ALL
"""
