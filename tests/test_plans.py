"""Test physical plan properties that cannot be verified from query results."""

import os
import re

import pytest
from gleanery.plans.documents import queries as documents
from gleanery.plans.movies import queries as movies
from gleanery.plans.prices import queries as prices
from gleanery.plans.quotes import queries as quotes
from gleanery.plans.web import queries as web
from gleanery.sources.tables import MOVIES


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query) -> str:
        query(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1").explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_operators(plan: str, operator_name: str) -> list[str]:
    """Return the description of each operator with the given name in a formatted plan."""
    return re.findall(
        rf"^\(\d+\) {operator_name}\b.*?(?=\n\n|\Z)", plan, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    "query",
    [
        quotes.market_quotes_extract,
        quotes.market_schedule_coverage,
        quotes.market_table_layouts,
        prices.history_page_coverage,
        movies.movie_cards_extract,
        web.html_table_rows,
        web.html_select_text,
        web.page_links,
    ],
)
def test_html_is_parsed_once_and_never_shuffled(plan_of, query):
    plan = plan_of(query)
    assert len(find_plan_operators(plan, "ArrowEvalPython")) == 1
    assert not any(
        "html#" in exchange for exchange in find_plan_operators(plan, "Exchange")
    )


@pytest.mark.parametrize(
    "query",
    [
        quotes.csv_type_inference,
        quotes.market_as_of,
        quotes.stale_symbols,
        quotes.frequent_symbols,
        prices.price_gap_fill,
        prices.price_exponential_average,
        documents.document_find_nested,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, query):
    assert not re.search("Python|InArrow|InPandas|NestedLoop|Cartesian", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        quotes.top_movers,
        prices.price_history_preview,
        movies.top_movies_per_genre,
        documents.document_sample,
    ],
)
def test_top_n_limit_is_applied_before_each_shuffle(plan_of, query):
    assert (
        sum(
            "Partial" in limit
            for limit in find_plan_operators(plan_of(query), "WindowGroupLimit")
        )
        == 2
    )


def test_price_series_scan_prunes_unused_columns(plan_of):
    plan = plan_of(prices.symbol_trend_fit)
    assert (
        "struct<row_id:bigint,symbol:string,trade_date:string,close_price:string>"
        in plan
    )
