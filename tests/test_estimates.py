"""Test that approximate aggregates and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from gleanery.plans.documents import queries as documents
from gleanery.plans.documents.profile import sample_per_collection
from gleanery.plans.documents.store import filter_valid_documents
from gleanery.plans.movies import queries as movies
from gleanery.plans.quotes import queries as quotes
from gleanery.plans.quotes import sql
from gleanery.sources.tables import DOC_STORE, MOVIES
from tests.support.compare import assert_rows_equal
from tests.support.plain import parse_json


def is_within_rank_tolerance(values: list, estimate, quantile: float) -> bool:
    """Return whether the estimate occurs in the sorted values within 1% rank error of the quantile."""
    left_rank = bisect_left(values, estimate)
    right_rank = bisect_right(values, estimate)
    n = len(values)
    return (
        left_rank < right_rank
        and left_rank <= (quantile + 0.01) * n + 1
        and right_rank >= (quantile - 0.01) * n - 1
    )


def test_distinct_counts(spark, data):
    exact = {
        row[:2]: row[2:] for row in data.sql(sql.EXACT_COUNTS_PER_PERIOD).fetchall()
    }
    estimated = {
        row[:2]: row[2:]
        for row in quotes.approx_daily_symbols(spark, data.path).collect()
    }
    assert estimated.keys() == exact.keys()
    for period, (n_rows, *counts) in exact.items():
        assert estimated[period][0] == n_rows
        assert all(
            abs(actual - expected) <= max(2, 0.05 * expected)
            for actual, expected in zip(estimated[period][1:], counts)
        )


def test_price_quantiles(spark, data):
    prices = dict(data.sql(sql.SORTED_PRICES_PER_SYMBOL).fetchall())
    rows = quotes.approx_quote_quantiles(spark, data.path).collect()
    assert {row.symbol: row.n_ticks for row in rows} == {
        symbol: len(values) for symbol, values in prices.items()
    }
    for row in rows:
        assert all(
            is_within_rank_tolerance(prices[row.symbol], *pair)
            for pair in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]
        )


def test_vote_buckets(spark, data):
    votes = sorted(
        row.vote_count for row in data.rows(MOVIES) if row.vote_count is not None
    )
    buckets = sorted(movies.vote_auto_buckets(spark, data.path).collect())
    assert [bucket.bucket_no for bucket in buckets] == (
        list(range(1, 11)) if votes else []
    )
    cumulative_count = 0
    for bucket in buckets:
        cumulative_count += bucket.n_rows
        assert is_within_rank_tolerance(
            votes, bucket.upper_votes, bucket.bucket_no / 10
        )
        assert cumulative_count == bisect_right(votes, bucket.upper_votes)
    assert cumulative_count == len(votes)


def test_document_sample_is_uniform_and_independent_of_row_order(spark, data):
    sample = documents.document_sample(spark, data.path).collect()
    collections = {}
    for row in data.rows(DOC_STORE):
        if isinstance(parse_json(row.doc_json), dict):
            collections.setdefault((row.db_name, row.coll_name), []).append(
                tuple(vars(row).values())
            )
    sampled_rows = set(map(tuple, sample))
    assert (
        len(sample)
        == len(sampled_rows)
        == sum(min(len(rows), 100) for rows in collections.values())
    )
    for rows in collections.values():
        quartiles = [
            4 * i // len(rows)
            for i, row in enumerate(sorted(rows))
            if row in sampled_rows
        ]
        assert len(quartiles) == min(len(rows), 100)
        assert len(rows) < 400 or all(
            8 <= quartiles.count(quartile) <= 45 for quartile in range(4)
        )

    shuffled_df = (
        DOC_STORE.load(spark, data.path)
        .repartition(5)
        .sortWithinPartitions(F.desc("doc_json"))
    )
    assert_rows_equal(
        sample_per_collection(filter_valid_documents(shuffled_df)), sample
    )
