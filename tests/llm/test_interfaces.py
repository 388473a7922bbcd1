"""Tests for operator contracts (column passthrough, native query plans) and the CLI."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gleanery.llm import queries
from gleanery.llm.__main__ import main
from gleanery.llm.licences import scan_licences
from gleanery.llm.personal_data import find_personal_data
from gleanery.llm.quality_classifier import fit_quality_model, score_quality
from gleanery.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_thresholds,
    fit_thresholds,
    compute_text_stats,
    build_signal_sketches,
)
from gleanery.llm.repeated_passages import remove_repeated_passages
from gleanery.llm.sharding import assign_shards
from gleanery.llm.token_counts import count_tokens
from tests.llm import plain
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, prose
from tests.support.compare import assert_rows_equal

OPERATORS = [
    (find_personal_data, ["spans"]),
    (
        lambda df: score_quality(
            df, fit_quality_model(df, df.withColumn("quality", F.lit(1)))
        ),
        ["score"],
    ),
    (
        lambda df: count_tokens(df, plain.get_tokenizer_path(queries.COUNTING_MODEL)),
        ["n_tokens"],
    ),
    (remove_repeated_passages, ["removed", "n_removed", "longest_copy"]),
    (scan_licences, ["licence"]),
    (lambda df: assign_shards(df, 2), ["shard", "slot"]),
    (
        lambda df: apply_thresholds(
            compute_text_stats(df),
            fit_thresholds(build_signal_sketches(compute_text_stats(df))),
        ),
        ["kept", "base_failed", "failed_rules", *COUNT_COLUMNS],
    ),
]


@pytest.mark.parametrize(
    "operator, added", OPERATORS, ids=[added[0] for _, added in OPERATORS]
)
def test_overwrites_existing_output_columns_and_preserves_other_columns(
    documents, operator, added
):
    passthrough_columns = [
        name
        for name in ("lang", "source", *CONFLICTING_COLUMN_NAMES)
        if name.lower() not in added
    ]
    docs_df = documents([prose(1), None]).withColumns(
        {name: F.lit(name) for name in (*passthrough_columns, *added)}
    )
    result_df = operator(docs_df)
    assert result_df.columns == docs_df.columns
    assert all(
        data_type != "string" for name, data_type in result_df.dtypes if name in added
    )
    assert_rows_equal(
        result_df.drop(*added),
        [(0, prose(1), *passthrough_columns), (1, None, *passthrough_columns)],
    )


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.shard_manifest, queries.rule_verdicts],
)
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, awkward_corpus, query, capsys, monkeypatch
):
    def explain_and_get_writer(df):
        df.explain()
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_get_writer))
    query(spark, awkward_corpus.path).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", plans)


def test_cli_writes_report(spark, awkward_corpus, tmp_path):
    main(["licence-audit", awkward_corpus.path, str(tmp_path / "audit")], spark)
    assert spark.read.parquet(str(tmp_path / "audit")).count() == len(
        awkward_corpus.docs
    )
