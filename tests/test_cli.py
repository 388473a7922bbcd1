"""End-to-end tests for the CLI."""

import json

import pytest

from gleanery import cli
from gleanery.plans.quotes.live_market import open_live_market
from gleanery.sources.tables import DAG_RUNS
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_command_help_includes_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_query_help_lists_all_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query_fn.__doc__ in help_text
        for name, query_fn in cli.QUERIES.items()
    )


def test_find_returns_inserted_documents(spark, tmp_path, capsys):
    store_path = str(tmp_path / "store")
    output_dir = tmp_path / "found"
    cli.main(
        [
            "insert-payload",
            store_path,
            "db",
            "films",
            '[{"rank": 1}, {"_id": "b", "rank": 2}]',
            "--insert-many",
        ],
        spark,
    )
    assert capsys.readouterr().out.count("inserted") == 2
    for filter_args in ('--where _id eq "b"', "--where rank gt 1 --where rank lt 3"):
        cli.main(
            [
                "find-documents",
                store_path,
                "db",
                "films",
                str(output_dir),
                *filter_args.split(),
            ],
            spark,
        )
        documents = [
            json.loads(line)
            for path in output_dir.glob("*.txt")
            for line in path.read_text().splitlines()
        ]
        assert documents == [{"_id": "b", "rank": 2}]


def test_csv_files_are_staged_once_and_upserted(spark, tmp_path, capsys):
    (tmp_path / "quotes.csv").write_text("Symbol,LTP\nA,1.5\n")
    paths = [
        str(tmp_path / name) for name in ("files", "collection", "log", "rejected")
    ]
    for _ in range(2):
        cli.main(["gather-quote-files", str(tmp_path / "quotes.csv"), paths[0]], spark)
    assert capsys.readouterr().out.split() == ["1", "0"]
    cli.main(["upsert-staged-files", *paths], spark)
    assert_rows_equal(
        open_live_market(spark, paths[1]).read().select("symbol", "ltp"), [("A", 1.5)]
    )


def test_parses_date_arguments_and_options(spark, awkward, tmp_path, capsys):
    cli.main(
        [
            "delete-run",
            str(tmp_path),
            "2024-01-07",
            "o'x",
            "--seed-path",
            DAG_RUNS.path_in(awkward.path),
        ],
        spark,
    )
    assert int(capsys.readouterr().out) == 1
