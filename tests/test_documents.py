"""Tests for the document insert, find and aggregate commands and for field profiling."""

import json
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gleanery.plans.documents import films, inserts, queries
from gleanery.plans.documents.store import get_collection_documents
from gleanery.sources.tables import DOC_INSERTS, DOC_STORE
from tests.support.awkward import make_timestamp
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.datasets import write_rows
from tests.support.plain import parse_json
from tests.support.plain_documents import read_documents
from tests.support.settings import settings

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def read_json_lines(directory) -> list[dict]:
    return [
        json.loads(line)
        for path in directory.glob("*.txt")
        for line in path.read_text().splitlines()
    ]


def get_numeric_values(documents, field: str) -> list:
    return [
        document[field]
        for document in documents
        if type(document.get(field)) in (int, float)
    ]


def write_doc_store(directory, **collections: list[str]) -> str:
    rows = [
        ("db", name, str(doc_id), text)
        for name, texts in collections.items()
        for doc_id, text in enumerate(texts)
    ]
    write_rows(
        directory / "seed.parquet",
        DOC_STORE,
        [(doc_no, *row) for doc_no, row in enumerate(rows)],
    )
    return str(directory)


def test_insert_reports_outcome_per_document(spark, data):
    existing_keys = {
        (row.db_name, row.coll_name, row.doc_id) for row in data.rows(DOC_STORE)
    }
    expected = []
    for command in sorted(
        data.rows(DOC_INSERTS),
        key=lambda command: (command.issued_at, command.command_id),
    ):
        collection = command.db_name, command.coll_name
        documents = (
            parse_json(command.payload)
            if command.insert_many
            else [parse_json(command.payload)]
        )
        if not (
            isinstance(documents, list)
            and documents
            and all(isinstance(document, dict) for document in documents)
        ):
            expected.append(
                (command.command_id, None, *collection, None, None, "bad_payload")
            )
            continue
        for doc_pos, document in enumerate(documents):
            given_id = document["_id"] if isinstance(document.get("_id"), str) else None
            outcome = "bad_id" if "_id" in document and given_id is None else "inserted"
            if given_id is not None and (*collection, given_id) in existing_keys:
                outcome = "duplicate_id"
            existing_keys.add((*collection, given_id))
            expected.append(
                (
                    command.command_id,
                    doc_pos,
                    *collection,
                    given_id,
                    len(document.keys() - {"_id"}),
                    outcome,
                )
            )

    result_df = queries.document_insert(spark, data.path)
    assert_rows_equal(result_df.drop("doc_id"), expected)
    assert result_df.filter(
        "(outcome = 'inserted') != (doc_id IS NOT NULL) OR doc_id != given_id"
    ).isEmpty()
    generated_keys = collect_sorted_rows(
        result_df.filter("given_id IS NULL")
        .select("db_name", "coll_name", "doc_id")
        .dropna()
    )
    assert len(set(generated_keys) - existing_keys) == len(generated_keys)


def test_inserts_are_ordered_by_issue_time_and_idempotent(spark, tmp_path):
    write_rows(
        tmp_path / "store" / "old.parquet", DOC_STORE, [(7, "db", "old", "x", "{}")]
    )
    commands = [
        (
            1,
            make_timestamp(hours=1),
            "db",
            "new",
            True,
            '[{"_id": "x", "a": [1, {"b": null}]}, {"é": 2.5}]',
        ),
        (2, make_timestamp(), "db", "old", False, '{"c": null}'),
        (3, make_timestamp(), "db", "old", False, '{"_id": "x"}'),
    ]
    paths = (
        write_rows(tmp_path / "commands", DOC_INSERTS, commands),
        str(tmp_path / "store"),
        str(tmp_path / "refused"),
    )
    result_df = inserts.insert_documents(spark, *paths)
    assert_rows_equal(
        spark.read.parquet(paths[2]).select("command_id", "outcome"),
        [(3, "duplicate_id")],
    )
    rerun_df = inserts.insert_documents(spark, *paths)
    assert collect_sorted_rows(
        rerun_df.filter("given_id IS NULL")
    ) == collect_sorted_rows(result_df.filter("given_id IS NULL"))

    stored_rows = [
        (row[0], row[2], json.loads(row[4]))
        for row in collect_sorted_rows(DOC_STORE.read(spark, paths[1]))
    ]
    assert stored_rows == [
        (7, "old", {}),
        (8, "old", {"c": None}),
        (9, "new", {"a": [1, {"b": None}]}),
        (10, "new", {"é": 2.5}),
    ]


def test_field_profile(spark, data):
    def iter_field_paths(fields: dict, prefix: str = ""):
        for name, value in fields.items():
            yield prefix + name, JSON_TYPES.get(type(value), "null")
            if isinstance(value, dict):
                yield from iter_field_paths(value, f"{prefix}{name}.")

    collection_sizes = Counter()
    field_counts = Counter()
    for row in data.rows(DOC_STORE):
        if isinstance(document := parse_json(row.doc_json), dict):
            collection_sizes[row.db_name, row.coll_name] += 1
            field_counts.update(
                (row.db_name, row.coll_name, *path)
                for path in set(iter_field_paths(document))
            )
    expected = [
        (*key, n_docs, collection_sizes[key[:2]])
        for key, n_docs in field_counts.items()
    ]
    assert_rows_equal(queries.collection_field_profile(spark, data.path), expected)


def test_documents_are_read_back_by_id(spark, data):
    documents_by_key = {
        (row.db_name, row.coll_name, row.doc_id): parse_json(row.doc_json)
        for row in data.rows(DOC_STORE)
    }
    actual_rows = {
        row[:2]: row for row in queries.document_read_back(spark, data.path).collect()
    }
    for command in sorted(
        data.rows(DOC_INSERTS),
        key=lambda command: (command.issued_at, command.command_id),
    ):
        documents = (
            parse_json(command.payload)
            if command.insert_many
            else [parse_json(command.payload)]
        )
        is_valid = isinstance(documents, list) and all(
            isinstance(document, dict) for document in documents
        )
        for doc_pos, document in enumerate(documents if is_valid else []):
            if isinstance(document.get("_id", ""), str):
                row = actual_rows.pop((command.command_id, doc_pos))
                doc_key = (
                    command.db_name,
                    command.coll_name,
                    document.get("_id", row.doc_id),
                )
                assert row[2:7] == (
                    *doc_key[:2],
                    document.get("_id"),
                    doc_key[2],
                    doc_key not in documents_by_key,
                )
                stored_document = documents_by_key.setdefault(doc_key, document)
                expected = (
                    stored_document | {"_id": row.doc_id}
                    if isinstance(stored_document, dict)
                    else None
                )
                assert (row.field_names, parse_json(row.found_json or "")) == (
                    expected and sorted(expected),
                    expected,
                )
    assert not actual_rows


def test_insert_preserves_numeric_precision(spark, tmp_path):
    payload = (
        '{"a":1e999,"b":'
        + "123456789" * 5
        + r',"c":[1.0,-0,{"d":1.50E-400}],"e":[0,"7"],"f":"1 \" [0,\"2\"] \\"}'
    )
    inserts.insert_payload(spark, str(tmp_path), "db", "c", payload)
    assert_rows_equal(
        DOC_STORE.read(spark, str(tmp_path)).select("doc_json"), [(payload,)]
    )


def test_malformed_numbers_are_rejected_as_bad_payload(spark, tmp_path):
    # Synthetic, intentionally malformed JSON.
    payloads = [
        f'{{"a": {number}}}'
        for number in ("01", "1.", "-", "1e", "1.2.3", "+1", ".5", "1 2", "-Infinity")
    ]
    rows = [
        (n, make_timestamp(), "db", "c", False, payload)
        for n, payload in enumerate(payloads)
    ]
    commands_df = spark.createDataFrame(rows, DOC_INSERTS.schema)
    assert_rows_equal(
        inserts.apply_insert_commands(commands_df, str(tmp_path)).select("outcome"),
        [("bad_payload",)] * len(payloads),
    )


def test_review_aggregates_are_merged_into_films(spark, data):
    reviews_by_film = defaultdict(list)
    for _, review in read_documents(data, "reviews"):
        if isinstance(review.get("film"), str):
            reviews_by_film[review["film"]].append(review)
    existing_ids = {
        row.doc_id
        for row in data.rows(DOC_STORE)
        if (row.db_name, row.coll_name) == ("catalog", "films")
    }
    expected = {row.doc_id: film for row, film in read_documents(data, "films")}
    expected |= dict.fromkeys(reviews_by_film.keys() - existing_ids, {})
    merged_rows = queries.document_aggregate_merge(spark, data.path).collect()
    assert sorted(row.doc_id for row in merged_rows) == sorted(expected)
    for row in merged_rows:
        film = {
            name: value for name, value in expected[row.doc_id].items() if name != "_id"
        }
        aggregates, action = {}, "kept"
        if row.doc_id in reviews_by_film:
            stars = get_numeric_values(reviews_by_film[row.doc_id], "stars")
            action = "updated" if row.doc_id in existing_ids else "inserted"
            mean_stars = pytest.approx(statistics.fmean(stars)) if stars else None
            aggregates = {
                "n_reviews": len(reviews_by_film[row.doc_id]),
                "mean_stars": mean_stars,
            }
        assert row[1:5] == (
            action,
            aggregates.get("n_reviews"),
            aggregates.get("mean_stars"),
            len(film | aggregates),
        )
        assert json.loads(row.doc_json) == film | aggregates


def test_skewed_film_reviews_are_split_into_full_chunks_across_partitions(
    spark, tmp_path
):
    reviews = [json.dumps({"film": str(n % 3 and n)}) for n in range(900)]
    store_df = DOC_STORE.read(
        spark, write_doc_store(tmp_path, films=["{}"] * 4, reviews=reviews)
    )
    with settings(
        spark,
        {
            "autoBroadcastJoinThreshold": -1,
            "adaptive.coalescePartitions.enabled": False,
        },
    ):
        chunks_df = films.chunk_reviews(
            *(
                get_collection_documents(store_df, "db", name)
                for name in ("films", "reviews")
            ),
            7,
        )
        rows = collect_sorted_rows(
            chunks_df.select(
                "doc_id", "part_no", F.size("reviews"), F.spark_partition_id()
            )
        )
    assert [row[:3] for row in rows] == [
        *(("0", part_no, 7) for part_no in range(42)),
        *[("0", 42, 6), ("1", 0, 1), ("2", 0, 1), ("3", None, None)],
    ]
    assert len({row[3] for row in rows if row[0] == "0"}) >= 4
