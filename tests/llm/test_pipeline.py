"""End-to-end pipeline tests, checked against the reference implementations of its stages."""

import corpus_pipeline
from gleanery.llm.tables import load_documents
from gleanery.sources.scratch import materialize
from tests.llm import plain
from tests.llm.corpora import Corpus, junk, prose
from tests.support.compare import assert_rows_equal


def test_each_stage_processes_previous_stage_output(spark, corpus):
    stage_dfs = [load_documents(spark, corpus.path)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus.path), name))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, masked = (
        [row[:2] for row in df.collect()] for df in stage_dfs[:-1]
    )

    assert set(filtered) <= set(raw) and len(filtered) >= 0.7 * len(raw)
    labels = plain.find_connected_components(
        [plain.simhash(text) for _, text in filtered], 2
    )
    assert sorted(labels[plain.simhash(text)] for _, text in deduplicated) == sorted(
        set(labels.values())
    )
    similarities = plain.compute_max_similarities(
        deduplicated, corpus.rows("benchmark", "item_id", "text")
    )
    assert set(decontaminated) == {
        doc for doc, similarity in zip(deduplicated, similarities) if similarity < 0.8
    }
    assert len(masked) == len(decontaminated) and not any(
        plain.find_base_pii_spans(text) for _, text in masked
    )
    assert_rows_equal(
        stage_dfs[-1].drop("sequence_id", "offset", "token_ids"),
        plain.expected_chunk_rows(masked),
    )


def test_packed_sequences_contain_only_clean_text(spark, tmp_path):
    clean_docs = [(n, prose(n)) for n in range(20)]
    rejected_docs = [(n, junk(n)) for n in range(20, 40)] + [
        (40, prose(3)),
        (41, f"{prose(41)} {prose('item', 25)}"),
    ]
    # The email address is synthetic.
    pii_doc = (42, f"{prose(42)} someone@mail.example")
    labels = [(n, int(n < 20)) for n in range(40)]
    corpus = Corpus.of(
        tmp_path,
        [*clean_docs, *rejected_docs, pii_doc],
        labels,
        [(1, prose("item", 25))],
    )
    chunks_df = corpus_pipeline.run(spark, corpus.path).drop(
        "sequence_id", "offset", "token_ids"
    )
    assert_rows_equal(
        chunks_df,
        plain.expected_chunk_rows([*clean_docs, (42, f"{prose(42)} [EMAIL]")]),
    )
