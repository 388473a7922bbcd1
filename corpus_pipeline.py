"""Build packed training sequences from a corpus folder.

The pipeline filters out low-quality, near-duplicate and benchmark-contaminated documents, masks PII, and packs the rest.
Each stage's output is materialized as Parquet under ``spark.checkpoint.dir``, so earlier stages are never recomputed.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gleanery.llm import queries
from gleanery.llm.decontamination import drop_contaminated, find_benchmark_passages
from gleanery.llm.near_duplicates import drop_near_duplicates
from gleanery.llm.packing import assemble_sequences, pack_chunks
from gleanery.llm.personal_data import mask_personal_data
from gleanery.llm.quality_classifier import drop_low_quality, fit_quality_model
from gleanery.llm.tables import BENCHMARK, load_documents
from gleanery.session import build_session
from gleanery.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(
        docs,
        fit_quality_model(docs, queries.load_training_labels(spark, sf_dir)),
        queries.MIN_QUALITY,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus folder's benchmark."""
    return drop_contaminated(
        docs, find_benchmark_passages(docs, BENCHMARK.load(spark, sf_dir))
    )


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders."""
    return mask_personal_data(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its ``token_ids``, a position in a training sequence."""
    packed_df = pack_chunks(
        queries.build_training_chunks(docs), queries.SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", mask_documents),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the corpus documents and return the output of the final stage.

    Every stage treats null text as empty. Duplicate rows are removed during near-deduplication, extra columns
    pass through unchanged until packing, and an empty input produces no chunks.
    """
    df = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_folder",
        help="holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_folder", help="a new folder for the training sequences")
    arguments = parser.parse_args()
    pieces = run(build_session("corpus-pipeline"), arguments.corpus_folder)
    assemble_sequences(pieces).write.parquet(arguments.output_folder)
