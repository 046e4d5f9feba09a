"""Five-stage pipeline from raw documents to packed training sequences: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last preserve
their input columns. Every stage processes texts without truncation, and handles null and empty texts, duplicate
rows, null ids, extra columns of any name and empty input.
"""

import argparse
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from peakledger.llm.decontamination import decontaminate
from peakledger.llm.jaccard_join import drop_near_duplicates
from peakledger.llm.packing import tokenize_and_split, place_pieces
from peakledger.llm.quality import (
    drop_rejected,
    fit_quality_model,
    compute_rule_statistics,
)
from peakledger.llm.secret_scan import redact_secrets
from peakledger.operators.sieve import prefilter_by_keys
from peakledger.sources.scratch import scratch_folder, working_space


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that violate a fixed threshold or are anomalous under the forest model calibrated on ``labels``.

    Null and empty texts are dropped as too short. Duplicate rows are either all kept or all dropped.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    # Fitting needs only labelled documents, and the prefilter selects them without shuffling any text.
    labelled_docs = prefilter_by_keys(
        docs.select("doc_id", "text"), labels, ["doc_id"], wanted_rows=labels.count()
    )
    model = fit_quality_model(compute_rule_statistics(labelled_docs), labels)
    return drop_rejected(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by ``benchmark``, and remove benchmark passages from the rest.

    Each row is evaluated independently. Null and empty texts pass through unchanged.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate(docs, benchmark)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping every row. Null and empty texts pass through unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and return each piece with its token ids and position in a training sequence.

    A null or empty text yields one piece containing only the end-of-document token id.
    """
    return place_pieces(tokenize_and_split(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results as Parquet in the shared checkpoint directory."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with scratch_folder(spark, "corpus") as scratch_dir:
        # Alternate between two output paths, so at most two copies of the corpus are on disk.
        for (_, stage), stage_path in zip(
            cleaning_stages, cycle([f"{scratch_dir}/even", f"{scratch_dir}/odd"])
        ):
            with working_space(spark):
                stage(spark, docs, sf_dir).write.mode("overwrite").parquet(stage_path)
            docs = spark.read.parquet(stage_path)
        # Packing materializes its own pieces, so its result stays valid after the intermediate tables are deleted.
        return packing_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the packed pieces, as Parquet"
    )
    options = parser.parse_args()

    session = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with working_space(session):
        run(session, options.input_dir).write.parquet(options.output_dir)
