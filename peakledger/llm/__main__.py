"""Run one corpus job and write its result: ``python -m peakledger.llm JOB INPUT_DIR OUTPUT_DIR``."""

import argparse

from pyspark.sql import SparkSession

from peakledger.llm.byte_pairs import encoded_documents, encoding_round_trip
from peakledger.llm.chat import chat_examples
from peakledger.llm.collocations import phrase_collocations
from peakledger.llm.decontamination import contamination_report
from peakledger.llm.divergence import source_divergence
from peakledger.llm.html_text import page_texts
from peakledger.llm.jaccard_join import near_duplicate_components, near_duplicate_groups
from peakledger.llm.license_scan import license_report
from peakledger.llm.packing import packing_manifest, training_sequences
from peakledger.llm.quality import quality_scores, quality_verdicts
from peakledger.llm.secret_scan import secret_report
from peakledger.llm.token_counts import document_token_counts
from peakledger.sources.scratch import working_space

JOBS = {
    "quality_verdicts": quality_verdicts,
    "quality_scores": quality_scores,
    "near_duplicate_components": near_duplicate_components,
    "near_duplicate_groups": near_duplicate_groups,
    "document_token_counts": document_token_counts,
    "license_report": license_report,
    "secret_report": secret_report,
    "contamination_report": contamination_report,
    "packing_manifest": packing_manifest,
    "training_sequences": training_sequences,
    "chat_examples": chat_examples,
    "page_texts": page_texts,
    "source_divergence": source_divergence,
    "encoded_documents": encoded_documents,
    "encoding_round_trip": encoding_round_trip,
    "phrase_collocations": phrase_collocations,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="peakledger.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input_dir", help="the folder of input tables")
    parser.add_argument("output_dir", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(args.job)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with working_space(spark):
        JOBS[args.job](spark, args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
