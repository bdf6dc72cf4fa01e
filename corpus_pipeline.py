"""Build training sequences from raw documents: filter, deduplicate, pseudonymize and pack.

Run it as ``spark-submit corpus_pipeline.py <folder of input tables> <new output folder>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import stages
from skyledger.llm.packing import write_length_buckets
from skyledger.session import create_scratch_folder

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("line_dedup", stages.dedup_lines),
    ("simhash_near_dedup", stages.dedup_documents),
    ("pii", stages.replace_personal_data),
    ("packing", stages.pack_sequences),
]


def run(
    spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Run the pipeline stages on ``documents``, checkpointing each stage's output as Parquet.

    Checkpoints go to a scratch folder, or to ``checkpoint_dir``, from which a later run resumes.
    """
    return stages.run_stages(
        spark,
        STAGES,
        data_dir,
        checkpoint_dir or create_scratch_folder(spark, "pipeline"),
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, by length")
    parser.add_argument(
        "--results", help="keep each stage's result here, and resume from them"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus_pipeline").config(
        "spark.ui.enabled", False
    )
    write_length_buckets(
        run(builder.getOrCreate(), args.data, args.results), args.output
    )


if __name__ == "__main__":
    main()
