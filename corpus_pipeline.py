"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes a session, the previous stage's output, and the data directory, whose `documents`
and `labels` tables are used to train its model. The filters preserve their input's columns, and an
empty input produces an empty result.

Run as a script to write the padded sequences: `corpus_pipeline.py --data FOLDER --output FOLDER`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fitrank.llm import near_duplicates, packing, quality, queries, toxicity
from fitrank.session import build_session
from fitrank.workspace import materialize_as_parquet, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic. Null and empty texts are scored like any other."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return quality.drop_low_quality(docs, queries.train_quality_rules(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Drop rows with a null id."""
    return near_duplicates.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and position. Null text is treated as empty."""
    return queries.pack_training_documents(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_junk),
    ("near_duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result to the shared directory as Parquet.

    Each stage's temporary tables are deleted when it finishes. Intermediate results are deleted
    at the end, leaving only the final output.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as pipeline_outputs:
        for _, stage in PIPELINE_STAGES:
            with temporary_tables(spark) as stage_outputs:
                docs = materialize_as_parquet(stage(spark, docs, sf_dir))
                stage_outputs.append(docs)
        pipeline_outputs.append(docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up a sequence"
    )
    args = parser.parse_args(argv)
    chunks_df = run(SparkSession.getActiveSession() or build_session(), args.data)
    packing.build_padded_sequences(chunks_df, args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    main()
