"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output DataFrame, and the corpus directory.
All stages except the last preserve their input columns.

    spark-submit corpus_pipeline.py /data/corpus /data/prepared
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tremorlake.llm import corpus
from tremorlake.llm.frames import nest_columns, unnest_columns
from tremorlake.llm.mixing import mix_sources
from tremorlake.llm.packing import assemble_sequences, pack_best_fit
from tremorlake.llm.quality_rules import fit_rules, filter_by_rules
from tremorlake.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from tremorlake.llm.simhash import drop_near_duplicates
from tremorlake.llm.stages import StagedRun
from tremorlake.llm.suffix_dedup import remove_repeats
from tremorlake.llm.tokens import tokenize_and_split
from tremorlake.scratch import create_scratch_folder
from tremorlake.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on the corpus labels and drop the documents that fail them."""
    return filter_by_rules(docs, fit_rules(docs, corpus.read_labels(spark, sf_dir)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each SimHash group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and drop documents that become empty as a result."""
    deduped_df = remove_repeats(_select_with_row_struct(docs, "doc_id", "text"))
    is_unchanged = col("removed_words") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unnest_columns(
        deduped_df.filter(is_unchanged | (col("text") != "")),
        text=col("text"),
        n_chars=n_chars,
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Upsampled documents keep their IDs."""
    return unnest_columns(
        mix_sources(_select_with_row_struct(docs, "doc_id", "text", "source")).documents
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk to a training sequence."""
    return pack_best_fit(
        tokenize_and_split(docs, tokenizer_file(), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("temperature_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the corpus, materializing each stage's output in a scratch directory."""
    return StagedRun(spark, sf_dir, create_scratch_folder(spark, "corpus")).run(STAGES)


def prepare(spark: SparkSession, folder: str, output: str) -> StagedRun:
    """Run the pipeline and assemble token ID sequences, persisting the results in ``output``."""
    staged_run = StagedRun(spark, folder, output)

    def build_token_sequences(
        spark: SparkSession, placements_df: DataFrame, sf_dir: str
    ) -> DataFrame:
        mixed_df = staged_run.read(staged_run.finished()[len(STAGES) - 2])
        chunks_df = tokenize_and_split(
            mixed_df, tokenizer_file(), SEQUENCE_TOKENS, with_ids=True
        )
        return assemble_sequences(placements_df, chunks_df)

    staged_run.run([*STAGES, ("token_sequences", build_token_sequences)])
    return staged_run


def main(argv: list[str] | None = None) -> None:
    """Prepare a corpus and print each stage's name, row count and output path."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the results; a stopped run goes on there"
    )
    args = parser.parse_args(argv)
    staged_run = prepare(build_session(), args.corpus, args.output)
    for result in staged_run.finished():
        print(result.name, result.rows, f"{staged_run.output}/{result.table}", sep="\t")


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so output columns cannot overwrite it."""
    return nest_columns(docs, **{name: col(name) for name in columns})


if __name__ == "__main__":
    main()
