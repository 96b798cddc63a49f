"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All but
the last preserve the document schema. Each output is materialized as Parquet in the cluster's
shared storage to avoid recomputation.

When run as a script, it saves the documents after each stage and writes the sequences with their
token IDs. Rerunning with the same arguments resumes after the last completed stage.

    spark-submit corpus_pipeline.py DATA_SET OUTPUT
"""

from __future__ import annotations

import argparse
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from curbside.llm.corpus import read_benchmark, read_documents
from curbside.llm.decontamination.leaks import drop_contaminated
from curbside.llm.dedup.near_copies import drop_near_duplicates
from curbside.llm.dedup.substrings import remove_repeated_passages
from curbside.llm.jobs import pack_documents, training_sequences
from curbside.llm.scoring.languages import identify_languages, fit_language_profiles
from curbside.llm.stage_folder import StageStore
from curbside.scratch import Scratch
from curbside.session import build_session
from curbside.sources.dataset import table_path

MIN_LANGUAGE_SCORE = 0.6
PASSAGE_WORDS = 50


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that confidently match a language profile fitted on the labelled documents.

    Drops null texts and texts without letters. Drops all documents if none has a ``lang``.
    """
    scored_df = identify_languages(_nest_metadata(docs), fit_language_profiles(docs))
    return _unnest_metadata(scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 50 or more words and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those without such passages are unchanged.
    """
    deduped_df = remove_repeated_passages(_nest_metadata(docs), PASSAGE_WORDS)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(col("n_removed") > 0, length).otherwise(col("document.n_chars"))
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return _unnest_metadata(
        filtered_df.withColumn(
            "document", col("document").withField("n_chars", n_chars)
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy benchmark match. Null texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and offset. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents. Empty input produces an empty result.

    Each stage's scratch output is deleted once the next is written, so at most two exist at once.
    """
    docs = read_documents(spark, sf_dir)
    previous_scratch = nullcontext()
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        with previous_scratch:
            docs = scratch.store(stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs


def build_training_set(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write each filtering stage's output and the final ``sequences`` under ``output_dir``.

    Returns the tables keyed by name. The sequences use the same packing as :func:`run`. Tables
    completed by an earlier call on the same input files are reused.
    """
    input_paths = [table_path(data_dir, table) for table in ("documents", "benchmark")]
    store = StageStore(spark, output_dir, input_paths)
    docs, tables = read_documents(spark, data_dir), {}
    for name, stage in STAGES[:-1]:
        docs = tables[name] = store.result(name, partial(stage, spark, docs, data_dir))
    return tables | {
        "sequences": store.result("sequences", partial(training_sequences, docs))
    }


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Nest everything but the text in a struct to avoid name collisions with operator outputs."""
    return docs.select("text", struct("*").withField("text", lit("")).alias("document"))


def _unnest_metadata(df: DataFrame) -> DataFrame:
    document = col("document").withField("text", col("text"))
    return df.select(document.alias("document")).select("document.*")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the results: new, or that of an unfinished run"
    )
    args = parser.parse_args()
    tables = build_training_set(
        build_session("corpus-pipeline"), args.data, args.output
    )
    for name, df in tables.items():
        print(f"{name}: {df.count():,} rows")


if __name__ == "__main__":
    main()
