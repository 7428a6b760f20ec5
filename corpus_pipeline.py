"""Build packed training sequences from raw documents: filter by language and quality, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, regardless of name. Every stage returns an empty DataFrame for empty input and
processes texts of any length without truncation.

    spark-submit corpus_pipeline.py --data-dir data --warehouse store
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import queries
from vitrine.llm.language_id import identify_languages, train_language_identifier
from vitrine.llm.mixing import mix_sources
from vitrine.llm.packing import pack_documents
from vitrine.llm.quality import assess_quality
from vitrine.llm.simhash import drop_near_duplicates
from vitrine.session import build_session
from vitrine.sources.warehouse import Warehouse

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their words in one language, using a model trained on non-null ``lang``.

    Texts that are null, empty or contain no letters are dropped. A null or incorrect label does not exclude a
    document, and duplicate rows get the same result. If no document is labelled, every text with a letter is kept.
    """
    identifier = train_language_identifier(docs)
    if not identifier.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(_wrap_original_row(docs, "text"), identifier)
    return identified_df.where(F.col("score") >= MIN_LANGUAGE_SHARE).select(
        "original.*"
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the length and repetition checks and match their language's reference distributions.

    Null and empty texts are dropped. A null ``lang`` counts as a separate language. Duplicate rows get the same result.
    """
    return (
        assess_quality(_wrap_original_row(docs, "text", "lang"))
        .where("kept")
        .select("original.*")
    )


def keep_one_per_duplicate_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate group and one copy of identical rows.

    Null ids sort last. Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Copies keep their ``doc_id``.

    A null ``source`` sorts last. Null and empty texts have size zero. Rows with the same id get the same random draw.
    """
    wrapped_df = _wrap_original_row(docs, "doc_id", "text", "source")
    return mix_sources(
        wrapped_df, queries.SOURCE_WEIGHTS, max_repeats=queries.MAX_REPEATS
    ).select("original.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a training sequence.

    Every row is packed, including duplicates and null ids. A null or empty text yields only the EOS token.
    """
    tokenizer_path = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    pieces_df = pack_documents(
        docs, tokenizer_path, queries.SEQUENCE_LENGTH, queries.EOS_TOKEN_ID
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_duplicate_group),
    ("source_mixing", mix_to_source_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, writing each output to a Parquet table named after its stage.

    Stages whose tables already exist in ``warehouse`` are skipped, so an interrupted run resumes where it stopped and
    different input requires a different warehouse. Defaults to a new scratch warehouse in the shared directory.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = (
            warehouse.read(name)
            if warehouse.exists(name)
            else warehouse.replace(name, stage(spark, docs, sf_dir))
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's row count and output location."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="where the stages are stored; name it again to resume",
    )
    args = parser.parse_args(argv)
    warehouse = Warehouse(
        SparkSession.getActiveSession() or build_session(), args.warehouse
    )
    run(warehouse.spark, args.data_dir, warehouse)
    for name, _ in STAGES:
        print(name, warehouse.read(name).count(), warehouse.location(name), sep="\t")


def _wrap_original_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and the full row as an ``original`` struct, to avoid conflicts with operator columns."""
    return docs.select(*input_cols, F.struct("*").alias("original"))


if __name__ == "__main__":
    main()
