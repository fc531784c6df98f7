"""From raw documents to packed training sequences, in five stages.

Each stage is materialized as a table that the next stage reads, so losing an executor only reruns that executor's
tasks. All stages except the last preserve the input columns. Every stage processes texts without truncation, returns
empty output for empty input, and leaves extra columns unchanged regardless of their names.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.line_dedup import remove_repeats
from tillwise.llm.mixing import mix_documents
from tillwise.llm.packing import PackingConfig, pack_documents
from tillwise.llm.queries import DEFAULT_TOKENIZER
from tillwise.llm.repetition import drop_repetitive
from tillwise.llm.simhash import SimHashConfig, drop_near_duplicates
from tillwise.llm.tokenizer import TokenizerFile
from tillwise.session import build_session
from tillwise.sources.storage import Location, resolve_output_folder, write_report
from tillwise.sources.tables import Source, read_table, write_table


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents that are too short or repetitive. Null and empty texts count as too short."""
    return drop_repetitive(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop exact and near-duplicate texts, keeping the row with the lowest id per group. Blank texts form one group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and drop documents left with no words.

    Null and empty texts pass through unchanged. The ``n_chars`` column is recomputed if present.
    """
    deduped = remove_repeats(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Resample documents to match the source weights. Upsampled copies keep their id; blank texts are dropped."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Tokenize and pack all rows, including copies and empty texts; return the segments with token ids and checksums.

    Rows are packed in a seeded order that interleaves the sources. Upsampled copies are spread apart, and every shard
    meets each source's word quota to within one document.
    """
    segments = pack_documents(
        docs, TokenizerFile.read(DEFAULT_TOKENIZER), PackingConfig(shuffle_seed=42)
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: Source, output_dir: Location | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments. Empty input gives empty output.

    Each stage's table and a row count report are written to ``output_dir``, which defaults to shared scratch space.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    row_counts = {"documents": docs.count()}
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name)
        row_counts[name] = docs.count()
    write_report(spark, folder, "corpus_pipeline", row_counts)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where to publish the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
