"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the full output of the previous stage, and the input table
directory. All but the last return rows of ``docs`` with their columns unchanged, including any
extra columns. Texts are never truncated, and empty input produces empty output. Each row is
evaluated on its own text, even if its id is null or duplicated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.exact_dedup import drop_exact_duplicates
from panelcast.llm.jobs import assign_cyclic_weights, compute_document_sizes
from panelcast.llm.mixing import mix_sources, select_mixed_documents
from panelcast.llm.near_dedup import drop_near_duplicates
from panelcast.llm.packing import pack_sequences, build_training_sequences
from panelcast.llm.quality import drop_low_quality, learn_quality_rules
from panelcast.llm.tables import read_corpus_table
from panelcast.llm.words import word_count, words
from panelcast.sources.outputs import OutputDirectory


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short or repetitive texts, and those failing rules learned from ``labels``."""
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, rules)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicate texts.

    Texts are linked at 80% overlap of five-word shingles. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source approximates its target.

    Repeated documents appear as identical rows. Null counts as a source of its own, and rows with
    no words are dropped.
    """
    mix = mix_sources(compute_document_sizes(docs), assign_cyclic_weights(docs))
    return select_mixed_documents(docs, word_count("text"), mix)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every word of every row, including duplicates, a position in a training sequence."""
    return pack_sequences(compute_document_sizes(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output in shared scratch storage."""
    return _apply_stages(spark, sf_dir, STAGES)


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but fill the sequences with their words and publish the ``sequences`` table.

    The schema is that of ``build_training_sequences``. A failed run leaves the previous table
    unchanged.
    """
    mixed_docs = _apply_stages(spark, sf_dir, STAGES[:-1])
    return OutputDirectory(spark, output_dir).write(
        "sequences", build_training_sequences(mixed_docs, words("text"))
    )


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Callable]]
) -> DataFrame:
    outputs = OutputDirectory(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs
