"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data location. All but the last return a subset of the
rows in ``docs`` and preserve every column, regardless of its name. Texts are never truncated, rows with null ids or
other null columns are processed like any other row, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.decontamination import ContaminationScan
from tillworks.llm.exact_dedup import drop_exact_duplicates
from tillworks.llm.jaccard_join import JaccardJoin
from tillworks.llm.language_id import fit_language_model, filter_known_languages
from tillworks.llm.packing import pack_pieces
from tillworks.llm.queries import build_checksummed_pieces, read_table
from tillworks.scratch import checkpointed


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the documents' labels and drop documents that match no known language.

    Null texts and texts with no letters are always dropped. If no document is labelled, all other rows are kept.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (ties go to the lowest id). Null counts as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts with no words are never clustered and are kept."""
    return JaccardJoin(docs).survivors()


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a match for an item in the ``benchmark`` table. Null and empty texts never match."""
    return ContaminationScan(
        docs, read_table(spark, sf_dir, "benchmark")
    ).clean_documents()


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and their positions in the packed sequences.

    Duplicate rows are packed separately, and a null or empty text is encoded as a single end token.
    """
    return pack_pieces(build_checksummed_pieces(docs))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
