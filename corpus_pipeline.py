"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing
``labels`` and ``benchmark``. All stages but the last return a subset of the rows of ``docs``, with
their values and schema unchanged. Every stage treats null text as empty, drops rows with a null
``doc_id``, and deduplicates by ``doc_id``, keeping one row with the maximum text value. Long texts
are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from newsgauge.cli import main
from newsgauge.llm.corpus import deduplicate_by_doc_id, exclude_documents
from newsgauge.llm.decontamination import benchmark_matches
from newsgauge.llm.exact_dedup import find_exact_duplicates
from newsgauge.llm.queries import build_packing_plan, classify_quality
from newsgauge.llm.simhash import find_near_duplicates
from newsgauge.operators.reuse import materialise
from newsgauge.sources.lake import read_input


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    predictions = classify_quality(docs, read_input(spark, sf_dir, "labels"))
    return exclude_documents(
        deduplicate_by_doc_id(docs), predictions.filter("predicted = 0")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the lowest ``doc_id``."""
    return exclude_documents(
        deduplicate_by_doc_id(docs), find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the lowest ``doc_id`` in each connected component."""
    return exclude_documents(
        deduplicate_by_doc_id(docs),
        find_near_duplicates(docs).filter("doc_id != component_id"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_documents(
        deduplicate_by_doc_id(docs),
        benchmark_matches(docs, read_input(spark, sf_dir, "benchmark")),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's chunks to training sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data directory's documents, materialising each result to shared storage."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
