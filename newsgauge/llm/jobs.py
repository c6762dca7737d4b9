"""Path-based jobs that write training datasets and secret scan results."""

from pyspark.sql import DataFrame, SparkSession

from newsgauge.llm.chat import deduplicate_and_render
from newsgauge.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from newsgauge.llm.queries import SEQUENCE_TOKENS
from newsgauge.llm.secret_scan import scan_versions
from newsgauge.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages
from newsgauge.llm.token_store import write_token_store
from newsgauge.sources.lake import replace_table


def build_training_sequences(
    spark: SparkSession,
    documents_path: str,
    sequences_path: str,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Overwrite the sequences table with packed token ids and their document segments."""
    pieces = tokenize_into_pieces(
        spark.read.parquet(documents_path), tokenizer_path, capacity, end_id
    )
    return replace_table(
        assemble_sequences(pack_pieces(pieces, capacity)), sequences_path
    )


def build_token_store(
    spark: SparkSession,
    documents_path: str,
    store_folder: str,
    tokenizer_path: str,
    end_id: int,
) -> DataFrame:
    """Write the documents' token ids to a new random-access store and return its file listing."""
    return write_token_store(
        spark.read.parquet(documents_path), store_folder, tokenizer_path, end_id
    )


def cut_repeated_passages(
    spark: SparkSession,
    documents_path: str,
    cleaned_path: str,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence, and overwrite the cleaned table."""
    return replace_table(
        remove_repeated_passages(spark.read.parquet(documents_path), window_words),
        cleaned_path,
    )


def build_chat_texts(spark: SparkSession, log_path: str, texts_path: str) -> DataFrame:
    """Render a chat log's maximal conversations as text with training spans and overwrite the texts table."""
    return replace_table(
        deduplicate_and_render(spark.read.parquet(log_path)), texts_path
    )


def scan_file_history(
    spark: SparkSession, history_path: str, ledger_folder: str
) -> DataFrame:
    """Incrementally scan a (path, revision, text) table and return the versions that contain secrets."""
    scanned = scan_versions(
        spark.read.parquet(history_path), ledger_folder, ["path", "revision"]
    )
    return scanned.filter("size(findings) > 0")
