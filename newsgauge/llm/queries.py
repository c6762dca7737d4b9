"""Queries that run the operators with production parameters on the tables in a data directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text). Results contain digests instead of
long texts and id lists; call the operators directly to get the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from newsgauge.llm.chat import deduplicate_and_render
from newsgauge.llm.corpus import prepare_documents
from newsgauge.llm.decontamination import benchmark_matches
from newsgauge.llm.exact_dedup import find_exact_duplicates, normalise_whitespace
from newsgauge.llm.packing import pack_pieces, tokenize_into_pieces
from newsgauge.llm.quality import score_quality
from newsgauge.llm.secret_scan import BASE_RULES, scan_versions
from newsgauge.llm.simhash import find_near_duplicates
from newsgauge.llm.substring_dedup import remove_repeated_passages
from newsgauge.llm.token_store import read_token_store, write_token_store
from newsgauge.llm.tokens import resolve_tokenizer_path
from newsgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from newsgauge.sources.lake import read_input
from newsgauge.sources.storage import new_work_folder

DECISION_THRESHOLD = 0.3
# The number of folds, and the fold whose labels are held out of training.
QUALITY_FOLDS = (5, 0)
TOXICITY_FOLDS = (4, 2)

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0


def _is_held_out(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _apply_decision_threshold(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *scores.columns[2:]
    )


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify ``documents`` by quality, using only the positive labels outside the held-out fold."""
    held_out = _is_held_out(*QUALITY_FOLDS)
    return _apply_decision_threshold(
        score_quality(documents, labels.filter((col("quality") == 1) & ~held_out)),
        held_out,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    return classify_quality(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` and assign their pieces to training sequences, as in ``packed_pieces``."""
    pieces = tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        PACKING_END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token training sequences."""
    return build_packing_plan(read_input(spark, data_dir, "documents"), tokenizer_dir)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    documents = read_input(spark, data_dir, "documents")
    return find_exact_duplicates(documents, {"text_sha256": sha2("text", 256)}).drop(
        "recipe"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and closest match."""
    documents = read_input(spark, data_dir, "documents")
    matches = benchmark_matches(documents, read_input(spark, data_dir, "benchmark"))
    closest = F.max(
        struct("lcs_share", "item_id", "cosine", "answer_found", "kind")
    ).alias("closest")
    match_stats = matches.groupBy("doc_id").agg(count("*").alias("n_items"), closest)
    joined = (
        prepare_documents(documents)
        .join(match_stats, "doc_id", "left")
        .fillna({"n_items": 0})
    )
    return joined.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "closest.*"
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations that are a prefix of a longer one and render the rest as ChatML with training spans."""
    return deduplicate_and_render(read_input(spark, data_dir, "conversations"))


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each one's location and checksum."""
    store_dir = new_work_folder(spark, "token-store")
    tokenizer_path = resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    write_token_store(
        read_input(spark, data_dir, "documents"),
        store_dir,
        tokenizer_path,
        STORE_END_ID,
    )
    return (
        read_token_store(spark, store_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that repeat an earlier passage, and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read_input(spark, data_dir, "documents"))
    digest = sha2(trim(normalise_whitespace("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(read_input(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, toxic sentence spans and held-out flag."""
    documents = read_input(spark, data_dir, "documents")
    held_out = _is_held_out(*TOXICITY_FOLDS)
    model = fit_toxicity_model(
        documents, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    toxic_spans = array_join(
        transform("offending", lambda span: concat_ws(":", span["start"], span["end"])),
        ",",
    )
    return _apply_decision_threshold(
        score_toxicity(documents, model).withColumn("offending", toxic_spans), held_out
    )


def document_secrets(
    spark: SparkSession, data_dir: str, ledger_folder: str | None = None
) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules, and spans for all rules.

    Pass the ``ledger_folder`` of a previous run to scan only new texts and changed rules.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span.kind.isin(*kinds))

    documents = prepare_documents(read_input(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_versions(
        documents, ledger_folder or new_work_folder(spark, "secret-ledger")
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )
