"""Exact deduplication by content-defined chunking, using only Spark SQL functions.

Each text is split at content-defined boundaries. Every distinct chunk gets an id, and a text's
recipe is its ordered list of chunk ids. Equal recipes imply equal texts, because hash collisions
are resolved by comparing chunk contents. That comparison is the only step that shuffles text, and
each task sends each distinct chunk once; all later steps shuffle ids.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from newsgauge.llm.corpus import prepare_documents
from newsgauge.operators.reuse import materialise
from newsgauge.operators.sizing import broadcast_if_small

CLAUSES_PER_CHUNK = 16
# A clause ends at the next sentence terminator or after 256 characters, whichever comes first.
_CLAUSE_PATTERN = r"(?s)[^.!?]{0,255}."
# Matches any whitespace run except a single space, which needs no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming the text."""
    return regexp_replace(text, _WHITESPACE_PATTERN, " ")


def split_content_defined_chunks(
    texts: DataFrame, clauses_per_chunk: int = CLAUSES_PER_CHUNK
) -> DataFrame:
    """Explode ``text`` into one row per ``chunk``, indexed by ``place``. An empty text yields one chunk.

    A chunk ends after a clause whose hash is a multiple of ``clauses_per_chunk``, so an edit changes
    only the chunks around it.
    """
    other_columns = [name for name in texts.columns if name != "text"]
    clauses = col("_clauses")
    chunk_ends = col("_ends")

    def get_chunk_end(clause: Column, index: Column) -> Column:
        return when(
            (xxhash64(clause) % clauses_per_chunk == 0) | (index == size(clauses) - 1),
            index + 1,
        )

    def build_chunk(end: Column, index: Column) -> Column:
        start = coalesce(get(chunk_ends, index - 1), lit(0))
        return concat_ws("", F.slice(clauses, start + 1, end - start))

    return (
        texts.select(
            *other_columns,
            regexp_extract_all("text", lit(_CLAUSE_PATTERN), 0).alias("_clauses"),
        )
        .withColumn("_ends", array_compact(transform(clauses, get_chunk_end)))
        .select(
            *other_columns,
            posexplode_outer(transform(chunk_ends, build_chunk)).alias(
                "place", "chunk"
            ),
        )
        .fillna({"place": 0, "chunk": ""})
    )


def assign_chunk_ids(chunks: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Add a ``chunk_id`` that uniquely identifies each distinct ``chunk``, even when hashes collide.

    The id combines the chunk's hash with its index among the distinct chunks sharing that hash.
    """
    hashed = chunks.withColumn(
        "hash", shiftrightunsigned(xxhash64("chunk"), 64 - hash_bits)
    )
    chunks_by_hash = hashed.groupBy("hash").agg(collect_set("chunk").alias("contents"))
    variants = posexplode(sort_array("contents")).alias("variant", "chunk")
    collisions = materialise(
        chunks_by_hash.filter(size("contents") > 1).select("hash", variants),
        "chunk-collisions",
    )
    chunk_id = struct("hash", coalesce("variant", lit(0)).alias("variant"))
    with_variants = hashed.join(
        broadcast_if_small(collisions), ["hash", "chunk"], "left"
    )
    return with_variants.select(*chunks.columns, chunk_id.alias("chunk_id"))


def find_exact_duplicates(
    documents: DataFrame,
    extra_columns: Mapping[str, Column] | None = None,
    clauses_per_chunk: int = CLAUSES_PER_CHUNK,
    hash_bits: int = 64,
) -> DataFrame:
    """Return each ``doc_id`` with ``keep_id`` (the minimum id with equal text), ``group_size``, ``kept`` and ``recipe``.

    Texts are compared after ``normalise_whitespace``. ``extra_columns`` are additional output columns,
    computed from the normalised ``text`` in the same pass. Null and empty texts are equal, long texts
    are not truncated, and empty input returns no rows. Input is normalised by ``prepare_documents``:
    null ids are dropped, ids are deduplicated and other columns are ignored. Very large duplicate groups
    are counted with partial aggregates, and adaptive query execution handles the skew when joining back.
    """
    extra_columns = dict(extra_columns or {})
    texts = (
        prepare_documents(documents)
        .withColumn("text", normalise_whitespace("text"))
        .withColumns(extra_columns)
    )
    chunks = assign_chunk_ids(
        split_content_defined_chunks(texts, clauses_per_chunk), hash_bits
    )
    recipe = sort_array(collect_list(struct("place", "chunk_id")))["chunk_id"].alias(
        "recipe"
    )
    recipes = materialise(
        chunks.groupBy("doc_id", *extra_columns).agg(recipe), "recipes"
    )

    groups = recipes.groupBy("recipe").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    keep_id = coalesce("least", "doc_id")
    return recipes.join(
        materialise(groups.filter("size > 1"), "copy-groups"), "recipe", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        *extra_columns,
        "recipe",
    )
