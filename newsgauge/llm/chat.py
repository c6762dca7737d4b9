"""Deduplicate cumulative snapshots in chat logs and render the conversations as training text.

A service that logs the full history at every turn produces many conversations that are just a prefix
of a longer one. A rolling hash is computed for every prefix of every conversation; an anti-join then
keeps the conversations that are not a prefix of another, and only those are rendered.

Deduplication operates on digests, and texts are shuffled once, for rendering. Conversations with more
than ``TURNS_PER_PART`` rows are first split into parts of that size to bound the group size. Partial
aggregation reduces common prefixes and heavily duplicated conversations before the shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    dense_rank,
    explode,
    expr,
    length,
    lit,
    max_by,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from newsgauge.operators.reuse import materialise
from newsgauge.operators.sequences import with_group_row_number
from newsgauge.operators.sizing import broadcast_if_small

TURNS_PER_PART = 4096
UNKNOWN_ROLE = "unknown"
_HASH_COLUMNS = ["high", "low"]
_PART_KEYS = ["conv_id", "part"]
_TURN_ORDER = ["turn", "digest"]
_MAX_TURN = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as opening, role, separator, text and closing. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def _prepare_turns(chat_log: DataFrame) -> DataFrame:
    """Drop rows with a null ``conv_id``, fill other nulls, and add a ``digest`` of each turn's role and text."""
    turns = chat_log.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE)).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    return turns.withColumn(
        "digest", unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    )


def assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add a zero-based ``part`` column. Every part but a conversation's last has ``part_turns`` distinct turns.

    Only long conversations are shuffled. Their turns are numbered in sorted ranges, so a single
    conversation cannot overload a task even if all its turns have the same turn number.
    """
    sizes = turns.groupBy("conv_id").count()
    long_ids = broadcast_if_small(
        materialise(
            sizes.filter(col("count") > part_turns).drop("count"), "long-conversations"
        )
    )
    short_conv_turns = turns.join(long_ids, "conv_id", "left_anti").withColumn(
        "part", lit(0).cast("bigint")
    )
    if long_ids.isEmpty():
        return short_conv_turns
    long_conv_turns = turns.join(long_ids, "conv_id", "left_semi").distinct()
    numbered = with_group_row_number(long_conv_turns, "conv_id", _TURN_ORDER, "number")
    return short_conv_turns.unionByName(
        numbered.withColumn("part", expr(f"(number - 1) div {part_turns}")).drop(
            "number"
        )
    )


def prefix_hashes(turns: DataFrame, part_turns: int) -> DataFrame:
    """Compute each distinct turn's zero-based ``position`` and the prefix hashes ``through`` and ``before`` it.

    A prefix hash is the XOR of its turn hashes, each 120 bits of the SHA-256 of the turn's position and
    digest. It is computed as a running XOR within each part, seeded with the XOR of the preceding parts.
    """
    rank = dense_rank().over(Window.partitionBy(*_PART_KEYS).orderBy(*_TURN_ORDER))
    numbered = turns.select(
        *_PART_KEYS, "digest", (col("part") * part_turns + rank - 1).alias("position")
    ).distinct()
    turn_hash = sha2(concat_ws(":", "position", F.hex("digest")), 256)
    hash_halves = [
        conv(substring(turn_hash, 1 + 15 * i, 15), 16, 10).cast("bigint")
        for i in range(2)
    ]
    hashed = materialise(
        numbered.withColumns(dict(zip(_HASH_COLUMNS, hash_halves))).drop("digest"),
        "turn-hashes",
    )

    prior_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_hashes = hashed.groupBy(*_PART_KEYS).agg(
        *(bit_xor(name).alias(name) for name in _HASH_COLUMNS)
    )
    seeds = part_hashes.select(
        *_PART_KEYS,
        *(
            bit_xor(name).over(prior_window).alias(f"{name}_carried")
            for name in _HASH_COLUMNS
        ),
    )
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_xor = {
        name: bit_xor(name)
        .over(running_window)
        .bitwiseXOR(zeroifnull(f"{name}_carried"))
        for name in _HASH_COLUMNS
    }
    return hashed.join(seeds.filter("part > 0"), _PART_KEYS, "left").select(
        *_PART_KEYS,
        "position",
        struct(*(running_xor[name].alias(name) for name in _HASH_COLUMNS)).alias(
            "through"
        ),
        struct(
            *(
                running_xor[name].bitwiseXOR(col(name)).alias(name)
                for name in _HASH_COLUMNS
            )
        ).alias("before"),
    )


def maximal_parts(prefixes: DataFrame) -> DataFrame:
    """Return each ``part`` of the conversations that are not a prefix of a longer one.

    Identical conversations are deduplicated to the lowest ``conv_id`` and counted in ``copies``.
    """
    conv_hashes = prefixes.groupBy("conv_id").agg(
        max_by("through", "position").alias("hash"), F.max("part").alias("last")
    )
    deduplicated = conv_hashes.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("last").alias("last"),
        count("*").alias("copies"),
    )
    proper_prefixes = (
        prefixes.filter("position > 0").select(col("before").alias("hash")).distinct()
    )
    part = explode(sequence(lit(0), "last")).alias("part")
    return deduplicated.join(proper_prefixes, "hash", "left_anti").select(
        "conv_id", part, "copies"
    )


def render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    """Render an ordered array of turns with ``role`` and ``text`` into ``text`` and ``loss_spans`` columns.

    A loss span covers the text and closing of a trained role's turn, in code points, end exclusive.
    """

    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn["role"], lit(template.separator))

    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (acc["end"] + length(render_header(turn))).alias("start")
        end = (start + length(render_body(turn))).alias("end")
        extended_spans = array_append(acc["spans"], struct(start, end))
        spans = when(
            turn["role"].isin(*template.trained_roles), extended_spans
        ).otherwise(acc["spans"])
        return struct(end, spans.alias("spans"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<end:bigint, spans:array<struct<start:bigint, end:bigint>>>"
    )
    return [
        concat_ws(
            "",
            transform(
                turns, lambda turn: concat(render_header(turn), render_body(turn))
            ),
        ).alias("text"),
        aggregate(turns, initial_acc, accumulate_spans)["spans"].alias("loss_spans"),
    ]


def deduplicate_and_render(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in a log with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns ``conv_id``, ``part``, ``n_turns``, the ``render_turns`` columns and ``copies``, keeping the
    lowest id among identical conversations. Each conversation produces one row per part of up to
    ``part_turns`` turns; long texts are never split or truncated. Duplicate rows count once. Ties on
    ``turn`` are broken by digest, and null turn numbers sort last. Null text is treated as empty, a null
    role becomes 'unknown', and rows with a null ``conv_id`` are dropped. Other columns are ignored.
    Empty input produces empty output.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    turns = assign_parts(_prepare_turns(chat_log), part_turns)
    prefixes = materialise(prefix_hashes(turns, part_turns), "prefix-hashes")
    retained_parts = broadcast_if_small(
        materialise(maximal_parts(prefixes), "maximal-parts")
    )
    # The join and the aggregation share their keys, so only one shuffle is needed.
    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER, "role", "text"))).alias(
        "turns"
    )
    parts = (
        turns.join(retained_parts, _PART_KEYS)
        .groupBy(*_PART_KEYS, "copies")
        .agg(sorted_turns)
    )
    num_turns = size("turns").cast("bigint").alias("n_turns")
    return parts.select(
        *_PART_KEYS, num_turns, *render_turns(col("turns"), template), "copies"
    )
