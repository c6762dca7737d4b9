"""Find repeated passages within a shard: verify them, then locate them with an Aho-Corasick automaton."""

import math

import ahocorasick
import numpy as np
import pyarrow as pa

from newsgauge.llm.arrays import concat_ranges, run_bounds
from newsgauge.llm.words import Words

_CODE_LENGTH = 3


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode the values as dense integer ids."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _compute_window_ids(word_ids: np.ndarray, window_words: int) -> np.ndarray:
    """Assign a unique id to each distinct window by combining the ids of two overlapping shorter windows."""
    ids, length = word_ids, 1
    while length < window_words:
        step = min(length, window_words - length)
        ids = _factorize(ids[:-step] << 32 | ids[step:])
        length = length + step
    return ids


def find_repeated_passages(
    words: Words, word_ids: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of one occurrence of each repeated passage.

    A passage is a maximal chain of windows that always occur together, so every occurrence of a
    repeated window lies within an occurrence of its passage.
    """
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window_words + 1, 0)
    )
    window_ids = _compute_window_ids(word_ids, window_words)[window_starts]
    window_counts = np.bincount(window_ids)[window_ids]
    left_idx = (
        np.flatnonzero(np.diff(window_starts) == 1)
        if window_words > 1
        else window_starts[:0]
    )
    pair_ids = _factorize(window_ids[left_idx] << 32 | window_ids[left_idx + 1])
    pair_counts = np.bincount(pair_ids)[pair_ids]
    is_run_start = np.ones(len(window_ids), bool)
    is_run_start[left_idx + 1] = (pair_counts != window_counts[left_idx]) | (
        pair_counts != window_counts[left_idx + 1]
    )
    starts, ends = run_bounds(is_run_start)
    _, unique_idx = np.unique(window_ids[starts], return_index=True)
    repeated_idx = unique_idx[window_counts[starts[unique_idx]] > 1]
    return (
        window_starts[starts[repeated_idx]],
        window_starts[ends[repeated_idx] - 1] + window_words,
    )


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word id as three characters from small disjoint alphabets, so matches are word-aligned.

    The automaton's size then depends on the number of words rather than their length.
    """
    base = int(math.cbrt(word_ids.max())) + 2
    code_points = [
        word_ids // base**position % base + base * position + 1
        for position in range(_CODE_LENGTH)
    ]
    return np.stack(code_points, axis=1).astype("<u4").tobytes().decode("utf-32-le")


def find_passage_occurrences(
    words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage id and the start and end word offsets of every occurrence of a repeated passage."""
    word_ids = _factorize(words.strings())
    starts, ends = find_repeated_passages(words, word_ids, window_words)
    if not len(starts):
        return starts, starts, ends
    encoded_text = _encode_word_ids(word_ids)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        automaton.add_word(
            encoded_text[start * _CODE_LENGTH : end * _CODE_LENGTH], passage_id
        )
    automaton.make_automaton()

    last_char_idx, passage_ids = np.fromiter(
        automaton.iter(encoded_text), (np.int64, 2)
    ).T
    end = (last_char_idx + 1) // _CODE_LENGTH
    start = end - (ends - starts)[passage_ids]
    text_ids = words.text_numbers()
    within_one_text = text_ids[start] == text_ids[end - 1]
    return passage_ids[within_one_text], start[within_one_text], end[within_one_text]
