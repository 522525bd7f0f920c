"""Extract short candidate spans for toxicity detection, normalizing common obfuscations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hiremart.llm import batches

# Longer words are also scanned in overlapping windows so that embedded terms are still detected.
MAX_SPAN_LENGTH = 24
PIECE_LENGTH, PIECE_STEP = 12, 3


def split_spans(texts: pa.Array) -> tuple[batches.EncodedWords, pa.ListArray]:
    """Tokenize texts and return their words with the lowercase spans of each distinct word.

    A word yields its letters and digits with separators removed (``i.d.i.o.t``), plus each part if
    it has several (``you,idiot``). A run of single letters is also treated as a word.
    """
    words = batches.split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", " "
    )
    words = _join_spelled_words(
        words._replace(distinct=pc.ascii_trim_whitespace(normalized))
    )
    is_single_span = pc.and_not(
        pc.less_equal(pc.utf8_length(words.distinct), MAX_SPAN_LENGTH),
        pc.match_substring(words.distinct, " "),
    ).to_numpy(zero_copy_only=False)
    single_idx = np.flatnonzero(is_single_span)
    multi_idx = np.flatnonzero(~is_single_span)
    spans = [
        batches.to_list_array(
            words.distinct.take(single_idx), np.ones_like(single_idx)
        ),
        pa.array(
            map(_extract_word_spans, words.distinct.take(multi_idx).to_pylist()),
            pa.list_(pa.string()),
        ),
    ]
    return words, pa.concat_arrays(spans).take(np.argsort(np.r_[single_idx, multi_idx]))


def _extract_word_spans(word: str) -> list[str]:
    parts = word.split()
    joined = "".join(parts)
    spans = [span for span in (joined, *parts) if len(span) <= MAX_SPAN_LENGTH]
    if len(joined) > MAX_SPAN_LENGTH:
        starts = range(0, len(joined) - PIECE_STEP, PIECE_STEP)
        spans += [joined[start : start + PIECE_LENGTH] for start in starts]
    return list(dict.fromkeys(spans))


def _join_spelled_words(words: batches.EncodedWords) -> batches.EncodedWords:
    """Replace the first of three or more consecutive single letters with their concatenation."""
    positions = np.flatnonzero(
        (pc.utf8_length(words.distinct).to_numpy() == 1)[words.codes]
    )
    text_numbers = words.offsets.searchsorted(positions, side="right")
    run_starts = np.flatnonzero(np.diff(positions + text_numbers, prepend=-1) != 1)
    lengths = np.diff(run_starts, append=len(positions))
    starts = positions[run_starts[lengths >= 3]]
    lengths = lengths[lengths >= 3]
    letters = words.distinct.take(words.codes[batches.concat_ranges(starts, lengths)])
    joined = pc.binary_join(batches.to_list_array(letters, lengths), "")
    codes = words.codes.copy()
    codes[starts] = len(words.distinct) + np.arange(len(starts))
    return batches.EncodedWords(
        pa.concat_arrays([words.distinct, joined]), codes, words.offsets
    )
