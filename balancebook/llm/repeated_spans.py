"""Removal of word passages that recur in a corpus, found by level-wise doubling.

Windows of a short length that occur once can't be part of a longer repeated window.  So only
windows that recur are extended to twice their length and counted again, until the asked
length is reached or no candidate survives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.llm.components import saved
from balancebook.llm.recurrence import in_chunks, layout_for, measure, with_recurrence
from balancebook.llm.words import window_hashes, word_hashes


def lengths(window: int, first: int) -> list[int]:
    """Window lengths of the levels: from at least ``first`` words, each at most doubled."""
    sizes = [window]
    while sizes[0] > first and -(-sizes[0] // 2) >= first:
        sizes.insert(0, -(-sizes[0] // 2))
    return sizes


def _packed(starts: np.ndarray) -> bytes | None:
    """Word positions as one bit per word; None if there are none."""
    if not len(starts):
        return None
    bits = np.zeros(int(starts[-1]) + 1, bool)
    bits[starts] = True
    return np.packbits(bits).tobytes()


def _unpacked(mark: pa.Scalar) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(mark.as_buffer(), np.uint8)))


def _texts(table: pa.Table):
    """(word hashes, starts of the windows still open) of each row; without a mark all are open."""
    words, starts = word_hashes(table.column("text"))
    marks = table.column("marks") if "marks" in table.column_names else [None] * table.num_rows
    for a, b, mark in zip(starts[:-1], starts[1:], marks):
        yield words[a:b], None if mark is None else _unpacked(mark)


def _extended(words: np.ndarray, open_starts: np.ndarray | None, size: int, following: int) -> tuple[np.ndarray, ...]:
    """Longer windows made of open ones, and the one shorter window that speaks for each.

    If a longer window recurs, all shorter ones in it do, and the one with the least hash is the
    same in every copy.  Counting just that one therefore loses no repeat, and neighbouring
    windows mostly share it.  Returns the longer windows' starts, the place of each one's
    speaker among the speakers, and the speakers' hashes.
    """
    inside = following - size + 1
    if len(words) < following:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    own = window_hashes(words, size)
    starts = np.arange(len(words) - following + 1)
    if open_starts is not None:
        is_open = np.zeros(len(own) + 1, np.int64)
        is_open[open_starts + 1] = 1
        many = np.cumsum(is_open)
        starts = starts[many[starts + inside] - many[starts] == inside]
    speaker = starts + np.lib.stride_tricks.sliding_window_view(own, inside)[starts].argmin(1)
    speakers, place = np.unique(speaker, return_inverse=True)
    return starts, place, own[speakers]


def _hashes_to_count(table: pa.Table, size: int, following: int | None) -> np.ndarray:
    found = [np.zeros(0, np.uint64)]
    for words, starts in _texts(table):
        if following:
            found.append(_extended(words, starts, size, following)[2])
        else:
            own = window_hashes(words, size)
            found.append(own if starts is None else own[starts])
    return np.concatenate(found)


def _level(docs: DataFrame, size: int, following: int | None) -> DataFrame:
    """Count windows of ``size`` words and mark those to go on with.

    With a following length, marks are the starts of the longer windows that may still recur; at
    the last level they are the starts of the windows that do.
    """

    def finish(table: pa.Table, counts: np.ndarray) -> pa.Table:
        marks, at = [], 0
        for words, starts in _texts(table):
            if following:
                starts, place, speakers = _extended(words, starts, size, following)
                again = starts[counts[at:at + len(speakers)][place] > 1]
                at += len(speakers)
            else:
                if starts is None:
                    starts = np.arange(max(0, len(words) - size + 1))
                again = starts[counts[at:at + len(starts)] > 1]
                at += len(starts)
            marks.append(_packed(again))
        marks = pa.array(marks, pa.binary())
        columns = ["doc_id", "text"] if following else ["doc_id"]
        return table.select(columns).append_column("marks", marks).filter(pc.is_valid(marks))

    layout = layout_for(measure(docs, "text"))
    return with_recurrence(in_chunks(docs, layout), layout, lambda t: _hashes_to_count(t, size, following), finish,
                           f"doc_id long, {'text string, ' if following else ''}marks binary", exact=following is None)


def repeated_windows(docs: DataFrame, window: int = 35, first: int = 16) -> DataFrame:
    """Documents that hold windows whose word sequence starts elsewhere too, in any document.

    Returns ``doc_id`` and ``marks``, one bit per word that is set where such a window
    starts.  Null texts have no words.
    """
    sizes = lengths(window, first)
    level = docs.select("doc_id", "text")
    for size, following in zip(sizes, [*sizes[1:], None]):
        level = saved(_level(level, size, following))
    return level


def _covered(starts: np.ndarray, n_words: int, window: int) -> np.ndarray:
    steps = np.zeros(n_words + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return np.cumsum(steps[:-1]) > 0


def without_repeated_passages(docs: DataFrame, window: int = 35, first: int = 16) -> DataFrame:
    """Remove every word covered by a recurring window of ``window`` words.

    ``docs`` needs a unique long ``doc_id`` and ``text``; other columns are ignored.  Windows
    are judged on the texts as given, and all copies of a passage go.  Returns one row per
    document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined
    by single spaces (empty for null texts).
    """
    found = repeated_windows(docs, window, first)

    def cut(batches):
        for batch in batches:
            total, removed, kept = [], [], []
            for text, mark in zip(batch.column("text"), batch.column("marks")):
                words = (text.as_py() or "").translate(_TO_SPACE).split(" ")
                words = [w for w in words if w]
                total.append(len(words))
                if mark.is_valid:
                    gone = _covered(_unpacked(mark), len(words), window)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(total[-1] - len(words))
                kept.append(" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return (docs.select("doc_id", "text").join(found, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


_TO_SPACE = dict.fromkeys(range(0x09, 0x0E), " ")
