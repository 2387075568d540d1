"""Detect exact and approximate matches of benchmark items in training documents.

Each item-sized window of a document is hashed with CGK walks (see `cgk`) and looked up in an index
of the items of that size. Candidates are then verified by exact edit distance. Items longer than
64 words are indexed in chunks, at least one of which must match as well as the whole item does.

CGK hashing is expensive, so windows that cannot match are pruned first. An edit breaks at most two
word bigrams, which gives a lower bound on the number of benchmark bigrams a window must contain.

The benchmark is sent to the executors in blocks of bounded size, and each block requires one scan
of the documents. The documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyweave.llm import arrays
from tallyweave.llm.cgk import WalkHasher
from tallyweave.scratch import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, edits: int, start_word: int, end_word: int>>"
)

# Replace non-ASCII punctuation with a space, and split scripts without spaces into characters.
_WORD_BREAK_PATTERN = r"[^\pL\pN\pM\x00-\x7F]|([\p{Han}\p{Hiragana}\p{Katakana}])"
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_MAX_NGRAM_WORDS = 64
_WINDOW_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold, target recall and block size for leak detection.

    A document matches an item if the word-level edit distance between the item and some span of
    the document is at most `max_edit_percent` of the item's word count. Case and punctuation are
    ignored. Exact copies are always found, and matches at the threshold are found with probability
    `recall`. Each scan covers up to `block_chars` characters of the benchmark.
    """

    max_edit_percent: int = 20
    recall: float = 0.99
    block_chars: int = 2**21

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_percent < 50 and 0 < self.recall < 1):
            raise ValueError(
                "edits must be under 50 percent, and recall between 0 and 1"
            )

    def edits(self, length: int) -> int:
        return length * self.max_edit_percent // 100


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    Each row has the document id, `item_id`, and the `edits`, `start_word` and `end_word` of the
    best-matching span. Ties go to the earliest span. Texts are never truncated.

    Documents and items that are null or have no words never match. Null ids are passed through,
    and neither input is deduplicated. Other columns are ignored. If either input is empty, the
    result is empty.
    """
    block_dfs = [
        materialize(docs.select(id_col, inline(leaks)))
        for leaks in _find_leaks_by_block(col(text_col), benchmark, config)
    ]
    return reduce(DataFrame.union, block_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a match, leaving the others unchanged."""
    for block_idx, leaks in enumerate(
        _find_leaks_by_block(col(text_col), benchmark, config)
    ):
        docs = (materialize(docs) if block_idx else docs).where(F.size(leaks) == 0)
    return docs


def find_best_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of `text` that best matches `item`.

    The dynamic programming table is filled row by row. Each cell packs the edit distance and the
    span start into one integer.
    """
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for symbol in item:
        substitution_costs = row[:-1] + edit_cost * (text != symbol)
        row = row + edit_cost
        np.minimum(row[1:], substitution_costs, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end


def _find_leaks_by_block(
    text: Column, benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Column]:
    """Yield an array column of matches in `text` per benchmark block. Always yields at least one."""
    arrow_type = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))

    def build_leaks_column(items: Sequence[tuple]) -> Column:
        index = _BenchmarkIndex(items, config)
        leaks_udf = arrays.sliced_udf(
            lambda texts: pa.array(index.leaks(texts), arrow_type), _LEAKS_SCHEMA
        )
        return leaks_udf(make_valid_utf8(text))

    items_df = benchmark.selectExpr("bigint(item_id)", "make_valid_utf8(text) AS text")
    block, block_chars = [], 0
    for item_id, item_text in items_df.where("text != ''").toLocalIterator():
        if block and block_chars + len(item_text) > config.block_chars:
            yield build_leaks_column(block)
            block, block_chars = [], 0
        block.append((item_id, item_text))
        block_chars += len(item_text)
    yield build_leaks_column(block)


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of normalized word hashes and each text's offset into it."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WORD_BREAK_PATTERN, r" \1 "
    )
    return arrays.hash_words(normalized, _ASCII_SEPARATORS)


class _NgramTable:
    """Sorted hash keys for all chunks of one size, with each chunk's item and offset in that item."""

    def __init__(
        self, chunks: Sequence[tuple[int, int, np.ndarray]], config: LeakSearchConfig
    ) -> None:
        self.items, self.places, word_hashes = map(np.array, zip(*chunks))
        self.size = word_hashes.shape[1]
        self.min_pairs = self.size - 1 - 2 * config.edits(self.size)
        self._hasher = WalkHasher.for_recall(
            self.size, config.edits(self.size), config.recall
        )
        batches = np.split(
            word_hashes, range(_WINDOW_BATCH_SIZE, len(word_hashes), _WINDOW_BATCH_SIZE)
        )
        keys = np.concatenate([self._hasher.keys(batch) for batch in batches])
        order = keys.argsort(axis=None)
        self._keys = keys.take(order)
        self._pieces = (order // keys.shape[1]).astype(np.int32)

    def collisions(
        self, word_hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (window start, chunk index) for each window and chunk that share a hash key."""
        for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            keys = self._hasher.keys(
                word_hashes[batch_starts[:, None] + np.arange(self.size)]
            )
            lower_bounds = self._keys.searchsorted(keys)
            windows, _ = hits = np.nonzero(
                self._keys.take(lower_bounds, mode="clip") == keys
            )
            counts = self._keys.searchsorted(keys[hits], "right") - lower_bounds[hits]
            chunk_indices = self._pieces[
                arrays.concat_ranges(lower_bounds[hits], counts)
            ]
            packed_pairs = np.unique(
                np.repeat(batch_starts[windows], counts) * len(self.items)
                + chunk_indices
            )
            yield from zip(*divmod(packed_pairs, len(self.items)))


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int, str]], config: LeakSearchConfig
    ) -> None:
        word_hashes, offsets = _hash_normalized_words(
            pa.array([text for _, text in items], pa.string())
        )
        self._search = config
        self._ids = [item_id for item_id, _ in items]
        self._items = np.split(word_hashes, offsets[1:-1])
        # Bit n - 1 of a slot is set if an n-word chunk contains a bigram that hashes to that slot.
        self._pair_sizes = np.zeros(
            2 ** (16 * len(word_hashes) + 1).bit_length(), np.uint64
        )
        chunks_by_size = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            chunk_offset = 0
            for chunk in (
                np.array_split(item, -(-len(item) // _MAX_NGRAM_WORDS))
                if len(item)
                else ()
            ):
                chunks_by_size[len(chunk)].append((item_idx, chunk_offset, chunk))
                self._pair_sizes[self._pair_slots(chunk)] |= np.uint64(
                    1 << (len(chunk) - 1)
                )
                chunk_offset += len(chunk)
        self._tables = [
            _NgramTable(chunks, config) for chunks in chunks_by_size.values()
        ]

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return a list of (item id, edit distance, start, end) matches for each text."""
        word_hashes, offsets = _hash_normalized_words(texts)
        matches = [[] for _ in range(len(texts))]
        for (row_idx, item_idx), starts in sorted(
            self._candidates(word_hashes, offsets).items()
        ):
            text = word_hashes[offsets[row_idx] : offsets[row_idx + 1]]
            best_match = min(
                self._closest_runs(self._items[item_idx], text, np.unique(starts))
            )
            if best_match[0] <= self._search.edits(len(self._items[item_idx])):
                matches[row_idx].append((self._ids[item_idx], *best_match))
        return matches

    def _pair_slots(self, word_hashes: np.ndarray) -> np.ndarray:
        bigram_hashes = word_hashes[:-1] * arrays.GOLDEN_RATIO_64 + word_hashes[1:]
        return (bigram_hashes & np.uint64(len(self._pair_sizes) - 1)).view(np.int64)

    def _candidates(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, list[int]]:
        """Map each (text, item) pair sharing a hash key to the item's estimated starts in the text."""
        size_masks = self._pair_sizes[self._pair_slots(word_hashes)]
        hit_positions = np.flatnonzero(size_masks)
        size_masks = size_masks[hit_positions]
        candidates = defaultdict(list)
        padded = np.pad(word_hashes, (0, _MAX_NGRAM_WORDS))
        for table in self._tables:
            bigram_positions = hit_positions[
                size_masks & np.uint64(1 << (table.size - 1)) != 0
            ]
            starts = _find_candidate_windows(
                bigram_positions, table.min_pairs, table.size, len(word_hashes)
            )
            for start, chunk_idx in table.collisions(padded, starts):
                row_idx = offsets.searchsorted(start, "right") - 1
                item_start = start - offsets[row_idx] - table.places[chunk_idx]
                candidates[row_idx, table.items[chunk_idx]].append(item_start)
        return candidates

    def _closest_runs(
        self, item: np.ndarray, text: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the best alignment around each cluster of candidate `starts`."""
        margin = 2 * self._search.edits(len(item)) + min(len(item), _MAX_NGRAM_WORDS)
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > len(item) + margin) + 1
        ):
            low = max(0, cluster[0] - margin)
            high = max(0, cluster[-1] + len(item) + margin)
            edits, start, end = find_best_alignment(item, text[low:high])
            yield edits, int(low + start), int(low + end)


def _find_candidate_windows(
    bigram_positions: np.ndarray, min_bigrams: int, size: int, n_words: int
) -> np.ndarray:
    """Return the starts of `size`-word windows with at least `min_bigrams` benchmark bigrams.

    `bigram_positions` must be sorted.
    """
    if min_bigrams < 1:
        return np.arange(n_words)
    min_starts = np.maximum(bigram_positions[min_bigrams - 1 :] + 2 - size, 0)
    counts = bigram_positions[: len(min_starts)] - min_starts + 1
    return np.unique(arrays.concat_ranges(min_starts[counts > 0], counts[counts > 0]))
