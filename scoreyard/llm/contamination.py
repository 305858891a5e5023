"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed is a hash of the words selected by a mask, so substitutions in the mask's gaps don't
change it. Documents and benchmark items are joined on their seeds, and each hit is then verified
by comparing the surrounding words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    bit_count,
    broadcast,
    col,
    count_distinct,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from scoreyard.functions.rows import evaluate_once
from scoreyard.llm.arrays import to_list_array, generate_odd_multipliers
from scoreyard.llm.bloom import BloomFilter
from scoreyard.llm.frames import unpack_row, broadcast_object, slice_by_bytes, pack_row
from scoreyard.llm.words import Words
from scoreyard.operators.joins import broadcast_if_small, fits_broadcast
from scoreyard.storage.scratch import checkpoint_rows

_SEEDS_SCHEMA = (
    "id long, text_key long, seed long, position long, n_words long, around array<long>"
)
# Padding values for positions outside a text. They differ so that padding never matches.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1
_N_SALT_BUCKETS = 16


def _match_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for matching `window` aligned words with at most `substitutions` mismatches.

    In a mask, `#` is a word that must match and `-` is a wildcard. The mask set must be lossless:
    for any substitution positions, some mask placement in the window has to avoid them all.
    """

    masks: tuple[str, ...] = ("#####-#", "#-#-#--###", "##-----#-###", "##-###-----#")
    window: int = 14
    substitutions: int = 3

    def __post_init__(self) -> None:
        if self.window > 32 or not all(
            mask[0] == mask[-1] == "#" for mask in self.masks
        ):
            raise ValueError(
                "masks start and end with '#', in a window of at most 32 words"
            )
        placements = [
            {start + position for position in _match_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask fits between substitutions at {substituted}")

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add `contaminated`, `n_items` (matched item count) and `first_item_id` (lowest matched ID).

    See `find_benchmark_overlaps` for the matching rules. Texts are never truncated, and null or
    empty texts are not flagged. Every row gets a result, including duplicates and rows with null
    IDs. An empty benchmark flags nothing, and empty input returns empty output. Other columns are
    preserved unless they share a name with an output column.
    """
    matches = checkpoint_rows(
        find_benchmark_overlaps(docs, benchmark, seeds)
        .groupBy(col("doc_id").alias("found_id"), "text_key")
        .agg(
            count_distinct("item_id").alias("n_items"),
            F.min("item_id").alias("first_item_id"),
        )
    )
    join_condition = col("found_id").eqNullSafe(col("row.doc_id")) & (
        col("text_key") == xxhash64("row.text")
    )
    return unpack_row(
        docs.select(pack_row()).join(
            broadcast_if_small(matches, 48), join_condition, "left"
        ),
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "first_item_id",
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per matching alignment of a document and benchmark item (`item_id`, `text`).

    Output columns are `doc_id`, `text_key` (hash of the document text), `item_id`, `item_start`
    (document position aligned with the item's first word) and `equal_words` (maximum number of
    matching words in any window).

    Matching ignores case and punctuation. Positions outside a text count as substitutions. An item
    too short to reach the match threshold must occur in full. Items that are null or shorter than
    every mask provide no evidence and never match. Duplicate rows and items are reported once.
    """
    item_seeds = checkpoint_rows(
        _extract_seeds(
            benchmark.select("item_id", "text").distinct(), seeds, _BEYOND_ITEM
        )
    )
    load_bloom = broadcast_object(docs.sparkSession, BloomFilter.of(item_seeds, "seed"))
    hits = _extract_seeds(
        docs.select("doc_id", "text"), seeds, _BEYOND_DOCUMENT, load_bloom
    )
    min_matches = least(lit(seeds.window - seeds.substitutions), "item.n_words")
    return (
        _join_on_seed(hits, item_seeds)
        .select(
            col("hit.id").alias("doc_id"),
            "hit.text_key",
            col("item.id").alias("item_id"),
            (col("hit.position") - col("item.position")).alias("item_start"),
            min_matches.alias("needed"),
            evaluate_once({"equal_words": _max_matching_words(seeds)}),
        )
        .filter(col("equal_words") >= col("needed"))
        .groupBy("doc_id", "text_key", "item_id", "item_start")
        .agg(F.max("equal_words").alias("equal_words"))
    )


def _join_on_seed(hits: DataFrame, items: DataFrame) -> DataFrame:
    """Broadcast join if the benchmark fits. Otherwise salt, as one passage can skew the join."""
    if fits_broadcast(items, 8 * array_size("around") + 64):
        return hits.alias("hit").join(broadcast(items).alias("item"), "seed")
    salted = hits.withColumn(
        "salt", pmod(xxhash64("id", "position"), lit(_N_SALT_BUCKETS))
    )
    replicated = items.withColumn(
        "salt", explode(sequence(lit(0), lit(_N_SALT_BUCKETS - 1)))
    )
    return salted.alias("hit").join(replicated.alias("item"), ["seed", "salt"])


def _max_matching_words(seeds: SpacedSeeds) -> Column:
    """Count the matching words of a hit and its item in the best window containing the seed."""
    masks = lit(
        [((1 << seeds.window) - 1) << start for start in range(seeds.reach + 1)]
    )
    return aggregate(
        zip_with(
            "hit.around",
            "item.around",
            lambda left, right: (left == right).cast("long"),
        ),
        lit(0).cast("long"),
        lambda bits, is_equal: shiftleft(bits, 1).bitwiseOR(is_equal),
        lambda bits: array_max(
            transform(masks, lambda m: bit_count(bits.bitwiseAND(m)))
        ),
    )


def _extract_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    pad_value: int,
    load_bloom: Callable[[], BloomFilter | None] = lambda: None,
) -> DataFrame:
    """Extract seeds from (ID, text) rows, with their context word hashes in `around`.

    If a Bloom filter is provided, only the seeds that pass it are returned.
    """
    offsets = np.arange(-seeds.reach, seeds.window)

    def process_slice(
        batch: pa.RecordBatch, bloom: BloomFilter | None
    ) -> Iterator[pa.RecordBatch]:
        words = Words.normalised(batch["text"])
        hashes = words.hashes()
        for mask_idx, mask in enumerate(seeds.masks):
            seed_hashes = _masked_hashes(hashes, mask, mask_idx)
            is_candidate = bloom is None or bloom.may_hold(seed_hashes)
            pos = np.flatnonzero(words.starts_window(len(mask)) & is_candidate)
            row = np.searchsorted(words.bounds, pos, "right") - 1
            start = words.bounds[row]
            end = words.bounds[row + 1]
            indices = pos[:, None] + offsets
            in_bounds = (start[:, None] <= indices) & (indices < end[:, None])
            context = np.where(
                in_bounds, hashes.view(np.int64).take(indices, mode="clip"), pad_value
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row),
                    "text_key": batch["text_key"].take(row),
                    "seed": seed_hashes[pos].view(np.int64),
                    "position": pos - start,
                    "n_words": end - start,
                    "around": to_list_array(
                        context.ravel(), np.arange(len(pos) + 1) * len(offsets)
                    ),
                }
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom = load_bloom()
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield from process_slice(batch[row_slice], bloom)

    keyed_texts = texts.toDF("id", "text").select(
        col("id").cast("long"),
        xxhash64("text").alias("text_key"),
        col("text").cast("string"),
    )
    return keyed_texts.mapInArrow(process_batches, _SEEDS_SCHEMA)


def _masked_hashes(hashes: np.ndarray, mask: str, mask_idx: int) -> np.ndarray:
    """Hash the words selected by the mask at each start position."""
    padded = np.pad(hashes, (0, len(mask)))
    multipliers = generate_odd_multipliers(len(mask), seed=mask_idx)
    return sum(
        padded[n : n + len(hashes)] * multipliers[n] for n in _match_positions(mask)
    )
