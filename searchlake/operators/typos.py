"""Find texts at edit distance 1 without pairwise comparison.

Two distinct texts differ by one code point insertion, deletion or substitution iff they share a frame: the same
prefix and suffix around a wildcard matching zero or one code point. All texts sharing a frame are neighbours, so it
is enough to link each to the one with the lowest ID. A frame matches at most one text per code point, regardless
of data size, and a text of n code points has 2n + 1 frames.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.operators.hashing import splitmix64

CODE_POINT_BITS = 21
CODE_POINTS_PER_STEP = 1 << 20


def find_typo_links(
    texts: DataFrame, group_column: str, text_column: str, id_column: str
) -> DataFrame:
    """Return (text_id, neighbour_id) links between distinct texts in the same group at edit distance 1.

    Links point to lower IDs and may contain duplicates. They include the link from each text to its lowest-ID
    neighbour, and they connect all texts that are transitively connected by single edits.
    """
    hashed = texts.select(
        F.col(id_column).alias("text_id"),
        F.xxhash64(group_column).alias("group"),
        F.col(text_column).alias("text"),
    )
    frames = hashed.mapInArrow(
        _hash_frame_batches, "text_id bigint, frame_high bigint, frame_low bigint"
    )
    min_text_id = F.min("text_id").over(Window.partitionBy("frame_high", "frame_low"))
    return frames.select("text_id", min_text_id.alias("neighbour_id")).filter(
        F.col("neighbour_id") < F.col("text_id")
    )


def _hash_frame_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            pc.utf8_length(batch["text"]).to_numpy().cumsum() // CODE_POINTS_PER_STEP
        )
        _, offsets, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        for offset, count in zip(offsets, counts):
            yield _hash_frames(batch.slice(offset, count))


def _hash_frames(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Compute a 128-bit hash of every frame in time linear in the text length.

    The hash sums one term per code point, based on its distance from the start of the text (in the prefix) or from
    the end (in the suffix). All frame hashes can therefore be derived from cumulative sums.
    """
    # Append a terminator to each text so that the wildcard can also follow its last code point.
    lengths = pc.utf8_length(texts["text"]).to_numpy().astype(np.int64) + 1
    joined = "\0".join(texts["text"].to_pylist()) + "\0"
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    row_index = np.repeat(np.arange(len(lengths)), lengths)
    position = np.arange(len(code_points))
    stop = lengths.cumsum()[row_index]
    start = stop - lengths[row_index]
    replaceable = position[position + 1 < stop]

    def accumulate_hashes(distance: np.ndarray, seed: int) -> np.ndarray:
        return np.insert(
            splitmix64(distance << CODE_POINT_BITS | code_points, seed).cumsum(), 0, 0
        )

    def compute_hash64(seed: int) -> np.ndarray:
        prefix_sums = accumulate_hashes(position - start, seed)
        suffix_sums = accumulate_hashes(stop - position, seed + 1)
        base_hash = (
            prefix_sums[position]
            - prefix_sums[start]
            + suffix_sums[stop]
            + splitmix64(texts["group"].to_numpy(), seed)[row_index]
        )
        return np.concatenate(
            [
                base_hash - suffix_sums[position],
                base_hash[replaceable] - suffix_sums[replaceable + 1],
            ]
        ).view(np.int64)

    text_ids = texts["text_id"].to_numpy()[
        np.concatenate([row_index, row_index[replaceable]])
    ]
    return pa.record_batch(
        {
            "text_id": text_ids,
            "frame_high": compute_hash64(0),
            "frame_low": compute_hash64(2),
        }
    )
