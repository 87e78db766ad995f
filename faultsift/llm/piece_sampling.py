"""Encode text into SentencePiece ids by sampling a segmentation, and decode it losslessly.

Sampled segmentations regularise training (Kudo, "Subword Regularization", 2018). The possible
segmentations of a text form a lattice. Forward filtering sums the weights of the paths to each
position, and backward sampling then draws one path with probability proportional to its weight.
The random numbers are hashes of the row's key and the position in the text, so a row's ids do not
depend on partitioning, batching or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from faultsift.functions.draws import DEFAULT_SEED
from faultsift.llm.words import slice_by_bytes
from faultsift.operators import arrays
from faultsift.session import ship_package
from faultsift.sources import storage

# SentencePiece's space symbol. A literal one in a text uses byte fallback, to keep the two distinct.
_SPACE_MARKER = "▁"
_SUB_BATCH_BYTES = 1 << 19
# Probabilities are quantized to integers of this many bits, so their cumulative sums are exact.
_PROBABILITY_BITS = 30


class _PieceVocabulary:
    """A model's vocabulary: each piece's bytes and log probability, and a trie for matching."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{b:02X}>" for b in range(256)])
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                "Lossless encoding needs a SentencePiece model with byte fallback"
            )
        self.prefix = (
            b" " if processor.encode("a", out_type=str)[0][0] == _SPACE_MARKER else b""
        )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        bytes_by_id = {
            i: processor.id_to_piece(i).replace(_SPACE_MARKER, " ").encode()
            for i in normal_ids
        }
        self._build_trie(bytes_by_id)
        bytes_by_id |= {int(i): bytes([value]) for value, i in enumerate(self.byte_ids)}
        self.spellings = pa.array([bytes_by_id.get(i, b"") for i in ids], pa.binary())

        scores = np.array(processor.get_score(normal_ids))
        if np.array_equal(scores, scores.round()):
            # A BPE model stores merge ranks. Convert them to probabilities using Zipf's law.
            weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
            scores = np.log(weights / weights.sum())
        self.log_chances = np.full(len(ids), scores.min() - 10)
        self.log_chances[normal_ids] = scores

    def _build_trie(self, bytes_by_id: dict[int, bytes]) -> None:
        transitions: dict[int, int] = {}
        terminals = {}
        for piece_id, piece_bytes in bytes_by_id.items():
            node = 0
            for byte in piece_bytes:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminals[node] = piece_id
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[list(terminals)] = list(terminals.values())

    def matches(self, content: np.ndarray, word_ends: np.ndarray) -> list[np.ndarray]:
        """Return the start, stop and id of every piece found in the words, shortest first.

        `word_ends` holds the end offset of each byte's word. Characters that have no piece use
        byte fallback.
        """
        is_char_start = np.append(content & 0xC0 != 0x80, True)
        is_char_start[word_ends] = is_char_start[0] = True
        char_index = is_char_start.cumsum()
        has_piece = np.zeros(char_index[-1] + 1, bool)
        matched = []
        starts = stops = np.flatnonzero(is_char_start[:-1])
        nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            nodes = self._steps.get_indexer(nodes * 256 + content[stops]) + 1
            stops = stops + 1
            piece_ids = self._piece_at[nodes]
            hits = np.flatnonzero((piece_ids >= 0) & is_char_start[stops])
            matched.append((starts[hits], stops[hits], piece_ids[hits]))
            start_chars = char_index[matched[-1][0]]
            stop_chars = char_index[matched[-1][1]]
            has_piece[start_chars[stop_chars == start_chars + 1]] = True
            active = np.flatnonzero((nodes > 0) & (stops < word_ends[starts]))
            starts = starts[active]
            stops = stops[active]
            nodes = nodes[active]
        fallback = np.flatnonzero(~has_piece[char_index[:-1]])
        matched.insert(
            0,
            (fallback, fallback + 1, self.byte_ids[content[fallback]].astype(np.int32)),
        )
        return [np.concatenate(column) for column in zip(*matched)]


def _get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffer of a newly computed (unsliced) binary array."""
    offsets = arrays.lengths_to_offsets(pc.binary_length(values).to_numpy())
    return offsets, np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1])


class _Lattice:
    """The forward-filtered segmentation lattice of a concatenated array of words.

    A position that no piece spans is a cut point (`is_joint`). The segments between cut points are
    independent, so they are all filtered at once, in one step per byte of the longest segment.
    """

    def __init__(self, pieces: _PieceVocabulary, words: pa.Array, alpha: float):
        self.offsets, content = _get_binary_buffers(words)
        starts, stops, ids = pieces.matches(
            content, self.offsets[1:].repeat(np.diff(self.offsets))
        )
        positions = np.arange(len(content) + 1)
        max_stops = np.zeros(len(positions), np.int64)
        np.maximum.at(max_stops, starts + 1, stops)
        self.is_joint = np.maximum.accumulate(max_stops) <= positions
        last_cut_point = np.maximum.accumulate(positions * self.is_joint)

        # Sort edges by the depth of their stop position, then by stop position, then longest first.
        depths = positions[1:] - last_cut_point[:-1]
        nodes = (
            np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
            + 1
        )
        rank = np.zeros(len(positions), np.int64)
        rank[nodes] = positions[:-1]
        inverted_indices = ~np.arange(len(stops), dtype=np.uint32)
        order = ~np.sort(rank[stops] << 32 | inverted_indices).astype(np.uint32)
        self.starts, self.ids = starts[order], ids[order]
        in_degrees = np.bincount(stops, minlength=len(positions))[nodes]
        nodes = nodes[in_degrees > 0]
        in_degrees = in_degrees[in_degrees > 0]
        edge_offsets = arrays.lengths_to_offsets(in_degrees)

        edge_weights = alpha * pieces.log_chances[self.ids]
        forward = np.zeros(len(positions))
        level_offsets = np.flatnonzero(np.diff(depths[nodes - 1], prepend=0, append=0))
        for low, high in zip(level_offsets, level_offsets[1:]):
            edges = slice(edge_offsets[low], edge_offsets[high])
            groups = edge_offsets[low:high] - edge_offsets[low]
            path_scores = edge_weights[edges] + forward[self.starts[edges]]
            max_scores = np.maximum.reduceat(path_scores, groups)
            weights = np.exp(path_scores - max_scores.repeat(in_degrees[low:high]))
            totals = np.add.reduceat(weights, groups)
            edge_weights[edges] = weights / totals.repeat(in_degrees[low:high])
            level_nodes = nodes[low:high]
            forward[level_nodes] = np.where(
                self.is_joint[level_nodes], 0, max_scores + np.log(totals)
            )

        self._below = arrays.lengths_to_offsets(
            np.ceil(edge_weights * (1 << _PROBABILITY_BITS)).astype(np.int64)
        )
        self._first_edge = np.zeros(len(positions), np.int64)
        self._first_edge[nodes] = edge_offsets[:-1]

    def edges_into(self, positions: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Sample one incoming edge for each position, using the given random draws."""
        edges = self._first_edge[positions]
        draws = draws + self._below[edges]
        active = np.flatnonzero(self._below[edges + 1] <= draws)
        while len(active):
            edges[active] += 1
            active = active[self._below[edges[active] + 1] <= draws[active]]
        return edges


def _splitmix64(counters: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 output for each counter, truncated to `_PROBABILITY_BITS` bits."""
    bits = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits >> (64 - _PROBABILITY_BITS)).view(np.int64)


def _encode(
    pieces: _PieceVocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.Array:
    prefixed_texts = [
        pieces.prefix + text if text else b"" for text in texts.to_pylist()
    ]
    row_offsets = arrays.lengths_to_offsets([len(text) for text in prefixed_texts])
    content = np.frombuffer(b"".join(prefixed_texts), np.uint8)
    sampled_ids = np.full(len(content), -1, np.int32)
    if len(content):
        # A word includes its leading spaces. Duplicates share a lattice but are sampled separately.
        is_space = content == ord(" ")
        is_word_start = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])
        is_word_start[row_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = arrays.pack_binary(word_offsets, content).dictionary_encode()
        lattice = _Lattice(pieces, words.dictionary, alpha)

        byte_stops = arrays.concat_ranges(
            lattice.offsets[words.indices.to_numpy()] + 1, np.diff(word_offsets)
        )
        byte_indices = np.flatnonzero(lattice.is_joint[byte_stops])
        positions = byte_stops[byte_indices]
        counter_bases = (seeds - row_offsets[:-1]).repeat(
            np.diff(byte_indices.searchsorted(row_offsets))
        )
        while len(byte_indices):
            sampled_edges = lattice.edges_into(
                positions, _splitmix64(counter_bases + byte_indices)
            )
            sampled_ids[byte_indices] = lattice.ids[sampled_edges]
            starts = lattice.starts[sampled_edges]
            active = np.flatnonzero(~lattice.is_joint[starts])
            byte_indices = (byte_indices - positions + starts)[active]
            positions = starts[active]
            counter_bases = counter_bases[active]
    piece_ends = np.flatnonzero(sampled_ids >= 0)
    offsets = pa.array(piece_ends.searchsorted(row_offsets), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, sampled_ids[piece_ends], mask=texts.is_null()
    )


def _decode(pieces: _PieceVocabulary, id_lists: pa.Array) -> pa.Array:
    offsets, ids = arrays.unpack_lists(id_lists)
    piece_offsets, content = _get_binary_buffers(
        pieces.spellings.take(ids).fill_null(b"")
    )
    bounds = piece_offsets[offsets].tolist()
    texts = (
        content[a:b].tobytes().removeprefix(pieces.prefix)
        for a, b in zip(bounds, bounds[1:])
    )
    return pc.if_else(id_lists.is_null(), None, pa.array(texts, pa.binary()))


class PieceSampler:
    """Column functions for a unigram or BPE SentencePiece model with byte fallback.

    Texts are not normalised, since normalisation is irreversible. The model file is read once,
    from the local filesystem or through Spark, and its vocabulary is broadcast.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        ship_package(spark)
        local_path = Path(model_path)
        model_proto = (
            local_path.read_bytes()
            if local_path.is_file()
            else storage.read_bytes(spark, model_path)
        )
        self._pieces = spark.sparkContext.broadcast(_PieceVocabulary(model_proto))

    def encode(
        self,
        text: Column | str,
        key: Column | str,
        alpha: float = 0.5,
        seed: int = DEFAULT_SEED,
    ) -> Column:
        """Return the piece ids of one sampled segmentation of the whole text.

        A segmentation's probability is proportional to the product of its pieces' probabilities
        raised to the power `alpha`: 0 samples uniformly, and a large value always picks the most
        likely one. Rows with the same text and key, including a null key, get the same ids, so
        change the seed for each epoch. Null text returns null and empty text an empty array.
        """
        if not 0 <= alpha < float("inf"):
            raise ValueError(f"alpha must be finite and not negative, not {alpha}")
        pieces = self._pieces

        def encode_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, seeds in batches:
                for rows in slice_by_bytes(texts, _SUB_BATCH_BYTES):
                    yield _encode(
                        pieces.value, texts[rows], seeds[rows].to_numpy(), alpha
                    )

        text_bytes = (col(text) if isinstance(text, str) else text).cast("binary")
        row_seed = xxhash64(lit(f"{seed}:pieces"), key)
        return arrow_udf(encode_batches, "array<int>")(text_bytes, row_seed)

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids into text that is byte-identical to the input of `encode`.

        Null input returns null. Null elements and control ids are skipped; an out-of-vocabulary
        id raises an error.
        """
        pieces = self._pieces

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                yield from (
                    _decode(pieces.value, sub_batch)
                    for sub_batch in arrays.pieces(id_lists)
                )

        return arrow_udf(decode_batches, "binary")(ids).cast("string")
