"""Byte-level BPE encoding and decoding with an index of pair occurrences.

Each task pre-tokenizes its partition one block at a time, stores the distinct pre-tokens as linked
lists of tokens, and indexes the positions of every mergeable pair. Merges are applied in ascending
rank order, each vectorized over all its positions, and only the pairs adjacent to a merge are
reindexed. No shuffle is needed, and only the vocabulary is broadcast.
"""

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm import blocks
from comeback.llm.corpus import select_texts

_MAX_INDEXED_BYTES = 4 << 20
_DECODE_BATCH_TOKENS = 1 << 20
_NONE = -1

# Contraction suffixes that the byte-level split pattern treats as a single pre-token.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Bytes that map to their own code point in tokenizer files. The rest are remapped from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary(NamedTuple):
    """BPE vocabulary: id-to-bytes and byte-to-id tables, merges in rank order, and special tokens.

    Each row of ``merges`` holds the left, right and merged token ids.
    """

    spellings: pa.LargeBinaryArray
    byte_tokens: np.ndarray
    merges: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings.

        Raises ValueError unless the file describes a plain byte-level BPE tokenizer.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        special_tokens = {
            added["content"].encode(): added["id"] for added in spec["added_tokens"]
        }
        bytes_to_id = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        id_to_bytes = {
            token_id: token
            for token, token_id in (*bytes_to_id.items(), *special_tokens.items())
        }

        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        ]
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        id_to_rank = np.full(max(id_to_bytes) + 1, _NONE)
        id_to_rank[merges[:, 2]] = ranks = np.arange(len(merges))
        if (id_to_rank[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError(f"{path} lists a merge before one that makes its parts")
        return cls(
            pa.array(
                [id_to_bytes.get(token_id, b"") for token_id in range(len(id_to_rank))],
                pa.large_binary(),
            ),
            np.array([bytes_to_id[bytes([byte])] for byte in range(256)], np.int32),
            merges,
            special_tokens,
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and ``token_ids``.

    With ``round_trip``, the same task also decodes the ids into ``decoded_text``. Special tokens in
    the text map to their ids, but none are added. A null or empty text produces no tokens.
    Each input row yields one output row, so null and duplicate ids pass through. Other columns are
    ignored, and empty input produces an empty result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_block(block: blocks.TextBlock) -> list:
        vocab = Vocabulary(*broadcast_vocab.value)
        token_ids = _encode(block, vocab)
        decoded = [_decode(token_ids, vocab.spellings)] if round_trip else []
        return [block.rows["doc_id"], token_ids, *decoded]

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded_text string" if round_trip else ""
    )
    return blocks.map_blocks(
        select_texts(docs), encode_block, schema, _MAX_INDEXED_BYTES
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    broadcast_id_to_bytes = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.spellings
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in blocks.iter_row_ranges(
                batch["token_ids"].offsets.to_numpy(), _DECODE_BATCH_TOKENS
            ):
                chunk = batch.slice(start, end - start)
                text = _decode(chunk["token_ids"], broadcast_id_to_bytes.value)
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": text})

    token_ids = F.coalesce(F.col("token_ids").cast("array<long>"), F.array()).alias(
        "token_ids"
    )
    tokens_df = encoded_df.select(F.col("doc_id").cast("long"), token_ids)
    return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")


class _PairIndex:
    """Pre-tokens as doubly linked lists of tokens, with mergeable pair positions indexed by rank."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, merges: np.ndarray):
        # Append a sentinel for _NONE links to point to, so list ends need no special handling.
        self.tokens = np.append(tokens, np.int32(_NONE))
        self.after = np.arange(1, len(tokens) + 2, dtype=np.int32)
        self.before = np.arange(-1, len(tokens), dtype=np.int32)
        self.after[offsets - 1] = self.before[offsets] = _NONE
        self.merges = merges
        pair_keys = self._pairs(merges[:, 0], merges[:, 1])
        self.ranks = np.argsort(pair_keys).astype(np.int32)
        self.known_pairs = np.append(pair_keys[self.ranks], np.iinfo(np.int64).max)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._note(np.arange(len(tokens), dtype=np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the token at each position, or _NONE if it was merged left."""
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            left, right, merged_id = self.merges[rank]
            positions = np.concatenate(self.positions.pop(rank))
            positions = positions[
                (self.tokens[positions] == left)
                & (self.tokens[self.after[positions]] == right)
            ]
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            if len(positions):
                self._merge(positions, merged_id)
        return self.tokens[:-1]

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        right_positions = self.after[positions]
        self.tokens[positions], self.tokens[right_positions] = merged_id, _NONE
        self.after[positions] = next_positions = self.after[right_positions]
        self.before[next_positions] = positions
        self._note(np.concatenate([self.before[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of equal tokens by keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps_prev = np.zeros(len(positions), bool)
        overlaps_prev[1:] = self.after[positions[:-1]] == positions[1:]
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_prev, 0, indices))) % 2
            == 0
        ]

    def _note(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at ``positions`` by merge rank."""
        pair_keys = self._pairs(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        key_indices = self.known_pairs.searchsorted(pair_keys)
        mergeable = self.known_pairs[key_indices] == pair_keys
        ranks = self.ranks[key_indices[mergeable]]
        order = ranks.argsort()
        ranks = ranks[order]
        positions = positions[mergeable][order]
        starts = blocks.run_start_mask(ranks).nonzero()[0].tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self.positions:
                heapq.heappush(self.active_ranks, rank)
            self.positions.setdefault(rank, []).append(positions[start:end])

    @staticmethod
    def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


def _encode(block: blocks.TextBlock, vocabulary: Vocabulary) -> pa.ListArray:
    boundaries = _pretokenize(block, vocabulary.specials)
    pretokens = blocks.to_binary_array(block.data, boundaries).dictionary_encode()
    data, offsets = blocks.arrow_to_bytes(pretokens.dictionary)
    tokens = vocabulary.byte_tokens[data]
    for token_bytes, token_id in vocabulary.specials.items():
        if (dict_index := pc.index(pretokens.dictionary, token_bytes).as_py()) >= 0:
            tokens[offsets[dict_index] : offsets[dict_index + 1]] = _NONE
            tokens[offsets[dict_index]] = token_id

    tokens = _PairIndex(tokens, offsets, vocabulary.merges).merge_all()
    positions = np.flatnonzero(tokens != _NONE)
    token_lists = blocks.to_list_array(
        tokens[positions], positions.searchsorted(offsets)
    ).take(pretokens.indices)
    first_pretoken_indices = boundaries.searchsorted(block.offsets)
    return blocks.to_list_array(
        token_lists.values, token_lists.offsets.to_numpy()[first_pretoken_indices]
    )


def _pretokenize(
    block: blocks.TextBlock, special_tokens: Iterable[bytes]
) -> np.ndarray:
    """Return pre-token boundaries under the byte-level split pattern. Merges never cross a boundary.

    A pre-token is a special token, a contraction, or a run of letters, numbers, other symbols or
    whitespace. The last whitespace character before a run is prepended to that run if it is a
    space, and is otherwise a separate pre-token.
    """
    data = block.data
    byte_classes = blocks.classify_utf8_bytes(block.data)
    special_starts, special_ends = _find_occurrences(block, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[block.offsets] = is_hard_boundary[special_starts] = (
        is_hard_boundary[special_ends]
    ) = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    last_spaces = np.flatnonzero(
        (byte_classes == blocks.SPACE) & is_boundary[1:] & ~is_hard_boundary[1:]
    )
    is_boundary[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        positions = apostrophes
        for offset in range(1, len(contraction)):
            positions = positions[~is_hard_boundary[positions + offset]]
            positions = positions[data[positions + offset] == contraction[offset]]
        is_boundary[positions + 1], is_boundary[positions + len(contraction)] = (
            False,
            True,
        )

    is_boundary[
        blocks.ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def _find_occurrences(block: blocks.TextBlock, literals: Iterable[bytes]) -> np.ndarray:
    """Return start and end offsets of the leftmost-longest matches of ``literals`` in each text."""
    alternation = b"|".join(map(re.escape, sorted(literals, key=len, reverse=True)))
    pattern = re.compile(alternation or b"(?!)")
    data = block.data.data
    spans = [
        match.span()
        for start, end in pairwise(block.offsets.tolist())
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _decode(
    token_ids: pa.ListArray, id_to_bytes: pa.LargeBinaryArray
) -> pa.StringArray:
    tokens = token_ids.flatten().fill_null(_NONE).to_numpy()
    valid_ids = pa.array(tokens, mask=(tokens < 0) | (tokens >= len(id_to_bytes)))
    data, offsets = blocks.arrow_to_bytes(id_to_bytes.take(valid_ids))
    row_offsets = token_ids.offsets.to_numpy()
    text_bytes = blocks.to_binary_array(data, offsets[row_offsets - row_offsets[0]])
    return pa.array(
        [raw.decode(errors="replace") for raw in text_bytes.to_pylist()], pa.string()
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or spec.get("normalizer"))
        and not any(map(model.get, model_options))
        and not any(
            added.get(key) for added in spec["added_tokens"] for key in token_options
        )
    )
