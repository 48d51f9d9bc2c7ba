"""Turning a shard of texts into token ids inside a task, with the tokenizers library."""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.batches import (
    iter_batch_slices,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
)

# The library needs some hundred bytes per byte of text, so it is given little at a time.
_ENCODE_BATCH_BYTES = 8 << 10
# Cutting texts and gathering their ids need scratch arrays of many times their size, so these go in steps too.
_SPLIT_BATCH_BYTES = 256 << 10
_GATHER_BATCH_SIZE = 1 << 16
# The remembered pieces take at most this much with their ids. Long ones, as in text without spaces, seldom come again.
_REMEMBERED_BYTES = 32 << 20
_MAX_CACHED_LENGTH = 64


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or padded.

    Plain byte-level BPE never merges across the end of a word. With such a tokenizer the texts are cut there, and the
    library encodes each distinct piece only once. Any other tokenizer is given the texts whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_plain_byte_level(json.loads(definition))
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_pieces = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null texts end to end, and the offsets at which each text's start and end."""
        if not self._by_pieces:
            ids = [self._ids(text.as_py()) for text in texts]
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))
        data, offsets = to_byte_buffer(texts)
        runs = (
            offsets[run.start : run.stop + 1]
            for run in iter_batch_slices(offsets, _SPLIT_BATCH_BYTES)
        )
        starts = (
            run[0] + self._cuts(data[run[0] : run[-1]], run - run[0])[:-1]
            for run in runs
        )
        cuts = np.concatenate([*starts, offsets[-1:]])
        pieces = from_byte_buffer(data, cuts).dictionary_encode()
        return _gather(
            self._piece_ids(pieces.dictionary),
            pieces.indices.to_numpy(),
            np.searchsorted(cuts, offsets),
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Places at which the tokenizer's own pattern is sure to split, whatever stands around them."""
        letter = (data | 0x20) - ord("a") < 26
        blank = (data == ord(" ")) | (data == ord("\n"))
        # No character from U+00C0 to U+07FF, whose first bytes are C3 to DF, is white space.
        ends_visible = (data > ord(" ")) & (data < 0x7F)
        ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = (
            letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
            | ends_visible[:-1] & blank[1:]
        )
        for token in self._added:
            for found in re.finditer(re.escape(token), data.data):
                is_cut[found.start() + 1 : found.end()] = False
        is_cut[offsets] = True
        return np.flatnonzero(is_cut)

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """The list of ids of each distinct piece. The library encodes those that are not remembered."""
        places = pc.index_in(self._known_pieces, pieces).fill_null(-1).to_numpy()
        known = np.flatnonzero(places >= 0)
        rows = np.full(len(pieces), -1)
        rows[places[known]] = np.arange(len(known))
        new = pieces.filter(rows < 0)
        rows[rows < 0] = len(known) + np.arange(len(new))

        offsets = to_byte_buffer(new)[1]
        strings = new.cast(pa.large_string())
        runs = (
            self._ids(strings[run].to_numpy(zero_copy_only=False).tolist())
            for run in iter_batch_slices(offsets, _ENCODE_BATCH_BYTES)
        )
        ids = np.concatenate([np.empty(0, np.uint32), *runs])
        new_ids = pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

        self._remember(new, new_ids)
        return pa.concat_arrays([self._known_ids.take(known), new_ids]).take(rows)

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Add short pieces while there is room. The common ones are among the first to be seen."""
        lengths = np.diff(to_byte_buffer(pieces)[1])
        short = np.flatnonzero(lengths <= _MAX_CACHED_LENGTH)
        # A piece takes its bytes, four more per id, and two offsets.
        needed = np.cumsum((lengths + 4 * ids.value_lengths().to_numpy() + 16)[short])
        fitting = short[
            needed
            <= _REMEMBERED_BYTES - self._known_pieces.nbytes - self._known_ids.nbytes
        ]
        if len(fitting):
            self._known_pieces = pa.concat_arrays(
                [self._known_pieces, pieces.take(fitting)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids.take(fitting)])

    def _ids(self, text: str | list[str]) -> np.ndarray:
        in_pieces = isinstance(text, list)
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=in_pieces, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _gather(
    lists: pa.Array, rows: np.ndarray, marks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The lists at ``rows`` end to end, and the offset at which each marked one of them starts."""
    steps = np.array_split(rows, len(rows) // _GATHER_BATCH_SIZE + 1)
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy()[rows])[marks]
    return (
        np.concatenate([lists.take(step).values.to_numpy() for step in steps]),
        offsets,
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether the tokenizer splits by the usual byte-level pattern, and each token's characters stand for its bytes."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added = definition.get("added_tokens") or []
    extras = chain(
        (definition.get("normalizer"), splitter.get("add_prefix_space")),
        (
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        (
            token.get(name)
            for token in added
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    return (
        (splitter.get("type"), splitter.get("use_regex", True), model.get("type"))
        == ("ByteLevel", True, "BPE")
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(re.fullmatch(r"<[!-;=?-~]+>", token["content"]) for token in added)
        and not any(extras)
    )
