"""Tokenize texts with two tokenizers within a single task and align the resulting token sequences."""

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricesift.errors import InputError
from pricesift.llm.rows import block_bounds

# SentencePiece's marker for a space.
_SPACE_MARK = "▁"
# A byte-level vocabulary maps these bytes to themselves, and the rest, in order, to characters starting at U+0100.
_VISIBLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_PLACEHOLDER_TO_BYTE = dict(enumerate(sorted(set(range(256)) - _VISIBLE_BYTES), 0x100))
# Delimiters in serialized groups: "," between ids, "|" between the A and B ids, and ";" between groups.
_SEPARATORS = ",|;"
# Small batches keep intermediate arrays in the CPU cache and let the allocator reuse memory.
_WORDS_PER_CALL = 2**6
_WORDS_PER_CHUNK = 2**11
_TEXT_BYTES_AT_ONCE = 2**17


class TokenizerPair(NamedTuple):
    """Serialized tokenizers A (byte-level BPE) and B (SentencePiece BPE), shipped to executors with each task."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(
        cls, byte_level_file: str, sentencepiece_file: str, folder: str | None = None
    ) -> "TokenizerPair":
        """Read both tokenizer files from ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
        paths = [
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
            for name in (byte_level_file, sentencepiece_file)
        ]
        if missing := [str(path) for path in paths if not path.is_file()]:
            raise InputError(
                f"There is no tokenizer {' or '.join(missing)}. Pass its folder, or set TOKENIZER_DIR."
            )
        return cls(paths[0].read_text(encoding="utf-8"), paths[1].read_bytes())

    def load(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        """Load both tokenizers, configured to treat special token strings as plain text."""
        byte_level = Tokenizer.from_str(self.byte_level)
        byte_level.encode_special_tokens = True
        return byte_level, SentencePieceProcessor(model_proto=self.pieces)


class PairCodes(NamedTuple):
    """Encoding of a token id pair as A id * ``base`` + B id. ``kind`` is the smallest dtype that fits every code."""

    base: int
    kind: np.dtype

    @classmethod
    def of(
        cls, byte_level: Tokenizer, sp_processor: SentencePieceProcessor
    ) -> "PairCodes":
        """Derive the encoding from the vocabulary sizes of the two tokenizers."""
        return cls(
            len(sp_processor),
            np.min_scalar_type(byte_level.get_vocab_size() * len(sp_processor)),
        )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``. Empty segments sum to zero."""
    return np.diff(np.append(0, values.cumsum())[offsets])


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _build_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _concat_segments(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")


class _TokenizedWords(NamedTuple):
    """The flattened token ``ids`` of consecutive words, with the token count per word in ``each``."""

    ids: np.ndarray
    each: np.ndarray


class Aligner:
    """Aligns two tokenizations within a single task, tokenizing each distinct word once per batch.

    A word starts at a space between two non-whitespace characters. The byte-level pre-tokenizer splits there, as does
    SentencePiece unless its vocabulary has pieces that span word boundaries. If so, each text is treated as one word.
    """

    def __init__(self, tokenizers: TokenizerPair):
        self._a, self._b = tokenizers.load()
        self._codes = PairCodes.of(self._a, self._b)
        tokens = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        pieces = [
            piece.replace(_SPACE_MARK, " ")
            for piece in self._b.id_to_piece(list(range(len(self._b))))
        ]
        self._spellings = (
            pa.array(
                [
                    token.translate(_PLACEHOLDER_TO_BYTE).encode("latin-1", "replace")
                    for token in tokens
                ]
            ),
            pa.array(
                [
                    bytes.fromhex(p[3:5]) if self._b.is_byte(i) else p.encode()
                    for i, p in enumerate(pieces)
                ]
            ),
        )
        self._splits_words = not any(map(re.compile("[^ ] ").search, pieces))
        id_strings = pa.array(
            np.arange(max(map(len, self._spellings))).repeat(len(_SEPARATORS))
        ).cast(pa.string())
        separators = pa.array(list(_SEPARATORS)).take(
            np.arange(len(id_strings)) % len(_SEPARATORS)
        )
        self._labels = pc.binary_join_element_wise(id_strings, separators, "").cast(
            pa.binary()
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split space-prefixed texts and return the words and per-text word offsets. Empty texts have no words."""
        prefixed = [text and b" " + text for text in texts.to_pylist()]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_offsets = _sizes_to_offsets([*map(len, prefixed)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            # A non-ASCII byte may be part of whitespace, but one visible ASCII neighbor is enough for both tokenizers.
            before, after = data[:-2], data[2:]
            min_neighbor = np.minimum(before, after)
            is_boundary[1:-2] = (
                (data[1:-1] == 0x20) & (min_neighbor > 0x20) & (min_neighbor < 0x7F)
            )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return _build_binary_array(data, word_offsets), word_offsets.searchsorted(
            text_offsets
        )

    def _tokenise(self, words: pa.Array) -> tuple[_TokenizedWords, _TokenizedWords]:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        ids = [np.empty(0, np.int64)]
        token_counts = [np.empty(0, np.int64)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encoded = self._a.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int64))
            token_counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        # Strip the leading space because SentencePiece adds its own.
        pieces = self._b.encode([text[1:] for text in texts], num_threads=1)
        b = _TokenizedWords(
            np.fromiter(chain.from_iterable(pieces), np.int64),
            np.fromiter(map(len, pieces), np.int64),
        )
        return _TokenizedWords(np.concatenate(ids), np.concatenate(token_counts)), b

    def _written(
        self,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        a_is_last: np.ndarray,
        b_is_last: np.ndarray,
    ) -> pa.Array:
        """Serialize ids with their delimiters, ordered by group with A before B. The masks flag each group's last token."""
        label_indices = np.concatenate(
            [
                len(_SEPARATORS) * a_ids + a_is_last,
                len(_SEPARATORS) * b_ids + 2 * b_is_last,
            ]
        )
        group_ids = np.concatenate(
            [a_is_last.cumsum() - a_is_last, b_is_last.cumsum() - b_is_last]
        )
        return self._labels.take(label_indices[group_ids.argsort(kind="stable")])

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        """Flag the words that round-trip through both tokenizers and compute their counts, groups and links."""
        sides = list(zip(self._tokenise(words), self._spellings))
        round_trips = (
            pc.equal(
                _concat_segments(
                    vocab.take(tokens.ids), _sizes_to_offsets(tokens.each)
                ),
                words,
            )
            for tokens, vocab in sides
        )
        is_exact = pc.and_(*round_trips).to_numpy(zero_copy_only=False)
        a, b = (
            _TokenizedWords(
                tokens.ids[is_exact.repeat(tokens.each)], tokens.each * is_exact
            )
            for tokens, _ in sides
        )
        a_ends, b_ends = (
            pc.binary_length(vocab).to_numpy()[tokens.ids].cumsum()
            for tokens, vocab in zip((a, b), self._spellings)
        )
        word_offsets = _sizes_to_offsets(pc.binary_length(words).to_numpy() * is_exact)
        is_a_end, is_b_end = np.zeros((2, word_offsets[-1] + 1), bool)
        is_a_end[a_ends] = is_b_end[b_ends] = True

        # Between consecutive token boundaries from either tokenizer, exactly one A token overlaps one B token.
        ends = np.flatnonzero(is_a_end | is_b_end)
        linked_a, linked_b = (
            tokens.ids[is_end.cumsum() - is_end]
            for tokens, is_end in ((a, is_a_end[ends]), (b, is_b_end[ends]))
        )
        links = (linked_a * self._codes.base + linked_b).astype(self._codes.kind)
        link_offsets = ends.searchsorted(word_offsets, "right")
        serialized = self._written(a.ids, b.ids, is_b_end[a_ends], is_a_end[b_ends])
        return pa.record_batch(
            {
                "is_exact": is_exact,
                "n_a": a.each,
                "n_b": b.each,
                "n_groups": sum_segments(is_b_end[a_ends], _sizes_to_offsets(a.each)),
                "n_links": np.diff(link_offsets),
                "groups": _concat_segments(
                    serialized, _sizes_to_offsets(a.each + b.each)
                ),
                "links": _build_binary_array(links, links.itemsize * link_offsets),
            }
        )

    def align(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``docs`` with ``text`` replaced by counts, serialized ``groups`` and packed ``links`` codes."""
        bounds = block_bounds(
            pc.binary_length(docs["text"]).to_numpy(), _TEXT_BYTES_AT_ONCE
        )
        batches = [docs[start:end] for start, end in bounds]
        words, text_offsets = zip(*(self._words(batch["text"]) for batch in batches))
        encoded = pa.concat_arrays(words).dictionary_encode()
        chunk_starts = range(0, len(encoded.dictionary) + 1, _WORDS_PER_CHUNK)
        by_word = pa.concat_batches(
            [
                self._align_words(encoded.dictionary.slice(i, _WORDS_PER_CHUNK))
                for i in chunk_starts
            ]
        )
        is_exact = by_word["is_exact"].to_numpy(zero_copy_only=False)

        for batch, offsets, word_ids in zip(
            batches,
            text_offsets,
            np.split(
                encoded.indices.to_numpy(), _sizes_to_offsets([*map(len, words)])[1:]
            ),
        ):
            is_aligned = sum_segments(~is_exact[word_ids], offsets) == 0
            word_ids, offsets = word_ids[
                is_aligned.repeat(np.diff(offsets))
            ], _sizes_to_offsets(np.diff(offsets) * is_aligned)
            columns = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            for name in ("n_a", "n_b", "n_groups", "n_links"):
                columns[name] = sum_segments(
                    by_word[name].to_numpy()[word_ids], offsets
                )
            groups, links = (
                _concat_segments(by_word[name].take(word_ids), offsets)
                for name in ("groups", "links")
            )
            yield pa.record_batch(
                columns
                | {
                    "groups": pc.ascii_rtrim(groups.view(pa.string()), ";"),
                    "links": links,
                }
            )
