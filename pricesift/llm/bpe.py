"""Byte-level BPE as column functions: encoding, decoding, and editing a text that is already encoded."""

import os
from array import array
from base64 import b64decode
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricesift.errors import InputError
from pricesift.llm.prefix_bpe import PrefixTable
from pricesift.llm.rows import blocks, utf8_bytes

# How the public byte-level vocabularies split a text into pieces, each of which is encoded on its own.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Whatever surrounds it, a space after a visible character starts a piece.
_NEXT_WORD_BOUNDARY = regex.compile(r"(?<=\S) ")
_PREVIOUS_WORD_BOUNDARY = regex.compile(r"(?r)(?<=\S) ")
_TEXT_BYTES_AT_ONCE = 2**24


def read_ranks(file_name: str, folder: str | None = None) -> dict[bytes, int]:
    """A file with a base-64 token and its rank on each line, in ``folder`` or else the one in ``TOKENIZER_DIR``."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file_name)
    if not path.is_file():
        raise InputError(
            f"There is no rank file {path}. Pass its folder, or set TOKENIZER_DIR."
        )
    fields = path.read_bytes().split()
    ranks = dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2])))
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(f"{path} is no byte-level vocabulary: it lacks single bytes.")
    return ranks


def _words(texts: pa.Array) -> pa.ListArray:
    """Each text cut before every space beside a visible ASCII character. No piece reaches across such a cut."""
    joined = b"".join(texts.to_pylist())
    ends = np.append(0, pc.binary_length(texts).to_numpy().cumsum())
    codes = np.frombuffer(joined, np.uint8)
    is_visible = (codes > 0x20) & (codes < 0x7F)
    is_cut = np.zeros(len(codes) + 1, bool)
    is_cut[1:-2] = (codes[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_cut[ends] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(joined)]
    )
    return pa.ListArray.from_arrays(cuts.searchsorted(ends), words)


class Encoder:
    """Encodes texts within one task."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._table = PrefixTable(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall

    def ids(self, text: str) -> list[int]:
        """The ids of one text. A piece that is a token stands for itself, and any other goes through the table."""
        ids = []
        for piece in map(str.encode, self._split(text, concurrent=False)):
            if piece in self._ranks:
                ids.append(self._ranks[piece])
            else:
                self._table.rewrite(piece)
                ids += self._table.ids()
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of many texts. Each distinct word is encoded once, in sorted order, so most of its table stands."""
        words = _words(texts)
        coded = words.values.dictionary_encode()
        order = pc.sort_indices(coded.dictionary)
        ids, ends = array("i"), array("i", [0])
        for word in coded.dictionary.take(order).to_pylist():
            ids.fromlist(self.ids(word.decode(errors="replace")))
            ends.append(len(ids))
        in_order = pa.ListArray.from_arrays(np.array(ends), np.array(ids))
        by_word = in_order.take(pc.sort_indices(order)).take(coded.indices)
        return pa.ListArray.from_arrays(
            by_word.offsets.take(words.offsets), by_word.values
        )


class Decoder:
    """Turns lists of ids back into bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_id.get, range(max(by_id) + 1)), pa.binary())

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The bytes of each list; null if it is null or holds anything but ids of the vocabulary."""
        ids = lists.flatten()
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.append(0, sizes.cumsum()), tokens, mask=lists.is_null()
            ),
            b"",
        )


def encode(text: str, ranks: Mapping[bytes, int]) -> Column:
    """The ids of each whole value of the column ``text``, without special tokens. A null or empty text has none.

    Being a column function, it depends on no other column or row, and gives an empty table no rows.
    """

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        for block in blocks(batches, _TEXT_BYTES_AT_ONCE):
            yield from blocks([encoder.encode(block)])

    return F.arrow_udf(encode_texts, "array<int>")(utf8_bytes(text))


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """The bytes that ``ids`` stand for; null if the list is null or holds a null or unknown id."""
    decoder = Decoder(ranks)

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(decoder.decode, blocks(batches))

    return F.arrow_udf(decode_ids, "binary")(ids)


def _apply_edit(
    encoder: Encoder,
    by_id: Mapping[int, bytes],
    ids: list,
    where: slice,
    replacement: str,
) -> list | None:
    try:
        tokens = [by_id[token] for token in ids]
        text = b"".join(tokens).decode()
    except (KeyError, UnicodeDecodeError):
        return None
    start, end, _ = where.indices(len(text))
    end = max(start, end)
    before = _PREVIOUS_WORD_BOUNDARY.search(text, 0, start)
    after = _NEXT_WORD_BOUNDARY.search(text, end + 1)
    left = before.start() if before else 0
    right = after.start() if after else len(text)
    offsets = [0, *accumulate(map(len, tokens))]
    first, last = (
        bisect_left(offsets, len(text[:cut].encode())) for cut in (left, right)
    )
    return (
        ids[:first]
        + encoder.ids(text[left:start] + replacement + text[end:right])
        + ids[last:]
    )


def edit_token_ids(
    ids: Column,
    start: Column,
    end: Column,
    replacement: Column,
    ranks: Mapping[bytes, int],
) -> Column:
    """The exact ids of a text that ``encode`` gave ``ids``, once its code points ``start:end`` are replaced.

    Only the words that the edit touches are encoded again. A null position is the text's end, so two of them append.
    Null ids and a null replacement are empty. The result is null if ``ids`` hold a null or unknown id, or do not
    spell whole characters, as when they were cut short.
    """

    def edit_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        by_id = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            edited = []
            for row in batch:
                old, *positions, new_text = row.as_py().values()
                where = slice(
                    *(2**31 if position is None else position for position in positions)
                )
                new = _apply_edit(encoder, by_id, old or [], where, new_text or "")
                edited.append(None if new is None else np.array(new, np.int32))
            yield pa.array(edited, pa.list_(pa.int32()))

    fields = (
        ids.alias("ids"),
        start.alias("start"),
        end.alias("end"),
        replacement.alias("replacement"),
    )
    return F.arrow_udf(edit_ids, "array<int>")(F.struct(*fields))
