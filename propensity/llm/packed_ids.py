"""Bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All metadata numbers are little-endian 64-bit integers. The file layout is:

- header: magic bytes, bits per id, ids per block, block count and document count;
- the byte offset of each block, followed by the end-of-file offset;
- the token offset of each document, followed by the total token count;
- each ``doc_id``, followed by a null mask with one byte per document (1 means null);
- the blocks, each a byte-aligned stream of ids packed least significant bit first.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from propensity.llm.arrays import lengths_to_offsets

_MAGIC = b"PACKIDS1"
_HEADER = "<8s4q"
_HEADER_BYTES = struct.calcsize(_HEADER)
# Must be a multiple of eight so that blocks are byte-aligned at any bit width.
_BLOCK_IDS = 4096
_IDS_PER_WRITE = 32 * _BLOCK_IDS


def bits_per_id(max_id: int) -> int:
    return max(max_id.bit_length(), 1)


def pack(ids: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack ids of up to 32 bits into ``width`` bytes per group of eight, zero-padding the last group."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"The id {ids.max()} does not fit into {width} bits")
    packed = np.zeros((-(-len(ids) // 8), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        shifted = ids[lane::8].astype("<u8") << shift
        n_bytes = (shift + width + 7) // 8
        for byte_index, values in enumerate(
            shifted.view(np.uint8).reshape(-1, 8).T[:n_bytes], first_byte
        ):
            packed[: len(values), byte_index] |= values
    return packed.ravel()


def unpack(packed: bytes, width: int) -> np.ndarray:
    """Decode the output of ``pack``. The result includes the last group's zero padding."""
    n_groups = len(packed) // width
    padded = packed + bytes(width + 8)
    ids = np.empty((n_groups, 8), "<u4")
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        windows = np.ndarray(n_groups, "<u8", padded, first_byte, (width,))
        ids[:, lane] = (windows >> shift) & ((1 << width) - 1)
    return ids.ravel()


def write_packed(
    file: BinaryIO, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray, width: int
) -> None:
    """Write documents in the packed format, given their concatenated token ``ids``."""
    n_blocks = -(-len(ids) // _BLOCK_IDS)
    packed_size = -(-len(ids) // 8) * width
    doc_metadata = [
        lengths_to_offsets(lengths).astype("<i8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    ]
    data_offset = (
        _HEADER_BYTES
        + 8 * (n_blocks + 1)
        + sum(section.nbytes for section in doc_metadata)
    )
    block_offsets = data_offset + np.minimum(
        np.arange(n_blocks + 1) * (_BLOCK_IDS * width // 8), packed_size
    )
    file.write(struct.pack(_HEADER, _MAGIC, width, _BLOCK_IDS, n_blocks, len(doc_ids)))
    for section in (block_offsets.astype("<i8"), *doc_metadata):
        file.write(section.tobytes())
    for start in range(0, len(ids), _IDS_PER_WRITE):
        file.write(pack(ids[start : start + _IDS_PER_WRITE], width).tobytes())


class PackedIds:
    """Random-access reader for an open packed file. Reads only the blocks containing the requested ids."""

    def __init__(self, file: BinaryIO):
        self._file = file
        header = struct.unpack(_HEADER, self._read(_HEADER_BYTES))
        magic, self.width, self._block_ids, n_blocks, n_docs = header
        if magic != _MAGIC:
            raise ValueError("This is not a file of packed token ids")
        self._block_offsets = np.frombuffer(self._read(8 * (n_blocks + 1)), "<i8")
        self.starts = np.frombuffer(self._read(8 * (n_docs + 1)), "<i8")
        doc_ids = np.frombuffer(self._read(8 * n_docs), "<i8")
        self.doc_ids = pa.array(doc_ids, mask=np.frombuffer(self._read(n_docs), bool))

    def __len__(self) -> int:
        return int(self.starts[-1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, relative to this file."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"The file holds the positions 0 to {len(self)}, not {start} to {stop}"
            )
        first_block, offset = divmod(start, self._block_ids)
        start_byte, end_byte = self._block_offsets[
            [first_block, -(-stop // self._block_ids)]
        ].tolist()
        self._file.seek(start_byte)
        return unpack(self._read(end_byte - start_byte), self.width)[
            offset : offset + stop - start
        ]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index`` in this file."""
        return self.ids(self.starts[index], self.starts[index + 1])

    def _read(self, size: int) -> bytes:
        content = self._file.read(size)
        if len(content) != size:
            raise ValueError("The file of packed token ids is cut short")
        return content
