"""Byte-aligned variable-length integer encoding with separate control bytes, based on Stream VByte.

Each integer uses 0, 1, 2 or 4 little-endian data bytes. A control byte stores the widths of four
integers, two bits each starting from the least significant, so lookup tables indexed by control
byte locate every integer without reading the data. Each row is zero-padded to a multiple of four
integers, so encoded rows can be moved and concatenated without decoding. Padding uses no data bytes.
"""

import numpy as np

from newsweir.llm.ragged import Ragged, ragged_ranges

_CODES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
_WIDTHS = np.array([0, 1, 2, 4])[_CODES]
_GROUP_BYTES = _WIDTHS.sum(axis=1)
_STARTS = np.cumsum(_WIDTHS, axis=1) - _WIDTHS
_MASKS = ((1 << 8 * _WIDTHS) - 1).astype("<u4")
_USED_BYTES = _MASKS.view(np.uint8) > 0


def encode(numbers: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each row of unsigned 32-bit integers as control bytes and data bytes."""
    padded = numbers.padded(0, -numbers.lengths % 4)
    values = padded.values.astype("<u4", copy=False)
    codes = (values > 0).astype(np.uint8) + (values > 0xFF) + (values > 0xFFFF)
    packed = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    control = Ragged(packed, padded.bounds // 4)
    data = values.view(np.uint8).compress(_USED_BYTES.take(packed, axis=0).ravel())
    return control, Ragged.of_lengths(data, control.sums(_GROUP_BYTES.take(packed)))


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Decode concatenated control bytes and data bytes into rows of the given lengths."""
    group_bytes = _GROUP_BYTES.take(control)
    offsets = _STARTS.take(control, axis=0).ravel()
    offsets += np.repeat(np.cumsum(group_bytes) - group_bytes, 4)
    # Strided view of the 32-bit word that starts at each data byte.
    words = np.ndarray(
        len(data) + 1, "<u4", np.append(data, np.zeros(4, np.uint8)), strides=1
    )
    values = words.take(offsets) & _MASKS.take(control, axis=0).ravel()

    padding = -lengths % 4
    padding_indices = ragged_ranges(
        np.cumsum(lengths + padding) - padding, padding
    ).values
    return Ragged.of_lengths(np.delete(values, padding_indices), lengths)
