"""A minimal Stata ``.dta`` parser that lets each task read the records in its own byte range.

This module is shipped to the executors with the tasks that use it, so it imports nothing else from the package.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class StataFormatError(ValueError):
    """Raised when a file is truncated or is not in a supported Stata format."""


class FormatWidths(NamedTuple):
    """Byte widths of the fields that vary by format version."""

    variable_count: int
    row_count: int
    label_length: int
    name: int
    display_format: int
    pointer_variable: int


FORMATS = {
    114: FormatWidths(2, 4, 0, 33, 49, 0),
    115: FormatWidths(2, 4, 0, 33, 49, 0),
    117: FormatWidths(2, 4, 1, 33, 49, 4),
    118: FormatWidths(2, 8, 2, 129, 57, 2),
    119: FormatWidths(4, 8, 2, 129, 57, 3),
}

# Maps each numeric storage type to its NumPy dtype and lowest missing value code (``.`` in Stata).
NUMBER_TYPES = {
    "byte": ("i1", 101),
    "int": ("i2", 32_741),
    "long": ("i4", 2_147_483_621),
    "float": ("f4", 2.0**127),
    "double": ("f8", 2.0**1023),
}
FIXED_STRING, LONG_STRING = "str", "strL"

# Type codes for formats before 117 and for 117 onward. Any other code is the width of a fixed-length string.
_OLD_TYPE_CODES = {251: "byte", 252: "int", 253: "long", 254: "float", 255: "double"}
_TYPE_CODES = {
    32_768: LONG_STRING,
    65_526: "double",
    65_527: "float",
    65_528: "long",
    65_529: "int",
    65_530: "byte",
}

# Type codes for long strings (strL): binary and null-terminated.
_BINARY, _TERMINATED = 129, 130

_BATCH_BYTES = 16 << 20


class DtaVariable(NamedTuple):
    name: str
    storage: str
    display_format: str
    labels: dict[int, bytes]
    offset: int
    width: int


class DtaFile:
    """Reader for an open ``.dta`` file. Only the header and value labels are held in memory."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._size = source.size()
        self._position = 0
        self._strings = range(0)
        if self._take(1) == b"<":
            self._read_tagged_header()
        else:
            self._read_plain_header()

    def _take(self, count: int, at: int | None = None) -> bytes:
        start = self._position if at is None else at
        if start + count > self._size:
            raise StataFormatError("the file is cut off")
        self._position = start + count
        return self._source.read_at(count, start)

    def _number(self, width: int) -> int:
        return int.from_bytes(self._take(width), self._order)

    def _numbers(self, count: int, numpy_type: str) -> list[int]:
        dtype = np.dtype(numpy_type).newbyteorder(self._order)
        return np.frombuffer(self._take(count * dtype.itemsize), dtype).tolist()

    def _texts(self, count: int, width: int) -> list[str]:
        raw = self._take(count * width)
        encoding = "utf-8" if self.is_utf8 else "latin-1"
        texts = (
            raw[offset : offset + width].partition(b"\0")[0]
            for offset in range(0, len(raw), width)
        )
        return [text.decode(encoding, "replace") for text in texts]

    def _expect(self, tags: bytes, at: int | None = None) -> None:
        if self._take(len(tags), at) != tags:
            raise StataFormatError(
                f"not a sound Stata file: {tags.decode()} is missing"
            )

    def _set_format(self, release: int, big_endian: bool) -> FormatWidths:
        if release not in FORMATS:
            raise StataFormatError(
                f"unsupported format {release}; supported are {list(FORMATS)}"
            )
        self._widths, self._order, self.is_utf8 = (
            FORMATS[release],
            "big" if big_endian else "little",
            release >= 118,
        )
        return self._widths

    def _read_plain_header(self) -> None:
        release, byte_order, _, _ = self._take(4, at=0)
        widths = self._set_format(release, byte_order == 1)
        if release >= 117:
            raise StataFormatError("not a sound Stata file: <stata_dta> is missing")
        count, self.row_count = self._number(widths.variable_count), self._number(
            widths.row_count
        )
        self._position += 81 + 18
        types = self._storage(self._numbers(count, "u1"), _OLD_TYPE_CODES)
        names = self._texts(count, widths.name)
        self._position += 2 * (count + 1)
        formats = self._texts(count, widths.display_format)
        label_names = self._texts(count, widths.name)
        self._position += 81 * count
        while (expansion_header := (self._number(1), self._number(4))) != (0, 0):
            self._position += expansion_header[1]
        self._data_start = self._position
        self._take(
            0, at=self._data_start + self.row_count * sum(width for _, width in types)
        )
        label_sets = {}
        while self._position < self._size:
            label_sets.update(self._label_set())
        self._set_variables(
            names, types, formats, [label_sets.get(name, {}) for name in label_names]
        )

    def _read_tagged_header(self) -> None:
        self._expect(b"stata_dta><header><release>")
        release = self._take(3)
        self._expect(b"</release><byteorder>")
        widths = self._set_format(
            int(release) if release.isdigit() else 0, self._take(3) == b"MSF"
        )
        self._expect(b"</byteorder><K>")
        count = self._number(widths.variable_count)
        self._expect(b"</K><N>")
        self.row_count = self._number(widths.row_count)
        self._expect(b"</N><label>")
        self._take(self._number(widths.label_length))
        self._expect(b"</label><timestamp>")
        self._take(self._number(1))
        self._expect(b"</timestamp></header><map>")
        offsets = self._numbers(14, "u8")
        self._expect(b"</stata_dta>", offsets[12])
        self._expect(b"<variable_types>", offsets[2])
        types = self._storage(self._numbers(count, "u2"), _TYPE_CODES)
        self._expect(b"<varnames>", offsets[3])
        names = self._texts(count, widths.name)
        self._expect(b"<formats>", offsets[5])
        formats = self._texts(count, widths.display_format)
        self._expect(b"<value_label_names>", offsets[6])
        label_names = self._texts(count, widths.name)
        self._data_start = offsets[9] + len(b"<data>")
        self._strings = range(
            offsets[10] + len(b"<strls>"), offsets[11] - len(b"</strls>")
        )
        self._expect(b"<value_labels>", offsets[11])
        label_sets = {}
        while self._take(5) == b"<lbl>":
            label_sets.update(self._label_set())
            self._expect(b"</lbl>")
        self._set_variables(
            names, types, formats, [label_sets.get(name, {}) for name in label_names]
        )
        self._expect(b"</data>", self._data_start + self.row_count * self._record_width)

    @staticmethod
    def _storage(codes: list[int], type_map: dict[int, str]) -> list[tuple[str, int]]:
        sizes = {
            LONG_STRING: 8,
            **{
                name: np.dtype(numpy_type).itemsize
                for name, (numpy_type, _) in NUMBER_TYPES.items()
            },
        }
        return [
            (
                (type_map[code], sizes[type_map[code]])
                if code in type_map
                else (FIXED_STRING, code)
            )
            for code in codes
        ]

    def _label_set(self) -> dict[str, dict[int, bytes]]:
        self._position += 4
        (name,) = self._texts(1, self._widths.name)
        self._position += 3
        count = self._number(4)
        text_length = self._number(4)
        offsets = self._numbers(count, "i4")
        codes = self._numbers(count, "i4")
        text = self._take(text_length) + b"\0"
        return {
            name: {
                code: text[offset : text.find(b"\0", offset)]
                for code, offset in zip(codes, offsets)
            }
        }

    def _set_variables(
        self,
        names: Sequence[str],
        types: Sequence[tuple[str, int]],
        formats: Sequence[str],
        labels: Sequence[dict],
    ) -> None:
        *offsets, self._record_width = accumulate(
            (width for _, width in types), initial=0
        )
        descriptors = zip(names, types, formats, labels, offsets)
        self.variables = {
            name: DtaVariable(
                name, storage, display_format, value_labels, offset, width
            )
            for name, (
                storage,
                width,
            ), display_format, value_labels, offset in descriptors
        }

    def records(self, start: int, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the records that start in a byte range, as batches of (first row index, byte matrix)."""
        width = max(self._record_width, 1)
        start_row, end_row = (
            min(self.row_count, max(0, -((self._data_start - offset) // width)))
            for offset in (start, end)
        )
        batch_size = max(1, _BATCH_BYTES // width)
        for row in range(start_row, end_row, batch_size):
            raw = self._take(
                min(batch_size, end_row - row) * width,
                at=self._data_start + row * width,
            )
            yield row, np.frombuffer(raw, np.uint8).reshape(-1, width)

    def column(self, records: np.ndarray, variable: DtaVariable) -> dict[str, pa.Array]:
        """Decode a variable from a batch into ``number``, ``text`` (string or label bytes) or ``pointer`` arrays."""
        raw = records[:, variable.offset : variable.offset + variable.width].copy()
        if variable.storage == FIXED_STRING:
            raw[np.logical_or.accumulate(raw == 0, axis=1)] = 0
            return {
                "text": pa.array(raw.view(f"S{variable.width}").ravel(), pa.binary())
            }
        if variable.storage == LONG_STRING:
            if self._order == "big":
                split = self._widths.pointer_variable
                raw = np.ascontiguousarray(
                    np.hstack([raw[:, :split][:, ::-1], raw[:, split:][:, ::-1]])
                )
            pointers = raw.view("<i8").ravel()
            empty_strings = pa.array(
                np.zeros(len(pointers), "S1"), pa.binary(), mask=pointers != 0
            )
            return {
                "text": empty_strings,
                "pointer": pa.array(pointers, mask=pointers == 0),
            }
        numpy_type, min_missing_code = NUMBER_TYPES[variable.storage]
        values = (
            raw.view(np.dtype(numpy_type).newbyteorder(self._order))
            .ravel()
            .astype(numpy_type)
        )
        is_missing = ~(values < min_missing_code)
        arrays = {"number": pa.array(values, mask=is_missing)}
        if variable.labels:
            codes = np.array(sorted(variable.labels))
            indices = np.searchsorted(codes, values).clip(max=len(codes) - 1)
            labels = pa.array([variable.labels[code] for code in codes], pa.binary())
            arrays["text"] = labels.take(
                pa.array(indices, mask=is_missing | (codes[indices] != values))
            )
        return arrays

    def long_strings(
        self, start: int, end: int
    ) -> Iterator[list[tuple[int | None, bytes | None, int, int]]]:
        """Yield the long strings that start in a byte range, as batches of (pointer, text, start offset, next offset).

        Entries are length-prefixed, so parsing starts at the first plausible entry header in the range. A sentinel
        entry links the end of the section to its start: the entries from all ranges are valid if they form a cycle.
        """
        strl_range = self._strings
        if start <= strl_range.start < end:
            yield [(None, None, strl_range.stop, strl_range.start)]
        byte_order = ">" if self._order == "big" else "<"
        row_type = "Q" if self._widths.row_count == 8 else "I"
        header = struct.Struct(f"{byte_order}3sI{row_type}BI")
        position = max(start, strl_range.start)
        end = min(end, strl_range.stop - header.size + 1)
        while position < end:
            size, offset, batch = min(end - position, _BATCH_BYTES), 0, []
            block = self._take(size + header.size, at=position)
            while 0 <= (offset := block.find(b"GSO", offset)) < size:
                _, variable, row, strl_type, length = header.unpack_from(block, offset)
                body_start = offset + header.size
                body_end = offset + header.size + length
                is_valid_cell = (
                    variable <= len(self.variables) and row <= self.row_count
                )
                if (
                    not is_valid_cell
                    or strl_type not in (_BINARY, _TERMINATED)
                    or position + body_end > strl_range.stop
                ):
                    offset += 1
                    continue
                text = (
                    block[body_start:body_end]
                    if body_end <= len(block)
                    else self._take(length, at=position + body_start)
                )
                pointer = variable | row << 8 * self._widths.pointer_variable
                batch.append(
                    (
                        pointer,
                        text[:-1] if strl_type == _TERMINATED else text,
                        position + offset,
                        position + body_end,
                    )
                )
                offset = body_end
            position = max([position + size, *(entry[3] for entry in batch[-1:])])
            if batch:
                yield batch
