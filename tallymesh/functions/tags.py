"""Pack an id and a label into one number, so arrays of pairs sort and intersect numerically."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TagCodec:
    """SQL expression builder for bit-packed values: an id, a 32-bit label and a flag bit.

    The id takes the high bits and the flag, initially 0, takes the lowest. Packed values are
    BIGINT if the observed id and label ranges fit, and DECIMAL otherwise.
    """

    largest_id: float
    lowest_label: int
    highest_label: int

    def attach(self, id_expr: str, label_expr: str) -> str:
        """Return SQL that packs an id and a label into one number."""
        offset = f"2 * ({label_expr} - {self.lowest_label}L)"
        if self._is_wide:
            return (
                f"(CAST({id_expr} AS DECIMAL(19, 0)) * {1 << self._bits}BD + {offset})"
            )
        return f"(shiftleft(bigint({id_expr}), {self._bits}) + {offset})"

    def id_of(self, packed_expr: str) -> str:
        """Return SQL that extracts the id from a packed value."""
        if self._is_wide:
            return f"(({packed_expr} - {self._low_bits(packed_expr)}) DIV {1 << self._bits}BD)"
        return f"shiftright({packed_expr}, {self._bits})"

    def label_of(self, packed_expr: str) -> str:
        """Return SQL that extracts the label from a packed value."""
        return (
            f"int(shiftright({self._low_bits(packed_expr)}, 1) + {self.lowest_label}L)"
        )

    def is_marked(self, packed_expr: str) -> str:
        """Return SQL that tests the flag bit, which is set by adding 1 to a packed value."""
        return f"({self._low_bits(packed_expr)} & 1 = 1)"

    def _low_bits(self, packed_expr: str) -> str:
        if self._is_wide:
            return f"bigint(pmod({packed_expr}, {1 << self._bits}BD))"
        return f"({packed_expr} & {(1 << self._bits) - 1}L)"

    @property
    def _bits(self) -> int:
        return (self.highest_label - self.lowest_label).bit_length() + 1

    @property
    def _is_wide(self) -> bool:
        return self.largest_id >= 1 << (62 - self._bits)
