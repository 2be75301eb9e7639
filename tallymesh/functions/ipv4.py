"""Column expressions for IPv4 addresses in dotted-quad and 32-bit integer form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymesh.functions import ColumnOrName, as_column

# An octet is an ASCII number from 0 to 255 without leading zeros; an address is four, dot-separated.
OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS_PATTERN = rf"{OCTET_PATTERN}\.{OCTET_PATTERN}\.{OCTET_PATTERN}\.{OCTET_PATTERN}"


def is_valid(address: ColumnOrName) -> Column:
    """Check that the string is exactly one address, with no padding or port. Null yields null."""
    return as_column(address).rlike(rf"\A{ADDRESS_PATTERN}\z")


def to_number(address: ColumnOrName) -> Column:
    """Convert a valid address to a BIGINT, so that 10.0.0.2 sorts before 10.0.0.10."""
    prefixes = (F.substring_index(address, ".", n_octets) for n_octets in (1, 2, 3, 4))
    a, b, c, d = (
        F.substring_index(prefix, ".", -1).try_cast("long") for prefix in prefixes
    )
    return ((a * 256 + b) * 256 + c) * 256 + d


def to_dotted_quad(number: ColumnOrName) -> Column:
    """Format a 32-bit address in dotted-quad notation."""
    octets = (F.shiftright(number, shift).bitwiseAND(255) for shift in (24, 16, 8, 0))
    return F.concat_ws(".", *octets)


def network_address(number: ColumnOrName, prefix_len: int) -> Column:
    """Apply a subnet mask, zeroing all but the leading ``prefix_len`` bits of the address."""
    return as_column(number).bitwiseAND((1 << 32) - (1 << (32 - prefix_len)))
