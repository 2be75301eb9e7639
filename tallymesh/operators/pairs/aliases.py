"""Keyed, prefix-preserving IP address pseudonymization (Xu, Fan, Ammar and Moon, 2002).

Whether an address bit is flipped depends on the key and the preceding bits. The 255 flip decisions
for an octet come from a single HMAC-SHA256 of the preceding octets, so each address needs at most
four digests and no mapping table has to be stored or joined.

The key is captured in the UDF closure. Passing it as a literal expression would expose it in
query plans and event logs.
"""

import hmac

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.functions import ipv4
from tallymesh.operators.pairs.counts import PAIR_KEYS, ip_pair_count
from tallymesh.plans.tasks import shipped

ALIAS_COLUMNS = ("src_alias", "dst_alias")


def pseudonymized_pair_counts(flows: DataFrame, key: bytes) -> DataFrame:
    """Return the row count ``n`` of each valid directed pair, keyed by ``src_alias, dst_alias``.

    The output is repartitioned and sorted by alias. Otherwise, each row's partition and position
    would leak information, because they derive from a public hash of the real addresses.
    """
    aliases = (
        _translate_address(ip, key, reveal=False).alias(name)
        for ip, name in zip(PAIR_KEYS, ALIAS_COLUMNS)
    )
    counts = ip_pair_count(flows).select(*aliases, "n")
    return counts.repartition(*ALIAS_COLUMNS).sortWithinPartitions(*ALIAS_COLUMNS)


def with_real_addresses(export: DataFrame, key: bytes) -> DataFrame:
    """Put ``src_ip, dst_ip`` before the aliases that ``key`` gave them, to follow up a finding."""
    ip_cols = (
        _translate_address(name, key, reveal=True).alias(ip)
        for ip, name in zip(PAIR_KEYS, ALIAS_COLUMNS)
    )
    return export.select(*ip_cols, "*")


def _translate_address(address_col: str, key: bytes, reveal: bool) -> Column:
    if not key:
        raise ValueError("The secret key is empty.")

    def translate(addresses: pa.Array) -> pa.Array:
        return pa.array(_flip_bits(addresses.fill_null(0).to_numpy(), key, reveal))

    translated = F.arrow_udf(translate, "BIGINT")(ipv4.to_number(address_col))
    return F.when(F.col(address_col).isNotNull(), ipv4.to_dotted_quad(translated))


@shipped
def _flip_bits(given: np.ndarray, key: bytes, reveal: bool) -> np.ndarray:
    """Map numeric addresses to aliases, or aliases back to addresses if ``reveal`` is set.

    When reversing, the bits restored so far determine whether the next bit is flipped.
    """
    result = given.copy()
    plaintext = result if reveal else given
    for n_octets in range(4):
        n_lower_bits = 32 - 8 * n_octets
        prefixes, prefix_indices = np.unique(
            plaintext >> n_lower_bits, return_inverse=True
        )
        digests = (
            hmac.digest(key, prefix.to_bytes(n_octets), "sha256")
            for prefix in prefixes.tolist()
        )
        flips = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
            -1, 256
        )
        for depth in range(8):
            # Binary tree node index: a leading 1 followed by the octet's preceding bits.
            node = (1 << depth) + (plaintext >> (n_lower_bits - depth)) % (1 << depth)
            result ^= flips[prefix_indices, node].astype(np.int64) << (
                n_lower_bits - depth - 1
            )
    return result
