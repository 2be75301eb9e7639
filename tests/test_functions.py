"""Tests that compare column expressions with standard library parsers and exact arithmetic."""

import ipaddress
import math
import re
from datetime import datetime
from random import Random

from tallymesh.functions import ipv4, numbers, times
from tests.support.odd_tables import INVALID_ADDRESSES, HOSTS
from tests.support.rows import create_df, to_tuples


def test_ipv4_parsing_matches_standard_library(spark):
    addresses = [
        *HOSTS,
        *INVALID_ADDRESSES,
        "1.2.3.4\n",
        *(f"1.2.{octet}.4" for octet in range(300)),
    ]
    expected = {}
    for address in filter(None, addresses):
        try:
            expected[address] = int(ipaddress.IPv4Address(address))
        except ValueError:
            pass
    valid_df = create_df(spark, "ip STRING", zip(addresses)).filter(ipv4.is_valid("ip"))
    ip_number = ipv4.to_number("ip")
    assert (
        dict(to_tuples(valid_df.select(ipv4.to_dotted_quad(ip_number), ip_number)))
        == expected
    )


def test_time_arithmetic_ignores_session_time_zone(cramped):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    result_df = create_df(cramped, "at TIMESTAMP_NTZ", zip(timestamps)).select(
        times.from_micros(times.to_micros("at")), times.truncate("at", times.HOUR)
    )
    expected_hours = [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]
    assert to_tuples(result_df) == list(zip(timestamps, expected_hours))


def test_fixed_scale_mean_is_bit_identical_across_partitionings(spark):
    cents = [Random(seed).randrange(10**9) for seed in range(500)]
    values_df = create_df(spark, "val DOUBLE", [(amount / 100,) for amount in cents])
    means = {
        values_df.repartition(n).agg(numbers.mean("val", scale=2)).first()[0]
        for n in (1, 7)
    }
    assert means == {sum(cents) / 100 / len(cents)}
