"""Shared test helpers: row builders and assertions, edge-case tables and brute-force checks."""

import pytest

pytest.register_assert_rewrite("tests.support.rows", "tests.support.properties")
