"""Test suite for metricloom."""

import pytest

pytest.register_assert_rewrite("tests.support")
