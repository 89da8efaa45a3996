"""Tests for the wagescope package."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
