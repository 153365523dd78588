"""Test suite. Enables pytest assertion rewriting so that the shared helpers report detailed failures."""

import pytest

pytest.register_assert_rewrite("tests.compare")
