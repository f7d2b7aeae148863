"""Test suite. All names, emails, phone numbers, card codes and credentials are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
