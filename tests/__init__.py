import pytest

pytest.register_assert_rewrite("tests.comparison", "tests.spreadsheet")
