from __future__ import annotations

import pytest

from tests.builders import disable_partition_coalescing


@pytest.fixture(autouse=True)
def unmerged_shuffles(spark):
    with disable_partition_coalescing(spark):
        yield
