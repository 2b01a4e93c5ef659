from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use three shuffle partitions, which is enough to redistribute rows in these tiny tables."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")({"spark.sql.shuffle.partitions": "3"})
