import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Assert that pickled tasks reference no patronage package other than patronage.llm.

    The library may not be installed on executors.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, task: object) -> bytes:
        pickled = original_dumps(serializer, task)
        assert not re.findall(rb"patronage\.(?!llm)[\w.]+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
