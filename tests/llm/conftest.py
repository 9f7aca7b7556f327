import pytest

from starloom.llm.parcels import Buckets


@pytest.fixture
def many_buckets(monkeypatch):
    """Force the large-corpus code path on a small corpus: many buckets and two-stage routing."""
    monkeypatch.setattr(Buckets, "for_records", lambda records: Buckets(11, fan_out=4))
