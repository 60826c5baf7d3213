"""Tests for the Elasticsearch adapter, using a mock client that records requests."""

import sys
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest

from tonewatch.sources import search_index
from tonewatch.sources.search_index import FIELD_TYPES, ElasticsearchClient


@pytest.fixture
def cluster(monkeypatch):
    monkeypatch.setattr(search_index, "RETRY_PAUSES", (0, 0))
    mock_client = MagicMock()
    module = SimpleNamespace(Elasticsearch=lambda url: mock_client)
    monkeypatch.setitem(sys.modules, "elasticsearch", module)
    return mock_client


@pytest.mark.parametrize("exists", [True, False])
def test_creates_index_only_if_missing(cluster, exists):
    cluster.indices.exists.return_value = exists
    ElasticsearchClient("http://search.example").ensure_index("tone", FIELD_TYPES)
    assert cluster.indices.create.called != exists


def test_put_returns_rejections_but_raises_on_persistent_throttling(cluster):
    client = ElasticsearchClient("http://search.example")
    items = [
        {"index": {"status": 201}},
        {"index": {"status": 400, "error": {"type": "bad date"}}},
    ]
    cluster.bulk.return_value = {"items": items}
    assert client.put("tone", [("1", "{}"), ("2", "{}")]) == [
        None,
        '{"type": "bad date"}',
    ]
    assert cluster.bulk.call_args.kwargs["operations"][:2] == [
        {"index": {"_id": "1"}},
        "{}",
    ]

    cluster.bulk.return_value = {"items": [{"index": {"status": 429, "error": {}}}]}
    with pytest.raises(ConnectionError):
        client.put("tone", [("1", "{}")])


def test_put_retries_only_documents_with_transient_errors(cluster):
    attempts = [[201, 429, 400, 503], [429, 201], [201]]
    cluster.bulk.side_effect = [
        {
            "items": [
                {"index": {"status": s} | ({"error": s} if s > 201 else {})}
                for s in statuses
            ]
        }
        for statuses in attempts
    ]
    errors = ElasticsearchClient("http://search.example").put(
        "tone", list(zip("abcd", "ABCD"))
    )
    assert errors == [None, None, "400", None]
    assert [
        "".join(call.kwargs["operations"][1::2]) for call in cluster.bulk.call_args_list
    ] == ["ABCD", "BD", "B"]
