"""Bulk delivery to an index that rejects documents, or refuses whole requests because of one."""

from __future__ import annotations

import json

from log_records import records
from tidelog.plans.search import search_documents


def test_text_after_a_document_makes_it_no_json_object(spark):
    store = spark.createDataFrame([("a", '{"title":"copper"} junk'), ("b", '{"title":"Copper"}')], "id string, doc string")
    assert [row.id for row in search_documents(store, ["copper"]).collect()] == ["b"]
