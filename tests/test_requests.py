"""Requests to services: shared limit, retries, and answers kept between runs. The services are made up."""

import os

import pytest
from cardmill.plans import jobs


def busy():
    """A service that fails the first attempts of a request: its length modulo four."""
    asked = {}

    def call(word):
        asked[word] = asked.get(word, 0) + 1
        if asked[word] <= len(word) % 4:
            raise RuntimeError("busy")
        return {"success": True, "data": {"S3": [word + "te"]}}

    return call


def test_translations_are_asked_once(spark, data_dir, scratch_dir):
    root, store = os.path.join(data_dir, "sf0.001"), f"{scratch_dir}/translations"
    answer = lambda source, target, text: text[::-1]
    assert jobs.fetch_translations_job(spark, root, store, answer, per_second=5000).count() > 0
    assert jobs.fetch_translations_job(spark, root, store, answer, per_second=5000).count() == 0
