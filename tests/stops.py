"""Fault injection helpers that crash a job just before or after it publishes the rows it has written."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from hubspread.sources import files


class Stop(Exception):
    """Raised to simulate an application crash."""


def crash_before_publishing(path_part: str) -> AbstractContextManager:
    return _inject_crash(path_part, published=False)


def crash_after_publishing(path_part: str) -> AbstractContextManager:
    return _inject_crash(path_part, published=True)


def _inject_crash(path_part: str, published: bool) -> AbstractContextManager:
    original_publish = files.publish_text

    def publish_with_crash(spark, path: str, text: str) -> None:
        if published or path_part not in path:
            original_publish(spark, path, text)
        if path_part in path:
            raise Stop(path)

    return patch.object(files, "publish_text", publish_with_crash)
